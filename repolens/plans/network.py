"""Questions about how commits tie repositories and each other together:
forks sharing commits, fork networks and commit generations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.decode import DECODED_COMMITS_SQL
from repolens.operators.graph import connected_components, cut_lineage, longest_root_distance
from repolens.operators.relational import first_per_group


def _listed_forks(commits: DataFrame) -> DataFrame:
    """(repo_name, fork_name, commit) for every later repository listed on a
    decoded commit, when it differs from the home repository."""
    rows = commits.filter(~F.col("corrupt") & F.col("repo_name").isNotNull())
    later = F.slice(F.col("repo_names"), 2, F.greatest(F.size("repo_names") - 1, F.lit(1)))
    return (
        rows.select("repo_name", "commit", F.explode(later).alias("fork_name"))
        .filter(F.col("fork_name").isNotNull() & (F.col("fork_name") != F.col("repo_name")))
    )


def fork_commit_overlap(commits: DataFrame) -> DataFrame:
    """For every (home repository, fork) pair listed together, the number of
    distinct commit hashes carrying the pair."""
    return (
        _listed_forks(commits.filter(F.col("commit").isNotNull()))
        .groupBy("repo_name", "fork_name")
        .agg(F.count_distinct("commit").alias("commits"))
    )


def fork_network(commits: DataFrame) -> DataFrame:
    """Repositories grouped into networks linked by shared commits: each
    repository with the smallest name of its network and the network's size.
    The links are reduced to distinct pairs before the component rounds."""
    listed = cut_lineage(
        commits.filter(~F.col("corrupt"))
        .select(F.col("repo_name").alias("a"), F.explode("repo_names").alias("b"))
        .filter(F.col("b").isNotNull())
        .distinct()
    )
    nodes = listed.select(F.col("b").alias("node")).distinct()
    edges = listed.filter(F.col("a").isNotNull() & (F.col("a") != F.col("b")))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("repos"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("repo_name"), F.col("component").alias("network"), "repos"
    )


def commit_generation(commits: DataFrame) -> DataFrame:
    """Generation number of every distinct commit hash: 1 for a commit without a
    present parent, else 1 plus the largest generation of its present parents.
    Each hash takes its parents and repository from its first message."""
    firsts = cut_lineage(
        first_per_group(
            commits.filter(~F.col("corrupt") & F.col("commit").isNotNull()),
            ["commit"],
            F.struct("msg_partition", "msg_offset"),
            F.struct("repo_name", "parents"),
        )
    )
    nodes = firsts.select(F.col("commit").alias("node"))
    listed = firsts.select(
        F.col("commit").alias("child"), F.explode("parents").alias("parent")
    ).filter(F.col("parent").isNotNull())
    edges = listed.join(nodes, listed["parent"] == nodes["node"], "left_semi")
    generations = longest_root_distance(nodes, edges)
    return firsts.join(generations, firsts["commit"] == generations["node"]).select(
        "commit", "repo_name", "generation"
    )


# Reference SQL (DuckDB) for the fork overlap, over the captured topic tables.
FORK_COMMIT_OVERLAP_SQL = f"""WITH {DECODED_COMMITS_SQL}, pairs AS (
    SELECT repo_name, unnest(repo_names[2:]) AS fork_name, "commit"
    FROM decoded_commits WHERE NOT corrupt AND "commit" IS NOT NULL AND repo_name IS NOT NULL
)
SELECT repo_name, fork_name, count(DISTINCT "commit") AS commits FROM pairs
WHERE fork_name IS NOT NULL AND fork_name <> repo_name GROUP BY repo_name, fork_name"""

# Reference SQL (DuckDB) for fork networks and commit generations, by
# recursive reachability and longest-path search over the same links.
FORK_NETWORK_SQL = f"""WITH RECURSIVE {DECODED_COMMITS_SQL}, listed AS (
    SELECT DISTINCT repo_name AS a, unnest(repo_names) AS b FROM decoded_commits WHERE NOT corrupt
), nodes AS (
    SELECT DISTINCT b AS node FROM listed WHERE b IS NOT NULL
), links AS (
    SELECT a, b FROM listed WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
    UNION SELECT b, a FROM listed WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
), reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
), networks AS (
    SELECT node, min(other) AS network FROM reach GROUP BY node
)
SELECT node AS repo_name, network, count(*) OVER (PARTITION BY network) AS repos FROM networks"""

COMMIT_GENERATION_SQL = f"""WITH RECURSIVE {DECODED_COMMITS_SQL}, firsts AS (
    SELECT "commit", arg_min(repo_name, struct_pack(p := msg_partition, o := msg_offset)) AS repo_name,
           arg_min(parents, struct_pack(p := msg_partition, o := msg_offset)) AS parents
    FROM decoded_commits WHERE NOT corrupt AND "commit" IS NOT NULL GROUP BY "commit"
), edges AS (
    SELECT DISTINCT f."commit" AS child, p.parent
    FROM (SELECT "commit", unnest(parents) AS parent FROM firsts) p
    JOIN firsts f ON f."commit" = p."commit"
    WHERE p.parent IN (SELECT "commit" FROM firsts)
), depth(node, generation) AS (
    SELECT "commit", 1 FROM firsts WHERE "commit" NOT IN (SELECT child FROM edges)
    UNION
    SELECT e.child, d.generation + 1 FROM depth d JOIN edges e ON e.parent = d.node
)
SELECT f."commit", f.repo_name, CAST(max(d.generation) AS BIGINT) AS generation
FROM firsts f JOIN depth d ON d.node = f."commit" GROUP BY f."commit", f.repo_name"""
