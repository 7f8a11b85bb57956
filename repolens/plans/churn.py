"""Which files change, how much, and who changes them.

``changes`` are rows of ``change_id, repo_name, commit, path, lines_added,
lines_deleted``; ``files`` are rows of ``repo_name, commit, path``. Rows without
a repository or path are left out, repeated ones count once, and paths compare
exactly (``./a`` and ``a`` differ).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.time import utc_literal
from repolens.operators.decode import DECODED_COMMITS_SQL, commit_rows
from repolens.operators.relational import first_per_group, top_per_group


def _placed(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("repo_name").isNotNull() & F.col("path").isNotNull())


def code_churn(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Lines that each author added to and deleted from each file, and in how
    many commits. A change's author is that of the first message with its commit
    hash, null when there is none. Sums of binary files are null."""
    counted = first_per_group(
        _placed(changes), ["repo_name", "commit", "path"], F.col("change_id"), F.struct("lines_added", "lines_deleted")
    )
    authors = first_per_group(
        commits.filter(F.col("commit").isNotNull()), ["commit"], F.struct("msg_partition", "msg_offset"), F.struct("author_name")
    )
    return (
        counted.join(authors, "commit", "left")
        .groupBy("repo_name", "path", "author_name")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.sum("lines_added").alias("lines_added"),
            F.sum("lines_deleted").alias("lines_deleted"),
        )
    )


def code_handover(churn: DataFrame, commits: DataFrame, versions: DataFrame, as_of: dt.datetime | str, days: int = 365) -> DataFrame:
    """Files whose owner made no commit in the ``days`` before ``as_of``, and who
    could take them over: of the authors who did, the one with the most lines.

    ``churn`` are :func:`code_churn` rows, ``versions`` dated file versions. A
    file's owner added the most lines to it (ties: smallest name). Files that
    were deleted are left out; those without versions stay."""
    named, until = churn.filter(F.col("author_name").isNotNull()), utc_literal(as_of)
    seen = commits.filter(F.col("author_name").isNotNull() & (F.col("commit_ts") <= until)).groupBy("author_name").agg(F.max("commit_ts").alias("last_ts"))
    active = F.coalesce(F.col("last_ts") >= until - F.make_dt_interval(F.lit(days)), F.lit(False))
    most_lines = F.struct(-F.coalesce("lines_added", F.lit(0)), "author_name")
    owner = F.struct("author_name", "last_ts", active.alias("active"))
    files = named.join(seen, "author_name", "left").groupBy("repo_name", "path").agg(
        F.min_by(owner, most_lines).alias("owner"), F.min_by("author_name", F.when(active, most_lines)).alias("successor")
    )
    latest = versions.groupBy("repo_name", "path").agg(F.max_by(F.struct("blob_id"), F.struct("ts", "version_id")).alias("latest"))
    deleted = latest.filter("latest.blob_id IS NULL")
    return files.filter(~F.col("owner.active")).join(deleted, ["repo_name", "path"], "left_anti").select(
        "repo_name", "path", F.col("owner.author_name").alias("owner"), F.col("owner.last_ts").alias("owner_last_ts"), "successor"
    )


def bus_factor(churn: DataFrame) -> DataFrame:
    """On how few people each repository depends, from :func:`code_churn` rows.

    A file's owner added the most lines to it (ties: smallest name). The bus
    factor is the smallest number of owners who together own more than half of
    the files. Owners are counted by how many files they own, so that the
    running sum goes over these few numbers and not over people."""
    most_lines = F.struct(-F.coalesce("lines_added", F.lit(0)), "author_name")
    files = churn.filter(F.col("author_name").isNotNull()).groupBy("repo_name", "path")
    owners = files.agg(F.min_by("author_name", most_lines).alias("owner")).groupBy("repo_name", "owner").agg(F.count(F.lit(1)).alias("owned"))
    totals = owners.groupBy("repo_name").agg(
        F.sum("owned").alias("files"),
        F.count(F.lit(1)).alias("owners"),
        F.min_by("owner", F.struct(-F.col("owned"), "owner")).alias("top_owner"),
    )
    larger = Window.partitionBy("repo_name").orderBy(F.desc("owned")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        owners.groupBy("repo_name", "owned")
        .agg(F.count(F.lit(1)).alias("people"))
        .withColumn("people_before", F.coalesce(F.sum("people").over(larger), F.lit(0)))
        .withColumn("files_before", F.coalesce(F.sum(F.col("people") * F.col("owned")).over(larger), F.lit(0)))
    )
    more = F.floor((F.col("files") - 2 * F.col("files_before")) / (2 * F.col("owned"))) + 1
    return (
        totals.join(steps, "repo_name")
        .withColumn("more", more)
        .filter(F.col("more").between(1, F.col("people")))
        .select("repo_name", "files", "owners", (F.col("people_before") + F.col("more")).alias("bus_factor"), "top_owner")
    )


def file_churn_ranking(
    files: DataFrame, commits: DataFrame, start: dt.datetime | str, end: dt.datetime | str, k: int = 10
) -> DataFrame:
    """Each repository's ``k`` files that the most commits with ``start <=
    commit_ts < end`` changed (ties: smallest path)."""
    in_time = (F.col("commit_ts") >= utc_literal(start)) & (F.col("commit_ts") < utc_literal(end))
    dated = commit_rows(commits).filter(in_time).select("repo_name", "commit").distinct()
    changed = _placed(files).select("repo_name", "commit", "path").distinct().join(dated, ["repo_name", "commit"])
    counts = changed.groupBy("repo_name", "path").agg(F.count(F.lit(1)).alias("commits"))
    ranked = top_per_group(counts, ["repo_name"], [F.desc("commits"), F.asc("path")], k)
    return ranked.select("repo_name", "rank", "path", "commits")


# Reference SQL (DuckDB) -------------------------------------------------------

_CHURN_SQL = f"""{DECODED_COMMITS_SQL}, commit_author AS (
    SELECT "commit", author_name FROM decoded_commits WHERE "commit" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY "commit" ORDER BY msg_partition, msg_offset) = 1
), counted AS (
    SELECT * FROM file_changes WHERE repo_name IS NOT NULL AND path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_name, "commit", path ORDER BY change_id) = 1
), churn AS (
    SELECT repo_name, path, author_name, count(*) AS commits,
           CAST(sum(lines_added) AS BIGINT) AS lines_added, CAST(sum(lines_deleted) AS BIGINT) AS lines_deleted
    FROM counted LEFT JOIN commit_author USING ("commit") GROUP BY ALL
)"""

CODE_CHURN_SQL = f"WITH {_CHURN_SQL}\nSELECT * FROM churn"

BUS_FACTOR_SQL = f"""WITH {_CHURN_SQL}, owner_of AS (
    SELECT repo_name, path, author_name AS owner FROM churn WHERE author_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_name, path ORDER BY coalesce(lines_added, 0) DESC, author_name) = 1
), owned AS (
    SELECT repo_name, owner, count(*) AS n FROM owner_of GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(n) OVER w AS together, sum(n) OVER (PARTITION BY repo_name) AS files
    FROM owned WINDOW w AS (PARTITION BY repo_name ORDER BY n DESC, owner)
)
SELECT repo_name, CAST(any_value(files) AS BIGINT) AS files, count(*) AS owners,
       min(place) FILTER (2 * together > files) AS bus_factor, min_by(owner, place) AS top_owner
FROM ranked GROUP BY repo_name"""

FILE_CHURN_RANKING_SQL = f"""WITH {DECODED_COMMITS_SQL}, dated AS (
    SELECT DISTINCT repo_name, "commit" FROM commit_rows
    WHERE commit_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND commit_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), counts AS (
    SELECT repo_name, path, count(DISTINCT "commit") AS commits
    FROM commit_files JOIN dated USING (repo_name, "commit") WHERE path IS NOT NULL GROUP BY ALL
)
SELECT repo_name, row_number() OVER w AS rank, path, commits FROM counts
WINDOW w AS (PARTITION BY repo_name ORDER BY commits DESC, path) QUALIFY rank <= 10"""
