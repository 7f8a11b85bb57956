"""Iterative graph operators on DataFrames: connected components and the
longest distance from a root in a DAG.

Both run a small number of rounds, each a few joins and aggregations over
edge lists; nothing is collected to the driver except one count per round to
test convergence. Lineage is cut every round with a reliable ``checkpoint()``
in the session's shared checkpoint folder, so a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.storage import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` with a reliable checkpoint in the session's shared
    checkpoint folder, so later rounds read it back instead of recomputing it
    and a lost executor never replays earlier rounds."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)



def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest
    neighbourhood member (the node included)."""
    sym = _symmetric(edges)
    smallest = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        sym.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges)
    lower = sym.filter(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    to_min = lower.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_to_min = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return to_min.unionByName(self_to_min).filter(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``
    (undirected; self loops and duplicates allowed). Uses the alternating
    large-star / small-star rounds of Kiveris et al. (2014), which converge in
    O(log^2 n) rounds; each round aggregates neighbourhood minima, so a
    high-degree node costs partial aggregates, never one task holding all of
    its edges. Returns ``node, component``.
    """
    current = cut_lineage(
        edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    changed = 1
    while changed:
        nxt = cut_lineage(_small_star(_large_star(current)))
        differs = nxt.withColumn("_new", F.lit(True)).join(
            current.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer"
        )
        changed = differs.filter(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
        current = nxt
    # After convergence every component is a star around its smallest node.
    sym = _symmetric(current)
    labels = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, nodes["node"] == labels["u"], "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )


#: Stands for what all nodes without a parent lead to. No node has this name.
_GROUND = "\0"


def _collapse_chains(links: DataFrame) -> DataFrame:
    """For each child of the weighted ``links`` (``child, parent, w``), the first
    node with several parents, or the ground, that it leads to through nodes with
    one parent: ``node, ptr, dist, single``. A node with several parents leads to
    itself. Pointers double their reach in every step, so a chain of length L
    takes log L of them."""
    state = links.groupBy("child").agg(
        F.count(F.lit(1)).alias("n"), F.first("parent").alias("only"), F.max("w").alias("w")
    )
    single = F.col("n") == 1
    state = state.select(
        F.col("child").alias("node"),
        F.when(single, F.col("only")).otherwise(F.col("child")).alias("ptr"),
        F.when(single, F.col("w")).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        single.alias("single"),
    )
    passed = state.filter("single").select(F.col("node").alias("ptr"), F.lit(True).alias("passes"))
    state = cut_lineage(
        state.join(passed, "ptr", "left").select("node", "ptr", "dist", "single", F.col("passes").isNull().alias("done"))
    )
    pending = state.filter("not done").count()
    while pending:
        target = state.filter("single").select(
            F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"), F.col("done").alias("t_done")
        )
        jumped = state.filter("not done").join(target, "ptr").select(
            "node", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"), "single", F.col("t_done").alias("done")
        )
        state = cut_lineage(state.filter("done").unionByName(jumped))
        before, pending = pending, state.filter("not done").count()
        if pending == before:
            raise ValueError("the graph has a cycle")
    return state.drop("done")


def longest_root_distance(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node of a DAG, 1 plus the longest path (in edges) to a node
    with no outgoing edge. ``nodes``: column ``node`` (string); ``edges``:
    ``child``, ``parent``, both present in ``nodes``. Returns ``node, generation``.

    Only the longest of parallel links between two nodes counts, and a node with
    one parent is its parent's distance plus a number. Each round therefore
    merges parallel links and takes all single-parent nodes out of the graph.
    That turns the nodes above into single-parent nodes in turn: a merged side
    branch becomes a parallel link, and links to nodes that lead straight down
    all meet at the ground. Later rounds see only what is left. A cycle raises
    ValueError."""
    parents = edges.select(F.col("child").alias("node"), "parent").distinct()
    links = cut_lineage(
        nodes.select("node").distinct().join(parents, "node", "left").select(
            F.col("node").alias("child"), F.coalesce("parent", F.lit(_GROUND)).alias("parent"), F.lit(1).cast("bigint").alias("w")
        )
    )
    taken = []
    while not links.isEmpty():
        state = _collapse_chains(links)
        out = state.filter("single").drop("single")
        if out.isEmpty():
            raise ValueError("the graph has a cycle")
        taken.append(out)
        left = state.filter("not single").select(F.col("node").alias("child"))
        reach = state.select(F.col("node").alias("parent"), "ptr", "dist")
        links = cut_lineage(
            links.join(left, "child", "left_semi")
            .join(reach, "parent", "left")
            .select("child", F.coalesce("ptr", "parent").alias("parent"), (F.col("w") + F.coalesce("dist", F.lit(0))).alias("w"))
            .groupBy("child", "parent")
            .agg(F.max("w").alias("w"))
        )
    # Each node's pointer was taken out in a later round, so resolve backwards.
    known = nodes.sparkSession.createDataFrame([(_GROUND, 0)], "ptr string, below long")
    for out in reversed(taken):
        found = out.join(known, "ptr").select(F.col("node").alias("ptr"), (F.col("dist") + F.col("below")).alias("below"))
        known = cut_lineage(known.unionByName(found))
    return known.filter(F.col("ptr") != _GROUND).select(F.col("ptr").alias("node"), F.col("below").alias("generation"))
