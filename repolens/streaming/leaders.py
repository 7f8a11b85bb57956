"""Changes of leader: when a repository gets a new top contributor.

After each commit a repository's leader is the author with the most commits so
far; of equal ones, the smallest name. Counts only grow, so the leader is the
author of the best count reached by any commit up to then. That is a running
minimum, which is taken in slices of an hour first and then across slices: no
task has to sort all commits of a busy repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.operators.decode import commit_rows
from repolens.sources.topics import apply_trigger, refuse_fresh_checkpoint
from repolens.storage import write_batch_once
from repolens.streaming.changelog import batch_folder, compact_changes, current_rows

AUTHOR = ["repo_name", "author"]
COUNTS = "repo_name string, author string, commits long"
#: Micro-batches between snapshots of the counts.
SNAPSHOT_EVERY = 50


def _author() -> Column:
    """Names as keys that are never null: an author without a name is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("author_name")), F.lit("")).alias("author")


def _place(commits: Column) -> Column:
    """Sorts the best author first: most commits, smallest name, no name last."""
    return F.struct((-commits).alias("n"), (F.col("author") == "").alias("unnamed"), F.col("author").alias("author"))


def leader_changes(commits: DataFrame, counts: DataFrame) -> DataFrame:
    """One row for each commit that changes its repository's leader, in the order
    of ``msg_ts, msg_partition, msg_offset``: the new leader, its commits by then
    and the author who led before. ``counts`` (``repo_name, author, commits``)
    holds what earlier commits add up to."""
    position = ["msg_ts", "msg_partition", "msg_offset"]
    rows = commit_rows(commits).select(*position, "repo_name", _author(), F.date_trunc("hour", "msg_ts").alias("slice"))

    before = (Window.unboundedPreceding, -1)
    in_slices = rows.groupBy(*AUTHOR, "slice").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*AUTHOR).orderBy("slice").rowsBetween(*before))
    bases = in_slices.join(counts, AUTHOR, "left").select(
        *AUTHOR, "slice", "n", (F.coalesce(earlier, F.lit(0)) + F.coalesce("commits", F.lit(0))).alias("base")
    )
    number = F.row_number().over(Window.partitionBy(*AUTHOR, "slice").orderBy(*position))
    placed = rows.withColumn("number", number).join(bases, [*AUTHOR, "slice"]).withColumn("place", _place(F.col("base") + F.col("number")))

    # An author's best place in a slice is that of the last commit there.
    best = bases.filter(F.col("slice").isNotNull()).groupBy("repo_name", "slice").agg(F.min(_place(F.col("base") + F.col("n"))).alias("best"))
    led = counts.groupBy("repo_name").agg(F.min(_place(F.col("commits"))).alias("led"))
    best_before = F.min("best").over(Window.partitionBy("repo_name").orderBy("slice").rowsBetween(*before))
    carried = best.join(led, "repo_name", "left").select("repo_name", "slice", F.least(best_before, "led").alias("carried"))
    in_slice = F.min("place").over(Window.partitionBy("repo_name", "slice").orderBy(*position).rowsBetween(*before))
    compared = placed.withColumn("in_slice", in_slice).join(carried, ["repo_name", "slice"])
    old = F.least("in_slice", "carried")
    changed = compared.withColumn("old", old).filter(F.col("old").isNull() | ((F.col("place") < F.col("old")) & (F.col("old.author") != F.col("author"))))

    def name(author: str) -> Column:
        return F.when(F.col(author) != "", F.substring(author, 2, 2**31 - 1))

    return changed.select(
        "msg_partition", "msg_offset", "repo_name", name("author").alias("author_name"), (-F.col("place.n")).alias("commits"), name("old.author").alias("previous_author")
    )


def run_leader_report(commits: DataFrame, report: str, state: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Appends the changes of leader in a stream of decoded commits, with their
    ``msg_ts``, to ``report``. Each author's count is kept in ``state``, so later
    micro-batches go on from it; messages are taken to arrive in the order of
    their time. A replayed micro-batch adds nothing."""
    refuse_fresh_checkpoint(commits.sparkSession, report, checkpoint)

    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        counts = current_rows(spark, state, AUTHOR, COUNTS, upto=number - 1)
        batch.persist()
        try:
            # The counts come first: they read the batch once, and so fill the cache for the report.
            new = commit_rows(batch).groupBy("repo_name", _author()).agg(F.count(F.lit(1)).alias("n"))
            total = (F.col("n") + F.coalesce("commits", F.lit(0))).alias("commits")
            write_batch_once(new.join(counts, AUTHOR, "left").select(*AUTHOR, total), batch_folder(state, number))
            write_batch_once(leader_changes(batch, counts), batch_folder(report, number))
        finally:
            batch.unpersist()
        if (number + 1) % SNAPSHOT_EVERY == 0:
            compact_changes(spark, state, AUTHOR, number)

    needed = commit_rows(commits).select("msg_ts", "msg_partition", "msg_offset", "repo_name", "author_name")
    return apply_trigger(needed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger).start()
