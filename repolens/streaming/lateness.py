"""Late commits: rows whose commit time lies far behind the newest commit time
already seen in their topic partition.

For a dated commit row at offset o of partition p, M is the largest commit
time among dated commit rows of p at smaller offsets; the row is late when
its time is more than the allowance before M.

The running maximum is a prefix scan. Offsets are cut into fixed-size
chunks: each chunk's maximum is one small aggregate, the carry into a chunk
is a window over those per-chunk maxima, and the scan inside a chunk is a
window over at most ``chunk_size`` rows. No task ever sorts a whole
partition, however large. In a stream, the carry from earlier micro-batches
comes from a small state table of per-partition maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.operators.decode import DECODED_COMMITS_SQL, commit_rows
from repolens.sources.topics import apply_trigger, refuse_fresh_checkpoint
from repolens.storage import has_entries, write_batch_once

CHUNK_SIZE = 1_000_000
SECONDS_PER_DAY = 86400


def late_commits(
    commits: DataFrame,
    lateness_days: int = 30,
    carry: DataFrame | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Dated commit rows more than ``lateness_days`` behind the newest earlier
    commit time of their partition, with the lag in whole days. ``carry``
    (msg_partition, carry_ts) gives each partition's maximum before these rows."""
    dated = commit_rows(commits).filter(F.col("commit_ts").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        "repo_name",
        "commit",
        "commit_ts",
        F.floor(F.col("msg_offset") / chunk_size).alias("chunk"),
    )
    chunk_max = dated.groupBy("msg_partition", "chunk").agg(F.max("commit_ts").alias("chunk_max"))
    before_chunk = Window.partitionBy("msg_partition").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = chunk_max.select(
        "msg_partition", "chunk", F.max("chunk_max").over(before_chunk).alias("chunk_carry")
    )
    if carry is not None:
        carried = carried.join(carry, "msg_partition", "left").select(
            "msg_partition", "chunk", F.greatest("chunk_carry", "carry_ts").alias("chunk_carry")
        )
    before_row = Window.partitionBy("msg_partition", "chunk").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = dated.withColumn("row_carry", F.max("commit_ts").over(before_row)).join(
        carried, ["msg_partition", "chunk"]
    )
    newest = F.greatest("row_carry", "chunk_carry")
    lag_seconds = F.unix_seconds(newest) - F.unix_seconds(F.col("commit_ts"))
    return scanned.filter(lag_seconds > lateness_days * SECONDS_PER_DAY).select(
        "msg_partition",
        "msg_offset",
        "repo_name",
        "commit",
        "commit_ts",
        F.floor(lag_seconds / SECONDS_PER_DAY).cast("bigint").alias("lag_days"),
    )


def _carry_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    if not has_entries(spark, state, ignore_hidden=True):
        return None
    return (
        spark.read.parquet(state)
        .filter(F.col("batch") < batch_id)
        .groupBy("msg_partition")
        .agg(F.max("max_ts").alias("carry_ts"))
    )


def run_late_commit_report(
    commits: DataFrame,
    report: str,
    state: str,
    checkpoint: str,
    lateness_days: int = 30,
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Streams the late-commit report of decoded commits into ``report``.
    Each micro-batch writes its late rows and its per-partition maximum once,
    to folders named after the batch, so a replayed batch adds nothing and
    reads only the state of earlier batches."""
    spark = commits.sparkSession
    refuse_fresh_checkpoint(spark, report, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            carry = _carry_before(batch.sparkSession, state, batch_id)
            # The maxima come first: they read the batch once, and so fill the cache for the report.
            maxima = (
                commit_rows(batch)
                .filter(F.col("commit_ts").isNotNull())
                .groupBy("msg_partition")
                .agg(F.max("commit_ts").alias("max_ts"))
            )
            write_batch_once(maxima, f"{state}/batch={batch_id}")
            late = late_commits(batch, lateness_days, carry)
            write_batch_once(late, f"{report}/batch={batch_id}")
        finally:
            batch.unpersist()

    needed = commit_rows(commits).select("msg_partition", "msg_offset", "repo_name", "commit", "commit_ts")
    writer = needed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


# Reference SQL (DuckDB) for the late-commit report, over the captured topic table.
LATE_COMMITS_SQL = f"""WITH {DECODED_COMMITS_SQL}, scanned AS (
    SELECT msg_partition, msg_offset, repo_name, "commit", commit_ts,
           max(commit_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM commit_rows WHERE commit_ts IS NOT NULL
)
SELECT msg_partition, msg_offset, repo_name, "commit", commit_ts,
       CAST(floor(date_diff('second', commit_ts, newest) / 86400) AS BIGINT) AS lag_days
FROM scanned WHERE commit_ts < newest - INTERVAL 30 DAY"""
