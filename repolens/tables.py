"""Loading the captured feed tables and the tables derived from them.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the topic captures ``commit_feed``, ``content_feed`` and ``language_feed``
(one row per message: msg_offset, msg_partition, msg_ts, key, value), plus
``commit_files`` and ``answer_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.time import utc_month_start
from repolens.operators import decode
from repolens.plans.languages import language_facts

FEEDS = {"commit": "commit_feed", "content": "content_feed", "language": "language_feed"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a batch input that arrives in fewer partitions than the session
    has cores (a small file is one Parquet row group, read by one task) over
    all of them, so parsing runs in parallel. Larger inputs already arrive in
    many splits and are returned untouched, without a shuffle."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The topic capture of ``name`` ('commit', 'content' or 'language'),
    spread for parsing."""
    return spread(load(spark, data_dir, FEEDS[name]))


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three topic captures, keyed by feed name ('commit', 'content', 'language')."""
    return {name: feed(spark, data_dir, name) for name in FEEDS}


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded commit messages."""
    return decode.decode_commit_feed(feed(spark, data_dir, "commit"))


def contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded file-content messages."""
    return decode.decode_content_feed(feed(spark, data_dir, "content"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded language messages."""
    return decode.decode_language_feed(feed(spark, data_dir, "language"))


def language_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language facts (repository and name list) of every language message."""
    return language_facts(languages(spark, data_dir))


DECODED = {"commit": "decoded_commits", "content": "decoded_contents", "language": "decoded_languages"}


def land_decoded(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Decodes the three topic captures once and writes them as Parquet tables
    under ``out_dir`` (``decoded_commits.parquet`` and so on), so that many
    queries read narrow, typed columns with pruning and pushdown instead of
    parsing JSON again. Commits are partitioned by the UTC month of their time
    (undated ones under a NULL partition), which lets time-bounded questions
    skip whole months; they are never partitioned by repository, which has
    far too many values. Existing tables are never replaced: writing into a
    folder that already holds them fails. Returns the written paths by feed."""
    paths = {}
    decoders = {"commit": commits, "content": contents, "language": languages}
    for feed, decode_feed in decoders.items():
        path = table_path(out_dir, DECODED[feed])
        df = decode_feed(spark, data_dir)
        writer = df.write.mode("errorifexists")
        if feed == "commit":
            month = F.date_format(utc_month_start(F.col("commit_ts")), "yyyy-MM")
            # Without this, every task would write a file for each month. A large month is split over several tasks.
            by_month = df.withColumn("commit_month", month).hint("rebalance", "commit_month")
            writer = by_month.write.mode("errorifexists").partitionBy("commit_month")
        writer.parquet(path)
        paths[feed] = path
    return paths


def decoded(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """A decoded feed written by :func:`land_decoded`: the decoders' columns,
    plus ``commit_month`` (``yyyy-MM``, the partition column) for commits."""
    return spark.read.parquet(table_path(folder, DECODED[feed]))
