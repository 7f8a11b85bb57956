"""Tables whose whole content can be replaced while others read them.

Each version of such a table is a subfolder that appears when it is complete; the
newest one counts. A job that stops while it writes a version leaves the one
before in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.storage import list_names, path_exists, remove_written, write_batch_once

VERSION = "version="


def versions(spark: SparkSession, table: str) -> list[int]:
    """The versions of ``table`` that are complete, in order."""
    names = list_names(spark, table) if path_exists(spark, table) else []
    return sorted(int(n.removeprefix(VERSION)) for n in names if n.startswith(VERSION))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of ``table``."""
    return spark.read.parquet(f"{table}/{VERSION}{versions(spark, table)[-1]}")


def replace_table(df: DataFrame, table: str) -> list[str]:
    """Makes the rows of ``df`` the content of ``table``; ``df`` may read the table.

    Older versions are deleted if this process wrote them. Returns the folders of
    the others, which only their owner may delete."""
    spark = df.sparkSession
    older = versions(spark, table)
    write_batch_once(df, f"{table}/{VERSION}{(older or [0])[-1] + 1}")
    folders = [f"{table}/{VERSION}{v}" for v in older]
    return [f for f in folders if not remove_written(spark, f)]
