"""Grouping and ranking operators shared by the queries.

Ranking follows one convention everywhere: a measure in descending order, then
names ascending in code-point order (Spark compares strings as UTF-8 bytes,
which orders code points), with NULL names after every non-null name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def where_equals(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; all rows when ``value`` is None.
    On Parquet the equality is pushed down to the scan."""
    return df if value is None else df.filter(F.col(column) == F.lit(value))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    ``order`` must be total within a group so ranks are unique. Spark plans the
    ``row_number() <= k`` filter as a group limit that runs before the shuffle,
    so a large group never reaches one task whole."""
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank, F.row_number().over(window))
        .filter(F.col(rank) <= k)
    )


def top_overall(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole DataFrame, numbered 1..k in ``rank``.
    Each task keeps its own top ``k`` before the final merge, so only ``k`` rows
    per task travel."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def first_per_group(df: DataFrame, group: Sequence[str], key: Column, value: Column) -> DataFrame:
    """One row per group: the fields of the struct ``value`` at the smallest
    ``key``. ``key`` must be unique within a group. Runs as a plain hash
    aggregate (partial, shuffle, final), so a hot group is pre-reduced on every
    task instead of landing whole in one."""
    return df.groupBy(*group).agg(F.min_by(value, key).alias("_first")).select(*group, "_first.*")


def name_order(column: str) -> Column:
    """Ascending code-point order with NULL after every non-null value."""
    return F.col(column).asc_nulls_last()
