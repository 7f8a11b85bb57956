"""Helpers shared by the corpus operators: size-checked broadcasts, running a
function over documents in small batches, and reproducible key ranges."""

from __future__ import annotations

import shutil
import tempfile
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import repolens
from repolens.operators.graph import cut_lineage

#: Rows of a few numbers each that may be broadcast: about 30 MB in memory.
BROADCAST_ROWS = 500_000
#: Characters of text that a task turns into Python objects at a time.
BATCH_CHARS = 1_000_000


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the session's Python workers, once, so that the
    functions of Python stages can be loaded where it isn't installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped_to:
        package = Path(repolens.__file__).parent
        name = Path(tempfile.mkdtemp(prefix="repolens-package-")) / package.name
        context.addPyFile(shutil.make_archive(str(name), "zip", package.parent, package.name))
        _shipped_to.add(context.applicationId)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast when it has at most ``rows`` rows; beyond
    that Spark joins it by shuffling. ``df`` must be narrow and already
    materialised, because this counts it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    return cut_lineage(df)


def text_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches that hold about BATCH_CHARS bytes of text (or one
    row), each with its texts as Python strings; a null text is ''."""
    for batch in batches:
        column = batch.column(text)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        start = held = 0
        for i, size in enumerate([*sizes, BATCH_CHARS]):
            if i > start and (held + size > BATCH_CHARS or i == len(sizes)):
                part = batch.slice(start, i - start)
                yield part, [t or "" for t in part.column(text).to_pylist()]
                start, held = i, 0
            held += size


def map_texts(
    df: DataFrame,
    text: str,
    schema: str,
    function: Callable[[], Callable[[list[str]], Sequence[Sequence]]],
    finish: Callable[[], None] = lambda: None,
    keep_text: bool = False,
) -> DataFrame:
    """Replaces column ``text`` by columns of ``schema`` computed from it, or adds
    them with ``keep_text``; the other columns stay. ``function`` is called once in each task and returns
    what turns a list of texts into one list of values for each new column;
    ``finish`` is called when the task has used up its rows."""
    ship_package(df.sparkSession)
    added = StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if keep_text or f.name != text]
    arrow = to_arrow_schema(StructType(kept + added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = function()
        for part, texts in text_batches(batches, text):
            values = work(texts)
            columns = [part.column(f.name).cast(arrow.field(f.name).type) for f in kept]
            columns += [pa.array(v, arrow.field(f.name).type) for f, v in zip(added.fields, values, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        finish()

    return df.mapInArrow(run, StructType(kept + added.fields))


def split_points(df: DataFrame, key: Column, parts: int, sample: int = 20_000) -> list:
    """Up to ``parts - 1`` ascending values that cut the non-null values of
    ``key`` into ranges of about equal rows. They come from the ``sample`` rows
    of smallest hash, so equal inputs give equal ranges, however they are
    partitioned. Ranges only balance work; they never change a result."""
    keys = df.select(key.alias("key")).filter(F.col("key").isNotNull())
    # Each task offers its own sample. Merging them in a task, not in the driver,
    # leaves the driver with `sample` rows however many tasks there are.
    rows = keys.orderBy(F.xxhash64("key"), "key").limit(sample).repartition(1).collect()
    values = sorted(r.key for r in rows)
    return sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []


def range_of(points: list, key: Column) -> Column:
    """The number of the range that ``key`` falls into, from 0; null keys are in 0."""

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series([0 if null else bisect_right(points, k) for k, null in zip(keys, keys.isna(), strict=True)], dtype="int32")

    return number(key)
