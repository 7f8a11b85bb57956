"""Keyed result tables kept up to date by streaming queries.

A running aggregate in ``update`` mode emits, per micro-batch, only the keys
whose values changed. :func:`append_changes` stores each micro-batch's rows in
its own ``batch=<id>`` folder, written once: a batch replayed after a failure
finds its finished folder and adds nothing, so the table receives every batch
exactly once.
:func:`current_rows` reads the table back with the latest row per key.

This gives a keyed upsert target without a table format: writes touch only
changed keys. Periodic snapshots (:func:`compact_changes`) keep reads short:
a read takes the newest snapshot and the batches after it. Nothing is ever
deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.sources.topics import apply_trigger, refuse_fresh_checkpoint
from repolens.storage import has_entries, list_names, path_exists, write_batch_once

BATCH_COLUMN = "batch"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


SNAPSHOT_PREFIX = "upto="


def snapshot_root(table: str) -> str:
    """The folder beside a change table that holds its snapshots."""
    return f"{table.rstrip('/')}_snapshots"


def _finished_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the ``<prefix><id>`` subfolders of ``folder`` whose write finished."""
    if not path_exists(spark, folder):
        return []
    ids = []
    for name in list_names(spark, folder):
        if name.startswith(prefix) and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def append_changes(
    table: str, keys: Sequence[str] | None = None, compact_every: int | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder.
    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    writes a snapshot of the current rows (see :func:`compact_changes`)."""

    def write(changes: DataFrame, batch_id: int) -> None:
        write_batch_once(changes, batch_folder(table, batch_id))
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact_changes(changes.sparkSession, table, keys, batch_id)

    return write


def compact_changes(spark: SparkSession, table: str, keys: Sequence[str], upto: int) -> None:
    """Writes the current rows as of batch ``upto`` to a snapshot folder beside
    the table, once. Later reads start from the newest snapshot and only look
    at batch folders after it, so reading stays proportional to the live keys
    plus recent changes. Nothing is deleted: batch folders stay as written."""
    rows = current_rows(spark, table, keys, upto=upto)
    write_batch_once(rows.withColumn(BATCH_COLUMN, F.lit(upto)), f"{snapshot_root(table)}/{SNAPSHOT_PREFIX}{upto}")


def run_keyed_updates(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
    query_name: str | None = None,
    keys: Sequence[str] | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Starts a streaming query that writes the ``update``-mode output of an
    aggregation to the change table ``table`` under ``checkpoint``; with
    ``keys`` and ``compact_every`` it also snapshots the table periodically."""
    refuse_fresh_checkpoint(updates.sparkSession, table, checkpoint)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(append_changes(table, keys, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def current_rows(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    schema: str | None = None,
    upto: int | None = None,
) -> DataFrame:
    """The latest row of every key in a change table (as of batch ``upto`` when
    given). Reading starts from the newest finished snapshot at or before that
    batch and adds only the batch folders after it. An empty or missing table
    reads as no rows when ``schema`` (a DDL string of keys and values) is
    given."""
    if not has_entries(spark, table, ignore_hidden=True):
        if schema is None:
            raise FileNotFoundError(f"no change batches under {table}")
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(table)
    if upto is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) <= upto)
    snapshots = [
        i for i in _finished_ids(spark, snapshot_root(table), SNAPSHOT_PREFIX) if upto is None or i <= upto
    ]
    if snapshots:
        newest = snapshots[-1]
        snapshot = spark.read.parquet(f"{snapshot_root(table)}/{SNAPSHOT_PREFIX}{newest}")
        changes = snapshot.unionByName(changes.filter(F.col(BATCH_COLUMN) > newest))
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
