"""Merging the small files that a stream leaves in its landed table.

The stream's own folder stays as it is, since its log names the files in it.
Merged copies go to packs in a folder beside the table. Each pack notes which
files of the stream, and which earlier packs, it stands for, and appears in one
step. :func:`read_compacted` reads the packs and only those files of the stream
that no pack holds yet, so every row is seen once at any time.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession

from repolens.storage import list_names, path_exists, read_notes, write_batch_once

PACK = "pack-"


def _state(spark: SparkSession, table: str) -> tuple[dict[str, dict], list[str], int]:
    """The packs that count, the stream's files outside them, and all packs ever."""
    folder = f"{table}_packs"
    names = [n for n in list_names(spark, folder) if n.startswith(PACK)] if path_exists(spark, folder) else []
    packs = {n: json.loads(read_notes(spark, f"{folder}/{n}")) for n in names}
    packed = {f for p in packs.values() for f in p["files"]}
    replaced = {r for p in packs.values() for r in p["packs"]}
    left = [f for f in spark.read.parquet(table).inputFiles() if f.rsplit("/", 1)[-1] not in packed]
    return {n: p for n, p in packs.items() if n not in replaced}, left, len(names)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a landed table, from its packs where it has some."""
    packs, left, _ = _state(spark, table)
    return spark.read.schema(spark.read.parquet(table).schema).parquet(*[f"{table}_packs/{n}" for n in packs], *left)


def compact(spark: SparkSession, table: str, most: int = 100_000) -> None:
    """Merges what the stream has landed since the last call into files of at
    most ``most`` rows. The last pack is merged again if it has fewer rows than
    that, so small files don't pile up. The stream may go on meanwhile."""
    packs, left, number = _state(spark, table)
    small = [n for n, p in packs.items() if p["rows"] < most]
    if not left:
        return
    folder = f"{table}_packs"
    rows = spark.read.schema(spark.read.parquet(table).schema).parquet(*[f"{folder}/{n}" for n in small], *left)
    count = rows.count()
    # Room for uneven parts, so that none exceeds the limit.
    parts = 1 if count <= most else math.ceil(count / (0.75 * most))
    packed = rows.coalesce(1) if parts == 1 else rows.repartition(parts)
    notes = json.dumps({"files": [f.rsplit("/", 1)[-1] for f in left], "packs": small, "rows": count})
    write_batch_once(packed, f"{folder}/{PACK}{number:09d}", lambda _: notes, {"maxRecordsPerFile": most})
