"""Working off a topic's backlog in batches of bounded size.

Kafka can limit what a micro-batch reads; Spark's file source can only limit the
number of files, and one file may hold millions of messages. So the backlog of a
folder topic is planned by message positions: each batch takes a range of
offsets from every partition, in proportion to what waits there. The plan is
kept in the checkpoint folder before its first batch starts, and every batch
lands in one step, several of them side by side. A job that stops continues with
the batches that are missing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources.topics import Topic, apply_trigger, read_topic, run_until_caught_up
from repolens.storage import list_names, path_exists, read_notes, write_batch_once

PLAN, BATCH = "plan-", "batch="
#: Batches that are landed at the same time.
AT_ONCE = 8


def _groups(starts: dict[int, int], ends: dict[int, int], most: int) -> list[list[list[int]]]:
    """Partitions that share batches, each as [partition, start, end, quota]. The
    quotas of a group add up to ``most`` messages at most."""
    waiting = sorted(p for p in ends if ends[p] > starts[p])
    groups = []
    for i in range(0, len(waiting), most):
        group = waiting[i : i + most]
        total = sum(ends[p] - starts[p] for p in group)
        groups.append([[p, starts[p], ends[p], 1 + (most - len(group)) * (ends[p] - starts[p]) // total] for p in group])
    return groups


def _batches(groups: list[list[list[int]]]) -> Iterator[list[tuple[int, int, int]]]:
    """The offsets of each batch, as (partition, from, up to but not including)."""
    for group in groups:
        for i in range(max(-(-(end - start) // quota) for _, start, end, quota in group)):
            ranges = [(p, start + i * quota, min(start + (i + 1) * quota, end)) for p, start, end, quota in group]
            yield [r for r in ranges if r[1] < r[2]]


def _within(ranges: list[tuple[int, int, int]], first: str, last: str):
    return reduce(or_, ((F.col("msg_partition") == p) & (F.col(last) >= a) & (F.col(first) < b) for p, a, b in ranges))


def _plan(spark: SparkSession, topic: Topic, path: str, most: int, first_batch: int, done: dict[int, int]) -> bool:
    """Plans the messages from the offsets ``done`` on, and notes which file holds
    which of them. Returns whether there are any."""
    read = F.array(*[F.lit(done.get(p, 0)).cast("long") for p in range(max(done, default=0) + 1)])
    rows = read_topic(spark, topic, stream=False).select("msg_partition", "msg_offset", F.col("_metadata.file_path").alias("file"))
    files = (
        rows.filter(F.col("msg_offset") >= F.coalesce(F.get(read, F.col("msg_partition")), F.lit(0)))
        .groupBy("file", "msg_partition")
        .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    )

    def notes(written: DataFrame) -> str:
        spans = written.groupBy("msg_partition").agg(F.min("first"), F.max("last")).collect()
        groups = _groups({r[0]: r[1] for r in spans}, {r[0]: r[2] + 1 for r in spans}, most)
        return json.dumps({"first_batch": first_batch, "groups": groups, "done": [*(done | {r[0]: r[2] + 1 for r in spans}).items()]})

    if files.isEmpty():
        return False
    return write_batch_once(files, path, notes)


def catch_up(spark: SparkSession, topic: Topic, table: str, checkpoint: str, most: int = 10_000) -> None:
    """Lands every message that waits on ``topic`` in ``table``, unchanged, with
    the number of the ``batch`` that landed it. No batch has more than ``most``
    messages, the first included, and batches keep the order of each partition.

    Calls with the same ``table`` and ``checkpoint`` continue each other: a
    message lands once, however often the job is stopped."""
    if topic.is_kafka:
        stream = read_topic(spark, topic, max_offsets_per_trigger=most)
        writer = stream.writeStream.foreachBatch(lambda rows, number: write_batch_once(rows, f"{table}/{BATCH}{number}"))
        run_until_caught_up(apply_trigger(writer.option("checkpointLocation", checkpoint), "availableNow").start())
        return
    plans = sorted(n for n in list_names(spark, checkpoint) if n.startswith(PLAN)) if path_exists(spark, checkpoint) else []
    number = len(plans)
    next_batch, done = 0, {}
    while True:
        if plans:
            path = f"{checkpoint}/{plans.pop()}"
        else:
            path = f"{checkpoint}/{PLAN}{number:09d}"
            if not _plan(spark, topic, path, most, next_batch, done):
                return
            number += 1
        plans = []  # earlier plans were finished before the last one was made
        plan = json.loads(read_notes(spark, path))
        landed = set(list_names(spark, table)) if path_exists(spark, table) else set()
        files = spark.read.parquet(path)
        next_batch, done = plan["first_batch"], dict(plan["done"])

        def land(batch: tuple[int, list[tuple[int, int, int]]]) -> None:
            number, ranges = batch
            holding = {unquote(r.file) for r in files.filter(_within(ranges, "first", "last")).select("file").collect()}
            # Gaps in the offsets may leave a batch without messages.
            if holding:
                rows = read_topic(spark, Topic.files(sorted(holding)), stream=False).filter(_within(ranges, "msg_offset", "msg_offset"))
                write_batch_once(rows.dropDuplicates(["msg_partition", "msg_offset"]), f"{table}/{BATCH}{number}")

        batches = list(enumerate(_batches(plan["groups"]), next_batch))
        next_batch += len(batches)
        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(land, [b for b in batches if f"{BATCH}{b[0]}" not in landed]))
