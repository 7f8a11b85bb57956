"""Topics: Kafka, or a folder of Parquet topic records.

A :class:`Topic` names either a Kafka topic (bootstrap servers and topic
name) or a folder holding topic records (``msg_offset, msg_partition, msg_ts,
key, value``) that Spark's own file source and sink read and write. Only the
reader and writer options differ; every job downstream sees the same columns.

A folder topic keeps each write (a batch, or a micro-batch of a stream) in a
subfolder of its own, which appears when it is complete. Every message has a
lasting position: a write continues each partition where the one before ended.
One job at a time may write to a folder topic; any number may read it.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repolens.schemas import HEADERS, TOPIC_RECORD
from repolens.storage import has_entries, list_names, path_exists, read_notes, write_batch_once

COMPRESSION = "snappy"
#: Subfolders of a folder topic that hold one write each start like this.
WRITE = "write-"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives. Use :meth:`kafka` or :meth:`folder` to build one."""

    name: str
    servers: str | None = None
    path: str | None = None
    file_filter: str | None = None
    chosen: tuple[str, ...] = ()

    @classmethod
    def kafka(cls, servers: str, name: str) -> Topic:
        """A Kafka topic on the given bootstrap servers."""
        return cls(name=name, servers=servers)

    @classmethod
    def folder(cls, path: str, file_filter: str | None = None) -> Topic:
        """A folder of Parquet topic records; ``file_filter`` is an optional glob
        on file names (for example ``commit_feed.parquet``)."""
        return cls(name=path.rstrip("/").rsplit("/", 1)[-1], path=path, file_filter=file_filter)

    @classmethod
    def files(cls, paths: Sequence[str]) -> Topic:
        """Chosen files of a folder topic, for batch reads."""
        return cls(name="files", chosen=tuple(paths))

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def _from_kafka(df: DataFrame, headers: bool) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"),
        "key",
        "value",
        *["headers"] * headers,
    )


def read_topic(
    spark: SparkSession,
    topic: Topic,
    stream: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    headers: bool = False,
) -> DataFrame:
    """Every message of ``topic`` from the earliest offset, with its position
    and time: ``msg_offset, msg_partition, msg_ts, key, value``, and with its
    ``headers`` when asked for.

    ``stream=True`` returns a streaming DataFrame; the per-trigger limits bound
    the size of each micro-batch."""
    if topic.is_kafka:
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        if stream and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _from_kafka(reader.option("includeHeaders", headers).load(), headers)
    reader = (spark.readStream if stream else spark.read).schema(T.StructType([*TOPIC_RECORD, *[HEADERS] * headers]))
    if topic.chosen:
        return reader.parquet(*topic.chosen)
    if topic.file_filter:
        reader = reader.option("pathGlobFilter", topic.file_filter)
    else:
        reader = reader.option("recursiveFileLookup", True)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path)


# monotonically_increasing_id() holds the row's number within its task in these bits.
_ROW_IN_TASK = (1 << 33) - 1


def _ends(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """The next free offset of each partition of a folder topic."""
    names = sorted(list_names(spark, topic.path)) if path_exists(spark, topic.path) else []
    writes = [n for n in names if n.startswith(WRITE)]
    if writes:
        return {int(p): end for p, end in json.loads(read_notes(spark, f"{topic.path}/{writes[-1]}")).items()}
    if any(n.endswith(".parquet") for n in names):  # captured messages
        captured = read_topic(spark, topic, stream=False)
        return {r[0]: r[1] + 1 for r in captured.groupBy("msg_partition").agg(F.max("msg_offset")).collect()}
    return {}


def _append(rows: DataFrame, topic: Topic, name: str) -> None:
    """Appends ``value`` (and optional ``key`` and ``headers``) of each row to a
    folder topic as the write ``name``, unless the topic has that write. Each
    task writes one partition, in the order of its rows."""
    spark = rows.sparkSession
    names = list_names(spark, topic.path) if path_exists(spark, topic.path) else []
    if any(n.startswith(WRITE) and n.endswith(f".{name}") for n in names):
        return
    ends = _ends(spark, topic)
    first = F.array(*[F.lit(ends.get(p, 0)).cast("long") for p in range(max(ends, default=-1) + 1)]).cast("array<long>")
    task = F.spark_partition_id()

    def given(column: str, kind: T.DataType) -> Column:
        return (F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(column)

    messages = rows.select(
        (F.coalesce(F.get(first, task), F.lit(0)) + F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_TASK))).alias("msg_offset"),
        task.alias("msg_partition"),
        F.current_timestamp().alias("msg_ts"),
        given("key", T.BinaryType()),
        given("value", T.BinaryType()),
        given("headers", HEADERS.dataType),
    )

    def new_ends(written: DataFrame) -> str:
        added = {r[0]: r[1] + 1 for r in written.groupBy("msg_partition").agg(F.max("msg_offset")).collect()}
        return json.dumps(ends | added)

    number = sum(n.startswith(WRITE) for n in names)
    write_batch_once(messages, f"{topic.path}/{WRITE}{number:09d}.{name}", new_ends)


def refuse_fresh_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Raises when ``checkpoint`` has never planned a batch but the sink
    folder already holds data: a new checkpoint would restart batch numbering
    and the sink's log would silently skip the first batches."""
    fresh = not has_entries(spark, f"{checkpoint.rstrip('/')}/offsets")
    if fresh and has_entries(spark, sink_path, ignore_hidden=False):
        raise RuntimeError(
            f"sink {sink_path} already holds data but checkpoint {checkpoint} is new; "
            "resume with the sink's own checkpoint or write to an empty folder"
        )


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Sets the trigger: "availableNow" (process what is there, then stop),
    "once", a processing interval such as "10 seconds", or None for the default."""
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def write_topic(
    stream: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: str | None = "availableNow",
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends a stream of ``value`` (and optional ``key`` and ``headers``) rows to ``topic``
    under one checkpoint. The folder transport is exactly-once; Kafka is
    at-least-once, so a restart may repeat some messages there. A new
    checkpoint publishes the whole stream again, at new positions."""
    if topic.is_kafka:
        key = F.col("key") if "key" in stream.columns else F.lit(None).cast("binary")
        writer = (
            stream.select(key.alias("key"), F.col("value").cast("binary").alias("value"), *["headers"] * ("headers" in stream.columns))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("kafka.compression.type", COMPRESSION)
        )
    else:
        writer_id = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]
        writer = stream.writeStream.foreachBatch(lambda rows, batch: _append(rows, topic, f"{writer_id}-{batch}"))
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def publish_lines(spark: SparkSession, lines_path: str, topic: Topic) -> None:
    """Publishes every line of a text file (or folder of text files) unchanged
    as one message with a NULL key, Snappy-compressed. Publishing twice sends
    every line twice; line order across topic partitions is not kept."""
    publish(spark.read.option("lineSep", "\n").text(lines_path), topic)


def publish(rows: DataFrame, topic: Topic, name: str | None = None, order: Sequence[str] = ()) -> None:
    """Appends the ``value`` of every row to ``topic`` as one message with a NULL
    key, Snappy-compressed; a column ``headers`` goes with it. ``order`` names
    columns in whose order the messages of each partition are to stand.

    Publishing twice appends every message twice, unless both calls have the same
    ``name``: a folder topic takes such a write once, so that a stopped job can
    be run again."""
    messages = rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    messages = messages.select(F.col("value").cast("binary").alias("value"), *["headers"] * ("headers" in rows.columns))
    if topic.is_kafka:
        (
            messages.withColumn("key", F.lit(None).cast("binary"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("kafka.compression.type", COMPRESSION)
            .save()
        )
        return
    _append(messages, topic, name or uuid.uuid4().hex)


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Waits for streaming queries started with the ``availableNow`` trigger to
    finish, re-raising the first failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
