"""Feed jobs: topic -> decode -> facts -> (answer topic, Parquet fact table).

Each feed runs as streaming queries that read the topic from the earliest
offset. The fact table is a Parquet file sink: its ``_spark_metadata`` log and
the query's checkpoint together make every message land exactly once, across
stops and restarts. Answer messages go to an optional topic under their own
checkpoint. Every sink has one stable checkpoint folder; a fresh checkpoint
against a sink that already holds data is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repolens.functions.text import physical_lines
from repolens.operators.decode import (
    decode_commit_feed,
    decode_content_feed,
    decode_language_feed,
    is_decodable,
)
from repolens.operators.facts import FACT_BUILDERS, encode_commit_fact
from repolens.schemas import FACT_SCHEMAS
from repolens.sources.topics import (
    Topic,
    apply_trigger,
    read_topic,
    refuse_fresh_checkpoint,
    write_topic,
)

FORMER_COMMIT_NUMBER = "commitNumber"

DECODERS = {
    "commit": decode_commit_feed,
    "content": decode_content_feed,
    "language": decode_language_feed,
}


def answer_messages(feed: str, facts: DataFrame) -> DataFrame:
    """The JSON answer message of each fact, NULL fields omitted. Commit facts
    use the service's compact ``{"repo_name":...,"commit_number":1}`` form."""
    if feed == "commit":
        return facts.select(encode_commit_fact(F.col("repo_name")).alias("value"))
    return facts.select(F.to_json(F.struct(*facts.columns)).alias("value"))


def decode_answer_messages(feed: str, messages: DataFrame) -> DataFrame:
    """Fact rows read back from answer messages (fields absent from a message
    are NULL); the landing side of a two-hop feed. Numbers may be quoted, and
    commit numbers may have their former name ``commitNumber``."""
    schema = FACT_SCHEMAS[feed]
    numbers = {f.name for f in schema if isinstance(f.dataType, T.IntegralType)}
    read = T.StructType([T.StructField(f.name, T.StringType() if f.name in numbers else f.dataType) for f in schema])
    read = read.add(FORMER_COMMIT_NUMBER, T.StringType())
    parsed = messages.select(F.from_json(F.col("value").cast("string"), read).alias("f"))

    def field(name: str) -> Column:
        value = F.col(f"f.{name}")
        return F.coalesce(value, F.col(f"f.{FORMER_COMMIT_NUMBER}")) if name == "commit_number" else value

    return parsed.select(*[field(f.name).try_cast(f.dataType).alias(f.name) if f.name in numbers else field(f.name) for f in schema])


def land_answers(
    spark: SparkSession,
    feed: str,
    answers: Topic,
    table: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """The landing half of a two-hop feed: reads fact messages from an answer
    topic and appends them to a Parquet table. Commit answer messages carry
    only the repository and the marker, so the other commit fact columns land
    as NULL."""
    messages = read_topic(spark, answers, stream=True)
    return land_table(decode_answer_messages(feed, messages), table, checkpoint, trigger)


def land_table(
    facts: DataFrame, table: str, checkpoint: str, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Appends a stream of facts to an unpartitioned Parquet table."""
    refuse_fresh_checkpoint(facts.sparkSession, table, checkpoint)
    writer = (
        facts.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return apply_trigger(writer, trigger).start()


def quarantined(feed: str, raw: DataFrame) -> DataFrame:
    """The undecodable messages of a feed stream, as quarantine rows."""
    return raw.filter(~is_decodable(F.col("value"))).select(
        F.lit(feed).alias("feed"), "msg_partition", "msg_offset", F.col("value").alias("raw")
    )


@dataclass(frozen=True)
class FeedRun:
    """Where one feed job keeps its outputs; all paths are on shared storage."""

    table: str
    checkpoint: str
    answers: Topic | None = None
    lines_table: str | None = None
    quarantine: str | None = None

    def sink_checkpoint(self, sink: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{sink}"


def line_facts(contents: DataFrame) -> DataFrame:
    """(repo_name, lines) per decoded content message: the physical line count
    of its content, for answering line questions from landed tables."""
    return contents.select(
        "repo_name", physical_lines(F.col("content"), F.col("binary")).alias("lines")
    )


def run_feed(
    spark: SparkSession,
    feed: str,
    source: Topic,
    run: FeedRun,
    trigger: str | None = "availableNow",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Starts the feed job of ``feed`` ('commit', 'content' or 'language'):
    facts land in ``run.table``; answer messages go to ``run.answers`` when
    given; for contents, line counts land in ``run.lines_table`` when given;
    undecodable messages are copied, bytes unchanged, to ``run.quarantine``
    when given, while their NULL facts keep the fact table one row per message.
    A micro-batch takes at most ``max_offsets_per_trigger`` messages of a Kafka
    topic, or ``max_files_per_trigger`` files of a folder topic.
    Returns the started queries (see
    :func:`repolens.sources.topics.run_until_caught_up`)."""
    raw = read_topic(spark, source, stream=True, max_files_per_trigger=max_files_per_trigger, max_offsets_per_trigger=max_offsets_per_trigger)
    decoded = DECODERS[feed](raw)
    facts = FACT_BUILDERS[feed](decoded)
    queries = [land_table(facts, run.table, run.sink_checkpoint("table"), trigger)]
    if run.answers is not None:
        queries.append(
            write_topic(answer_messages(feed, facts), run.answers, run.sink_checkpoint("answers"), trigger)
        )
    if run.quarantine is not None:
        queries.append(
            land_table(quarantined(feed, raw), run.quarantine, run.sink_checkpoint("quarantine"), trigger)
        )
    if feed == "content" and run.lines_table is not None:
        queries.append(
            land_table(line_facts(decoded), run.lines_table, run.sink_checkpoint("lines"), trigger)
        )
    return queries
