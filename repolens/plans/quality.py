"""Feed hygiene: undecodable messages for quarantine, and replayed messages
left behind by producer restarts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.decode import is_decodable


def _tagged(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The topic records of several feeds in one DataFrame with a ``feed`` tag."""
    frames = [
        raw.select(F.lit(name).alias("feed"), "msg_partition", "msg_offset", "value")
        for name, raw in feeds.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def bad_messages(raw: DataFrame) -> DataFrame:
    """Messages of one feed whose value is NULL or not UTF-8 text forming
    exactly one JSON object; the complement of what the decoders accept."""
    return raw.filter(~is_decodable(F.col("value")))


def bad_message_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every undecodable message of the given feeds (name -> topic records),
    with its bytes unchanged. Replays appear once per occurrence."""
    return bad_messages(_tagged(feeds)).select(
        "feed", "msg_partition", "msg_offset", F.col("value").alias("raw")
    )


def feed_replay_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Messages whose value repeats, byte for byte, an earlier message of the
    same feed and partition, with the offset of the first occurrence.

    Values are grouped by a SHA-256 fingerprint plus their length: the first
    offset of each distinct value is found with a partial-then-final aggregate
    (a hot value costs one row per task), then joined back to the messages.
    """
    messages = _tagged(feeds).filter(F.col("value").isNotNull()).select(
        "feed",
        "msg_partition",
        "msg_offset",
        F.sha2(F.col("value"), 256).alias("_digest"),
        F.octet_length("value").alias("_len"),
    )
    keys = ["feed", "msg_partition", "_digest", "_len"]
    firsts = messages.groupBy(*keys).agg(
        F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("_copies")
    ).filter(F.col("_copies") > 1)
    return (
        messages.join(firsts, keys)
        .filter(F.col("msg_offset") > F.col("first_offset"))
        .select("feed", "msg_partition", "msg_offset", "first_offset")
    )


# Reference SQL (DuckDB) for the reports above, over the captured topic tables.
_ALL_MESSAGES = """SELECT 'commit' AS feed, msg_partition, msg_offset, value FROM commit_feed
    UNION ALL SELECT 'content', msg_partition, msg_offset, value FROM content_feed
    UNION ALL SELECT 'language', msg_partition, msg_offset, value FROM language_feed"""

BAD_MESSAGE_REPORT_SQL = f"""WITH messages AS ({_ALL_MESSAGES})
SELECT feed, msg_partition, msg_offset, value AS raw FROM messages
WHERE json_type(TRY_CAST(TRY(decode(value)) AS JSON)) IS DISTINCT FROM 'OBJECT'"""

FEED_REPLAY_REPORT_SQL = f"""WITH messages AS ({_ALL_MESSAGES}), firsts AS (
    SELECT feed, msg_partition, msg_offset, value,
           min(msg_offset) OVER (PARTITION BY feed, msg_partition, value) AS first_offset
    FROM messages WHERE value IS NOT NULL
)
SELECT feed, msg_partition, msg_offset, first_offset FROM firsts WHERE msg_offset > first_offset"""
