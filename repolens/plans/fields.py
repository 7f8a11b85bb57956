"""Which fields and types of values the messages of the feeds really hold, to
notice a change of format before decoded columns turn into nulls.

Messages nest to any depth, which no fixed list of columns follows, so tasks walk
through them in Python. A task hands on one row for each field, not one for each
message."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.json import message_text
from repolens.operators.decode import is_decodable

#: Fields that a task counts before it hands them on; invented names don't fill its memory.
FIELDS_HELD = 100_000
ELEMENT = "[]"
FOUND = "path string, type string, messages long, first_us long, last_us long"


def field_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each place in the messages of a feed and each type of value
    found there: ``feed, path, type``, the number of ``messages`` with such a
    value, and the times of the first and last of them.

    ``path`` has the names of the fields from the top down, joined by dots, with
    ``[]`` for the elements of an array. Types are 'string', 'integer' (written
    without fraction or exponent, however large), 'fraction', 'boolean', 'null',
    'object' and 'array'. Messages that can't be decoded are left out."""
    reports = [_fields(raw).select(F.lit(feed).alias("feed"), "*") for feed, raw in feeds.items()]
    found = reports[0]
    for report in reports[1:]:
        found = found.unionByName(report)
    return found.groupBy("feed", "path", "type").agg(
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first_us")).alias("first_ts"),
        F.timestamp_micros(F.max("last_us")).alias("last_ts"),
    )


def _fields(raw: DataFrame) -> DataFrame:
    """Counts of the fields in messages, several rows for one field."""
    kinds = {dict: "object", list: "array", str: "string", int: "integer", float: "fraction", bool: "boolean", type(None): "null"}

    def places(message: str) -> set[tuple[str, str]]:
        found = set()
        # Numbers are only told apart, so none is too long to read.
        waiting = [(None, json.loads(message, parse_int=lambda _: 0, parse_float=lambda _: 0.0))]
        while waiting:
            above, value = waiting.pop()
            for name, inner in value.items() if isinstance(value, dict) else ((ELEMENT, v) for v in value):
                path = name if above is None else f"{above}.{name}"
                found.add((path, kinds[type(inner)]))
                if isinstance(inner, dict | list):
                    waiting.append((path, inner))
        return found

    def rows(counts: dict) -> pa.RecordBatch:
        # A name may hold half of a surrogate pair, which UTF-8 can't.
        columns = [[path.encode("utf-8", "replace").decode() for path, _ in counts], [kind for _, kind in counts], *zip(*counts.values(), strict=True)]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["path", "type", "messages", "first_us", "last_us"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[int, int, int]] = {}
        for batch in batches:
            for message, time in zip(batch.column("message"), batch.column("time").to_pylist(), strict=True):
                for place in places(message.as_py()):
                    n, first, last = counts.get(place, (0, time, time))
                    counts[place] = n + 1, min(first, time), max(last, time)
                if len(counts) >= FIELDS_HELD:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    valid = raw.filter(is_decodable(F.col("value")))
    return valid.select(message_text(F.col("value")).alias("message"), F.unix_micros("msg_ts").alias("time")).mapInArrow(count, FOUND)


# Reference SQL (DuckDB) for the report, for fields whose names hold no dots, quotes or brackets.
FIELD_REPORT_SQL = """WITH messages AS (
    SELECT 'commit' AS feed, msg_partition, msg_offset, msg_ts, value FROM commit_feed
    UNION ALL SELECT 'content', msg_partition, msg_offset, msg_ts, value FROM content_feed
    UNION ALL SELECT 'language', msg_partition, msg_offset, msg_ts, value FROM language_feed
), docs AS (
    SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS doc FROM messages
), places AS (
    SELECT DISTINCT feed, msg_partition, msg_offset, msg_ts,
        replace(regexp_replace(substr(fullkey, 3), '\\[[0-9]+\\]', '.[]', 'g'), '"', '') AS path,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'fraction' ELSE lower(type) END AS type
    FROM docs, json_tree(docs.doc) WHERE json_type(doc) = 'OBJECT' AND fullkey <> '$'
)
SELECT feed, path, type, count(*) AS messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts FROM places GROUP BY ALL"""
