"""Decoders against the plain-Python decoder, on the test tables and on
hand-written messages (made up for the test) that cover every shape rule."""

from __future__ import annotations

import datetime as dt

import pytest
from table_files import read_table
from pyspark.sql import functions as F

import plain_decode as R
from repolens.operators import decode
from repolens.schemas import TOPIC_RECORD

FEEDS = [
    ("commit_feed", decode.decode_commit_feed, R.decode_commit),
    ("content_feed", decode.decode_content_feed, R.decode_content),
    ("language_feed", decode.decode_language_feed, R.decode_language),
]


def _normal(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
    if isinstance(value, list):
        return [tuple(v.values()) if isinstance(v, dict) else v for v in value]
    return value


def _compare(got_rows, expected_rows):
    got = {(r["msg_partition"], r["msg_offset"]): r for r in got_rows}
    assert len(got) == len(expected_rows)
    for exp in expected_rows:
        row = got[(exp["msg_partition"], exp["msg_offset"])]
        for column, value in exp.items():
            assert _normal(row[column]) == value, (column, row, exp)
        if exp["corrupt"]:
            nulls = {k: v for k, v in row.items() if k not in ("msg_partition", "msg_offset", "corrupt")}
            assert all(v is None for v in nulls.values()), row


@pytest.mark.parametrize("feed,decoder,expected", FEEDS)
def test_decoders_match_plain_python(spark, data_dir, feed, decoder, expected):
    raw = spark.read.parquet(f"{data_dir}/{feed}.parquet")
    got = [r.asDict(recursive=True) for r in decoder(raw).collect()]
    table = read_table(data_dir, feed)
    want = [expected(p, o, v) for p, o, v in zip(table["msg_partition"], table["msg_offset"], table["value"])]
    _compare(got, want)


# Invented messages covering both commit shapes and the dirty cases.
ODD_COMMITS = [
    b'{"commit":"c1","parent":[],"repo_name":["acme/api","fork/api"],"author":{"name":"ana","time_sec":"1704067200"},"committer":{"name":"ana"}}',
    b'{"commit":"c2","parent":"c1","repo_name":"acme/api","author":[{"name":"bo","time_sec":1704153600,"tz_offset":-300}],"commiter":[{"name":"cy"}]}',
    b'{"commit":"c3","repo_name":"acme/api","author":{"name":"ana","time_sec":-5,"date":"2024-01-08 00:00:00 UTC"}}',
    b'{"commit":"c4","repo_name":"acme/api","author":{"name":"ana","time_sec":999999999999,"date":"2024-01-09 10:11:12"}}',
    b'{"commit":"c5","repo_name":[],"author":{"name":"ana"}}',
    b'{"commit":7,"repo_name":null,"author":"nobody","parent":[null,"x"]}',
    b'\xef\xbb\xbf{"commit":"bom"}',
    b'{"commit":"trailing"} x',
    b'{"tree"="mangled"}',
    b'{"commit":"cut',
    b"null",
    b"[1,2]",
    b"",
    b'{"commit":"bad \xff utf8"}',
    b'  {"commit":"spaced","message":" hi\\r\\n"}  ',
    None,
]

ODD_CONTENTS = [
    b'{"id":"f1","sample_repo_name":"acme/api","size":"3","content":"a\\nb","binary":false,"copies":4}',
    b'{"id":"f2","sample_repo_name":"acme/api","size":3000000000,"binary":true,"copies":"1"}',
    b'{"id":"f3","sample_repo_name":"acme/web","size":"n/a","content":""}',
    b'{"id":"f4","sample_repo_name":"acme/web","size":"12.5","copies":1.0}',
    b'{"id":"f5","sample_repo_name":"acme/web","size":"-7","sample_mode":"33188"}',
    b'{"id":"f6","size":"99999999999999999999"}',
]

ODD_LANGUAGES = [
    b'{"repo_name":"acme/api","language":[{"name":"Zig","bytes":"5"},{"name":null,"bytes":7},{"bytes":"x"}]}',
    b'{"repo_name":"acme/web","language":[]}',
    b'{"repo_name":"acme/docs"}',
    b'{"repo_name":"acme/docs","language":null}',
    b'{"repo_name":"acme/x","language":[1, "Go"]}',
]


def _messages(spark, values):
    rows = [(i, 0, dt.datetime(2025, 2, 1), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.mark.parametrize(
    "values,decoder,expected",
    [
        (ODD_COMMITS, decode.decode_commit_feed, R.decode_commit),
        (ODD_CONTENTS, decode.decode_content_feed, R.decode_content),
        (ODD_LANGUAGES, decode.decode_language_feed, R.decode_language),
    ],
)
def test_decoders_on_invented_messages(spark, values, decoder, expected):
    got = [r.asDict(recursive=True) for r in decoder(_messages(spark, values)).collect()]
    want = [expected(0, i, v) for i, v in enumerate(values)]
    trailing = next(i for i, v in enumerate(values) if v == b'{"commit":"trailing"} x') if values is ODD_COMMITS else None
    if trailing is not None:
        # Text after the closing brace makes the message invalid.
        assert want[trailing]["corrupt"] is True
    _compare(got, want)


def test_commit_time_rules(spark):
    rows = {r["commit"]: r for r in decode.decode_commit_feed(_messages(spark, ODD_COMMITS)).collect()}
    assert rows["c1"]["commit_ts"] == dt.datetime(2024, 1, 1)
    assert rows["c3"]["commit_ts"] == dt.datetime(2024, 1, 8)
    assert rows["c4"]["commit_ts"] == dt.datetime(2024, 1, 9, 10, 11, 12)
    assert rows["c2"]["tz_offset"] == -300 and rows["c2"]["committer_name"] == "cy"
    assert rows["c1"]["repo_names"] == ["acme/api", "fork/api"]
    assert rows["c5"]["repo_name"] is None and rows["c5"]["repo_names"] == []


def test_decoding_parses_each_message_once(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/commit_feed.parquet")
    rows = decode.commit_rows(decode.decode_commit_feed(raw)).filter(F.col("commit_ts").isNotNull())
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_decoders_produce_the_declared_schemas(spark, small_dir):
    from repolens.schemas import DECODED_COMMIT, DECODED_CONTENT, DECODED_LANGUAGE

    for feed, decoder, schema in (
        ("commit_feed", decode.decode_commit_feed, DECODED_COMMIT),
        ("content_feed", decode.decode_content_feed, DECODED_CONTENT),
        ("language_feed", decode.decode_language_feed, DECODED_LANGUAGE),
    ):
        got = decoder(spark.read.parquet(f"{small_dir}/{feed}.parquet")).schema
        assert [(f.name, f.dataType.simpleString()) for f in got.fields] == [
            (f.name, f.dataType.simpleString()) for f in schema.fields
        ], feed
