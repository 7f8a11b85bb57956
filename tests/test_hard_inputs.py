"""Messages and histories of unusual size or shape."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from repolens.operators.decode import decode_commit_feed, decode_content_feed, is_decodable
from repolens.operators.graph import longest_root_distance
from repolens.plans.quality import bad_messages
from repolens.sources.topics import refuse_fresh_checkpoint
from repolens.storage import write_once


def messages(spark, values):
    rows = [(0, i, bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, value binary")


def test_large_file_is_kept(spark):
    start, end = '{"id":"a","size":"30000000","sample_repo_name":"o/n","content":"', '"}'
    raw = messages(spark, [start + end]).withColumn(
        "value", F.concat(F.lit(start), F.repeat(F.lit("line\\n"), 5_000_000), F.lit(end)).cast("binary")
    )
    row = decode_content_feed(raw).select("corrupt", "size", F.length("content").alias("n")).first()
    assert (row.corrupt, row["size"], row.n) == (False, 30_000_000, 25_000_000)


def test_text_after_the_object_is_corrupt(spark):
    good = ['{"commit":"a"}', ' {"commit":"a"} \n']
    bad = ['{"commit":"a"}{"commit":"b"}', '{"commit":"a"},"size":5}', '{"commit":"a"} junk }', '{"commit":"a"},{}', '{"commit":"a"}]', "[{}]", "null", ""]
    raw = messages(spark, good + bad)
    found = [r.corrupt for r in decode_commit_feed(raw).orderBy("msg_offset").collect()]
    assert found == [False] * len(good) + [True] * len(bad)
    assert bad_messages(raw).count() == len(bad)


def test_only_json_is_decoded(spark):
    bad = ["{'commit':'a'}", '{"commit":NaN}', '{"size":-Infinity}', '{"size":+INF}', '{"commit":"it\\\'s"}']
    assert bad_messages(messages(spark, bad)).count() == len(bad)


def test_integers_and_names_are_typed_strictly(spark):
    raw = messages(spark, ['{"id":"a","size":"12\\n"}', '{"id":"b","size":"12"}'])
    assert [r["size"] for r in decode_content_feed(raw).orderBy("id").collect()] == [None, 12]
    raw = messages(spark, [json.dumps({"commit": "a", "repo_name": ["a", 5, {"x": 1}]})])
    assert decode_commit_feed(raw).first().repo_names == ["a", None, None]


def test_a_thousand_merges_in_a_row(spark):
    edges, depth = [], 1000
    for i in range(1, depth + 1):
        edges += [(f"m{i}", f"m{i - 1}"), (f"m{i}", f"s{i}"), (f"s{i}", f"m{i - 1}")]
    frame = spark.createDataFrame(edges, "child string, parent string")
    nodes = frame.select(F.explode(F.array("child", "parent")).alias("node")).distinct()
    found = {r.node: r.generation for r in longest_root_distance(nodes, frame).collect()}
    assert len(found) == 2 * depth + 1
    assert all(found[f"m{i}"] == 2 * i + 1 for i in range(depth + 1))


def test_a_cycle_is_an_error(spark):
    frame = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "child string, parent string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    with pytest.raises(ValueError):
        longest_root_distance(nodes, frame)


def test_resuming_before_the_first_commit(spark, tmp_path):
    (tmp_path / "sink").mkdir()
    (tmp_path / "sink" / "part-0.parquet").write_text("left by the stopped first batch")
    with pytest.raises(RuntimeError):
        refuse_fresh_checkpoint(spark, str(tmp_path / "sink"), str(tmp_path / "state"))
    (tmp_path / "state" / "offsets").mkdir(parents=True)
    (tmp_path / "state" / "offsets" / "0").write_text("v1")
    refuse_fresh_checkpoint(spark, str(tmp_path / "sink"), str(tmp_path / "state"))


def test_an_unfinished_table_is_written_again(spark, tmp_path):
    (tmp_path / "t" / "stopped").mkdir(parents=True)
    first = write_once(spark.range(3), str(tmp_path / "t")).count()
    assert (first, write_once(spark.range(9), str(tmp_path / "t")).count()) == (3, 3)


def test_long_messages_decode_like_short_ones(spark, data_dir, monkeypatch):
    raw = spark.read.parquet(f"{data_dir}/content_feed.parquet")
    # Made-up endings that make a message invalid, and a field of the wrong type.
    odd = [b'{"id":"a"} {', b'{"id":"a"},{"end of message":""}', b'[{"id":"a"}]', b' {"id":7,"size":"8","content":"x"}\n', b"{}", None]
    extra = [(i, 99, None, None, v) for i, v in enumerate(odd)]
    raw = raw.unionByName(spark.createDataFrame(extra, raw.schema))
    expected = decode_content_feed(raw).collect()
    flags = raw.select(is_decodable(F.col("value")).alias("ok")).collect()
    monkeypatch.setattr("repolens.functions.json.VARIANT_BYTES", 1)
    assert sorted(decode_content_feed(raw).collect(), key=repr) == sorted(expected, key=repr)
    assert raw.select(is_decodable(F.col("value")).alias("ok")).collect() == flags
