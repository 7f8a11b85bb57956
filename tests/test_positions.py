"""Lasting message positions, bounded batches and the erasure of people."""

from __future__ import annotations

import collections
import os
import re
import threading

import pytest
from pyspark.sql import functions as F

from repolens import storage
from repolens.jobs import landing
from repolens.operators.erasure import erase_people
from repolens.plans.quality import feed_replay_report
from repolens.schemas import TOPIC_RECORD
from repolens.sources.topics import Topic, publish, publish_lines, read_topic, run_until_caught_up, write_topic
from repolens.sources.versions import read_current, replace_table
from repolens.streaming.backlog import _batches, _groups, catch_up
from table_files import read_table


def positions(topic):
    found = collections.defaultdict(list)
    for partition, offset in topic.select("msg_partition", "msg_offset").collect():
        found[partition].append(offset)
    return {p: sorted(o) for p, o in found.items()}


def test_positions_are_unique_across_writes_and_streams(spark, tmp_path):
    topic = Topic.folder(str(tmp_path / "topic"))
    rows = spark.range(100).select(F.col("id").cast("string").cast("binary").alias("value"))
    publish(rows.repartition(4), topic)
    publish(rows.repartition(2), topic)
    source = str(tmp_path / "source")
    rows.write.parquet(source)
    stream = spark.readStream.schema("value binary").parquet(source)
    for _ in range(2):  # the second run has nothing to add
        run_until_caught_up(write_topic(stream, topic, str(tmp_path / "ck")))
    publish(rows.limit(5), topic, name="once")
    publish(rows.limit(5), topic, name="once")
    found = positions(read_topic(spark, topic, stream=False))
    assert sum(map(len, found.values())) == 305
    assert all(offsets == list(range(len(offsets))) for offsets in found.values())


def test_a_file_published_twice_is_reported_as_replay(spark, tmp_path):
    lines = [f'{{"n":{i}}}' for i in range(50)]  # made-up messages
    (tmp_path / "feed.jsonl").write_text("\n".join(lines) + "\n")
    topic = Topic.folder(str(tmp_path / "topic"))
    for _ in range(2):
        publish_lines(spark, str(tmp_path / "feed.jsonl"), topic)
    report = feed_replay_report({"commit": read_topic(spark, topic, stream=False)}).collect()
    assert sorted(r.msg_offset - 50 for r in report) == sorted(r.first_offset for r in report) == list(range(50))


def test_a_stopped_write_is_repeated_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t" / "batch=1")

    def stop(_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        storage.write_batch_once(spark.range(5), path, stop)
    assert not os.path.exists(path)
    assert storage.write_batch_once(spark.range(5), path) and not storage.write_batch_once(spark.range(9), path)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 5


def test_both_commit_topics_on_one(spark, data_dir, tmp_path):
    found = landing.commit_topic_union(spark, data_dir, run=str(tmp_path))
    again = landing.commit_topic_union(spark, data_dir, run=str(tmp_path))
    rows = found.collect()
    assert again.count() == len(rows)
    expected = []
    for source, table in (("commit", "commit_feed"), ("merge", "merge_feed")):
        t = read_table(data_dir, table)
        expected += [(source, p, o, v) for p, o, v in zip(t["msg_partition"], t["msg_offset"], t["value"], strict=True)]
    got = [(r.source, r.source_partition, r.source_offset, None if r.value is None else bytes(r.value)) for r in rows]
    assert collections.Counter(got) == collections.Counter(expected)
    assert all(o == list(range(len(o))) for o in positions(found).values())
    order = sorted(rows, key=lambda r: (r.msg_partition, r.msg_offset))
    for a, b in zip(order, order[1:], strict=False):
        if a.msg_partition == b.msg_partition:
            assert (a.source, a.source_partition, a.source_offset) < (b.source, b.source_partition, b.source_offset)


@pytest.mark.parametrize("most", [1, 3, 10, 1000])
def test_planned_batches_are_bounded_and_complete(most):
    starts, ends = {0: 5, 1: 0, 2: 7, 9: 0}, {0: 60, 1: 1, 2: 7, 9: 400}
    batches = list(_batches(_groups(starts, ends, most)))
    assert max(sum(b - a for _, a, b in batch) for batch in batches) <= most
    taken = [(p, o) for batch in batches for p, a, b in batch for o in range(a, b)]
    assert sorted(taken) == [(p, o) for p in ends for o in range(starts[p], ends[p])]
    assert all(taken.index((p, o)) < taken.index((p, o + 1)) for p, o in taken if (p, o + 1) in taken)


def test_backlog_survives_stops(spark, small_dir, tmp_path, monkeypatch):
    messages = spark.read.parquet(f"{small_dir}/commit_feed.parquet")
    topic, table, checkpoint = Topic.folder(str(tmp_path / "my topic")), str(tmp_path / "table"), str(tmp_path / "ck")
    messages.filter("msg_offset % 7 < 6 and msg_offset < 40").repartition(2).write.parquet(topic.path)
    from repolens.streaming import backlog

    written = []

    def failing(df, path, notes=None):
        if len(written) == 3:
            raise KeyboardInterrupt
        written.append(path)
        return storage.write_batch_once(df, path, notes)

    monkeypatch.setattr(backlog, "write_batch_once", failing)
    with pytest.raises(KeyboardInterrupt):
        catch_up(spark, topic, table, checkpoint, most=15)
    monkeypatch.undo()
    catch_up(spark, topic, table, checkpoint, most=15)
    messages.filter("msg_offset >= 40").write.mode("append").parquet(topic.path)
    for _ in range(2):
        catch_up(spark, topic, table, checkpoint, most=50)
    landed = spark.read.parquet(table)
    assert landed.groupBy("batch").count().agg(F.max("count")).first()[0] <= 50
    wanted = messages.filter("msg_offset >= 40 or msg_offset % 7 < 6")
    assert landed.select(wanted.columns).exceptAll(wanted).isEmpty() and landed.count() == wanted.count()
    rows = sorted(tuple(r) for r in landed.select("msg_partition", "msg_offset", "batch").collect())
    assert all(a[2] <= b[2] for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0])


def test_batches_land_side_by_side(spark, tmp_path, monkeypatch):
    from repolens.streaming import backlog

    topic, table = Topic.folder(str(tmp_path / "topic")), str(tmp_path / "table")
    publish(spark.range(40).select(F.col("id").cast("string").alias("value")).coalesce(1), topic)
    all_four = threading.Barrier(4)

    def meeting(df, path, notes=None):
        if "/batch=" in path:
            all_four.wait(60)
        return storage.write_batch_once(df, path, notes)

    monkeypatch.setattr(backlog, "write_batch_once", meeting)
    catch_up(spark, topic, table, str(tmp_path / "ck"), most=10)
    found = spark.read.parquet(table).select("msg_offset", "batch").collect()
    assert sorted(map(tuple, found)) == [(i, i // 10) for i in range(40)]


def test_erasure(spark):
    # Invented people.
    rows = [
        ("Ann Li", "x@y.example", "bo", "by ANN LI", "a.li@z.example, Ann  Li, xann li"),
        ("cy", " A.Li@Z.example ", "ann li ", None, "a-li@z.example"),
        (None, None, None, "", "Ann Lind"),
        ("Ann", "b@z.example", "Ann", "$1 \\", "none"),
    ]
    commits = spark.createDataFrame(rows, "author_name string, author_email string, committer_name string, subject string, message string")
    erased = erase_people(commits, [("Ann Li", "a.li@z.example")])
    assert list(map(tuple, erased.collect())) == [
        (None, None, "bo", "by [removed]", "[removed], Ann  Li, x[removed]"),
        (None, None, None, None, "a-li@z.example"),
        (None, None, None, "", "[removed]nd"),
        rows[3],
    ]
    assert erase_people(erased, [("Ann Li", "a.li@z.example")]).collect() == erased.collect()


def test_erased_text_is_in_no_file(spark, small_dir, tmp_path):
    name, email = landing.ERASURE_REQUESTS[0]
    before = {(r.msg_partition, r.msg_offset): r for r in landing.author_erasure(spark, small_dir, people=[("nobody at all", "no@one.example")]).collect()}
    rows = landing.author_erasure(spark, small_dir, run=str(tmp_path)).collect()
    assert len(rows) == len(before) and any(r.author_name == name for r in before.values())
    pattern = re.compile(f"{re.escape(email)}|{re.escape(name)}", re.I)
    for r in rows:
        old = before[r.msg_partition, r.msg_offset]
        gone = any((v or "").strip(" ").lower() in (name.lower(), email) for v in (old.author_name, old.author_email))
        assert (r.author_name, r.author_email) == ((None, None) if gone else (old.author_name, old.author_email))
        assert r.message == (old.message and pattern.sub("[removed]", old.message))
    files = [os.path.join(folder, f) for folder, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    texts = spark.read.schema("author_name string, author_email string, committer_name string, subject string, message string").parquet(*files)
    assert texts.filter(F.concat_ws(" ", *texts.columns).rlike(f"(?i){re.escape(name)}")).isEmpty()


def test_versions_of_others_are_kept(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    assert replace_table(spark.range(3), table) == []
    monkeypatch.setattr(storage, "_written", set())  # as in a new process
    assert replace_table(read_current(spark, table).filter("id > 0"), table) == [f"{table}/version=1"]
    assert read_current(spark, table).count() == 2 and os.path.exists(f"{table}/version=1")


def test_empty_topic_has_no_backlog(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD).write.parquet(str(tmp_path / "topic"))
    catch_up(spark, Topic.folder(str(tmp_path / "topic")), str(tmp_path / "table"), str(tmp_path / "ck"))
    assert not (tmp_path / "table").exists()
