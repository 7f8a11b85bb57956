"""Streams with state of their own: changes of leader, files that wait for their
commits, and landed tables that are merged while their stream goes on."""

from __future__ import annotations

import collections
import os

import plain_decode as R
import pytest
from pyspark.sql import functions as F
from table_files import read_table

from repolens import storage
from repolens.jobs import streams
from repolens.operators.decode import decode_commit_feed
from repolens.operators.facts import commit_facts
from repolens.sources.topics import Topic, read_topic, run_until_caught_up
from repolens.streaming import compaction
from repolens.streaming.compaction import compact, read_compacted
from repolens.streaming.feeds import land_table
from repolens.streaming.file_feed import file_facts, land_file_changes
from repolens.streaming.leaders import COUNTS, leader_changes, run_leader_report


def in_pieces(rows, folder, pieces, *order):
    """Writes ``rows`` as files that follow each other in ``order``."""
    ordered = rows.orderBy(*order).collect()
    step = -(-len(ordered) // pieces)
    for i in range(pieces):
        part = rows.sparkSession.createDataFrame(ordered[i * step : (i + 1) * step], rows.schema)
        storage.write_batch_once(part.coalesce(1), f"{folder}/write-{i:03d}")


def plain_changes(data_dir):
    t = read_table(data_dir, "commit_feed")
    counts, leaders, found = collections.defaultdict(collections.Counter), {}, []
    for _, p, o, value in sorted(zip(t["msg_ts"], t["msg_partition"], t["msg_offset"], t["value"], strict=True), key=lambda r: r[:3]):
        commit = R.decode_commit(p, o, value)
        repo = commit.get("repo_name")
        if repo is None:
            continue
        authors = counts[repo]
        authors[commit.get("author_name")] += 1
        leader = min(authors, key=lambda a: (-authors[a], a is None, a or ""))
        if repo not in leaders or leaders[repo] != leader:
            found.append((p, o, repo, leader, authors[leader], leaders.get(repo)))
            leaders[repo] = leader
    return found


def test_leader_changes(spark, data_dir):
    found = [tuple(r) for r in streams.stream_leader_changes(spark, data_dir).collect()]
    assert collections.Counter(found) == collections.Counter(plain_changes(data_dir))


def test_leader_changes_do_not_depend_on_batches(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("repolens.streaming.leaders.SNAPSHOT_EVERY", 2)
    topic = Topic.folder(str(tmp_path / "topic"))
    in_pieces(spark.read.parquet(f"{small_dir}/commit_feed.parquet"), topic.path, 5, "msg_ts", "msg_partition", "msg_offset")
    for _ in range(2):
        commits = decode_commit_feed(read_topic(spark, topic, max_files_per_trigger=1), keep=["msg_ts"])
        run_until_caught_up(run_leader_report(commits, *[str(tmp_path / n) for n in ("report", "state", "ck")]))
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.select("batch").distinct().count() == 5
    columns = ["msg_partition", "msg_offset", "repo_name", "author_name", "commits", "previous_author"]
    assert sorted(map(tuple, report.select(columns).collect())) == sorted(plain_changes(small_dir))


def test_leader_report_decodes_each_commit_once(spark, small_dir, tmp_path, monkeypatch):
    seen = []

    def noting(batch, counts):
        cached = [r.numCachedPartitions() == r.numPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()]
        seen.append((sorted(batch.columns), batch.storageLevel.useMemory and any(cached)))
        return leader_changes(batch, counts)

    monkeypatch.setattr("repolens.streaming.leaders.leader_changes", noting)
    streams.stream_leader_changes(spark, small_dir, run=str(tmp_path))
    assert seen == [(["author_name", "msg_offset", "msg_partition", "msg_ts", "repo_name"], True)]


def test_leader_changes_of_odd_rows(spark):
    # Made-up commits: without an author, without a repository, repeated, and without a time.
    rows = [(1, "r", None), (2, "r", "b"), (2, "r", "b"), (3, None, "b"), (7200, "r", "a"), (7201, "r", "a"), (7202, "r", "a"), (None, "s", "c"), (5, "s", "a")]
    commits = spark.createDataFrame([(0, i, *r) for i, r in enumerate(rows)], "msg_partition int, msg_offset long, seconds long, repo_name string, author_name string")
    commits = commits.withColumn("msg_ts", F.timestamp_seconds("seconds"))
    found = leader_changes(commits, spark.createDataFrame([], COUNTS)).collect()
    assert sorted(map(tuple, found)) == [(0, 0, "r", None, 1, None), (0, 1, "r", "b", 1, None), (0, 5, "r", "a", 2, "b"), (0, 8, "s", "a", 1, None)]


def plain_file_facts(data_dir):
    t = read_table(data_dir, "commit_feed")
    first = {}
    for p, o, value in sorted(zip(t["msg_partition"], t["msg_offset"], t["value"], strict=True), key=lambda r: r[:2]):
        commit = R.decode_commit(p, o, value)
        first.setdefault((commit.get("repo_name"), commit.get("commit")), commit.get("author_name"))
    t = read_table(data_dir, "commit_files")
    rows = set(zip(t["repo_name"], t["path"], t["commit"], strict=True))
    return {(r, p, c): first[r, c] for r, p, c in rows if r is not None and p is not None and (r, c) in first}


def test_file_feed(spark, data_dir):
    found = streams.file_feed_job(spark, data_dir).collect()
    assert {(r.repo_name, r.path, r.commit): r.author_name for r in found} == plain_file_facts(data_dir)
    assert len(found) == len(plain_file_facts(data_dir))


@pytest.mark.parametrize("late", ["files", "commits"])
def test_files_and_commits_wait_for_each_other(spark, small_dir, tmp_path, late):
    tables = {n: spark.read.parquet(f"{small_dir}/{t}.parquet") for n, t in (("files", "commit_files"), ("commits", "commit_feed"))}
    for first in (True, False):  # all rows of one side come first, the other side comes in two parts
        for name, rows in tables.items():
            now = (F.xxhash64(rows.columns[-1]) % 2 == 0) == F.lit(first) if name == late else F.lit(first)
            rows.filter(now).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        files = spark.readStream.schema(tables["files"].schema).parquet(str(tmp_path / "files"))
        commits = decode_commit_feed(read_topic(spark, Topic.folder(str(tmp_path / "commits"))))
        run_until_caught_up(land_file_changes(files, commits, str(tmp_path / "table"), str(tmp_path / "ck")))
    found = file_facts(spark.read.parquet(str(tmp_path / "table"))).collect()
    assert {(r.repo_name, r.path, r.commit): r.author_name for r in found} == plain_file_facts(small_dir)


def test_compaction_between_batches(spark, small_dir, tmp_path, monkeypatch):
    topic, table = Topic.folder(str(tmp_path / "topic")), str(tmp_path / "table")
    messages = spark.read.parquet(f"{small_dir}/commit_feed.parquet")
    expected = collections.Counter(map(tuple, commit_facts(decode_commit_feed(messages)).collect()))
    landed = 0
    for i, most in enumerate((100, 60, 60)):
        in_pieces(messages.filter(F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(3)) == i), str(tmp_path / "topic" / f"t{i}"), 6, "msg_offset")
        facts = commit_facts(decode_commit_feed(read_topic(spark, topic, max_files_per_trigger=1)))
        run_until_caught_up(land_table(facts, table, str(tmp_path / "ck")))
        landed = read_compacted(spark, table).count()
        with monkeypatch.context() as patched:  # a run that stops changes nothing
            patched.setattr(compaction, "write_batch_once", lambda *_: None)
            compact(spark, table, most)
        assert read_compacted(spark, table).count() == landed
        compact(spark, table, most)
        compact(spark, table, most)
        assert read_compacted(spark, table).count() == landed
    rows = read_compacted(spark, table)
    assert collections.Counter(map(tuple, rows.collect())) == expected
    sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 100 and len(sizes) <= 1 + 2 * landed / 60
    assert not os.path.exists(f"{table}/pack-000000000")
