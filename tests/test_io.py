"""File sources and sinks: exact round trips on small rows built by the test,
including odd ones (Unicode, CR, empty lines, NULL fields, broken JSON)."""

from __future__ import annotations

import collections
import os
import uuid

import pytest
from pyspark.sql import functions as F

from repolens.jobs import files as file_jobs
from repolens.sources import files
from repolens.sources.topics import Topic, publish_lines, read_topic, run_until_caught_up
from repolens.operators.decode import decode_commit_records
from repolens.schemas import TOPIC_RECORD

# Invented lines for the test: valid objects, an escaped and a raw CR (raw
# control characters make JSON invalid), Unicode, an empty line, broken JSON,
# a non-object and a leading byte-order mark.
LINES = [
    '{"commit":"a1","tree":"t1","subject":"fix ✓ 修复"}',
    '{"commit":"a2","tree":7,"subject":"carriage\\rreturn"}',
    '{"commit":"raw","subject":"carriage\rreturn"}',
    "",
    '{"commit":"a3"',
    "null",
    "﻿" + '{"commit":"bom"}',
    '{"commit":"a1","tree":"t1","subject":"fix ✓ 修复"}',
]


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))


def test_scan_text_keeps_every_line(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex, "lines.jsonl")
    _write_lines(path, LINES)
    got = collections.Counter(r.value for r in files.scan_text(spark, path).collect())
    assert got == collections.Counter(LINES)


def test_scan_json_flags_broken_lines(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex, "lines.jsonl")
    _write_lines(path, LINES)
    got = collections.Counter(tuple(r) for r in files.scan_json(spark, path).collect())
    assert got == collections.Counter(
        {
            ("a1", "t1", "fix ✓ 修复", False): 2,
            ("a2", None, "carriage\rreturn", False): 1,
            (None, None, None, True): 4,
        }
    )


def test_append_json_twice_doubles_rows(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    # Made-up rows, with a NULL in each column and non-ASCII text.
    rows = [("acme/api", "c1"), (None, "c2"), ("ünï/cødé", None)]
    df = spark.createDataFrame(rows, "repo_name string, commit string")
    files.append_json(df, folder)
    files.append_json(df, folder)
    back = files.read_json(spark, folder, "repo_name string, commit string")
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(rows * 2)


def test_avro_export_round_trip(spark, scratch):
    # Invented commits in both shapes.
    values = [
        b'{"commit":"c1","tree":"t","parent":["p1","p2"],"repo_name":["acme/api","fork/api"],'
        b'"author":{"name":"ana","time_sec":"1704067200","tz_offset":"60","date":"2024-01-01 00:00:00 UTC"},'
        b'"committer":{"name":"bo"},"subject":"s","message":"m\\n"}',
        b'{"commit":"c2","parent":"c1","repo_name":"acme/api","author":[{"name":"cy","time_sec":12,"tz_offset":-300}]}',
        b"{broken",
    ]
    raw = spark.createDataFrame([(i, 0, None, None, v) for i, v in enumerate(values)], TOPIC_RECORD)
    folder = os.path.join(scratch, uuid.uuid4().hex)
    files.export_avro(decode_commit_records(raw), folder)
    back = {r.commit: r for r in files.read_avro(spark, folder).collect()}
    assert set(back) == {"c1", "c2"}
    c1, c2 = back["c1"], back["c2"]
    assert c1.parent == ["p1", "p2"] and c1.repo_name == "acme/api"
    assert tuple(c1.author) == ("ana", None, "1704067200", "60", "2024-01-01 00:00:00 UTC")
    assert tuple(c1.committer) == ("bo", None, None, None, None)
    assert c2.parent == ["c1"] and tuple(c2.author) == ("cy", None, "12", "-300", None)
    assert c2.committer is None


def test_publish_lines_sends_each_line(spark, scratch):
    base = os.path.join(scratch, uuid.uuid4().hex)
    _write_lines(os.path.join(base, "lines.jsonl"), LINES)
    topic = Topic.folder(os.path.join(base, "topic"))
    publish_lines(spark, os.path.join(base, "lines.jsonl"), topic)
    publish_lines(spark, os.path.join(base, "lines.jsonl"), topic)
    back = read_topic(spark, topic, stream=False)
    assert back.filter(F.col("key").isNotNull()).count() == 0
    values = collections.Counter(bytes(r.value).decode("utf-8") for r in back.collect())
    assert values == collections.Counter(LINES * 2)


def test_spool_picks_up_each_file_once(spark, scratch):
    base = os.path.join(scratch, uuid.uuid4().hex)
    incoming = os.path.join(base, "incoming")
    expected = collections.Counter()
    for number in range(3):
        # Made-up feed lines, one empty, for three dropped files.
        lines = [f'{{"n":{number},"i":{i}}}' for i in range(5)] + [""]
        _write_lines(os.path.join(incoming, f"feed-{number:05d}.jsonl"), lines)
        expected.update((line, f"feed-{number:05d}.jsonl") for line in lines)
        # The job is stopped after each file and restarted on the same checkpoint.
        stream = files.spool_lines(spark, incoming)
        run_until_caught_up(files.land_lines(stream, os.path.join(base, "table"), os.path.join(base, "ck")))
    back = spark.read.parquet(os.path.join(base, "table"))
    assert collections.Counter((r.value, r.source_file) for r in back.collect()) == expected


def _most_tasks(spark, query):
    """Tasks of the largest stage that a streaming query ran."""
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(i) for i in tracker.getJobIdsForGroup(str(query.runId))]
    return max(tracker.getStageInfo(i).numTasks for job in jobs for i in job.stageIds if tracker.getStageInfo(i))


def _dropped(folder, count=60):
    """Made-up feed files of one line each."""
    for number in range(count):
        _write_lines(os.path.join(folder, f"feed-{number:05d}.jsonl"), [f'{{"n":{number}}}'])


def test_many_spool_files_take_few_tasks(spark, tmp_path, monkeypatch):
    queries, land = [], files.land_lines
    monkeypatch.setattr(files, "land_lines", lambda *a: queries.append(land(*a)) or queries[-1])
    _dropped(str(tmp_path / "in"))
    before = spark.conf.get(files.LISTING_TASKS)
    files.land_spool(spark, *[str(tmp_path / n) for n in ("in", "table", "ck")])
    assert spark.read.parquet(str(tmp_path / "table")).select("source_file").distinct().count() == 60
    assert _most_tasks(spark, queries[0]) < 30
    assert spark.conf.get(files.LISTING_TASKS) == before


def test_many_published_files_take_few_tasks(spark, tmp_path, monkeypatch):
    queries, write = [], files.write_topic
    monkeypatch.setattr(files, "write_topic", lambda *a: queries.append(write(*a)) or queries[-1])
    _dropped(str(tmp_path / "in"))
    topic, archive = Topic.folder(str(tmp_path / "topic")), str(tmp_path / "done")
    files.publish_spool(spark, str(tmp_path / "in"), topic, archive, str(tmp_path / "ck"))
    assert {r.lines for r in files.archived_files(spark, topic, archive).collect()} == {1}
    assert _most_tasks(spark, queries[0]) < 30
    # A made-up file with the name of an archived one: it stays where it is.
    _write_lines(str(tmp_path / "in" / "feed-00000.jsonl"), ["other"])
    with pytest.raises(RuntimeError):
        files.publish_spool(spark, str(tmp_path / "in"), topic, archive, str(tmp_path / "ck"))
    assert (tmp_path / "in" / "feed-00000.jsonl").exists()
    assert (tmp_path / "done" / "feed-00000.jsonl").read_text() == '{"n":0}\n'


def test_author_extract_appends(spark, small_dir, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    once = file_jobs.author_commit_extract(spark, small_dir, name="release-bot", folder=folder).count()
    twice = file_jobs.author_commit_extract(spark, small_dir, name="release-bot", folder=folder).count()
    assert twice == 2 * once


def test_scan_parquet_reads_only_committed_files(spark, small_dir, scratch):
    from repolens.streaming.feeds import FeedRun, run_feed

    run = os.path.join(scratch, uuid.uuid4().hex)
    source = Topic.folder(small_dir, file_filter="content_feed.parquet")
    layout = FeedRun(table=f"{run}/table", checkpoint=f"{run}/ck")
    run_until_caught_up(*run_feed(spark, "content", source, layout))
    landed = files.scan_parquet(spark, layout.table).count()
    # A file that no batch committed, as a failed or foreign writer leaves it.
    spark.createDataFrame([("stray/repo", 1)], "repo_name string, size bigint").coalesce(1).write.parquet(f"{run}/stray")
    stray = next(n for n in os.listdir(f"{run}/stray") if n.endswith(".parquet"))
    os.replace(f"{run}/stray/{stray}", f"{layout.table}/part-99999-uncommitted.snappy.parquet")
    table = files.scan_parquet(spark, layout.table)
    assert table.count() == landed
    assert table.filter(F.col("repo_name") == "stray/repo").count() == 0


def test_spool_files_are_published_then_archived(spark, tmp_path, monkeypatch):
    folder, archive, topic = tmp_path / "in", tmp_path / "done", Topic.folder(str(tmp_path / "topic"))
    # Made-up feed files: an empty line, no last line feed, no lines at all, an odd name.
    contents = {"a.jsonl": "1\n\n2\n", "b +%41é.jsonl": '{"n":1}', "c.jsonl": "", "d.jsonl": "1\n"}
    folder.mkdir()
    for name in ("a.jsonl", "b +%41é.jsonl", "c.jsonl"):
        (folder / name).write_text(contents[name])
    job = (spark, str(folder), topic, str(archive), str(tmp_path / "ck"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(files, "move_into", stop)
        with pytest.raises(KeyboardInterrupt):
            files.publish_spool(*job)
    assert len(os.listdir(folder)) == 3
    (folder / "d.jsonl").write_text(contents["d.jsonl"])
    os.utime(folder / "d.jsonl", (0, 0))
    for _ in range(2):
        files.publish_spool(*job)
    assert os.listdir(folder) == []
    assert {p.name: p.read_text() for p in archive.iterdir() if not p.name.startswith(".")} == contents
    found = {r.source_file: (r.bytes, r.lines) for r in files.archived_files(spark, topic, str(archive)).collect()}
    assert found == {n: (len(c.encode()), len(c.splitlines())) for n, c in contents.items()}
