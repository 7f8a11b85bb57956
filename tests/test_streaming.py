"""Streaming jobs: stream results equal batch results, a stop and restart on
the same checkpoint neither loses nor repeats rows, a finished job adds
nothing when run again, and a fresh checkpoint on a used sink is refused."""

from __future__ import annotations

import collections
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from repolens.jobs import batch, streams
from repolens.operators.decode import decode_commit_feed
from repolens.operators.facts import commit_facts
from repolens.sources.topics import Topic, read_topic, run_until_caught_up
from repolens.streaming.changelog import current_rows, run_keyed_updates
from repolens.plans.repository import commit_count
from repolens.streaming.feeds import FeedRun, land_answers, run_feed
from repolens.streaming.lateness import late_commits

import brute as B
import plain_decode as R
from table_files import read_table


def _hashable(row):
    return tuple(tuple(x) if isinstance(x, list) else x for x in row)


def _bag(df):
    return collections.Counter(_hashable(r) for r in df.collect())


@pytest.fixture(scope="module")
def sliced_topic(spark, small_dir, scratch):
    """The sf0.001 commit topic cut into four files by offset, so a stream with
    one file per trigger runs four micro-batches."""
    folder = os.path.join(scratch, f"sliced-{uuid.uuid4().hex}")
    raw = spark.read.parquet(f"{small_dir}/commit_feed.parquet")
    bounds = raw.agg(F.max("msg_offset")).first()[0] + 1
    step = -(-bounds // 4)
    for i in range(4):
        part = raw.filter((F.col("msg_offset") >= i * step) & (F.col("msg_offset") < (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"slice={i}"))
    flat = os.path.join(scratch, f"topic-{uuid.uuid4().hex}")
    os.makedirs(flat)
    for i in range(4):
        sub = os.path.join(folder, f"slice={i}")
        for name in sorted(os.listdir(sub)):
            if name.startswith("part-"):
                os.rename(os.path.join(sub, name), os.path.join(flat, f"slice-{i}.parquet"))
    return Topic.folder(flat)


def _stop_after_first_batch(queries):
    """Lets each query commit at least one micro-batch, then stops it while
    later batches may still be running."""
    deadline = time.time() + 120
    for query in queries:
        while not [p for p in query.recentProgress if p["numInputRows"] > 0]:
            assert time.time() < deadline, "no batch was processed"
            time.sleep(0.2)
        query.stop()


def test_feed_job_restart_is_exact(spark, small_dir, sliced_topic, scratch):
    run = os.path.join(scratch, f"feed-{uuid.uuid4().hex}")
    layout = FeedRun(table=f"{run}/table", checkpoint=f"{run}/ck", answers=Topic.folder(f"{run}/answers"))
    # The first run is stopped after its first micro-batch; the restart on the
    # same checkpoints picks up the rest.
    _stop_after_first_batch(
        run_feed(spark, "commit", sliced_topic, layout, trigger="2 seconds", max_files_per_trigger=1)
    )
    partial = spark.read.parquet(layout.table).count()
    run_until_caught_up(*run_feed(spark, "commit", sliced_topic, layout, max_files_per_trigger=1))
    run_until_caught_up(*run_feed(spark, "commit", sliced_topic, layout))
    expected = commit_facts(decode_commit_feed(spark.read.parquet(f"{small_dir}/commit_feed.parquet")))
    landed = spark.read.parquet(layout.table)
    assert 0 < partial < landed.count()
    assert _bag(landed) == _bag(expected)
    answers = read_topic(spark, layout.answers, stream=False)
    assert answers.count() == expected.count()


def test_fresh_checkpoint_on_used_sink_is_refused(spark, sliced_topic, scratch):
    run = os.path.join(scratch, f"refuse-{uuid.uuid4().hex}")
    layout = FeedRun(table=f"{run}/table", checkpoint=f"{run}/ck")
    run_until_caught_up(*run_feed(spark, "commit", sliced_topic, layout))
    with pytest.raises(RuntimeError, match="already holds data"):
        run_feed(spark, "commit", sliced_topic, FeedRun(table=layout.table, checkpoint=f"{run}/other"))


def test_running_aggregate_restart_is_exact(spark, small_dir, sliced_topic, scratch):
    run = os.path.join(scratch, f"counts-{uuid.uuid4().hex}")
    stream = read_topic(spark, sliced_topic, stream=True, max_files_per_trigger=1)
    updates = commit_count(decode_commit_feed(stream))
    _stop_after_first_batch([run_keyed_updates(updates, f"{run}/table", f"{run}/ck", trigger="2 seconds")])
    run_until_caught_up(run_keyed_updates(updates, f"{run}/table", f"{run}/ck"))
    got = current_rows(spark, f"{run}/table", ["repo_name"])
    assert _bag(got) == _bag(batch.commit_count(spark, small_dir))


def test_streams_equal_batch(spark, data_dir):
    pairs = [
        (streams.stream_commit_counts, batch.commit_count),
        (streams.stream_author_counts, batch.author_commit_counts),
        (streams.stream_repo_size, batch.repo_size),
        (streams.stream_lines_of_code, batch.lines_of_code),
        (streams.stream_commit_frequency_daily, batch.commit_frequency_daily),
        (streams.language_facts_merge, batch.repo_languages),
        (streams.stream_request_answers, batch.answer_request_batch),
    ]
    for stream_job, batch_job in pairs:
        assert _bag(stream_job(spark, data_dir)) == _bag(batch_job(spark, data_dir)), stream_job.__name__


def test_weekly_stream_within_lateness_bounds(spark, data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    upper = B.commit_frequency(commits, "week")
    got = {(r.repo_name, r.period_start.replace(tzinfo=B.UTC)): r.commits for r in streams.stream_commit_frequency_weekly(spark, data_dir).collect()}
    assert set(got) <= set(upper)
    for key, n in got.items():
        assert 0 < n <= upper[key]


def test_distinct_and_late_commits(spark, data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    firsts = {r.commit: (r.msg_partition, r.msg_offset, r.repo_name, r.author_name, r.commit_ts and r.commit_ts.replace(tzinfo=B.UTC)) for r in streams.stream_distinct_commits(spark, data_dir).collect()}
    assert firsts == B.first_commits(commits)
    late = {(r.msg_partition, r.msg_offset): r.lag_days for r in streams.stream_late_commits(spark, data_dir).collect()}
    assert late == B.late_commits(commits)


def test_late_commits_chunked_scan_matches(spark, data_dir):
    """The chunked prefix scan gives the same answer with tiny chunks."""
    commits = decode_commit_feed(spark.read.parquet(f"{data_dir}/commit_feed.parquet"))
    whole = {(r.msg_partition, r.msg_offset): r.lag_days for r in late_commits(commits).collect()}
    chunked = {(r.msg_partition, r.msg_offset): r.lag_days for r in late_commits(commits, chunk_size=37).collect()}
    assert whole == chunked


def test_feed_jobs_land_one_fact_per_message(spark, data_dir):
    for job, feed in ((streams.commit_feed_job, "commit_feed"), (streams.content_feed_job, "content_feed"), (streams.language_feed_job, "language_feed")):
        assert job(spark, data_dir).count() == spark.read.parquet(f"{data_dir}/{feed}.parquet").count()


def test_quarantine_equals_bad_message_report(spark, data_dir):
    def bag(df):
        return collections.Counter((r.feed, r.msg_partition, r.msg_offset, r.raw) for r in df.collect())

    assert bag(streams.bad_message_quarantine(spark, data_dir)) == bag(batch.bad_message_report(spark, data_dir))


def test_two_hop_feed_lands_answer_messages(spark, small_dir, scratch):
    run = os.path.join(scratch, f"two-hop-{uuid.uuid4().hex}")
    topic = Topic.folder(f"{run}/answers")
    source = Topic.folder(small_dir, file_filter="content_feed.parquet")
    run_until_caught_up(*run_feed(spark, "content", source, FeedRun(f"{run}/facts", f"{run}/ck", answers=topic)))
    run_until_caught_up(land_answers(spark, "content", topic, f"{run}/landed", f"{run}/ck-landed"))
    assert _bag(spark.read.parquet(f"{run}/landed")) == _bag(spark.read.parquet(f"{run}/facts"))


def test_weekly_stream_drops_rows_behind_the_watermark(spark, scratch):
    """Three micro-batches of invented commits: after the watermark has moved
    past a week, a commit for that week is dropped, while one within the
    allowance is kept."""
    import datetime as dt
    import json

    from repolens.schemas import TOPIC_RECORD
    from repolens.streaming import aggregates
    from repolens.streaming.changelog import current_rows, run_keyed_updates

    def message(commit, when):
        secs = int(when.replace(tzinfo=dt.timezone.utc).timestamp())
        doc = {"commit": commit, "repo_name": "acme/api", "author": {"name": "ana", "time_sec": secs}}
        return json.dumps(doc).encode()

    folder = os.path.join(scratch, f"weekly-{uuid.uuid4().hex}")
    batches = [
        [message("a", dt.datetime(2024, 1, 2)), message("b", dt.datetime(2024, 6, 4))],
        [message("fresh", dt.datetime(2024, 5, 22))],
        [message("late", dt.datetime(2024, 1, 3))],
    ]
    for i, values in enumerate(batches):
        rows = [(i * 10 + j, 0, dt.datetime(2025, 2, 1), None, v) for j, v in enumerate(values)]
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
    topic_dir = os.path.join(scratch, f"weekly-topic-{uuid.uuid4().hex}")
    os.makedirs(topic_dir)
    for i in range(len(batches)):
        sub = os.path.join(folder, f"part={i}")
        name = next(n for n in os.listdir(sub) if n.startswith("part-"))
        os.rename(os.path.join(sub, name), os.path.join(topic_dir, f"batch-{i}.parquet"))

    stream = read_topic(spark, Topic.folder(topic_dir), stream=True, max_files_per_trigger=1)
    updates = aggregates.weekly_commits_with_lateness(decode_commit_feed(stream))
    run = os.path.join(scratch, f"weekly-run-{uuid.uuid4().hex}")
    run_until_caught_up(run_keyed_updates(updates, f"{run}/table", f"{run}/ck"))
    got = {r.period_start: r.commits for r in current_rows(spark, f"{run}/table", ["repo_name", "period_start"]).collect()}
    assert got == {dt.datetime(2024, 1, 1): 1, dt.datetime(2024, 6, 3): 1, dt.datetime(2024, 5, 20): 1}


def test_late_commit_report_restart_carries_state(spark, small_dir, sliced_topic, scratch):
    from repolens.streaming.lateness import run_late_commit_report

    run = os.path.join(scratch, f"late-{uuid.uuid4().hex}")

    def start(trigger):
        stream = read_topic(spark, sliced_topic, stream=True, max_files_per_trigger=1)
        return run_late_commit_report(decode_commit_feed(stream), f"{run}/report", f"{run}/state", f"{run}/ck", trigger=trigger)

    _stop_after_first_batch([start("2 seconds")])
    run_until_caught_up(start("availableNow"))
    got = spark.read.parquet(f"{run}/report").drop("batch")
    expected = late_commits(decode_commit_feed(spark.read.parquet(f"{small_dir}/commit_feed.parquet")))
    assert _bag(got) == _bag(expected)


def test_late_commit_report_decodes_each_commit_once(spark, small_dir, tmp_path, monkeypatch):
    seen = []

    def noting(batch, *options):
        cached = [r.numCachedPartitions() == r.numPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()]
        seen.append((sorted(batch.columns), batch.storageLevel.useMemory and any(cached)))
        return late_commits(batch, *options)

    monkeypatch.setattr("repolens.streaming.lateness.late_commits", noting)
    streams.stream_late_commits(spark, small_dir, run=str(tmp_path))
    assert seen == [(["commit", "commit_ts", "msg_offset", "msg_partition", "repo_name"], True)]


def test_late_commits_of_odd_rows(spark, tmp_path):
    from repolens.streaming.lateness import run_late_commit_report

    # Made-up commits: without a repository, without a hash, without a time, and one that comes twice.
    rows = [(0, "r", "a", 90), (1, None, "b", 900), (2, "r", None, 10), (3, "r", "c", None), (4, "r", "d", 50), (4, "r", "d", 50)]
    commits = spark.createDataFrame(rows, "msg_offset long, repo_name string, `commit` string, day long")
    commits = commits.select(F.lit(0).alias("msg_partition"), "*", F.timestamp_seconds(F.col("day") * 86400).alias("commit_ts"))
    commits.write.parquet(str(tmp_path / "commits"))
    stream = spark.readStream.schema(commits.schema).parquet(str(tmp_path / "commits"))
    run_until_caught_up(run_late_commit_report(stream, *[str(tmp_path / n) for n in ("report", "state", "ck")]))
    found = spark.read.parquet(str(tmp_path / "report")).select("msg_offset", "lag_days").collect()
    assert sorted(map(tuple, found)) == [(2, 80), (4, 40), (4, 40)]


def test_language_merge_ignores_a_repeated_batch(spark, small_dir, scratch):
    import shutil

    from repolens.plans.languages import language_facts, repo_languages
    from repolens.operators.decode import decode_language_feed
    from repolens.streaming.aggregates import merged_language_lists

    topic_dir = os.path.join(scratch, f"languages-{uuid.uuid4().hex}")
    os.makedirs(topic_dir)
    source = os.path.join(small_dir, "language_feed.parquet")
    shutil.copy(source, os.path.join(topic_dir, "batch-0.parquet"))
    run = os.path.join(scratch, f"merge-{uuid.uuid4().hex}")

    def merge():
        stream = read_topic(spark, Topic.folder(topic_dir), stream=True)
        updates = merged_language_lists(language_facts(decode_language_feed(stream)))
        run_until_caught_up(run_keyed_updates(updates, f"{run}/table", f"{run}/ck"))
        return _bag(current_rows(spark, f"{run}/table", ["repo_name"]))

    once = merge()
    # The same messages arrive again as a new file, as after a producer restart.
    shutil.copy(source, os.path.join(topic_dir, "batch-1.parquet"))
    assert merge() == once
    expected = repo_languages(language_facts(decode_language_feed(spark.read.parquet(source))))
    assert once == _bag(expected)


def test_replayed_batch_is_written_once(spark, scratch):
    from repolens.streaming.changelog import append_changes

    table = os.path.join(scratch, f"changes-{uuid.uuid4().hex}")
    write = append_changes(table)
    first = spark.createDataFrame([("acme/api", 3)], "repo_name string, commits bigint")
    write(first, 0)
    # The replay of batch 0 after a failure carries the same rows again.
    write(first, 0)
    write(spark.createDataFrame([("acme/api", 5)], "repo_name string, commits bigint"), 1)
    assert spark.read.parquet(table).count() == 2
    assert [tuple(r) for r in current_rows(spark, table, ["repo_name"]).collect()] == [("acme/api", 5)]


def test_change_table_snapshots(spark, small_dir, sliced_topic, scratch):
    run = os.path.join(scratch, f"compact-{uuid.uuid4().hex}")
    stream = read_topic(spark, sliced_topic, stream=True, max_files_per_trigger=1)
    updates = commit_count(decode_commit_feed(stream))
    query = run_keyed_updates(updates, f"{run}/table", f"{run}/ck", keys=["repo_name"], compact_every=2)
    run_until_caught_up(query)
    assert sorted(os.listdir(f"{run}/table_snapshots")) == ["upto=1", "upto=3"]
    got = current_rows(spark, f"{run}/table", ["repo_name"])
    assert _bag(got) == _bag(batch.commit_count(spark, small_dir))
    # The state as of batch 1 is the count over the first two slices only.
    first_two = spark.read.parquet(*[os.path.join(sliced_topic.path, f"slice-{i}.parquet") for i in (0, 1)])
    assert _bag(current_rows(spark, f"{run}/table", ["repo_name"], upto=1)) == _bag(
        commit_count(decode_commit_feed(first_two))
    )
