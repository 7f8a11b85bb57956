"""Properties of the answers: they add up, a one-repository answer equals the
all-repository answer filtered to it, partitioning changes nothing, and
randomly generated feeds (made up for the test) decode and aggregate exactly
as the plain-Python versions say."""

from __future__ import annotations

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
import plain_decode as R
from repolens import tables
from repolens.operators.decode import decode_commit_feed
from repolens.plans import activity, repository
from repolens.schemas import TOPIC_RECORD


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_author_counts_add_up_to_commit_counts(spark, data_dir):
    commits = tables.commits(spark, data_dir)
    summed = repository.author_commit_counts(commits).groupBy("repo_name").agg(
        F.sum("commits").cast("bigint").alias("commits")
    )
    assert _rows(summed) == _rows(repository.commit_count(commits))


def test_one_repository_equals_filtered_answer(spark, data_dir):
    commits = tables.commits(spark, data_dir)
    contents = tables.contents(spark, data_dir)
    repo = "orchardlabs/mainline"
    for query, source in (
        (repository.top_contributor, commits),
        (repository.commit_count, commits),
        (repository.repo_size, contents),
        (repository.lines_of_code, contents),
    ):
        everything = query(source).filter(F.col("repo_name") == repo)
        assert _rows(query(source, repo=repo)) == _rows(everything), query.__name__
    weekly = activity.commit_frequency(commits, "week", repo=repo)
    assert _rows(weekly) == _rows(activity.commit_frequency(commits, "week").filter(F.col("repo_name") == repo))


def test_answers_do_not_depend_on_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/commit_feed.parquet")
    one = decode_commit_feed(raw.coalesce(1))
    many = decode_commit_feed(raw.repartition(13, "msg_offset"))
    for query in (repository.top_contributor, repository.top_contributors_k, repository.author_totals):
        assert _rows(query(one)) == _rows(query(many)), query.__name__


def test_frequency_bounds(spark, data_dir):
    commits = tables.commits(spark, data_dir)
    start, end = "2020-01-01T00:00:00+00:00", "2021-01-01T00:00:00+00:00"
    bounded = activity.commit_frequency(commits, "month", start=start, end=end)
    months = {r.period_start for r in bounded.collect()}
    assert all(dt.datetime(2020, 1, 1) <= m < dt.datetime(2021, 1, 1) for m in months)
    whole = activity.commit_frequency(commits, "month").filter(
        (F.col("period_start") >= F.lit("2020-01-01").cast("timestamp"))
        & (F.col("period_start") < F.lit("2021-01-01").cast("timestamp"))
    )
    assert _rows(bounded) == _rows(whole)


# Random commit messages in both shapes, made up for the test.
names = st.sampled_from(["ana", "Ana", " ana ", "bo", "cy", "", None])
repos = st.sampled_from(["acme/api", "acme/web", "ACME/api", "fork/api", None])
seconds = st.one_of(st.integers(-10, 2_000_000_000), st.integers(2_000_000_000, 300_000_000_000))


@st.composite
def commit_message(draw):
    person = {"name": draw(names), "time_sec": draw(seconds)}
    if draw(st.booleans()):
        person["time_sec"] = str(person["time_sec"])
    if draw(st.booleans()):
        person["date"] = "2024-01-0%d 12:00:00%s" % (draw(st.integers(1, 9)), draw(st.sampled_from(["", " UTC"])))
    if draw(st.booleans()):
        doc = {"commit": draw(st.sampled_from(["c1", "c2", "c3"])), "author": person,
               "repo_name": [r for r in [draw(repos), draw(repos)] if r is not None] or draw(repos)}
    else:
        doc = {"commit": draw(st.sampled_from(["c1", "c2", "c3"])), "author": [person], "repo_name": draw(repos)}
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()))
    return draw(st.sampled_from([text, text, text, text[:-3], "﻿" + text, "null"])).encode("utf-8")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(commit_message(), min_size=1, max_size=30))
def test_random_feeds_match_plain_python(spark, values):
    raw = spark.createDataFrame(
        [(i, 0, dt.datetime(2025, 2, 1), None, v) for i, v in enumerate(values)], TOPIC_RECORD
    )
    commits = decode_commit_feed(raw)
    expected = [R.decode_commit(0, i, v) for i, v in enumerate(values)]
    got = {(r.repo_name, r.author_name): r.commits for r in repository.author_commit_counts(commits).collect()}
    assert got == B.author_commit_counts(expected)
    top = {r.repo_name: (r.author_name, r.commits) for r in repository.top_contributor(commits).collect()}
    assert top == B.top_contributor(expected)
    weeks = {
        (r.repo_name, r.period_start.replace(tzinfo=B.UTC)): r.commits
        for r in activity.commit_frequency(commits, "week").collect()
    }
    assert weeks == B.commit_frequency(expected, "week")


def test_queries_on_landed_decoded_tables(spark, data_dir, scratch):
    folder = f"{scratch}/decoded-{abs(hash(data_dir))}"
    tables.land_decoded(spark, data_dir, folder)
    files = tables.decoded(spark, folder, "commit").select("commit_month", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("commit_month").distinct().count()
    landed = tables.decoded(spark, folder, "commit")
    assert landed.columns == tables.commits(spark, data_dir).columns + ["commit_month"]
    for query in (repository.top_contributor, repository.commit_count):
        assert _rows(query(landed)) == _rows(query(tables.commits(spark, data_dir))), query.__name__
    sizes = repository.repo_size(tables.decoded(spark, folder, "content"))
    assert _rows(sizes) == _rows(repository.repo_size(tables.contents(spark, data_dir)))
    bounded = activity.commit_frequency(landed, "month", start="2020-01-01T00:00:00+00:00", end="2020-07-01T00:00:00+00:00")
    expected = activity.commit_frequency(tables.commits(spark, data_dir), "month", start="2020-01-01T00:00:00+00:00", end="2020-07-01T00:00:00+00:00")
    assert _rows(bounded) == _rows(expected)
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(commit_month#" in plan and "2020-01" in plan


def test_land_decoded_never_replaces_tables(spark, small_dir, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    folder = f"{scratch}/decoded-once-{abs(hash(small_dir))}"
    tables.land_decoded(spark, small_dir, folder)
    before = tables.decoded(spark, folder, "commit").count()
    with pytest.raises(AnalysisException):
        tables.land_decoded(spark, small_dir, folder)
    assert tables.decoded(spark, folder, "commit").count() == before
