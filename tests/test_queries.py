"""Every batch query against its plain-Python version (tests/brute.py) on the
odd table set (nulls, repeats, dirty values) and on sf0.01."""

from __future__ import annotations

import datetime as dt

import pytest
from table_files import read_table

import brute as B
import plain_decode as R
from repolens.jobs import batch

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def feeds(data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    contents = B.decoded(read_table(data_dir, "content_feed"), R.decode_content)
    languages = B.decoded(read_table(data_dir, "language_feed"), R.decode_language)
    return commits, contents, languages


def _utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def rows(df, key, values):
    """{key tuple: value tuple} of a DataFrame, checking keys are unique."""
    out = {}
    for r in df.collect():
        k = tuple(_utc(r[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        v = tuple(_utc(r[c]) for c in values)
        out[k if len(k) > 1 else k[0]] = v if len(v) > 1 else v[0]
    return out


def test_author_commit_counts(spark, data_dir, feeds):
    got = rows(batch.author_commit_counts(spark, data_dir), ["repo_name", "author_name"], ["commits"])
    assert got == B.author_commit_counts(feeds[0])


def test_top_contributor(spark, data_dir, feeds):
    got = rows(batch.top_contributor(spark, data_dir), ["repo_name"], ["author_name", "commits"])
    assert got == B.top_contributor(feeds[0])


def test_top_contributors_k(spark, data_dir, feeds):
    got = rows(batch.top_contributors_k(spark, data_dir), ["repo_name", "rank"], ["author_name", "commits"])
    assert got == B.top_contributors_k(feeds[0], 3)


def test_commit_count_and_most_commits(spark, data_dir, feeds):
    counts = B.commit_count(feeds[0])
    assert rows(batch.commit_count(spark, data_dir), ["repo_name"], ["commits"]) == counts
    assert rows(batch.most_commits(spark, data_dir, 5), ["rank"], ["repo_name", "commits"]) == B.ranked(counts, 5)
    assert rows(batch.most_commits(spark, data_dir), ["rank"], ["repo_name", "commits"]) == B.ranked(counts, 1)


def test_repo_size_and_largest_repos(spark, data_dir, feeds):
    sizes = B.repo_size(feeds[1])
    assert rows(batch.repo_size(spark, data_dir), ["repo_name"], ["total_bytes"]) == sizes
    known = {k: v for k, v in sizes.items() if v is not None}
    assert rows(batch.largest_repos(spark, data_dir), ["rank"], ["repo_name", "total_bytes"]) == B.ranked(known, 10)


def test_lines_of_code_and_most_lines(spark, data_dir, feeds):
    lines = B.lines_of_code(feeds[1])
    assert rows(batch.lines_of_code(spark, data_dir), ["repo_name"], ["lines"]) == lines
    assert rows(batch.most_lines(spark, data_dir, 3), ["rank"], ["repo_name", "lines"]) == B.ranked(lines, 3)


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_commit_frequency(spark, data_dir, feeds, grain):
    job = {"day": batch.commit_frequency_daily, "week": batch.commit_frequency_weekly, "month": batch.commit_frequency_monthly}
    got = rows(job[grain](spark, data_dir), ["repo_name", "period_start"], ["commits"])
    assert got == B.commit_frequency(feeds[0], grain)


def test_activity_contributors_distinct_and_totals(spark, data_dir, feeds):
    commits = feeds[0]
    assert rows(batch.repo_activity_span(spark, data_dir), ["repo_name"], ["first_ts", "last_ts", "active_days"]) == B.repo_activity_span(commits)
    assert rows(batch.contributors_per_repo(spark, data_dir), ["repo_name"], ["authors"]) == B.contributors_per_repo(commits)
    assert rows(batch.distinct_commit_count(spark, data_dir), ["repo_name"], ["commit_rows", "distinct_commits"]) == B.distinct_commit_count(commits)
    assert rows(batch.author_totals(spark, data_dir), ["author_name"], ["commits", "repos"]) == B.author_totals(commits)


def test_commits_by_author_and_repo_commits(spark, data_dir, feeds):
    commits = feeds[0]
    want = {(c["msg_partition"], c["msg_offset"]) for c in commits if not c["corrupt"] and c["author_name"] == "release-bot"}
    got = rows(batch.commits_by_author(spark, data_dir), ["msg_partition", "msg_offset"], ["author_name"])
    assert set(got) == want
    want = {(c["msg_partition"], c["msg_offset"]) for c in commits if c.get("repo_name") == "orchardlabs/mainline"}
    got = rows(batch.repo_commits(spark, data_dir), ["msg_partition", "msg_offset"], ["commit"])
    assert set(got) == want


def test_file_age_and_path_changes(spark, data_dir, feeds):
    files = read_table(data_dir, "commit_files")
    as_of = dt.datetime(2025, 1, 1, tzinfo=UTC)
    got = rows(batch.file_age(spark, data_dir), ["repo_name", "path"], ["first_ts", "last_ts", "age_days"])
    assert got == B.file_age(files, feeds[0], as_of)
    assert rows(batch.path_change_counts(spark, data_dir), ["repo_name", "path"], ["commits"]) == B.path_change_counts(files)


def test_languages(spark, data_dir, feeds):
    languages = feeds[2]
    lists = B.repo_languages(languages)
    got = {k: list(v) for k, v in rows(batch.repo_languages(spark, data_dir), ["repo_name"], ["languages"]).items()}
    assert got == lists
    text = rows(batch.language_list_text(spark, data_dir), ["repo_name"], ["language_text"])
    assert text == {k: ", ".join(n for n in v if n is not None) for k, v in lists.items()}
    assert rows(batch.language_totals(spark, data_dir), ["language"], ["repos", "total_bytes"]) == B.language_totals(languages)
    shares = rows(batch.repo_language_shares(spark, data_dir), ["repo_name", "language"], ["bytes", "share"])
    want = B.repo_language_shares(languages)
    assert shares.keys() == want.keys()
    for key, (amount, share) in want.items():
        assert shares[key][0] == amount
        assert (shares[key][1] is None) == (share is None)
        if share is not None:
            assert shares[key][1] == pytest.approx(share)


def test_language_commit_activity(spark, data_dir, feeds):
    got = rows(batch.language_commit_activity(spark, data_dir), ["language", "period_start"], ["commits"])
    assert got == B.language_commit_activity(feeds[0], feeds[2])


def test_largest_files(spark, data_dir, feeds):
    got = rows(batch.largest_files(spark, data_dir), ["repo_name", "rank"], ["id", "path", "size", "binary"])
    assert got == B.largest_files(feeds[1], 3)


def test_graph_queries(spark, data_dir, feeds):
    commits = feeds[0]
    assert rows(batch.fork_commit_overlap(spark, data_dir), ["repo_name", "fork_name"], ["commits"]) == B.fork_commit_overlap(commits)
    assert rows(batch.fork_network(spark, data_dir), ["repo_name"], ["network", "repos"]) == B.fork_network(commits)
    assert rows(batch.commit_generation(spark, data_dir), ["commit"], ["repo_name", "generation"]) == B.commit_generation(commits)


def test_feed_hygiene(spark, data_dir):
    tables = {name: read_table(data_dir, f"{name}_feed") for name in ("commit", "content", "language")}
    bad = {(r.feed, r.msg_partition, r.msg_offset) for r in batch.bad_message_report(spark, data_dir).collect()}
    assert bad == B.bad_messages(tables)
    replays = rows(batch.feed_replay_report(spark, data_dir), ["feed", "msg_partition", "msg_offset"], ["first_offset"])
    assert replays == B.feed_replays(tables)


def test_encode_and_payload(spark, data_dir, feeds):
    got = rows(batch.encode_answer_json(spark, data_dir), ["msg_partition", "msg_offset"], ["value"])
    assert got == {(c["msg_partition"], c["msg_offset"]): B.encode_answer(c.get("repo_name")) for c in feeds[0]}
    table = read_table(data_dir, "commit_feed")
    text = rows(batch.payload_text(spark, data_dir), ["msg_partition", "msg_offset"], ["valid_utf8", "text"])
    for p, o, v in zip(table["msg_partition"], table["msg_offset"], table["value"]):
        decoded = R.text_of(v)
        assert text[(p, o)] == (decoded is not None, decoded)


def test_commit_summaries(spark, data_dir, feeds):
    got = rows(batch.commit_summaries(spark, data_dir), ["msg_partition", "msg_offset"], ["summary"])
    want = {
        (c["msg_partition"], c["msg_offset"]): f"Commit: {c['commit'] or ''}, msg:'{(c['message'] or '').strip()}'"
        for c in feeds[0]
        if not c["corrupt"]
    }
    assert got == want


def test_commit_people(spark, data_dir, feeds):
    table = read_table(data_dir, "commit_feed")
    want = {}
    for p, o, v in zip(table["msg_partition"], table["msg_offset"], table["value"]):
        doc = R.parse_object(v)
        if doc is None:
            continue
        people = {
            "author": R.object_or_first(doc.get("author")),
            "committer": R.object_or_first(doc.get("committer")) or R.object_or_first(doc.get("commiter")),
        }
        for role, person in people.items():
            if person is not None:
                want[(p, o, role)] = (
                    R.as_string(person.get("name")),
                    R.person_time(person),
                    R.as_int(person.get("tz_offset")),
                )
    got = rows(batch.commit_people(spark, data_dir), ["msg_partition", "msg_offset", "role"], ["name", "ts", "tz_offset"])
    assert got == want
