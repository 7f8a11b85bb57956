"""The service's answers for every logged request, against a plain-Python
version built from the brute-force per-repository results."""

from __future__ import annotations

import pytest
from table_files import read_table

import brute as B
import plain_decode as R
from repolens.jobs import batch


@pytest.fixture(scope="module")
def expected(data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    contents = B.decoded(read_table(data_dir, "content_feed"), R.decode_content)
    languages = B.decoded(read_table(data_dir, "language_feed"), R.decode_language)
    requests = read_table(data_dir, "answer_requests")
    lists = B.repo_languages(languages)
    top = B.top_contributor(commits)
    counts = B.commit_count(commits)
    sizes = B.repo_size(contents)
    lines = B.lines_of_code(contents)
    best_repo, best_count = B.ranked(counts, 1)[1]

    def text(v):
        return "None" if v is None else str(v)

    answers = {}
    for rid, route, name in zip(requests["request_id"], requests["route"], requests["reponame"]):
        if route == "/repoWithMostCommits":
            answers[rid] = (route, name, True, f"Repository with most commits is: {best_repo}")
            continue
        if route == "/codeLanguage":
            found = name in lists
            reply = (
                f"Code languages used in{name}: " + ", ".join(n for n in lists[name] if n is not None)
                if found
                else f"Could not find a matching result for repository: {name}"
            )
        elif route == "/mostContributions":
            found = name in top
            reply = (
                f"Most contributions to {name} are made by: {text(top[name][0])} with {top[name][1]} commits"
                if found
                else "No response found"
            )
        elif route == "/commitFrequency":
            found = name in counts
            reply = f"The total commits for TIMEFRAME one {name} is: {counts[name]}" if found else "No response found"
        elif route == "/repoSize":
            found = name in sizes
            reply = f"Total bytes of {name} is: {text(sizes[name])}" if found else "No response found"
        elif route == "/linesOfCode":
            found = name in lines
            reply = f"Total lines of code for {name} is: {lines[name]}" if found else "No response found"
        else:
            found, reply = False, None
        if name is None:
            found, reply = False, None
        answers[rid] = (route, name, found, reply)
    return answers, best_repo, best_count


def test_answer_request_batch(spark, data_dir, expected):
    answers, _, _ = expected
    got = {r.request_id: (r.route, r.reponame, r.found, r.answer) for r in batch.answer_request_batch(spark, data_dir).collect()}
    assert got == answers


@pytest.mark.parametrize(
    "job,route",
    [
        ("code_language_answer", "/codeLanguage"),
        ("most_contributions_answer", "/mostContributions"),
        ("commit_frequency_answer", "/commitFrequency"),
        ("repo_size_answer", "/repoSize"),
        ("lines_of_code_answer", "/linesOfCode"),
    ],
)
def test_route_answers_match_batch(spark, data_dir, expected, job, route):
    answers, _, _ = expected
    got = {r.request_id: (r.reponame, r.found, r.answer) for r in getattr(batch, job)(spark, data_dir).collect()}
    want = {rid: (name, found, reply) for rid, (r, name, found, reply) in answers.items() if r == route}
    assert got == want


def test_repo_with_most_commits_answer(spark, data_dir, expected):
    answers, best_repo, best_count = expected
    got = batch.repo_with_most_commits_answer(spark, data_dir).collect()
    assert {r.request_id for r in got} == {rid for rid, a in answers.items() if a[0] == "/repoWithMostCommits"}
    assert all((r.repo_name, r.commits) == (best_repo, best_count) for r in got)


def test_repo_report_and_exists(spark, data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    contents = B.decoded(read_table(data_dir, "content_feed"), R.decode_content)
    languages = B.decoded(read_table(data_dir, "language_feed"), R.decode_language)
    lists, top = B.repo_languages(languages), B.top_contributor(commits)
    counts, sizes, lines = B.commit_count(commits), B.repo_size(contents), B.lines_of_code(contents)
    names = set(lists) | set(counts) | set(lines)
    got = {r.repo_name: r for r in batch.repo_report(spark, data_dir).collect()}
    assert set(got) == names
    for name in names:
        row = got[name]
        assert (list(row.languages) if row.languages is not None else None) == lists.get(name)
        assert (row.top_author, row.top_author_commits) == (top.get(name) or (None, None))
        assert (row.commits, row.total_bytes, row.lines) == (counts.get(name), sizes.get(name), lines.get(name))

    wanted = {n for n in read_table(data_dir, "answer_requests")["reponame"] if n is not None}
    language_names = {r["repo_name"] for r in languages if not r["corrupt"] and r["repo_name"] is not None}
    exists = {r.repo_name: (r.in_commits, r.in_sizes, r.in_languages, r.found) for r in batch.repo_exists(spark, data_dir).collect()}
    assert set(exists) == wanted
    for name in wanted:
        flags = (name in counts, name in sizes, name in language_names)
        assert exists[name] == (*flags, any(flags))
