"""Questions about code, its history, its owners and its text, against plain
Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import plain_decode as R
import pytest
from table_files import read_table

from repolens.jobs import batch

END = dt.datetime(2025, 1, 1)
START = dt.datetime(2024, 1, 1)


def rows_of(data_dir, table):
    columns = read_table(data_dir, table)
    return [dict(zip(columns, r, strict=True)) for r in zip(*columns.values(), strict=True)]


def decoded(data_dir, table, decode):
    rows = sorted(rows_of(data_dir, table), key=lambda r: (r["msg_partition"], r["msg_offset"]))
    return [decode(r["msg_partition"], r["msg_offset"], r["value"]) for r in rows]


@pytest.fixture
def world(data_dir):
    """Commits, captured contents by id, and each file's dated versions in order."""
    commits = decoded(data_dir, "commit_feed", R.decode_commit)
    times = {}
    for c in commits:
        if c.get("commit") and c.get("commit_ts"):
            ts = c["commit_ts"].replace(tzinfo=None)
            times[c["commit"]] = min(times.get(c["commit"], ts), ts)
    contents = {}
    for f in decoded(data_dir, "content_feed", R.decode_content):
        if f.get("id") is not None:
            contents.setdefault(f["id"], f)
    versions = collections.defaultdict(list)
    for v in rows_of(data_dir, "file_versions"):
        if v["commit"] in times and v["repo_name"] is not None and v["path"] is not None:
            versions[v["repo_name"], v["path"]].append((times[v["commit"]], v["version_id"], v["blob_id"]))
    return commits, contents, {k: sorted(v, key=lambda x: x[:2]) for k, v in versions.items()}


def lines_in(file):
    text = file["content"] if file and not file["binary"] else None
    return 0 if not text else text.count("\n") + (not text.endswith("\n"))


def test_code_diff(spark, data_dir, world):
    _, contents, versions = world
    expected = []
    for (repo, path), history in versions.items():
        old, new = ([None, *(b for ts, _, b in history if ts <= moment)][-1] for moment in (START, END))
        if old != new:
            change = "added" if old is None else "deleted" if new is None else "changed"
            expected.append((repo, path, change, old, new, *(lines_in(contents[b]) if b in contents else None for b in (old, new))))
    found = batch.code_diff(spark, data_dir)
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected)
    repo = max(r[0] for r in expected)
    assert collections.Counter(map(tuple, batch.code_diff(spark, data_dir, repo=repo).collect())) == collections.Counter(r for r in expected if r[0] == repo)


def test_code_handover(spark, data_dir, world):
    commits, _, versions = world
    last = {}
    for c in commits:
        if c.get("author_name") is not None and c.get("commit_ts") and c["commit_ts"].replace(tzinfo=None) <= END:
            last[c["author_name"]] = max(last.get(c["author_name"], dt.datetime.min), c["commit_ts"].replace(tzinfo=None))
    active = {a for a, ts in last.items() if ts >= END - dt.timedelta(days=365)}
    files = collections.defaultdict(list)
    for r in batch.code_churn(spark, data_dir).collect():
        if r.author_name is not None:
            files[r.repo_name, r.path].append((-(r.lines_added or 0), r.author_name))
    expected = set()
    for (repo, path), authors in files.items():
        owner = min(authors)[1]
        deleted = versions.get((repo, path), [(0, 0, "kept")])[-1][2] is None
        if owner not in active and not deleted:
            expected.add((repo, path, owner, last.get(owner), min((a for a in authors if a[1] in active), default=(0, None))[1]))
    found = batch.code_handover(spark, data_dir).collect()
    assert {(*r[:3], r.owner_last_ts and r.owner_last_ts.replace(tzinfo=None), r.successor) for r in found} == expected
    assert len(found) == len(expected)


def test_code_text_search(spark, data_dir):
    texts = ["buffer.state(", "key.parent(", "return", "$", "\\"]
    files = {}
    for f in decoded(data_dir, "content_feed", R.decode_content):
        if f.get("id") is not None and f["repo_name"] is not None and f["content"] is not None and not f["binary"]:
            files.setdefault((f["repo_name"], f["path"], f["id"]), f["content"])
    expected = collections.Counter()
    for key, content in files.items():
        lines = content.split("\n")
        for number, line in enumerate(lines, 1):
            line = line.removesuffix("\r") if number < len(lines) else line
            expected.update((t, *key, number, line) for t in texts if t in line)
    assert collections.Counter(map(tuple, batch.code_text_search(spark, data_dir, texts).collect())) == expected


def naive(ts):
    return ts.replace(tzinfo=None)


def first_copies(commits):
    """Commit hash -> its first message."""
    first = {}
    for c in commits:
        if c.get("commit") is not None:
            first.setdefault(c["commit"], c)
    return first


def as_counter(df):
    return collections.Counter(tuple(naive(v) if isinstance(v, dt.datetime) else v for v in row) for row in df.collect())


def test_author_first_commit(spark, data_dir, world):
    times = collections.defaultdict(list)
    for c in world[0]:
        if not c["corrupt"] and None not in (c["repo_name"], c["author_name"], c["commit_ts"]):
            times[c["repo_name"], c["author_name"]].append(naive(c["commit_ts"]))
    expected = collections.Counter((*k, min(t), max(t), (max(t).date() - min(t).date()).days) for k, t in times.items())
    assert as_counter(batch.author_first_commit(spark, data_dir)) == expected


def test_author_work_sessions(spark, data_dir, world):
    authors = collections.defaultdict(list)
    seen = set()
    for c in world[0]:
        if not c["corrupt"] and None not in (c["repo_name"], c["author_name"], c["commit"], c["commit_ts"]) and c["commit"] not in seen:
            seen.add(c["commit"])
            authors[c["author_name"]].append((naive(c["commit_ts"]), c["repo_name"]))
    expected = collections.Counter()
    for author, commits in authors.items():
        sessions = []
        for commit in sorted(commits):
            if not sessions or commit[0] - sessions[-1][-1][0] > dt.timedelta(hours=2):
                sessions.append([])
            sessions[-1].append(commit)
        expected.update((author, s[0][0], s[-1][0], len(s), len({r for _, r in s})) for s in sessions)
    assert as_counter(batch.author_work_sessions(spark, data_dir)) == expected


def test_code_churn_and_bus_factor(spark, data_dir, world):
    authors = {k: c["author_name"] for k, c in first_copies(world[0]).items()}
    changes = {}
    for r in sorted(rows_of(data_dir, "file_changes"), key=lambda r: r["change_id"]):
        if r["repo_name"] is not None and r["path"] is not None:
            changes.setdefault((r["repo_name"], r["commit"], r["path"]), r)
    churn = collections.defaultdict(list)
    for (repo, commit, path), r in changes.items():
        churn[repo, path, authors.get(commit)].append((r["lines_added"], r["lines_deleted"]))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    sums = {k: (len(v), *map(total, zip(*v, strict=True))) for k, v in churn.items()}
    assert as_counter(batch.code_churn(spark, data_dir)) == collections.Counter((*k, *v) for k, v in sums.items())

    files = collections.defaultdict(list)
    for (repo, path, author), (_, added, _) in sums.items():
        if author is not None:
            files[repo, path].append((-(added or 0), author))
    owned = collections.defaultdict(collections.Counter)
    for (repo, _), candidates in files.items():
        owned[repo][min(candidates)[1]] += 1
    expected = collections.Counter()
    for repo, owners in owned.items():
        ranked = sorted((-n, name) for name, n in owners.items())
        fewest = next(k for k in range(1, len(ranked) + 1) if 2 * -sum(n for n, _ in ranked[:k]) > owners.total())
        expected[repo, owners.total(), len(owners), fewest, ranked[0][1]] += 1
    assert as_counter(batch.bus_factor(spark, data_dir)) == expected


def test_file_churn_ranking(spark, data_dir, world):
    dated = {(c["repo_name"], c["commit"]) for c in world[0] if c.get("commit_ts") and START <= naive(c["commit_ts"]) < END}
    touched = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in rows_of(data_dir, "commit_files"):
        if None not in (r["repo_name"], r["path"]) and (r["repo_name"], r["commit"]) in dated:
            touched[r["repo_name"]][r["path"]].add(r["commit"])
    expected = collections.Counter()
    for repo, paths in touched.items():
        ranked = sorted((-len(commits), path) for path, commits in paths.items())[:10]
        expected.update((repo, rank, path, -n) for rank, (n, path) in enumerate(ranked, 1))
    assert as_counter(batch.file_churn_ranking(spark, data_dir)) == expected


def test_file_coupling(spark, data_dir):
    paths, commits = collections.defaultdict(set), collections.defaultdict(set)
    for r in rows_of(data_dir, "commit_files"):
        if r["repo_name"] is not None and r["path"] is not None:
            paths[r["repo_name"], r["commit"]].add(r["path"])
            commits[r["repo_name"], r["path"]].add(r["commit"])
    shared = collections.Counter((repo, *pair) for (repo, _), touched in paths.items() for pair in itertools.combinations(sorted(touched), 2))
    expected = {(*k, n): n / len(commits[k[0], k[1]] | commits[k[0], k[2]]) for k, n in shared.items() if n >= 3}
    found = batch.file_coupling(spark, data_dir).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:4]: r.coupling for r in found} == pytest.approx(expected)


def test_lines_of_code_history(spark, data_dir, world):
    _, contents, versions = world
    repos = collections.defaultdict(dict)
    for (repo, path), history in versions.items():
        kept = [(ts, None if blob is None else lines_in(contents[blob])) for ts, _, blob in history if blob is None or blob in contents]
        if kept:
            repos[repo][path] = kept
    expected = collections.Counter()
    for repo, histories in repos.items():
        for month in {(ts.year, ts.month) for history in histories.values() for ts, _ in history}:
            states = [[None, *(n for ts, n in history if (ts.year, ts.month) <= month)][-1] for history in histories.values()]
            present = [n for n in states if n is not None]
            expected[repo, dt.datetime(*month, 1), sum(present), len(present)] += 1
    assert as_counter(batch.lines_of_code_history(spark, data_dir)) == expected
