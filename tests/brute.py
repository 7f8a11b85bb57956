"""Plain-Python versions of the queries, computed row by row from messages
decoded by :mod:`plain_decode`. They are slow and obvious on purpose: the
tests compare the Spark jobs against them on small tables."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json

import plain_decode as R

UTC = dt.timezone.utc


def _sorted_feed(table):
    rows = zip(table["msg_partition"], table["msg_offset"], table["value"])
    return sorted(rows, key=lambda r: (r[0], r[1]))


def decoded(table, decoder):
    return [decoder(p, o, v) for p, o, v in _sorted_feed(table)]


def commit_rows(commits):
    return [c for c in commits if not c["corrupt"] and c["repo_name"] is not None]


def content_rows(contents):
    return [c for c in contents if not c["corrupt"] and c["repo_name"] is not None]


def null_last(name):
    return (name is None, name or "")


def author_commit_counts(commits):
    counts = collections.Counter((c["repo_name"], c["author_name"]) for c in commit_rows(commits))
    return {k: v for k, v in counts.items()}


def _ranked_authors(commits):
    per_repo = collections.defaultdict(list)
    for (repo, author), n in author_commit_counts(commits).items():
        per_repo[repo].append((author, n))
    return {
        repo: sorted(items, key=lambda a: (-a[1], null_last(a[0]))) for repo, items in per_repo.items()
    }


def top_contributor(commits):
    return {repo: items[0] for repo, items in _ranked_authors(commits).items()}


def top_contributors_k(commits, k=3):
    out = {}
    for repo, items in _ranked_authors(commits).items():
        for rank, (author, n) in enumerate(items[:k], 1):
            out[(repo, rank)] = (author, n)
    return out


def commit_count(commits):
    return dict(collections.Counter(c["repo_name"] for c in commit_rows(commits)))


def repo_size(contents):
    totals = {}
    for c in content_rows(contents):
        totals.setdefault(c["repo_name"], None)
        if c["size"] is not None:
            totals[c["repo_name"]] = (totals[c["repo_name"]] or 0) + c["size"]
    return totals


def physical_lines(content, binary):
    if binary is True or not content:
        return 0
    return content.count("\n") + (0 if content.endswith("\n") else 1)


def lines_of_code(contents):
    totals = collections.Counter()
    for c in content_rows(contents):
        totals[c["repo_name"]] += physical_lines(c["content"], c["binary"])
    return dict(totals)


def ranked(mapping, k):
    items = sorted(mapping.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return {rank: (repo, value) for rank, (repo, value) in enumerate(items, 1)}


def _day(ts):
    return ts.astimezone(UTC).date()


def _start(d):
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def period(ts, grain):
    d = _day(ts)
    if grain == "week":
        d = d - dt.timedelta(days=d.weekday())
    elif grain == "month":
        d = d.replace(day=1)
    return _start(d)


def commit_frequency(commits, grain):
    counts = collections.Counter()
    for c in commit_rows(commits):
        if c["commit_ts"] is not None:
            counts[(c["repo_name"], period(c["commit_ts"], grain))] += 1
    return dict(counts)


def repo_activity_span(commits):
    out = {}
    for c in commit_rows(commits):
        first, last, days = out.get(c["repo_name"], (None, None, set()))
        ts = c["commit_ts"]
        if ts is not None:
            first = ts if first is None or ts < first else first
            last = ts if last is None or ts > last else last
            days.add(_day(ts))
        out[c["repo_name"]] = (first, last, days)
    return {k: (f, l, len(d)) for k, (f, l, d) in out.items()}


def contributors_per_repo(commits):
    names = collections.defaultdict(set)
    for c in commit_rows(commits):
        names[c["repo_name"]]
        if c["author_name"] is not None:
            names[c["repo_name"]].add(c["author_name"])
    return {k: len(v) for k, v in names.items()}


def distinct_commit_count(commits):
    rows, hashes = collections.Counter(), collections.defaultdict(set)
    for c in commit_rows(commits):
        rows[c["repo_name"]] += 1
        if c["commit"] is not None:
            hashes[c["repo_name"]].add(c["commit"])
    return {k: (rows[k], len(hashes[k])) for k in rows}


def author_totals(commits):
    rows, repos = collections.Counter(), collections.defaultdict(set)
    for c in commit_rows(commits):
        if c["author_name"] is not None:
            rows[c["author_name"]] += 1
            repos[c["author_name"]].add(c["repo_name"])
    return {k: (rows[k], len(repos[k])) for k in rows}


def file_age(files, commits, as_of):
    dated = collections.defaultdict(list)
    for c in commit_rows(commits):
        if c["commit_ts"] is not None and c["commit_ts"] <= as_of:
            dated[(c["repo_name"], c["commit"])].append(c["commit_ts"])
    spans = {}
    for repo, commit, path in zip(files["repo_name"], files["commit"], files["path"]):
        if repo is None or path is None or (repo, commit) not in dated:
            continue
        times = dated[(repo, commit)]
        first, last = spans.get((repo, path), (min(times), max(times)))
        spans[(repo, path)] = (min(first, min(times)), max(last, max(times)))
    return {
        k: (f, l, (as_of.date() - _day(f)).days) for k, (f, l) in spans.items()
    }


def path_change_counts(files):
    hashes = collections.defaultdict(set)
    for repo, commit, path in zip(files["repo_name"], files["commit"], files["path"]):
        if repo is not None and path is not None:
            hashes[(repo, path)].add(commit)
    return {k: len(v) for k, v in hashes.items()}


def _list_key(names):
    names = names or []
    return (len(names), [(n is not None, n or "") for n in names])


def repo_languages(languages):
    best = {}
    for row in languages:
        if row["corrupt"] or row["repo_name"] is None:
            continue
        names = [e[0] for e in row["language"]] if row["language"] is not None else None
        current = best.get(row["repo_name"])
        if current is None or _list_key(names) > _list_key(current):
            best[row["repo_name"]] = names or []
    return best


def chosen_records(languages):
    chosen = {}
    for row in languages:
        if row["corrupt"] or row["repo_name"] is None:
            continue
        names = [e[0] for e in row["language"]] if row["language"] is not None else None
        key = _list_key(names)
        current = chosen.get(row["repo_name"])
        if current is None or key > current[0]:
            chosen[row["repo_name"]] = (key, row["language"] or [])
    return {repo: entries for repo, (_, entries) in chosen.items()}


def _sum_or_none(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def language_totals(languages):
    repos, amounts = collections.defaultdict(set), collections.defaultdict(list)
    for repo, entries in chosen_records(languages).items():
        for name, count in entries:
            if name is not None:
                repos[name].add(repo)
                amounts[name].append(count)
    return {name: (len(repos[name]), _sum_or_none(amounts[name])) for name in repos}


def repo_language_shares(languages):
    out = {}
    for repo, entries in chosen_records(languages).items():
        total = _sum_or_none([b for _, b in entries])
        per = collections.defaultdict(list)
        for name, count in entries:
            if name is not None:
                per[name].append(count)
        for name, counts in per.items():
            amount = _sum_or_none(counts)
            share = amount / total if amount is not None and total else None
            out[(repo, name)] = (amount, share)
    return out


def primary_language(languages):
    out = {}
    for repo, entries in chosen_records(languages).items():
        per = collections.defaultdict(list)
        for name, count in entries:
            if name is not None and count is not None:
                per[name].append(count)
        if per:
            out[repo] = sorted(per.items(), key=lambda kv: (-sum(kv[1]), kv[0]))[0][0]
    return out


def language_commit_activity(commits, languages):
    primary = primary_language(languages)
    counts = collections.Counter()
    for c in commit_rows(commits):
        if c["commit_ts"] is not None and c["repo_name"] in primary:
            counts[(primary[c["repo_name"]], period(c["commit_ts"], "month"))] += 1
    return dict(counts)


def largest_files(contents, k=3):
    firsts = {}
    for c in content_rows(contents):
        if c["id"] is None or c["size"] is None:
            continue
        firsts.setdefault((c["repo_name"], c["id"]), c)
    per_repo = collections.defaultdict(list)
    for (repo, _), c in firsts.items():
        per_repo[repo].append(c)
    out = {}
    for repo, rows in per_repo.items():
        rows.sort(key=lambda c: (-c["size"], null_last(c["path"]), c["id"]))
        for rank, c in enumerate(rows[:k], 1):
            out[(repo, rank)] = (c["id"], c["path"], c["size"], c["binary"])
    return out


def fork_commit_overlap(commits):
    pairs = collections.defaultdict(set)
    for c in commits:
        if c["corrupt"] or c["commit"] is None or c["repo_name"] is None:
            continue
        for fork in c["repo_names"][1:]:
            if fork is not None and fork != c["repo_name"]:
                pairs[(c["repo_name"], fork)].add(c["commit"])
    return {k: len(v) for k, v in pairs.items()}


def fork_network(commits):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in commits:
        if c["corrupt"]:
            continue
        names = [n for n in c["repo_names"] if n is not None]
        for n in names:
            parent.setdefault(n, n)
        if c["repo_name"] is not None:
            for n in names:
                a, b = find(c["repo_name"]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def commit_generation(commits):
    firsts = {}
    for c in commits:
        if not c["corrupt"] and c["commit"] is not None:
            firsts.setdefault(c["commit"], c)
    parents = {h: [p for p in set(c["parents"]) if p in firsts] for h, c in firsts.items()}
    generation = {}
    for start in parents:
        stack = [start]
        while stack:
            node = stack[-1]
            if node in generation:
                stack.pop()
                continue
            pending = [p for p in parents[node] if p not in generation]
            if pending:
                stack.extend(pending)
            else:
                generation[node] = 1 + max((generation[p] for p in parents[node]), default=0)
                stack.pop()
    return {h: (firsts[h]["repo_name"], g) for h, g in generation.items()}


def bad_messages(feeds):
    out = set()
    for name, table in feeds.items():
        for p, o, v in _sorted_feed(table):
            if R.parse_object(v) is None:
                out.add((name, p, o))
    return out


def feed_replays(feeds):
    out = {}
    for name, table in feeds.items():
        first = {}
        for p, o, v in _sorted_feed(table):
            if v is None:
                continue
            key = (p, hashlib.sha256(v).hexdigest(), v)
            if key in first:
                out[(name, p, o)] = first[key]
            else:
                first[key] = o
    return out


def late_commits(commits, days=30):
    newest, out = {}, {}
    for c in commits:
        if c["corrupt"] or c["repo_name"] is None or c["commit_ts"] is None:
            continue
        p = c["msg_partition"]
        m = newest.get(p)
        if m is not None and c["commit_ts"] < m - dt.timedelta(days=days):
            out[(p, c["msg_offset"])] = int((m - c["commit_ts"]).total_seconds() // 86400)
        newest[p] = c["commit_ts"] if m is None else max(m, c["commit_ts"])
    return out


def first_commits(commits):
    out = {}
    for c in commits:
        if not c["corrupt"] and c["commit"] is not None:
            out.setdefault(c["commit"], (c["msg_partition"], c["msg_offset"], c["repo_name"], c["author_name"], c["commit_ts"]))
    return out


def encode_answer(repo_name):
    if repo_name is None:
        return '{"commit_number":1}'
    return '{"repo_name":' + json.dumps(repo_name, ensure_ascii=False, separators=(",", ":")) + ',"commit_number":1}'
