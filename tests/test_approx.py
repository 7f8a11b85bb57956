"""The sketch-based estimates stay within their stated error bounds of the
exact values computed in plain Python."""

from __future__ import annotations

import collections

from table_files import read_table

import brute as B
import plain_decode as R
from repolens.jobs import batch


def test_distinct_authors_within_ten_percent(spark, data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    exact = B.contributors_per_repo(commits)
    got = {r.repo_name: r.authors_approx for r in batch.approx_distinct_authors(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for repo, n in exact.items():
        assert abs(got[repo] - n) <= 0.1 * n, (repo, got[repo], n)
        if n == 0:
            assert got[repo] == 0


def test_file_size_quantiles_meet_rank_bounds(spark, data_dir):
    contents = B.decoded(read_table(data_dir, "content_feed"), R.decode_content)
    sizes = collections.defaultdict(list)
    for c in B.content_rows(contents):
        if c["size"] is not None:
            sizes[c["repo_name"]].append(c["size"])
    got = {r.repo_name: (r.n, r.p50, r.p90) for r in batch.approx_file_size_quantiles(spark, data_dir).collect()}
    assert set(got) == set(sizes)
    for repo, values in sizes.items():
        n, p50, p90 = got[repo]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x >= v) >= (1 - q - 0.01) * n


def test_top_authors_thresholds(spark, data_dir):
    commits = B.decoded(read_table(data_dir, "commit_feed"), R.decode_commit)
    rows = B.commit_rows(commits)
    total = len(rows)
    counts = collections.Counter(c["author_name"] for c in rows if c["author_name"] is not None)
    got = {r.author_name: r.commits_approx for r in batch.approx_top_authors(spark, data_dir).collect()}
    for author, c in counts.items():
        if c >= 0.01 * total:
            assert author in got
        if c < 0.005 * total:
            assert author not in got
    for author, estimate in got.items():
        assert abs(estimate - counts[author]) <= 0.02 * counts[author]
