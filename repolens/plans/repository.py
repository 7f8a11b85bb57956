"""Per-repository questions over decoded commits and file records.

Inputs are the outputs of :mod:`repolens.operators.decode` (batch or landed).
"Commit rows" are decoded commits with a repository; replayed messages count
again, as the service always counted them. Repository and author names compare
exactly: case, padding and Unicode form all distinguish names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.text import commit_summary, physical_lines
from repolens.functions.time import utc_date
from repolens.operators.decode import (
    DECODED_COMMITS_SQL,
    DECODED_CONTENTS_SQL,
    commit_rows,
    content_rows,
)
from repolens.operators.relational import (
    first_per_group,
    name_order,
    top_overall,
    top_per_group,
    where_equals,
)


def author_commit_counts(commits: DataFrame) -> DataFrame:
    """Commits per (repo_name, author_name); a NULL author is its own group."""
    return (
        commit_rows(commits)
        .groupBy("repo_name", "author_name")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def _author_rank_key():
    """Most commits first, then the smallest name, NULL names last."""
    return F.struct(
        (-F.col("commits")).alias("c"),
        F.col("author_name").isNull().alias("n"),
        F.col("author_name").alias("a"),
    )


def top_contributor(commits: DataFrame, repo: str | None = None) -> DataFrame:
    """Each repository's author with the most commits (ties: smallest name,
    NULL last). Forks listed after the home repository get nothing."""
    return top_contributor_of(author_commit_counts(where_equals(commits, "repo_name", repo)))


def top_contributor_of(author_counts: DataFrame) -> DataFrame:
    """:func:`top_contributor` from (repo_name, author_name, commits) counts."""
    return first_per_group(
        author_counts,
        ["repo_name"],
        _author_rank_key(),
        F.struct("author_name", "commits"),
    )


def top_contributors_k(commits: DataFrame, k: int = 3) -> DataFrame:
    """Each repository's ``k`` authors with the most commits, ranked 1..k."""
    ranked = top_per_group(
        author_commit_counts(commits),
        ["repo_name"],
        [F.col("commits").desc(), name_order("author_name")],
        k,
    )
    return ranked.select("repo_name", "rank", "author_name", "commits")


def commit_count(commits: DataFrame, repo: str | None = None) -> DataFrame:
    """All-time commit rows per repository."""
    return (
        commit_rows(where_equals(commits, "repo_name", repo))
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def most_commits(commits: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` repositories with the most commits; ties by name."""
    return top_overall(
        commit_count(commits), [F.col("commits").desc(), F.col("repo_name").asc()], k
    ).select("rank", "repo_name", "commits")


def repo_size(contents: DataFrame, repo: str | None = None) -> DataFrame:
    """Sum of recorded file sizes per repository; NULL when no size is known.
    ``binary`` and ``copies`` do not matter."""
    return (
        content_rows(where_equals(contents, "repo_name", repo))
        .groupBy("repo_name")
        .agg(F.sum("size").cast("bigint").alias("total_bytes"))
    )


def largest_repos(contents: DataFrame, k: int = 10) -> DataFrame:
    """Repositories ranked by total recorded file size."""
    sized = repo_size(contents).filter(F.col("total_bytes").isNotNull())
    return top_overall(
        sized, [F.col("total_bytes").desc(), F.col("repo_name").asc()], k
    ).select("rank", "repo_name", "total_bytes")


def lines_of_code(contents: DataFrame, repo: str | None = None) -> DataFrame:
    """Physical lines held in each repository's file contents (binary, NULL and
    empty contents count 0; CRLF counts once per line)."""
    return summed_lines(contents, physical_lines(F.col("content"), F.col("binary")), repo)


def summed_lines(files: DataFrame, lines: Column, repo: str | None = None) -> DataFrame:
    """Total of ``lines`` over the files of each repository."""
    rows = content_rows(where_equals(files, "repo_name", repo))
    return rows.groupBy("repo_name").agg(F.sum(lines).cast("bigint").alias("lines"))


def most_lines(contents: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` repositories with the most lines of code; ties by name."""
    return top_overall(
        lines_of_code(contents), [F.col("lines").desc(), F.col("repo_name").asc()], k
    ).select("rank", "repo_name", "lines")


def repo_activity_span(commits: DataFrame) -> DataFrame:
    """First and last commit time and the number of distinct UTC dates with a
    dated commit, per repository."""
    days = commit_rows(commits).select(
        "repo_name", "commit_ts", utc_date(F.col("commit_ts")).alias("day")
    )
    return days.groupBy("repo_name").agg(
        F.min("commit_ts").alias("first_ts"),
        F.max("commit_ts").alias("last_ts"),
        F.count_distinct("day").alias("active_days"),
    )


def contributors_per_repo(commits: DataFrame) -> DataFrame:
    """Distinct non-null author names per repository."""
    return (
        commit_rows(commits)
        .groupBy("repo_name")
        .agg(F.count_distinct("author_name").alias("authors"))
    )


def distinct_commit_count(commits: DataFrame) -> DataFrame:
    """Commit rows next to distinct commit hashes per repository: the gap is the
    number of replayed messages."""
    return (
        commit_rows(commits)
        .groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("commit_rows"),
            F.count_distinct("commit").alias("distinct_commits"),
        )
    )


def author_totals(commits: DataFrame) -> DataFrame:
    """Commit rows and distinct repositories per non-null author name."""
    return (
        commit_rows(commits)
        .filter(F.col("author_name").isNotNull())
        .groupBy("author_name")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_distinct("repo_name").alias("repos"),
        )
    )


def commits_by_author(commits: DataFrame, name: str, brief: bool = False) -> DataFrame:
    """Every decoded commit whose author name equals ``name`` exactly, in any
    repository. ``brief`` keeps author_name, commit and message."""
    rows = commits.filter(~F.col("corrupt") & (F.col("author_name") == F.lit(name)))
    if brief:
        return rows.select("author_name", "commit", "message")
    return rows.select(
        "msg_partition",
        "msg_offset",
        "commit",
        "repo_name",
        "author_name",
        "author_email",
        "commit_ts",
        "subject",
        "message",
    )


def repo_commits(commits: DataFrame, repo: str) -> DataFrame:
    """The commits whose home repository is ``repo`` (forks excluded)."""
    return where_equals(commits, "repo_name", repo).select(
        "msg_partition", "msg_offset", "commit", "author_name", "commit_ts"
    )


# A sign-off trailer: a message line starting with this text.
SIGN_OFF = "Signed-off-by: "


def signed_off_share(commits: DataFrame) -> DataFrame:
    """Per repository: commit rows, rows whose message has a line starting
    with "Signed-off-by: ", and their share."""
    signed = F.coalesce(F.col("message").rlike(rf"(^|\n){SIGN_OFF}"), F.lit(False))
    return (
        commit_rows(commits)
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("commits"), F.count(F.when(signed, 1)).alias("signed_off"))
        .withColumn("signed_off_share", (F.col("signed_off") / F.col("commits")).cast("double"))
    )


def commit_summaries(commits: DataFrame) -> DataFrame:
    """Every decoded commit labelled with its hash and trimmed message."""
    return commits.filter(~F.col("corrupt")).select(
        "msg_partition",
        "msg_offset",
        "commit",
        commit_summary(F.col("commit"), F.col("message")).alias("summary"),
    )


# Reference SQL (DuckDB) for the queries above, over the captured topic tables.

AUTHOR_COMMIT_COUNTS_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, author_name, count(*) AS commits FROM commit_rows GROUP BY repo_name, author_name"""

_RANKED_AUTHORS = f"""WITH {DECODED_COMMITS_SQL}, counts AS (
    SELECT repo_name, author_name, count(*) AS commits FROM commit_rows GROUP BY repo_name, author_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY commits DESC, author_name ASC NULLS LAST) AS rank
    FROM counts
)"""

TOP_CONTRIBUTOR_SQL = f"""{_RANKED_AUTHORS}
SELECT repo_name, author_name, commits FROM ranked WHERE rank = 1"""

TOP_CONTRIBUTORS_K_SQL = f"""{_RANKED_AUTHORS}
SELECT repo_name, CAST(rank AS INTEGER) AS rank, author_name, commits FROM ranked WHERE rank <= 3"""

COMMIT_COUNT_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, count(*) AS commits FROM commit_rows GROUP BY repo_name"""

MOST_COMMITS_SQL = f"""WITH {DECODED_COMMITS_SQL}, counts AS (
    SELECT repo_name, count(*) AS commits FROM commit_rows GROUP BY repo_name
)
SELECT CAST(row_number() OVER (ORDER BY commits DESC, repo_name) AS INTEGER) AS rank, repo_name, commits
FROM counts ORDER BY commits DESC, repo_name LIMIT 1"""

REPO_SIZE_SQL = f"""WITH {DECODED_CONTENTS_SQL}
SELECT repo_name, CAST(sum(size) AS BIGINT) AS total_bytes FROM content_rows GROUP BY repo_name"""

LARGEST_REPOS_SQL = f"""WITH {DECODED_CONTENTS_SQL}, sizes AS (
    SELECT repo_name, CAST(sum(size) AS BIGINT) AS total_bytes FROM content_rows GROUP BY repo_name
)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, repo_name) AS INTEGER) AS rank, repo_name, total_bytes
FROM sizes WHERE total_bytes IS NOT NULL ORDER BY total_bytes DESC, repo_name LIMIT 10"""

LINES_SQL = """CASE WHEN "binary" IS TRUE OR content IS NULL OR content = '' THEN 0
     ELSE length(content) - length(replace(content, chr(10), '')) + CASE WHEN suffix(content, chr(10)) THEN 0 ELSE 1 END END"""

LINES_OF_CODE_SQL = f"""WITH {DECODED_CONTENTS_SQL}
SELECT repo_name, CAST(sum({LINES_SQL}) AS BIGINT) AS lines FROM content_rows GROUP BY repo_name"""

MOST_LINES_SQL = f"""WITH {DECODED_CONTENTS_SQL}, totals AS (
    SELECT repo_name, CAST(sum({LINES_SQL}) AS BIGINT) AS lines FROM content_rows GROUP BY repo_name
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, repo_name) AS INTEGER) AS rank, repo_name, lines
FROM totals ORDER BY lines DESC, repo_name LIMIT 1"""

REPO_ACTIVITY_SPAN_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, min(commit_ts) AS first_ts, max(commit_ts) AS last_ts,
       count(DISTINCT CAST(commit_ts AS DATE)) AS active_days
FROM commit_rows GROUP BY repo_name"""

CONTRIBUTORS_PER_REPO_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, count(DISTINCT author_name) AS authors FROM commit_rows GROUP BY repo_name"""

DISTINCT_COMMIT_COUNT_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, count(*) AS commit_rows, count(DISTINCT "commit") AS distinct_commits
FROM commit_rows GROUP BY repo_name"""

AUTHOR_TOTALS_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT author_name, count(*) AS commits, count(DISTINCT repo_name) AS repos
FROM commit_rows WHERE author_name IS NOT NULL GROUP BY author_name"""

COMMITS_BY_AUTHOR_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT msg_partition, msg_offset, "commit", repo_name, author_name, author_email, commit_ts, subject, message
FROM decoded_commits WHERE NOT corrupt AND author_name = 'release-bot'"""

REPO_COMMITS_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT msg_partition, msg_offset, "commit", author_name, commit_ts
FROM decoded_commits WHERE repo_name = 'orchardlabs/mainline'"""

COMMIT_SUMMARIES_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT msg_partition, msg_offset, "commit",
       'Commit: ' || coalesce("commit", '') || ', msg:''' ||
       coalesce(regexp_replace(message, '^[\\s\\x{{0B}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\s\\x{{0B}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$', '', 'g'), '') || '''' AS summary
FROM decoded_commits WHERE NOT corrupt"""

SIGNED_OFF_SHARE_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, count(*) AS commits,
       count(*) FILTER (WHERE regexp_matches(message, '(^|\n){SIGN_OFF}')) AS signed_off,
       CAST(signed_off AS DOUBLE) / count(*) AS signed_off_share
FROM commit_rows GROUP BY repo_name"""
