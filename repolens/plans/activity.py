"""Time-based commit questions: frequency per UTC day, week or month, language
activity per month, and the age of files.

Periods are computed in UTC from epoch arithmetic, independent of the session
time zone. ``tz_offset`` is never applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.time import period_start, utc_date, utc_literal
from repolens.operators.decode import DECODED_COMMITS_SQL, commit_rows
from repolens.operators.relational import where_equals


# Partition column of landed commits (see repolens.tables.land_decoded).
MONTH_PARTITION = "commit_month"


def _as_utc(ts: dt.datetime | str) -> dt.datetime:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def _prune_months(rows: DataFrame, start, end) -> DataFrame:
    """Adds the month range implied by [start, end) as a filter on the
    ``commit_month`` partition column, so the scan skips other months."""
    if start is not None:
        rows = rows.filter(F.col(MONTH_PARTITION) >= F.lit(_as_utc(start).strftime("%Y-%m")))
    if end is not None:
        rows = rows.filter(F.col(MONTH_PARTITION) <= F.lit(_as_utc(end).strftime("%Y-%m")))
    return rows


def commit_frequency(
    commits: DataFrame,
    grain: str = "day",
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    repo: str | None = None,
) -> DataFrame:
    """Commits per repository and UTC period ('day', 'week' starting Monday, or
    'month'), counting dated commit rows with ``start <= commit_ts < end``.
    Periods without commits are omitted."""
    rows = commit_rows(where_equals(commits, "repo_name", repo)).filter(
        F.col("commit_ts").isNotNull()
    )
    if start is not None:
        rows = rows.filter(F.col("commit_ts") >= utc_literal(start))
    if end is not None:
        rows = rows.filter(F.col("commit_ts") < utc_literal(end))
    if MONTH_PARTITION in commits.columns:
        rows = _prune_months(rows, start, end)
    return rows.groupBy(
        "repo_name", period_start(F.col("commit_ts"), grain).alias("period_start")
    ).agg(F.count(F.lit(1)).alias("commits"))


def language_commit_activity(commits: DataFrame, primary: DataFrame) -> DataFrame:
    """Monthly commits per primary language. ``primary`` maps repo_name to
    language (see :func:`repolens.plans.languages.primary_languages`).

    Commits are first reduced to (repository, month) counts, so the join with
    the one-row-per-repository language table moves counts, not commits."""
    monthly = commit_frequency(commits, "month")
    return (
        monthly.join(primary, "repo_name")
        .groupBy("language", "period_start")
        .agg(F.sum("commits").cast("bigint").alias("commits"))
    )


def weekly_active_authors(commits: DataFrame) -> DataFrame:
    """Distinct non-null author names per repository and Monday-based UTC week
    of dated commit rows: contributor activity next to commit frequency."""
    dated = commit_rows(commits).filter(F.col("commit_ts").isNotNull() & F.col("author_name").isNotNull())
    return dated.groupBy(
        "repo_name", period_start(F.col("commit_ts"), "week").alias("period_start")
    ).agg(F.count_distinct("author_name").alias("authors"))


def file_age(
    commit_files: DataFrame,
    commits: DataFrame,
    as_of: dt.datetime | str = "2025-01-01T00:00:00+00:00",
) -> DataFrame:
    """First and last dated commit of each (repository, path) and its age in
    calendar days from the first commit's UTC date to ``as_of``'s UTC date.
    Only commits at or before ``as_of`` count; files naming unknown commits are
    ignored; duplicate file rows and replayed commits change nothing.

    Commits are reduced to one row per (repository, hash) before the join.
    File rows are joined as they are: repeated rows cannot change a minimum or
    a maximum, so deduplicating them would only add a shuffle."""
    limit = utc_literal(as_of)
    dated = (
        commit_rows(commits)
        .filter(F.col("commit_ts").isNotNull() & (F.col("commit_ts") <= limit))
        .groupBy("repo_name", "commit")
        .agg(F.min("commit_ts").alias("first_ts"), F.max("commit_ts").alias("last_ts"))
    )
    touched = commit_files.filter(F.col("repo_name").isNotNull() & F.col("path").isNotNull()).select(
        "repo_name", "commit", "path"
    )
    per_file = (
        touched.join(dated, ["repo_name", "commit"])
        .groupBy("repo_name", "path")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    )
    return per_file.select(
        "repo_name",
        "path",
        "first_ts",
        "last_ts",
        F.datediff(utc_date(limit), utc_date(F.col("first_ts"))).alias("age_days"),
    )


def path_change_counts(commit_files: DataFrame) -> DataFrame:
    """Distinct commits that touched each (repository, path); commits unknown to
    the commit feed still count."""
    return (
        commit_files.filter(F.col("repo_name").isNotNull() & F.col("path").isNotNull())
        .groupBy("repo_name", "path")
        .agg(F.count_distinct("commit").alias("commits"))
    )


# Reference SQL (DuckDB) for the queries above, over the captured tables.


def _frequency_sql(unit: str) -> str:
    return f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, date_trunc('{unit}', commit_ts) AS period_start, count(*) AS commits
FROM commit_rows WHERE commit_ts IS NOT NULL GROUP BY ALL"""


COMMIT_FREQUENCY_DAILY_SQL = _frequency_sql("day")
COMMIT_FREQUENCY_WEEKLY_SQL = _frequency_sql("week")
COMMIT_FREQUENCY_MONTHLY_SQL = _frequency_sql("month")

FILE_AGE_SQL = f"""WITH {DECODED_COMMITS_SQL}, dated AS (
    SELECT repo_name, "commit", commit_ts FROM commit_rows
    WHERE commit_ts IS NOT NULL AND commit_ts <= TIMESTAMP '2025-01-01 00:00:00'
), touched AS (
    SELECT DISTINCT repo_name, "commit", path FROM commit_files
    WHERE repo_name IS NOT NULL AND path IS NOT NULL
)
SELECT t.repo_name, t.path, min(d.commit_ts) AS first_ts, max(d.commit_ts) AS last_ts,
       CAST(date_diff('day', CAST(min(d.commit_ts) AS DATE), DATE '2025-01-01') AS INTEGER) AS age_days
FROM touched t JOIN dated d ON t.repo_name = d.repo_name AND t."commit" = d."commit"
GROUP BY t.repo_name, t.path"""

WEEKLY_ACTIVE_AUTHORS_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, date_trunc('week', commit_ts) AS period_start, count(DISTINCT author_name) AS authors
FROM commit_rows WHERE commit_ts IS NOT NULL AND author_name IS NOT NULL GROUP BY ALL"""

PATH_CHANGE_COUNTS_SQL = """SELECT repo_name, path, count(DISTINCT "commit") AS commits
FROM commit_files WHERE repo_name IS NOT NULL AND path IS NOT NULL GROUP BY repo_name, path"""
