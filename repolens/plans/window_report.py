"""The service's answers for a time window, from landed fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.time import utc_literal
from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_CONTENTS_SQL
from repolens.operators.relational import where_equals
from repolens.plans.languages import CHOSEN_LANGUAGES_SQL, repo_languages


def window_report(
    commits: DataFrame, sizes: DataFrame, languages: DataFrame, start: dt.datetime | str, end: dt.datetime | str, repo: str | None = None
) -> DataFrame:
    """One row per repository of the three fact tables, or only ``repo``: its
    commits with ``start <= commit_ts < end``, the author with the most of them
    (ties: smallest name, null last), and its size and languages at any time."""
    commits, sizes, languages = (where_equals(f, "repo_name", repo).filter("repo_name IS NOT NULL") for f in (commits, sizes, languages))
    inside = (F.col("commit_ts") >= utc_literal(start)) & (F.col("commit_ts") < utc_literal(end))
    by_author = commits.groupBy("repo_name", "author_name").agg(F.count_if(inside).alias("n"))
    rank = F.struct(-F.col("n"), F.col("author_name").isNull(), "author_name")
    answers = by_author.groupBy("repo_name").agg(
        F.sum("n").alias("commits"), F.min_by(F.struct("author_name", "n"), rank).alias("top")
    )
    bytes_of = sizes.groupBy("repo_name").agg(F.sum("size").alias("total_bytes"))
    return (
        answers.join(bytes_of, "repo_name", "full").join(repo_languages(languages), "repo_name", "full")
        .select(
            "repo_name",
            F.coalesce("commits", F.lit(0)).alias("commits"),
            F.when(F.col("commits") > 0, F.col("top.author_name")).alias("top_author"),
            F.when(F.col("commits") > 0, F.col("top.n")).alias("top_author_commits"),
            "total_bytes",
            "languages",
        )
    )


# Reference SQL (DuckDB), over the captured topic tables.
WINDOW_REPORT_SQL = f"""WITH {DECODED_COMMITS_SQL}, {DECODED_CONTENTS_SQL}, {CHOSEN_LANGUAGES_SQL}, repos AS (
    SELECT repo_name FROM commit_rows UNION SELECT repo_name FROM content_rows UNION SELECT repo_name FROM chosen
), authors AS (
    SELECT repo_name, author_name, count(*) AS n FROM commit_rows
    WHERE commit_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND commit_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL
), tops AS (
    SELECT repo_name, CAST(sum(n) OVER (PARTITION BY repo_name) AS BIGINT) AS commits, author_name AS top_author, n AS top_author_commits
    FROM authors QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY n DESC, author_name NULLS LAST) = 1
)
SELECT repo_name, coalesce(commits, 0) AS commits, top_author, top_author_commits, total_bytes, languages
FROM repos LEFT JOIN tops USING (repo_name)
LEFT JOIN (SELECT repo_name, CAST(sum(size) AS BIGINT) AS total_bytes FROM content_rows GROUP BY ALL) USING (repo_name)
LEFT JOIN (SELECT repo_name, languages FROM chosen) USING (repo_name)
WHERE repo_name IS NOT NULL"""
