"""Running aggregates over feed streams.

The batch query functions of :mod:`repolens.plans` work unchanged on
streaming DataFrames; here they run as stateful streaming aggregations in
``update`` mode whose changes go to a keyed change table
(:mod:`repolens.streaming.changelog`). The state lives in the checkpoint, so a
restart on the same checkpoint resumes the counts exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.decode import DECODED_COMMITS_SQL, commit_rows
from repolens.plans.languages import repo_languages

# Windows of seven days start on Mondays when offset four days from the epoch,
# which fell on a Thursday.
WEEK = "7 days"
WEEK_START_OFFSET = "4 days"


def weekly_commits_with_lateness(commits: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Commits per repository and Monday-based UTC week with an event-time
    watermark: a week's state is released, and later rows for it dropped, once
    the newest commit time seen is more than ``lateness`` past the week's end.
    A week that is already that old when its first rows arrive is counted
    from those rows alone, which stays within the allowed lower bound."""
    dated = commit_rows(commits).filter(F.col("commit_ts").isNotNull())
    # Grouping on a window of the watermarked column lets Spark evict a week's
    # state once the watermark passes its end. Rows for an evicted week are
    # dropped from the next micro-batch on (the late-row watermark trails the
    # eviction watermark by one batch).
    weekly = (
        dated.withWatermark("commit_ts", lateness)
        .groupBy("repo_name", F.window("commit_ts", WEEK, WEEK, WEEK_START_OFFSET))
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    return weekly.select("repo_name", F.col("window.start").alias("period_start"), "commits")


def first_occurrences(commits: DataFrame) -> DataFrame:
    """One row per distinct commit hash, taken from its smallest
    (msg_partition, msg_offset). As a streaming aggregate the state holds one
    row per hash and only improves, so replays and restarts never re-emit a
    different first occurrence."""
    rows = commits.filter(~F.col("corrupt") & F.col("commit").isNotNull())
    first = rows.groupBy("commit").agg(
        F.min_by(
            F.struct("msg_partition", "msg_offset", "repo_name", "author_name", "commit_ts"),
            F.struct("msg_partition", "msg_offset"),
        ).alias("_f")
    )
    return first.select(
        "commit",
        "_f.msg_partition",
        "_f.msg_offset",
        "_f.repo_name",
        "_f.author_name",
        "_f.commit_ts",
    )


def merged_language_lists(language_facts: DataFrame) -> DataFrame:
    """The resolved language list per repository as a running merge: the rule
    is a maximum, so merging is order-free and re-merging a batch is a no-op."""
    return repo_languages(language_facts)


# Reference SQL (DuckDB) for the first occurrences, over the captured topic table.
FIRST_OCCURRENCES_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT "commit", arg_min(msg_partition, struct_pack(p := msg_partition, o := msg_offset)) AS msg_partition,
       arg_min(msg_offset, struct_pack(p := msg_partition, o := msg_offset)) AS msg_offset,
       arg_min(repo_name, struct_pack(p := msg_partition, o := msg_offset)) AS repo_name,
       arg_min(author_name, struct_pack(p := msg_partition, o := msg_offset)) AS author_name,
       arg_min(commit_ts, struct_pack(p := msg_partition, o := msg_offset)) AS commit_ts
FROM decoded_commits WHERE NOT corrupt AND "commit" IS NOT NULL GROUP BY 1"""
