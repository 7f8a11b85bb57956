"""Files that change together, and how the code grew over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.text import physical_lines
from repolens.functions.time import utc_literal, utc_month_start
from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_CONTENTS_SQL
from repolens.operators.relational import first_per_group, where_equals
from repolens.plans.repository import LINES_SQL


def file_coupling(files: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of files that at least ``least`` commits of a repository touched
    together, and the share of these among the commits that touched either.

    ``files`` are rows of ``repo_name, commit, path``; repeated ones count once.
    A file in fewer than ``least`` commits can't be in a result, so such files,
    the great majority, leave before any pair is made."""
    touched = files.select("repo_name", "commit", "path").dropna().distinct()
    counts = touched.groupBy("repo_name", "path").agg(F.count(F.lit(1)).alias("commits")).filter(F.col("commits") >= least)
    often = touched.join(counts, ["repo_name", "path"])
    a = often.select("repo_name", "commit", F.col("path").alias("path_a"), F.col("commits").alias("commits_a"))
    b = often.select("repo_name", "commit", F.col("path").alias("path_b"), F.col("commits").alias("commits_b"))
    together = a.join(b, ["repo_name", "commit"]).filter("path_a < path_b")
    shared = together.groupBy("repo_name", "path_a", "path_b", "commits_a", "commits_b").agg(F.count(F.lit(1)).alias("shared_commits"))
    either = F.col("commits_a") + F.col("commits_b") - F.col("shared_commits")
    return shared.filter(F.col("shared_commits") >= least).select(
        "repo_name", "path_a", "path_b", "shared_commits", (F.col("shared_commits") / either).alias("coupling")
    )


def dated_versions(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """File versions with ``ts``, the first time given for their commit. Those
    without a time, repository or path are left out."""
    times = commits.filter(F.col("commit").isNotNull()).groupBy("commit").agg(F.min("commit_ts").alias("ts")).filter("ts IS NOT NULL")
    return versions.select("version_id", "repo_name", "path", "commit", "blob_id").dropna(subset=["repo_name", "path"]).join(times, "commit")


def blob_lines(contents: DataFrame) -> DataFrame:
    """The ``lines`` of each captured content, by its ``blob_id``."""
    return first_per_group(
        contents.filter(F.col("id").isNotNull()).select(
            F.col("id").alias("blob_id"), "msg_partition", "msg_offset", physical_lines(F.col("content"), F.col("binary")).alias("lines")
        ),
        ["blob_id"], F.struct("msg_partition", "msg_offset"), F.struct("lines"),
    )


def code_diff(
    versions: DataFrame, commits: DataFrame, contents: DataFrame, start: dt.datetime | str, end: dt.datetime | str, repo: str | None = None
) -> DataFrame:
    """Files whose content at ``end`` differs from that at ``start``: added,
    changed or deleted, with the lines before and after. Lines of content that was
    never captured are null. A file that changed back gives no row."""
    ts, order = F.col("ts"), F.struct("ts", "version_id")
    dated = dated_versions(where_equals(versions, "repo_name", repo), commits).filter(ts <= utc_literal(end))
    blob = F.struct("blob_id")  # max_by() passes over null values, but not over structs of them
    states = dated.groupBy("repo_name", "path").agg(
        F.max_by(blob, F.when(ts <= utc_literal(start), order))["blob_id"].alias("old_blob"), F.max_by(blob, order)["blob_id"].alias("new_blob")
    )
    changed = states.filter(~F.col("old_blob").eqNullSafe(F.col("new_blob")))
    lines = blob_lines(contents)
    for side in ("old", "new"):
        changed = changed.join(lines.select(F.col("blob_id").alias(f"{side}_blob"), F.col("lines").alias(f"{side}_lines")), f"{side}_blob", "left")
    change = F.when(F.col("old_blob").isNull(), "added").when(F.col("new_blob").isNull(), "deleted").otherwise("changed")
    return changed.select("repo_name", "path", change.alias("change"), "old_blob", "new_blob", "old_lines", "new_lines")


def lines_of_code_history(versions: DataFrame, commits: DataFrame, contents: DataFrame) -> DataFrame:
    """Lines of code and number of files of each repository at the end of every
    UTC month in which a file changed.

    ``versions`` are rows of ``version_id, repo_name, path, commit, blob_id``; a
    null blob means that the file was deleted. A version counts from the first
    time given for its commit. Versions without a time or with content that was
    never captured are left out.

    Only a file's last version in a month matters. Its difference to the file's
    version before is added up by month, so no month is filled in for files that
    didn't change."""
    known = dated_versions(versions, commits).join(blob_lines(contents), "blob_id", "left").filter("blob_id IS NULL OR lines IS NOT NULL")
    last = known.groupBy("repo_name", "path", utc_month_start(F.col("ts")).alias("period_start")).agg(
        F.max_by(
            F.struct(F.coalesce("lines", F.lit(0)).alias("lines"), F.col("blob_id").isNotNull().cast("long").alias("files")),
            F.struct("ts", "version_id"),
        ).alias("state")
    )
    before = Window.partitionBy("repo_name", "path").orderBy("period_start")

    def change(field: str) -> Column:
        state = F.col(f"state.{field}")
        return state - F.coalesce(F.lag(state).over(before), F.lit(0))

    changes = last.select("repo_name", "period_start", change("lines").alias("lines"), change("files").alias("files"))
    months = changes.groupBy("repo_name", "period_start").agg(F.sum("lines").alias("lines"), F.sum("files").alias("files"))
    so_far = Window.partitionBy("repo_name").orderBy("period_start")
    return months.select("repo_name", "period_start", F.sum("lines").over(so_far).alias("lines"), F.sum("files").over(so_far).alias("files"))


# Reference SQL (DuckDB) -------------------------------------------------------

FILE_COUPLING_SQL = """WITH touched AS (
    SELECT DISTINCT repo_name, "commit", path FROM commit_files WHERE repo_name IS NOT NULL AND path IS NOT NULL
), counts AS (
    SELECT repo_name, path, count(*) AS n FROM touched GROUP BY ALL
), pairs AS (
    SELECT a.repo_name, a.path AS path_a, b.path AS path_b, count(*) AS shared_commits
    FROM touched a JOIN touched b ON a.repo_name = b.repo_name AND a."commit" = b."commit" AND a.path < b.path
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT p.repo_name, path_a, path_b, shared_commits, shared_commits / (a.n + b.n - shared_commits) AS coupling
FROM pairs p JOIN counts a ON a.repo_name = p.repo_name AND a.path = path_a
JOIN counts b ON b.repo_name = p.repo_name AND b.path = path_b"""

LINES_OF_CODE_HISTORY_SQL = f"""WITH {DECODED_COMMITS_SQL}, {DECODED_CONTENTS_SQL}, times AS (
    SELECT "commit", min(commit_ts) AS ts FROM decoded_commits WHERE commit_ts IS NOT NULL GROUP BY ALL
), blobs AS (
    SELECT id, {LINES_SQL} AS lines FROM decoded_contents WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition, msg_offset) = 1
), known AS (
    SELECT version_id, repo_name, path, ts, date_trunc('month', ts) AS period_start, blob_id, coalesce(lines, 0) AS lines
    FROM file_versions JOIN times USING ("commit") LEFT JOIN blobs ON id = blob_id
    WHERE repo_name IS NOT NULL AND path IS NOT NULL AND (blob_id IS NULL OR id IS NOT NULL)
), months AS (
    SELECT DISTINCT repo_name, period_start FROM known
), states AS (
    SELECT m.repo_name, m.period_start, lines, blob_id
    FROM months m JOIN known k ON k.repo_name = m.repo_name AND k.period_start <= m.period_start
    QUALIFY row_number() OVER (PARTITION BY m.repo_name, m.period_start, path ORDER BY ts DESC, version_id DESC) = 1
)
SELECT repo_name, period_start, CAST(sum(lines) AS BIGINT) AS lines, count(blob_id) AS files FROM states GROUP BY ALL"""
