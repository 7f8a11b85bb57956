"""Streaming jobs over a data folder.

Each job treats the folder's topic captures as topics read from the earliest
offset, runs its Structured Streaming queries until they have caught up
(``availableNow`` trigger), and returns the resulting table. Sinks,
checkpoints and state go to a new folder under the session's shared
checkpoint root for every run; a caller that wants to resume a job keeps
passing the same ``run`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens import tables
from repolens.operators.decode import decode_commit_feed, decode_content_feed, decode_language_feed
from repolens.operators.facts import encode_commit_fact, size_facts
from repolens.plans import activity, answers, repository
from repolens.plans.languages import language_facts, repo_languages
from repolens.schemas import ANSWER_REQUEST, COMMIT_FACT, LANGUAGE_FACT, SIZE_FACT
from repolens.sources.topics import Topic, read_topic, run_until_caught_up, write_topic
from repolens.storage import is_directory, run_folder, write_once
from repolens.streaming import aggregates
from repolens.streaming.changelog import current_rows, run_keyed_updates
from repolens.streaming.feeds import FeedRun, land_table, run_feed
from repolens.streaming.file_feed import file_facts, land_file_changes
from repolens.streaming.lateness import run_late_commit_report
from repolens.streaming.leaders import run_leader_report


# Running aggregates snapshot their change tables every this many batches.
SNAPSHOT_EVERY = 50


def feed_topic(spark: SparkSession, data_dir: str, feed: str) -> Topic:
    """The captured topic of ``feed`` inside a data folder: the table's own
    folder when it is one, else its single file picked out of the data folder."""
    path = tables.table_path(data_dir, tables.FEEDS[feed])
    if is_directory(spark, path):
        return Topic.folder(path)
    return Topic.folder(data_dir, file_filter=f"{tables.FEEDS[feed]}.parquet")


def table_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """A table of the data folder read as a stream of its files."""
    path = tables.table_path(data_dir, table)
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _stream(spark: SparkSession, data_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_topic(spark, feed_topic(spark, data_dir, feed), stream=True, max_files_per_trigger=max_files_per_trigger)


def _feed_job(spark: SparkSession, data_dir: str, feed: str, run: str | None) -> DataFrame:
    run = run or run_folder(spark, f"{feed}_feed_job")
    layout = FeedRun(
        table=f"{run}/table",
        checkpoint=f"{run}/checkpoint",
        answers=Topic.folder(f"{run}/answers"),
    )
    run_until_caught_up(*run_feed(spark, feed, feed_topic(spark, data_dir, feed), layout))
    return spark.read.parquet(layout.table)


def commit_feed_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Commit topic -> commit facts -> answer topic and landed fact table."""
    return _feed_job(spark, data_dir, "commit", run).select(*COMMIT_FACT.fieldNames())


def content_feed_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Content topic -> size facts -> answer topic and landed size table."""
    return _feed_job(spark, data_dir, "content", run).select(*SIZE_FACT.fieldNames())


def language_feed_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Language topic -> language facts -> answer topic and landed table."""
    return _feed_job(spark, data_dir, "language", run).select(*LANGUAGE_FACT.fieldNames())


def read_topic_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The commit topic read as a stream until caught up, landed unchanged."""
    run = run or run_folder(spark, "read_topic")
    raw = _stream(spark, data_dir, "commit")
    run_until_caught_up(land_table(raw, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").select(
        "msg_partition", "msg_offset", "msg_ts", "key", "value"
    )


def write_topic_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Encoded commit answer messages appended to an answer topic, read back."""
    run = run or run_folder(spark, "write_topic")
    commits = decode_commit_feed(_stream(spark, data_dir, "commit"))
    messages = commits.select(encode_commit_fact(F.col("repo_name")).alias("value"))
    topic = Topic.folder(f"{run}/topic")
    run_until_caught_up(write_topic(messages, topic, f"{run}/checkpoint"))
    return read_topic(spark, topic, stream=False).select(F.col("value").cast("string").alias("value"))


def write_table_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Size facts of the content stream appended to a Parquet table, read back."""
    run = run or run_folder(spark, "write_table")
    facts = size_facts(decode_content_feed(_stream(spark, data_dir, "content")))
    run_until_caught_up(land_table(facts, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").select(*SIZE_FACT.fieldNames())


def _running(
    spark: SparkSession,
    updates: DataFrame,
    keys: list[str],
    schema: str,
    job: str,
    run: str | None,
) -> DataFrame:
    run = run or run_folder(spark, job)
    run_until_caught_up(
        run_keyed_updates(
            updates, f"{run}/table", f"{run}/checkpoint", keys=keys, compact_every=SNAPSHOT_EVERY
        )
    )
    return current_rows(spark, f"{run}/table", keys, schema)


def stream_commit_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Running all-time commit count per repository."""
    updates = repository.commit_count(decode_commit_feed(_stream(spark, data_dir, "commit")))
    return _running(spark, updates, ["repo_name"], "repo_name string, commits bigint", "stream_commit_counts", run)


def stream_author_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Running commit count per repository and author."""
    updates = repository.author_commit_counts(decode_commit_feed(_stream(spark, data_dir, "commit")))
    return _running(
        spark,
        updates,
        ["repo_name", "author_name"],
        "repo_name string, author_name string, commits bigint",
        "stream_author_counts",
        run,
    )


def stream_repo_size(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Running total of recorded file size per repository."""
    updates = repository.repo_size(decode_content_feed(_stream(spark, data_dir, "content")))
    return _running(spark, updates, ["repo_name"], "repo_name string, total_bytes bigint", "stream_repo_size", run)


def stream_lines_of_code(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Running physical line count per repository."""
    updates = repository.lines_of_code(decode_content_feed(_stream(spark, data_dir, "content")))
    return _running(spark, updates, ["repo_name"], "repo_name string, lines bigint", "stream_lines_of_code", run)


def stream_commit_frequency_daily(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Daily commit counts per repository, late commits included (no watermark)."""
    updates = activity.commit_frequency(decode_commit_feed(_stream(spark, data_dir, "commit")), "day")
    return _running(
        spark,
        updates,
        ["repo_name", "period_start"],
        "repo_name string, period_start timestamp, commits bigint",
        "stream_commit_frequency_daily",
        run,
    )


def stream_commit_frequency_weekly(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Weekly commit counts per repository with a 30-day lateness allowance."""
    updates = aggregates.weekly_commits_with_lateness(decode_commit_feed(_stream(spark, data_dir, "commit")))
    return _running(
        spark,
        updates,
        ["repo_name", "period_start"],
        "repo_name string, period_start timestamp, commits bigint",
        "stream_commit_frequency_weekly",
        run,
    )


def stream_distinct_commits(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """One row per distinct commit hash from its first occurrence."""
    updates = aggregates.first_occurrences(decode_commit_feed(_stream(spark, data_dir, "commit")))
    return _running(
        spark,
        updates,
        ["commit"],
        "commit string, msg_partition int, msg_offset bigint, repo_name string, "
        "author_name string, commit_ts timestamp",
        "stream_distinct_commits",
        run,
    )


def language_facts_merge(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Language facts merged into one current list per repository."""
    facts = language_facts(decode_language_feed(_stream(spark, data_dir, "language")))
    updates = aggregates.merged_language_lists(facts)
    return _running(
        spark, updates, ["repo_name"], "repo_name string, languages array<string>", "language_facts_merge", run
    )


def stream_late_commits(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Commits arriving more than 30 days behind the newest earlier commit of
    their partition."""
    run = run or run_folder(spark, "stream_late_commits")
    commits = decode_commit_feed(_stream(spark, data_dir, "commit"))
    report = f"{run}/report"
    run_until_caught_up(
        run_late_commit_report(commits, report, f"{run}/state", f"{run}/checkpoint")
    )
    columns = ["msg_partition", "msg_offset", "repo_name", "commit", "commit_ts", "lag_days"]
    return spark.read.parquet(report).select(*columns)


def stream_leader_changes(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every change of a repository's top contributor while the commits stream in."""
    run = run or run_folder(spark, "stream_leader_changes")
    raw = _stream(spark, data_dir, "commit")
    commits = decode_commit_feed(raw, keep=["msg_ts"])
    run_until_caught_up(run_leader_report(commits, f"{run}/report", f"{run}/counts", f"{run}/checkpoint"))
    columns = ["msg_partition", "msg_offset", "repo_name", "author_name", "commits", "previous_author"]
    return spark.read.parquet(f"{run}/report").select(*columns)


def file_feed_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """File and commit topics -> landed file facts: who changed which file when."""
    run = run or run_folder(spark, "file_feed_job")
    files = table_stream(spark, data_dir, "commit_files", "repo_name string, `commit` string, path string")
    commits = decode_commit_feed(_stream(spark, data_dir, "commit"))
    run_until_caught_up(land_file_changes(files, commits, f"{run}/table", f"{run}/checkpoint"))
    return file_facts(spark.read.parquet(f"{run}/table"))


def stream_request_answers(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Requests answered as they stream in, against fact tables landed first."""
    run = run or run_folder(spark, "stream_request_answers")
    layouts = {
        "commit": FeedRun(f"{run}/commit_facts", f"{run}/checkpoints/commit"),
        "content": FeedRun(
            f"{run}/size_facts", f"{run}/checkpoints/content", lines_table=f"{run}/line_facts"
        ),
        "language": FeedRun(f"{run}/language_facts", f"{run}/checkpoints/language"),
    }
    started = []
    for feed, layout in layouts.items():
        started += run_feed(spark, feed, feed_topic(spark, data_dir, feed), layout)
    run_until_caught_up(*started)

    commit_facts = spark.read.parquet(layouts["commit"].table)
    sizes = spark.read.parquet(layouts["content"].table)
    lines = spark.read.parquet(f"{run}/line_facts")
    overview = answers.combine_overview(
        repo_languages(spark.read.parquet(layouts["language"].table)),
        repository.top_contributor(commit_facts),
        repository.commit_count(commit_facts),
        repository.repo_size(sizes),
        lines.filter(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(F.sum("lines").cast("bigint").alias("lines")),
    )
    # The static side is written once, so every micro-batch joins a small
    # table instead of recomputing the aggregates.
    overview = write_once(overview, f"{run}/overview")
    top = write_once(answers.top_repository(commit_facts), f"{run}/top")
    requests = table_stream(spark, data_dir, "answer_requests", ANSWER_REQUEST)
    replies = answers.answer_requests(requests, overview, top)
    run_until_caught_up(land_table(replies, f"{run}/answers", f"{run}/checkpoints/answers"))
    return spark.read.parquet(f"{run}/answers")



def bad_message_quarantine(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Runs the three feed jobs with a quarantine sink: facts keep landing for
    every message while undecodable ones are copied to one quarantine table,
    which is returned."""
    run = run or run_folder(spark, "bad_message_quarantine")
    started = []
    for feed in tables.FEEDS:
        layout = FeedRun(
            table=f"{run}/{feed}_facts",
            checkpoint=f"{run}/checkpoints/{feed}",
            quarantine=f"{run}/quarantine/feed={feed}",
        )
        started += run_feed(spark, feed, feed_topic(spark, data_dir, feed), layout)
    run_until_caught_up(*started)
    return spark.read.parquet(*[f"{run}/quarantine/feed={feed}" for feed in tables.FEEDS]).select(
        "feed", "msg_partition", "msg_offset", "raw"
    )
