"""Batch jobs over a data folder: each decodes the feeds it needs and returns
one query's result. See :mod:`repolens.tables` for the folder layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens import tables
from repolens.operators import decode
from repolens.operators.facts import encode_commit_fact
from repolens.plans import (
    activity, answers, approx, churn, coupling, fields, files, former, languages, names, network, people, quality, repository,
)

DEFAULT_AUTHOR = "release-bot"
DEFAULT_REPOSITORY = "orchardlabs/mainline"
DEFAULT_AS_OF = "2025-01-01T00:00:00+00:00"
DEFAULT_START = "2024-01-01T00:00:00+00:00"
DEFAULT_END = DEFAULT_AS_OF
#: Calls of functions about to change.
DEFAULT_TEXTS = ("buffer.state(", "key.parent(")


# Decoding -------------------------------------------------------------------


def decode_commit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit message decoded into one normalised commit row."""
    return tables.commits(spark, data_dir)


def decode_content_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every content message decoded into one typed file row."""
    return tables.contents(spark, data_dir)


def decode_language_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language message decoded into a repository and its entries."""
    return tables.languages(spark, data_dir)


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit message bytes as UTF-8 text, with a validity flag."""
    raw = tables.load(spark, data_dir, "commit_feed")
    text = raw["value"].cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return raw.select(
        "msg_partition", "msg_offset", valid.alias("valid_utf8"), F.when(valid, text).alias("text")
    )


def encode_answer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commit fact packed as the compact JSON answer message."""
    commits = tables.commits(spark, data_dir)
    return commits.select("msg_partition", "msg_offset", encode_commit_fact(F.col("repo_name")).alias("value"))


def commit_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors and committers of every decodable commit as flat person rows."""
    return decode.decode_commit_people(tables.feed(spark, data_dir, "commit"))


def bad_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages of the three feeds, for quarantine."""
    return quality.bad_message_report(tables.feeds(spark, data_dir))


def feed_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeating an earlier message of the same feed and partition."""
    return quality.feed_replay_report(tables.feeds(spark, data_dir))


def feed_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and types of values that the messages of each feed hold."""
    return fields.field_report(tables.feeds(spark, data_dir))


# Commits --------------------------------------------------------------------


def author_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows per repository and author name."""
    return repository.author_commit_counts(tables.commits(spark, data_dir))


def top_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's author with the most commits."""
    return repository.top_contributor(tables.commits(spark, data_dir))


def top_contributors_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each repository's k authors with the most commits, ranked."""
    return repository.top_contributors_k(tables.commits(spark, data_dir), k)


def commit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time commit rows per repository."""
    return repository.commit_count(tables.commits(spark, data_dir))


def most_commits(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k repositories with the most commits."""
    return repository.most_commits(tables.commits(spark, data_dir), k)


def commits_by_author(spark: SparkSession, data_dir: str, name: str = DEFAULT_AUTHOR) -> DataFrame:
    """Every decoded commit by one author, in any repository."""
    return repository.commits_by_author(tables.commits(spark, data_dir), name)


def repo_commits(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPOSITORY) -> DataFrame:
    """The commits whose home repository is the given one."""
    return repository.repo_commits(tables.commits(spark, data_dir), repo)


def commit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded commit labelled with its hash and trimmed message."""
    return repository.commit_summaries(tables.commits(spark, data_dir))


def repo_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last commit time and active UTC days per repository."""
    return repository.repo_activity_span(tables.commits(spark, data_dir))


def contributors_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author names per repository."""
    return repository.contributors_per_repo(tables.commits(spark, data_dir))


def distinct_commit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows next to distinct commit hashes per repository."""
    return repository.distinct_commit_count(tables.commits(spark, data_dir))


def author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows and repositories per author name."""
    return repository.author_totals(tables.commits(spark, data_dir))


def commit_frequency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and UTC day."""
    return activity.commit_frequency(tables.commits(spark, data_dir), "day")


def commit_frequency_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and Monday-based UTC week."""
    return activity.commit_frequency(tables.commits(spark, data_dir), "week")


def commit_frequency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and UTC month."""
    return activity.commit_frequency(tables.commits(spark, data_dir), "month")


def fork_commit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commits shared by each home repository and fork."""
    return network.fork_commit_overlap(tables.commits(spark, data_dir))


def fork_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories grouped into networks linked by shared commits."""
    return network.fork_network(tables.commits(spark, data_dir))


def commit_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation number of every distinct commit in the commit graph."""
    return network.commit_generation(tables.commits(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per repository (HyperLogLog++)."""
    return approx.approx_distinct_authors(tables.commits(spark, data_dir))


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with at least one percent of all commit rows."""
    return approx.approx_top_authors(tables.commits(spark, data_dir))


# Files and contents ---------------------------------------------------------


def repo_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of recorded file sizes per repository."""
    return repository.repo_size(tables.contents(spark, data_dir))


def largest_repos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Repositories ranked by total recorded file size."""
    return repository.largest_repos(tables.contents(spark, data_dir), k)


def lines_of_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of code per repository."""
    return repository.lines_of_code(tables.contents(spark, data_dir))


def most_lines(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k repositories with the most lines of code."""
    return repository.most_lines(tables.contents(spark, data_dir), k)


def largest_files(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each repository's k largest distinct files."""
    return files.largest_files(tables.contents(spark, data_dir), k)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile file size per repository."""
    return approx.approx_file_size_quantiles(tables.contents(spark, data_dir))


def file_age(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First and last dated commit of each file and its age in days."""
    return activity.file_age(
        tables.load(spark, data_dir, "commit_files"), tables.commits(spark, data_dir), as_of
    )


def path_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commits that touched each file of each repository."""
    return activity.path_change_counts(tables.load(spark, data_dir, "commit_files"))


# Languages ------------------------------------------------------------------


def repo_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved language list per repository."""
    return languages.repo_languages(tables.language_fact_rows(spark, data_dir))


def language_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's language list as comma-separated text."""
    return languages.language_list_text(tables.language_fact_rows(spark, data_dir))


def language_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw language record with its names."""
    return languages.language_record_lookup(tables.languages(spark, data_dir))


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories and bytes per language."""
    return languages.language_totals(tables.languages(spark, data_dir))


def repo_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and share of bytes per language within each repository."""
    return languages.repo_language_shares(tables.languages(spark, data_dir))


def language_commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commits per repository primary language."""
    primary = languages.primary_languages(tables.languages(spark, data_dir))
    return activity.language_commit_activity(tables.commits(spark, data_dir), primary)


# Overview and answers -------------------------------------------------------


def repo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per repository."""
    return answers.repo_overview(
        tables.commits(spark, data_dir),
        tables.contents(spark, data_dir),
        tables.language_fact_rows(spark, data_dir),
    )


def repo_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feeds know each requested repository name."""
    return answers.repo_exists(
        tables.load(spark, data_dir, "answer_requests"),
        tables.commits(spark, data_dir),
        tables.contents(spark, data_dir),
        tables.languages(spark, data_dir),
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "answer_requests")


def code_language_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to /codeLanguage requests."""
    return answers.code_language_answer(_requests(spark, data_dir), tables.language_fact_rows(spark, data_dir))


def most_contributions_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to /mostContributions requests."""
    return answers.most_contributions_answer(_requests(spark, data_dir), tables.commits(spark, data_dir))


def commit_frequency_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to /commitFrequency requests."""
    return answers.commit_frequency_answer(_requests(spark, data_dir), tables.commits(spark, data_dir))


def repo_size_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to /repoSize requests."""
    return answers.repo_size_answer(_requests(spark, data_dir), tables.contents(spark, data_dir))


def lines_of_code_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to /linesOfCode requests."""
    return answers.lines_of_code_answer(_requests(spark, data_dir), tables.contents(spark, data_dir))


def repo_with_most_commits_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to /repoWithMostCommits requests."""
    return answers.repo_with_most_commits_answer(_requests(spark, data_dir), tables.commits(spark, data_dir))


def answer_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request of every route answered in one job."""
    return answers.answer_request_batch(
        _requests(spark, data_dir),
        tables.commits(spark, data_dir),
        tables.contents(spark, data_dir),
        tables.language_fact_rows(spark, data_dir),
    )



# Name hygiene -----------------------------------------------------------------


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names that differ only by case or padding."""
    return names.author_name_variants(tables.commits(spark, data_dir))


def request_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names that match a repository only after normalising."""
    return names.request_name_variants(
        _requests(spark, data_dir),
        tables.commits(spark, data_dir),
        tables.contents(spark, data_dir),
        tables.languages(spark, data_dir),
    )


def bot_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of commit rows by automation accounts per repository."""
    return names.bot_commit_share(tables.commits(spark, data_dir))


def weekly_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per repository and Monday-based UTC week."""
    return activity.weekly_active_authors(tables.commits(spark, data_dir))


def signed_off_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of commit rows with a sign-off trailer per repository."""
    return repository.signed_off_share(tables.commits(spark, data_dir))


# People and churn -------------------------------------------------------------


def author_first_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's first and last dated commit per repository."""
    return people.author_first_commit(tables.commits(spark, data_dir))


def author_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's commits grouped into work sessions."""
    return people.author_work_sessions(tables.commits(spark, data_dir))


def commit_co_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and co-author named in messages, merges included."""
    merges = decode.decode_commit_feed(tables.spread(tables.load(spark, data_dir, "merge_feed")))
    return people.commit_co_authors(tables.commits(spark, data_dir).unionByName(merges))


def code_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added and deleted per file and author."""
    return churn.code_churn(tables.load(spark, data_dir, "file_changes"), tables.commits(spark, data_dir))


def bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest people who own more than half of a repository's files."""
    return churn.bus_factor(code_churn(spark, data_dir))


def file_churn_ranking(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 10
) -> DataFrame:
    """Each repository's most frequently changed files in a time window."""
    return churn.file_churn_ranking(tables.load(spark, data_dir, "commit_files"), tables.commits(spark, data_dir), start, end, k)


def file_coupling(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """Pairs of files that tend to change in the same commits."""
    return coupling.file_coupling(tables.load(spark, data_dir, "commit_files"), least)


def lines_of_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's lines of code at the end of every month with changes."""
    versions = tables.load(spark, data_dir, "file_versions")
    return coupling.lines_of_code_history(versions, tables.commits(spark, data_dir), tables.contents(spark, data_dir))


def code_diff(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, repo: str | None = None) -> DataFrame:
    """Files added, changed or deleted between two moments."""
    versions = tables.load(spark, data_dir, "file_versions")
    return coupling.code_diff(versions, tables.commits(spark, data_dir), tables.contents(spark, data_dir), start, end, repo)


def code_handover(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Files whose main author has stopped committing, and who could take over."""
    commits = tables.commits(spark, data_dir)
    versions = coupling.dated_versions(tables.load(spark, data_dir, "file_versions"), commits)
    return churn.code_handover(code_churn(spark, data_dir), commits, versions, as_of, days)


def code_text_search(spark: SparkSession, data_dir: str, texts: Sequence[str] = DEFAULT_TEXTS) -> DataFrame:
    """Lines of code that contain one of the given texts."""
    return files.code_text_search(tables.contents(spark, data_dir), texts)


def former_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories on which the former installation's facts and the feeds differ."""
    facts = former.former_facts(tables.load(spark, data_dir, "fact_feed"))
    return former.reconcile(facts, commit_count(spark, data_dir), repo_size(spark, data_dir), repo_languages(spark, data_dir))
