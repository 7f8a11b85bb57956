"""The service's answers, computed for every logged request in one job.

A request names a route and a ``reponame``. The name matches only an equal
repository name: no trimming, case folding or URL decoding, so variants are
simply not found. A NULL name is never found and gets a NULL answer. Every
per-repository table joined here has one row per repository, so each join
moves one row per request and at most one per repository; Spark's adaptive
execution broadcasts the repository side when its measured size is small and
splits skewed request partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.text import join_names
from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_CONTENTS_SQL
from repolens.plans.languages import CHOSEN_LANGUAGES_SQL
from repolens.plans.languages import repo_languages
from repolens.functions.text import physical_lines
from repolens.operators.decode import content_rows
from repolens.operators.relational import top_overall
from repolens.plans.repository import (
    author_commit_counts,
    commit_count,
    lines_of_code,
    repo_size,
    top_contributor,
    top_contributor_of,
)

CODE_LANGUAGE = "/codeLanguage"
MOST_CONTRIBUTIONS = "/mostContributions"
COMMIT_FREQUENCY = "/commitFrequency"
REPO_SIZE = "/repoSize"
LINES_OF_CODE = "/linesOfCode"
REPO_WITH_MOST_COMMITS = "/repoWithMostCommits"

# The service's reply texts, as it words them.
NOT_FOUND = "No response found"
LANGUAGES_PREFIX = "Code languages used in"
LANGUAGES_NOT_FOUND = "Could not find a matching result for repository: "
CONTRIBUTIONS_TEXT = ("Most contributions to ", " are made by: ", " with ", " commits")
FREQUENCY_TEXT = ("The total commits for TIMEFRAME one ", " is: ")
SIZE_TEXT = ("Total bytes of ", " is: ")
LINES_TEXT = ("Total lines of code for ", " is: ")
MOST_COMMITS_TEXT = "Repository with most commits is: "


def _text(c: Column) -> Column:
    """A value as the service printed it: NULL becomes 'None'."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def _reply(reponame: Column, found: Column, found_text: Column, missing_text: Column) -> Column:
    return F.when(reponame.isNull(), F.lit(None).cast("string")).when(found, found_text).otherwise(
        missing_text
    )


def code_language_sentence(reponame: Column, found: Column, languages: Column) -> Column:
    return _reply(
        reponame,
        found,
        F.concat(F.lit(LANGUAGES_PREFIX), reponame, F.lit(": "), join_names(languages)),
        F.concat(F.lit(LANGUAGES_NOT_FOUND), reponame),
    )


def contributions_sentence(reponame: Column, found: Column, author: Column, commits: Column) -> Column:
    a, b, c, d = CONTRIBUTIONS_TEXT
    return _reply(
        reponame,
        found,
        F.concat(F.lit(a), reponame, F.lit(b), _text(author), F.lit(c), _text(commits), F.lit(d)),
        F.lit(NOT_FOUND),
    )


def frequency_sentence(reponame: Column, found: Column, commits: Column) -> Column:
    a, b = FREQUENCY_TEXT
    return _reply(
        reponame, found, F.concat(F.lit(a), reponame, F.lit(b), _text(commits)), F.lit(NOT_FOUND)
    )


def size_sentence(reponame: Column, found: Column, total_bytes: Column) -> Column:
    a, b = SIZE_TEXT
    return _reply(
        reponame, found, F.concat(F.lit(a), reponame, F.lit(b), _text(total_bytes)), F.lit(NOT_FOUND)
    )


def lines_sentence(reponame: Column, found: Column, lines: Column) -> Column:
    a, b = LINES_TEXT
    return _reply(
        reponame, found, F.concat(F.lit(a), reponame, F.lit(b), _text(lines)), F.lit(NOT_FOUND)
    )


def most_commits_sentence(repo_name: Column) -> Column:
    return F.concat(F.lit(MOST_COMMITS_TEXT), repo_name)


def _requests_for(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(F.col("route") == F.lit(route)).select("request_id", "reponame")


def _lookup(requests: DataFrame, per_repo: DataFrame, marker: str) -> DataFrame:
    """Left join of requests to a one-row-per-repository table, with a ``found``
    flag that is true when the repository has a row."""
    keyed = per_repo.withColumnRenamed("repo_name", "_repo").withColumn(marker, F.lit(True))
    joined = requests.join(keyed, requests["reponame"] == keyed["_repo"], "left")
    return joined.withColumn("found", F.coalesce(F.col(marker), F.lit(False))).drop("_repo", marker)


def code_language_answer(requests: DataFrame, language_facts: DataFrame) -> DataFrame:
    rows = _lookup(_requests_for(requests, CODE_LANGUAGE), repo_languages(language_facts), "_hit")
    return rows.select(
        "request_id",
        "reponame",
        "found",
        "languages",
        code_language_sentence(F.col("reponame"), F.col("found"), F.col("languages")).alias("answer"),
    )


def most_contributions_answer(requests: DataFrame, commits: DataFrame) -> DataFrame:
    rows = _lookup(_requests_for(requests, MOST_CONTRIBUTIONS), top_contributor(commits), "_hit")
    return rows.select(
        "request_id",
        "reponame",
        "found",
        "author_name",
        "commits",
        contributions_sentence(
            F.col("reponame"), F.col("found"), F.col("author_name"), F.col("commits")
        ).alias("answer"),
    )


def commit_frequency_answer(requests: DataFrame, commits: DataFrame) -> DataFrame:
    rows = _lookup(_requests_for(requests, COMMIT_FREQUENCY), commit_count(commits), "_hit")
    return rows.select(
        "request_id",
        "reponame",
        "found",
        "commits",
        frequency_sentence(F.col("reponame"), F.col("found"), F.col("commits")).alias("answer"),
    )


def repo_size_answer(requests: DataFrame, contents: DataFrame) -> DataFrame:
    rows = _lookup(_requests_for(requests, REPO_SIZE), repo_size(contents), "_hit")
    return rows.select(
        "request_id",
        "reponame",
        "found",
        "total_bytes",
        size_sentence(F.col("reponame"), F.col("found"), F.col("total_bytes")).alias("answer"),
    )


def lines_of_code_answer(requests: DataFrame, contents: DataFrame) -> DataFrame:
    rows = _lookup(_requests_for(requests, LINES_OF_CODE), lines_of_code(contents), "_hit")
    return rows.select(
        "request_id",
        "reponame",
        "found",
        "lines",
        lines_sentence(F.col("reponame"), F.col("found"), F.col("lines")).alias("answer"),
    )


def top_repository(commits: DataFrame) -> DataFrame:
    """The single repository with the most commits (ties by name) as a one-row
    table (``top_repo``, ``top_commits``); no row when there are no commits."""
    return top_repository_of(commit_count(commits))


def top_repository_of(counts: DataFrame) -> DataFrame:
    """:func:`top_repository` from per-repository commit counts."""
    best = top_overall(counts, [F.col("commits").desc(), F.col("repo_name").asc()], 1)
    return best.select(F.col("repo_name").alias("top_repo"), F.col("commits").alias("top_commits"))


def _scalar_top(top: DataFrame) -> Column:
    """The one-row top repository as a scalar subquery returning a struct:
    computed once and read by every request row, without a join."""
    return top.select(F.struct("top_repo", "top_commits")).scalar()


def repo_with_most_commits_answer(requests: DataFrame, commits: DataFrame) -> DataFrame:
    best = _scalar_top(top_repository(commits))
    return _requests_for(requests, REPO_WITH_MOST_COMMITS).select(
        "request_id",
        best.getField("top_repo").alias("repo_name"),
        best.getField("top_commits").alias("commits"),
        most_commits_sentence(best.getField("top_repo")).alias("answer"),
    )


def commit_side(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-repository commit counts and top contributors, both derived from one
    (repository, author) aggregate so the commit feed is decoded once."""
    authors = author_commit_counts(commits)
    counts = authors.groupBy("repo_name").agg(F.sum("commits").cast("bigint").alias("commits"))
    return counts, top_contributor_of(authors)


def content_side(contents: DataFrame) -> DataFrame:
    """Per-repository size and line totals in one aggregate over the contents."""
    return (
        content_rows(contents)
        .groupBy("repo_name")
        .agg(
            F.sum("size").cast("bigint").alias("total_bytes"),
            F.sum(physical_lines(F.col("content"), F.col("binary"))).cast("bigint").alias("lines"),
        )
    )


def repo_overview(commits: DataFrame, contents: DataFrame, language_facts: DataFrame) -> DataFrame:
    """One row per repository found in commit rows, content rows or language
    facts, with every per-repository answer side by side."""
    counts, top = commit_side(commits)
    return combine_overview(repo_languages(language_facts), top, counts, content_side(contents))


def combine_overview(languages: DataFrame, top: DataFrame, *per_repo: DataFrame) -> DataFrame:
    """Full outer joins of one-row-per-repository answers on repo_name: the
    language lists, the top contributor (repo_name, author_name, commits) and
    any tables carrying commits, total_bytes and lines. Each input is already
    aggregated by repository, so the joins move one row per repository."""
    joined = languages.join(
        top.select(
            "repo_name",
            F.col("author_name").alias("top_author"),
            F.col("commits").alias("top_author_commits"),
        ),
        "repo_name",
        "full",
    )
    for frame in per_repo:
        joined = joined.join(frame, "repo_name", "full")
    return joined.select(
        "repo_name",
        "languages",
        "top_author",
        "top_author_commits",
        "commits",
        "total_bytes",
        "lines",
    )


def answer_request_batch(
    requests: DataFrame,
    commits: DataFrame,
    contents: DataFrame,
    language_facts: DataFrame,
) -> DataFrame:
    """Every request of every route answered as the service would reply; unknown
    routes get ``found = false`` and a NULL answer. Uses one join against the
    repository overview plus a one-row join for the most-commits route."""
    counts, top = commit_side(commits)
    overview = combine_overview(repo_languages(language_facts), top, counts, content_side(contents))
    return answer_requests(requests, overview, top_repository_of(counts))


def answer_requests(requests: DataFrame, overview: DataFrame, top: DataFrame) -> DataFrame:
    """Answers ``requests`` (batch or streaming) against a repository overview
    (see :func:`repo_overview`) and the one-row most-commits table."""
    keyed = overview.withColumnRenamed("repo_name", "_repo")
    joined = requests.join(keyed, requests["reponame"] == keyed["_repo"], "left").withColumn(
        "top_repo", _scalar_top(top).getField("top_repo")
    )
    r, route = F.col("reponame"), F.col("route")
    in_commits = F.col("commits").isNotNull()
    in_contents = F.col("lines").isNotNull()
    in_languages = F.col("languages").isNotNull()
    found = (
        F.when(route == CODE_LANGUAGE, in_languages)
        .when(route.isin(MOST_CONTRIBUTIONS, COMMIT_FREQUENCY), in_commits)
        .when(route.isin(REPO_SIZE, LINES_OF_CODE), in_contents)
        .when(route == REPO_WITH_MOST_COMMITS, F.lit(True))
        .otherwise(F.lit(False))
    )
    answer = (
        F.when(route == CODE_LANGUAGE, code_language_sentence(r, in_languages, F.col("languages")))
        .when(
            route == MOST_CONTRIBUTIONS,
            contributions_sentence(r, in_commits, F.col("top_author"), F.col("top_author_commits")),
        )
        .when(route == COMMIT_FREQUENCY, frequency_sentence(r, in_commits, F.col("commits")))
        .when(route == REPO_SIZE, size_sentence(r, in_contents, F.col("total_bytes")))
        .when(route == LINES_OF_CODE, lines_sentence(r, in_contents, F.col("lines")))
        .when(route == REPO_WITH_MOST_COMMITS, most_commits_sentence(F.col("top_repo")))
    )
    found = F.when(r.isNull() & (route != REPO_WITH_MOST_COMMITS), F.lit(False)).otherwise(found)
    return joined.select(
        "request_id", "route", "reponame", F.coalesce(found, F.lit(False)).alias("found"), answer.alias("answer")
    )


def repo_exists(
    requests: DataFrame, commits: DataFrame, contents: DataFrame, languages: DataFrame
) -> DataFrame:
    """For each distinct requested name: whether commit rows, content rows or
    decoded language records carry it. Each feed is reduced to its distinct
    repository names before the joins."""
    wanted = requests.filter(F.col("reponame").isNotNull()).select(
        F.col("reponame").alias("repo_name")
    ).distinct()

    def names(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.filter(F.col("repo_name").isNotNull())
            .select("repo_name")
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    joined = (
        wanted.join(names(commits, "in_commits"), "repo_name", "left")
        .join(names(contents, "in_sizes"), "repo_name", "left")
        .join(names(languages, "in_languages"), "repo_name", "left")
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_commits", "in_sizes", "in_languages")]
    return joined.select("repo_name", *flags).withColumn(
        "found", F.col("in_commits") | F.col("in_sizes") | F.col("in_languages")
    )


# Reference SQL (DuckDB) for the answers above, over the captured tables. The
# per-repository views restate the queries of repolens.plans.repository and
# repolens.plans.languages.
_LINES = """CASE WHEN "binary" IS TRUE OR content IS NULL OR content = '' THEN 0
     ELSE length(content) - length(replace(content, chr(10), '')) + CASE WHEN suffix(content, chr(10)) THEN 0 ELSE 1 END END"""

_OVERVIEW_SQL = f"""{CHOSEN_LANGUAGES_SQL},
{DECODED_COMMITS_SQL}, {DECODED_CONTENTS_SQL}, author_counts AS (
    SELECT repo_name, author_name, count(*) AS commits FROM commit_rows GROUP BY repo_name, author_name
), top AS (
    SELECT repo_name, author_name AS top_author, commits AS top_author_commits FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY commits DESC, author_name ASC NULLS LAST) AS r
        FROM author_counts) WHERE r = 1
), counts AS (
    SELECT repo_name, count(*) AS commits FROM commit_rows GROUP BY repo_name
), sizes AS (
    SELECT repo_name, CAST(sum(size) AS BIGINT) AS total_bytes, CAST(sum({_LINES}) AS BIGINT) AS lines
    FROM content_rows GROUP BY repo_name
), names AS (
    SELECT repo_name FROM chosen UNION SELECT repo_name FROM counts UNION SELECT repo_name FROM sizes
), overview AS (
    SELECT n.repo_name, c.languages, t.top_author, t.top_author_commits, k.commits, s.total_bytes, s.lines
    FROM names n
    LEFT JOIN chosen c USING (repo_name) LEFT JOIN top t USING (repo_name)
    LEFT JOIN counts k USING (repo_name) LEFT JOIN sizes s USING (repo_name)
), best AS (
    SELECT repo_name AS top_repo FROM counts ORDER BY commits DESC, repo_name LIMIT 1
)"""

REPO_REPORT_SQL = f"""WITH {_OVERVIEW_SQL}
SELECT repo_name, languages, top_author, top_author_commits, commits, total_bytes, lines FROM overview"""

_ANSWERS = """SELECT r.request_id, r.route, r.reponame, o.languages, o.top_author, o.top_author_commits,
       o.commits, o.total_bytes, o.lines, b.top_repo,
       CASE WHEN r.route = '/repoWithMostCommits' THEN TRUE
            WHEN r.reponame IS NULL THEN FALSE
            WHEN r.route = '/codeLanguage' THEN o.languages IS NOT NULL
            WHEN r.route IN ('/mostContributions', '/commitFrequency') THEN o.commits IS NOT NULL
            WHEN r.route IN ('/repoSize', '/linesOfCode') THEN o.lines IS NOT NULL
            ELSE FALSE END AS found
FROM answer_requests r LEFT JOIN overview o ON r.reponame = o.repo_name LEFT JOIN best b ON TRUE"""

_REPLY = """CASE WHEN route = '/repoWithMostCommits' THEN 'Repository with most commits is: ' || top_repo
     WHEN reponame IS NULL THEN NULL
     WHEN route = '/codeLanguage' THEN CASE WHEN found
          THEN 'Code languages used in' || reponame || ': ' || array_to_string(list_filter(languages, lambda x: x IS NOT NULL), ', ')
          ELSE 'Could not find a matching result for repository: ' || reponame END
     WHEN route = '/mostContributions' THEN CASE WHEN found
          THEN 'Most contributions to ' || reponame || ' are made by: ' || coalesce(top_author, 'None') || ' with ' || top_author_commits || ' commits'
          ELSE 'No response found' END
     WHEN route = '/commitFrequency' THEN CASE WHEN found
          THEN 'The total commits for TIMEFRAME one ' || reponame || ' is: ' || commits ELSE 'No response found' END
     WHEN route = '/repoSize' THEN CASE WHEN found
          THEN 'Total bytes of ' || reponame || ' is: ' || coalesce(CAST(total_bytes AS VARCHAR), 'None') ELSE 'No response found' END
     WHEN route = '/linesOfCode' THEN CASE WHEN found
          THEN 'Total lines of code for ' || reponame || ' is: ' || lines ELSE 'No response found' END
     END"""

ANSWER_REQUEST_BATCH_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS})
SELECT request_id, route, reponame, found, {_REPLY} AS answer FROM answered"""

CODE_LANGUAGE_ANSWER_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS})
SELECT request_id, reponame, found, CASE WHEN found THEN languages END AS languages, {_REPLY} AS answer
FROM answered WHERE route = '/codeLanguage'"""

MOST_CONTRIBUTIONS_ANSWER_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS})
SELECT request_id, reponame, found, CASE WHEN found THEN top_author END AS author_name,
       CASE WHEN found THEN top_author_commits END AS commits, {_REPLY} AS answer
FROM answered WHERE route = '/mostContributions'"""

COMMIT_FREQUENCY_ANSWER_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS})
SELECT request_id, reponame, found, CASE WHEN found THEN commits END AS commits, {_REPLY} AS answer
FROM answered WHERE route = '/commitFrequency'"""

REPO_SIZE_ANSWER_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS})
SELECT request_id, reponame, found, CASE WHEN found THEN total_bytes END AS total_bytes, {_REPLY} AS answer
FROM answered WHERE route = '/repoSize'"""

LINES_OF_CODE_ANSWER_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS})
SELECT request_id, reponame, found, CASE WHEN found THEN lines END AS lines, {_REPLY} AS answer
FROM answered WHERE route = '/linesOfCode'"""

REPO_WITH_MOST_COMMITS_ANSWER_SQL = f"""WITH {_OVERVIEW_SQL}, answered AS ({_ANSWERS}),
best_count AS (SELECT max(commits) AS commits FROM counts)
SELECT request_id, top_repo AS repo_name, (SELECT commits FROM best_count) AS commits, {_REPLY} AS answer
FROM answered WHERE route = '/repoWithMostCommits'"""

REPO_EXISTS_SQL = f"""WITH {DECODED_COMMITS_SQL}, {DECODED_CONTENTS_SQL}, {CHOSEN_LANGUAGES_SQL},
wanted AS (SELECT DISTINCT reponame AS repo_name FROM answer_requests WHERE reponame IS NOT NULL),
flags AS (
    SELECT w.repo_name,
           EXISTS (SELECT 1 FROM commit_rows c WHERE c.repo_name = w.repo_name) AS in_commits,
           EXISTS (SELECT 1 FROM content_rows c WHERE c.repo_name = w.repo_name) AS in_sizes,
           EXISTS (SELECT 1 FROM named l WHERE l.repo_name = w.repo_name) AS in_languages
    FROM wanted w
)
SELECT repo_name, in_commits, in_sizes, in_languages, in_commits OR in_sizes OR in_languages AS found FROM flags"""
