"""Name hygiene: spellings of one author or repository that exact matching
keeps apart.

Answers match names exactly, so ``Ilka Varnen`` and ``ilka varnen `` count as
two authors and a request for ``Acme%2FApi`` finds nothing. These reports show
where that happens. A name's normal form is its text URL-decoded (repository
names only), stripped of surrounding Unicode white space and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.text import strip_unicode_space
from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_CONTENTS_SQL, DECODED_LANGUAGES_SQL, commit_rows

# Author names that identify automation: a trailing "[bot]" or "-bot".
BOT_NAME_PATTERN = r"(?i)(\[bot\]|-bot)$"


def normal_author(name: Column) -> Column:
    return F.lower(strip_unicode_space(name))


def normal_repository(name: Column) -> Column:
    return F.lower(strip_unicode_space(name))


def url_decoded(name: Column) -> Column:
    """``name`` with its %XX escapes decoded and ``+`` kept; unchanged if an
    escape is broken."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def author_name_variants(commits: DataFrame) -> DataFrame:
    """Author names that differ only by case or surrounding white space: one row
    per normal form with two or more spellings, the spellings in code-point
    order, and the commit rows of all of them. A name's spellings are few, so
    collecting them per normal form stays small."""
    spellings = (
        commit_rows(commits)
        .filter(F.col("author_name").isNotNull())
        .groupBy("author_name")
        .agg(F.count(F.lit(1)).alias("commits"))
        .withColumn("normalized", normal_author(F.col("author_name")))
        .filter(F.col("normalized") != "")
    )
    return (
        spellings.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("author_name")).alias("variants"),
            F.sum("commits").cast("bigint").alias("commits"),
        )
        .filter(F.size("variants") > 1)
    )


def known_repositories(commits: DataFrame, contents: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct repository names carried by commit rows, content rows or
    decoded language records."""
    frames = [df.filter(F.col("repo_name").isNotNull()).select("repo_name") for df in (commits, contents, languages)]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).distinct()


def request_name_variants(
    requests: DataFrame, commits: DataFrame, contents: DataFrame, languages: DataFrame
) -> DataFrame:
    """Requested names that match no repository exactly but match one after
    URL-decoding, trimming and case folding: the requested name, the smallest
    known repository with the same normal form, and how often it was asked."""
    known = known_repositories(commits, contents, languages)
    asked = (
        requests.filter(F.col("reponame").isNotNull())
        .groupBy("reponame")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    unmatched = asked.join(known, asked["reponame"] == known["repo_name"], "left_anti")
    targets = known.groupBy(normal_repository(F.col("repo_name")).alias("normalized")).agg(
        F.min("repo_name").alias("repo_name")
    )
    return (
        unmatched.withColumn("normalized", normal_repository(url_decoded(F.col("reponame"))))
        .join(targets, "normalized")
        .select("reponame", "repo_name", "requests")
    )


def bot_commit_share(commits: DataFrame) -> DataFrame:
    """Per repository: commit rows, rows by automation accounts (author names
    ending in "[bot]" or "-bot", any case, ignoring surrounding white space)
    and their share."""
    is_bot = F.coalesce(strip_unicode_space(F.col("author_name")).rlike(BOT_NAME_PATTERN), F.lit(False))
    return (
        commit_rows(commits)
        .groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count(F.when(is_bot, 1)).alias("bot_commits"),
        )
        .withColumn("bot_share", (F.col("bot_commits") / F.col("commits")).cast("double"))
    )


# Reference SQL (DuckDB) for the reports above, over the captured tables.
_STRIP = r"regexp_replace({0}, '^[\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+$', '', 'g')"

AUTHOR_NAME_VARIANTS_SQL = f"""WITH {DECODED_COMMITS_SQL}, spellings AS (
    SELECT author_name, count(*) AS commits, lower({_STRIP.format("author_name")}) AS normalized
    FROM commit_rows WHERE author_name IS NOT NULL GROUP BY author_name
)
SELECT normalized, list_sort(list(author_name)) AS variants, CAST(sum(commits) AS BIGINT) AS commits
FROM spellings WHERE normalized <> '' GROUP BY normalized HAVING count(*) > 1"""

REQUEST_NAME_VARIANTS_SQL = f"""WITH {DECODED_COMMITS_SQL}, {DECODED_CONTENTS_SQL}, {DECODED_LANGUAGES_SQL}, known AS (
    SELECT repo_name FROM commit_rows UNION SELECT repo_name FROM content_rows
    UNION SELECT repo_name FROM decoded_languages WHERE repo_name IS NOT NULL
), targets AS (
    SELECT lower({_STRIP.format("coalesce(TRY(url_decode(repo_name)), repo_name)")}) AS normalized, min(repo_name) AS repo_name
    FROM known GROUP BY 1
), asked AS (
    SELECT reponame, count(*) AS requests FROM answer_requests WHERE reponame IS NOT NULL GROUP BY reponame
)
SELECT a.reponame, t.repo_name, a.requests FROM asked a
JOIN targets t ON lower({_STRIP.format("coalesce(TRY(url_decode(a.reponame)), a.reponame)")}) = t.normalized
WHERE a.reponame NOT IN (SELECT repo_name FROM known)"""

BOT_COMMIT_SHARE_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, count(*) AS commits,
       count(*) FILTER (WHERE regexp_matches({_STRIP.format("author_name")}, '(\\[bot\\]|-bot)$', 'i')) AS bot_commits,
       CAST(bot_commits AS DOUBLE) / count(*) AS bot_share
FROM commit_rows GROUP BY repo_name"""
