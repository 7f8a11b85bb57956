"""Fact messages that the service's former installation left on its answer
topics, and where they disagree with the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.json import as_int, as_long, as_string, as_string_array, kind, message_text, with_json_object
from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_CONTENTS_SQL, duck_long, duck_string
from repolens.operators.relational import where_equals
from repolens.plans import answers
from repolens.plans.languages import CHOSEN_LANGUAGES_SQL, repo_languages

#: The value that each topic's messages carry.
TOPIC_VALUES = {"answerCommitFreq": "commit_number", "answerSpaceUsed": "size", "answerLanguages": "languages"}


def former_facts(messages: DataFrame) -> DataFrame:
    """One row per message of ``topic, msg_partition, msg_offset, value``, with
    the value of its topic. Numbers may be quoted, and the commit number may have
    its old name ``commitNumber``. Undecodable messages are corrupt, with nulls."""
    place = ["topic", "msg_partition", "msg_offset"]
    parsed = with_json_object(messages.select(*place, message_text(F.col("value")).alias("_text")), "_text", "_doc", "corrupt")
    doc = F.col("_doc")
    has_new_name = F.coalesce(kind(doc, "$.commit_number") != "VOID", F.lit(False))
    values = {
        "commit_number": F.when(has_new_name, as_int(doc, "$.commit_number")).otherwise(as_int(doc, "$.commitNumber")),
        "size": as_long(doc, "$.size"),
        "languages": as_string_array(doc, "$.languages"),
    }
    of_topic = [F.when(F.col("topic") == t, values[v]).alias(v) for t, v in TOPIC_VALUES.items()]
    return parsed.select(*place, as_string(doc, "$.repo_name").alias("repo_name"), *of_topic, "corrupt")


def _side_by_side(tables: list[DataFrame]) -> DataFrame:
    """Tables of one row per ``repo_name`` as one, with nulls where a repository
    is absent from a table."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.groupBy("repo_name").agg(*[F.max(c).alias(c) for c in rows.columns if c != "repo_name"])


def reconcile(former: DataFrame, commits: DataFrame, sizes: DataFrame, languages: DataFrame) -> DataFrame:
    """Repositories whose former facts differ from the feeds' commit counts
    (``commits``), file sizes (``total_bytes``) or language lists
    (``languages``), each a table of one row per repository."""
    named = former.filter(F.col("repo_name").isNotNull())
    counted = F.count_if(F.col("topic") == "answerCommitFreq")
    totals = named.groupBy("repo_name").agg(
        F.when(counted > 0, counted).alias("former_commits"), F.sum("size").alias("former_bytes")
    )
    lists = repo_languages(named.filter(F.col("topic") == "answerLanguages")).withColumnRenamed("languages", "former_languages")
    pairs = [("former_commits", "commits"), ("former_bytes", "total_bytes"), ("former_languages", "languages")]
    differs = reduce(Column.__or__, [~F.col(a).eqNullSafe(F.col(b)) for a, b in pairs])
    return _side_by_side([totals, lists, commits, sizes, languages]).filter(differs).select("repo_name", *[c for p in pairs for c in p])


def answers_from_tables(spark: SparkSession, folder: str, requests: DataFrame, repo: str | None = None) -> DataFrame:
    """Answers requests for commit counts, sizes and languages from the folder of
    Parquet tables that the former installation landed: ``commit.parquet``,
    ``repoSize.parquet`` and ``language.parquet``. With ``repo``, only requests
    for exactly that name are answered, and only its facts are read."""
    commits, sizes, languages = (
        where_equals(spark.read.parquet(f"{folder}/{name}.parquet"), "repo_name", repo) for name in ("commit", "repoSize", "language")
    )
    asked = where_equals(requests, "reponame", repo)
    answered = {
        answers.COMMIT_FREQUENCY: answers.commit_frequency_answer(asked, commits),
        answers.REPO_SIZE: answers.repo_size_answer(asked, sizes),
        answers.CODE_LANGUAGE: answers.code_language_answer(asked, languages),
    }
    columns = [a.select("request_id", F.lit(route).alias("route"), "reponame", "found", "answer") for route, a in answered.items()]
    return reduce(DataFrame.unionByName, columns)


# Reference SQL (DuckDB) -------------------------------------------------------

_DOCS_SQL = """former_doc AS (
    SELECT topic, msg_partition, msg_offset,
           CASE WHEN json_type(TRY_CAST(TRY(decode(value)) AS JSON)) = 'OBJECT' THEN TRY_CAST(TRY(decode(value)) AS JSON) END AS doc
    FROM fact_feed
)"""

_FACTS_SQL = f"""{_DOCS_SQL}, former AS (
    SELECT topic, msg_partition, msg_offset, {duck_string("doc", "$.repo_name")} AS repo_name,
           CASE WHEN topic = 'answerCommitFreq' THEN TRY_CAST(
               CASE WHEN coalesce(json_type(doc, '$.commit_number'), 'NULL') <> 'NULL' THEN {duck_long("doc", "$.commit_number")}
                    ELSE {duck_long("doc", "$.commitNumber")} END AS INTEGER) END AS commit_number,
           CASE WHEN topic = 'answerSpaceUsed' THEN {duck_long("doc", "$.size")} END AS size,
           CASE WHEN topic = 'answerLanguages' AND json_type(doc, '$.languages') = 'ARRAY' THEN
               list_transform(CAST(json_extract(doc, '$.languages') AS JSON[]),
                              lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) END AS languages,
           doc IS NULL AS corrupt
    FROM former_doc
)"""

FORMER_FACTS_SQL = f"WITH {_FACTS_SQL}\nSELECT * FROM former"

RECONCILIATION_SQL = f"""WITH {_FACTS_SQL}, {DECODED_COMMITS_SQL}, {DECODED_CONTENTS_SQL}, {CHOSEN_LANGUAGES_SQL}, repos AS (
    SELECT repo_name FROM former UNION SELECT repo_name FROM commit_rows
    UNION SELECT repo_name FROM content_rows UNION SELECT repo_name FROM chosen
), former_lists AS (
    SELECT repo_name, coalesce(languages, []) AS former_languages FROM former
    WHERE topic = 'answerLanguages' AND repo_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY len(coalesce(languages, [])) DESC,
        list_transform(coalesce(languages, []), lambda e: coalesce('1' || e, '0')) DESC) = 1
), compared AS (
    SELECT repo_name, former_commits, commits, former_bytes, total_bytes, former_languages, languages FROM repos
    LEFT JOIN (SELECT repo_name, count(*) AS former_commits FROM former WHERE topic = 'answerCommitFreq' GROUP BY ALL) USING (repo_name)
    LEFT JOIN (SELECT repo_name, count(*) AS commits FROM commit_rows GROUP BY ALL) USING (repo_name)
    LEFT JOIN (SELECT repo_name, CAST(sum(size) AS BIGINT) AS former_bytes FROM former GROUP BY ALL) USING (repo_name)
    LEFT JOIN (SELECT repo_name, CAST(sum(size) AS BIGINT) AS total_bytes FROM content_rows GROUP BY ALL) USING (repo_name)
    LEFT JOIN former_lists USING (repo_name) LEFT JOIN (SELECT repo_name, languages FROM chosen) USING (repo_name)
    WHERE repo_name IS NOT NULL
)
SELECT * FROM compared WHERE former_commits IS DISTINCT FROM commits OR former_bytes IS DISTINCT FROM total_bytes
    OR former_languages IS DISTINCT FROM languages"""
