"""Language questions: one resolved language list per repository, raw record
lookup, totals, shares and the primary language.

A repository may appear in several language records (snapshots and re-sent
copies). The resolved list is the longest one, a NULL list counting as empty;
among equally long lists the greatest wins, comparing element by element in
code-point order with a NULL element below any string. The "chosen record"
is the first message (smallest partition and offset) carrying that list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.text import join_names
from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_LANGUAGES_SQL
from repolens.operators.relational import first_per_group, where_equals



def _empty() -> Column:
    return F.array().cast("array<string>")


def language_facts(languages: DataFrame) -> DataFrame:
    """Language facts from decoded language records: the repository and the
    entry names in message order (byte counts dropped, NULL names kept)."""
    return languages.select(
        "repo_name", F.col("language").getField("name").alias("languages")
    )


def _list_rank(names: Column) -> Column:
    """Sort key of a name list: longer first, then greater first. Spark orders
    arrays element by element with NULL elements first, so negating is not
    needed: the largest key is the preferred list."""
    listed = F.coalesce(names, _empty())
    return F.struct(F.size(listed).alias("n"), listed.alias("names"))


def repo_languages(facts: DataFrame, repo: str | None = None) -> DataFrame:
    """One language list per repository (see the module notes for the rule).
    Repositories whose lists are all NULL or empty get an empty list."""
    rows = where_equals(facts, "repo_name", repo).filter(F.col("repo_name").isNotNull())
    best = rows.groupBy("repo_name").agg(F.max(_list_rank(F.col("languages"))).alias("_k"))
    return best.select("repo_name", F.col("_k.names").alias("languages"))


def language_list_text(facts: DataFrame) -> DataFrame:
    """Each repository's resolved list as one comma-separated text."""
    return repo_languages(facts).select(
        "repo_name", join_names(F.col("languages")).alias("language_text")
    )


def language_record_lookup(languages: DataFrame, repo: str | None = None) -> DataFrame:
    """Every decoded language record of ``repo`` (all repositories when None),
    with its entries and its list of names. No record is chosen over another."""
    rows = where_equals(languages, "repo_name", repo).filter(F.col("repo_name").isNotNull())
    return rows.select(
        "repo_name", "language", F.col("language").getField("name").alias("languages")
    )


def chosen_language_records(languages: DataFrame) -> DataFrame:
    """Per repository, the decoded record whose name list is the resolved one;
    among records with equal lists, the one with the smallest (msg_partition,
    msg_offset). Runs as a single hash aggregate."""
    rows = languages.filter(F.col("repo_name").isNotNull())
    rank = _list_rank(F.col("language").getField("name"))
    best = rows.groupBy("repo_name").agg(
        F.max_by(
            F.struct("msg_partition", "msg_offset", "language"),
            F.struct(
                rank.alias("rank"),
                (-F.col("msg_partition")).alias("p"),
                (-F.col("msg_offset")).alias("o"),
            ),
        ).alias("_r")
    )
    return best.select("repo_name", "_r.*")


def _per_repo_language(languages: DataFrame) -> DataFrame:
    """(repo_name, language, bytes) summed over the entries of each chosen
    record, one row per name; entries without a name form a NULL-name row."""
    chosen = chosen_language_records(languages)
    return (
        chosen.select("repo_name", F.explode("language").alias("e"))
        .groupBy("repo_name", F.col("e.name").alias("language"))
        .agg(F.sum("e.bytes").cast("bigint").alias("bytes"))
    )


def language_totals(languages: DataFrame) -> DataFrame:
    """Per language: repositories whose chosen record names it, and the bytes
    written in it (NULL when every count is NULL)."""
    named = _per_repo_language(languages).filter(F.col("language").isNotNull())
    return named.groupBy("language").agg(
        F.count(F.lit(1)).alias("repos"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    )


def repo_language_shares(languages: DataFrame) -> DataFrame:
    """Bytes and share of bytes per language within each repository's chosen
    record. The share is NULL when the bytes or the record's total are NULL or
    the total is 0."""
    # One row per (repository, name): a window over a repository's few names
    # gives the record total without a second aggregation and join.
    per_language = _per_repo_language(languages).withColumn(
        "record_bytes", F.sum("bytes").over(Window.partitionBy("repo_name"))
    )
    return per_language.filter(F.col("language").isNotNull()).select(
        "repo_name",
        "language",
        "bytes",
        F.when(F.col("record_bytes") != 0, F.col("bytes") / F.col("record_bytes"))
        .cast("double")
        .alias("share"),
    )


def primary_languages(languages: DataFrame) -> DataFrame:
    """Each repository's primary language: the name with the most summed bytes in
    its chosen record (ties: smallest name). Repositories without a named,
    counted entry have none."""
    counted = _per_repo_language(languages).filter(
        F.col("language").isNotNull() & F.col("bytes").isNotNull()
    )
    return first_per_group(
        counted,
        ["repo_name"],
        F.struct((-F.col("bytes")).alias("b"), F.col("language").alias("l")),
        F.struct("language"),
    )


# Reference SQL (DuckDB) for the queries above, over the captured topic tables.
# A name list ranks by length, then element by element with NULL below any
# string; each element becomes (is present, text) so no NULL is compared.
_LIST_RANK = """struct_pack(
    n := len(coalesce(names, []::VARCHAR[])),
    k := list_transform(coalesce(names, []::VARCHAR[]), lambda x: struct_pack(p := x IS NOT NULL, v := coalesce(x, '')))
)"""

CHOSEN_LANGUAGES_SQL = f"""{DECODED_LANGUAGES_SQL}, named AS (
    SELECT msg_partition, msg_offset, repo_name, language,
           CASE WHEN language IS NOT NULL THEN list_transform(language, lambda e: e.name) END AS names
    FROM decoded_languages WHERE repo_name IS NOT NULL
), chosen AS (
    SELECT repo_name,
           arg_max(coalesce(language, []), struct_pack(r := {_LIST_RANK}, p := -msg_partition, o := -msg_offset)) AS language,
           arg_max(coalesce(names, []::VARCHAR[]), struct_pack(r := {_LIST_RANK}, p := -msg_partition, o := -msg_offset)) AS languages
    FROM named GROUP BY repo_name
), entries AS (
    SELECT repo_name, e.name AS language, e.bytes AS bytes
    FROM (SELECT repo_name, unnest(language) AS e FROM chosen)
), per_language AS (
    SELECT repo_name, language, CAST(sum(bytes) AS BIGINT) AS bytes FROM entries GROUP BY repo_name, language
)"""

REPO_LANGUAGES_SQL = f"""WITH {CHOSEN_LANGUAGES_SQL}
SELECT repo_name, languages FROM chosen"""

LANGUAGE_LIST_TEXT_SQL = f"""WITH {CHOSEN_LANGUAGES_SQL}
SELECT repo_name, array_to_string(list_filter(languages, lambda x: x IS NOT NULL), ', ') AS language_text FROM chosen"""

LANGUAGE_RECORD_LOOKUP_SQL = f"""WITH {DECODED_LANGUAGES_SQL}
SELECT repo_name, language,
       CASE WHEN language IS NOT NULL THEN list_transform(language, lambda e: e.name) END AS languages
FROM decoded_languages WHERE repo_name IS NOT NULL"""

LANGUAGE_TOTALS_SQL = f"""WITH {CHOSEN_LANGUAGES_SQL}
SELECT language, count(*) AS repos, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM per_language WHERE language IS NOT NULL GROUP BY language"""

REPO_LANGUAGE_SHARES_SQL = f"""WITH {CHOSEN_LANGUAGES_SQL}, totals AS (
    SELECT repo_name, sum(bytes) AS record_bytes FROM entries GROUP BY repo_name
)
SELECT p.repo_name, p.language, p.bytes,
       CASE WHEN t.record_bytes <> 0 THEN CAST(p.bytes AS DOUBLE) / CAST(t.record_bytes AS DOUBLE) END AS share
FROM per_language p JOIN totals t USING (repo_name) WHERE p.language IS NOT NULL"""

LANGUAGE_COMMIT_ACTIVITY_SQL = f"""WITH {CHOSEN_LANGUAGES_SQL}, {DECODED_COMMITS_SQL}, primary_language AS (
    SELECT repo_name, arg_min(language, struct_pack(b := -bytes, l := language)) AS language
    FROM per_language WHERE language IS NOT NULL AND bytes IS NOT NULL GROUP BY repo_name
)
SELECT p.language, date_trunc('month', c.commit_ts) AS period_start, count(*) AS commits
FROM commit_rows c JOIN primary_language p USING (repo_name)
WHERE c.commit_ts IS NOT NULL GROUP BY ALL"""
