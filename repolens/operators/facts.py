"""Fact rows derived from decoded feeds, and their JSON answer messages.

Each decoded message yields exactly one fact row, undecodable ones included
(as NULL facts), so a landed fact table always has one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.decode import DECODED_COMMITS_SQL, DECODED_CONTENTS_SQL, DECODED_LANGUAGES_SQL
from repolens.plans.languages import language_facts

COMMIT_FACT_COLUMNS = ["repo_name", "commit_number", "commit", "author_name", "commit_ts"]


def commit_facts(commits: DataFrame) -> DataFrame:
    """One commit fact per decoded commit message: its home repository, the
    marker ``commit_number = 1``, the hash, the author name and the commit time."""
    return commits.select(
        "repo_name",
        F.lit(1).cast("int").alias("commit_number"),
        "commit",
        "author_name",
        "commit_ts",
    )


def size_facts(contents: DataFrame) -> DataFrame:
    """One size fact per decoded content message: repository and parsed size."""
    return contents.select("repo_name", "size")


def encode_commit_fact(repo_name: Column) -> Column:
    """The compact JSON answer message of a commit fact; a NULL repository is
    omitted, giving ``{"commit_number":1}``."""
    return F.to_json(F.struct(repo_name.alias("repo_name"), F.lit(1).alias("commit_number")))


FACT_BUILDERS = {"commit": commit_facts, "content": size_facts, "language": language_facts}


# Reference SQL (DuckDB) for the facts above, over the captured topic tables.
COMMIT_FACTS_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT repo_name, CAST(1 AS INTEGER) AS commit_number, "commit", author_name, commit_ts FROM decoded_commits"""

SIZE_FACTS_SQL = f"""WITH {DECODED_CONTENTS_SQL}
SELECT repo_name, size FROM decoded_contents"""

LANGUAGE_FACTS_SQL = f"""WITH {DECODED_LANGUAGES_SQL}
SELECT repo_name, CASE WHEN language IS NOT NULL THEN list_transform(language, lambda e: e.name) END AS languages
FROM decoded_languages"""

ENCODED_ANSWERS_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT msg_partition, msg_offset,
       CASE WHEN repo_name IS NULL THEN '{{"commit_number":1}}'
            ELSE '{{"repo_name":' || to_json(repo_name) || ',"commit_number":1}}' END AS value
FROM decoded_commits"""

ENCODED_ANSWER_VALUES_SQL = f"""SELECT value FROM ({ENCODED_ANSWERS_SQL})"""
