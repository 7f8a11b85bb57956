"""File export jobs over a data folder. Outputs go to a new folder under the
session's shared checkpoint root unless the caller names one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens import tables
from repolens.operators.decode import (
    DECODED_COMMITS_SQL,
    decode_commit_records,
    duck_person_strings,
    duck_string,
    duck_string_or_array,
)
from repolens.plans.repository import commits_by_author
from repolens.sources.files import append_json, export_avro, read_avro, read_json
from repolens.storage import run_folder

DEFAULT_EXTRACT_AUTHOR = "Ilka Varnen"
BRIEF_SCHEMA = "author_name string, commit string, message string"


def author_commit_extract(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_EXTRACT_AUTHOR,
    folder: str | None = None,
) -> DataFrame:
    """Appends one author's commits in brief form (author_name, commit,
    message) as JSON lines to ``folder`` and returns the folder's content.
    Running it again on the same folder appends the rows again."""
    folder = folder or f"{run_folder(spark, 'author_commit_extract')}/export"
    brief = commits_by_author(tables.commits(spark, data_dir), name, brief=True)
    append_json(brief, folder)
    return read_json(spark, folder, BRIEF_SCHEMA)


def commit_avro_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Exports every decodable commit as Snappy Avro in the producer's record
    layout and returns the files read back."""
    folder = folder or f"{run_folder(spark, 'commit_avro_export')}/avro"
    export_avro(decode_commit_records(tables.feed(spark, data_dir, "commit")), folder)
    return read_avro(spark, folder)



# Reference SQL (DuckDB) for the exports above, over the captured commit topic.
AUTHOR_COMMIT_EXTRACT_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT author_name, "commit", message FROM decoded_commits
WHERE NOT corrupt AND author_name = '{DEFAULT_EXTRACT_AUTHOR}'"""

COMMIT_AVRO_EXPORT_SQL = f"""WITH {DECODED_COMMITS_SQL}
SELECT {duck_string_or_array("doc", "$.parent")} AS parent,
       {duck_string("doc", "$.tree")} AS tree,
       {duck_string("doc", "$.commit")} AS "commit",
       {duck_person_strings("author")} AS author,
       {duck_person_strings("committer")} AS committer,
       {duck_string("doc", "$.subject")} AS subject,
       {duck_string("doc", "$.message")} AS message,
       ({duck_string_or_array("doc", "$.repo_name")})[1] AS repo_name
FROM commit_persons WHERE doc IS NOT NULL"""
