"""Questions about one repository, or all, answered from landed fact tables.

:func:`land_facts` decodes the feeds once and lays the facts out by repository.
A question about one repository then reads only the parts of a table that may
hold it. Folders that a feed job landed work too, if they have these names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens import tables
from repolens.functions.text import physical_lines
from repolens.operators.facts import commit_facts
from repolens.plans import languages, repository
from repolens.sources.files import write_clustered
from repolens.tables import load


def land_facts(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Writes ``commit_facts``, ``file_facts`` (sizes and lines) and
    ``language_facts`` of the captured feeds to ``folder``, by repository."""
    lines = physical_lines(F.col("content"), F.col("binary")).alias("lines")
    facts = {
        "commit_facts": commit_facts(tables.commits(spark, data_dir)),
        "file_facts": tables.contents(spark, data_dir).select("repo_name", "size", lines),
        "language_facts": tables.language_fact_rows(spark, data_dir),
    }
    for name, rows in facts.items():
        write_clustered(rows, tables.table_path(folder, name), "repo_name")


def commit_count(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Commits of ``repo``, or of each repository."""
    return repository.commit_count(load(spark, folder, "commit_facts"), repo)


def top_contributor(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """The author with the most commits to ``repo``, or to each repository."""
    return repository.top_contributor(load(spark, folder, "commit_facts"), repo)


def repo_size(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Bytes in the files of ``repo``, or of each repository."""
    return repository.repo_size(load(spark, folder, "file_facts"), repo)


def repo_languages(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """The languages of ``repo``, or of each repository."""
    return languages.repo_languages(load(spark, folder, "language_facts"), repo)


def lines_of_code(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Lines in the files of ``repo``, or of each repository."""
    return repository.summed_lines(load(spark, folder, "file_facts"), F.col("lines"), repo)
