"""Answers from landed tables, for one repository and for all, and inferred schemas."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repolens.jobs import batch, landed
from repolens.plans import answers
from repolens.plans.former import answers_from_tables
from repolens.sources.files import scan_json, write_clustered

QUESTIONS = ["commit_count", "top_contributor", "repo_size", "repo_languages", "lines_of_code"]


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("facts"))
    landed.land_facts(spark, small_dir, path)
    return path


@pytest.mark.parametrize("question", QUESTIONS)
def test_landed_answers_equal_those_from_the_feeds(spark, small_dir, folder, question):
    ask = getattr(landed, question)
    expected = {r.repo_name: r for r in getattr(batch, question)(spark, small_dir).collect()}
    assert {r.repo_name: r for r in ask(spark, folder).collect()} == expected
    repo = sorted(expected)[len(expected) // 2]
    one = ask(spark, folder, repo)
    assert one.collect() == [expected[repo]]
    assert f"EqualTo(repo_name,{repo})" in one._jdf.queryExecution().toString()
    assert ask(spark, folder, "no/such").isEmpty()


def test_one_repository_is_in_few_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("repolens.sources.files.ROW_GROUP_BYTES", 20_000)
    rows = spark.range(60_000).select(F.format_string("owner/name-%05d", F.col("id") % 3000).alias("repo_name"), F.sha2(F.col("id").cast("string"), 256).alias("commit"))
    write_clustered(rows, str(tmp_path / "t"), "repo_name")
    groups = holding = 0
    for name in os.listdir(tmp_path / "t"):
        if name.endswith(".parquet"):
            metadata = pq.ParquetFile(tmp_path / "t" / name).metadata
            for i in range(metadata.num_row_groups):
                span = metadata.row_group(i).column(0).statistics
                groups += 1
                holding += span.min <= "owner/name-01234" <= span.max
    assert groups >= 20 and 1 <= holding <= 2


def test_answers_from_former_tables(spark, tmp_path):
    # Made-up facts and requests.
    spark.createDataFrame([("a/b", 1), ("a/b", None), (None, 1)], "repo_name string, commitNumber int").write.parquet(str(tmp_path / "commit.parquet"))
    spark.createDataFrame([("a/b", 2**31 - 1), ("a/b", 5), ("c/d", None)], "repo_name string, size int").write.parquet(str(tmp_path / "repoSize.parquet"))
    spark.createDataFrame([("a/b", ["C"]), ("a/b", ["C", "Go"])], "repo_name string, languages array<string>").write.parquet(str(tmp_path / "language.parquet"))
    routes = [answers.COMMIT_FREQUENCY, answers.REPO_SIZE, answers.CODE_LANGUAGE, "/other"]
    rows = [(10 * i + j, route, name) for i, route in enumerate(routes) for j, name in enumerate(["a/b", "c/d", None])]
    requests = spark.createDataFrame(rows, "request_id long, route string, reponame string")
    found = {r.request_id: r for r in answers_from_tables(spark, str(tmp_path), requests).collect()}
    assert sorted(found) == [r[0] for r in rows if r[1] != "/other"]
    assert {i for i, r in found.items() if r.found} == {0, 10, 11, 20}
    assert "2" in found[0].answer and str(2**31 + 4) in found[10].answer and "Go" in found[20].answer
    one = answers_from_tables(spark, str(tmp_path), requests, "a/b").collect()
    assert {r.request_id: r for r in one} == {i: found[i] for i in (0, 10, 20)}


def test_schemas_are_inferred(spark, tmp_path):
    lines = [
        {"id": 1, "who": {"name": "ann", "tags": ["x"]}, "odd `name` VOID": 1.5, "none": None, "mixed": 1},
        {"id": 2**40, "who": {"name": None, "age": 3}, "mixed": "text"},
    ]  # invented rows
    (tmp_path / "rows.jsonl").write_text("\n".join([*map(json.dumps, lines), '{"id": ', "[1]", ""]) + "\n")
    found = scan_json(spark, str(tmp_path / "rows.jsonl"), fields=None)
    kinds = dict(found.dtypes)
    assert kinds["id"] == "bigint" and kinds["none"] == "string" and kinds["mixed"] == "variant" and kinds["corrupt"] == "boolean"
    rows = found.select("id", "who.name", "who.tags", "who.age", "`odd ``name`` VOID`", F.to_json("mixed").alias("mixed"), "corrupt").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(1, "ann", ["x"], None, rows[0][4], "1", False), (2**40, None, None, 3, None, '"text"', False), *[(None,) * 6 + (True,)] * 2], key=repr
    )
    (tmp_path / "broken.jsonl").write_text("x\n")
    assert scan_json(spark, str(tmp_path / "broken.jsonl"), fields=None).collect() == [(True,)]
