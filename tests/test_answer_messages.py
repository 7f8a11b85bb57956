"""Fact rows read back from answer messages, old ones included."""

from __future__ import annotations

from repolens.streaming.feeds import decode_answer_messages


def test_numbers_may_be_quoted_and_have_their_former_name(spark):
    values = ['{"repo_name":"a","commit_number":1}', '{"repo_name":"a","commitNumber":"1"}', '{"repo_name":"b"}', "x"]
    commits = decode_answer_messages("commit", spark.createDataFrame([(v,) for v in values], "value string"))
    assert commits.schema["commit_number"].dataType.simpleString() == "int"
    assert [(r.repo_name, r.commit_number) for r in commits.collect()] == [("a", 1), ("a", 1), ("b", None), (None, None)]
    sizes = decode_answer_messages("content", spark.createDataFrame([('{"repo_name":"a","size":"5"}',)], "value string"))
    assert [(r.repo_name, r["size"]) for r in sizes.collect()] == [("a", 5)]
