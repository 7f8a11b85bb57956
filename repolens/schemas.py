"""Explicit schemas of the topics, decoded feeds and landed fact tables."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# One message as a topic consumer sees it; the layout of captured topic tables
# and of directory-backed topics.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# What a producer says about a message, beside its value.
HEADERS = T.StructField(
    "headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))
)

LANGUAGE_ENTRY = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("bytes", T.LongType())]
)

COMMIT_FACT = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("commit_number", T.IntegerType()),
        T.StructField("commit", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("commit_ts", T.TimestampType()),
    ]
)

SIZE_FACT = T.StructType(
    [T.StructField("repo_name", T.StringType()), T.StructField("size", T.LongType())]
)

LANGUAGE_FACT = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
    ]
)

FACT_SCHEMAS = {"commit": COMMIT_FACT, "content": SIZE_FACT, "language": LANGUAGE_FACT}

# A person in the producer's Avro record: every field is text.
AVRO_PERSON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("time_sec", T.StringType()),
        T.StructField("tz_offset", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

AVRO_COMMIT = T.StructType(
    [
        T.StructField("parent", T.ArrayType(T.StringType())),
        T.StructField("tree", T.StringType()),
        T.StructField("commit", T.StringType()),
        T.StructField("author", AVRO_PERSON),
        T.StructField("committer", AVRO_PERSON),
        T.StructField("subject", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("repo_name", T.StringType()),
    ]
)

ANSWER_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("reponame", T.StringType()),
    ]
)

COMMIT_FILE = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("commit", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

# Decoded feed rows, one per topic message (see repolens.operators.decode).
DECODED_COMMIT = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("commit", T.StringType()),
        T.StructField("tree", T.StringType()),
        T.StructField("parents", T.ArrayType(T.StringType())),
        T.StructField("repo_name", T.StringType()),
        T.StructField("repo_names", T.ArrayType(T.StringType())),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_email", T.StringType()),
        T.StructField("committer_name", T.StringType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("tz_offset", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("corrupt", T.BooleanType()),
    ]
)

DECODED_CONTENT = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("symlink_target", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("binary", T.BooleanType()),
        T.StructField("size", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("corrupt", T.BooleanType()),
    ]
)

DECODED_LANGUAGE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("language", T.ArrayType(LANGUAGE_ENTRY)),
        T.StructField("corrupt", T.BooleanType()),
    ]
)


def avro_schema_json(schema: T.StructType, name: str) -> str:
    """An Avro record schema (JSON text) for a flat or nested Spark schema of
    strings and arrays of strings, every field nullable."""

    def avro_type(data_type: T.DataType, field: str):
        if isinstance(data_type, T.StringType):
            return "string"
        if isinstance(data_type, T.ArrayType):
            return {"type": "array", "items": ["string", "null"]}
        if isinstance(data_type, T.StructType):
            return {"type": "record", "name": field, "fields": fields(data_type)}
        raise TypeError(f"no Avro mapping for {data_type}")

    def fields(struct: T.StructType):
        return [
            {"name": f.name, "type": ["null", avro_type(f.dataType, f.name.capitalize())], "default": None}
            for f in struct.fields
        ]

    return json.dumps({"type": "record", "name": name, "fields": fields(schema)})
