"""Decoders from raw topic messages to typed feed rows.

Each decoder accepts a batch or streaming DataFrame of topic records
(``msg_partition``, ``msg_offset``, ``value`` at least) and returns exactly one
row per message. A message that is not UTF-8 text forming one JSON object is
kept with ``corrupt = true`` and NULL fields, so nothing is lost silently.

Commits arrive in two shapes (the stream shape with ``author`` and
``commiter`` as one-element arrays and a string ``parent``, and the extract
shape with single objects, a ``committer`` and array-valued ``parent`` and
``repo_name``); both are normalised into one schema. Numbers may be JSON
numbers or strings of digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.json import (
    as_boolean,
    as_int,
    as_long,
    as_string,
    epoch_or_date,
    is_json_object_text,
    kind,
    message_text,
    object_or_first,
    string_or_array,
    with_json_object,
)
from repolens.schemas import AVRO_COMMIT

_KEY = ["msg_partition", "msg_offset"]


def _parse(raw: DataFrame, keep: list[str], long: str | None = None, others: tuple[str, ...] = ()) -> DataFrame:
    """Parses each message once into a VARIANT ``_doc`` (NULL when invalid) and
    a ``corrupt`` flag, keeping the ``keep`` columns. See
    :func:`repolens.functions.json.with_json_object` for ``long`` and ``others``."""
    messages = raw.select(*keep, message_text(F.col("value")).alias("_text"))
    return with_json_object(messages, "_text", "_doc", "corrupt", long, others)


# Fields of a file message besides its content.
_FILE_FIELDS = (
    "id", "size", "binary", "copies", "sample_repo_name", "sample_ref", "sample_path", "sample_mode", "sample_symlink_target",
)


# Decoded columns that queries filter on.
_FILTERED = ("repo_name", "commit", "author_name", "commit_ts", "corrupt", "id", "size", "ts", "name")


def _fenced(df: DataFrame) -> DataFrame:
    """The decoded columns that queries filter on, each computed exactly once.
    Filters on them (repo_name IS NOT NULL, commit_ts <= ...) would otherwise
    be pushed below the projections that compute them, with the whole field
    extraction inlined into the filter. Those columns pass an always-true test
    of the partition id, which the optimizer treats as non-deterministic, so
    the filters stay above."""
    computed = F.spark_partition_id() >= 0
    return df.select(
        *[F.when(computed, F.col(c)).alias(c) if c in _FILTERED else F.col(c) for c in df.columns]
    )


def _person_fields(person: Column, prefix: str) -> list[Column]:
    """The raw fields of a person, as separate columns so that the time rule
    below reads each of them once."""
    return [
        as_string(person, "$.name").alias(f"{prefix}_name"),
        as_string(person, "$.email").alias(f"{prefix}_email"),
        as_long(person, "$.time_sec").alias(f"_{prefix}_secs"),
        as_string(person, "$.date").alias(f"_{prefix}_date"),
        as_int(person, "$.tz_offset").alias(f"_{prefix}_tz"),
    ]


def _person_time(prefix: str) -> Column:
    return epoch_or_date(F.col(f"_{prefix}_secs"), F.col(f"_{prefix}_date"))


def _committer(doc: Column) -> Column:
    """The committer, spelled ``committer`` or (in the stream shape) ``commiter``."""
    return F.coalesce(object_or_first(doc, "$.committer"), object_or_first(doc, "$.commiter"))


def decode_commit_feed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised commits: one row per message, keyed by (msg_partition, msg_offset).
    Columns of ``raw`` named in ``keep`` stay too.

    ``repo_names`` lists the home repository first and then its forks;
    ``repo_name`` is the home repository. ``commit_ts`` is the author time from
    epoch seconds, or from the author's date text when the seconds are missing
    or out of range. ``tz_offset`` is carried in minutes and never applied.

    Decoding runs in stages (parse, locate people, read fields, derive times)
    so each intermediate value is computed once per row.
    """
    doc, key = F.col("_doc"), [*_KEY, *keep]
    located = _parse(raw, key).select(
        *key,
        "corrupt",
        "_doc",
        object_or_first(doc, "$.author").alias("_author"),
        _committer(doc).alias("_committer"),
    )
    ok = ~F.col("corrupt")
    fields = located.select(
        *key,
        as_string(doc, "$.commit").alias("commit"),
        as_string(doc, "$.tree").alias("tree"),
        F.when(ok, string_or_array(doc, "$.parent")).alias("parents"),
        F.when(ok, string_or_array(doc, "$.repo_name")).alias("repo_names"),
        *_person_fields(F.col("_author"), "author"),
        as_string(F.col("_committer"), "$.name").alias("committer_name"),
        as_string(doc, "$.subject").alias("subject"),
        as_string(doc, "$.message").alias("message"),
        "corrupt",
    )
    decoded = fields.select(
        *key,
        "commit",
        "tree",
        "parents",
        F.get(F.col("repo_names"), 0).alias("repo_name"),
        "repo_names",
        "author_name",
        "author_email",
        "committer_name",
        _person_time("author").alias("commit_ts"),
        F.col("_author_tz").alias("tz_offset"),
        "subject",
        "message",
        "corrupt",
    )
    return _fenced(decoded)


def commit_rows(commits: DataFrame) -> DataFrame:
    """Decoded commits that belong to a repository (replays included): the input
    of every per-repository commit question."""
    return commits.filter(F.col("repo_name").isNotNull())


def decode_commit_people(raw: DataFrame) -> DataFrame:
    """One row per message and role ('author', 'committer') present in it, with
    the person's name, email, time and time-zone offset. Corrupt messages and
    absent people give no row."""
    doc = F.col("_doc")
    people = (
        _parse(raw, _KEY)
        .filter(~F.col("corrupt"))
        .select(
            *_KEY,
            as_string(doc, "$.commit").alias("commit"),
            F.array(
                F.struct(F.lit("author").alias("role"), object_or_first(doc, "$.author").alias("p")),
                F.struct(F.lit("committer").alias("role"), _committer(doc).alias("p")),
            ).alias("_people"),
        )
        .select(*_KEY, "commit", F.explode("_people").alias("_x"))
        .filter(F.col("_x.p").isNotNull())
    )
    person = F.col("_x.p")
    fields = people.select(
        *_KEY, F.col("_x.role").alias("role"), "commit", *_person_fields(person, "p")
    )
    return _fenced(
        fields.select(
            *_KEY,
            "role",
            "commit",
            F.col("p_name").alias("name"),
            F.col("p_email").alias("email"),
            _person_time("p").alias("ts"),
            F.col("_p_tz").alias("tz_offset"),
        )
    )


def decode_content_feed(raw: DataFrame) -> DataFrame:
    """Typed file records: one row per message, keyed by (msg_partition, msg_offset).

    ``size`` and ``copies`` accept JSON integers and digit strings; anything
    else is NULL, and sizes beyond 32 bits survive. ``content`` is kept
    byte-exact, and a message may be as long as Spark's strings."""
    doc = F.col("_doc")
    decoded = _parse(raw, _KEY, "content", _FILE_FIELDS).select(
        *_KEY,
        as_string(doc, "$.id").alias("id"),
        as_string(doc, "$.sample_repo_name").alias("repo_name"),
        as_string(doc, "$.sample_ref").alias("ref"),
        as_string(doc, "$.sample_path").alias("path"),
        as_int(doc, "$.sample_mode").alias("mode"),
        as_string(doc, "$.sample_symlink_target").alias("symlink_target"),
        F.coalesce("_long", as_string(doc, "$.content")).alias("content"),
        as_boolean(doc, "$.binary").alias("binary"),
        as_long(doc, "$.size").alias("size"),
        as_long(doc, "$.copies").alias("copies"),
        "corrupt",
    )
    return _fenced(decoded)


def content_rows(contents: DataFrame) -> DataFrame:
    """Decoded file records that name a repository (replays included)."""
    return contents.filter(F.col("repo_name").isNotNull())


def _language_entries(doc: Column) -> Column:
    entries = F.when(
        kind(doc, "$.language").startswith("ARRAY"),
        F.try_variant_get(doc, "$.language", "array<variant>"),
    )
    return F.transform(
        entries,
        lambda e: F.struct(as_string(e, "$.name").alias("name"), as_long(e, "$.bytes").alias("bytes")),
    )


def decode_language_feed(raw: DataFrame) -> DataFrame:
    """Language records: one row per message with the repository and its entries
    ``(name, bytes)`` in message order. A missing or null list is NULL, an empty
    list stays empty, repeated names are kept."""
    doc = F.col("_doc")
    decoded = _parse(raw, _KEY).select(
        *_KEY,
        as_string(doc, "$.repo_name").alias("repo_name"),
        _language_entries(doc).alias("language"),
        "corrupt",
    )
    return _fenced(decoded)


def _avro_person(person) -> F.Column:
    """A person as the producer's record of five strings: numbers become their
    decimal text when they are integers, the date stays as written."""
    return F.when(
        person.isNotNull(),
        F.struct(
            as_string(person, "$.name").alias("name"),
            as_string(person, "$.email").alias("email"),
            as_long(person, "$.time_sec").cast("string").alias("time_sec"),
            as_long(person, "$.tz_offset").cast("string").alias("tz_offset"),
            as_string(person, "$.date").alias("date"),
        ),
    )


def decode_commit_records(raw: DataFrame) -> DataFrame:
    """Decodable commit messages in the producer's record layout (see
    :data:`repolens.schemas.AVRO_COMMIT`): parent list, hashes, texts, home
    repository and the two people with string-valued fields."""
    doc = F.col("_doc")
    located = (
        _parse(raw, [])
        .filter(~F.col("corrupt"))
        .select(
            "_doc",
            object_or_first(doc, "$.author").alias("_author"),
            _committer(doc).alias("_committer"),
        )
    )
    records = located.select(
        string_or_array(doc, "$.parent").alias("parent"),
        as_string(doc, "$.tree").alias("tree"),
        as_string(doc, "$.commit").alias("commit"),
        _avro_person(F.col("_author")).alias("author"),
        _avro_person(F.col("_committer")).alias("committer"),
        as_string(doc, "$.subject").alias("subject"),
        as_string(doc, "$.message").alias("message"),
        F.get(string_or_array(doc, "$.repo_name"), 0).alias("repo_name"),
    )
    return records.select([F.col(f.name).cast(f.dataType) for f in AVRO_COMMIT.fields])


def is_decodable(value: Column) -> Column:
    """True when message bytes are UTF-8 text forming exactly one JSON object."""
    return is_json_object_text(message_text(value))


__all__ = [
    "commit_rows",
    "decode_commit_records",
    "content_rows",
    "decode_commit_feed",
    "decode_commit_people",
    "decode_content_feed",
    "decode_language_feed",
    "is_decodable",
]


# Reference SQL (DuckDB) stating the same decoding rules. Each constant is a
# list of common table expressions over the captured topic tables, ready to
# follow ``WITH``; queries build on the views they define.


def duck_long(doc: str, path: str) -> str:
    value = f"json_extract_string({doc}, '{path}')"
    kind = f"json_type({doc}, '{path}')"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
        f"OR ({kind} = 'VARCHAR' AND regexp_full_match({value}, '-?[0-9]+')) "
        f"THEN TRY_CAST({value} AS BIGINT) END"
    )


def duck_string(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def duck_object_or_first(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'OBJECT' THEN json_extract({doc}, '{path}') "
        f"WHEN json_type({doc}, '{path}') = 'ARRAY' AND json_type({doc}, '{path}[0]') = 'OBJECT' "
        f"THEN json_extract({doc}, '{path}[0]') END"
    )


def duck_string_or_array(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN json_extract_string({doc}, '{path}[*]') "
        f"WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN [json_extract_string({doc}, '{path}')] "
        f"ELSE []::VARCHAR[] END"
    )


def duck_time(person: str) -> str:
    secs = duck_long(person, "$.time_sec")
    date = duck_string(person, "$.date")
    return (
        f"CASE WHEN ({secs}) >= 0 AND ({secs}) < 253402300800 THEN make_timestamp(({secs}) * 1000000) "
        f"ELSE try_strptime(regexp_replace({date}, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END"
    )


def duck_documents(feed: str, view: str) -> str:
    return f"""{view}_text AS (
    SELECT msg_partition, msg_offset, value, TRY(decode(value)) AS t FROM {feed}
), {view}_doc AS (
    SELECT msg_partition, msg_offset, value,
           CASE WHEN json_type(TRY_CAST(t AS JSON)) = 'OBJECT' THEN TRY_CAST(t AS JSON) END AS doc
    FROM {view}_text
)"""


DECODED_COMMITS_SQL = (
    duck_documents("commit_feed", "commit")
    + f""", commit_persons AS (
    SELECT msg_partition, msg_offset, doc,
           {duck_object_or_first("doc", "$.author")} AS author,
           coalesce({duck_object_or_first("doc", "$.committer")},
                    {duck_object_or_first("doc", "$.commiter")}) AS committer
    FROM commit_doc
), decoded_commits AS (
    SELECT msg_partition, msg_offset,
           {duck_string("doc", "$.commit")} AS "commit",
           {duck_string("doc", "$.tree")} AS tree,
           CASE WHEN doc IS NOT NULL THEN {duck_string_or_array("doc", "$.parent")} END AS parents,
           CASE WHEN doc IS NOT NULL THEN ({duck_string_or_array("doc", "$.repo_name")})[1] END AS repo_name,
           CASE WHEN doc IS NOT NULL THEN {duck_string_or_array("doc", "$.repo_name")} END AS repo_names,
           {duck_string("author", "$.name")} AS author_name,
           {duck_string("author", "$.email")} AS author_email,
           {duck_string("committer", "$.name")} AS committer_name,
           {duck_time("author")} AS commit_ts,
           TRY_CAST({duck_long("author", "$.tz_offset")} AS INTEGER) AS tz_offset,
           {duck_string("doc", "$.subject")} AS subject,
           {duck_string("doc", "$.message")} AS message,
           doc IS NULL AS corrupt
    FROM commit_persons
), commit_rows AS (
    SELECT * FROM decoded_commits WHERE repo_name IS NOT NULL
)"""
)

DECODED_CONTENTS_SQL = (
    duck_documents("content_feed", "content")
    + f""", decoded_contents AS (
    SELECT msg_partition, msg_offset,
           {duck_string("doc", "$.id")} AS id,
           {duck_string("doc", "$.sample_repo_name")} AS repo_name,
           {duck_string("doc", "$.sample_ref")} AS ref,
           {duck_string("doc", "$.sample_path")} AS path,
           TRY_CAST({duck_long("doc", "$.sample_mode")} AS INTEGER) AS mode,
           {duck_string("doc", "$.sample_symlink_target")} AS symlink_target,
           {duck_string("doc", "$.content")} AS content,
           CASE WHEN json_type(doc, '$.binary') = 'BOOLEAN' THEN json_extract(doc, '$.binary')::BOOLEAN END AS "binary",
           {duck_long("doc", "$.size")} AS size,
           {duck_long("doc", "$.copies")} AS copies,
           doc IS NULL AS corrupt
    FROM content_doc
), content_rows AS (
    SELECT * FROM decoded_contents WHERE repo_name IS NOT NULL
)"""
)

DECODED_LANGUAGES_SQL = (
    duck_documents("language_feed", "language")
    + f""", decoded_languages AS (
    SELECT msg_partition, msg_offset,
           {duck_string("doc", "$.repo_name")} AS repo_name,
           CASE WHEN json_type(doc, '$.language') = 'ARRAY' THEN
               list_transform(
                   CAST(json_extract(doc, '$.language') AS JSON[]),
                   lambda e: struct_pack(
                       name := {duck_string("e", "$.name")},
                       bytes := {duck_long("e", "$.bytes")}
                   )
               ) END AS language,
           doc IS NULL AS corrupt
    FROM language_doc
)"""
)


def duck_person_strings(person: str) -> str:
    """SQL for a person as the producer's record of five strings."""
    return f"""CASE WHEN {person} IS NOT NULL THEN struct_pack(
        name := {duck_string(person, "$.name")},
        email := {duck_string(person, "$.email")},
        time_sec := CAST({duck_long(person, "$.time_sec")} AS VARCHAR),
        tz_offset := CAST({duck_long(person, "$.tz_offset")} AS VARCHAR),
        date := {duck_string(person, "$.date")}) END"""


PAYLOAD_TEXT_SQL = """SELECT msg_partition, msg_offset, TRY(decode(value)) IS NOT NULL AS valid_utf8,
       TRY(decode(value)) AS text FROM commit_feed"""

DECODE_COMMIT_FEED_SQL = f"WITH {DECODED_COMMITS_SQL}\nSELECT * FROM decoded_commits"
DECODE_CONTENT_FEED_SQL = f"WITH {DECODED_CONTENTS_SQL}\nSELECT * FROM decoded_contents"
DECODE_LANGUAGE_FEED_SQL = f"WITH {DECODED_LANGUAGES_SQL}\nSELECT * FROM decoded_languages"

COMMIT_PEOPLE_SQL = f"""WITH {DECODED_COMMITS_SQL}, roles AS (
    SELECT msg_partition, msg_offset, 'author' AS role, {duck_string("doc", "$.commit")} AS "commit", author AS p
    FROM commit_persons WHERE doc IS NOT NULL AND author IS NOT NULL
    UNION ALL
    SELECT msg_partition, msg_offset, 'committer', {duck_string("doc", "$.commit")}, committer
    FROM commit_persons WHERE doc IS NOT NULL AND committer IS NOT NULL
)
SELECT msg_partition, msg_offset, role, "commit", {duck_string("p", "$.name")} AS name,
       {duck_string("p", "$.email")} AS email, {duck_time("p")} AS ts,
       TRY_CAST({duck_long("p", "$.tz_offset")} AS INTEGER) AS tz_offset
FROM roles"""

VALID_FEED_LINES_SQL = """SELECT TRY(decode(value)) AS value FROM commit_feed WHERE TRY(decode(value)) IS NOT NULL"""
