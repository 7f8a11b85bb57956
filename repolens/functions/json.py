"""Column helpers for loosely typed JSON messages.

Feed messages are parsed once into Spark's VARIANT type. Every field is then
read with an explicit check of its JSON type, so a field holding the wrong
kind of value comes back as NULL instead of being silently coerced. All the
helpers return plain Columns and stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON whitespace as defined by RFC 8259: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Largest epoch second that still falls in year 9999 is one below this bound.
EPOCH_SECONDS_END = 253402300800

_DIGITS = r"^-?[0-9]+\z"
# Ends the array in which a message is parsed.
_END = "end of message"
#: Bytes of JSON that surely fit in a VARIANT value, which holds 128 MiB.
VARIANT_BYTES = 100 * 2**20
#: Strings of any length, and none of the forms that Spark takes beyond JSON: 'a', NaN.
_STRICT = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def message_text(value: Column) -> Column:
    """Message bytes as a string, NULL unless the bytes are well-formed UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _with_end(text: Column) -> Column:
    """``text`` parsed as the first element of an array that a marker ends. More
    text after the object gives more elements or no marker. Strings may have any
    length."""
    whole = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    return F.from_json(whole, "array<variant>", _STRICT)


def _long_object(text: Column, long: str | None = None, others: Sequence[str] = ()) -> Column:
    """The object in a ``text`` too long for VARIANT, as a struct of string ``long``
    and VARIANT ``others``; NULL unless the text is exactly one JSON object."""
    kinds = {_END: "string"} | dict.fromkeys(others, "variant") | ({long: "string"} if long else {})
    schema = ", ".join(f"`{name}`: {kind}" for name, kind in kinds.items())
    whole = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":""}}]'))
    parsed = F.from_json(whole, f"array<struct<{schema}>>", _STRICT)

    def is_one_object(elements: Column) -> Column:
        return _opens(text) & (F.size(elements) == 2) & F.get(elements, F.lit(1))[_END].isNotNull()

    return F.get(F.get(F.filter(F.array(parsed), is_one_object), F.lit(0)), F.lit(0))


def _one_object(text_opens: Column, parsed: Column) -> Column:
    end = F.try_variant_get(F.get(parsed, F.lit(1)), "$", "string")
    return F.coalesce(text_opens & (F.size(parsed) == 2) & (end == _END), F.lit(False))


def _opens(text: Column) -> Column:
    return F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")


def _is_long(text: Column) -> Column:
    return F.coalesce(F.octet_length(text) > VARIANT_BYTES, F.lit(False))


def is_json_object_text(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, as :func:`with_json_object`
    defines it; false for NULL."""
    # exists() has the text parsed once for both tests.
    fits = F.exists(F.array(_with_end(text)), lambda parsed: _one_object(_opens(text), parsed))
    return F.when(_is_long(text), _long_object(text).isNotNull()).otherwise(fits)


def with_json_object(
    df: DataFrame, text: str, doc: str, corrupt: str, long: str | None = None, others: Sequence[str] = ()
) -> DataFrame:
    """Replaces string column ``text`` by its parse: VARIANT column ``doc`` and
    flag ``corrupt``. ``doc`` is NULL and ``corrupt`` true unless the text is
    exactly one JSON object, optionally wrapped in JSON white space. So a leading
    byte-order mark, JSON ``null``, arrays, scalars, truncated text and anything
    after the object are corrupt.

    VARIANT values end at 128 MiB. Where one field may be longer, ``long`` names
    it and ``others`` the fields to keep beside it. Column ``_long`` then has that
    field of messages over VARIANT_BYTES, whose ``doc`` lacks it."""
    keep = [c for c in df.columns if c != text]
    value = F.col(text)
    parsed = _with_end(value)
    staged = df.select(
        *keep,
        (F.when(~_is_long(value), parsed) if long else parsed).alias("_parsed"),
        _opens(value).alias("_opens"),
        *[F.when(_is_long(value), _long_object(value, long, others)).alias("_whole") for _ in (long,) if long],
    )
    valid = _one_object(F.col("_opens"), F.col("_parsed"))
    if long:
        valid = valid | F.col("_whole").isNotNull()
    # Filters on decoded fields (repo_name IS NOT NULL, ...) would otherwise be
    # pushed below this projection with the parse inlined, parsing every message
    # once more per filter. Catalyst never pushes a filter through a
    # non-deterministic projection, and the partition id counts as one, so an
    # always-true test of it marks this projection as the boundary: each
    # message is parsed exactly once.
    parsed_once = valid & (F.spark_partition_id() >= 0)
    found = F.get("_parsed", F.lit(0))
    if long:
        found = F.coalesce(found, F.when(F.col("_whole").isNotNull(), F.to_variant_object(F.struct(*[F.col("_whole")[f].alias(f) for f in others]))))
    extra = [F.col("_whole")[long].alias("_long")] if long else []
    return staged.select(*keep, F.when(parsed_once, found).alias(doc), (~parsed_once).alias(corrupt), *extra)


def sub(v: Column, path: str) -> Column:
    """The VARIANT found at ``path`` (a JSON path such as ``$.author``)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON kind of the value at ``path``: STRING, BIGINT, OBJECT<...>, ARRAY<...>,
    VOID for JSON null, NULL when absent."""
    return F.schema_of_variant(sub(v, path))


def as_string(v: Column, path: str = "$") -> Column:
    """The string at ``path``; NULL when absent or not a JSON string."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def as_boolean(v: Column, path: str = "$") -> Column:
    """The boolean at ``path``; NULL when absent or not a JSON boolean."""
    return F.when(kind(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def as_long(v: Column, path: str = "$") -> Column:
    """A 64-bit integer given either as a JSON integer or as a string of an
    optional minus sign and decimal digits. Fractions (even ``1.0``), exponents,
    junk text and values outside the 64-bit range give NULL.

    JSON integers that fit in 64 bits parse to an integer kind; every other
    number parses to DECIMAL or DOUBLE and is rejected."""
    k = kind(v, path)
    text = F.try_variant_get(v, path, "string")
    integral = k.isin(*_INTEGER_KINDS) | ((k == "STRING") & text.rlike(_DIGITS))
    return F.when(integral, text.try_cast("bigint"))


def as_int(v: Column, path: str = "$") -> Column:
    """Like :func:`as_long`, narrowed to 32 bits; out-of-range values give NULL."""
    return as_long(v, path).try_cast("int")


def as_string_array(v: Column, path: str) -> Column:
    """A JSON array at ``path`` as ARRAY<STRING>, with NULL for elements of another
    type; NULL when it is not an array."""
    return F.transform(F.try_variant_get(v, path, "array<variant>"), lambda element: as_string(element, "$"))


def string_or_array(v: Column, path: str) -> Column:
    """A field that may hold an array or a single string, as ARRAY<STRING>.
    A lone string becomes a one-element array; anything else is empty."""
    return F.coalesce(
        as_string_array(v, path),
        F.when(kind(v, path) == "STRING", F.array(as_string(v, path))),
        F.array().cast("array<string>"),
    )


def object_or_first(v: Column, path: str) -> Column:
    """An object stored either directly or as the first element of an array.
    Returns the object as VARIANT, or NULL when neither form is present."""
    node = sub(v, path)
    first = F.try_variant_get(node, "$[0]", "variant")
    node_kind = F.schema_of_variant(node)
    return (
        F.when(node_kind.startswith("OBJECT"), node)
        .when(
            node_kind.startswith("ARRAY")
            & F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False)),
            first,
        )
    )


def epoch_or_date(time_sec: Column, date_text: Column) -> Column:
    """A point in time from epoch seconds when they lie in years 1970-9999,
    otherwise from ``YYYY-MM-DD HH:MM:SS`` text (an optional trailing `` UTC``
    is dropped) read as UTC. The result does not depend on the session time zone."""
    from_date = F.try_to_timestamp(
        F.concat(F.regexp_replace(date_text, " UTC$", ""), F.lit(" +0000")),
        F.lit("yyyy-MM-dd HH:mm:ss Z"),
    )
    return F.when(
        (time_sec >= 0) & (time_sec < EPOCH_SECONDS_END), F.timestamp_seconds(time_sec)
    ).otherwise(from_date)
