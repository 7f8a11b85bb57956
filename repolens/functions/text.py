"""Text columns: line counts, trimming and the rendering of lists and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of Unicode white space (spaces, tabs, CR, LF, NBSP, ...).
_UNICODE_SPACE = r"[\p{IsWhite_Space}]"


def physical_lines(content: Column, binary: Column | None = None) -> Column:
    """Physical lines of a text: the number of LF characters, plus one when the
    text does not end with LF. CR alone is not a line break. Binary, NULL and
    empty content count 0."""
    has_text = content.isNotNull() & (F.length(content) > 0)
    if binary is not None:
        has_text = has_text & ~F.coalesce(binary, F.lit(False))
    newlines = F.regexp_count(content, F.lit("\n"))
    tail = F.when(content.endswith("\n"), 0).otherwise(1)
    return F.when(has_text, newlines + tail).otherwise(0).cast("bigint")


def strip_unicode_space(text: Column) -> Column:
    """``text`` without leading and trailing Unicode white space. Spark's ``trim``
    removes only spaces, so a regular expression does the work."""
    return F.regexp_replace(text, rf"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$", "")


def join_names(names: Column, separator: str = ", ") -> Column:
    """Array elements joined by ``separator``; NULL elements are skipped and an
    empty array gives the empty string."""
    return F.array_join(names, separator)


def commit_summary(commit: Column, message: Column) -> Column:
    """The producer's one-line label: ``Commit: <hash>, msg:'<trimmed message>'``.
    NULL parts are written as empty text."""
    return F.concat(
        F.lit("Commit: "),
        F.coalesce(commit, F.lit("")),
        F.lit(", msg:'"),
        F.coalesce(strip_unicode_space(message), F.lit("")),
        F.lit("'"),
    )
