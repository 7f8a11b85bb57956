"""Column-level helpers: JSON field access, UTC periods and text rendering."""

from repolens.functions.json import (
    as_boolean,
    as_int,
    as_long,
    as_string,
    as_string_array,
    epoch_or_date,
    is_json_object_text,
    message_text,
    object_or_first,
    string_or_array,
)
from repolens.functions.text import commit_summary, join_names, physical_lines, strip_unicode_space
from repolens.functions.time import (
    period_start,
    utc_date,
    utc_day_start,
    utc_month_start,
    utc_week_start,
)

__all__ = [
    "as_boolean",
    "as_int",
    "as_long",
    "as_string",
    "as_string_array",
    "commit_summary",
    "epoch_or_date",
    "is_json_object_text",
    "join_names",
    "message_text",
    "object_or_first",
    "period_start",
    "physical_lines",
    "string_or_array",
    "strip_unicode_space",
    "utc_date",
    "utc_day_start",
    "utc_month_start",
    "utc_week_start",
]
