"""Removing people from commits on request."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERASED = "[removed]"


def erase_people(commits: DataFrame, people: Sequence[tuple[str, str]]) -> DataFrame:
    """Decoded commits without the given people, each a name and an e-mail
    address. All of them are removed in one pass; no row is dropped.

    ``author_name`` and ``author_email`` become NULL when either is one of the
    person's, ``committer_name`` when it is; letter case and surrounding spaces
    don't matter. In ``subject`` and ``message`` the address and then the name
    are replaced by ``[removed]``, in any letter case. Namesakes go too, as
    nothing tells them apart. Applied again, it changes nothing."""
    known = [value.strip(" ").lower() for person in people for value in person]

    def is_known(column: str) -> Column:
        return F.coalesce(F.lower(F.trim(column)).isin(known), F.lit(False))

    def cleaned(column: str) -> Column:
        text = F.col(column)
        for name, email in people:
            for value in (email, name):
                text = F.regexp_replace(text, f"(?iu){re.escape(value)}", ERASED)
        return text

    author = is_known("author_name") | is_known("author_email")
    return commits.withColumns(
        {
            "author_name": F.when(~author, F.col("author_name")),
            "author_email": F.when(~author, F.col("author_email")),
            "committer_name": F.when(~is_known("committer_name"), F.col("committer_name")),
            "subject": cleaned("subject"),
            "message": cleaned("message"),
        }
    )
