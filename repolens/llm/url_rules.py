"""Allowing and blocking URLs by host and path rules, as a sorted range join.

A host is written backwards (``www.example.net`` becomes ``net.example.www.``),
so that a domain and all its subdomains are one interval of sorted keys. Rules
and URLs are cut into the same key ranges and sorted; one sweep over each range
keeps the rules whose interval is open on a stack. Intervals of domains nest,
so the stack holds only rules for domains above the current host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.common import materialise, range_of, ship_package, split_points

#: Sorts after every character of a host, so it closes a domain's interval.
LAST = "\U0010ffff"
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; '' for null and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yields (id, host, path, rule, verdict) for each URL among sorted rows of
    (key, is_url, id, host, path, verdict)."""
    active: list[tuple[str, int, str, str, str]] = []  # interval start, length, path, rule, verdict
    for key, is_url, row_id, host, path, verdict in rows:
        while active and not key.startswith(active[-1][0]):
            active.pop()
        if not is_url:
            active.append((key, len(host) + len(path), path, host + path, verdict))
            continue
        fitting = [r for r in active if path.startswith(r[2])]
        best = max(fitting, key=lambda r: (r[1], len(r[0]), r[3], r[4] == "block"), default=None)
        yield row_id, host, path, best and best[3], best[4] if best else DEFAULT_VERDICT


def judge_urls(df: DataFrame, rules: DataFrame, row_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judges the URL of every row by ``rules`` (``host, path, verdict``).

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path. Of the rules that fit, the longest (host and path together)
    decides, then the one with the longer host, then ``block``. Returns
    ``row_id, host, path, rule`` (host and path of the deciding rule, or null)
    and ``verdict``; without a rule that is ``allow``. Null URLs have an empty
    host and path and fit no rule. Rules without a host or verdict are left
    out; a rule without a path covers the whole host. Other columns are
    ignored, repeated rows stay."""
    spark = df.sparkSession
    ship_package(spark)
    pages = df.select(F.col(row_id).cast("long").alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # The id in the key spreads URLs of one host over several ranges.
    place = F.concat(reversed_host(F.col("host")), F.lit(" "), F.lpad(F.hex(F.xxhash64("id", "path")), 16, "0"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = split_points(pages, place, parts)

    known = materialise(
        rules.filter("host != '' and verdict is not null")
        .select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .distinct()
    )
    start = reversed_host(F.col("host"))
    covered = F.explode(F.sequence(range_of(points, start), range_of(points, F.concat(start, F.lit(LAST)))))
    columns = ["range", "key", "is_url", "place", "id", "host", "path", "verdict"]
    intervals = known.select(covered.alias("range"), start.alias("key"), F.lit(False).alias("is_url"), F.lit("").alias("place"), F.lit(None).cast("long").alias("id"), "host", "path", "verdict")
    urls = pages.select(range_of(points, place).alias("range"), reversed_host(F.col("host")).alias("key"), F.lit(True).alias("is_url"), place.alias("place"), "id", "host", "path", F.lit(None).cast("string").alias("verdict"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("key", "is_url", "id", "host", "path", "verdict")), strict=True)

        found = _sweep(rows())
        types = [pa.int64(), *[pa.string()] * 4]
        while part := [row for _, row in zip(range(10_000), found, strict=False)]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], ["id", "host", "path", "rule", "verdict"]
            )

    # Each partition holds one range, so a stack never carries over.
    placed = intervals.select(columns).unionByName(urls.select(columns)).repartitionById(parts, "range")
    judged = placed.sortWithinPartitions("range", "key", "is_url", "place").mapInArrow(
        sweep, "id long, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", row_id)
