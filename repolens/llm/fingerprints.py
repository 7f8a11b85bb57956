"""Document fingerprints that estimate how much of one text another contains.

A fingerprint holds every shingle hash that lies in a fixed fraction of the hash
range, however long the text is. So fingerprints of parts merge into that of the
whole by a union, and a short and a very long text can be compared, which
sketches of a fixed size do not allow. A text without a hash in that fraction
keeps its smallest one, so that different short texts still differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.common import broadcast_if_small, materialise, split_points
from repolens.llm.shingle_columns import with_shingles

#: One hash in 2**FRACTION_BITS is kept.
FRACTION_BITS = 2
#: Ranges that keys are cut into at most.
MOST_RANGES = 10_000


def _kept(hashes: Column) -> Column:
    """The distinct ``hashes`` below the fraction, or else the smallest one."""
    top = F.lit(-(2**63))  # hashes count as unsigned numbers, which flipping the top bit puts in order
    below = F.filter(hashes, lambda h: F.shiftrightunsigned(h, 64 - FRACTION_BITS) == 0)
    smallest = F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(top))).bitwiseXOR(top)
    few = F.when(F.size(hashes) > 0, F.array(smallest)).otherwise(hashes)
    return F.filter(F.array(F.array_sort(F.array_distinct(below)), few), lambda found: F.size(found) > 0)


def _first(found: Column) -> Column:
    return F.coalesce(F.get(found, F.lit(0)), F.array().cast("array<long>"))


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds column ``name``, an ascending array of hashes, for the whole text in
    column ``text``. Null and wordless texts have none. Equal texts have equal
    fingerprints."""
    hashes = f"_all_of_{name}"
    return with_shingles(df, text, hashes).withColumn(name, _first(_kept(F.col(hashes)))).drop(hashes)


def merged(a: str, b: str) -> Column:
    """The fingerprint of two texts together, from fingerprint columns ``a`` and
    ``b``. Shingles that would span both texts aren't in it."""
    return _first(_kept(F.array_union(a, b)))


def likeness(a: str, b: str) -> Column:
    """Estimated containment (0 to 1) of the smaller text of fingerprint columns
    ``a`` and ``b`` in the larger. Two texts without words are alike; a text
    with and one without words are not."""
    both, smaller = F.size(F.array_intersect(a, b)), F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, both / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def fingerprint_text(name: str) -> Column:
    """A fingerprint column as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(F.col(name), lambda h: F.hex(h)), ",")


def _range_of(key: str, points: list[int]) -> Column:
    """How many of the ascending ``points`` are at most ``key``, by binary search."""
    if not points:
        return F.lit(0)
    array = F.split(F.lit(",".join(map(str, points))), ",").cast("array<long>")
    steps = F.array(*(F.lit(2**i) for i in reversed(range(len(points).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(array, n + step - 1) <= F.col(key), n + step).otherwise(n))


def with_next_row(df: DataFrame, key: str, columns: list[str], width: int = 256) -> DataFrame:
    """Adds ``next_<column>`` for each of ``columns``: its value in the row of
    the next larger ``key`` (a unique integer), the first row following the
    last. Keys are taken in ranges of about ``width`` rows, or more in large
    tables, so no task sees all rows, however sparse the keys are; the first row
    of each range is also sent to the range before it."""
    size = df.agg(F.count(key).alias("rows"), F.min(key).alias("first")).first()
    # Without a point at the first key, every range has rows and follows the one numbered before it.
    points = [p for p in split_points(df, F.col(key), max(1, min(size.rows // width, MOST_RANGES))) if p > size.first]
    in_range = _range_of(key, points)
    firsts = df.groupBy(in_range.alias("range")).agg(F.min(key).alias(key))
    heads = firsts.select(key, F.pmod(F.col("range") - 1, F.lit(len(points) + 1)).alias("_range"))

    rows = df.withColumn("_range", in_range).withColumn("_copy", F.lit(False))
    copies = df.join(broadcast_if_small(materialise(heads)), key).withColumn("_copy", F.lit(True))
    follow = Window.partitionBy("_range").orderBy("_copy", key)
    both = rows.unionByName(copies)
    for column in columns:
        both = both.withColumn(f"next_{column}", F.lead(column).over(follow))
    return both.filter("not _copy").drop("_range", "_copy")
