"""Benchmark items that occur inside documents.

An item is found when at least three quarters of its five-word shingles occur
in one document, however long that is. Comparing MinHash signatures of both
sides would fail here: a 30-word item is a vanishing part of a 20,000-word
document. So only the short side is sketched. For each of K hash functions an
item posts its shingle of smallest hash, and the share of these shingles that
a document contains estimates how much of the item it contains. Items are
divided by size: larger ones post more shingles. A document's shingles are
streamed past the posted ones; pairs with enough hits are then confirmed on all
shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.common import broadcast_if_small, materialise
from repolens.llm.shingle_columns import with_shingles

CONTAINED = 0.75
#: Hash functions for items of fewer shingles than the bound; the last holds for all others.
COORDINATES = {32: 16, 128: 24, None: 32}
#: Share of its posted shingles that a document must hold to be looked at. With
#: 16 posted, an item contained to 0.75 is missed less than once in 100,000.
LEAST_HITS = 0.25


def find_contained(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Finds items (``item_id, text``) inside documents (``doc_id, text``).

    Returns one row per document and item found there: ``doc_id``, ``item_id``
    and ``containment`` (0.75 to 1), the share of the item's distinct shingles
    that the document holds. Items of one to four words are only found in
    documents of just those words. Null and wordless texts contain nothing and
    are found nowhere; rows that repeat an id count as one text; rows without
    an id are left out. Other columns are ignored."""
    # explode_outer, since explode() would filter by the arrays' size first and compute them twice, in a slow way.
    short = with_shingles(items.select(F.col(item_id).alias("item_id"), F.col("text").alias("_text")), "_text", "shingles")
    wanted = materialise(
        short.filter("item_id is not null")
        .select("item_id", F.explode_outer("shingles").alias("shingle"))
        .filter("shingle is not null")
        .distinct()
    )
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    coordinates = F.lit(COORDINATES[None])
    for bound, number in sorted(((b, n) for b, n in COORDINATES.items() if b), reverse=True):
        coordinates = F.when(F.col("size") < bound, number).otherwise(coordinates)
    posted = (
        wanted.join(sizes, "item_id")
        .select("item_id", "shingle", F.explode(F.sequence(F.lit(1), coordinates)).alias("i"))
        .groupBy("item_id", "i")
        .agg(F.min_by("shingle", F.xxhash64("shingle", "i")).alias("shingle"))
        .select("item_id", "shingle")
        .distinct()
    )
    posted = materialise(posted)
    needed = posted.groupBy("item_id").agg(F.ceil(F.count(F.lit(1)) * LEAST_HITS).alias("needed"))

    long = documents.select(F.col(doc_id).alias("doc_id"), F.col("text").alias("_text")).filter("doc_id is not null")

    def hits(docs: DataFrame, sought: DataFrame) -> DataFrame:
        """How many of its sought shingles each document and item share."""
        inside = with_shingles(docs, "_text", "shingles").select("doc_id", F.explode_outer("shingles").alias("shingle"))
        met = inside.join(broadcast_if_small(sought), "shingle").distinct()
        return met.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("hits"))

    candidates = materialise(hits(long, posted).join(needed, "item_id").filter("hits >= needed").select("doc_id", "item_id"))
    suspects = materialise(candidates.select("doc_id").distinct())
    found = hits(long.join(broadcast_if_small(suspects), "doc_id", "left_semi"), wanted)
    share = F.col("hits") / F.col("size")
    return (
        found.join(candidates, ["doc_id", "item_id"], "left_semi")
        .join(sizes, "item_id")
        .filter(share >= CONTAINED)
        .select("doc_id", "item_id", share.alias("containment"))
    )
