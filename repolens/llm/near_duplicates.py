"""Near-duplicate documents by MinHash signatures and an inverted join.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. A signature holds, for each of K hash functions,
the smallest hash of a document's shingles; similar sets agree in about as
many coordinates as they are similar. The search is a join of posting lists:

1. Documents with equal shingle sets form a class; one represents it.
2. Each representative is posted under every (coordinate, value) of its
   signature. Lists of one document are dropped.
3. A pair that agrees in at least M of K coordinates still meets when each
   document skips its M - 1 most common lists. So only the rarer ones are
   merged, and passages that many documents share cost little.
4. In each list every document is first paired with one hub. Pairs with too
   few agreeing coordinates go; the others are confirmed on full shingle sets.
   Large groups of copies thereby become one component with few pairs.
5. Pairs in one list whose components still differ are then compared too, so
   no link between different texts is lost to the choice of hubs.

With K = 48 and M = 22, a pair of similarity 0.75 agrees in too few coordinates
about three times in a million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.common import broadcast_if_small, map_texts, materialise
from repolens.operators.graph import connected_components

WORDS = 5
COORDINATES = 48
MATCHES = 22
_MIX = np.random.default_rng(20_240_101).integers(1, 2**63, (2, max(COORDINATES, WORDS)), dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``text``.
    Words are runs of other than ASCII white space, A-Z in lower case; fewer
    than five words make one shingle, no words none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    sums = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        sums += (hashes[i : i + len(sums)] ^ (hashes[i : i + len(sums)] >> np.uint64(31))) * _MIX[1, i]
    sums = (sums ^ (sums >> np.uint64(29))) * _MIX[0, 0]
    return np.unique(sums ^ (sums >> np.uint64(32)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    smallest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = np.multiply.outer(shingles[start : start + 4096], _MIX[0, :COORDINATES])
        hashed ^= hashed >> np.uint64(32)
        hashed *= _MIX[1, :COORDINATES]
        np.minimum(smallest, hashed.min(axis=0), out=smallest)
    return smallest


def _sketches():
    def work(texts: list[str]):
        sets = [shingle_hashes(t) for t in texts]
        return (
            [len(s) for s in sets],
            [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            [signature(s).view(np.int64) if len(s) else None for s in sets],
        )

    return work


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of document ids whose full shingle sets have
    100 * intersection >= 75 * union."""
    ids = materialise(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = docs.join(broadcast_if_small(ids), "id", "left_semi")
    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")

    def similar(batches):
        known = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                keep = []
                for a, text_a, text_b in zip(*(part.column(c).to_pylist() for c in ("a", "text_a", "text_b")), strict=True):
                    if a not in known:
                        known = {a: shingle_hashes(text_a)}  # rows of one hub mostly follow each other
                    x, y = known[a], shingle_hashes(text_b)
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= 75 * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(right, "b").join(left, "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def _matching(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The distinct pairs whose signatures agree in at least MATCHES coordinates."""
    a, b = (signatures.select(F.col("id").alias(c), F.col("signature").alias(f"s_{c}")) for c in "ab")
    agree = F.aggregate(
        F.zip_with("s_a", "s_b", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda n, x: n + x
    )
    return pairs.distinct().join(b, "b").join(a, "a").filter(agree >= MATCHES).select("a", "b")


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents that chains of similar texts connect.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (long, size of
    its shingle set), ``component_id`` (the smallest id it is connected with)
    and ``kept`` (whether that is its own id). A null or wordless text has an
    empty set and is linked with nothing. Ids should be unique; of rows that repeat an
    id each is judged by its own text. A row without an id may join a group
    but never leads one. Other columns are ignored; an empty
    table gives an empty table."""
    docs = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialise(map_texts(docs, "text", "n_shingles long, class binary, signature array<long>", _sketches))
    full = sketches.filter("n_shingles > 0")
    classes = materialise(
        full.filter("id is not null").groupBy("class").agg(F.min(F.struct("id", "signature")).alias("first")).select("class", "first.*")
    )
    signatures = classes.select("id", "signature")

    postings = signatures.select("id", F.posexplode("signature")).select("id", F.xxhash64("pos", "col").alias("list"))
    shared = postings.groupBy("list").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # The rarest lists come first; the last MATCHES - 1 are skipped.
    merged = materialise(
        postings.join(shared, "list")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("size", "list"))).alias("lists"))
        .filter(F.size("lists") >= MATCHES)
        .select("id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - (MATCHES - 1))).alias("entry"))
        .select("id", F.col("entry.list").alias("list"))
    )
    hubs = merged.groupBy("list").agg(F.min("id").alias("a"))
    to_hubs = merged.join(hubs, "list").filter("a != id").select("a", F.col("id").alias("b"))
    links = materialise(_confirmed(materialise(_matching(to_hubs, signatures)), docs))
    nodes = merged.select(F.col("id").alias("node")).distinct()
    components = materialise(connected_components(nodes, links))

    placed = merged.join(components.withColumnRenamed("node", "id"), "id")
    mixed = placed.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    left = materialise(placed.join(mixed.select("list"), "list", "left_semi"))
    x, y = left.toDF("a", "list", "of_a"), left.toDF("b", "list", "of_b")
    apart = x.join(y, "list").filter("of_a < of_b").select("a", "b")
    more = materialise(_confirmed(materialise(_matching(apart, signatures)), docs))
    if not more.isEmpty():
        components = connected_components(nodes, links.unionByName(more))

    of_class = classes.select("class", "id").join(components.toDF("id", "component"), "id", "left")
    of_class = of_class.select("class", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(of_class, "class", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
