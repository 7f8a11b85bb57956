"""Ranked lexical search: the documents that match each item best, exactly.

A document is a vector of impacts: how much each term counts, given how often
the document has it and how long it is. An item is a vector of term weights, and
the score is their inner product. Finding the largest products takes few
products, in the way of LEMP:

1. Each task orders its documents by the length of their vectors and cuts them
   into buckets.
2. No product exceeds the product of the lengths (Cauchy-Schwarz). So a bucket
   is skipped when even its longest vector is too short to reach an item's
   k-th best score so far.
3. Inside a bucket, an item's heaviest terms are looked up first, as many as are
   needed so that a document without any of them can't reach that score. For
   documents that have some, their part of the product and the lengths of what
   remains bound the whole.
4. The survivors are scored in whole numbers.

Only the terms that items ask for are kept of a document. Texts are read once
for each block of items, and they are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from repolens.llm.common import map_texts, materialise, ship_package

#: Characters of the items that are looked for together. Every task holds their terms.
BLOCK_CHARS = 4_000_000
#: Documents in a bucket, and terms of documents that a task holds at a time.
BUCKET, HELD_TERMS = 4096, 1_000_000
#: One in so many documents is searched first, to know scores worth beating.
FIRST_LOOK = 64
#: Makes up for the rounding of bounds, which are computed in floating point.
SLACK = 1 + 1e-9

# Letters and digits, A-Z in lower case; other ASCII characters separate terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of ``text`` in order: runs of ASCII letters, ASCII digits and
    characters beyond ASCII. Only A-Z is changed to lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass
class Query:
    """An item's terms by falling weight. ``tails[i]`` is the length of the
    vector without its first ``i`` terms."""

    terms: np.ndarray
    weights: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int], weight: np.ndarray) -> Query:
        known = np.fromiter(counts, np.int64, len(counts))
        weights = weight[known] * np.fromiter(counts.values(), np.int64, len(counts))
        order = np.argsort(-weights, kind="stable")
        order = order[weights[order] > 0]
        squares = np.append(weights[order].astype(float) ** 2, 0.0)
        return cls(known[order], weights[order], np.sqrt(np.cumsum(squares[::-1])[::-1]))


class Bucket:
    """Some documents, as vectors and as postings of each term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray):
        self.ids, self.terms, self.impacts, self.lengths = ids, terms, impacts, lengths
        self.ends = np.cumsum(sizes)
        self.sizes = sizes
        order = np.argsort(terms, kind="stable")
        self.posted = terms[order], np.repeat(np.arange(len(ids)), sizes)[order], impacts[order]

    def candidates(self, query: Query, least: int) -> np.ndarray:
        """Documents that may reach the score ``least``, and all that do."""
        longest = self.lengths.max() * SLACK
        focus = int(np.argmax(query.tails * longest < max(least, 1)))  # the last tail is 0
        starts, ends = (np.searchsorted(self.posted[0], query.terms[:focus], side) for side in ("left", "right"))
        if not (ends > starts).any():
            return np.empty(0, np.int64)
        rows = np.concatenate([self.posted[1][a:b] for a, b in zip(starts, ends, strict=True)])
        impacts = np.concatenate([self.posted[2][a:b] for a, b in zip(starts, ends, strict=True)]).astype(float)
        known = np.bincount(rows, np.repeat(query.weights[:focus], ends - starts) * impacts, len(self.ids))
        left = np.sqrt(np.maximum(self.lengths**2 * SLACK - np.bincount(rows, impacts**2, len(self.ids)), 0))
        return np.flatnonzero((known > 0) & ((known + query.tails[focus] * left) * SLACK >= least))

    def scores(self, query: Query, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores of the documents ``rows``. ``weight`` has a zero for each
        term and is returned to that state."""
        sizes = self.sizes[rows]
        firsts = np.cumsum(sizes) - sizes
        places = np.repeat(self.ends[rows] - sizes - firsts, sizes) + np.arange(sizes.sum())
        weight[query.terms] = query.weights
        products = weight[self.terms[places]] * self.impacts[places]
        weight[query.terms] = 0
        return np.add.reduceat(products, firsts)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Bucket]]:
    """The documents in groups of bounded size, each as buckets of falling length."""
    held, size = [], 0

    def cut() -> list[Bucket]:
        ids, sizes, m = (np.concatenate([p.column(c).to_numpy() for p in held]) for c in ("id", "size", "m"))
        joined = [b"".join(x for p in held for x in p.column(c).to_pylist()) for c in ("terms", "counts")]
        known, counts = (np.frombuffer(x, "<u4").astype(np.int64) for x in joined)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(m, sizes))
        starts = np.cumsum(sizes) - sizes
        lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts))
        order, buckets = np.argsort(-lengths, kind="stable"), []
        for first in range(0, len(order), BUCKET):
            rows = order[first : first + BUCKET]
            begins = np.cumsum(sizes[rows]) - sizes[rows]
            places = np.repeat(starts[rows] - begins, sizes[rows]) + np.arange(sizes[rows].sum())
            buckets.append(Bucket(ids[rows], sizes[rows], known[places], impacts[places], lengths[rows]))
        return buckets

    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            held.append(batch.slice(start, 512))
            size += int(held[-1].column("size").to_numpy().sum())
            if size >= HELD_TERMS:
                yield cut()
                held, size = [], 0
    if held:
        yield cut()


def _search(vectors: DataFrame, queries: list[Query], vocabulary: int, k: int, least: np.ndarray) -> DataFrame:
    """The ``k`` best documents of each query: ``query, id, score, rank``. Scores
    below ``least`` of the query are not wanted."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, floors = shared.value
        least, weight = floors.copy(), np.zeros(vocabulary, np.int64)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for buckets in _buckets(batches):
            for bucket in buckets:
                longest = bucket.lengths.max() * SLACK
                for q, query in enumerate(queries):
                    if query.tails[0] * longest < max(least[q], 1) or not len(rows := bucket.candidates(query, least[q])):
                        continue
                    scores = np.append(best[q][1], bucket.scores(query, rows, weight))
                    ids = np.append(best[q][0], bucket.ids[rows])
                    kept = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[kept], scores[kept]
                    if len(kept) == k:
                        least[q] = max(least[q], scores[kept[-1]])
        numbers = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        if len(numbers):
            ids, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    found = vectors.select("id", "size", "m", "terms", "counts").mapInArrow(run, "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms ``n``, and the numbers and counts of those
    in ``vocabulary``, packed."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        number = shared.value.get

        def work(texts: list[str]):
            found = []
            for text in texts:
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                found.append((len(words), *(np.fromiter(x, "<u4", len(counts)).tobytes() for x in (counts.keys(), counts.values()))))
            return list(zip(*found, strict=True))

        return work

    return materialise(map_texts(documents, "text", "n long, terms binary, counts binary", start))


def _document_counts(vectors: DataFrame, vocabulary: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for packed in batch.column("terms").to_pylist():
                held[np.frombuffer(packed, "<u4")] += 1
        known = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(held[known])], ["term", "documents"])

    counts = np.zeros(vocabulary, np.int64)
    for r in vectors.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        counts[r.term] = r.n
    return counts


def best_documents(
    documents: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id,
    score``, with ranks from 1 and equal scores by ascending id. Documents that
    share no term of weight with an item are not listed, so an item may have
    fewer rows or none.

    Of N documents with terms, df hold a term, which weighs floor(1000 * ln((2N +
    2) / (2df + 1))). Its impact in a document grows with its occurrences and
    shrinks with the document's length; repeats in the item count again. Ids of
    documents are whole numbers. Rows without an id count in N and df but are
    never listed; rows that repeat an id are documents of their own, as are
    repeated items. Null texts have no terms. Other columns are ignored."""
    spark = documents.sparkSession
    ship_package(spark)
    wanted = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = wanted.agg(F.ceil(F.sum(F.char_length("text")) / BLOCK_CHARS)).first()[0] or 1
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    key = StructType([StructField("query", IntegerType()), wanted.schema["item_id"]])
    results = []
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        counts = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(r.text)) for r in rows]
        vectors = _vectors(texts, vocabulary)
        n, length = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = _document_counts(vectors, len(vocabulary))
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        queries = [Query.of(c, weight) for c in counts]
        sized = vectors.filter("id is not null and octet_length(terms) > 0").select(
            "id", "terms", "counts", F.expr("octet_length(terms) div 4").alias("size"), F.expr(f"25 + (75 * n * {n}L) div {max(length, 1)}L").alias("m")
        )
        nothing = np.zeros(len(queries), np.int64)
        look = _search(sized.filter(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), queries, len(vocabulary), k, nothing)
        least = nothing.copy()
        for r in look.filter(F.col("rank") == k).collect():
            least[r.query] = r.score
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], key)
        found = _search(sized, queries, len(vocabulary), k, least)
        results.append(found.join(names, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, results)
