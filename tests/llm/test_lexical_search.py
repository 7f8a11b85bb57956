"""Ranked search against a search that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from repolens.llm import lexical_search
from repolens.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in TERM.findall((text or "").translate(LOWER))
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def invented(rng: random.Random, words: int) -> str:
    return rng.choice([" ", "-", "\n"]).join(f"{rng.choice('aBÉ漢z')}{int(rng.expovariate(0.05))}" for _ in range(words))


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_plain_search(spark, monkeypatch, small):
    if small:  # many buckets, and items in several blocks
        monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 300)
    rng = random.Random(5)
    documents = [(i, invented(rng, rng.randint(1, 90))) for i in range(400)]
    documents += [(500 + i, documents[7][1]) for i in range(40)]  # more copies than places
    documents += [(900, None), (901, ""), (902, "..."), (None, documents[7][1]), (7, "twice"), (903, "long " * 50_000 + documents[7][1])]
    items = [(i, invented(rng, rng.randint(1, 30))) for i in range(20)] + [(30, documents[7][1]), (31, None), (32, "unseen"), (None, "a1 a1 b2"), (33, "twice")]
    schema = "id long, text string, score string, query int"
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_" + schema).repartition(3)
    found = best_documents(docs, spark.createDataFrame([(*i, "x", 1) for i in items], "item_" + schema), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_search(documents, items, 10), key=repr)


def test_buckets_are_pruned_without_loss(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", 1)  # every later search knows the final scores
    rng = random.Random(6)
    documents = [(i, invented(rng, rng.randint(1, 60))) for i in range(300)]
    items = [(i, invented(rng, 12)) for i in range(15)]
    docs, asked = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, best_documents(docs, asked, k=3).collect())) == sorted(plain_search(documents, items, 3))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
