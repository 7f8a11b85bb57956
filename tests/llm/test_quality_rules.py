"""Quality statistics against plain Python, and rules on held-out documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from repolens.llm.quality_rules import is_good, learn_rules, with_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    passages = defaultdict(list)
    for i in range(len(words) - 7):
        passages[tuple(words[i : i + 8])].append(i)
    repeated = {j for starts in passages.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    equal = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated), equal


def test_statistics_equal_plain_python(texts):
    rng = random.Random(1)
    values = ["", " \n\t", "one", "a b c d e f g h", "x " * 9, "x " * 8, "\x0b\x0c a\r\n a\n a\n\n", "é漢 😀 | <b>", "a b"]
    values += ["".join(rng.choice(["a ", "b ", "\n", "#", "ab "]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    values.append("w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 3000)
    found = {r.doc_id: tuple(r.score) for r in with_statistics(texts([*values, None]), name="score").collect()}
    assert found == {i: plain_statistics(v) for i, v in enumerate([*values, ""])}


def test_rules_hold_on_other_documents(spark):
    # Invented texts: poor ones have symbols after most words, or say each word five times.
    rng = random.Random(2)

    def text(kind: int) -> str:
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 60))]
        if kind == 1:
            return " ".join(w + rng.choice(["###", "", "$$$"]) for w in words)
        return " ".join(w for w in words for _ in range(5)) if kind == 2 else " ".join(words)

    rows = [(i, text(i % 10), int(i % 10 not in (1, 2))) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, "a"), (-1, None), (-2, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(None, 0), (-1, 0), (-2, None), (-3, 0)], "doc_id long, quality int")
    rules = learn_rules(docs, labels)
    assert 1 <= len(rules) <= 4
    verdicts = {r.doc_id: r.good for r in with_statistics(docs).select("doc_id", is_good(rules).alias("good")).collect()}
    held_out = [(verdicts[i], bool(q)) for i, _, q in rows if i >= 600]
    assert sum(a == b for a, b in held_out) >= 0.99 * len(held_out)
    assert all(v is not None for v in verdicts.values())


def test_without_labels_everything_is_good(texts, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = texts(["a", None])
    assert learn_rules(docs, labels) == []
    assert [r.good for r in with_statistics(docs).select(is_good([]).alias("good")).collect()] == [True, True]
    assert with_statistics(docs.limit(0)).count() == 0
