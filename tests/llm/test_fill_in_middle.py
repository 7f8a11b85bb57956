"""Fill-in-the-middle forms against plain Python, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.llm.fill_in_middle import CutTexts, WaveletMatrix, fill_in_middle, restore

ODD = ["", "a", " ", "\n", "é漢😀", "<P>", "a<S>b", "< P> <", "  two  words ", "\n\nlines\n here", "x" * 100_000 + "é" * 1000, "<" * 50, "same", "same"]


def test_ranks():
    values = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    matrix, ends = WaveletMatrix(values), np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for value in range(5):
        assert matrix.rank(value, ends).tolist() == [int((values[:e] == value).sum()) for e in ends]


def test_cuts_fall_between_units():
    texts = [*ODD, "one two\nthree  four"]
    for unit, ends in (("character", r"(?s)."), ("word", r"\s*[^ \t-\r]+\s*"), ("line", r"[^\n]*\n|[^\n]+$")):
        cut = CutTexts(texts, unit)
        assert cut.units.tolist() == [len(re.findall(ends, t)) for t in texts]
        assert cut.cut(cut.units).tolist() == cut.ends.tolist()
    cut = CutTexts(texts, "word")
    place = int(cut.cut(np.minimum(cut.units, 2))[-1])
    assert cut.data[cut.starts[-1] : place] == b"one two\n"


def expected(key, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", len(text), None, None
    if h[3] % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", len(text), a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", len(text), a, b - a


def test_forms_and_round_trips(spark):
    rng = random.Random(3)
    values = ODD + ["".join(rng.choices("ab<>PSM é漢😀\n", k=rng.randint(1, 40))) for _ in range(400)]
    rows = [(i, v, "form", 1.5) for i, v in enumerate(values)] + [(None, "without id", "form", 1.5), (0, None, "form", 1.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, other double")
    result = fill_in_middle(docs).withColumn("restored", restore(F.col("text"), F.col("form")))
    assert result.columns == ["doc_id", "other", "text", "form", "n_units", "prefix_chars", "middle_chars", "restored"]
    found = sorted(((r.doc_id, *r[2:]) for r in result.collect()), key=repr)
    assert found == sorted(((i, *expected(i, v or ""), v or "") for i, v, _, _ in rows), key=repr)


@pytest.mark.parametrize("unit", ["word", "line"])
def test_other_units_restore(texts, unit):
    values = [*ODD, "one two\nthree four\n five"]
    result = fill_in_middle(texts(values), unit=unit, plain=0, suffix_first=50)
    assert {r.doc_id: r.back for r in result.select("doc_id", restore(F.col("text"), F.col("form")).alias("back")).collect()} == dict(enumerate(values))
    assert fill_in_middle(texts(["a"]).limit(0), unit=unit).count() == 0
