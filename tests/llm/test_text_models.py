"""Language identification, lattice scores and licence recognition."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.llm.language_id import identify_language, train_network
from repolens.llm.lattice_score import Lattice, score_documents
from repolens.llm.licenses import LICENSE_TEXTS, TITLES, find_licenses, full_texts, known_licenses

WORDS = {"en": "the of and with is that from", "de": "der und nicht mit das ein für", "fr": "les des une pour est dans être"}


def test_language_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=30)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    frame = spark.createDataFrame([*rows, (998, None, "en"), (999, "1, 2", None)], "doc_id long, text string, lang string")
    network = train_network(frame.filter("doc_id % 3 != 1 or doc_id % 2 = 0"))
    found = {r.doc_id: r for r in identify_language(frame, network).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.97 * len(rows)
    assert [(found[i].lang_pred, found[i].score) for i in (998, 999)] == [("und", 0.0)] * 2
    assert train_network(frame.limit(0)) is None
    assert {r.lang_pred for r in identify_language(frame, None).collect()} == {"und"}


def test_lattice_sums_over_all_segmentations(model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    falling = np.arange(library.vocab_size(), 0, -1).astype(float)
    lattice = Lattice(model, np.array([falling[::-1], falling]), np.array([50, 100]), np.array([5, 7]), np.array([10, 10]))
    share = (falling + 0.1) / (falling + 0.1).sum()
    ids = {library.id_to_piece(i): i for i in range(library.vocab_size())}
    words = ["then", "ing", "a", "éa"]
    for word, spelled in zip(words, lattice.spell([w.encode() for w in words]), strict=True):
        text, total = "▁" + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            ends = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
            pieces = [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            total += math.prod(share[ids[p]] if p in ids else 0.0 for p in pieces)
        assert spelled[1] == pytest.approx(math.log(total)) and spelled[0] != pytest.approx(spelled[1])


def test_lattice_scores_long_words_in_blocks(model, monkeypatch):
    import sentencepiece

    size = sentencepiece.SentencePieceProcessor(model_file=model).vocab_size()
    lattice = Lattice(model, np.arange(size, 0, -1.0)[None], np.array([100]), np.array([7]), np.array([10]))
    words = ["therefore𓀀漢".encode() * 40, b"", "▁x".encode(), b"\xff", b"other"]
    whole = lattice.spell(words)
    monkeypatch.setattr("repolens.llm.lattice_score.BLOCK", 30)
    assert np.isfinite(whole).all() and lattice.spell(words) == pytest.approx(whole)


def test_documents_choose_the_lattice_that_fits(spark, model):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=20)), lang) for i, lang in enumerate(list(WORDS) * 30)]
    frame = spark.createDataFrame([*rows, (998, "der und", None)], "doc_id long, text string, lang string")
    held_out = F.col("doc_id") % 10 == 0
    one = {r.doc_id: r for r in score_documents(frame, held_out, model).collect()}
    each = {r.doc_id: r for r in score_documents(frame, held_out, model, label="lang").collect()}
    assert all(each[i].score > one[i].score for i, _, _ in rows)
    unlabelled = frame.withColumn("lang", F.when(~held_out, F.col("lang")))
    again = {r.doc_id: r.score for r in score_documents(unlabelled, held_out, model, label="lang").collect()}
    assert again == pytest.approx({i: r.score for i, r in each.items()})


def test_scores_of_documents(texts, model):
    values = ["The cat sat", "the cat", None, "", "dog  the", "the \u2581 漢 x", "the cat"]
    rows = {r.doc_id: r for r in score_documents(texts(values), F.col("doc_id") == 4, model).collect()}
    training = [w for i, v in enumerate(values) if i != 4 for w in [*(v or "").lower().split(), "END"]]
    size, distinct = len(training), len(set(training))
    for i, value in enumerate(values):
        tokens = [*(value or "").lower().split(), "END"]
        base = sum(math.log10((training.count(t) + 0.1) / (size + 0.1 * (distinct + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(t in training for t in tokens))
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].train_tokens == size and rows[i].score < 0
    assert rows[2].score == rows[3].score > rows[1].score == rows[6].score
    assert score_documents(texts(["a"]).limit(0), F.lit(False), model).count() == 0
    assert score_documents(texts(["a"]), F.lit(True), model).first().n_known == 0


def test_licenses_in_texts_and_lines(spark, texts):
    mit = LICENSE_TEXTS["MIT"][0]
    values = [
        "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("SUBLICENSE", "SUBLICENCE"),
        "Some words.\nreleased under the MIT licence\nMore.",
        "Released under the MIT License.",
        mit + " And more.",
        None,
        "",
        "Intro\n\n" + mit,
    ]
    found = sorted((r.doc_id, r.part, r.position, r.license) for r in find_licenses(texts(values), known_licenses(spark)).collect())
    assert found == [(0, "paragraph", 2, "MIT"), (0, "text", 1, "MIT"), (1, "line", 2, "MIT"), (2, "text", 1, "MIT"), (6, "paragraph", 2, "MIT")]


def test_licenses_however_lines_break(spark, texts):
    known = [(name, " ".join(LICENSE_TEXTS[name][0].split())) for name in ("MIT", "ISC", "Apache-2.0")]
    notices = ["Copyright (c) 2020 A. Person", "(C) 2020 A. Person", "© A. Person", "Copyright A. Person", "Copyright 2020 A. Person\nAll rights reserved."]
    cases = [(name, f"{notice}\n\n{textwrap.fill(text, width, break_long_words=False)}") for name, text in known for notice in notices for width in (12, 30, 51, 64, 72, 79, 100)]
    found = find_licenses(texts([text for _, text in cases]), known_licenses(spark)).filter("part = 'text'").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_licenses_of_several_paragraphs(spark, texts):
    words = " ".join(LICENSE_TEXTS["MIT"][0].split())
    mit = words.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    wrapped = "\n\n".join(textwrap.fill(p, 70) for p in mit.split("\n\n"))
    values = [
        f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{wrapped}\n",
        f"Intro\n\n{wrapped}\n\nMore.\n{wrapped}\n\n{words}\n\nEnd",
        f"Intro {wrapped}",
        f"{wrapped} More.",
        wrapped.replace("\n\nTHE", "\n\nBut\n\nTHE"),
    ]
    found = sorted((r.doc_id, r.part, r.position, r.license) for r in find_licenses(texts(values), known_licenses(spark)).collect())
    again = values[1][: values[1].index("More.")].count("\n") + 2
    assert found == [(0, "paragraph", 3, "MIT"), (0, "text", 1, "MIT"), (1, "line", again, "MIT"), (1, "line", values[1].split("\n").index(words) + 1, "MIT"), (1, "paragraph", 2, "MIT")]


def test_full_licenses_at_several_widths(spark, texts):
    known = full_texts()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "BSD-3-Clause", "MPL-2.0", "CC-BY-SA-4.0"} <= {name for name, _, _ in known}
    terms = {(name, text[:2000]): (name, text, title) for name, text, title in reversed(known)}.values()
    cases = [(name, f"{title}\n\n{text}") for name, text, title in terms]
    for name, text, title in terms:
        paragraphs = [" ".join(p.split()) for p in text.split("\n\n")]
        cases += [(name, f"{title}\n\n" + "\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in paragraphs)) for width in (20, 47, 72)]
    found = find_licenses(texts([text for _, text in cases]), known_licenses(spark)).filter("part = 'text'").collect()
    assert sorted({(r.doc_id, r.license) for r in found}) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_licenses_equal_a_search_of_all_passages(spark, texts):
    # Words and licences are made up for this test.
    licenses = {"A": ["a b", "a b c a b"], "B": ["b c a"], "C": ["c c c c c c c c a"], "D": ["a b c a c"]}
    known = {text: name for name, passages in licenses.items() for text in passages}
    draw = random.Random(3)
    values = ["".join(draw.choice(["a", "b", "c", "A", "c"]) + draw.choice([" ", " ", ", ", "\n", "\n", "\n\n"]) for _ in range(draw.randint(1, 30))) for _ in range(300)]
    values += ["License\n\na\nb", "The MIT\nLicense\n(MIT)\nb c a\n", "\n" * 40 + "a b"]
    expected = collections.Counter()
    for number, value in enumerate(values):
        text = re.sub(r"[^\w\n]+", " ", value.lower())
        inner = re.sub(r"\n(?=\n)", "\n\f", text)
        lines = [(i, inner.split("\n")[:i].count("\f") + 1, line.strip()) for i, line in enumerate(inner.split("\n"), 1) if line.strip(" \f")]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                name = known.get(" ".join(line for _, _, line in lines[i:j]))
                if not name:
                    continue
                whole = j == len(lines) and " ".join(line for _, _, line in lines[:i]) in ("", *TITLES)
                alone = (i == 0 or lines[i - 1][1] != lines[i][1]) and (j == len(lines) or lines[j][1] != lines[j - 1][1])
                if whole:
                    expected[number, "text", 1, name] += 1
                if j > i + 1 and alone and "\f" in inner:
                    expected[number, "paragraph", lines[i][1], name] += 1
                elif "\n" in inner and (j == i + 1 or not whole):
                    expected[number, "line", lines[i][0], name] += 1
    found = find_licenses(texts(values), known_licenses(spark, licenses)).collect()
    assert collections.Counter((r.doc_id, r.part, r.position, r.license) for r in found) == expected
    assert {"text", "paragraph", "line"} == {part for _, part, _, _ in expected}


def test_license_plan_joins_by_digest(spark, texts, capsys):
    find_licenses(texts(["a"]), known_licenses(spark)).explain()
    plan = capsys.readouterr().out
    assert "digest" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
