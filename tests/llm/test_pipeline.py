"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline

# Column names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, score double, lang_pred string, row int, others string, component_id int, token_ids string"
WORDS = {"en": "the of and with is that from this", "de": "der und nicht mit das ein für sich"}


def frame(spark, rows):
    """Documents from (doc_id, text, lang); the other columns hold fixed values."""
    return spark.createDataFrame([(*r, 0.5, "kept", 7, "o", 3, "t") for r in rows], SCHEMA)


def sentence(rng, lang="en", words=40):
    return " ".join(f"{rng.choice(WORDS[lang].split())}" for _ in range(words))


def passage(rng, words=40):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(9)
    items = [passage(rng, 30) for _ in range(3)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), items


def test_languages(spark, folder):
    rng = random.Random(3)
    known = [(i % 50, sentence(rng, lang), lang if i % 5 else None) for i, lang in enumerate(["en", "de"] * 150)]
    foreign = "это совершенно другой язык "  # made up to be unlike the labelled texts
    odd = [(None, None, "en"), (1, "", None), (1, "12 34", "en"), (None, sentence(rng), None)]
    docs = frame(spark, known + odd + [(5, foreign * 9, None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder[0])
    assert kept.columns == docs.columns
    rows = sorted(map(tuple, kept.collect()), key=repr)
    assert rows == sorted(((*r, 0.5, "kept", 7, "o", 3, "t") for r in [*known, odd[3]]), key=repr)
    unlabelled = frame(spark, [(1, "a", None), (2, "1", None)])
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, folder[0]).collect()] == [1]


def test_one_of_each_group_stays(spark, folder):
    rng = random.Random(4)
    text, other, third = passage(rng), passage(rng), passage(rng)
    near = text + " end"
    rows = [(9, text, "en"), (3, near, "en"), (None, text, "en"), (3, near, "en"), (None, other, "en"), (None, other, "de"), (4, third, None), (4, passage(rng), None), (5, None, None), (6, "", None)]
    docs = frame(spark, rows)
    kept = corpus_pipeline.keep_one_of_duplicates(spark, docs, folder[0])
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 6 and (None, other) in found
    assert set(found) == {(3, near), (None, other), (4, third), (4, rows[7][1]), (5, None), (6, "")}


def test_documents_with_benchmark_items_go(spark, folder):
    rng = random.Random(5)
    data_dir, items = folder
    leaks = [(None, f"{passage(rng)} {items[0]} {passage(rng)}", "en"), (8, items[1], "en")]
    clean = [(8, passage(rng), "en"), (None, passage(rng), "en"), (None, None, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, frame(spark, leaks + clean), data_dir)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(((i, t) for i, t, _ in clean), key=repr)


def test_encoding(spark, folder, model):
    import sentencepiece

    texts = [None, "", "the same", "the same"]
    docs = corpus_pipeline.encode(spark, frame(spark, [(None, t, None) for t in texts]), folder[0])
    assert docs.columns == [c for c in frame(spark, []).columns if c != "token_ids"] + ["token_ids", "n_tokens"]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)


def test_empty_table(spark, folder):
    docs = frame(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder[0])
        assert docs.count() == 0
