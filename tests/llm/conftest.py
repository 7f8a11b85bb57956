"""Small frames that the corpus tests build."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture
def texts(spark):
    """Makes a documents table from texts; ids follow their order. Extra columns
    have names that operators use themselves."""

    def make(values, clashing: bool = True):
        rows = [(i, v, "x", "y") for i, v in enumerate(values)]
        frame = spark.createDataFrame(rows, "doc_id long, text string, signature string, score string")
        return frame if clashing else frame.select("doc_id", "text")

    return make
