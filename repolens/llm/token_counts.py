"""Token counts of whole documents, however long, in bounded memory.

A huge text is encoded in overlapping chunks. BPE encodings have a property
that makes the seams provable: a token sequence is the encoding of its text
exactly when every two neighbours are, so if the encodings of two overlapping
chunks share one token at the same place, the left one up to that token and
the right one after it together are the encoding of the joined text. Where an
overlap holds no common token, it is widened.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from repolens.llm.common import map_texts

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
#: The vocabulary's sign for a space; in a text it is encoded like a space.
SPACE = "▁"


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model gives a text."""

    def __init__(self, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.lengths = np.array(
            [1 if self.library.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)]
        )

    def _located(self, text: str, at: int) -> np.ndarray:
        """One number for each token of ``text``, made of its end (in bytes,
        ``text`` beginning at ``at``) and its id; equal numbers are the same
        token at the same place."""
        ids = np.array(self.library.encode(text), dtype=np.int64)
        return (np.cumsum(self.lengths[ids]) + at) * len(self.lengths) + ids

    def _count_long(self, text: str, chunk: int) -> int:
        total, begin, at = 0, 0, 0
        left, done = self._located(text[:chunk], 0), 0  # the first ``done`` tokens of left precede the last seam
        while begin + chunk < len(text):
            end, overlap = begin + chunk, self.overlap
            while True:
                start = end - overlap
                start_at = at + len(text[begin:start].encode())
                right = self._located(text[start : start + chunk], start_at)
                _, i, j = np.intersect1d(left[done:], right, assume_unique=True, return_indices=True)
                if len(i):
                    break
                overlap *= 2
                if overlap > chunk // 2:  # no common token: larger chunks, in the end the whole text
                    return self._count_long(text, 2 * chunk)
            total += int(i[-1]) + 1
            left, done, begin, at = right, int(j[-1]) + 1, start, start_at
        return total + len(left) - done

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without begin and end ids."""
        short = iter(self.library.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self._count_long(t.replace(SPACE, " "), self.chunk) for t in texts]


@lru_cache(maxsize=2)
def _counter(model: str) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replaces column ``text`` by ``n_tokens`` (long), the tokens of the whole
    text; null and empty texts have 0. Other columns and rows stay as they
    are. ``model`` must be readable on every executor under the same path."""
    return map_texts(df.drop("n_tokens"), text, "n_tokens long", lambda: lambda texts: [_counter(model).count(texts)])
