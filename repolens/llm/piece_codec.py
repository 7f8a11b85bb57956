"""Encoding and decoding with a SentencePiece BPE vocabulary, in linear time.

BPE has a useful property: a sequence of tokens is the encoding of its text
exactly when every two neighbours, encoded together, stay as they are. So each
prefix of a text has one possible last token: the vocabulary entry ending
there that is compatible with the last token of the prefix before it. One pass
of an Aho-Corasick automaton over the text fills that table, and walking it
backwards from the end gives the ids. No merge queue is needed, and a very
long run without spaces costs no more per character than a short one.

Texts are cut where no vocabulary entry can reach across (before a space that
follows a non-space, around characters the vocabulary lacks, and beside most
punctuation). Pieces of
text met before are looked up.
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.common import map_texts, ship_package

#: How the vocabulary writes a space.
SPACE = "▁"
#: Units and pairs that a task remembers before it starts afresh: about 40 MB each.
REMEMBERED = 200_000
#: Characters of the longest unit that is worth remembering.
LONGEST_REMEMBERED = 40


class _Memo(dict):
    """A dictionary that computes what it lacks, and empties itself when full.
    Long texts are computed each time, so its size in bytes is bounded too."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if isinstance(key, str) and len(key) > LONGEST_REMEMBERED:
            return value
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class PieceCodec:
    """Encodes and decodes texts exactly as the sentencepiece library does with
    a BPE model that keeps texts unchanged, puts a space before them and falls
    back to bytes."""

    def __init__(self, model: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        self.bos, self.eos = library.bos_id(), library.eos_id()
        self.pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        # Sample text that any normalisation or lack of a leading space would change.
        if library.encode("  Ａ a", out_type=str)[0][0] != SPACE or library.decode(library.encode(" Ａ  a")) != " Ａ  a":
            raise ValueError(f"{model} changes texts before encoding them")
        special = {i for i in range(len(self.pieces)) if library.is_control(i) or library.is_unknown(i)}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if library.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError(f"{model} has no byte fallback")
        ordinary = {p: i for i, p in enumerate(self.pieces) if i not in special and not library.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ordinary):
            raise ValueError(f"{model} has entries that reach across spaces")
        self.ids = ordinary
        self.rank = {p: -library.get_score(i) for p, i in ordinary.items()}
        self.automaton = ahocorasick.Automaton()
        self.left_edge, self.right_edge = {}, {}
        for piece, i in sorted(ordinary.items(), key=lambda x: (len(x[0]), x[1])):
            if (halves := self._halves(piece)) is not None:  # others can never come out of merging
                self.automaton.add_word(piece, (i, len(piece)))
                self._add_edges(piece, halves)
        self.automaton.make_automaton()
        self.lengths = [len(p) for p in self.pieces]
        known = "".join(re.escape(p) for p in ordinary if len(p) == 1)
        self.runs = re.compile(f"[{known}]+|[^{known}]")
        self.unknown = re.compile(f"[^{known}]")
        # Marks that no entry joins to a word character before them.
        marks = "".join(re.escape(c) for c in string.punctuation if not any(re.search(rf"\w{re.escape(c)}", p) for p in ordinary))
        line = "" if any("\n" in p for p in ordinary) else "\n"
        self.units = re.compile(f"{SPACE}*\\w+(?=[{SPACE}{marks}{line}])|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + f"|{line}+" * bool(line))
        self.start = len(self.pieces)  # stands before the first token and is compatible with all
        self.compatible = _Memo(self._compatible, 2 * REMEMBERED)
        self.encoded = _Memo(self._encode_unit)
        byte_values = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.output = [
            b"" if i in special else byte_values.get(i) or p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)
        ]

    def _halves(self, piece: str) -> list[str] | None:
        """The two entries whose merge makes ``piece``, by the definition of
        BPE: merge the neighbours that form the best-ranked entry, leftmost
        first. [] for a single character, None if merging ends elsewhere."""
        parts, halves = list(piece), []
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == np.inf:
                return None
            halves = parts[i : i + 2]
            parts[i : i + 2] = ["".join(halves)]
        return halves

    def _add_edges(self, piece: str, halves: list[str]) -> None:
        """Notes which entries stand at each edge of ``piece`` while it is put
        together, and the rank of the merge that ends each one's time."""
        for edges, half in ((self.left_edge, halves[:1]), (self.right_edge, halves[1:])):
            before = edges[half[0]] if half else []
            if any(rank > self.rank[piece] for _, rank in before[:-1]):
                raise ValueError(f"{piece!r} ranks before its parts")
            edges[piece] = [*before[:-1], *((part, self.rank[piece]) for part, _ in before[-1:]), (piece, np.inf)]

    def _compatible(self, pair: int) -> bool:
        """Whether two tokens stay as they are when encoded side by side: no
        entry at the right edge of the first may merge with the one that then
        stands at the left edge of the second."""
        if pair // len(self.pieces) == self.start:
            return True
        left = iter(self.right_edge[self.pieces[pair // len(self.pieces)]])
        right = iter(self.left_edge[self.pieces[pair % len(self.pieces)]])
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            rank = self.rank.get(a + b, np.inf)
            if rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == np.inf:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def _encode_run(self, run: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        last: list = [None] * len(run) + [self.start]  # by its end; index -1 stands for the start of the run
        compatible, size = self.compatible, len(self.pieces)
        for end, (token, length) in self.automaton.iter(run):
            if last[end] is None:
                before = last[end - length]
                if before is not None and compatible[before * size + token]:
                    last[end] = token
        ids, end = [], len(run) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        ids.reverse()
        return ids

    def _encode_unit(self, unit: str) -> bytes:
        if not self.unknown.search(unit):
            ids = self._encode_run(unit)
        else:
            ids = []
            for run in self.runs.findall(unit):
                ids += self._encode_run(run) if run[0] in self.ids else [self.byte_ids[b] for b in run.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers,
        between the begin and end ids."""
        units = self.units.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return struct.pack("<I", self.bos) + b"".join(map(self.encoded.__getitem__, units)) + struct.pack("<I", self.eos)

    def forget(self) -> None:
        """Drops what was remembered. Spark reuses Python processes, which would
        otherwise keep it while later stages need the memory."""
        self.encoded.clear()
        self.compatible.clear()

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding put first.
        Bytes that form no character become U+FFFD."""
        text = b"".join(map(self.output.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(model: str) -> PieceCodec:
    """One codec for each model and Python process."""
    return PieceCodec(model)


def encode_pieces(df: DataFrame, model: str, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replaces column ``text`` by ``token_ids``: the ids of the whole text,
    begin and end ids included, as packed little-endian unsigned 32-bit
    integers. With ``keep_text`` the text stays beside them. A null text is encoded like an empty one. Other columns, rows
    and repeats stay as they are; an empty table gives an empty table.
    ``model`` must be readable on every executor under the same path."""
    return map_texts(
        df.drop("token_ids"),
        text,
        "token_ids binary",
        lambda: lambda texts: [list(map(codec(model).encode, texts))],
        lambda: codec(model).forget(),
        keep_text,
    )


def decode_pieces(df: DataFrame, model: str, ids: str = "token_ids") -> DataFrame:
    """Adds column ``decoded``: the text of the packed ids in column ``ids``;
    null ids give a null text."""
    ship_package(df.sparkSession)
    source = df.drop("decoded")
    schema = source.withColumn("decoded", F.lit("").cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(model).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if x is None else decode(x) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return source.mapInArrow(run, schema)
