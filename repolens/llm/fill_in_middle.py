"""Fill-in-the-middle examples: a text is cut in two places and its middle moved
to the end, so that a model learns to write what stands between two passages.

Every byte of a text belongs to a class: it may start a character, a word, a
line, or nothing. A wavelet matrix over these classes counts how often each
class occurs before any position. Characters, words and lines before a position
are sums of such counts, and bisecting them finds where the k-th unit ends. So
one structure serves every unit, for a batch of texts at once, and takes about
half a byte for each byte of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repolens.llm.common import ship_package, text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Classes of bytes.
_CONTINUED, _INNER, _WORD, _LINE_AND_WORD, _LINE = range(5)
#: The classes that start a unit.
UNITS = {
    "character": (_INNER, _WORD, _LINE_AND_WORD, _LINE),
    "word": (_WORD, _LINE_AND_WORD),
    "line": (_LINE_AND_WORD, _LINE),
}


class WaveletMatrix:
    """Counts of small numbers before any position of a sequence."""

    def __init__(self, values: np.ndarray, bits: int = 3):
        self.size, self.levels = len(values), []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, self.size - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of the positions ``ends``."""
        places = np.append(ends, 0)  # the last one follows the start of the sequence
        for bit, words, before, zeros in self.levels:
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[places >> 6] + np.bitwise_count(words[places >> 6] & mask)
            places = zeros + ones if value >> bit & 1 else places - ones
        return places[:-1] - places[-1]


def _classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.zeros(len(data), bool)
    first[starts[starts < len(data)]] = True
    line, word = first.copy(), first | False
    line[1:] |= data[:-1] == 10
    word[1:] |= white[:-1]
    word &= ~white
    classes = np.where(line, np.where(word, _LINE_AND_WORD, _LINE), np.where(word, _WORD, _INNER)).astype(np.uint8)
    classes[data & 0xC0 == 0x80] = _CONTINUED
    return classes


class CutTexts:
    """Texts joined in one byte string, with the units of each."""

    def __init__(self, texts: list[str], unit: str = "character"):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = b"".join(encoded)
        ends = np.cumsum([0, *map(len, encoded)])
        self.starts, self.ends = ends[:-1], ends[1:]
        self.matrix = WaveletMatrix(_classes(np.frombuffer(self.data, np.uint8), self.starts))
        self.unit = unit
        self.before = self.count(self.starts)
        self.units = self.count(self.ends) - self.before

    def count(self, ends: np.ndarray, unit: str | None = None) -> np.ndarray:
        """Units that start before each of the positions ``ends``."""
        return sum(self.matrix.rank(value, ends) for value in UNITS[unit or self.unit])

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Where each text's first ``units`` units end: the last position that no
        further unit starts before."""
        low, high = self.starts.copy(), self.ends.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            fits = self.count(middle) - self.before <= units
            low = np.where(open_ & fits, middle, low)
            high = np.where(open_ & ~fits, middle - 1, high)
        return low


def _draws(key: Column, seed: str) -> Column:
    """Four numbers below 2**32 that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(
    df: DataFrame, text: str = "text", key: str = "doc_id", seed: str = "1", unit: str = "character", plain: int = 10, suffix_first: int = 20
) -> DataFrame:
    """Replaces column ``text`` by its fill-in-the-middle form, and adds

    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
      middle) or ``plain`` for texts left as they are;
    * ``n_units``: the text's characters, words or lines, as ``unit`` says;
    * ``prefix_chars`` and ``middle_chars``: characters of these parts, null if
      plain.

    Both cuts fall between units, each place being equally likely. ``plain`` per
    cent of the texts stay plain and ``suffix_first`` per cent of the others put
    the suffix first. The choices follow from ``key`` and ``seed``, so a rerun
    gives the same result, and rows that repeat a key are cut alike. Empty texts
    and texts that hold a marker stay plain; a null text counts as empty.
    Columns named like the added ones are replaced."""
    ship_package(df.sparkSession)
    added = StructType.fromDDL("form string, n_units long, prefix_chars long, middle_chars long")
    source = df.select(
        *[c for c in df.columns if c.lower() not in {text.lower(), *(f.name for f in added)}],
        F.coalesce(F.col(text), F.lit("")).alias(text),
        _draws(F.col(key), seed).alias("_draws"),
    )
    kept = [f for f in source.schema.fields if f.name != "_draws"]
    arrow = to_arrow_schema(StructType(kept + added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, text):
            draws = part.column("_draws").flatten().to_numpy().reshape(-1, 4)
            cut = CutTexts(texts, unit)
            places = np.sort(draws[:, :2] % (cut.units[:, None] + 1), axis=1)
            first, second = cut.cut(places[:, 0]), cut.cut(places[:, 1])
            marked = np.array([not t or any(m in t for m in (PREFIX, SUFFIX, MIDDLE)) for t in texts])
            left = marked | (draws[:, 2] % 100 >= 100 - plain)
            forms = np.where(left, PLAIN, np.where(draws[:, 3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST)).tolist()
            outputs = []
            for form, whole, start, a, b, end in zip(forms, texts, cut.starts, first, second, cut.ends, strict=True):
                prefix, middle, suffix = (cut.data[x:y].decode("utf-8", "surrogatepass") for x, y in ((start, a), (a, b), (b, end)))
                outputs.append(
                    whole
                    if form == PLAIN
                    else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                    if form == PREFIX_FIRST
                    else f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                )
            chars = [cut.count(x, "character") for x in (cut.starts, first, second)]
            columns = {text: pa.array(outputs, arrow.field(text).type), "form": pa.array(forms), "n_units": pa.array(cut.units)}
            columns |= {"prefix_chars": pa.array(chars[1] - chars[0], mask=left), "middle_chars": pa.array(chars[2] - chars[1], mask=left)}
            yield pa.RecordBatch.from_arrays(
                [(columns[f.name] if f.name in columns else part.column(f.name)).cast(f.type) for f in arrow], schema=arrow
            )

    return source.mapInArrow(run, StructType(kept + added.fields))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` and ``form`` of."""

    def before(value: Column, marker: str) -> Column:
        return F.substring_index(value, marker, 1)

    def after(value: Column, marker: str) -> Column:
        return F.substring_index(value, marker, -1)

    def unmarked(value: Column) -> Column:
        return F.substring(value, len(PREFIX) + 1, 2**31 - 1)

    outer, middle = before(output, MIDDLE), after(output, MIDDLE)
    return (
        F.when(form == PREFIX_FIRST, F.concat(unmarked(before(outer, SUFFIX)), middle, after(outer, SUFFIX)))
        .when(form == SUFFIX_FIRST, F.concat(after(outer, PREFIX), middle, unmarked(before(outer, PREFIX))))
        .otherwise(output)
    )
