"""Quality rules learned from labelled documents, as ordered conditions.

Each document is described by a few counts, such as its words, symbols and
repeated passages. Sequential covering then learns a decision list from
documents labelled good or poor: it grows a conjunction of thresholds until that
covers poor documents alone, prunes it on documents set aside, removes what it
covers and starts again. The list becomes one conditional expression, so judging
a corpus needs no Python, and the rules can be read and reviewed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.common import broadcast_if_small, materialise

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words of the passages that count as repeated when a text has them twice.
WINDOW = 8
#: Labelled documents that rules are learned from at most.
SAMPLE = 20_000
#: Share of the documents a rule covers that must be poor.
PRECISION = 0.9

#: What rules may test: shares, so that they fit texts of any length, and the length.
MEASURES = {
    "n_words": lambda s: s.n_words.cast("double"),
    "chars_per_word": lambda s: F.try_divide(s.word_chars, s.n_words),
    "symbols_per_word": lambda s: F.try_divide(s.n_symbols, s.n_words),
    "repeated_lines": lambda s: F.try_divide(s.n_dup_lines, s.n_lines),
    "repeated_passages": lambda s: F.try_divide(s.n_repeat_words, s.n_words),
    "repeated_neighbours": lambda s: F.try_divide(s.n_equal_neighbours, s.n_words),
}


@dataclass(frozen=True)
class Condition:
    """``measure >= least``, or ``measure < least`` if ``below``."""

    measure: str
    least: float
    below: bool = False

    def column(self, statistics: Column) -> Column:
        value = MEASURES[self.measure](statistics)
        return F.coalesce(value < self.least if self.below else value >= self.least, F.lit(False))


#: A document is poor if all conditions of one rule hold.
Rule = tuple[Condition, ...]


def with_statistics(df: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Adds struct column ``name`` with counts over the whole text, all long:

    * ``n_words`` and ``word_chars``: words (runs of other than ASCII white
      space) and their characters;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an
      earlier line;
    * ``n_repeat_words``: words in passages of eight words that the text has at
      least twice, the first included;
    * ``n_equal_neighbours``: words equal to the word before them.

    All are 0 for null and wordless texts. Other columns and rows stay."""
    kept = [c for c in df.columns if c.lower() != name.lower()]
    source = df.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACES), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = source.select("row", words.alias("words"), lines.alias("lines"), F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"))
    # Every array is used more than once after the projection that makes it, which
    # keeps Spark from computing it again for each element of the next one.
    hashed = split.select(
        "row",
        "n_symbols",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")]
    starts = F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1))
    none = F.array().cast("array<long>")
    passages = hashed.select(
        "row",
        *counts,
        F.when(F.size("hashes") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, F.lit(WINDOW))))).otherwise(none).alias("passages"),
        F.when(F.size("hashes") > 1, F.zip_with("hashes", F.slice("hashes", F.lit(2), F.size("hashes")), lambda a, b: a == b)).alias("equal"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Most texts repeat nothing and skip the sort.
    placed = F.sort_array(F.transform("passages", lambda p, i: F.struct(p.alias("passage"), i.alias("start"))))
    repeats = F.size(F.array_distinct("passages")) < F.size("passages")
    ordered = passages.select(
        "row",
        *names,
        F.coalesce(F.size(F.filter("equal", lambda e: e)), F.lit(0)).cast("long").alias("n_equal_neighbours"),
        F.when(repeats, placed).alias("ordered"),
    )

    def twice(entry: Column, i: Column) -> Column:
        before, after = F.get("ordered", i - 1), F.get("ordered", i + 1)
        return F.coalesce(before.passage == entry.passage, F.lit(False)) | F.coalesce(after.passage == entry.passage, F.lit(False))

    repeated = F.when(F.size("ordered") > 0, F.sort_array(F.transform(F.filter("ordered", twice), lambda entry: entry.start)))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda seen, start: F.struct(
            (seen.words + start + WINDOW - F.greatest(start, seen.end)).alias("words"), (start + WINDOW).alias("end")
        ),
        lambda seen: seen.words,
    )
    repeat_words = F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words")
    return ordered.select("row", F.struct(*names, repeat_words, "n_equal_neighbours").alias(name)).select("row.*", name)


def _cuts(values: np.ndarray, poor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places to cut between unequal neighbours, with the poor and good documents
    from there on."""
    order = np.argsort(values, kind="stable")
    ordered, bad = values[order], poor[order]
    place = np.flatnonzero(np.diff(ordered) > 0) + 1
    from_here = np.cumsum(bad[::-1])[::-1], np.cumsum(~bad[::-1])[::-1]
    return (ordered[place - 1] + ordered[place]) / 2, from_here[0][place], from_here[1][place]


def _grow(names: list[str], data: np.ndarray, poor: np.ndarray) -> Rule:
    """Adds the condition of largest information gain until only poor documents
    are covered or nothing is gained."""
    rule, inside = (), np.ones(len(data), bool)
    while (~poor[inside]).any() and poor[inside].any():
        p, n = poor[inside].sum(), (~poor[inside]).sum()
        best = (1e-9, None)
        for i, name in enumerate(names):
            cuts, above_p, above_n = _cuts(data[inside, i], poor[inside])
            for below, kept_p, kept_n in ((False, above_p, above_n), (True, p - above_p, n - above_n)):
                share = np.maximum(kept_p, 1e-9) / np.maximum(kept_p + kept_n, 1)
                gain = kept_p * (np.log2(share) - np.log2(p / (p + n)))
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), Condition(name, float(cuts[gain.argmax()]), below))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= _covers((best[1],), names, data)
    return rule


def _covers(rule: Rule, names: list[str], data: np.ndarray) -> np.ndarray:
    inside = np.ones(len(data), bool)
    for condition in rule:
        inside &= (data[:, names.index(condition.measure)] >= condition.least) != condition.below
    return inside


def _worth(rule: Rule, names: list[str], data: np.ndarray, poor: np.ndarray) -> float:
    """Poor less good documents among those covered, as a share of them."""
    inside = _covers(rule, names, data)
    return (2 * poor[inside].sum() - inside.sum()) / inside.sum() if inside.any() else -1.0


def cover(names: list[str], data: np.ndarray, poor: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """The decision list of documents with values ``data`` (a column for each
    measure). One in three documents is set aside to prune rules; the list ends
    when a rule would cover too many good ones."""
    aside = np.random.default_rng(1).permutation(len(data)) % 3 == 0
    rules, left = [], np.ones(len(data), bool)
    while poor[left & ~aside].any():
        rule = _grow(names, data[left & ~aside], poor[left & ~aside])
        tests = data[left & aside], poor[left & aside]
        # The shortest of the best, so conditions must earn their place.
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (_worth(r, names, *tests), -len(r)), default=())
        inside = left & _covers(rule, names, data)
        if not rule or _worth(rule, names, *tests) < 2 * precision - 1 or poor[inside].mean() < precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "quality", sample: int = SAMPLE) -> list[Rule]:
    """Rules that tell poor documents, learned from ``labels`` (``doc_id`` and a
    column that is 1 for good documents and 0 for poor ones) of ``documents``.

    At most ``sample`` labels are used, those whose ids have the smallest hashes.
    Labels without an id, a value or a document with words are ignored. No
    labels give no rules."""
    known = labels.filter(F.col(doc_id).isNotNull() & F.col(good).isNotNull()).select(F.col(doc_id).alias("id"), (F.col(good) == 0).alias("poor"))
    place = F.xxhash64("id") / 2.0**64 + 0.5
    # Hashes are spread evenly, so only a known share of them needs sorting.
    low = known.filter(place * known.count() <= 1.2 * sample).orderBy(F.xxhash64("id"), "id", "poor").limit(sample)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(broadcast_if_small(materialise(low)), "id")
    described = with_statistics(texts).filter("statistics.n_words > 0")
    values = [F.coalesce(measure(F.col("statistics")), F.lit(0.0)).alias(name) for name, measure in MEASURES.items()]
    rows = described.select("id", "poor", *values).orderBy("id", "poor", *MEASURES).collect()
    if not rows:
        return []
    return cover(list(MEASURES), np.array([r[2:] for r in rows], float), np.array([r.poor for r in rows], bool))


def is_good(rules: list[Rule], statistics: str = "statistics") -> Column:
    """The verdict of ``rules``, in their order, on the column that
    :func:`with_statistics` adds: false where a rule holds, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        holds = reduce(and_, (condition.column(F.col(statistics)) for condition in rule))
        verdict = F.when(holds, False).otherwise(verdict)
    return verdict
