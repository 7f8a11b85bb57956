"""Language-model scores of documents from a subword lattice.

A word can be split into vocabulary pieces in many ways. The model gives every
piece a probability and a word the sum over all of its segmentations, which a
forward recursion in log space finds without listing them. As no piece reaches
across white space, a document's probability is the product over its words and
one end token.

The vocabulary is that of an existing tokenizer. Its pieces' probabilities are
counted over the distinct words of the training documents, because the pieces
have to spell new words. Training words are entries of the lattice too, with
their own frequency. How much weight the two kinds get follows from the share of
words that occur only once, which estimates how often a new word comes.

Where training documents carry a label, such as their language, each label gets
a lattice of its own. A document's probability is the weighted sum over them, so
that the text alone decides which one counts. A smoothed word unigram is
computed beside the model as a baseline.

Word counts are joined to documents by word. Words above a fixed share of the
corpus, whose number that share bounds, are sent to every task instead, so that
no hot word reaches the join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.common import materialise, ship_package, text_batches

SPACE = "▁"
SMOOTHING = 0.1
#: Labels with a lattice of their own; rarer ones share that of the last.
LATTICES = 8
#: The part of a word's frequency that comes from the documents of all labels.
SHARED = 0.02
#: Words that make up at least this part of all training words are kept in every
#: task's memory. There can't be more than 500,000 of them.
HEAD_SHARE = 1 / 500_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000
#: Characters that go through the recursion together.
BLOCK = 100_000


def words_of(text: str) -> list[bytes]:
    """Runs of other than ASCII white space, A-Z in lower case, in UTF-8."""
    return text.encode("utf-8", "replace").lower().split()


def _counts_of(batch: pa.RecordBatch, kinds: int) -> np.ndarray:
    return batch.column("c").flatten().to_numpy().reshape(-1, kinds)


def _word_counts(docs: DataFrame, kinds: int) -> DataFrame:
    """``word, c`` for every distinct word: how often it occurs in the training
    documents of each kind, 0 throughout for words that only others have."""
    schema = pa.schema([("word", pa.binary()), ("kind", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counter] = [Counter() for _ in range(kinds)]

        def rows():
            for kind, counter in enumerate(held):
                for at in range(0, len(keys := list(counter)), 50_000):
                    part = keys[at : at + 50_000]
                    yield pa.RecordBatch.from_pydict(
                        {"word": part, "kind": [kind] * len(part), "n": [counter[w] for w in part]}, schema=schema
                    )
                counter.clear()

        for part, texts in text_batches(batches, "text"):
            for text, held_out, kind in zip(texts, part.column("held_out").to_pylist(), part.column("kind").to_pylist(), strict=True):
                held[kind].update(dict.fromkeys(words_of(text), 0) if held_out else words_of(text))
                if sum(map(len, held)) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    found = docs.select("text", "held_out", "kind").mapInArrow(count, "word binary, kind int, n long")
    of_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)) for k in range(kinds)]
    return found.groupBy("word").agg(F.array(*of_kind).alias("c"))


def _piece_counts(counts: DataFrame, model: str, kinds: int) -> np.ndarray:
    """How often each vocabulary piece occurs in the distinct training words of
    each kind, as the tokenizer splits them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        total = np.zeros((kinds, library.vocab_size()), np.int64)
        for batch in batches:
            for part in (batch.slice(i, 5000) for i in range(0, batch.num_rows, 5000)):
                ids = library.encode([w.decode("utf-8", "replace") for w in part.column("word").to_pylist()], num_threads=1)
                occurs = np.repeat(_counts_of(part, kinds) > 0, [len(i) for i in ids], axis=0)
                pieces = np.fromiter(chain.from_iterable(ids), np.int64)
                for kind in range(kinds):
                    total[kind] += np.bincount(pieces[occurs[:, kind]], minlength=total.shape[1])
        kind, piece = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(piece), pa.array(total[kind, piece])], ["kind", "piece", "n"])

    summed = counts.mapInArrow(count, "kind long, piece long, n long").groupBy("kind", "piece").agg(F.sum("n").alias("n"))
    totals = np.zeros((kinds, sentencepiece.SentencePieceProcessor(model_file=model).vocab_size()))
    for row in summed.collect():  # one row for each kind and piece at most
        totals[row.kind, row.piece] = row.n
    return totals


class Lattice:
    """Log10 probabilities of words by each kind's lattice, summed over all
    segmentations.

    ``piece_counts`` has a row for each kind. ``words``, ``once`` and ``docs``
    have a number for each: its training words, the distinct ones that occur
    once, and its documents."""

    def __init__(self, model: str, piece_counts: np.ndarray, words: np.ndarray, once: np.ndarray, docs: np.ndarray):
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        smoothed = piece_counts + SMOOTHING
        self.weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy()
        self.words, self.kinds = words, len(words)
        ending = (docs + SMOOTHING) / (words + docs + 2 * SMOOTHING)
        self.end, self.more = np.log10(ending), np.log10(1 - ending)
        self.new = np.where(words > 0, (once + SMOOTHING) / (words + 2 * SMOOTHING), 1.0)
        self.automaton = ahocorasick.Automaton()
        self.sizes = np.zeros(library.vocab_size(), np.int64)
        self.bytes = np.zeros((256, self.kinds))
        self.known = np.zeros(0x110000, bool)
        self.known[ord("\n")] = True  # stands between words
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = self.weights[i]
            elif not library.is_control(i) and not library.is_unknown(i) and "\n" not in piece:
                self.automaton.add_word(piece, i)
                self.sizes[i] = len(piece)
                if len(piece) == 1:
                    self.known[ord(piece)] = True
        self.automaton.make_automaton()

    def _forward(self, words: list[str]) -> np.ndarray:
        """Natural logarithms for words of BLOCK characters together, or for one
        longer word. All words advance by a character at a time."""
        text = "\n".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes + 1) - sizes - 1
        reached = np.full((len(text) + 1, self.kinds), -np.inf)  # by the end of the prefix
        reached[first] = 0.0
        for at in range(0, len(text), BLOCK):
            upto = min(at + BLOCK, len(text))
            found = self.automaton.iter(text, max(0, at - int(self.sizes.max()) + 1), upto)
            last, piece = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
            last, piece = last[last >= at], piece[last >= at]
            # Characters that the vocabulary lacks are spelled in bytes.
            other = at + np.flatnonzero(~self.known[codes[at:upto]])
            letters, which = np.unique(codes[other], return_inverse=True)
            spelled = np.array([self.bytes[list(chr(c).encode())].sum(axis=0) for c in letters]).reshape(-1, self.kinds)
            start = np.concatenate([last + 1 - self.sizes[piece], other])
            end = np.concatenate([last, other]) + 1
            weight = np.concatenate([self.weights[piece], spelled[which]])
            depth = end - first[np.searchsorted(first, start, "right") - 1]
            order = np.lexsort((end, depth))
            start, end, weight, depth = start[order], end[order], weight[order], depth[order]
            steps = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
            for a, b in zip(steps, steps[1:], strict=False):
                groups = np.flatnonzero(np.diff(end[a:b], prepend=-1))
                reached[end[a:b][groups]] = np.logaddexp.reduceat(reached[start[a:b]] + weight[a:b], groups, axis=0)
        return reached[first + sizes]

    def spell(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability as a chain of
        pieces: a row for each word, a column for each kind."""
        texts = [SPACE + w.decode("utf-8", "replace").replace(SPACE, " ") for w in words]
        parts, start, held = [np.zeros((0, self.kinds))], 0, 0
        for i, text in enumerate(texts):
            if i > start and held + len(text) >= BLOCK:
                parts.append(self._forward(texts[start:i]))
                start, held = i, 0
            held += len(text) + 1
        return np.concatenate([*parts, self._forward(texts[start:])] if texts else parts)

    def score(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The log10 probability of each word, which occurs ``counts`` times in
        the training documents of each kind."""
        own = counts / np.maximum(self.words, 1)
        all_kinds = counts.sum(axis=1, keepdims=True) / max(self.words.sum(), 1)
        with np.errstate(divide="ignore"):
            whole = np.log((1 - self.new) * ((1 - SHARED) * own + SHARED * all_kinds))
        return self.more + np.logaddexp(whole, np.log(self.new) + self.spell(words)) / math.log(10)


def score_documents(
    df: DataFrame, held_out: Column, model: str, doc_id: str = "doc_id", text: str = "text", label: str | None = None
) -> DataFrame:
    """Scores every document with a model of those for which ``held_out`` is false.

    ``label`` names a column with the kind of each training document, such as its
    language; a document's own label has no part in its score. Null is a label
    like any other.

    Returns one row for each id: ``doc_id, held_out, n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training documents),
    ``train_tokens``, ``base_score`` (log10 probability by the smoothed word
    unigram) and ``score`` (by the lattices). Null texts are scored like empty
    ones, as their end token. Ids should be unique; rows that repeat one are
    scored together. Without training documents all counts are 0 and smoothing
    alone gives the scores. Other columns are ignored."""
    spark = df.sparkSession
    ship_package(spark)
    named = F.coalesce(F.col(label).cast("string"), F.lit("")) if label else F.lit("")
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"), named.alias("label"))
    sizes = docs.filter("not held_out").groupBy("label").count()
    labels = [r.label for r in sizes.orderBy(F.desc("count"), "label").limit(LATTICES).collect()] or [""]
    kinds = len(labels)
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("label")).cast("int")
    docs = docs.withColumn("kind", F.when(place > 0, place - 1).otherwise(kinds - 1)).drop("label")

    counts = materialise(_word_counts(docs, kinds))
    of_kind = {r.kind: r["count"] for r in docs.filter("not held_out").groupBy("kind").count().collect()}
    train_docs = np.array([of_kind.get(k, 0) for k in range(kinds)])
    c = [F.col("c")[k] for k in range(kinds)]
    all_kinds = sum(c[1:], c[0])
    known, *sums = counts.select(
        F.count_if(all_kinds > 0), *[F.coalesce(F.sum(x), F.lit(0)) for x in c], *[F.count_if(x == 1) for x in c]
    ).first()
    words, once = np.array(sums[:kinds]), np.array(sums[kinds:])
    ends = int(train_docs.sum())
    total, distinct = int(words.sum()) + ends, known + (ends > 0)
    norm = math.log10(total + SMOOTHING * (distinct + 1))
    prior = np.log10((train_docs + SMOOTHING) / (ends + kinds * SMOOTHING))

    lattice_of = (model, _piece_counts(counts, model, kinds), words, once, train_docs)
    lattice = Lattice(*lattice_of)
    common = counts.filter((all_kinds > 0) & (all_kinds >= float(words.sum()) * HEAD_SHARE)).collect()
    head = {bytes(r.word): i for i, r in enumerate(common)}
    head_counts = np.array([r.c for r in common], np.int64).reshape(-1, kinds)
    seen = head_counts.sum(axis=1, keepdims=True)
    # By common word: whether it is known, its baseline and its score of each kind.
    values = np.hstack([seen > 0, np.log10(seen + SMOOTHING), lattice.score(list(head), head_counts)])
    end = np.array([ends > 0, math.log10(ends + SMOOTHING), *(prior + lattice.end)])
    shared = spark.sparkContext.broadcast((head, values, end))
    shared_lattice = spark.sparkContext.broadcast(lattice_of)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("word", pa.binary()), ("n", pa.int64()), ("n_tokens", pa.int64()),
        ("sums", pa.list_(pa.float64())),
    ])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sums over its common words, and
        one for each of its other words."""
        head, values, end = shared.value
        for part, texts in text_batches(batches, "text"):
            ids, outs, keys, times, tokens, sums = ([] for _ in range(6))
            for row_id, out, document in zip(part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), texts, strict=True):
                counter = Counter(words_of(document))
                common = [(head[w], n) for w, n in counter.items() if w in head]
                rare = [(w, n) for w, n in counter.items() if w not in head]
                at, n = np.array(common, np.int64).reshape(-1, 2).T
                ids += [row_id] * (1 + len(rare))
                outs += [out] * (1 + len(rare))
                # No word holds a space, so this key meets no word and stands alone.
                keys += [b" %d" % row_id if row_id is not None else b" ", *(w for w, _ in rare)]
                times += [0, *(n for _, n in rare)]
                tokens += [1 + counter.total(), *[0] * len(rare)]
                sums += [end + n @ values[at], *[None] * len(rare)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, f.type) for v, f in zip((ids, outs, keys, times, tokens, sums), schema, strict=True)], schema=schema
            )

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared_lattice.value)
        for batch in batches:
            counts = _counts_of(batch, kinds)
            scores = lattice.score(batch.column("word").to_pylist(), counts)
            offsets = pa.array(np.arange(0, scores.size + 1, kinds), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(counts.sum(axis=1)), pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))],
                ["word", "seen", "scores"],
            )

    scored = counts.mapInArrow(score_words, "word binary, seen long, scores array<double>")
    joined = docs.mapInArrow(split, "doc_id long, held_out boolean, word binary, n long, n_tokens long, sums array<double>").join(scored, "word", "left")
    n, seen = F.col("n"), F.coalesce("seen", F.lit(0))

    def summed(place: int, of_word: Column) -> Column:
        return F.sum(F.coalesce(F.get("sums", F.lit(place)), n * of_word, F.lit(0.0)))

    by_kind = [F.col(f"score_{k}") for k in range(kinds)]
    best = F.array_max(F.array(*by_kind))
    return (
        joined.groupBy("doc_id", "held_out")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            summed(0, F.when(seen > 0, 1.0).otherwise(0.0)).cast("long").alias("n_known"),
            summed(1, F.log10(seen + SMOOTHING)).alias("base"),
            *[summed(2 + k, F.get("scores", F.lit(k))).alias(f"score_{k}") for k in range(kinds)],
        )
        .select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * norm).alias("base_score"),
            (best + F.log10(sum(F.pow(F.lit(10.0), s - best) for s in by_kind))).alias("score"),
        )
    )
