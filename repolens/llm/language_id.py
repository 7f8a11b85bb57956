"""Language identification with a byte-level convolutional network.

Bytes are embedded; filters of several widths slide over a fixed-length window
and each keeps its strongest response; a softmax layer turns these into
language probabilities. The network is small, so it trains in numpy on the
Spark driver, from a bounded sample of labelled windows. A text is judged by
all of its windows together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.common import broadcast_if_small, map_texts, materialise

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Different labelled texts of each language that training uses at most.
SAMPLE = 1500
UNKNOWN = "und"
#: Share of held-out texts that may score below the bound for recognised texts.
OUTLIERS = 0.0005
MARGIN = 0.9


def windows(text: str) -> np.ndarray:
    """The lower-cased text's UTF-8 bytes in rows of WINDOW, the last padded
    with spaces. Neighbours share bytes, so that no filter misses a seam."""
    data = text.lower().encode("utf-8", "replace")
    step = WINDOW - max(WIDTHS) + 1
    rows = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.frombuffer(data.ljust((rows - 1) * step + WINDOW), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step][:rows]


class ByteNetwork:
    """Weights of the network, with training and prediction."""

    def __init__(self, languages: Iterable[str], seed: int = 1):
        self.languages = sorted(set(languages))
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)}
        self.weights |= {f"filter{w}": draw(w * EMBEDDING, FILTERS) for w in WIDTHS}
        self.weights |= {f"bias{w}": np.zeros(FILTERS, np.float32) for w in WIDTHS}
        self.weights |= {"out": draw(FILTERS * len(WIDTHS), len(self.languages)), "out_bias": np.zeros(len(self.languages), np.float32)}

    def _patches(self, embedded: np.ndarray, width: int) -> np.ndarray:
        view = np.lib.stride_tricks.sliding_window_view(embedded.reshape(len(embedded), -1), width * EMBEDDING, axis=1)
        return view[:, ::EMBEDDING]

    def train(self, data: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.01, batch: int = 64) -> None:
        """Adam on the cross-entropy of single windows."""
        rng = np.random.default_rng(2)
        target = np.array([self.languages.index(x) for x in labels])
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                gradient = self._gradient(data[chosen], target[chosen])
                step += 1
                for k, g in gradient.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            rate *= 0.8

    def _gradient(self, data: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        w, rows = self.weights, np.arange(len(data))[:, None]
        embedded = w["bytes"][data]
        best, strongest, patches = {}, [], {}
        for width in WIDTHS:
            patches[width] = self._patches(embedded, width)
            response = patches[width] @ w[f"filter{width}"]
            best[width] = response.argmax(axis=1)
            strongest.append(np.take_along_axis(response, best[width][:, None], axis=1)[:, 0] + w[f"bias{width}"])
        pooled = np.concatenate(strongest, axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ w["out"] + w["out_bias"])
        error[np.arange(len(data)), target] -= 1
        error /= len(data)
        gradient = {"out": active.T @ error, "out_bias": error.sum(axis=0), "bytes": np.zeros_like(w["bytes"])}
        back = (error @ w["out"].T) * (pooled > 0)
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            seen = patches[width][rows, best[width]]  # window, filter, inputs
            gradient[f"filter{width}"] = np.einsum("bf,bfk->kf", part, seen)
            gradient[f"bias{width}"] = part.sum(axis=0)
            spread = (part[:, :, None] * w[f"filter{width}"].T).reshape(*part.shape, width, EMBEDDING)
            for k in range(width):
                np.add.at(gradient["bytes"], data[rows, best[width] + k], spread[:, :, k])
        return gradient

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of each window, a bounded number at a time."""
        w, out = self.weights, []
        for start in range(0, len(data), 64):
            embedded = w["bytes"][data[start : start + 64]]
            pooled = [(self._patches(embedded, x) @ w[f"filter{x}"]).max(axis=1) + w[f"bias{x}"] for x in WIDTHS]
            out.append(_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ w["out"] + w["out_bias"]))
        return np.concatenate(out)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def train_network(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> ByteNetwork | None:
    """A network trained on at most ``sample`` different texts of each language,
    those of smallest hash, with one window from each. Rows without a language or a
    letter are left out; None if no row is left."""
    length = F.greatest(F.char_length(text) - WINDOW, F.lit(0))
    part = F.substring(F.col(text), (F.pmod(F.xxhash64(text), length + 1) + 1).cast("int"), F.lit(WINDOW))
    rows = labelled.filter(F.col(lang).isNotNull() & has_letter(text)).select(
        F.col(lang).alias("lang"), F.xxhash64(text, F.lit(1)).alias("order"), part.alias("part")
    )
    # Hashes are spread evenly, so the smallest ones of a common language lie in a
    # known share of their range. Only that share is sorted, and each text once.
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts"))
    place = F.col("order") / 2.0**64 + 0.5
    low = rows.join(broadcast_if_small(materialise(texts)), "lang").filter(place * F.col("texts") <= 2 * sample).select(rows.columns).distinct()
    ranked = low.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "part")))
    chosen = ranked.filter(F.col("n") <= sample).select("lang", "part").orderBy("lang", "part").collect()
    if not chosen:
        return None
    network = ByteNetwork(r.lang for r in chosen)
    network.train(np.stack([windows(r.part)[0] for r in chosen]), [r.lang for r in chosen])
    return network


def identify_language(df: DataFrame, network: ByteNetwork | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replaces column ``text`` by ``lang_pred`` and ``score`` (0 to 1, the
    network's probability for it), from all windows of the whole text. A text
    that is null or has no letter, or any text without a network, is ``und``
    with score 0. Other columns and rows stay as they are. With ``keep_text``
    texts that have a letter stay too, and others become null."""

    def start():
        def work(texts: list[str]):
            judged = [windows(t) if t else None for t in texts]
            full = [x for x in judged if x is not None]
            if not full or network is None:
                return [UNKNOWN] * len(texts), [0.0] * len(texts)
            logs = np.log(network.probabilities(np.concatenate(full)) + 1e-6)
            starts = np.cumsum([0, *map(len, full)])[:-1]
            means = iter(_softmax(np.add.reduceat(logs, starts) / np.sqrt([[len(x)] for x in full])))
            found = [next(means) if x is not None else None for x in judged]
            return (
                [UNKNOWN if p is None else network.languages[int(p.argmax())] for p in found],
                [0.0 if p is None else float(p.max()) for p in found],
            )

        return work

    source = df.drop("lang_pred", "score").withColumn(text, F.when(has_letter(text), F.col(text)))
    return map_texts(source, text, "lang_pred string, score double", start, keep_text=keep_text)


def recognised(held_out: DataFrame, network: ByteNetwork, text: str = "text", lang: str = "lang") -> Callable[[Column, Column], Column]:
    """Tells texts in a language the network has learned from others, whose scores
    are lower: returns a test of ``(text, score)``.

    The least score that counts comes from the labelled texts of ``held_out``,
    which the network must not have been trained on: MARGIN times what all but
    the share OUTLIERS of them reach. Texts of one window score lower and have
    a bound of their own. Without held-out texts everything is recognised."""

    def is_long(column: Column | str) -> Column:
        return F.octet_length(column) > WINDOW

    labelled = held_out.filter(F.col(lang).isNotNull() & has_letter(text)).select(F.col(text).alias("text"), is_long(text).alias("long"))
    scores = identify_language(labelled, network).groupBy("long").agg(F.percentile_approx("score", OUTLIERS, 10_000).alias("least"))
    least = {r.long: MARGIN * r.least for r in scores.collect()}
    return lambda value, score: score >= F.when(is_long(value), least.get(True, 0.0)).otherwise(least.get(False, 0.0))
