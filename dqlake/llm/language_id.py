"""Language identification by a convolutional network over bytes, trained in numpy on labelled texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlake.llm.common import documents, text_of

#: Bytes in a window. The last window of a text ends in zeros.
WINDOW = 128
#: Bytes that the filters of each group see.
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
#: The network learns from this many labelled texts of each language, and as many windows of each text.
TEXTS_PER_LANGUAGE = 1_000
WINDOWS_PER_TEXT = 3
STEPS, BATCH, RATE = 400, 128, 0.01
#: Windows and bytes that are worked on at once.
WINDOWS_AT_ONCE = 1024
BYTES_AT_ONCE = 1 << 22

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_FILTERS = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
_WIDEST = max(FILTER_WIDTHS)


def windows_of(data: bytes) -> np.ndarray:
    """The bytes of a text, A-Z in lower case, as rows of ``WINDOW``. An empty text has one row of zeros."""
    data = data.lower()
    return np.frombuffer(data.ljust(max(1, -(-len(data) // WINDOW)) * WINDOW, b"\0"), dtype=np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    """Filters of several widths slide over the bytes; the greatest response of each feeds a softmax layer.

    ``kernels[k, b]`` holds what byte ``b`` adds to every filter at its place ``k``; narrow filters have zeros at the
    last places.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.inside = np.repeat(np.arange(_WIDEST)[:, None] < np.array(FILTER_WIDTHS), FILTERS_PER_WIDTH, axis=1)[:, None, :].astype(np.float32)
        self.kernels = draw.normal(0, 0.1, (_WIDEST, 256, _FILTERS)).astype(np.float32) * self.inside
        self.offsets = np.zeros(_FILTERS, dtype=np.float32)
        self.weights = draw.normal(0, 0.1, (_FILTERS, len(languages))).astype(np.float32)
        self.prior = np.zeros(len(languages), dtype=np.float32)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.offsets, 0) @ self.weights + self.prior
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def learn(self, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Minimise the cross-entropy of the windows' languages with Adam; only the greatest responses pass gradients on."""
        draw = np.random.default_rng(seed)
        values = [self.kernels, self.offsets, self.weights, self.prior]
        means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
        places, filters = np.arange(WINDOW - _WIDEST + 1), np.arange(_FILTERS)
        for step in range(1, STEPS + 1):
            at = draw.integers(0, len(windows), BATCH)
            rows = windows[at]
            responses = sum(self.kernels[k][rows[:, places + k]] for k in range(_WIDEST))
            top = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, top[:, None, :], axis=1)[:, 0]
            active = np.maximum(pooled + self.offsets, 0)
            error = self._softmax(pooled)
            error[np.arange(BATCH), labels[at]] -= 1
            error /= BATCH
            back = (error @ self.weights.T) * (active > 0)
            kernels = np.zeros_like(self.kernels)
            for k in range(_WIDEST):
                np.add.at(kernels[k], (np.take_along_axis(rows, top + k, axis=1), filters[None, :]), back)
            slopes = [kernels * self.inside, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of bytes adds to the filters at the first two places, and at the last two."""
        first, second, third, fourth = self.kernels
        return tuple((a[:, None] + b[None, :]).reshape(1 << 16, _FILTERS) for a, b in ((first, second), (third, fourth)))

    def probabilities(self, windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The probability of each language for each window."""
        out = []
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            columns = np.ascontiguousarray(windows[at : at + WINDOWS_AT_ONCE].T).astype(np.int32)
            codes = columns[:-1] * 256 + columns[1:]
            pooled = np.full((codes.shape[1], _FILTERS), -np.inf, dtype=np.float32)
            head, tail = np.empty_like(pooled), np.empty_like(pooled)
            for place in range(WINDOW - _WIDEST + 1):
                np.take(pairs[0], codes[place], axis=0, out=head, mode="clip")
                np.take(pairs[1], codes[place + 2], axis=0, out=tail, mode="clip")
                head += tail
                np.maximum(pooled, head, out=pooled)
            out.append(self._softmax(pooled))
        return np.concatenate(out)


def labelled_texts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> pd.DataFrame:
    """``lang`` and ``piece``: windows at chance places of up to ``TEXTS_PER_LANGUAGE`` texts of each language.

    The sample is the same in every run, and its size depends on the number of languages alone.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    pieces = [
        F.substring(F.col(text_col), (F.pmod(F.xxhash64(order, F.lit(k)), F.greatest(F.lit(1), F.length(text_col) - WINDOW)) + 1).cast("int"), F.lit(WINDOW))
        for k in range(WINDOWS_PER_TEXT)
    ]
    rows = known.select(F.col(lang_col).cast("string").alias("lang"), order.alias("order"), F.array(*pieces).alias("pieces"))
    # Rows are drawn by their hash at twice the wanted rate, so that only few are ranked, however many a language has.
    sizes = docs.groupBy(F.col(lang_col).cast("string").alias("_lang")).agg(F.count("*").alias("_size"))
    rows = rows.join(sizes, F.col("lang") == F.col("_lang"))
    rows = rows.where(F.pmod("order", F.lit(1 << 40)).cast("double") * F.col("_size") < F.lit(2 * TEXTS_PER_LANGUAGE) * F.lit(1 << 40).cast("double"))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
    return rows.select("lang", F.explode("pieces").alias("piece"), "order").toPandas().sort_values(["lang", "order", "piece"])


def train_network(sample: pd.DataFrame) -> ByteNetwork | None:
    """A network for the languages of the sample, all of which weigh the same; none without a sample."""
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    # The first window of each piece; languages with fewer texts are repeated.
    most = sample["lang"].value_counts().max()
    rows = pd.concat([own.iloc[np.arange(most) % len(own)] for _, own in sample.groupby("lang")])
    windows = np.concatenate([windows_of(p.encode("utf-8", "replace")[:WINDOW]) for p in rows["piece"]])
    network = ByteNetwork(languages)
    network.learn(windows, np.searchsorted(languages, rows["lang"].to_numpy()))
    return network


def predict(texts: list[str | None], network: ByteNetwork | None, pairs: tuple | None) -> list[tuple[str, float]]:
    """Language and probability of each text: the mean over all its windows. ``und`` for a text without a letter."""
    out, waiting, held = [(UNKNOWN, 0.0)] * len(texts), [], 0

    def flush() -> None:
        counts = [len(w) for _, w in waiting]
        found = network.probabilities(np.concatenate([w for _, w in waiting]), pairs)
        means = np.add.reduceat(found, np.cumsum([0, *counts[:-1]]), axis=0) / np.array(counts)[:, None]
        for (i, _), mean in zip(waiting, means, strict=True):
            best = int(mean.argmax())
            out[i] = network.languages[best], min(1.0, float(mean[best]))

    for i, text in enumerate(texts):
        if network is None or not text or not _LETTER.search(text):
            continue
        waiting.append((i, windows_of(text.encode("utf-8", "replace"))))
        held += waiting[-1][1].size
        if held >= BYTES_AT_ONCE:
            flush()
            waiting, held = [], 0
    if waiting:
        flush()
    return out


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    A null text or one without a letter is ``und`` with score 0, as is every text without a network. Whole texts
    are read. Other columns pass unchanged.
    """

    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = network.pairs() if network else None
        for batch in texts:
            yield pd.DataFrame(predict(batch.tolist(), network, pairs), columns=["lang_pred", "score"])

    found = F.pandas_udf(search, "lang_pred string, score double")(F.col(text_col).cast("string"))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")))
    return docs.select(own.alias("own"), found.alias("found")).select("own.*", "found.*")


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; one in four is held out of the training."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = train_network(labelled_texts(docs.where(~held_out)))
    found = identify_languages(docs.select("doc_id", text_of().alias("text")), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
