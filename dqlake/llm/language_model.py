"""Language-model scores by context-tree weighting over bytes, beside a word-frequency baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, stored, text_of
from dqlake.llm.word_hashing import mixed, word_hashes

#: Bytes of context.
DEPTH = 5
#: Contexts that end in the same bytes, this many, are weighed in one task; shorter ones are few, whatever the input.
SUFFIX = 3
#: Different contexts with their next byte that one task weighs, about.
TASK_GRAMS = 250_000
#: Grams whose scores every task holds; the scores of all others are joined.
COMMON_GRAMS = 1 << 19
#: Words whose counts every task holds; the counts of all others are joined.
COMMON_WORDS = 1 << 17
CACHE_BITS = 21
BATCH_TEXTS = 256
END = np.uint64(0x0123456789ABCDEF)

_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, exact to double precision for x above 0."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def _estimate(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to these counts of bits."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1.0) - math.log(math.pi)


def coded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts its context and itself in one number; and where each text begins.

    A text is its words, A-Z in lower case, parted by one space and closed by a line feed.
    """
    parts = [b" ".join(t.encode("utf-8", "surrogatepass").lower().translate(_SPACES).split(b" ")) for t in texts]
    parts = [b" ".join(filter(None, p.split(b" "))) + b"\n" for p in parts]
    buf = np.frombuffer(b"\n" * DEPTH + b"".join(parts), dtype=np.uint8)
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    grams = np.zeros(len(buf) - DEPTH, dtype=np.uint64)
    for k in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | buf[k : len(buf) - DEPTH + k]
    begins = np.cumsum(lengths) - lengths
    # The first bytes of a text have line feeds as context, not the end of the text before.
    for k in range(DEPTH):
        at = begins[lengths > k] + k
        own = np.uint64((1 << (8 * (k + 1))) - 1)
        feeds = np.uint64(int.from_bytes(b"\n" * (DEPTH - k), "big") << (8 * (k + 1)))
        grams[at] = (grams[at] & own) | feeds
    return grams, begins


class Nodes:
    """The nodes of one depth. A node is a context and the bits of the next byte that are known already.

    ``n0`` and ``n1`` count the next bit, ``whole`` is the weighted log probability of the node's subtree and
    ``stop`` the weight of its own estimate in it. Nodes without counts change nothing in shorter contexts.
    """

    def __init__(self, key: np.ndarray, n0: np.ndarray, n1: np.ndarray, split: np.ndarray | None = None) -> None:
        self.key, self.n0, self.n1 = key, n0, n1
        own = _estimate(n0, n1)
        self.whole = own if split is None else np.logaddexp(own, split) - math.log(2)
        self.stop = np.ones(len(key)) if split is None else np.exp(own - math.log(2) - self.whole)

    def shortened(self, depth: int) -> np.ndarray:
        """The keys of the nodes above, whose contexts have ``depth`` bytes."""
        return (((self.key >> np.uint64(8)) & np.uint64((1 << (8 * depth)) - 1)) << np.uint64(8)) | (self.key & np.uint64(255))

    def sums(self, depth: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Keys above, the place of each node's among them, and the sums of ``n0``, ``n1`` and ``whole``."""
        key, up = np.unique(self.shortened(depth), return_inverse=True)
        return key, up, [np.bincount(up, x, len(key)) for x in (self.n0, self.n1, self.whole)]

    def mixed(self, mix: np.ndarray, left: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add this depth to the chance of a one; a node without counts guesses as the one above."""
        guess = np.where(self.n0 + self.n1 > 0, (self.n1 + 0.5) / (self.n0 + self.n1 + 1), guess)
        return mix + left * self.stop * guess, left * (1 - self.stop), guess


def _above(nodes: Nodes, depth: int, least: int) -> tuple[list[Nodes], list[np.ndarray]]:
    """The nodes from ``depth`` up to ``least``, and for each depth but the last the places of its nodes' parents."""
    levels, ups = [nodes], []
    for d in range(depth - 1, least - 1, -1):
        key, up, sums = levels[-1].sums(d)
        levels.append(Nodes(key, *sums))
        ups.append(up)
    return levels, ups


def _leaves(grams: np.ndarray, seen: np.ndarray) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Nodes of full depth; for each bit of each gram its node and whether it is a one."""
    context, byte = grams >> np.uint64(8), grams & np.uint64(255)
    keys = [(context << np.uint64(8)) | np.uint64(1 << b) | (byte >> np.uint64(8 - b)) for b in range(8)]
    ones = np.concatenate([(byte >> np.uint64(7 - b)) & np.uint64(1) for b in range(8)]).astype(bool)
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    many = np.tile(seen.astype(np.float64), 8)
    return Nodes(key, np.bincount(at, many * ~ones, len(key)), np.bincount(at, many * ones, len(key))), at, ones


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of byte contexts (kind 0) and words (kind 1), summed within a batch; contexts of other texts count 0."""
    for batch in batches:
        for at in range(0, len(batch), 8 * BATCH_TEXTS):
            part = batch.iloc[at : at + 8 * BATCH_TEXTS]
            training = part["training"].fillna(False).to_numpy(bool)
            texts, others = part["text"][training].tolist(), part["text"][~training].tolist()
            if others:
                yield pd.DataFrame({"kind": 0, "key": np.unique(coded(others)[0]).view(np.int64), "n": 0})
            if texts:
                words = np.append(word_hashes(texts)[0], np.full(len(texts), END))
                for kind, values in enumerate((coded(texts)[0], words)):
                    keys, seen = np.unique(values, return_counts=True)
                    yield pd.DataFrame({"kind": kind, "key": keys.view(np.int64), "n": seen})


def _gram_scores(grams: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``log``, the log10 probability of the byte after its context, for every row of ``grams``."""

    def summed(task: pd.DataFrame) -> pd.DataFrame:
        leaves, _, _ = _leaves(task["key"].to_numpy().view(np.uint64), task["n"].to_numpy())
        key, _, (n0, n1, split) = _above(leaves, DEPTH, SUFFIX)[0][-1].sums(SUFFIX - 1)
        return pd.DataFrame({"key": key.view(np.int64), "n0": n0, "n1": n1, "split": split})

    tasks = grams.count() // TASK_GRAMS + 1
    suffix = F.expr(f"shiftrightunsigned(key, 8) & {(1 << (8 * SUFFIX)) - 1}L")
    dealt = grams.select("key", "n", F.pmod(F.xxhash64(suffix), F.lit(tasks)).alias("task")).groupBy("task")
    short = dealt.applyInPandas(summed, "key long, n0 double, n1 double, split double")
    short = short.groupBy("key").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("split").alias("split")).toArrow().to_pandas().sort_values("key")
    first = Nodes(short["key"].to_numpy(np.int64).view(np.uint64), *(short[c].to_numpy(np.float64) for c in ("n0", "n1", "split")))
    levels, ups = _above(first, SUFFIX - 1, 0)
    size = len(levels[-1].key)
    state = levels[-1].mixed(np.zeros(size), np.ones(size), np.full(size, 0.5))
    for nodes, up in zip(levels[-2::-1], ups[::-1], strict=True):
        state = nodes.mixed(*(x[up] for x in state))
    upper = grams.sparkSession.sparkContext.broadcast((first.key, state))

    def scored(task: pd.DataFrame) -> pd.DataFrame:
        leaves, at, ones = _leaves(task["key"].to_numpy().view(np.uint64), task["n"].to_numpy())
        levels, ups = _above(leaves, DEPTH, SUFFIX)
        keys, state = upper.value
        ups.append(np.searchsorted(keys, levels[-1].shortened(SUFFIX - 1)))
        for nodes, up in zip(levels[::-1], ups[::-1], strict=True):
            state = nodes.mixed(*(x[up] for x in state))
        chance = np.where(ones, state[0][at], 1 - state[0][at])
        return pd.DataFrame({"key": task["key"], "n": task["n"], "log": np.log10(chance).reshape(8, -1).sum(axis=0)})

    return stored(dealt.applyInPandas(scored, "key long, n long, log double"), "lm-grams")


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row with models of the rows where ``training`` holds.

    ``score`` is the log10 probability that the context trees give to the text (see ``coded``). ``base_score``
    is the sum over words and one end of ``log10((c + 1) / (N + V + 1))``, with ``c`` the word's count, ``N`` all
    words and ``V`` distinct ones in training; ``n_known`` are the words with a count. An empty or null text is its end
    alone. Without training rows every bit has probability one half.
    """
    rows = docs.select(F.col(id_col).alias("doc"), text_of(text_col).alias("text"), training.alias("training"))
    counts = rows.select("text", "training").mapInPandas(_gathered, "kind int, key long, n long")
    counts = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "lm-counts")
    words = counts.where("kind = 1").select("key", "n")
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    often = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toPandas().sort_values("key")
    floor = known["n"] + known["v"] + 1
    grams = _gram_scores(counts.where("kind = 0").select("key", "n"))
    rest = 1 - COMMON_GRAMS / max(COMMON_GRAMS, grams.count())
    least = grams.agg(F.percentile_approx("n", rest)).first()[0] if rest else -1
    usual = grams.where(F.col("n") > least).toArrow().to_pandas().sort_values("key")
    model = docs.sparkSession.sparkContext.broadcast((
        usual["key"].to_numpy(np.int64), usual["log"].to_numpy(np.float64), usual["n"].to_numpy(np.int64),
        often["key"].to_numpy(np.int64), often["n"].to_numpy(np.int64),
    ))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, values, times, common, seen = model.value

        def slots(grams: np.ndarray) -> np.ndarray:
            return ((grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)

        # Most grams are found in their slot, where the most frequent one is; the others are searched for.
        table, order = np.zeros(1 << CACHE_BITS, dtype=np.int64), np.argsort(times, kind="stable")
        table[slots(held[order])] = order

        def logs(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Scores of the grams, 0 where they must be joined, and where that is."""
            if not len(held):
                return np.zeros(len(grams)), np.arange(len(grams))
            at = table[slots(grams)]
            miss = np.flatnonzero(held[at] != grams)
            at[miss] = np.minimum(np.searchsorted(held, grams[miss]), len(held) - 1)
            miss = miss[held[at[miss]] != grams[miss]]
            out = values[at]
            out[miss] = 0
            return out, miss

        for batch in batches:
            for first in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[first : first + BATCH_TEXTS]
                texts, row = part["text"].tolist(), part["row"].to_numpy()
                grams, begins = coded(texts)
                grams = grams.view(np.int64)
                found, miss = logs(grams)
                score = np.add.reduceat(found, begins)
                writer = np.searchsorted(begins, miss, side="right") - 1
                hashes, n = word_hashes(texts)
                owner = np.append(np.repeat(np.arange(len(texts)), n), np.arange(len(texts)))
                key = np.append(hashes, np.full(len(texts), END)).view(np.int64)
                at = np.minimum(np.searchsorted(common, key), max(0, len(common) - 1))
                hit = common[at] == key if len(common) else np.zeros(len(key), dtype=bool)
                base = np.bincount(owner[hit], np.log10((seen[at[hit]] + 1) / floor), len(texts)) if hit.any() else np.zeros(len(texts))
                yield pd.DataFrame({
                    "row": row, "doc": part["doc"].array, "training": part["training"].array, "n_tokens": n + 1, "n_known": np.bincount(owner[hit], minlength=len(texts)),
                    "base": base, "score": score, "kind": 1, "word": mixed(row.astype(np.uint64)).view(np.int64), "times": 0,
                })
                rare = pd.DataFrame({
                    "row": np.append(row[owner[~hit]], row[writer]), "kind": np.repeat([1, 0], [(~hit).sum(), len(miss)]), "word": np.append(key[~hit], grams[miss]),
                }).groupby(["row", "kind", "word"]).size().reset_index(name="times")
                yield rare.assign(doc=None, training=None, n_tokens=0, n_known=0, base=0.0, score=0.0)

    kind = dict(rows.dtypes)["doc"]
    schema = f"row long, doc {kind}, training boolean, n_tokens long, n_known long, base double, score double, kind int, word long, times long"
    tokens = rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(scored, schema)
    known_keys = words.select(F.lit(1).alias("of"), "key", F.col("n").alias("c"), F.lit(0.0).alias("log"))
    known_keys = known_keys.union(grams.select(F.lit(0), "key", F.lit(None).cast("long"), "log"))
    joined = tokens.join(known_keys, (F.col("word") == F.col("key")) & (F.col("kind") == F.col("of")), "left")
    rare = F.when(F.col("kind") == 1, F.col("times") * F.log10((F.coalesce("c", F.lit(0)) + 1) / F.lit(float(floor)))).otherwise(0.0)
    out = joined.groupBy("row").agg(
        F.max("doc").alias(id_col),
        (~F.max("training")).alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(known["n"]).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + rare).alias("base_score"),
        F.sum(F.col("score") + F.when(F.col("kind") == 0, F.col("times") * F.col("log")).otherwise(0.0)).alias("score"),
    )
    return out.drop("row")


def language_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; six sevenths of them, by checksum of the id, are the training text."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(documents(spark, base_dir), ~held_out)
