"""Hard negatives for contrastive training: a threshold join over vectors, after L2AP.

All scores are whole numbers: inner products of vectors whose components were multiplied by 256 and rounded down.
They must fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlake.llm.common import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores between this share of the positive's score and the whole of it.
LEAST_PERCENT = 80
#: Rows, and anchors, that meet in one task; further ones meet in other tasks.
BLOCK = 1 << 15
#: Anchors that are compared at once in a task.
ANCHORS_AT_ONCE = 64
#: Dimensions whose products are added before the bounds are checked again.
SLICE = 16
#: Falling thresholds for positives, as shares of the greatest score possible. The last one lets every row through.
POSITIVE_LEVELS = (0.6, 0.4, 0.25, 0.1, -np.inf)
#: Falling thresholds for negatives, in percent of the positive's score.
NEGATIVE_LEVELS = (95, 90, 85, LEAST_PERCENT)
PAIRS_AT_ONCE = 1 << 16

#: Anchor number, row number and score of pairs, best first for each anchor.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _norms_left(vectors: np.ndarray) -> np.ndarray:
    """The norm of what is left of each vector from the start of every slice; the last column is zero."""
    squares = np.square(vectors.astype(np.float64))
    return np.sqrt(np.stack([squares[:, at:].sum(axis=1) for at in range(0, vectors.shape[1] + SLICE, SLICE)], axis=1))


class VectorIndex:
    """Finds, for many anchors at once, every row that scores at least the anchor's threshold."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.order = np.argsort(-np.square(vectors.astype(np.float64)).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.left = _norms_left(self.vectors)

    def above(self, anchors: np.ndarray, least: np.ndarray) -> Pairs:
        """All pairs that reach the threshold in ``least``.

        A row is indexed for its first slices of dimensions only: the others are omitted once the norm of what is
        left, times that of the anchors, is below every threshold. Partial scores are added up slice by slice, and
        a row goes as soon as what is left of it can't lift it over the threshold of any anchor.
        """
        anchors = anchors[:, self.order]
        left = _norms_left(anchors)
        # A little lower than the thresholds, so that rounding in the bounds costs no pair.
        floor = least - 1e-9 * (1 + left[:, 0] * self.left[:, 0].max(initial=0))
        indexed = (self.left[:, :-1] * left[:, :-1].max(axis=0, initial=0) >= floor.min()).sum(axis=1)
        rows = np.argsort(-indexed, kind="stable")
        rows = rows[indexed[rows] > 0]
        scores = np.zeros((len(anchors), len(rows)))
        may = np.ones(scores.shape, dtype=bool)
        for k in range(left.shape[1] - 1):
            # Rows with more slices stand first, so the postings of a slice are the first rows.
            postings = np.searchsorted(-indexed[rows], -k)
            if not postings:
                break
            part = slice(k * SLICE, (k + 1) * SLICE)
            scores[:, :postings] += anchors[:, part].astype(np.float64) @ self.vectors[rows[:postings], part].T.astype(np.float64)
            read = np.minimum(indexed[rows], k + 1)
            may = scores + left[:, read] * self.left[rows, read] >= floor[:, None]
            stay = may.any(axis=0)
            rows, scores, may = rows[stay], scores[:, stay], may[:, stay]
        at, row = np.nonzero(may)
        row = rows[row]
        parts = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(at), PAIRS_AT_ONCE)]
        exact = np.concatenate([np.empty(0, np.int64), *(np.einsum("ij,ij->i", anchors[at[p]], self.vectors[row[p]]) for p in parts)])
        found = exact >= least[at]
        at, row, exact = at[found], row[found], exact[found]
        best = np.lexsort((self.ids[row], -exact, at))
        return at[best], row[best], exact[best]


def whole_vectors(*columns: pd.Series) -> list[np.ndarray]:
    """Scaled and rounded vectors of each column as a matrix; shorter vectors end in zeros."""
    width = max(1, *(len(v) for c in columns for v in c))
    out = []
    for column in columns:
        rows = np.zeros((len(column), width), dtype=np.int64)
        lengths = column.str.len().to_numpy(dtype=np.int64)
        if len(column):
            rows[np.arange(width) < lengths[:, None]] = np.floor(SCALE * np.concatenate(column.to_numpy()).astype(np.float64))
        out.append(rows)
    return out


def _chunks(n: int) -> Iterator[np.ndarray]:
    for at in range(0, n, ANCHORS_AT_ONCE):
        yield np.arange(at, min(n, at + ANCHORS_AT_ONCE))


def nearest_of_label(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Each anchor's best other rows of its label. The threshold falls until an anchor has enough of them."""
    own, others = whole_vectors(anchors["vector"], rows["vector"])
    ids, out = rows["id"].to_numpy(), []
    by_label = rows.groupby("label").indices
    for label, members in anchors.groupby("label").indices.items():
        same = by_label.get(label, np.empty(0, np.int64))
        index = VectorIndex(ids[same], others[same])
        for chunk in _chunks(len(members)):
            open_ = members[chunk]
            for level in POSITIVE_LEVELS:
                highest = np.sqrt(np.square(own[open_].astype(np.float64)).sum(axis=1)) * index.left[:, 0].max(initial=0)
                least = np.full(len(open_), -np.inf) if np.isinf(level) else level * highest
                at, row, score = index.above(own[open_], least)
                anchor = anchors["id"].to_numpy()[open_[at]]
                found = pd.DataFrame({"at": at, "anchor": anchor, "positive": index.ids[row], "positive_score": score})
                best = found[found["anchor"] != found["positive"]].groupby("at").head(POSITIVES)
                full = np.bincount(best["at"], minlength=len(open_)) >= POSITIVES
                done = full | np.isinf(level)
                out.append(best[done[best["at"]]].drop(columns="at"))
                open_ = open_[~done]
                if not len(open_):
                    break
    return pd.concat([pd.DataFrame({"anchor": [], "positive": [], "positive_score": []}, dtype=np.int64), *out])


def negatives_in_windows(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """For each anchor and positive the best rows of other labels within the positive's window of scores.

    The threshold of an anchor falls until all its windows are full or read to their lower end.
    """
    own, others = whole_vectors(anchors["vector"], rows["vector"])
    index, labels = VectorIndex(rows["id"].to_numpy(), others), rows["label"].to_numpy()
    out = []
    for chunk in _chunks(len(anchors)):
        windows = {i: [(w["positive"], w["positive_score"]) for w in anchors["positives"].iloc[i]] for i in chunk}
        for percent in NEGATIVE_LEVELS:
            open_ = np.array([i for i, left in windows.items() if left], dtype=np.int64)
            if not len(open_):
                break
            least = np.array([min(-(-percent * score // 100) for _, score in windows[i]) for i in open_])
            at, row, score = index.above(own[open_], least)
            differs = labels[row] != anchors["label"].to_numpy()[open_[at]]
            at, row, score = at[differs], row[differs], score[differs]
            cuts = np.searchsorted(at, np.arange(len(open_) + 1))
            for k, i in enumerate(open_):
                falling, found, left = -score[cuts[k] : cuts[k + 1]], index.ids[row[cuts[k] : cuts[k + 1]]], []
                for positive, top in windows[i]:
                    first = np.searchsorted(falling, -top)
                    last = min(first + NEGATIVES, np.searchsorted(falling, -(-(-LEAST_PERCENT * top // 100)), side="right"))
                    if last - first < NEGATIVES and percent > LEAST_PERCENT:
                        left.append((positive, top))
                    else:
                        out += [(anchors["id"].iloc[i], positive, found[n], top, -falling[n]) for n in range(first, last)]
                windows[i] = left
    return pd.DataFrame(out, columns=["anchor", "positive", "negative", "positive_score", "negative_score"])


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on every block of anchors beside every block of rows."""
    n_anchors, n_rows = (max(1, -(-n // BLOCK)) for n in sizes)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("i", "j")

    return dealt(anchors, "i", n_anchors, "j", n_rows).cogroup(dealt(rows, "j", n_rows, "i", n_anchors)).applyInPandas(work, schema)


def _first(df: DataFrame, keys: list[str], score: str, id_col: str, n: int) -> DataFrame:
    """The ``n`` best rows of every key, numbered in ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), id_col)
    return df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor`` holds.

    An anchor's positives are the five best other rows of its label. Each positive's negatives are the five best
    rows of other labels that score between 80 and 100 percent of it. Ties go to the smaller id. Rows without id,
    label or vector, or with a null or non-finite component, take no part. Of rows with one id the smallest label
    and vector count. Anchors without positives, and positives without negatives, give no rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    row = F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"))
    rows = stored(valid.groupBy(F.col(id_col).alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"), "vectors")
    anchors, rows = stored(rows.where("is_anchor").drop("is_anchor"), "anchors"), rows.drop("is_anchor")
    sizes = anchors.count(), rows.count()
    near = _meet(anchors, rows, sizes, nearest_of_label, "anchor long, positive long, positive_score long")
    near = _first(near, ["anchor"], "positive_score", "positive", POSITIVES)
    windows = near.groupBy("anchor").agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    anchors = anchors.join(stored(windows, "positives"), F.col("id") == F.col("anchor")).drop("anchor")
    schema = "anchor long, positive long, negative long, positive_score long, negative_score long"
    far = _meet(anchors, rows, sizes, negatives_in_windows, schema)
    return _first(far, ["anchor", "positive"], "negative_score", "negative", NEGATIVES).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), "positive_score", "negative_score",
    )


def hard_negative_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for each hundredth vector. Every seventh one first moves to the next of ten labels."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
