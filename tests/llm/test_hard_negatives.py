"""Mined negatives against a plain comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqlake.llm import hard_negatives
from dqlake.llm.hard_negatives import VectorIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int"


def _by_hand(rows):
    valid = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, label in valid:
        if anchor % 4:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in valid if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:5], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(4, 40))
    out = []
    for i in range(300):
        v = middles[i % 4] * 0.2 + draw.normal(size=40) * 0.15
        out.append((i, (out[i - 9][1] if i % 10 == 9 else v.tolist()), int(draw.integers(0, 3))))
    out += [(300, None, 1), (301, [None] * 40, 1), (304, [math.nan] * 40, 1), (308, [math.inf] * 40, 1), (312, [0.5] * 40, None)]
    return out + [(316, [], 1), (320, [1.0], 2), (324, [-0.3] * 40, 9), (328, [0.0] * 40, 2)]


@pytest.mark.parametrize("block", [1 << 15, 50])
def test_equals_a_comparison_of_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 4 == 0).collect()]
    want = _by_hand(rows)
    assert set(got) == want
    assert len(got) == len(want) > 500


def test_no_rows_and_repeated_rows(spark, rows):
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows[:60]], SCHEMA)
    assert mine_hard_negatives(table.where("false"), F.col("vec_id") % 4 == 0).count() == 0
    got = {tuple(r) for r in mine_hard_negatives(table.union(table), F.col("vec_id") % 4 == 0).collect()}
    assert got == _by_hand(rows[:60])


@pytest.mark.parametrize("least", [-np.inf, 0, 2_000, 40_000, 10**9])
def test_index_finds_every_pair_above_the_threshold(least):
    draw = np.random.default_rng(1)
    spread = 1 / np.arange(1, 71)
    vectors = np.floor(256 * draw.normal(size=(500, 70)) * spread).astype(np.int64)
    at, row, score = VectorIndex(np.arange(500), vectors).above(vectors[:30], np.full(30, least))
    full = vectors[:30] @ vectors.T
    assert set(zip(at.tolist(), row.tolist(), score.tolist())) == {(a, b, full[a, b]) for a, b in np.argwhere(full >= least).tolist()}
