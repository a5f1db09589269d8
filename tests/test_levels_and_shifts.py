"""Levels of a series and shifts of a distribution against plain versions. All numbers are made up for the tests."""

import random
from datetime import datetime
from itertools import combinations
from statistics import median

import pytest

from dqlake.operators.levels import level_rows, levels


def _by_hand(series, shortest, penalty):
    n, found = len(series), []
    for k in range(n // shortest or 1):
        for cuts in combinations(range(1, n), k):
            starts = (0, *cuts)
            parts = [series[a:b] for a, b in zip(starts, (*cuts, n), strict=True)]
            if k == 0 or min(map(len, parts)) >= shortest:
                cost = sum(sum(abs(x - median(p)) for x in p) for p in parts) + penalty * k
                found.append((round(cost, 7), k, starts))
    return list(min(found)[2])


@pytest.mark.parametrize("seed", range(40))
def test_levels_cost_least(seed):
    draw = random.Random(seed)
    level, series = 5, []
    for _ in range(draw.randrange(1, 19)):
        level = draw.choice([level, level, level, draw.randrange(10)])
        series.append((level + draw.choice([0, 0, 0, -2, 3])) / 8)
    assert levels(series, 3, 0.25) == _by_hand(series, 3, 0.25)


def test_lasting_changes_start_levels_and_single_bad_runs_do_not():
    assert level_rows([0.9] * 20 + [0.1] + [0.9] * 20, 5, 0.2) == [(0, 41, 0.9)]
    assert level_rows([0.9] * 20 + [0.5] * 8 + [0.9] * 2_000, 5, 0.2) == [(0, 20, 0.9), (20, 8, 0.5), (28, 2_000, 0.9)]
    assert levels([], 5, 0.2) == []


def _distance(a, b):
    greatest, i, j = 0.0, 0, 0
    for v in sorted({*a, *b}):
        while i < len(a) and a[i] <= v:
            i += 1
        while j < len(b) and b[j] <= v:
            j += 1
        greatest = max(greatest, abs(i / len(a) - j / len(b)))
    return greatest
