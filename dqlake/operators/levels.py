"""Lasting levels of a series of numbers."""

from __future__ import annotations

from bisect import insort
from statistics import median

#: Costs closer than this are equal.
TIE = 1e-9


class _Level:
    """Numbers that arrive one by one, and the sum of their absolute differences from their median."""

    def __init__(self) -> None:
        self.numbers: list[float] = []
        self.cost = 0.0

    def add(self, x: float) -> None:
        """A new number adds its distance from the middle of the others; the median of the rest can move at no cost."""
        n = len(self.numbers)
        if n:
            low, high = self.numbers[(n - 1) // 2], self.numbers[n // 2]
            self.cost += max(low - x, x - high, 0.0)
        insort(self.numbers, x)


def levels(series: list[float], shortest: int, penalty: float) -> list[int]:
    """Where the levels of a series start, by position.

    Of all ways to cut the series into levels of at least ``shortest`` numbers, this one has the least sum of absolute
    differences from each level's median plus ``penalty`` for each level after the first. Of equal costs, fewer levels
    win, then the earlier first start that differs. A series too short for two levels is one.

    The best cuts of every beginning of the series are built from those of shorter ones. A start is given up once a
    later cut is cheaper for good, so long series of few levels take little more than one pass.
    """
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (-penalty, 0, ())}
    open_ = {0: _Level()}
    leaving: dict[int, list[int]] = {}
    for end, x in enumerate(series, 1):
        for start in leaving.pop(end, ()):
            open_.pop(start, None)
        found = None
        for start, level in open_.items():
            level.add(x)
            if end - start < shortest:
                continue
            cost, count, starts = best[start]
            here = (cost + level.cost + penalty, count + 1, (*starts, start))
            if found is None or here[0] < found[0] - TIE or (here[0] <= found[0] + TIE and here[1:] < found[1:]):
                found = here
        if found is None:
            continue
        best[end] = found
        for start, level in open_.items():
            if best[start][0] + level.cost > found[0] + 1e-6:
                leaving.setdefault(end + shortest, []).append(start)
        open_[end] = _Level()
    return list(best[len(series)][2]) if len(series) in best else [0] * bool(series)


def level_rows(series: list[float], shortest: int, penalty: float) -> list[tuple[int, int, float]]:
    """``(start, length, median)`` of each level."""
    starts = levels(series, shortest, penalty)
    return [(a, b - a, float(median(series[a:b]))) for a, b in zip(starts, [*starts[1:], len(series)], strict=True)]
