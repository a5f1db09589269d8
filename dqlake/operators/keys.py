"""The smallest sets of columns that identify the rows of a table."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlake.session import run_dir

#: Registers of a distinct-count sketch; the relative error of an estimate is about 1.6%.
SKETCH_BITS = 12
#: A set is ruled out by its estimate only below this share of what it needs, six times the error.
MARGIN = 0.9


def _coded_rows(df: DataFrame) -> DataFrame:
    """The distinct rows, each value as a 64-bit hash: a narrow table whatever the columns hold.

    Text is never shuffled again after this. Two values of a column differ in their hashes but for a chance of one
    in 2 to the 64th for each pair.
    """
    codes = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias(f"c{i}") for i, c in enumerate(df.columns)]
    path = run_dir(df.sparkSession, "coded_rows")
    df.select(*codes).distinct().write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _key(columns: tuple[int, ...]) -> Column:
    """A hash of the values in the columns, null where one of them is."""
    whole = reduce(Column.__and__, [F.col(f"c{i}").isNotNull() for i in columns])
    return F.when(whole, F.xxhash64(*(F.col(f"c{i}") for i in columns)))


def _identified(coded: DataFrame, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """How many rows each set identifies: one grouped count for all sets."""
    cells = F.array(*(F.struct(F.lit(i).alias("set"), _key(s).alias("key")) for i, s in enumerate(sets)))
    keys = coded.select(F.inline(cells)).where(F.col("key").isNotNull()).groupBy("set", "key").agg(F.count("*").alias("n"))
    found = dict(keys.where("n = 1").groupBy("set").agg(F.count("*")).collect())
    return {s: found.get(i, 0) for i, s in enumerate(sets)}


def identifying_sets(df: DataFrame, percent: int = 99, most: int = 3) -> list[tuple[list[str], int, int]]:
    """``(columns, distinct rows, identified rows)`` of every minimal set of up to ``most`` columns.

    A set identifies a row if its values there are all non-null and no other distinct row has them; it counts if it
    does so for ``percent`` of the distinct rows. The search climbs from single columns to larger sets and leaves out

    * supersets of a set already found, as they aren't minimal,
    * sets with a column that is null too often, and
    * sets that have too few distinct values by a sketch of fixed size, built for all sets of a level in one scan.

    Only the sets that remain are counted exactly.
    """
    coded = _coded_rows(df)
    totals = coded.agg(F.count("*"), *(F.count(c) for c in coded.columns)).first()
    rows, usable = totals[0], [i for i, n in enumerate(totals[1:]) if n * 100 >= totals[0] * percent]
    found: dict[tuple[int, ...], int] = {}
    for size in range(1, most + 1) if rows else ():
        sets = [s for s in combinations(usable, size) if not any(set(f) <= set(s) for f in found)]
        if not sets:
            break
        estimates = coded.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(_key(s), SKETCH_BITS)).alias(f"s{i}") for i, s in enumerate(sets))).first()
        likely = [s for s, n in zip(sets, estimates, strict=True) if n * 100 >= rows * percent * MARGIN]
        if likely:
            found |= {s: n for s, n in _identified(coded, likely).items() if n * 100 >= rows * percent}
    return [([df.columns[i] for i in s], rows, n) for s, n in found.items()]
