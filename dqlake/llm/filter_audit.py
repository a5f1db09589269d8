"""What each filter removes in every order of application, from the potential of the removal game."""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlake.llm.common import documents, text_of, words_of

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
#: Filters in bit order; the last one drops copies and depends on other rows.
FILTERS = "ABCDE"
ORDERS = list(permutations(range(len(FILTERS))))

STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails filter A (few words), B (few distinct words), C (capitals) and D (symbols)."""
    words = words_of(text)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def failure_patterns(docs: DataFrame, labels: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, pattern, n, good, toxic``: how many rows of each part fail exactly the filters whose bits are set.

    A row fails the last filter if a row of a smaller id has the same text, in any part. Copies are counted for
    each text and pattern before the shuffle, so a text that very many rows share is only a few rows there. A
    row repeated under its own id counts as a copy, and rows without an id come after those with one. An id with
    several labels is good or toxic if any of them says so.
    """
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(text_failures(F.col("_text")))), F.lit(0))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text_of(text_col).alias("_text"))
    rows = rows.select("_id", "part", F.unhex(F.sha2("_text", 256)).alias("_digest"), bits.alias("_bits"))
    marks = labels.groupBy(F.col(id_col).alias("_labelled")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("_good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("_toxic")
    )
    marked = rows.join(marks, F.col("_id") == F.col("_labelled"), "left")
    same = marked.groupBy("_digest", "_bits", "part", "_good", "_toxic").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    # One row of each text, that of the smallest id, is no copy. A text has few rows left here, whatever its copies.
    same = same.withColumn("_least", F.min("_first").over(Window.partitionBy("_digest")))
    original = F.col("_first").eqNullSafe(F.col("_least")).cast("long")
    rows_of = F.explode(F.array(F.struct(F.lit(0).alias("copy"), original.alias("n")), F.struct(F.lit(16).alias("copy"), (F.col("_n") - original).alias("n"))))
    split = same.select("part", "_bits", "_good", "_toxic", rows_of.alias("_rows")).where("_rows.n > 0")
    n = F.col("_rows.n")
    return split.groupBy("part", (F.col("_bits") + F.col("_rows.copy")).alias("pattern")).agg(
        F.sum(n).alias("n"),
        F.sum(F.when(F.col("_good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("_toxic"), n).otherwise(0)).alias("toxic"),
    )


def removal_game(patterns: list[int], weights: list[int]) -> list[int]:
    """What each coalition of filters removes: the weight of the rows that fail any of its members."""
    return [sum(w for p, w in zip(patterns, weights, strict=True) if p & coalition) for coalition in range(1 << len(FILTERS))]


def potentials(game: list[int]) -> list[int]:
    """The Hart-Mas-Colell potential of every coalition, times the number of orders, which makes it whole.

    A coalition's potential is its worth plus the potentials of the coalitions without one member, divided by
    its size. A member's Shapley value is the whole potential minus the potential without that member.
    """
    out = [0] * len(game)
    for coalition in range(1, len(game)):
        without = [out[coalition ^ 1 << i] for i in range(len(FILTERS)) if coalition >> i & 1]
        out[coalition] = (len(ORDERS) * game[coalition] + sum(without)) // len(without)
    return out


def _part_steps(rows: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its 32 patterns at most."""
    patterns = rows["pattern"].tolist()
    removed, good, toxic = (removal_game(patterns, rows[c].tolist()) for c in ("n", "good", "toxic"))
    total, everyone, whole = int(rows["n"].sum()), len(removed) - 1, potentials(removed)
    out = []
    for order in ORDERS:
        before = 0
        for step, i in enumerate(order, 1):
            own, after = 1 << i, before | 1 << i
            here = removed[after] - removed[before]
            out.append((
                rows["part"].iloc[0], "".join(FILTERS[k] for k in order), step, total - removed[after], here, removed[own] - here,
                removed[everyone] - removed[everyone ^ own], good[after] - good[before], toxic[after] - toxic[before], whole[everyone] - whole[everyone ^ own],
            ))
            before = after
    return pd.DataFrame(out, columns=[c.split()[0] for c in STEP_SCHEMA.split(",")])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per part, order of the filters and step: what is kept, removed and lost there.

    ``redundant`` fails the step's filter but was removed earlier, ``unique_fails`` fails no other filter, and
    ``shapley`` adds up what the filter removes over all orders. A null part is the empty one; a null text is
    empty; an empty table has no parts and so no rows.
    """
    return failure_patterns(docs, labels, part_col, id_col, text_col).groupBy("part").applyInPandas(_part_steps, STEP_SCHEMA)


def filter_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return audit_filters(documents(spark, base_dir), labels)
