"""Columns that refer to each other, found from the values they share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _values(df: DataFrame, table: str) -> DataFrame:
    """How often each text or whole-number column holds each non-null value: (kind, value, place, n)."""
    cells = [
        F.struct(
            F.lit("text" if isinstance(f.dataType, T.StringType) else "number").alias("kind"),
            F.col(f"`{f.name}`").cast("string").alias("value"),
            F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column")).alias("place"),
        )
        for f in df.schema.fields
        if isinstance(f.dataType, (T.StringType, *WHOLE_NUMBERS))
    ]
    rows = df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())
    return rows.groupBy("kind", "value", "place").agg(F.count("*").alias("n"))


def suggest_references(tables: dict[str, DataFrame], percent: int = 90) -> DataFrame:
    """Ordered pairs of columns where at least ``percent`` of the child's values occur in the parent.

    Every value is brought together once with the columns that hold it, at most as many as the tables have
    columns, so no two columns are joined and a frequent value is one row per column.
    """
    held = reduce(DataFrame.unionByName, [_values(df, t) for t, df in tables.items() if df.columns])
    by_value = held.groupBy("kind", "value").agg(F.collect_list(F.struct("place", "n")).alias("holders"))
    # A column paired with itself carries its totals.
    pairs = by_value.select(F.explode("holders").alias("child"), "holders").select("child", F.explode("holders").alias("parent"))
    shared = pairs.groupBy(F.col("child.place").alias("child"), F.col("parent.place").alias("parent")).agg(
        F.sum("child.n").alias("valid"), F.count("*").alias("common")
    )
    # One row for each pair of columns, whatever the number of table rows.
    totals = shared.where(F.col("child") == F.col("parent")).select(
        F.col("child").alias("place"), F.col("valid").alias("rows"), F.col("common").alias("distinct"))
    child, parent = totals.alias("c"), totals.alias("p")
    found = shared.where(F.col("child") != F.col("parent")).join(child, F.col("child") == F.col("c.place"))
    found = found.join(parent, F.col("parent") == F.col("p.place"))
    return found.where(F.col("valid") * 100 >= F.col("c.rows") * percent).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        F.col("c.rows").alias("required"), "valid",
        (F.col("c.distinct") - F.col("common")).alias("orphan_values"), F.col("p.distinct").alias("parent_values"),
    )
