"""Sequences of states that many keys pass through."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlake.session import run_dir


def state_paths(df: DataFrame, key: str, state: str, order: list[str]) -> DataFrame:
    """``path, keys``: every different path of states and the number of keys that take it.

    A path is the states of a key's distinct rows in ``order``; equal neighbours count once. Rows without a state or
    without the first column of ``order`` are left out.
    """
    steps = df.where(F.col(state).isNotNull() & F.col(order[0]).isNotNull()).select(key, *order, F.col(state).alias("_state"))
    line = F.sort_array(F.collect_set(F.struct(*order, "_state")))
    path = F.transform("_line", lambda s: s["_state"])
    moved = F.filter(path, lambda s, i: (i == 0) | (s != F.get(path, i - 1)))
    return steps.groupBy(key).agg(line.alias("_line")).groupBy(moved.alias("path")).agg(F.count("*").alias("keys"))


def _extended(rows: DataFrame) -> DataFrame:
    """Each row's sequence with every state that follows it in the path.

    ``reached`` is the earliest place where the sequence ends, ``direct`` the places where it ends with nothing between.
    """
    later = F.slice("path", F.col("reached") + 1, F.size("path"))
    rows = rows.withColumn("next", F.explode(F.array_distinct(later)))

    def follows(place: Column) -> Column:
        return F.get("path", place) == F.col("next")  # places count from 1, so this is the next one

    return rows.select(
        F.concat("sequence", F.array("next")).alias("sequence"), "path", "keys",
        (F.col("reached") + F.array_position(later, F.col("next"))).cast("int").alias("reached"),
        F.transform(F.filter("direct", follows), lambda place: place + 1).alias("direct"),
    )


def frequent_sequences(paths: DataFrame, least: int) -> DataFrame:
    """``sequence, keys, direct`` of every sequence of two or more states that the paths of ``least`` keys hold.

    Others may lie between the states; ``direct`` counts the keys where nothing does. A longer sequence can't be more
    frequent than its beginning, so each step extends only the frequent ones, by the states that follow them in
    a path. Equal paths are one row. Every step is written before the next one reads it.
    """
    spark, out = paths.sparkSession, run_dir(paths.sparkSession, "frequent_sequences")
    paths.write.parquet(f"{out}/paths")
    paths = spark.read.parquet(f"{out}/paths")
    everywhere = F.sequence(F.lit(0), F.size("path"))
    rows = paths.select(F.array().cast("array<string>").alias("sequence"), "path", "keys", F.lit(0).alias("reached"), everywhere.alias("direct"))
    found: list[DataFrame] = []
    while True:
        step = f"{out}/length_{len(found) + 1}"
        _extended(rows).write.parquet(f"{step}/rows")
        rows = spark.read.parquet(f"{step}/rows")
        counted = rows.groupBy("sequence").agg(F.sum("keys").alias("keys"), F.sum(F.when(F.size("direct") > 0, F.col("keys")).otherwise(0)).alias("direct"))
        counted.where(F.col("keys") >= least).write.parquet(f"{step}/found")
        found.append(spark.read.parquet(f"{step}/found"))
        if found[-1].isEmpty():
            return reduce(DataFrame.union, found[1:] or found)
        rows = rows.join(found[-1].select("sequence"), "sequence", "left_semi")
