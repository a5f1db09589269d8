"""Differences between two copies of a table, row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlake.operators.key_filters import key_filter, might_hold
from dqlake.session import run_dir

#: Keys in a range whose rows share a digest.
RANGE = 1024


def _hashed(df: DataFrame, key: str, columns: list[str], sign: int) -> DataFrame:
    """Key, side and a hash of every value; null differs from every value."""
    hashes = [F.shiftrightunsigned(F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")), 8).alias(f"h{i}") for i, c in enumerate(columns)]
    return df.select(F.col(f"`{key}`").alias("row_key"), F.lit(sign).alias("side"), *hashes)


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _total(c: Column) -> Column:
    return F.sum(c.cast("decimal(38,0)"))


def diff_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``row_key, change, source_rows, copy_rows, changed_columns`` of every key whose rows differ.

    ``change`` is 'removed' (none in the copy), 'added' (none in the source) or 'changed'. ``changed_columns`` names,
    in table order, the columns whose values differ; it is empty if only the number of rows does, and null unless
    the rows are 'changed'. Where a key has several rows, a column differs if its values or their shares do.
    ``key`` is a column of whole numbers; a null key counts as a key of its own. Columns that only one side has are
    not compared.

    Both tables are first summed up in one digest for each range of keys, then in one for each key of the ranges whose
    digests differ. Values are compared only for the keys that still differ; a filter keeps nearly all others from
    being shuffled for it.
    """
    columns = [c for c in source.columns if c != key and c in copy.columns]
    both = _hashed(source, key, columns, 1).unionByName(_hashed(copy, key, columns, -1))
    place = F.coalesce(F.floor(F.col("row_key") / RANGE), F.lit(-1)).cast("long")
    row = F.xxhash64("row_key", *(f"h{i}" for i in range(len(columns))))
    digests = both.groupBy(place.alias("range")).agg(_total(row * F.col("side")).alias("digest"), F.sum("side").alias("more"))
    ranges = _saved(digests.where("digest != 0 OR more != 0").select("range"), "row_diff_ranges")

    keys = both.select("row_key", "side", row.alias("row"), place.alias("range")).join(ranges, "range", "left_semi").groupBy("row_key").agg(
        F.count_if(F.col("side") == 1).alias("source_rows"), F.count_if(F.col("side") == -1).alias("copy_rows"),
        _total(F.col("row") * F.col("side")).alias("digest"),
    )
    keys = _saved(keys.where("digest != 0 OR source_rows != copy_rows").drop("digest"), "row_diff_keys")
    changed = keys.where("source_rows > 0 AND copy_rows > 0")

    def on(side: int, value: Column) -> Column:
        return F.coalesce(_total(F.when(F.col("side") == side, value)), F.lit(0))

    sums = {f"{name}{i}": on(side, F.col(f"h{i}")) for name, side in (("s", 1), ("c", -1)) for i in range(len(columns))}
    hashed = both.withColumn("hash", F.xxhash64("row_key"))
    near = might_hold(hashed, "hash", key_filter(changed.select(F.xxhash64("row_key").alias("hash")), "hash"), "near").where("near")
    values = near.groupBy("row_key").agg(*(c.alias(n) for n, c in sums.items())).withColumnRenamed("row_key", "value_key")
    rows = keys.join(values, F.col("row_key").eqNullSafe(F.col("value_key")), "left")
    # Equal means of the hashes, compared without a division.
    differs = [F.col(f"s{i}") * F.col("copy_rows") != F.col(f"c{i}") * F.col("source_rows") for i in range(len(columns))]
    names = F.array_compact(F.array(*(F.when(d, F.lit(c)) for d, c in zip(differs, columns, strict=True)), F.lit(None).cast("string")))
    change = F.when(F.col("copy_rows") == 0, "removed").when(F.col("source_rows") == 0, "added").otherwise("changed")
    return rows.select("row_key", change.alias("change"), "source_rows", "copy_rows", F.when(change == "changed", names).alias("changed_columns"))


def diff_tables(source: dict[str, DataFrame], copy: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``diff_rows`` of every table in ``keys``, which names its key column."""
    parts = [diff_rows(source[t], copy[t], key).select(F.lit(t).alias("table_name"), "*") for t, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)
