"""Filters of fixed size that tell which rows may hold one of very many keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key filter has this many rows of 64 bits at most, whatever the number of keys.
FILTER_SLOT_BITS = 18


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - FILTER_SLOT_BITS).cast("int")


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A bit per hashed key, in at most ``2 ** FILTER_SLOT_BITS`` rows.

    ``might_hold`` is true for every key in ``keys`` and for a few others; with very many keys it lets all
    through, so callers use it only to skip work and decide on exact keys afterwards.
    """
    bits = keys.select(F.col(key).alias("_filter_key"))
    return bits.groupBy(_slot(F.col("_filter_key")).alias("_filter_slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_filter_key & 63L as int))")).alias("_filter_bits")
    )


def might_hold(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``keys`` (from ``key_filter``) may hold the row's ``key``."""
    marked = df.join(F.broadcast(keys), _slot(F.col(key)) == F.col("_filter_slot"), "left")
    hit = F.expr(f"coalesce(_filter_bits & shiftleft(1L, cast(`{key}` & 63L as int)), 0L) != 0L")
    return marked.withColumn(flag, hit).drop("_filter_slot", "_filter_bits")
