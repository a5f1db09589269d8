"""Exact de-duplication by progressive refinement: length, then a hash of the beginning, then a full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, stored, text_of
from dqlake.operators.key_filters import key_filter, might_hold

#: Characters that the second test looks at.
PREFIX_CHARS = 200


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions.

    Texts are equal when their bytes are; a null text equals an empty one. Of equal texts the row with the
    largest id stays. Each test runs only on rows that the one before left in a group of two or more: rows
    alone in their length are never hashed, and only rows that share length and beginning are hashed whole.
    The surviving keys travel as a filter of fixed size, so no text is shuffled. Repeated rows of one id
    share a verdict; rows without an id count in their group and stay only where the whole group has none.
    """
    carry = carry or {}
    text = text_of(text_col)
    rows = docs.select(
        F.col(id_col).alias("_id"), text.alias("_text"), *(c.alias(f"_c_{k}") for k, c in carry.items())
    ).withColumn("_length", F.xxhash64(F.octet_length("_text")))

    def repeated(df: DataFrame, key: str) -> DataFrame:
        return key_filter(df.groupBy(key).count().where("count > 1"), key)

    lengths = stored(repeated(rows.select("_length"), "_length"), "exact-lengths")
    rows = might_hold(rows, "_length", lengths, "_same_length")
    prefix = F.xxhash64("_length", F.substring("_text", 1, PREFIX_CHARS))
    rows = rows.withColumn("_start", F.when(F.col("_same_length"), prefix))
    starts = stored(repeated(rows.where("_same_length").select("_start"), "_start"), "exact-starts")
    rows = might_hold(rows, "_start", starts, "_same_start")
    # Rows that are alone get a key of their own, so that the join below spreads them.
    own = F.concat(F.lit("only "), F.coalesce(F.col("_id").cast("string"), F.col("_length").cast("string")))
    rows = rows.withColumn("_full", F.when(F.col("_same_start"), F.sha2("_text", 256)))
    rows = rows.select("_id", *(f"_c_{k}" for k in carry), "_full", F.coalesce("_full", own).alias("_key"))
    rows = stored(rows, "exact-rows")
    groups = rows.where("_full is not null").groupBy(F.col("_full").alias("_group"))
    groups = stored(groups.agg(F.max("_id").alias("_keep"), F.count("*").alias("_size")).where("_size > 1"), "exact-groups")
    found = rows.join(groups, F.col("_key") == F.col("_group"), "left")
    keep = F.when(F.col("_group").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return found.select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        *(F.col(f"_c_{k}").alias(k) for k in carry),
    )


def exact_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stands for each one, with the digest of every text."""
    return exact_duplicates(documents(spark, base_dir), carry={"text_sha256": F.sha2(text_of(), 256)})
