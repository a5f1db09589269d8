"""Size-bounded shards by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, stored, text_of

SHARD_BYTES = 4 << 20
HASH_BITS = 60


def _prefix(bits: int) -> Column:
    return F.expr(f"shiftright(_hash, {HASH_BITS - bits})")


def _fits(limit: int) -> Column:
    """Whether a bucket needs no split, or can't be split: equal hashes stay together."""
    return (F.col("held") <= limit) | (F.col("keys") == 1)


def _sums(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("held").alias("held"), F.sum("keys").alias("keys"))


def shard(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``bytes``, ``shard`` (hash prefix as bits) and ``shard_bits`` (its length).

    Shards start as one, and only a shard above ``limit`` bytes splits, on the next bit of the hash. Repeated rows of one
    id and text share a hash and can't be parted, so a shard of one such document may exceed the limit, as may a
    single text longer than it.

    Bytes are summed once for long prefixes. The sums of all shorter ones follow from these, so the splits from the
    first bit on read no documents; only buckets that are still too large at the long prefix are summed again.
    """
    size = F.octet_length(text_of(text_col)).cast("long")
    mixed = F.shiftrightunsigned(F.xxhash64(F.col(id_col), text_of(text_col)), 64 - HASH_BITS)
    rows = stored(docs.select(F.col(id_col), size.alias("bytes"), mixed.alias("_hash")), "shard-rows")
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    long = min(HASH_BITS, (total // limit).bit_length() + 2)
    hashes = rows.groupBy("_hash").agg(F.sum("bytes").alias("held"), F.lit(1).alias("keys"))
    sums = stored(_sums(hashes, _prefix(long).alias("long_prefix")), "shard-sums")

    every = F.expr(f"transform(sequence(0, {long}), k -> struct(k AS shard_bits, shiftright(long_prefix, {long} - k) AS prefix))")
    tree = stored(_sums(sums.select("held", "keys", F.inline(every)), "shard_bits", "prefix").where(_fits(limit)).select("shard_bits", "prefix"), "shard-tree")
    # A long prefix belongs to the shortest one above it that fits.
    own = sums.select("long_prefix", F.inline(every)).join(tree, ["shard_bits", "prefix"])
    own = stored(own.groupBy("long_prefix").agg(F.min(F.struct("shard_bits", "prefix")).alias("place")), "shard-directory")
    placed = rows.withColumn("long_prefix", _prefix(long)).join(own, "long_prefix", "left")
    found = placed.where("place IS NOT NULL").select(id_col, "bytes", "place.*")

    open_ = stored(placed.where("place IS NULL").select(id_col, "bytes", "_hash"), "shard-open")
    left, bits, closed = open_, long, []
    while left.head(1):
        bits += 1
        hashes = left.groupBy("_hash").agg(F.sum("bytes").alias("held"), F.lit(1).alias("keys"))
        sums = stored(_sums(hashes, _prefix(bits).alias("prefix")).withColumn("fits", _fits(limit) | F.lit(bits == HASH_BITS)), "shard-sums")
        closed.append(sums.where("fits").select(F.lit(bits).alias("shard_bits"), "prefix"))
        left = stored(left.withColumn("prefix", _prefix(bits)).join(sums.where("NOT fits"), "prefix", "left_semi").select("bytes", "_hash"), "shard-left")
    if closed:
        deeper = F.expr(f"transform(sequence({long + 1}, {bits}), k -> struct(k AS shard_bits, shiftright(_hash, {HASH_BITS} - k) AS prefix))")
        rest = open_.select(id_col, "bytes", F.inline(deeper)).join(reduce(DataFrame.union, closed), ["shard_bits", "prefix"])
        found = found.union(rest.select(found.columns))
    name = F.when(F.col("shard_bits") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("shard_bits"), F.lit("0")))
    return found.select(id_col, "bytes", name.alias("shard"), "shard_bits")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents as one folder per shard below ``path``, which must not exist. A column ``shard`` is replaced."""
    rows = docs.drop("shard").withColumn("_row", F.xxhash64("doc_id", text_of()))
    placed = shard(rows, limit, id_col="_row").select("_row", "shard").distinct()
    rows.join(placed, "_row").drop("_row").repartition("shard").write.partitionBy("shard").parquet(path)


def sharding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return shard(documents(spark, base_dir))
