"""Fuzzy line de-duplication: MinHash bands find candidate lines, exact Jaccard similarity confirms them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, settled, stored, text_of
from dqlake.llm.components import connected_components
from dqlake.llm.near_dup import deal_in_blocks, linked
from dqlake.llm.word_hashing import mixed
from dqlake.operators.key_filters import key_filter, might_hold

#: Characters in a shingle; one begins at every character of a line. A shorter line is its own only shingle.
SHINGLE_CHARS = 5
PERCENT = 80
#: Lines with equal minima in all rows of a band meet. At similarity 0.8 that happens with probability 0.996.
BANDS, BAND_ROWS = 14, 5
#: Characters of the lines that one task compares at once; larger buckets are compared block against block.
BLOCK_CHARS = 2_000_000
#: Characters whose shingles are hashed at once; a longer line is hashed whole.
BATCH_CHARS = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Each odd factor orders the hashes in another way.
_FACTORS = (mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def line_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of all lines, in order, and how many each line has."""
    pad = "\0" * (SHINGLE_CHARS - 1)
    letters = np.frombuffer((pad.join(lines) + pad).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    chars = np.array([len(line) for line in lines], dtype=np.int64)
    counts = np.maximum(chars - len(pad), 1)
    begins = np.cumsum(chars + len(pad)) - chars - len(pad)
    rolled = letters[: len(letters) - len(pad)].copy()
    for k in range(1, SHINGLE_CHARS):
        rolled *= _BASE
        rolled += letters[k : len(letters) - len(pad) + k]
    edge = np.zeros(len(letters) + 1, dtype=np.int8)
    edge[begins] += 1
    edge[begins + counts] -= 1
    return mixed(rolled[np.cumsum(edge[: len(rolled)], dtype=np.int8).astype(bool)]), counts


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Keys and texts of different lines, about ``BATCH_CHARS`` characters at once."""
    for frame in frames:
        frame = frame.drop_duplicates("key")
        part = frame["line"].str.len().cumsum() // BATCH_CHARS
        for _, rows in frame.groupby(part.to_numpy()):
            yield rows["key"].to_numpy(), rows["line"].tolist()


def _banded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each band of each line."""
    for keys, lines in _batches(frames):
        hashes, counts = line_shingles(lines)
        high, begins = (hashes >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
        for band, factors in enumerate(_FACTORS.reshape(BANDS, BAND_ROWS)):
            signed = np.full(len(keys), np.uint64(band))
            for factor in factors:
                signed = mixed(signed * _BASE + np.minimum.reduceat(high * factor, begins))
            yield pd.DataFrame({"key": keys, "band": signed.view(np.int64)})


def _links(task: pd.DataFrame) -> pd.DataFrame:
    """Tie each line to the first one of its bucket that it reaches through similar lines."""
    task = task.sort_values(["group", "doc"], ignore_index=True)
    texts = task.drop_duplicates("doc")
    hashes, counts = line_shingles(texts["line"].tolist())
    sets = dict(zip(texts["doc"], map(np.unique, np.split(hashes, np.cumsum(counts)[:-1])), strict=True))
    keys = task["doc"].to_numpy()
    cuts = np.flatnonzero(np.diff(task["group"].to_numpy())) + 1
    first = [a + linked([sets[k] for k in keys[a:b]], PERCENT) for a, b in zip([0, *cuts], [*cuts, len(task)], strict=True)]
    found = pd.DataFrame({"a": keys, "b": keys[np.concatenate(first)]})
    return found[found["a"] != found["b"]].drop_duplicates()


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that has a word: its document, place and the key of its exact text."""
    text = text_of(text_col)
    rows = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row")).alias("doc"),
        F.posexplode(F.split(text, "\n")).alias("line_no", "line"),
    )
    return rows.where(F.col("line").rlike(r"\S")).withColumn("key", F.xxhash64("line"))


def similar_lines(lines: DataFrame) -> DataFrame:
    """``key`` and ``component`` of every line text that has a similar one, from rows with ``key`` and ``line``.

    Lines are similar where their shingle sets have a Jaccard similarity of 0.8 or more. In every bucket each pair
    of lines is compared unless links already join the two, so a chain of similar lines is one component.
    """
    texts = lines.select("key", "line")
    banded = stored(texts.mapInPandas(_banded, "key long, band long"), "line-bands")
    shared = banded.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high")
    shared = stored(shared.select(F.col("band").alias("bucket")), "line-buckets")
    members = might_hold(banded, "band", key_filter(shared, "bucket"), "_near").where("_near")
    members = stored(members.join(shared, F.col("band") == F.col("bucket"), "left_semi").distinct(), "line-members")
    # Buckets with the same lines, of which similar lines have many, become one.
    mark = F.pmod(F.xxhash64("key"), F.lit(1 << 40))
    same = members.groupBy(F.col("band").alias("bucket")).agg(F.xxhash64(F.count("*"), F.sum(mark), F.min("key")).alias("group"))
    same = stored(same.groupBy("group").agg(F.min("bucket").alias("bucket")), "line-groups")
    members = members.join(same, F.col("band") == F.col("bucket")).select("group", "key")
    texts = might_hold(texts, "key", key_filter(members, "key"), "_near").where("_near")
    texts = stored(texts.groupBy(F.col("key").alias("id")).agg(F.min("line").alias("line")), "line-texts")
    sizes = texts.select("id", F.length("line").alias("weight"))
    sized = members.join(sizes, F.col("key") == F.col("id")).select("group", F.col("key").alias("doc"), "weight")
    dealt = deal_in_blocks(stored(sized, "line-sizes"), BLOCK_CHARS, "line-group-sizes")
    met = dealt.join(texts, F.col("doc") == F.col("id")).select("task", "i", "j", "group", "doc", "line")
    links = stored(met.groupBy("task", "i", "j").applyInPandas(_links, "a long, b long"), "line-links")
    return connected_components(links).withColumnRenamed("node", "key")


def _repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_row, _drops``: the numbers of the lines that each text loses."""
    lines = _lines(docs, id_col, text_col)
    alike = similar_lines(lines).withColumnRenamed("key", "similar")
    places = lines.select("doc", "line_no", "key").join(alike, F.col("key") == F.col("similar"), "left")
    places = stored(places.select("doc", "line_no", F.coalesce("component", "key").alias("component")), "line-places")
    first = places.groupBy("component").agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select(F.col("component").alias("repeated"), "first"), "line-firsts")
    later = places.join(first, F.col("component") == F.col("repeated")).where(F.struct("doc", "line_no") != F.col("first"))
    return later.groupBy(F.col("doc.row").alias("_row")).agg(F.collect_set("line_no").alias("_drops"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first line of every group of similar lines, in all columns they came with.

    The first line is the one in the smallest id, then the smallest line number. Lines without a word stay.
    ``lines_dropped`` counts what a text lost and replaces a column of that name; a text that loses all its lines stays
    as an empty one. Repeated rows of one id and text are one document and lose the same lines. A null text becomes
    empty.
    """
    drops = settled(docs.sparkSession, "line-drops", lambda: _repeated_lines(docs, id_col, text_col))
    rows = docs.drop("lines_dropped").withColumn("_key", F.xxhash64(F.col(id_col), text_of(text_col)))
    rows = rows.join(drops, F.col("_key") == F.col("_row"), "left").drop("_key", "_row")
    rows = rows.withColumn("_lines", F.split(text_of(text_col), "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops")
    kept = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    return rows.withColumns({
        text_col: F.when(F.col("_drops").isNull(), text_of(text_col)).otherwise(kept),
        "lines_dropped": F.coalesce(F.array_size("_drops"), F.lit(0)).cast("long"),
    }).drop("_lines", "_drops")


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without repeated or nearly repeated lines."""
    return dedup_lines(documents(spark, base_dir).select("doc_id", "text"))
