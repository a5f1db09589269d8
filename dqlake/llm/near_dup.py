"""Exact n-gram Jaccard join with PartEnum signatures, and the groups of documents that its links form."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlake.llm.common import documents, settled, stored, text_of
from dqlake.llm.components import connected_components
from dqlake.llm.word_hashing import mixed, word_hashes
from dqlake.operators.key_filters import key_filter, might_hold

#: Shingles that one task compares at once; larger groups are compared block against block.
BLOCK_SHINGLES = 2_000_000
#: Sets whose sketches one task compares at once.
BLOCK_SETS = 20_000
#: Below this size sets are cut into groups of three parts, any two of which may match; above it, whole parts must.
SMALL_SET = 64
BATCH_TEXTS = 512


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's sorted set of hashed word n-grams; a shorter text has its whole sequence as the only one."""
    hashes, counts = word_hashes(texts)
    sets, at = [], 0
    for n in counts.tolist():
        own = hashes[at : at + n]
        at += n
        width = min(words, n)
        rolled = np.full(max(0, n - width + 1) if n else 0, np.uint64(width))
        for k in range(width):
            rolled = mixed(rolled ^ own[k : k + len(rolled)])
        sets.append(np.unique(rolled))
    return sets


def _signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one whenever their similarity reaches ``percent``.

    Similar sets lie in the same size band or in neighbouring ones, so each set signs for its band and the next.
    In a band, similar sets differ in ``most`` shingles at most. The hash range is cut into more groups than
    these differences can spoil: in some group at most ``spoilt`` parts differ, and the others make an equal key.
    ``spare`` further groups allow keys of thin parts, which many unrelated texts share, to be left out. Keys are
    ranked by what they are made of alone, so two sets never leave out all that they share.
    """
    limit = percent / 100
    band = int(math.log(len(own)) / -math.log(limit) + 1e-9)
    keys = []
    for tag in (band, band + 1):
        top = math.ceil(limit ** -(tag + 1)) + 1
        most = int(2 * top * (1 - limit) / (1 + limit) + 1e-9)
        spoilt = int(top <= SMALL_SET)
        parts = 3 if spoilt else 1
        enough = most // (spoilt + 1) + 1
        spare = enough // 6 + 1 if most else 0
        groups = enough + spare
        edges = np.arange(groups * parts, dtype=np.float64) * (2.0**64 / (groups * parts))
        cuts = np.append(np.searchsorted(own, edges.astype(np.uint64)), len(own))
        sums = np.append(np.uint64(0), np.cumsum(mixed(own + np.uint64(1))))
        part = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(groups, parts)
        held = np.diff(cuts).reshape(groups, parts)
        if spoilt:
            part, held = part.sum(axis=1, keepdims=True) - part, held.sum(axis=1, keepdims=True) - held
        names = np.arange(groups * parts, dtype=np.uint64).reshape(groups, parts) + np.uint64(tag << 40)
        signed = mixed(part ^ mixed(names))
        rank = (held.astype(np.uint64) << np.uint64(40)) | (signed >> np.uint64(24))
        keys.append(signed[rank >= np.partition(rank.min(axis=1), spare)[spare]])
    return np.concatenate(keys)


def parity_sketch(own: np.ndarray) -> bytes:
    """Whether each of ``M`` slots holds an odd number of the set's hashes, ``M`` a power of two above the set's size.

    A shingle that only one of two sets has changes one bit, so the bits that differ never outnumber the shingles
    that do. Halves folded by XOR make the sketch of half as many slots.
    """
    slots = 1 << max(6, len(own).bit_length() + 1)
    odd = np.bincount((own & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def maybe_linked(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set the index of the first one that it may reach; sets are parted only where their sketches rule a link out."""
    width = min(map(len, sketches))
    bits = np.empty((len(sketches), width), dtype=np.uint8)
    for i, sketch in enumerate(sketches):
        bits[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint8).reshape(-1, width), axis=0)
    bits = bits.view(np.uint64)
    label, open_ = np.full(len(sizes), -1), np.arange(len(sizes))
    while len(open_):
        start, open_ = open_[0], open_[1:]
        label[start], queue = start, [start]
        while queue and len(open_):
            at = queue.pop()
            apart = np.bitwise_count(bits[open_] ^ bits[at]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (sizes[open_] + sizes[at]) * (100 - percent)
            label[open_[near]] = start
            queue.extend(open_[near].tolist())
            open_ = open_[~near]
    return label


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that it reaches through links; exact, without listing all links.

    Walks from set to set and counts shared shingles through posting lists of the sets not reached yet.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, code = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    label, open_ = np.full(n, -1), np.ones(n, dtype=bool)
    posted, stale = None, 0
    for start in range(n):
        if not open_[start]:
            continue
        open_[start], label[start], queue = False, start, [start]
        while queue:
            at = queue.pop()
            if posted is None or 2 * open_.sum() < stale:
                live = open_[owner]
                order = np.argsort(code[live], kind="stable")
                posted = owner[live][order]
                ends = np.cumsum(np.bincount(code[live], minlength=len(code) and code.max() + 1))
                stale = int(open_.sum())
            if not stale:
                continue
            mine = code[begin[at] : begin[at] + sizes[at]]
            high = ends[mine]
            low = np.where(mine > 0, ends[mine - 1], 0)
            length = high - low
            index = np.repeat(low - (np.cumsum(length) - length), length) + np.arange(length.sum())
            shared = np.bincount(posted[index], minlength=n)
            near = np.flatnonzero((100 * shared >= percent * (sizes[at] + sizes - shared)) & open_ & (shared > 0))
            open_[near], label[near] = False, start
            queue.extend(near.tolist())
    return label


def deal_in_blocks(members: DataFrame, most: int, name: str) -> DataFrame:
    """Deal rows ``(group, doc, weight)`` to tasks of about ``most`` weight: ``(task, i, j, group, doc)``.

    Small groups share a task. A larger one is cut into blocks with a task for each pair of them, so that any two of its
    rows meet somewhere and no task holds the group. Groups of one row are left out.
    """
    groups = members.groupBy(F.col("group").alias("_group")).agg(F.count("*").alias("_rows"), F.sum("weight").alias("_held"))
    groups = stored(groups.where("_rows > 1").withColumn("_blocks", F.ceil(F.col("_held") / most).cast("int")), name)
    bins = groups.agg(F.coalesce(F.sum("_held"), F.lit(0))).first()[0] * 4 // most + 64
    block = F.pmod(F.xxhash64("doc"), F.col("_blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda o: F.struct(F.least(o, block).alias("i"), F.greatest(o, block).alias("j")))
    task = F.when(F.col("_blocks") > 1, F.xxhash64("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(bins)))
    met = members.join(groups, F.col("group") == F.col("_group"))
    return met.select("group", "doc", task.alias("task"), F.explode(pair).alias("pair")).select("task", "pair.i", "pair.j", "group", "doc")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents link when their sets of word n-grams (A-Z in lower case) have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest id that links reach, the document's own included. A text
    with fewer words has its whole sequence as one n-gram; an empty or null text links with nothing.

    Equal sets become one first. Signatures then bring together sets that may be similar, parity sketches part
    most of those that aren't, and the groups that remain are settled exactly from their texts. Ids must be integers; rows of one id count as one document with links of all its texts.
    """

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[at : at + BATCH_TEXTS]
                sets = shingle_sets(part["text"].tolist(), words)
                whole = [int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else int(i) for s, i in zip(sets, part["doc"], strict=True)]
                yield pd.DataFrame({"doc": part["doc"].array, "n": [len(s) for s in sets], "whole": whole, "sketch": [parity_sketch(s) for s in sets]})

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[at : at + BATCH_TEXTS]
                # Of equal sets the smallest id signs; it is the one that stands for them later.
                found: dict[bytes, tuple[int, np.ndarray]] = {}
                for i, own in sorted(zip(part["doc"], shingle_sets(part["text"].tolist(), words), strict=True), key=lambda x: x[0]):
                    if len(own):
                        found.setdefault(own.tobytes(), (i, own))
                signed = [(i, _signatures(own, percent)) for i, own in found.values()]
                if signed:
                    rows = np.repeat(np.array([i for i, _ in signed]), [len(k) for _, k in signed])
                    yield pd.DataFrame({"key": np.concatenate([k for _, k in signed]).view(np.int64), "doc": rows})

    def sift(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["group", "doc"], ignore_index=True)
        ids, sizes, sketches = task["doc"].to_numpy(), task["n"].to_numpy(), task["sketch"].tolist()
        cuts = np.flatnonzero(np.diff(task["group"].to_numpy())) + 1
        first = [a + maybe_linked(sizes[a:b], sketches[a:b], percent) for a, b in zip([0, *cuts], [*cuts, len(task)], strict=True)]
        found = pd.DataFrame({"a": ids, "b": ids[np.concatenate(first)]})
        return found[found["a"] != found["b"]].drop_duplicates()

    def settle(task: pd.DataFrame) -> pd.DataFrame:
        task = task.drop_duplicates("doc").sort_values("doc")
        label = linked(shingle_sets(task["text"].tolist(), words), percent)
        ids = task["doc"].to_numpy()
        own = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[own], "b": ids[label[own]]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), text_of(text_col).alias("text")).where("doc is not null")
    sized = stored(rows.mapInPandas(sizes, "doc long, n long, whole long, sketch binary"), "near-sets")
    alike = sized.where("n > 0").groupBy("whole", "n").agg(F.min("doc").alias("rep"), F.count("*").alias("copies"))
    alike = stored(alike, "near-copies")

    # Equal buckets, of which similar sets have many, become one: they share their rows' number and hash sum.
    bucket = Window.partitionBy("key")
    mark = F.pmod(F.xxhash64("doc"), F.lit(1 << 40))
    met = rows.mapInPandas(signatures, "key long, doc long")
    met = met.select("doc", F.count("*").over(bucket).alias("rows"), F.sum(mark).over(bucket).alias("sum"), F.min("doc").over(bucket).alias("low"))
    met = met.where("rows > 1").select(F.xxhash64("rows", "sum", "low").alias("group"), "doc").distinct()
    met = stored(met.join(alike.select("rep"), F.col("doc") == F.col("rep"), "left_semi").withColumn("weight", F.lit(1)), "near-buckets")
    sketches = sized.select(F.col("doc").alias("id"), "n", "sketch")
    sifted = deal_in_blocks(met, BLOCK_SETS, "near-bucket-sizes").join(sketches, F.col("doc") == F.col("id")).drop("id")
    sifted = stored(sifted.groupBy("task", "i", "j").applyInPandas(sift, "a long, b long").distinct(), "near-ties")

    gathered = connected_components(sifted).join(sketches.drop("sketch"), F.col("node") == F.col("id"))
    gathered = stored(gathered.select(F.col("component").alias("group"), F.col("node").alias("doc"), F.col("n").alias("weight")), "near-gathered")
    dealt = stored(deal_in_blocks(gathered, BLOCK_SHINGLES, "near-group-sizes").withColumnRenamed("doc", "id"), "near-tasks")
    near = key_filter(dealt.select(F.xxhash64("id").alias("key")), "key")
    texts = might_hold(rows.withColumn("_key", F.xxhash64("doc")), "_key", near, "_near").where("_near")
    texts = texts.select("doc", "text").join(dealt, F.col("doc") == F.col("id"))
    links = stored(texts.select("task", "i", "j", "doc", "text").groupBy("task", "i", "j").applyInPandas(settle, "a long, b long"), "near-links")
    found = connected_components(links)
    groups = alike.join(found, F.col("rep") == F.col("node"), "left").where("copies > 1 or component is not null")
    groups = stored(groups.select(F.col("whole").alias("w"), F.col("n").alias("m"), F.coalesce("component", "rep").alias("component")), "near-groups")
    out = sized.join(groups, (F.col("whole") == F.col("w")) & (F.col("n") == F.col("m")), "left")
    return out.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how: int) -> DataFrame:
    """``docs`` with only the smallest id of every group of documents that links join, directly or over others.

    Rows without an id stay.
    """

    def later_ones() -> DataFrame:
        found = near_duplicates(docs, id_col=id_col, text_col=text_col, **how)
        return found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_later"))

    later = settled(docs.sparkSession, "near-later", later_ones)
    return docs.join(later, F.col(id_col) == F.col("_later"), "left_anti")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are similar by 85 % or more."""
    return near_duplicates(documents(spark, base_dir), words=4, percent=85)
