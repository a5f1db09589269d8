"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dqlake.llm.common import documents, stored, text_of

WINDOW = 2048
END_TOKEN = 1
#: Sequences that one task packs together. Near-equal sums leave about half a token in each of them unused.
GROUP_WINDOWS = 128

#: Stands for one id wherever a text holds it.
END_MARK, END_MARK_ID = "<|endoftext|>", 50256
#: The faster library gives up on much longer runs of white space.
LONG_RUN = re.compile(r"\s{50000}")

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary of ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: END_MARK_ID})


class TextIds:
    """The ids of texts in the 50k byte-level vocabulary, as the ``tokenizers`` library gives them."""

    def __init__(self, folder: str | None = None) -> None:
        self.folder = folder or os.environ["TOKENIZER_DIR"]
        self.fast = load_tokenizer(self.folder)
        self.thorough: Tokenizer | None = None

    def __call__(self, text: str) -> list[int]:
        if not LONG_RUN.search(text):
            return self.fast.encode(text, allowed_special="all")
        if self.thorough is None:
            self.thorough = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return self.thorough.encode(text, add_special_tokens=False).ids


def tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut each document's ids, closed by the end token, into pieces of ``window`` ids and a remainder.

    A remainder above half a window is cut once more: small pieces fill windows evenly.

    Returns the id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (unsigned 32-bit little-endian values). An
    empty or null text is the end token alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = TextIds(tokenizer_dir)
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = []
                for key, text in batch.iloc[first : first + 256].itertuples(index=False):
                    ids = np.array([*ids_of(text), END_TOKEN], dtype="<u4")
                    at = 0
                    while at < len(ids):
                        part = ids[at : at + (window if len(ids) - at >= window else window // 2)]
                        rows.append((key, at, len(part), len(ids), part.tobytes()))
                        at += len(part)
                yield pd.DataFrame(rows, columns=["doc", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), text_of(text_col).alias("text"))
    return rows.mapInPandas(cut, "doc long, start long, length long, doc_tokens long, ids binary").withColumnRenamed("doc", id_col)


def near_equal_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Deal items to as few windows as differencing manages, with sums as equal as it makes them.

    Every item starts as a partition of its own. The two partitions with the largest spread merge, the fullest
    window of one with the emptiest of the other, until one is left. If a window exceeds the capacity, the
    deal starts again with one window more.
    """
    windows = max(1, -(-sum(lengths) // capacity))
    while lengths:
        tie = count()
        heap = []
        for i, n in enumerate(lengths):
            sums = np.zeros(windows, dtype=np.int64)
            sums[0] = n
            heap.append((-n, next(tie), sums, [[i]] + [None] * (windows - 1)))
        heapq.heapify(heap)
        while len(heap) > 1:
            _, _, a, held = heapq.heappop(heap)
            _, _, b, other = heapq.heappop(heap)
            sums = a + b[::-1]
            order = np.argsort(-sums, kind="stable")
            joined = [x if y is None else y if x is None else [x, y] for x, y in zip(held, reversed(other), strict=True)]
            sums = sums[order] - sums.min()
            heapq.heappush(heap, (-int(sums[0]), next(tie), sums, [joined[k] for k in order.tolist()]))
        found = []
        for tree in heap[0][3]:
            items, left = [], [tree]
            while left:
                node = left.pop()
                if isinstance(node, list):
                    left.extend(node)
                elif node is not None:
                    items.append(node)
            found.append(sorted(items))
        if all(sum(lengths[i] for i in items) <= capacity for items in found):
            return [items for items in found if items]
        windows += 1
    return []


def pack(pieces: DataFrame, window: int = WINDOW, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``length``, ``start`` and an id; the other columns stay.

    Rows are dealt to groups by hash, so that no source or document decides a task's size, and each group is
    packed alone. Pieces of a full window are sequences of their own.
    """
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = total // (window * GROUP_WINDOWS) + 1
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(kept).schema.add("sequence_id", "long").add("offset", "long")

    def deal(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([id_col, "start"], kind="stable", ignore_index=True)
        lengths = group["length"].to_numpy()
        full, rest = np.flatnonzero(lengths >= window), np.flatnonzero(lengths < window)
        dealt = [[i] for i in full.tolist()] + [rest[w].tolist() for w in near_equal_windows(lengths[rest].tolist(), window)]
        sequence, offset = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
        for n, items in enumerate(dealt):
            sequence[items] = (int(key[0]) << 32) + n
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return group[kept].assign(sequence_id=sequence, offset=offset)

    spread = pieces.select(*kept, F.pmod(F.xxhash64(id_col, "start"), F.lit(groups)).alias("_group"))
    # A group is little data but much work: with a given number of partitions, Spark doesn't join small ones.
    tasks = min(groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.repartition(tasks, "_group").groupBy("_group").applyInPandas(deal, schema)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids instead of the ids."""
    pieces = tokenized_pieces(docs, tokenizer_dir)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "pieces"))


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_documents(documents(spark, base_dir))
