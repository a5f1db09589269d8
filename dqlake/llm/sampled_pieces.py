"""Reproducible sampled segmentations into SentencePiece pieces, by forward filtering and backward sampling."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, text_of
from dqlake.llm.word_hashing import mixed

#: How much a piece's rank in the vocabulary counts: probability falls with rank to this power.
SHARPNESS = 1.5
LONGEST = 16
#: Log probability of a character that no piece covers; it becomes one piece for each of its bytes.
BYTES = -30.0
TABLE_BITS = 19
CELLS = 1 << 20
#: Texts that share the lattices of their words.
BATCH_TEXTS = 1024

_SPACE_MARK = "▁"
#: Stands for a space mark that the text itself holds, which only byte pieces can write.
_OWN_MARK = "\udc81"
_UNIT = re.compile(r" {1,64}(?= [^ \n])| ?[^ \n]+| {1,64}|\n")
_BASE = 1_000_003


def _keys(codes: np.ndarray) -> np.ndarray:
    """Hashes of the first 1, 2, ... characters of each row."""
    out, key = np.empty(codes.shape, dtype=np.uint64), np.zeros(len(codes), dtype=np.uint64)
    for k in range(codes.shape[1]):
        key = key * np.uint64(_BASE) + codes[:, k].astype(np.uint64) + np.uint64(1)
        out[:, k] = key
    return mixed(out)


class PieceSampler:
    """Lattices of pieces over units, which are a word with the space before it, other spaces in a row (64 at most) or a line feed."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.pieces = [b""] * self.size
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.key = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self.id = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
        self.cost = np.zeros(self.size)
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.pieces[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and len(piece) <= LONGEST:
                self.pieces[i] = piece.replace(_SPACE_MARK, " ").encode()
                self.cost[i] = -SHARPNESS * np.log(2 + max(0.0, -model.get_score(i)))
                key = _keys(np.array([[ord(c) for c in piece]]))[0, -1]
                slot = int(key >> np.uint64(64 - TABLE_BITS))
                while self.id[slot] >= 0:
                    slot = (slot + 1) % len(self.id)
                self.key[slot], self.id[slot] = key, i
        used = self.id >= 0
        self.probes = 1
        home = (self.key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        self.probes += int(((np.arange(len(self.id)) - home) % len(self.id))[used].max(initial=0))

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        found = np.where(self.key[slot] == keys, self.id[slot], -1)
        open_ = np.flatnonzero((found < 0) & (self.id[slot] >= 0))
        for k in range(1, self.probes):
            at = (slot[open_] + k) % len(self.id)
            found[open_] = np.where(self.key[at] == keys[open_], self.id[at], -1)
            open_ = open_[(found[open_] < 0) & (self.id[at] >= 0)]
        return found

    def lattice(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each end position of each unit (all of one length): cumulative chances of the last piece's length, and ids."""
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(units), -1)
        n, length = codes.shape
        ahead = np.zeros((length + 1, n))
        chances = np.zeros((length, n, LONGEST), dtype=np.float32)
        ids = np.full((length, n, LONGEST), -1, dtype=np.int32)
        for start in range(length):  # ids lie where their piece ends
            keys = _keys(codes[:, start : start + LONGEST])
            for k in range(keys.shape[1]):
                ids[start + k, :, k] = self._find(keys[:, k])
        for end in range(length):
            width = min(LONGEST, end + 1)
            own = ids[end, :, :width]
            log = np.where(own >= 0, self.cost[own], -np.inf)
            log[:, 0] = np.where(own[:, 0] >= 0, log[:, 0], BYTES)
            log += ahead[end + 1 - width : end + 1][::-1].T
            top = log.max(axis=1, keepdims=True)
            share = np.exp(log - top)
            total = share.sum(axis=1, keepdims=True)
            ahead[end + 1] = (top + np.log(total))[:, 0]
            chances[end, :, :width] = np.cumsum(share / total, axis=1)
            chances[end, :, width - 1 :] = 2.0
        return chances, ids

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """A sampled segmentation of each text; the same text and seed always give the same ids."""
        units = [_UNIT.findall(t.replace(_SPACE_MARK, _OWN_MARK)) for t in texts]
        index: dict[str, int] = {}
        number = np.array([index.setdefault(u, len(index)) for us in units for u in us], dtype=np.int64)
        counts = np.array([len(us) for us in units])
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
        draws = mixed(mixed(seeds.astype(np.uint64))[owner] ^ place.astype(np.uint64))
        names = [u.replace(" ", _SPACE_MARK) for u in index]
        lengths = np.array([len(u) for u in names], dtype=np.int64)
        order = np.argsort(lengths[number], kind="stable")
        bounds = np.searchsorted(lengths[number][order], np.unique(lengths), "left").tolist() + [len(order)]
        heads, values = [], []
        for length, low, high in zip(np.unique(lengths).tolist(), bounds, bounds[1:]):
            at = order[low:high]
            kinds, which = np.unique(number[at], return_inverse=True)
            step = max(1, CELLS // (length * LONGEST))
            for first in range(0, len(kinds), step):
                mine = np.flatnonzero((which >= first) & (which < first + step)) if len(kinds) > step else np.arange(len(at))
                chances, ids = self.lattice([names[k] for k in kinds[first : first + step]])
                row, end, where = which[mine] - first, np.full(len(mine), length - 1), at[mine]
                while len(where):
                    luck = (mixed(draws[where] + end.astype(np.uint64)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
                    size = (luck[:, None] >= chances[end, row]).sum(axis=1)
                    piece = ids[end, row, size]
                    code = np.array([ord(names[k][e]) for k, e in zip(kinds[row[piece < 0] + first], end[piece < 0])], dtype=np.int64)
                    piece = piece.astype(np.int64)
                    piece[piece < 0] = -1 - code
                    heads.append((where << 24) + end - size)
                    values.append(piece)
                    end = end - size - 1
                    left = end >= 0
                    row, end, where = row[left], end[left], where[left]
        if not heads:
            return [np.empty(0, dtype=np.int32) for _ in texts]
        heads, values = np.concatenate(heads), np.concatenate(values)
        order = np.argsort(heads)
        heads, values = heads[order], values[order]
        cuts = np.searchsorted(owner[heads >> 24], np.arange(1, len(texts)))
        return [self._spelt(v) for v in np.split(values, cuts)]

    def _spelt(self, values: np.ndarray) -> np.ndarray:
        """Write the characters without a piece, kept as negative code points, in byte pieces."""
        at = np.flatnonzero(values < 0)
        if not len(at):
            return values.astype(np.int32)
        parts, last = [], 0
        for i in at.tolist():
            char = chr(-1 - int(values[i]))
            data = (_SPACE_MARK if char == _OWN_MARK else " " if char == _SPACE_MARK else char).encode("utf-8", "surrogatepass")
            parts += [values[last:i], self.byte_ids[list(data)]]
            last = i + 1
        return np.concatenate([*parts, values[last:]]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


def sampled_pieces(docs: DataFrame, model_path: str, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``ids`` (a sampled segmentation) and ``lossless`` (whether they decode to the very text) of every row.

    The draw depends on ``seed`` and the row's id only, so reruns and other partitions give the same pieces.
    Repeated rows get equal pieces; an empty or null text has none.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = PieceSampler(model_path)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[at : at + BATCH_TEXTS]
                texts = part["text"].tolist()
                found = sampler.encode(texts, part["draw"].to_numpy(np.int64).view(np.uint64))
                same = [sampler.decode(ids) == text for ids, text in zip(found, texts, strict=True)]
                yield pd.DataFrame({id_col: part[id_col].array, "ids": found, "lossless": same})

    rows = docs.select(F.col(id_col), text_of(text_col).alias("text"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    return rows.mapInPandas(encode, f"`{id_col}` {dict(rows.dtypes)[id_col]}, ids array<int>, lossless boolean")


def sampled_pieces_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document with the 32k vocabulary in ``TOKENIZER_DIR``."""
    return sampled_pieces(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
