"""Hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

import re

import numpy as np

#: Texts longer than this are hashed in pieces that end at white space.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_powers = np.ones(1, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal and others differ."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    global _powers
    buf = np.frombuffer(data, dtype=np.uint8)
    inside = ~_IS_SPACE[buf]
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    longest = int((ends - starts).max())
    if longest > len(_powers):
        _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(longest * 2, _BASE))])
    letters = buf[inside].astype(np.uint64) + np.uint64(1)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return starts, mixed(np.add.reduceat(letters * _powers[place], first))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, A-Z in lower case, and how many of them each text has."""
    hashes, counts, batch, held = [], np.zeros(len(texts), dtype=np.int64), [], 0

    def flush() -> None:
        nonlocal batch, held
        if batch:
            starts, found = _hashed(b" ".join(b for _, b in batch))
            begins = np.cumsum([0, *(len(b) + 1 for _, b in batch[:-1])])
            held_by = np.diff(np.searchsorted(starts, np.append(begins, np.iinfo(np.int64).max)))
            np.add.at(counts, [i for i, _ in batch], held_by)
            hashes.append(found)
        batch, held = [], 0

    for i, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "surrogatepass").lower(), 0
        while at < len(data):
            cut = _SPACE.search(data, at + PIECE_BYTES)
            piece = data[at : cut.start() if cut else len(data)]
            at += len(piece) + 1
            batch.append((i, piece))
            held += len(piece)
            if held >= PIECE_BYTES:
                flush()
    flush()
    return np.concatenate([np.empty(0, dtype=np.uint64), *hashes]), counts
