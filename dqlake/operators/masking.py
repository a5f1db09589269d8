"""Fake texts in place of identifying values, such that joins, duplicates and nulls stay as they are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "FAKE_"
#: Bytes that SHA-256 reads at once; HMAC fills the key up to this length.
_BLOCK = 64


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in UTF-8, as lowercase hex.

    A plain hash could be undone by hashing likely values; without the secret this one can't.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    key = secret if len(secret) <= _BLOCK else hashlib.sha256(secret).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def masked(df: DataFrame, columns: list[str], secret: bytes) -> DataFrame:
    """``df`` with a fake for every non-null value of ``columns``; equal values of any table get equal fakes."""
    return df.withColumns({c: F.concat(F.lit(PREFIX), keyed_hash(F.col(f"`{c}`"), secret)) for c in columns})
