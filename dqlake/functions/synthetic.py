"""Repeatable synthetic values from hashes (no random state, no Python UDF).

A value is drawn by hashing a seed, the row's content and a salt such as the
column name, so it is the same under any partitioning and independent across
columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given names and family names combined into fake person names ("FAKE_<given> <family>").
GIVEN_NAMES = [
    "Alice", "Bruno", "Chloe", "Dmitri", "Elena", "Farid", "Grace", "Hiro", "Ines", "Jonas",
    "Kara", "Liam", "Maya", "Nico", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tara",
    "Umar", "Vera", "Wes", "Xena", "Yuri", "Zoe",
]
FAMILY_NAMES = [
    "Abbott", "Becker", "Costa", "Dubois", "Eriksen", "Fischer", "Garcia", "Horvat", "Ivanov", "Jensen",
    "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Petrov", "Quispe", "Rossi", "Silva", "Tanaka",
    "Ueda", "Varga", "Weber", "Xu", "Yilmaz", "Zeller",
]


def draw_index(n: int | Column, *parts: Column) -> Column:
    """A 0-based index in [0, n) from a 64-bit hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), n if isinstance(n, Column) else F.lit(n))


def fake_person(seed: int, row_key: Column, salt: str) -> Column:
    """'FAKE_' plus a person's name, repeatable for (seed, row_key, salt)."""
    given = F.array(*[F.lit(x) for x in GIVEN_NAMES])
    family = F.array(*[F.lit(x) for x in FAMILY_NAMES])
    g = draw_index(len(GIVEN_NAMES), F.lit(seed), F.lit(salt), F.lit("given"), row_key)
    f = draw_index(len(FAMILY_NAMES), F.lit(seed), F.lit(salt), F.lit("family"), row_key)
    return F.concat(F.lit("FAKE_"), F.element_at(given, (g + 1).cast("int")), F.lit(" "),
                    F.element_at(family, (f + 1).cast("int")))


def pick(pool: Column, seed: int, salt: str, *key: Column) -> Column:
    """An element of the array column ``pool`` chosen by hash; null when the pool is empty."""
    idx = draw_index(F.greatest(F.size(pool), F.lit(1)), F.lit(seed), F.lit(salt), *key)
    return F.when(F.size(pool) > 0, F.element_at(pool, (idx + 1).cast("int")))
