"""Masked copies keep counts and joins. Secrets and values are made up for the tests."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dqlake.operators.masking import keyed_hash, masked
from dqlake.plans import masking
from dqlake.sources.tables import read_table


@pytest.mark.parametrize("secret", [b"short", b"long" * 40])
def test_fakes_are_keyed_hashes(spark, secret):
    values = ["", "a", "A", "a ", "Grün 漢字", None]
    table = spark.createDataFrame([(v, "stays") for v in values], "name string, other string")
    want = [v if v is None else "FAKE_" + hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() for v in values]
    assert [tuple(r) for r in masked(table, ["name"], secret).collect()] == [(w, "stays") for w in want]
    with pytest.raises(ValueError):
        keyed_hash(F.col("name"), b"")


def test_a_masked_warehouse_keeps_counts_and_joins(spark, data_root, tmp_path):
    base, copy = f"{data_root}/odd", str(tmp_path / "copy")
    masking.write_masked_copy(spark, base, copy, "made up")
    for table, columns in masking.IDENTIFYING.items():
        old, new = read_table(spark, base, table), read_table(spark, copy, table)
        assert new.schema == old.schema
        rest = [c for c in old.columns if c not in columns]
        assert new.select(rest).exceptAll(old.select(rest)).isEmpty() and new.count() == old.count()
        for c in columns:
            before, after = (Counter(r[0] for r in df.select(c).collect()) for df in (old, new))
            assert sorted(before.values()) == sorted(after.values()) and before[None] == after[None]
    matched = [read_table(spark, b, "work_orders").join(read_table(spark, b, "assets"), "asset_code").count() for b in (base, copy)]
    assert matched[0] == matched[1] > 0
    assert masking.masked_warehouse_copy(spark, base).count() == read_table(spark, base, "work_orders").count()
