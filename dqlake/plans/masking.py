"""A copy of the warehouse for tests, without identifying values."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from dqlake.operators.masking import masked
from dqlake.session import run_dir
from dqlake.sources.tables import read_table

#: Identifying columns of each table that is copied.
IDENTIFYING = {"work_orders": ["asset_code", "serial_no", "description"], "assets": ["asset_code"], "defects": ["asset_code", "note"]}
SECRET_SETTING = "spark.dqlake.maskSecret"


def session_secret(spark: SparkSession) -> str:
    """The secret that the session names in ``spark.dqlake.maskSecret``; where it is unset, a new one for this session."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def write_masked_copy(
    spark: SparkSession, base_dir: str, path: str, secret: str, columns: dict[str, list[str]] = IDENTIFYING
) -> None:
    """Write each table of ``columns`` below ``path``, with fakes in these columns and all others as stored.

    Copies made with the same secret have the same fakes, so they can be joined.
    """
    for table, own in columns.items():
        masked(read_table(spark, base_dir, table), own, secret.encode()).write.parquet(f"{path}/{table}.parquet")


def masked_warehouse_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work orders of a masked copy of the warehouse, written to a fresh folder."""
    path = run_dir(spark, "masked_warehouse")
    write_masked_copy(spark, base_dir, path, session_secret(spark))
    return read_table(spark, path, "work_orders")
