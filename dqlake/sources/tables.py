"""Open the warehouse's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The maintenance warehouse's data tables that rules, profiles and bindings run over.
DATA_TABLES = ("work_orders", "assets", "defects", "delivery_updates")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, names=DATA_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def database_tables(spark: SparkSession, database: str, names=DATA_TABLES) -> dict[str, DataFrame]:
    """Tables of one catalog database, opened by their qualified names."""
    return {n: spark.table(f"`{database}`.`{n}`") for n in names}
