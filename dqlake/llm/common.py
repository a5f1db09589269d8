"""Helpers that several operators share: word patterns and side tables."""

from __future__ import annotations

import gc
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.session import run_dir

#: White space between words: Java reads this as the space and the control characters from tab to carriage return.
SPACE_RUN = r"\s+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


#: The folder for side tables while ``settled`` builds a result.
_side_tables: ContextVar[str | None] = ContextVar("side_tables", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs no earlier work."""
    path = run_dir(df.sparkSession, name)
    if folder := _side_tables.get():
        path = f"{folder}/{path.rsplit('/', 1)[1]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The DataFrame that ``build`` gives, stored; side tables written for it are removed at once.

    For a small result of much work, such as the ids to drop: later steps then don't carry the disk of earlier ones.
    """
    folder = run_dir(spark, f"{name}-side")
    token = _side_tables.set(folder)
    try:
        result = build()
        path = run_dir(spark, name)
        result.write.parquet(path)
        schema = result.schema
    finally:
        _side_tables.reset(token)
        jvm = spark.sparkContext._jvm
        made = jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    # Spark drops the shuffle files of plans that no object refers to any more.
    del result
    gc.collect()
    jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, SPACE_RUN), "")
