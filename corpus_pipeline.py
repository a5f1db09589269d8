"""Prepare a text corpus for training: filter, de-duplicate, clean of personal data and pack.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written and read again as the next
stage's ``docs``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.llm.common import documents, stored
from dqlake.llm.line_dedup import dedup_lines
from dqlake.llm.near_dup import drop_near_duplicates
from dqlake.llm.packing import packed_documents
from dqlake.llm.personal_data import redact
from dqlake.llm.quality import good_documents


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which no word is left, mostly copies, go."""
    left = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    left = left.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return _measured(left.select(*("text" if c == "text" else f"row.`{c}`" for c in docs.columns)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _measured(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of ``base_dir``; return the places of the packed pieces."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
