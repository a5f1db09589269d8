"""Copy relational tables into the lake with parallel, partitioned JDBC reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    dest: str,
    properties: dict[str, str],
    partitions: int = 8,
) -> DataFrame:
    """Copy each table to ``dest/<table>`` as Parquet, reading ranges of its split column in parallel.

    ``tables`` maps table name to a numeric, date or timestamp split column;
    the caller supplies the connection ``properties`` (user, password,
    driver). The split range comes from one MIN/MAX query per table.
    Returns (table_name, source_rows, written_rows).
    """
    rows = []
    for table, split in tables.items():
        bounds = spark.read.jdbc(url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi, COUNT(*) AS n FROM {table}) b",
                                 properties=properties).collect()[0]
        reader = spark.read.jdbc(
            url, table, column=split, lowerBound=str(bounds[0]) if bounds[0] is not None else "0",
            upperBound=str(bounds[1]) if bounds[1] is not None else "1",
            numPartitions=partitions, properties=properties,
        )
        reader.write.parquet(f"{dest}/{table}")
        written = spark.read.parquet(f"{dest}/{table}").count()
        rows.append((table, int(bounds[2]), written))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, written_rows bigint").select(
        "table_name", "source_rows", "written_rows", (F.col("source_rows") == F.col("written_rows")).alias("same_count"))
