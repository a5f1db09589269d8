"""Jobs over the versioned work orders: what changed, a clean history, readable codes and a typed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.operators import codes as K
from dqlake.operators import conform as C
from dqlake.operators import sequences as S
from dqlake.operators import versions as V
from dqlake.session import run_dir
from dqlake.sources.tables import read_table

SNAPSHOT_CHANGES_SQL = """
WITH live AS (SELECT m.moment, w.*, row_number() OVER (PARTITION BY m.moment, job_id ORDER BY etl_seq_no DESC) AS rn
              FROM work_orders w JOIN (VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-07-01')) m(moment, ts)
              ON etl_valid_from <= ts AND (etl_valid_to IS NULL OR ts < etl_valid_to)),
     s AS (SELECT * FROM live WHERE rn = 1 AND etl_soft_del IS DISTINCT FROM 'Y'),
     j AS (SELECT coalesce(a.job_id, b.job_id) AS job_id, a.job_id IS NULL AS added, b.job_id IS NULL AS removed,
           list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
    for c in ("version_number", "asset_code", "department_id", "job_status_id", "priority", "serial_no",
              "description", "labour_hours", "opened_on", "closed_on")
) + """], lambda x: x IS NOT NULL) AS cols
           FROM (FROM s WHERE moment = 1) a FULL JOIN (FROM s WHERE moment = 2) b ON a.job_id = b.job_id)
SELECT job_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END,
       CASE WHEN NOT added AND NOT removed THEN cols END
FROM j WHERE added OR removed OR len(cols) > 0
"""


def snapshot_changes(
    spark: SparkSession, base_dir: str, before: str = "2024-01-01 00:00:00", after: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Jobs added, removed or changed between two times, with the columns that differ."""
    orders = read_table(spark, base_dir, "work_orders")
    return V.changes_between(V.snapshot_as_of(orders, ts=before), V.snapshot_as_of(orders, ts=after))


VERSION_HISTORY_REBUILD_SQL = """
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM work_orders)
           QUALIFY row_number() OVER (PARTITION BY job_id, etl_valid_from ORDER BY etl_seq_no DESC) = 1),
     n AS (SELECT *, lead(etl_valid_from) OVER (PARTITION BY job_id ORDER BY etl_valid_from) AS next_from FROM v)
SELECT * EXCLUDE (next_from) REPLACE (
    CASE WHEN next_from IS NOT NULL THEN next_from WHEN etl_valid_to > etl_valid_from THEN etl_valid_to END AS etl_valid_to)
FROM n WHERE etl_soft_del IS DISTINCT FROM 'Y'
"""


def write_rebuilt_history(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the work-order history without overlaps or false gaps to ``path``, and return it."""
    V.rebuild_history(read_table(spark, base_dir, "work_orders")).write.parquet(path)
    return spark.read.parquet(path)


def version_history_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work-order history with one line of versions per job, written to a fresh folder."""
    return write_rebuilt_history(spark, base_dir, run_dir(spark, "work_order_history"))


#: Coded column of the work orders -> the column that receives its description.
DESCRIBED = {"department_id": "department", "job_status_id": "job_status", "priority": "priority_name"}

WORK_ORDERS_DECODED_SQL = """
WITH d AS (SELECT lower(b.column_name) AS col, lookup_id, min(description) AS description
           FROM column_bindings b JOIN code_lookup USING (type_id) WHERE lower(b.table_name) = 'work_orders' GROUP BY ALL)
SELECT w.*, a.description, b.description, c.description FROM work_orders w
LEFT JOIN d a ON a.col = 'department_id' AND a.lookup_id = w.department_id
LEFT JOIN d b ON b.col = 'job_status_id' AND b.lookup_id = w.job_status_id
LEFT JOIN d c ON c.col = 'priority' AND c.lookup_id = w.priority
"""


def work_orders_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored work-order row with the descriptions of its codes beside them.

    The descriptions are written first. Spark then knows their size: it broadcasts them when they are small, so
    that the work orders aren't shuffled, and joins by key when they aren't.
    """
    orders = read_table(spark, base_dir, "work_orders")
    resolved = K.resolve_bindings(spark, read_table(spark, base_dir, "column_bindings"), {"work_orders": orders})
    path = run_dir(spark, "code_descriptions")
    K.code_descriptions(resolved, read_table(spark, base_dir, "code_lookup")).write.parquet(path)
    described = spark.read.parquet(path)
    out = orders
    for column, name in DESCRIBED.items():
        codes = described.where(F.col("actual_column") == column).select(F.col("code").alias("_code"), F.col("description").alias(name))
        out = out.join(codes, F.col(column) == F.col("_code"), "left").drop("_code")
    return out


#: Source column, target column and target type of the typed work-order table.
TYPED_ORDERS = [
    ("job_id", "job_id", "decimal(22,0)"), ("version_number", "version_number", "decimal(38,10)"),
    ("asset_code", "asset_code", "string"), ("department_id", "department_id", "string"),
    ("job_status_id", "job_status_id", "string"), ("priority", "priority", "string"),
    ("serial_no", "serial_no", "string"), ("description", "description", "string"),
    ("labour_hours", "labour_hours", "decimal(38,10)"), ("opened_on", "opened_on", "timestamp_ntz"),
    ("closed_on", "closed_on", "timestamp_ntz"),
]
#: Greatest number of characters in a source column.
ORDER_LENGTHS = {"asset_code": 11, "department_id": 4, "job_status_id": 2, "priority": 2, "serial_no": 9}


def load_typed(
    df: DataFrame, path: str, mapping: list[tuple[str, str, str]] = TYPED_ORDERS, max_lengths: dict[str, int] = ORDER_LENGTHS
) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as a typed table below ``path``; return it and the quarantine.

    Rows with a value that doesn't convert or fit go to the quarantine unchanged, with ``columns_at_fault``.
    """
    checked = df.withColumn("columns_at_fault", C.columns_at_fault(df, mapping, max_lengths))
    C.apply_mapping(checked.where(F.size("columns_at_fault") == 0), mapping).write.parquet(f"{path}/loaded")
    checked.where(F.size("columns_at_fault") > 0).write.parquet(f"{path}/quarantine")
    return df.sparkSession.read.parquet(f"{path}/loaded"), df.sparkSession.read.parquet(f"{path}/quarantine")


def work_orders_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work orders whose values all fit their specified types and lengths, as a typed table."""
    return load_typed(read_table(spark, base_dir, "work_orders"), run_dir(spark, "typed_work_orders"))[0]


DEFECTS_AT_ORDER_VERSION_SQL = """
SELECT d.*, w.version_number, w.department_id, w.job_status_id, w.priority, w.etl_seq_no
FROM defects d LEFT JOIN (
    SELECT defect_id, w.*
    FROM defects d JOIN work_orders w ON w.job_id = d.job_id AND w.etl_valid_from <= d.raised_ts
         AND (w.etl_valid_to IS NULL OR d.raised_ts < w.etl_valid_to)
    QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY w.etl_seq_no DESC) = 1
) w ON w.defect_id = d.defect_id AND w.etl_soft_del IS DISTINCT FROM 'Y'
"""


def defects_at_order_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every defect beside the version of its work order that was live when the defect was raised."""
    orders = read_table(spark, base_dir, "work_orders")
    columns = ["version_number", "department_id", "job_status_id", "priority", "etl_seq_no"]
    return V.with_version_at(read_table(spark, base_dir, "defects"), orders, "job_id", "raised_ts", columns)


LIVE_JOBS_DAILY_SQL = """
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day),
     live AS (SELECT day, job_id, max_by(struct_pack(s := job_status_id, d := etl_soft_del), etl_seq_no) AS r
              FROM days JOIN work_orders ON etl_valid_from <= day AND (etl_valid_to IS NULL OR day < etl_valid_to) GROUP BY ALL)
SELECT d.day::DATE, s.job_status_id, count(l.job_id)
FROM days d CROSS JOIN (SELECT DISTINCT job_status_id FROM work_orders) s
LEFT JOIN live l ON l.day = d.day AND l.r.s IS NOT DISTINCT FROM s.job_status_id AND l.r.d IS DISTINCT FROM 'Y'
GROUP BY ALL
"""


def live_jobs_daily(spark: SparkSession, base_dir: str, first: str = "2023-01-01", last: str = "2024-12-31") -> DataFrame:
    """Jobs live in each status at the start of every day, to chart how the backlog develops."""
    return V.live_daily(read_table(spark, base_dir, "work_orders"), "job_status_id", first, last).withColumnRenamed("keys", "jobs")


def status_paths(spark: SparkSession, base_dir: str, per_thousand: int = 1) -> DataFrame:
    """Sequences of statuses that at least ``per_thousand`` of 1,000 jobs pass through, to see how jobs really move.

    ``jobs`` pass through the statuses in that order, ``direct`` ones with no other status between.
    """
    orders = read_table(spark, base_dir, "work_orders")
    paths = S.state_paths(orders, "job_id", "job_status_id", ["version_number", "etl_seq_no"])
    least = -(-orders.select("job_id").distinct().count() * per_thousand // 1000)
    return S.frequent_sequences(paths, max(1, least)).select(F.col("sequence").alias("path"), F.col("keys").alias("jobs"), "direct")
