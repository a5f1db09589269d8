"""Cases that once lost rows or raised false alarms. All values are made up for the tests."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from dqlake.functions.text import parse_iso_seconds
from dqlake.plans.reports import generate_history

HEADER = "update_id,order_ref,product_name,status,quantity,updated_at"


def test_event_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([("2024-03-10T02:30:00",), ("10/03/2024 02:30",), ("2024-02-31T00:00:00",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [r[0] for r in rows.select(parse_iso_seconds(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [datetime.datetime(2024, 3, 10, 2, 30), None, None]


def test_history_without_error_messages_keeps_its_size(spark):
    schema = "job_run_id long, run_ts timestamp_ntz, db_name string, table_name string, specification string, kind string, check_name string, severity string, error_message string, success boolean"
    row = (1, datetime.datetime(2024, 1, 1), "db", "t", "s", "k", "c", "ERROR", None, True)
    assert generate_history(spark.createDataFrame([row], schema), runs=2, rows_per_run=5).count() == 10
