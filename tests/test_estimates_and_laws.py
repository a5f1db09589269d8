"""Sketch estimates within their stated error, and the laws the reports promise."""

import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from dqlake.plans import  reports, rules
from dqlake.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _con(base, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_rows_sample(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    run = {(r["rule_id"], r["columns"]): r for r in rules.rule_run(spark, base).collect()}
    samples = rules.failed_rows_sample(spark, base).collect()
    failing = {k for k, r in run.items() if r["error_message"] is None and r["valid"] < r["required"]}
    assert {(r["rule_id"], r["columns"]) for r in samples} == failing
    for s in samples:
        r = run[(s["rule_id"], s["columns"])]
        assert s["failing"] == r["required"] - r["valid"]
        assert len(s["sample"]) == min(5, s["failing"])
        assert all(isinstance(json.loads(x), dict) for x in s["sample"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_result_log_round_trip(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    ro = read_table(spark, base, "rule_outcomes")
    back = reports.result_log_roundtrip(spark, base)
    for sep in ["$$", ","]:
        got = back.where(F.col("sep") == sep).drop("sep")
        assert got.exceptAll(ro).count() == 0 and ro.exceptAll(got).count() == 0


def test_synthetic_history_is_repeatable(spark, data_root):
    base = f"{data_root}/sf0.001"
    h = read_table(spark, base, "check_history")
    a = reports.generate_history(h, runs=3, rows_per_run=50, seed=9)
    b = reports.generate_history(h.repartition(5), runs=3, rows_per_run=50, seed=9)
    assert a.count() == 150
    assert a.exceptAll(b).count() == 0
    ids = sorted({r["job_run_id"] for r in a.collect()})
    assert ids == [100, 101, 102]
    assert a.where("success AND error_message IS NOT NULL").count() == 0


def test_publish_replaces_a_run(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    results = rules.rule_run(spark, base).join(
        read_table(spark, base, "dq_rules").select("rule_id", "severity"), "rule_id")
    path = str(tmp_path / "history")
    reports.publish_run(results, path, 7, "2025-01-01 00:00:00", "db")
    reports.publish_run(results, path, 8, "2025-01-02 00:00:00", "db")
    reports.publish_run(results, path, 7, "2025-01-03 00:00:00", "db")
    hist = reports.read_history(spark, path)
    n = results.count()
    assert [str(r[0]) for r in hist.where("job_run_id = 7").select("run_ts").distinct().collect()] == ["2025-01-03 00:00:00"]
    assert hist.where("job_run_id = 7").count() == n and hist.where("job_run_id = 8").count() == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_samples_are_the_smallest_failing_rows(spark, data_root, folder):
    from pyspark.sql import Window

    from dqlake.operators import rules as R
    base = f"{data_root}/{folder}"
    tables = {t: read_table(spark, base, t) for t in ["work_orders", "assets", "defects", "delivery_updates"]}
    dictionary = read_table(spark, base, "dictionary_values")
    bound = R.bind_rules(spark, tables, read_table(spark, base, "dq_rules"), dictionary)
    plan = R.plan_rules(bound)
    results = R.attach_counts(bound, R.count_rules(spark, tables, dictionary, plan))
    got = {(r["rule_id"], r["columns"]): [json.loads(x) for x in r["sample"]]
           for r in R.failed_rows_sample(spark, tables, dictionary, plan, results).collect()}
    slots = {r.slot: (r.rule_id, r.columns) for r in plan}
    for t, df in tables.items():
        flagged = R.failing_rule_slots(spark, tables, dictionary, plan, t)
        ex = flagged.select(*df.columns, F.explode("failed").alias("slot"))
        w = Window.partitionBy("slot").orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
        top = ex.withColumn("rn", F.row_number().over(w)).where("rn <= 5").select(
            "slot", "rn", F.to_json(F.struct(*df.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                                                            "ignoreNullFields": "false"}).alias("j"))
        expected = {}
        for r in top.collect():
            expected.setdefault(slots[r["slot"]], []).append((r["rn"], json.loads(r["j"])))
        for key, rows_ in expected.items():
            assert got[key] == [j for _, j in sorted(rows_, key=lambda x: x[0])], key


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_counts_by_month_add_up(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    by_month = rules.rule_run_by_month(spark, base).groupBy("rule_id", "columns").agg(
        F.sum("required").alias("required"), F.sum("valid").alias("valid"))
    monthly = {(r["rule_id"], r["columns"]): (r["required"], r["valid"]) for r in by_month.collect()}
    whole = {(r["rule_id"], r["columns"]): (r["required"], r["valid"])
             for r in rules.rule_run(spark, base).where("error_message IS NULL AND lower(table_name) <> 'assets'").collect()}
    assert monthly == whole
