"""Typed loads, rebuilt histories, references between columns and rule runs over two databases."""

import datetime
import uuid

from dqlake.operators import references, versions
from dqlake.plans import rules, work_orders
from dqlake.session import run_dir


def test_typed_load_sets_rows_that_do_not_fit_aside(spark):
    rows = [(1, " 4 ", "AB"), (2, "1e3", None), (3, "abc", "AB"), (4, "", "ABC"), (5, None, "ABC"), (1, " 4 ", "AB")]
    df = spark.createDataFrame(rows, "id bigint, hours string, code string")
    mapping = [("id", "ID", "decimal(22,0)"), ("hours", "HOURS", "decimal(38,10)"), ("code", "CODE", "string")]
    loaded, aside = work_orders.load_typed(df, run_dir(spark, "typed-test"), mapping, {"code": 2})
    assert loaded.columns == ["ID", "HOURS", "CODE"]
    assert sorted((int(r.ID), float(r.HOURS), r.CODE) for r in loaded.collect()) == [(1, 4.0, "AB"), (1, 4.0, "AB"), (2, 1000.0, None)]
    assert sorted((r.id, r.hours, r.columns_at_fault) for r in aside.collect()) == [
        (3, "abc", ["hours"]), (4, "", ["hours", "code"]), (5, None, ["code"])]


def test_rebuilt_history_has_no_overlaps(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    rows = [
        (1, day(1), day(9), 1, None), (1, day(1), day(2), 2, "N"), (1, day(5), None, 3, "Y"), (1, day(7), day(6), 4, None),
        (1, day(7), day(6), 4, None), (2, day(3), day(8), 5, None),
    ]
    df = spark.createDataFrame(
        rows, "job_id bigint, etl_valid_from timestamp_ntz, etl_valid_to timestamp_ntz, etl_seq_no bigint, etl_soft_del string")
    got = versions.rebuild_history(df).select("etl_seq_no", "etl_valid_to").collect()
    assert sorted(map(tuple, got)) == [(2, day(5)), (4, None), (5, day(8))]


def test_references_match_every_pair_compared(spark):
    tables = {
        "orders": [("a1", 1, "x"), ("a2", 2, "x"), ("a2", 2, None), ("A2", 3, "")],
        "assets": [("a1", 1, None), ("a2", 2, None), ("a3", 2, None), ("", 3, None)],
    }
    frames = {t: spark.createDataFrame(rows, "code string, n int, note string") for t, rows in tables.items()}
    columns = {(t, c): [r[i] for r in rows if r[i] is not None] for t, rows in tables.items() for i, c in enumerate(("code", "n", "note"))}
    for percent in (1, 25, 75, 90):
        expected = []
        for child, values in columns.items():
            for parent, held in columns.items():
                hits = [v for v in values if v in held]
                if child != parent and (child[1] == "n") == (parent[1] == "n") and values and 100 * len(hits) >= percent * len(values):
                    expected.append((*child, *parent, len(values), len(hits), len(set(values) - set(held)), len(set(held))))
        assert sorted(map(tuple, references.suggest_references(frames, percent).collect())) == sorted(expected)


def test_rules_compared_over_two_databases(spark):
    mark = uuid.uuid4().hex[:8]
    names = {"old": f"old_{mark}", "new": f"new_{mark}"}
    for side, name in names.items():
        spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir(spark, name)}'")
        for t in ("work_orders", "assets", "defects", "delivery_updates"):
            rows = [("a", None if side == "old" else "b")]
            spark.createDataFrame(rows, "code string, note string").write.saveAsTable(f"{name}.{t}")
    rule = ("rule_id bigint, table_name string, columns array<string>, check_type string, check_details string, tags string, "
            "where_clause string, severity string")
    rows = [(k, "assets", [c], "complete", "{}", None, None, "ERROR") for k, c in enumerate(("code", "note", "absent"), 1)]
    table = spark.createDataFrame(rows, rule)
    dictionary = spark.createDataFrame([], "dictionary string, value string")
    got = {r.rule_id: tuple(r)[3:] for r in rules.compare_databases(spark, table, dictionary, names).collect()}
    assert got == {1: (1, 1, 1, 1, "pass"), 2: (1, 0, 1, 1, "old_only"), 3: (0, 0, 0, 0, "both_fail")}
