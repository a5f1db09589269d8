"""Rule checks on a small invented asset table with nulls, blanks, padding and repeats."""

import json

import pytest
from pyspark.sql import functions as F

from dqlake.operators import rules as R

# Invented asset register: codes with case variants, padding, blanks and nulls.
ASSETS = [
    (1, "S-1", "K123", "XY01", "Open", "s1", "12.0"),
    (2, "S-2", "zK123z", "xy02", "open", "s2", "4"),
    (3, "S-2", "XY9", "M999", "", "s9", "-1"),
    (4, None, None, "XY", "NA", None, "abc"),
    (5, "", "k123", None, None, "s1", None),
    (6, "S-00006", "Z000", " XY1", " Open", "s2", "0"),
]
ASSET_SCHEMA = "asset_id long, serial string, owner_code string, holder_code string, state string, site_id string, qty string"

RULES = [
    (1, "assets", ["serial"], "complete", "{}", None),
    (2, "assets", ["serial"], "length", '{"max": 3}', None),
    (3, "assets", ["*_code"], "custom", '{"type": "like", "x": "XY%"}', None),
    (4, "assets", ["owner_code"], "custom", '{"type": "regex", "x": "[A-Z][0-9]{3}"}', None),
    (5, "assets", ["owner_code"], "custom", '{"type": "regex", "x": "[A-Z][0-9]{3}", "full_match": true}', None),
    (6, "assets", ["serial"], "unique", "{}", None),
    (7, "assets", ["state"], "in", '{"dictionary": "STATE"}', None),
    (8, "assets", ["site_id"], "in", '{"column": "SITES.SITE_ID"}', None),
    (9, "assets", ["qty"], "non_negative", "{}", None),
    (10, "assets", ["state"], "contained_in", '{"values": ["Open", "Closed"]}', None),
    (11, "assets", ["qty"], "data_type", '{"kind": "integer"}', None),
    (12, "assets", [], "compliance", '{"predicate": "asset_id > 1"}', None),
    (13, "assets", ["colour"], "complete", "{}", None),
    (14, "assets", ["site_id"], "in", '{"column": "DEPOTS.ID"}', None),
    (15, "ASSETS", ["SERIAL"], "complete", "{}", "asset_id <= 3"),
    (16, "assets", ["owner_code"], "custom", '{"type": "regex", "x": "([a-z"}', None),
    (17, "assets", [], "compliance", '{"predicate": "asset_id >"}', None),
    (18, "shipments", ["id"], "complete", "{}", None),
]
RULE_SCHEMA = ("rule_id long, table_name string, columns array<string>, check_type string, "
               "check_details string, where_clause string")

EXPECTED = {
    (1, "serial"): (6, 5),
    (2, "serial"): (5, 4),
    (3, "owner_code"): (5, 1),
    (3, "holder_code"): (5, 2),
    (4, "owner_code"): (5, 3),
    (5, "owner_code"): (5, 2),
    (6, "serial"): (5, 3),
    (7, "state"): (5, 3),
    (8, "site_id"): (5, 4),
    (9, "qty"): (5, 3),
    (10, "state"): (5, 1),
    (11, "qty"): (5, 3),
    (12, ""): (6, 5),
    (15, "serial"): (3, 3),
}
FATAL = {13: "missing_column", 14: "missing_reference", 16: "invalid", 17: "invalid", 18: "missing_table"}


@pytest.fixture(scope="module")
def run(spark):
    assets = spark.createDataFrame(ASSETS, ASSET_SCHEMA)
    sites = spark.createDataFrame([("s1",), ("s1",), ("s2",), (None,)], "site_id string")
    dictionary = spark.createDataFrame(
        [("STATE", "Open"), ("STATE", "Open"), ("STATE", "Closed"), ("STATE", "NA"), ("STATE", "")],
        "dictionary string, value string")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA).withColumn("tags", F.lit(None).cast("string")) \
        .withColumn("severity", F.lit("ERROR"))
    tables = {"assets": assets, "sites": sites}
    res = R.run_rules(spark, tables, rules, dictionary)
    return {(r["rule_id"], r["columns"]): r for r in res.collect()}


def test_counts_match_hand_computed(run):
    for key, (required, valid) in EXPECTED.items():
        row = run[key]
        assert (row["required"], row["valid"]) == (required, valid), key
        assert row["status"] == "ok"
        assert row["success"] == (required == valid)


def test_fatal_rules_report_why(run):
    fatal = {rid: r for (rid, _), r in run.items() if r["status"] != "ok"}
    assert {rid: r["status"] for rid, r in fatal.items()} == FATAL
    for r in fatal.values():
        assert r["required"] == 0 and r["valid"] == 0 and r["success"] is False
        assert r["error_message"]
    assert "colour" in run[(13, "colour")]["error_message"]
    assert "asset_id" in run[(13, "colour")]["error_message"]


def test_pattern_binds_each_matching_column(run):
    assert sorted(c for (rid, c) in run if rid == 3) == ["holder_code", "owner_code"]


def test_duplicate_parent_keys_do_not_inflate(spark, run):
    assets = spark.createDataFrame(ASSETS, ASSET_SCHEMA)
    sites = spark.createDataFrame([("s1",)] * 5 + [("s2",)] * 3, "site_id string")
    rules = spark.createDataFrame([RULES[7]], RULE_SCHEMA).withColumn("tags", F.lit(None).cast("string")) \
        .withColumn("severity", F.lit("ERROR"))
    res = R.run_rules(spark, {"assets": assets, "sites": sites}, rules, None).collect()[0]
    assert (res["required"], res["valid"]) == (5, 4)


def test_failed_rows_sample_takes_smallest_rows(spark):
    assets = spark.createDataFrame(ASSETS, ASSET_SCHEMA)
    rules = spark.createDataFrame([RULES[0], RULES[5]], RULE_SCHEMA).withColumn("tags", F.lit(None).cast("string")) \
        .withColumn("severity", F.lit("ERROR"))
    tables = {"assets": assets}
    bound = R.bind_rules(spark, tables, rules, None)
    plan = R.plan_rules(bound)
    results = R.attach_counts(bound, R.count_rules(spark, tables, None, plan))
    samples = {r["rule_id"]: r for r in R.failed_rows_sample(spark, tables, None, plan, results).collect()}
    assert samples[1]["failing"] == 1 and len(samples[1]["sample"]) == 1
    assert '"asset_id":4' in samples[1]["sample"][0]
    assert samples[6]["failing"] == 2
    assert ['"asset_id":2' in s for s in samples[6]["sample"]] == [True, False]


def test_regex_validity_follows_spark(spark):
    assert R._regex_error(spark, "[A-Z][0-9]{3}") is None
    assert R._regex_error(spark, "([a-z") is not None
    # Python-only named-group syntax: Spark's Java regex engine rejects it.
    assert R._regex_error(spark, "(?P<code>[A-Z]+)") is not None


def test_unusable_parameters_are_fatal(spark):
    assets = spark.createDataFrame(ASSETS, ASSET_SCHEMA)
    bad = [
        (30, "assets", ["qty"], "data_type", '{"kind": "money"}', None),
        (31, "assets", ["serial"], "length", "{}", None),
    ]
    rules = spark.createDataFrame(bad, RULE_SCHEMA).withColumn("tags", F.lit(None).cast("string")) \
        .withColumn("severity", F.lit("ERROR"))
    got = {r["rule_id"]: r["status"] for r in R.run_rules(spark, {"assets": assets}, rules, None).collect()}
    assert got == {30: "invalid", 31: "invalid"}


def _run(spark, table, rules):
    """Results and samples by rule id; ``rules`` are (id, check, details, where)."""
    rows = [(i, "jobs", [] if check == "compliance" else ["hours"], check, details, where) for i, check, details, where in rules]
    rules = spark.createDataFrame(rows, RULE_SCHEMA).withColumn("tags", F.lit(None).cast("string")).withColumn("severity", F.lit("ERROR"))
    plan, keys, results = R.count_bound(spark, {"jobs": table}, R.bind_rules(spark, {"jobs": table}, rules, None))
    samples = R.failed_rows_sample(spark, {"jobs": table}, None, plan, results, key_counts=keys)
    return {r["rule_id"]: r for r in results.collect()}, {r["rule_id"]: r["sample"] for r in samples.collect()}


def test_sql_that_fails_on_a_row_stops_only_its_own_rule(spark):
    jobs = spark.createDataFrame([(1, "3.6"), (2, "5"), (3, None)], "id long, hours string")
    found, _ = _run(spark, jobs, [
        (1, "compliance", '{"predicate": "hours > 4"}', None),
        (2, "complete", '{}', None),
        (3, "complete", '{}', "hours > 4"),
        (4, "compliance", '{"predicate": "id < 3"}', None),
        (5, "compliance", '{"predicate": "hours > 4"}', "id = 2"),
    ])
    assert {i: (r["required"], r["valid"], r["status"]) for i, r in found.items()} == {
        1: (0, 0, "invalid"), 2: (3, 2, "ok"), 3: (0, 0, "invalid"), 4: (3, 2, "ok"), 5: (1, 1, "ok")}
    assert found[1]["error_message"] and not found[1]["success"]


def test_samples_hold_open_end_dates(spark):
    jobs = spark.sql("SELECT id, cast(null AS string) AS hours, timestamp_ntz'9999-12-31 00:00:00' AS ends FROM range(9)")
    _, samples = _run(spark, jobs, [(1, "complete", '{}', None)])
    assert len(samples[1]) == 5 and all('"ends":"9999-12-31T00:00:00' in s for s in samples[1])


def test_binding_reads_no_rows(spark):
    """A cast that fails on a value is no fault that binding can see."""
    jobs = spark.createDataFrame([(1, "abc")], "id long, hours string")
    rules = spark.createDataFrame([(1, "jobs", [], "compliance", '{"predicate": "cast(hours as int) > 0"}', None)], RULE_SCHEMA)
    rules = rules.withColumn("tags", F.lit(None).cast("string")).withColumn("severity", F.lit("ERROR"))
    assert [r["status"] for r in R.bind_rules(spark, {"jobs": jobs}, rules, None).collect()] == ["ok"]


def test_rules_on_the_same_columns_share_one_join(spark):
    jobs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c")], "id long, code string")
    parents = spark.createDataFrame([("a",), ("c",)], "code string")
    given = [(1, "unique", "{}", None), (2, "unique", "{}", "id > 1"), (3, "in", '{"column": "parents.code"}', None), (4, "in", '{"column": "parents.code"}', "id = 1")]
    rules = spark.createDataFrame([(i, "jobs", ["code"], check, details, where) for i, check, details, where in given], RULE_SCHEMA)
    rules = rules.withColumn("tags", F.lit(None).cast("string")).withColumn("severity", F.lit("ERROR"))
    tables = {"jobs": jobs, "parents": parents}
    plan, keys, _ = R.count_bound(spark, tables, R.bind_rules(spark, tables, rules, None))
    flagged = R.failing_rule_slots(spark, tables, None, plan, "jobs", keys)
    ids = {r.slot: r.rule_id for r in plan}
    assert {r["id"]: {ids[s] for s in r["failed"]} for r in flagged.collect()} == {1: {1}, 2: {1}, 3: {3}, 4: set(), 5: set()}
    of_rows = [line for line in flagged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert len(of_rows) == 1


def test_only_first_failing_rows_and_keys_are_looked_at(spark):
    """A text column without order in the table, with nulls, a shared beginning and one key that half of the rows hold."""
    rows = [(None if i % 97 == 0 else f"a long shared beginning {i * 7919 % 3000:05d}", i // 2 if i % 2 else 7, None) for i in range(3000)]
    table = spark.createDataFrame([(f"{i * 7919 % 3000:05d}" if i % 97 else None, *r) for i, r in enumerate(rows)], "code string, name string, ref long, gone string")
    rules = spark.createDataFrame(
        [(1, "jobs", ["ref"], "unique", "{}", None, None, None), (2, "jobs", ["gone"], "complete", "{}", None, None, None),
         (3, "jobs", ["code"], "in", '{"column": "known.code"}', None, None, None)],
        "rule_id long, table_name string, columns array<string>, check_type string, check_details string, tags string, where_clause string, severity string")
    for columns in (["code", "name", "ref", "gone"], ["name", "code", "ref", "gone"], ["ref", "name", "code", "gone"]):
        jobs = table.select(columns)
        tables = {"jobs": jobs, "known": table.where("code > '00100'").select("code")}
        plan, keys, results = R.count_bound(spark, tables, R.bind_rules(spark, tables, rules, None))
        got = {r.rule_id: [json.loads(x) for x in r["sample"]] for r in R.failed_rows_sample(spark, tables, None, plan, results, key_counts=keys).collect()}
        whole = sorted((r.asDict() for r in jobs.collect()), key=lambda r: [(r[c] is not None, r[c] or 0) for c in columns])
        assert got[1] == [r for r in whole if r["ref"] == 7][:5]
        assert got[2] == whole[:5]
        assert got[3] == [r for r in whole if r["code"] is not None and r["code"] <= "00100"][:5]
        if columns[0] == "code":
            unknown = [r for r in plan if r.rule_id == 3]
            failing = R._failing_keys(spark, tables, None, unknown, keys)
            assert failing.count() > 90
            assert R._first_failing_keys(failing, 5).count() == 5
