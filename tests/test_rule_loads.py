"""Rule results after each load equal a run over all rows so far. All rows are made up for the tests."""

import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlake.operators import rules as R
from dqlake.plans import rule_loads

RULES = [
    (1, "jobs", ["code"], "unique", "{}", None), (2, "jobs", ["code"], "in", '{"column": "PARENTS.CODE"}', None),
    (3, "jobs", ["hours"], "complete", "{}", "id > 1"), (4, "jobs", [], "compliance", '{"predicate": "cast(hours as int) > 1"}', None),
    (5, "jobs", ["code"], "in", '{"dictionary": "D"}', None), (6, "jobs", ["colour"], "complete", "{}", None),
]
LOADS = {
    "2024-01": ([(1, "a", "2"), (2, "b", "1"), (3, None, None)], [("a",)]),
    "2024-02": ([(4, "a", "5")], [("b",), ("b",)]),
    "2024-03": ([(5, "c", "abc"), (6, "c", "7")], []),
    "2024-04": ([(7, "d", "7")], [("c",)]),
}


@pytest.fixture(scope="module")
def setting(spark):
    loads = {
        name: {"jobs": spark.createDataFrame(jobs, "id long, code string, hours string"), "parents": spark.createDataFrame(parents, "code string")}
        for name, (jobs, parents) in LOADS.items()
    }
    rules = spark.createDataFrame(RULES, "rule_id long, table_name string, columns array<string>, check_type string, check_details string, where_clause string")
    rules = rules.withColumn("tags", F.lit(None).cast("string")).withColumn("severity", F.lit("ERROR"))
    return loads, rules, spark.createDataFrame([("D", "a"), ("D", "c")], "dictionary string, value string")


def _counts(df):
    return {(r.rule_id, r.columns): (r.required, r.valid, r.success) for r in df.collect()}


def test_each_load_equals_a_run_over_all_rows_so_far(spark, setting):
    loads, rules, dictionary = setting
    state = tempfile.mkdtemp(prefix="dqlake-tests-")
    bound = R.bind_rules(spark, loads["2024-01"], rules, dictionary)
    whole = {}
    for name, rows in loads.items():
        rule_loads.add_load(spark, state, name, rows, bound, dictionary)
        whole = {t: reduce(DataFrame.unionByName, [whole[t], df]) if t in whole else df for t, df in rows.items()}
        got = _counts(rule_loads.read_results(spark, state).where(F.col("load") == name))
        assert got == _counts(R.run_rules(spark, whole, rules, dictionary)), name
    before = rule_loads.finished_loads(spark, state)
    rule_loads.add_load(spark, state, "2024-02", loads["2024-04"], bound, dictionary)
    assert rule_loads.finished_loads(spark, state) == before and len(before) == len(LOADS)


def test_a_stopped_load_is_done_again(spark, setting, monkeypatch):
    loads, rules, dictionary = setting
    state = tempfile.mkdtemp(prefix="dqlake-tests-")
    bound = R.bind_rules(spark, loads["2024-01"], rules, dictionary)
    rule_loads.add_load(spark, state, "2024-01", loads["2024-01"], bound, dictionary)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(R, "attach_counts", stop)
        with pytest.raises(KeyboardInterrupt):
            rule_loads.add_load(spark, state, "2024-02", loads["2024-02"], bound, dictionary)
    assert list(rule_loads.finished_loads(spark, state)) == ["2024-01"]
    rule_loads.add_load(spark, state, "2024-02", loads["2024-02"], bound, dictionary)
    assert _counts(rule_loads.read_results(spark, state).where("load = '2024-02'"))[1, "code"] == (3, 1, False)


def test_a_load_leaves_only_missing_references(spark, setting):
    """Later loads look for these values alone, not for all earlier ones."""
    loads, rules, dictionary = setting
    state = tempfile.mkdtemp(prefix="dqlake-tests-")
    bound = R.bind_rules(spark, loads["2024-01"], rules, dictionary)
    slot = next(r.slot for r in R.plan_rules(bound) if r.rule_id == 2)
    left = {}
    for name in ("2024-01", "2024-02", "2024-03"):
        rule_loads.add_load(spark, state, name, loads[name], bound, dictionary)
        kept = spark.read.parquet(rule_loads.finished_loads(spark, state)[name]).where(F.col("slot") == slot)
        left[name] = [(r.key, r.n) for r in kept.collect()]
    assert left == {"2024-01": [(["b"], 1)], "2024-02": [], "2024-03": [(["c"], 2)]}
