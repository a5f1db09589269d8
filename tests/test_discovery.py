"""Rules, keys and repairs found in data, against plain versions. All rows are made up for the tests."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dqlake.operators import induction, keys
from dqlake.operators import rules as R
from dqlake.sources.tables import read_tables


def test_thresholds_are_the_tightest(spark):
    codes = ["A"] * 60 + ["b "] * 35 + ["LONGER"] * 3 + [""] * 1 + ["once"] + [None] * 20
    table = spark.createDataFrame([(i, c, str(i % 7)) for i, c in enumerate(codes)], "id long, code string, digits string")
    found = {(r.column_name, r.check_type): r for r in induction.suggest_rules(spark, {"t": table}).collect()}
    assert found["code", "length"].max_length == 2
    assert found["code", "contained_in"]["values"] == ["", "A", "LONGER", "b ", "once"]
    assert (found["code", "contained_in"].required, found["code", "contained_in"].valid) == (100, 100)
    assert found["digits", "data_type"].kind == "integer"
    assert ("code", "complete") not in found and ("code", "unique") not in found and ("id", "unique") in found
    assert induction.suggest_rules(spark, {"t": table.where("false")}).count() == 0


def _keys_by_hand(rows, names, percent):
    rows = list(set(rows))
    found = {}
    for size in (1, 2, 3):
        for s in combinations(range(len(names)), size):
            if any(set(f) <= set(s) for f in found):
                continue
            held = [tuple(r[i] for i in s) for r in rows]
            alone = sum(None not in k and held.count(k) == 1 for k in held)
            if rows and alone * 100 >= len(rows) * percent:
                found[s] = alone
    return {(tuple(names[i] for i in s), len(rows), n) for s, n in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_keys_equal_a_search_of_all_sets(spark, seed):
    draw = random.Random(seed)
    names = ["a", "b", "c", "d", "e"]
    rows = [(draw.randrange(12), draw.choice("xyzXYZ") + draw.choice(" _"), draw.choice([None, *range(30)]), i % 40, draw.randrange(5)) for i in range(200)]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "a int, b string, c int, d int, e int")
    for percent in (99, 60):
        got = {(tuple(c), n, k) for c, n, k in keys.identifying_sets(table, percent)}
        assert got == _keys_by_hand(rows, names, percent)
    assert keys.identifying_sets(table.where("false")) == []


def test_rows_that_repeat_change_no_key(spark, data_root):
    defects = read_tables(spark, f"{data_root}/sf0.001")["defects"]
    once = keys.identifying_sets(defects)
    assert ["defect_id"] in [c for c, _, _ in once]
    assert keys.identifying_sets(defects.union(defects.where(F.col("defect_id") % 2 == 0))) == once


def _edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def _changed(draw, text, n):
    for _ in range(n):
        at = draw.randrange(len(text) + 1)
        text = draw.choice([text[:at] + "é" + text[at:], text[: max(0, at - 1)] + text[at:], text[: max(0, at - 1)] + "x" + text[at:]])
    return text


def _implications_by_hand(rows, names, percent=95):
    """Every condition set against every result, counted row by row."""
    def held(items):
        return sum(all(r[c] == v for c, v in items) for r in rows)

    items = sorted({(c, r[c]) for r in rows for c in range(len(names)) if r[c] is not None})
    found = set()
    for size in (1, 2):
        for given in combinations(items, size):
            for result in items:
                if len({c for c, _ in (*given, result)}) <= size:
                    continue
                valid, required = held([*given, result]), held(given)
                if valid < 10 or valid * 100 < len(rows) or valid * 100 < required * percent or held([result]) * 100 >= len(rows) * percent:
                    continue
                if size == 2 and any(held([g, result]) * 100 >= held([g]) * percent for g in given):
                    continue
                found.add((tuple((names[c], v) for c, v in given), names[result[0]], result[1], required, valid))
    return found


def test_conditional_rules_equal_a_search_of_all_conditions(spark):
    draw, rows = random.Random(8), []
    for _ in range(600):
        kind, place = draw.choice(["a", "A", "a ", "it's"]), draw.choice(["x", "y\\", None, ""])
        linked = "both" if (kind, place) == ("a", "x") else draw.choice(["p", "q"])
        rows.append((kind, place, linked, "D" if kind == "A" else draw.choice(["U", "I"]), "same"))
    names = ["kind", "place", "linked", "operation", "constant"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    found = induction.conditional_rules(table)
    got = {(tuple(tuple(c) for c in r.conditions), *r[1:]) for r in found.collect()}
    assert got == _implications_by_hand(rows, names) and len(got) > 3
    assert induction.conditional_rules(table.where("false")).count() == 0

    rules = induction.implications_as_rules(found.withColumn("table_name", F.lit("t")), 1)
    run = R.run_rules(spark, {"t": table}, rules, None)
    assert sorted((r.required, r.valid) for r in run.collect()) == sorted(r[3:] for r in got)
