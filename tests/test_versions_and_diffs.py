"""Versions at a time and row differences against plain versions. All rows are made up for the tests."""

import random
from datetime import datetime, timedelta

from dqlake.operators import row_diff
from dqlake.operators.row_diff import diff_rows
from dqlake.operators.versions import with_version_at

START = datetime(2024, 1, 1)
HISTORY = "job long, etl_valid_from timestamp_ntz, etl_valid_to timestamp_ntz, etl_seq_no long, etl_soft_del string, state string"


def test_version_at_equals_a_search_of_all_versions(spark):
    """Versions that overlap, leave gaps, are inverted, repeat or load out of order."""
    draw = random.Random(8)
    history = []
    for seq in range(400):
        begin = START + timedelta(hours=draw.randrange(200), microseconds=draw.randrange(3))
        end = draw.choice([None, begin + timedelta(hours=draw.randrange(-5, 60)), begin + timedelta(microseconds=draw.randrange(9))])
        history.append((draw.randrange(12), begin, end, seq, draw.choice(["Y", "N", None, None]), f"s{seq}"))
    times = [None, *(h[1] for h in history[:60]), *(h[2] for h in history[:60]), *(START + timedelta(hours=i) for i in range(0, 240, 5))]
    events = [(i, draw.choice([None, *range(14)]), t) for i, t in enumerate(times)]
    want = {}
    for i, job, t in events:
        valid = [h for h in history if job is not None and t and h[0] == job and h[1] <= t and (h[2] is None or t < h[2])]
        newest = max(valid, key=lambda h: h[3], default=None)
        want[i] = (newest[3], newest[5]) if newest and newest[4] != "Y" else (None, None)
    got = with_version_at(
        spark.createDataFrame(events, "id long, job long, raised timestamp_ntz"), spark.createDataFrame(history + history[:90], HISTORY),
        "job", "raised", ["etl_seq_no", "state"],
    )
    rows = got.collect()
    assert {r.id: (r.etl_seq_no, r.state) for r in rows} == want
    assert len(rows) == len(events)


def test_differences_of_rows(spark):
    schema = "id long, a string, b double, extra int"
    source = [(1, "x", 1.0, 1), (2, "", 1.0, 1), (3, "z", 1.0, 1), (3, "z", 1.0, 1), (4, "w", None, 1), (5000, "q", 2.0, 1), (None, "n", 1.0, 1), (7, "p", 1.0, 1), (7, "q", 2.0, 1)]
    copy = [(1, "x", 1.0), (2, None, 1.0), (3, "z", 1.0), (4, "W", 3.0), (9000, "q", 2.0), (None, "n", 1.0), (7, "q", 2.0), (7, "r", 1.0)]
    source, copy = spark.createDataFrame(source, schema), spark.createDataFrame(copy, "id long, a string, b double")
    found = {r.row_key: tuple(r)[1:] for r in diff_rows(source, copy, "id").collect()}
    assert found == {
        2: ("changed", 1, 1, ["a"]), 3: ("changed", 2, 1, []), 4: ("changed", 1, 1, ["a", "b"]),
        5000: ("removed", 1, 0, None), 9000: ("added", 0, 1, None), 7: ("changed", 2, 2, ["a"]),
    }
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {r.row_key: tuple(r)[1:] for r in diff_rows(copy, source, "id").collect()}
    assert back == {k: (turned[c], m, n, columns) for k, (c, n, m, columns) in found.items()}
    assert diff_rows(source, source, "id").count() == 0
    assert diff_rows(source.where("false"), copy.where("false"), "id").count() == 0


def test_values_are_compared_only_for_keys_that_differ(spark, monkeypatch):
    kept, saved = {}, row_diff._saved
    monkeypatch.setattr(row_diff, "_saved", lambda df, name: kept.setdefault(name, saved(df, name)))
    source = spark.range(900).selectExpr("id", "'same' AS a", "id % 7 AS b")
    copy = source.selectExpr("id", "a", "IF(id = 500, -1, b) AS b")
    assert [tuple(r) for r in diff_rows(source, copy, "id").collect()] == [(500, "changed", 1, 1, ["b"])]
    assert [r.row_key for r in kept["row_diff_keys"].collect()] == [500]
