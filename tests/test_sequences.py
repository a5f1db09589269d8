"""Frequent sequences of states and daily counts, against plain versions. All rows are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from dqlake.operators import sequences as S
from dqlake.operators.versions import live_daily, snapshot_as_of


def test_sequences_equal_a_count_of_all_of_them(spark):
    draw = random.Random(3)
    rows = [(job, n, n, draw.choice(["1", "2", "02", " 2", "", None])) for job in range(150) for n in range(draw.randrange(8))]
    rows += rows[::3] + [(7, None, 99, "1")]
    paths = {}
    for job, n, _, state in sorted(set(rows), key=str):
        if n is not None and state is not None and paths.setdefault(job, [])[-1:] != [state]:
            paths[job].append(state)
    held, direct = Counter(), Counter()
    for p in paths.values():
        held.update({tuple(p[i] for i in c) for k in range(2, len(p) + 1) for c in combinations(range(len(p)), k)})
        direct.update({tuple(p[i:j]) for i in range(len(p)) for j in range(i + 2, len(p) + 1)})
    table = spark.createDataFrame(rows, "job int, version int, seq int, state string")
    found = S.frequent_sequences(S.state_paths(table, "job", "state", ["version", "seq"]), 4).collect()
    assert {(tuple(r.sequence), r["keys"], r.direct) for r in found} == {(p, n, direct[p]) for p, n in held.items() if n >= 4}
    assert S.frequent_sequences(S.state_paths(table.where("false"), "job", "state", ["version", "seq"]), 1).count() == 0


def test_daily_counts_equal_a_snapshot_of_each_day(spark):
    draw, rows = random.Random(5), []
    for n in range(120):
        begin = draw.randrange(14)
        end = draw.choice([None, begin + draw.randrange(-1, 9)])
        hour = draw.choice(["00:00:00", "13:30:00"])
        rows.append((n % 30, f"2024-01-{begin + 1:02} {hour}", None if end is None else f"2024-01-{max(1, end):02} 00:00:00", n, draw.choice("YNN"), draw.choice(["1", "02", None])))
    schema = "job_id int, begins string, ends string, etl_seq_no int, etl_soft_del string, state string"
    table = spark.createDataFrame(rows + rows[:20], schema).selectExpr(
        "job_id", "cast(begins as timestamp_ntz) etl_valid_from", "cast(ends as timestamp_ntz) etl_valid_to", "etl_seq_no", "etl_soft_del", "state")
    got = {(str(r.day), r.state): r["keys"] for r in live_daily(table, "state", "2024-01-03", "2024-01-12").collect()}
    assert len(got) == 30
    for day in ("2024-01-03", "2024-01-07", "2024-01-12"):
        live = Counter(r.state for r in snapshot_as_of(table, ts=f"{day} 00:00:00").collect())
        assert {s: got[day, s] for s in ("1", "02", None)} == {s: live[s] for s in ("1", "02", None)}
