"""The rule engine against a brute-force evaluation of every rule, row by row.

The brute force binds names with plain Python, evaluates where clauses and
predicates with DuckDB, and judges values with Python's own string and number
handling. It runs on the smallest tables and on the table copies with odd
rows (nulls, repeats, repeated keys).
"""

import datetime
import fnmatch
import json
import math
import re

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from dqlake.plans import rules as rule_jobs

TABLES = ["work_orders", "assets", "defects", "delivery_updates"]


def _load(base):
    con = duckdb.connect()
    frames = {}
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        frames[t] = pq.read_table(f"{base}/{t}.parquet").to_pandas(types_mapper=pd.ArrowDtype)
    rules = con.execute(f"SELECT * FROM read_parquet('{base}/dq_rules.parquet')").fetchdf()
    dv = con.execute(f"SELECT * FROM read_parquet('{base}/dictionary_values.parquet')").fetchdf()
    return con, frames, rules, dv


def _bool_column(con, table, expr):
    try:
        out = con.execute(f"SELECT COALESCE(CAST(({expr}) AS BOOLEAN), false) AS b FROM {table}").fetchdf()["b"]
        return out.astype(bool).to_numpy()
    except duckdb.Error:
        return None


def _present(v):
    return not (v is None or v is pd.NA or v is pd.NaT)


NUM = re.compile(r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?")


def _as_text(v):
    return v if isinstance(v, str) else str(v)


def _ts_ok(s):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})([T ](\d{2}:\d{2}:\d{2})(\.\d+)?)?", s)
    if not m:
        return False
    try:
        datetime.datetime.strptime(m.group(1) + " " + (m.group(3) or "00:00:00"), "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _passes(check, d, v, dtype):
    s = _as_text(v)
    if check == "length":
        return len(s) <= int(d["max"])
    if check == "custom":
        if d.get("type") == "like":
            rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in d["x"])
            return re.fullmatch(rx, s, re.S) is not None
        return (re.fullmatch(d["x"], s) if d.get("full_match") else re.search(d["x"], s)) is not None
    if check == "contained_in":
        return s in [x if isinstance(x, str) else json.dumps(x) for x in d["values"]]
    if check == "non_negative":
        if dtype.kind in "iuf":
            return not (isinstance(v, float) and math.isnan(v)) and v >= 0
        t = s.strip()
        return NUM.fullmatch(t) is not None and float(t) >= 0
    if check == "data_type":
        kind = d["kind"]
        if kind == "integer":
            return dtype.kind in "iu" or re.fullmatch(r"[+-]?\d+", s) is not None
        if kind == "fraction":
            return dtype.kind in "iuf" or re.fullmatch(r"[+-]?(\d+(\.\d+)?|\.\d+)", s) is not None
        if kind == "boolean":
            return s.lower() in ("true", "false")
        if kind == "timestamp":
            return dtype.kind == "M" or _ts_ok(s)
    raise AssertionError(check)


def brute_force(base):
    con, frames, rules, dv = _load(base)
    lower = {t.lower(): t for t in TABLES}
    out = {}
    for _, r in rules.iterrows():
        t = lower.get(r["table_name"].lower())
        if t is None:
            continue
        df = frames[t]
        cols = list(r["columns"])
        bindings = []
        if len(cols) == 1 and "*" in cols[0]:
            bindings = [[c] for c in df.columns if fnmatch.fnmatchcase(c.lower(), cols[0].lower())]
        else:
            m = [next((c for c in df.columns if c.lower() == n.lower()), None) for n in cols]
            if any(x is None for x in m):
                continue
            bindings = [m]
        d = json.loads(r["check_details"])
        where = _bool_column(con, t, r["where_clause"]) if r["where_clause"] else [True] * len(df)
        if where is None:
            continue
        check = r["check_type"]
        if check == "custom" and d.get("type") == "regex":
            try:
                re.compile(d["x"])
            except re.error:
                continue
        if check == "in":
            if "column" in d:
                rt, rc = d["column"].rsplit(".", 1)
                pt = lower.get(rt.lower())
                if pt is None:
                    continue
                pc = next((c for c in frames[pt].columns if c.lower() == rc.lower()), None)
                if pc is None:
                    continue
                ref = {_as_text(v) for v in frames[pt][pc] if _present(v)}
            else:
                vals = dv[dv["dictionary"] == d.get("dictionary")]["value"]
                if len(vals) == 0:
                    continue
                ref = set(vals)
        if check == "compliance":
            p = _bool_column(con, t, d["predicate"])
            if p is None:
                continue
            out[(r["rule_id"], "")] = (int(sum(where)), int(sum(w and x for w, x in zip(where, p))))
            continue
        for b in bindings:
            key = (r["rule_id"], ",".join(b))
            if check == "complete":
                vals = df[b[0]].tolist()
                out[key] = (int(sum(where)), int(sum(w and _present(v) for w, v in zip(where, vals))))
            elif check == "unique":
                rows = [tuple(_as_text(x) for x in row) for w, row in zip(where, df[b].itertuples(index=False))
                        if w and all(_present(x) for x in row)]
                counts = pd.Series(rows, dtype=object).value_counts() if rows else pd.Series(dtype=int)
                out[key] = (len(rows), int(sum(1 for row in rows if counts[row] == 1)))
            else:
                col = df[b[0]]
                vals = [v for w, v in zip(where, col.tolist()) if w and _present(v)]
                if check == "in":
                    ok = sum(_as_text(v) in ref for v in vals)
                else:
                    ok = sum(_passes(check, d, v, col.dtype) for v in vals)
                out[key] = (len(vals), int(ok))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_run_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = brute_force(base)
    got = {(r["rule_id"], r["columns"]): (r["required"], r["valid"])
           for r in rule_jobs.rule_run(spark, base).where("error_message IS NULL").collect()}
    assert set(got) == set(expected)
    bad = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not bad
