"""Rule results that are kept up to date as loads arrive, without reading earlier rows again.

Counts of row-level rules add up over loads. For uniqueness and dictionary rules each load leaves how often it holds
every key; these are merged, so a later load can change the verdict on earlier rows. For references between columns it
leaves the values that others refer to, and those that are still missing after it. A load writes its results and what later loads need in one Spark write, whose success marker commits both.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.operators import rules as R
from dqlake.session import finished_writes, run_dir
from dqlake.sources.tables import read_table, read_tables

#: Tables that arrive load by load, and the time that places a row. The others come whole with the first load.
LOAD_TIMES = {"work_orders": "etl_load_ts", "delivery_updates": "landed_ts"}

_RESULT = "rule_id bigint, columns string, status string, error_message string, required bigint, valid bigint, success boolean"
_STATE = f"{_RESULT}, slot int, key array<string>, n bigint, ref_key string, part string"


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    parts = [spark.read.schema(_STATE).parquet(p) for p in paths]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], _STATE))


def finished_loads(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """The folder of every finished load, by name and in order."""
    return {path.split("/load=")[-1].split("/")[0]: path for path in finished_writes(spark, f"{state_dir}/load=*/*")}


def _missing(before: DataFrame, latest: DataFrame, new: DataFrame, arriving: list[R.BoundRule], referring: list[R.BoundRule]) -> DataFrame:
    """The values, with their counts, that no row so far has in the column they refer to.

    A value once found stays found. So values that were missing are looked for among the new rows alone, and only
    the values of ``arriving`` rules among all rows.
    """
    ref_keys = new.sparkSession.createDataFrame([(r.slot, r.ref_key) for r in referring], "slot int, ref_key string")
    wanted = [r.ref_key for r in arriving]
    references = before.where((F.col("part") == "reference") & F.col("ref_key").isin(wanted)).select("ref_key", "key")
    added = new.where("part = 'reference'").select("ref_key", "key")

    def unmet(values: DataFrame, found: DataFrame) -> DataFrame:
        values = values.select("slot", "key", "n").join(F.broadcast(ref_keys), "slot")  # one row per rule
        return values.join(found, ["ref_key", "key"], "left_anti").select("slot", "key", "n")

    missing = unmet(latest.where("part = 'missing'"), added).unionByName(unmet(new.where("part = 'key'"), references.unionByName(added)))
    return missing.groupBy("slot", "key").agg(F.sum("n").alias("n")).select(F.lit("missing").alias("part"), "*")


def add_load(
    spark: SparkSession, state_dir: str, load: str, rows: dict[str, DataFrame], bound: DataFrame, dictionary_values: DataFrame
) -> None:
    """Count the rules over one more load; a load that is finished is left alone.

    ``rows`` holds the load's rows of each table that has any, ``bound`` the rules bound to the columns of all tables. Loads
    are added in the order of their names. A stopped load leaves an unfinished folder that nobody reads.
    """
    done = finished_loads(spark, state_dir)
    if load in done:
        return
    before = _read(spark, [path for name, path in done.items() if name < load])
    latest = _read(spark, [path for name, path in done.items() if name < load][-1:])
    slots = {(r.rule_id, r.columns): r.slot for r in R.plan_rules(bound)}
    broken = latest.where("part = 'result' AND status = 'invalid'").select("rule_id", "error_message").distinct().collect()  # a few rules

    def counted(runnable: DataFrame) -> None:
        plan, out = R.plan_rules(runnable), run_dir(spark, "rule_load")
        for rule in plan:
            rule.slot = slots[rule.rule_id, rule.columns]
        unique = [r for r in plan if r.check_type == "unique"]
        listed = [r for r in plan if r.check_type == "in" and r.ref_key.startswith("d:")]
        referring = [r for r in plan if r.check_type == "in" and r.ref_key.startswith("c:")]
        in_columns = [r.ref_key for r in referring if r.ref_key[2:].rsplit(".", 1)[0] in rows]
        new = [R.keyed_count_table(rows, [r for r in unique + listed + referring if r.table in rows]), R.reference_values(rows, None, in_columns)]
        new = [df.select(F.lit(part).alias("part"), "*") for part, df in zip(("key", "reference"), new, strict=True) if df is not None]
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), new, spark.createDataFrame([], _STATE)).write.parquet(f"{out}/new")
        new = spark.read.parquet(f"{out}/new")

        _missing(before, latest, new, [r for r in referring if r.table in rows], referring).write.parquet(f"{out}/missing")
        missing = spark.read.parquet(f"{out}/missing")
        # Totals so far of the rules that only add up or whose table has no new rows.
        settled = [r for r in plan if r.check_type in R.ROW_LEVEL] + [r for r in unique if r.table not in rows]
        totals = latest.where("part = 'result'").select("rule_id", "columns", "required", "valid")
        parts = [
            R.count_rules(spark, rows, None, [r for r in plan if r.check_type in R.ROW_LEVEL and r.table in rows]),
            totals.where(F.col("rule_id").isin([r.rule_id for r in settled])),
        ]
        if referring:  # Every value counts as found, less those that are missing.
            values = new.where("part = 'key'").select("slot", "n", F.col("n").alias("found"))
            values = values.unionByName(missing.select("slot", F.lit(0).alias("n"), (-F.col("n")).alias("found")))
            ids = spark.createDataFrame([(r.slot, r.rule_id, r.columns) for r in referring], "slot int, rule_id bigint, columns string")
            values = values.join(F.broadcast(ids), "slot").groupBy("rule_id", "columns")
            parts += [
                values.agg(F.sum("n").alias("required"), F.sum("found").alias("valid")),
                totals.where(F.col("rule_id").isin([r.rule_id for r in referring])).withColumn("valid", F.col("required")),
            ]
        for rules in ([r for r in unique if r.table in rows], listed):
            if rules:
                keys = before.unionByName(new).where((F.col("part") == "key") & F.col("slot").isin([r.slot for r in rules]))
                keys = keys.groupBy("slot", "key").agg(F.sum("n").alias("n"))
                parts.append(R.keyed_results(spark, {}, dictionary_values, rules, key_counts=keys))
        counts = reduce(DataFrame.unionByName, parts).groupBy("rule_id", "columns").agg(F.sum("required").alias("required"), F.sum("valid").alias("valid"))
        results = R.attach_counts(runnable, counts).select(F.lit("result").alias("part"), *(c.split()[0] for c in _RESULT.split(", ")))
        kept = new.where((F.col("part") != "key") | F.col("slot").isin([r.slot for r in unique + listed]))
        kept = kept.unionByName(missing, allowMissingColumns=True).unionByName(results, allowMissingColumns=True)
        kept.write.partitionBy("part").parquet(f"{state_dir}/load={load}/{uuid.uuid4().hex}")

    R.run_bound(rows, R.set_aside(bound, {r.rule_id: r.error_message for r in broken}), counted)


def read_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """The results after every finished load, which ``load`` names."""
    parts = [_read(spark, [path]).select(F.lit(load).alias("load"), "*") for load, path in finished_loads(spark, state_dir).items()]
    none = spark.createDataFrame([], f"load string, {_STATE}")
    return reduce(DataFrame.unionByName, parts, none).where("part = 'result'").drop("part", "slot", "key", "n", "ref_key")


def quarterly_loads(tables: dict[str, DataFrame]) -> list[tuple[str, dict[str, DataFrame]]]:
    """The rows that arrive in each quarter with any. Rows without a time come with the first load."""
    times = [tables[t].select(F.trunc(F.col(c).cast("date"), "quarter").alias("quarter")) for t, c in LOAD_TIMES.items()]
    quarters = sorted(r.quarter for r in reduce(DataFrame.unionByName, times).where("quarter IS NOT NULL").distinct().collect())
    out = []
    for i, quarter in enumerate(quarters):
        end = datetime.date(quarter.year + quarter.month // 10, (quarter.month + 2) % 12 + 1, 1)
        rows = {}
        for t, df in tables.items():
            if t in LOAD_TIMES:
                time = F.col(LOAD_TIMES[t])
                inside = (time >= F.lit(str(quarter)).cast("timestamp_ntz")) & (time < F.lit(str(end)).cast("timestamp_ntz"))
                rows[t] = df.where(inside | time.isNull() if i == 0 else inside)
            elif i == 0:
                rows[t] = df
        out.append((str(quarter), rows))
    return out


def rule_run_incremental(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The results of the whole rule set after each quarter's load.

    With a ``state_dir`` of an earlier run, only loads that it hasn't finished are read.
    """
    state_dir = state_dir or run_dir(spark, "rule_loads")
    tables, dictionary = read_tables(spark, base_dir), read_table(spark, base_dir, "dictionary_values")
    bound = R.bind_rules(spark, tables, read_table(spark, base_dir, "dq_rules"), dictionary)
    for load, rows in quarterly_loads(tables):
        add_load(spark, state_dir, load, rows, bound, dictionary)
    return read_results(spark, state_dir).select(
        F.col("load").cast("date").alias("load_quarter"), "rule_id", "columns", "required", "valid", "success")
