"""Report jobs over saved rule results (``rule_outcomes``) and the verification history
(``check_history``), plus publishing a rule run into that history."""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlake.functions import synthetic
from dqlake.operators.levels import level_rows
from dqlake.plans import rules as rule_jobs
from dqlake.session import run_dir, shared_dir
from dqlake.sources import csv_io
from dqlake.sources.tables import read_table

RESULT_COLUMNS = ["run_id", "rule_id", "table_name", "columns", "check_type", "check_details", "tags",
                  "required", "valid", "error_message"]


FATAL_RESULTS_SQL = """
SELECT run_id, rule_id, table_name, columns, check_type, check_details, tags, required, valid, error_message
FROM rule_outcomes WHERE error_message IS NOT NULL
"""


def fatal_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved results of rules that could not run; also exported as one '$$'-separated CSV."""
    out = run_dir(spark, "fatal_results")
    fatal = read_table(spark, base_dir, "rule_outcomes").where(F.col("error_message").isNotNull()).select(*RESULT_COLUMNS)
    csv_io.write_log(fatal.orderBy("table_name", "columns", "rule_id").coalesce(1), f"{out}/fatal", sep="$$")
    return fatal


def _latest_run(ro: DataFrame) -> DataFrame:
    return ro.select("run_id", "run_ts").distinct().orderBy(F.desc("run_ts"), F.desc("run_id")).limit(1)


def positioned(df: DataFrame, order: list, out_dir: str) -> DataFrame:
    """Rows with ``position`` 1..n in ``order``, computed without a single-task window.

    Rows are range-partitioned by the order, written once (so partition
    membership is fixed), counted per partition, and numbered within each
    partition from that partition's offset.
    """
    spark = df.sparkSession
    path = f"{out_dir}/ranged"
    df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = sorted((r["__pid"], r["n"]) for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = {}, 0
    for pid, n in sizes:  # one entry per partition
        offsets[pid] = acc
        acc += n
    off = F.create_map(*[x for pid, o in offsets.items() for x in (F.lit(pid), F.lit(o).cast("bigint"))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    w = Window.partitionBy("__pid").orderBy(*order)
    return ranged.withColumn("position", off[F.col("__pid")] + F.row_number().over(w)).drop("__pid")


ORDERED_REPORT_SQL = """
WITH lr AS (SELECT run_id FROM rule_outcomes ORDER BY run_ts DESC, run_id DESC LIMIT 1)
SELECT row_number() OVER (ORDER BY table_name, columns, rule_id, check_details, error_message NULLS FIRST) AS position,
       rule_id, table_name, columns, check_type, required, valid, error_message
FROM rule_outcomes WHERE run_id = (SELECT run_id FROM lr)
"""


def ordered_report(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's results in report order with an explicit position."""
    ro = read_table(spark, base_dir, "rule_outcomes")
    run = ro.join(_latest_run(ro).select("run_id"), "run_id", "left_semi") if run_id is None else ro.where(F.col("run_id") == run_id)
    order = [F.col("table_name").asc(), F.col("columns").asc(), F.col("rule_id").asc(),
             F.col("check_details").asc(), F.col("error_message").asc_nulls_first()]
    pos = positioned(run.select("rule_id", "table_name", "columns", "check_type", "check_details", "required", "valid",
                                "error_message"), order, run_dir(spark, "ordered_report"))
    return pos.select("position", "rule_id", "table_name", "columns", "check_type", "required", "valid", "error_message")


RESULT_LAYOUT_CONVERT_SQL = """
SELECT rule_id, table_name AS "table", columns, check_type AS "check", required, valid, tags,
       check_details AS length, error_message AS "errorMessage" FROM rule_outcomes
"""


def to_short_layout(results: DataFrame) -> DataFrame:
    """The nine-column layout: details travel as ``length`` whatever the check."""
    return results.select(
        "rule_id", F.col("table_name").alias("table"), "columns", F.col("check_type").alias("check"),
        "required", "valid", "tags", F.col("check_details").alias("length"), F.col("error_message").alias("errorMessage"),
    )


def result_layout_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved results converted from the long layout to the short nine-column layout."""
    return to_short_layout(read_table(spark, base_dir, "rule_outcomes"))


def result_log_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the saved results as '$$'- and ','-separated logs and read both back."""
    ro = read_table(spark, base_dir, "rule_outcomes")
    out = run_dir(spark, "result_log")
    parts = []
    for i, sep in enumerate(["$$", ","]):
        path = f"{out}/log{i}"
        csv_io.write_log(ro, path, sep=sep)
        parts.append(csv_io.read_log(spark, path, ro.schema, sep=sep).select(F.lit(sep).alias("sep"), *ro.columns))
    return parts[0].unionByName(parts[1])


def _two_latest_runs(ro: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc("run_ts"), F.desc("run_id"))
    return ro.select("run_id", "run_ts").distinct().orderBy(F.desc("run_ts"), F.desc("run_id")).limit(2) \
        .withColumn("k", F.row_number().over(w))


COMPARE_RUNS_SQL = """
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_ts DESC, run_id DESC) AS k
              FROM (SELECT DISTINCT run_id, run_ts FROM rule_outcomes)),
     r AS (SELECT o.*, CASE WHEN k = 1 THEN 'A' ELSE 'B' END AS side FROM rule_outcomes o JOIN runs USING (run_id) WHERE k <= 2),
     s AS (SELECT table_name, columns, check_type, check_details,
                  CASE WHEN bool_or(side = 'B' AND (error_message IS NOT NULL OR valid < required)) THEN 'fail'
                       WHEN bool_or(side = 'B') THEN 'pass' ELSE 'absent' END AS before,
                  CASE WHEN bool_or(side = 'A' AND (error_message IS NOT NULL OR valid < required)) THEN 'fail'
                       WHEN bool_or(side = 'A') THEN 'pass' ELSE 'absent' END AS after,
                  list_sort(coalesce(list(DISTINCT rule_id) FILTER (WHERE side = 'A'), [])) AS rule_ids
           FROM r GROUP BY ALL)
SELECT table_name, columns, check_type, check_details, before, after,
       CASE WHEN before = 'fail' AND after = 'fail' THEN 'lasting' WHEN after = 'fail' THEN 'new'
            WHEN before = 'fail' THEN 'resolved' ELSE 'ok' END AS status,
       rule_ids, len(rule_ids) > 1 AS duplicate
FROM s
"""


def compare_runs(spark: SparkSession, base_dir: str, before: int | None = None, after: int | None = None) -> DataFrame:
    """New, resolved and lasting failures between two runs, matching rules by what they check."""
    ro = read_table(spark, base_dir, "rule_outcomes")
    if before is None or after is None:
        runs = _two_latest_runs(ro)
        tag = runs.select("run_id", F.when(F.col("k") == 1, F.lit("A")).otherwise(F.lit("B")).alias("side"))
    else:
        tag = spark.createDataFrame([(after, "A"), (before, "B")], "run_id bigint, side string")
    key = ["table_name", "columns", "check_type", "check_details"]
    rows = ro.join(tag, "run_id")
    fails = F.col("error_message").isNotNull() | (F.col("valid") < F.col("required"))
    st = rows.groupBy(*key).agg(
        F.max(F.when(F.col("side") == "B", 1)).alias("b_has"),
        F.max(F.when((F.col("side") == "B") & fails, 1)).alias("b_fail"),
        F.max(F.when(F.col("side") == "A", 1)).alias("a_has"),
        F.max(F.when((F.col("side") == "A") & fails, 1)).alias("a_fail"),
        F.array_sort(F.collect_set(F.when(F.col("side") == "A", F.col("rule_id")))).alias("rule_ids"),
    )

    def state(has, fail):
        return F.when(F.col(fail).isNotNull(), F.lit("fail")).when(F.col(has).isNotNull(), F.lit("pass")).otherwise(F.lit("absent"))

    b, a = state("b_has", "b_fail"), state("a_has", "a_fail")
    status = (F.when((b == "fail") & (a == "fail"), F.lit("lasting"))
              .when(a == "fail", F.lit("new")).when(b == "fail", F.lit("resolved")).otherwise(F.lit("ok")))
    return st.select(*key, b.alias("before"), a.alias("after"), status.alias("status"),
                     F.col("rule_ids").cast("array<bigint>").alias("rule_ids"),
                     (F.size("rule_ids") > 1).alias("duplicate"))


TABLE_HEALTH_SCORECARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM rule_outcomes),
     lr AS (SELECT table_name, arg_max(run_id, (run_ts, run_id)) AS run_id FROM d GROUP BY 1),
     l AS (SELECT d.* FROM d JOIN lr USING (table_name, run_id)),
     pr AS (SELECT table_name, run_id, run_ts, rule_id, bool_or(error_message IS NOT NULL) AS fatal,
                   bool_or(valid < required) AS failing FROM l GROUP BY ALL),
     c AS (SELECT table_name, run_id, run_ts, count(*) AS rules, count(*) FILTER (WHERE fatal) AS fatal,
                  count(*) FILTER (WHERE NOT fatal AND failing) AS failing FROM pr GROUP BY ALL),
     rw AS (SELECT table_name, sum(required) AS rows_checked,
                   sum(CASE WHEN error_message IS NULL THEN required - valid ELSE 0 END) AS rows_failed FROM l GROUP BY 1)
SELECT table_name, run_id, run_ts, rules, fatal, failing, rules - fatal - failing AS passing,
       (rules - fatal - failing) / rules AS pass_rate, rows_checked::BIGINT, rows_failed::BIGINT
FROM c JOIN rw USING (table_name)
"""


def table_health_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each table scored on its latest saved run: passing, failing and fatal rules, rows failed."""
    ro = read_table(spark, base_dir, "rule_outcomes").distinct()
    runs = ro.groupBy("table_name").agg(F.max(F.struct("run_ts", "run_id")).alias("r"))
    latest = ro.join(runs.select("table_name", F.col("r.run_id").alias("run_id")), ["table_name", "run_id"])
    per_rule = latest.groupBy("table_name", "run_id", "run_ts", "rule_id").agg(
        F.max(F.col("error_message").isNotNull().cast("int")).alias("fatal"),
        F.max((F.col("valid") < F.col("required")).cast("int")).alias("failing"),
    )
    counts = per_rule.groupBy("table_name", "run_id", "run_ts").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("fatal") == 1).alias("fatal"),
        F.count_if((F.col("fatal") == 0) & (F.col("failing") == 1)).alias("failing"),
    )
    rows = latest.groupBy("table_name").agg(
        F.sum("required").alias("rows_checked"),
        F.sum(F.when(F.col("error_message").isNull(), F.col("required") - F.col("valid")).otherwise(0)).alias("rows_failed"),
    )
    return counts.join(rows, "table_name").select(
        "table_name", "run_id", "run_ts", "rules", "fatal", "failing",
        (F.col("rules") - F.col("fatal") - F.col("failing")).alias("passing"),
        ((F.col("rules") - F.col("fatal") - F.col("failing")) / F.col("rules")).alias("pass_rate"),
        F.col("rows_checked").cast("bigint").alias("rows_checked"), F.col("rows_failed").cast("bigint").alias("rows_failed"),
    )


SUITE_STATUS_SQL = """
WITH h AS (SELECT DISTINCT * FROM check_history)
SELECT job_run_id, table_name, kind, min(run_ts) AS run_ts, count(*) AS checks,
       count(*) FILTER (WHERE success IS NOT TRUE) AS failed,
       CASE WHEN count(*) FILTER (WHERE success IS NOT TRUE AND severity = 'ERROR') > 0 THEN 'ERROR'
            WHEN count(*) FILTER (WHERE success IS NOT TRUE) > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status
FROM h GROUP BY job_run_id, table_name, kind
"""


def suite_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """SUCCESS, WARNING or ERROR per run, table and suite kind of the verification history."""
    h = read_table(spark, base_dir, "check_history").distinct()
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    g = h.groupBy("job_run_id", "table_name", "kind").agg(
        F.min("run_ts").alias("run_ts"), F.count(F.lit(1)).alias("checks"), F.count_if(failed).alias("failed"),
        F.count_if(failed & (F.col("severity") == "ERROR")).alias("err"),
    )
    return g.select("job_run_id", "table_name", "kind", "run_ts", "checks", "failed",
                    F.when(F.col("err") > 0, F.lit("ERROR")).when(F.col("failed") > 0, F.lit("WARNING"))
                    .otherwise(F.lit("SUCCESS")).alias("status"))


RULE_FAILURE_TREND_SQL = """
WITH h AS (SELECT DISTINCT * FROM check_history)
SELECT CAST(run_ts AS DATE) AS day, table_name, count(*) AS checks,
       count(*) FILTER (WHERE success IS NOT TRUE) AS failures,
       count(*) FILTER (WHERE success IS NOT TRUE) / count(*) AS failure_rate
FROM h GROUP BY 1, 2
"""


def rule_failure_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily check and failure counts and the failure rate per table."""
    h = read_table(spark, base_dir, "check_history").distinct()
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    return h.groupBy(F.to_date("run_ts").alias("day"), "table_name").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(failed).alias("failures"),
    ).select("day", "table_name", "checks", "failures", (F.col("failures") / F.col("checks")).alias("failure_rate"))


PASS_RATE_ANOMALIES_SQL = """
WITH h AS (SELECT DISTINCT * FROM check_history),
     r AS (SELECT job_run_id, table_name, min(run_ts) AS run_ts,
                  count(*) FILTER (WHERE success) / count(*) AS pass_rate FROM h GROUP BY 1, 2),
     s AS (SELECT *, CASE WHEN min(pass_rate) OVER w = max(pass_rate) OVER w THEN min(pass_rate) OVER w ELSE avg(pass_rate) OVER w END AS baseline_mean,
            CASE WHEN min(pass_rate) OVER w = max(pass_rate) OVER w THEN 0.0 ELSE stddev_pop(pass_rate) OVER w END AS baseline_sd,
                  row_number() OVER (PARTITION BY table_name ORDER BY run_ts, job_run_id) - 1 AS earlier
           FROM r WINDOW w AS (PARTITION BY table_name ORDER BY run_ts, job_run_id
                               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT job_run_id, table_name, run_ts, pass_rate, baseline_mean, baseline_sd FROM s
WHERE earlier >= 5 AND CASE WHEN baseline_sd = 0 THEN abs(pass_rate - baseline_mean) > 0
                            ELSE abs(pass_rate - baseline_mean) > 3 * baseline_sd END
"""


def table_runs(history: DataFrame) -> DataFrame:
    """``job_run_id, table_name, run_ts, pass_rate`` of every table in every run; repeated rows count once."""
    return history.distinct().groupBy("job_run_id", "table_name").agg(
        F.min("run_ts").alias("run_ts"),
        (F.count_if(F.coalesce(F.col("success"), F.lit(False))) / F.count(F.lit(1))).alias("pass_rate"),
    )


def pass_rate_anomalies(spark: SparkSession, base_dir: str, window: int = 10, min_history: int = 5,
                        sigmas: float = 3.0) -> DataFrame:
    """Runs whose pass rate for a table departs from the previous ``window`` runs by more than ``sigmas``."""
    runs = table_runs(read_table(spark, base_dir, "check_history"))
    w = Window.partitionBy("table_name").orderBy("run_ts", "job_run_id").rowsBetween(-window, -1)
    # A constant history is its own mean; an average of it can differ in the last digit.
    constant = F.min("pass_rate").over(w) == F.max("pass_rate").over(w)
    stats = runs.select(
        "*", F.count(F.lit(1)).over(w).alias("n_prev"), F.when(constant, F.min("pass_rate").over(w)).otherwise(F.avg("pass_rate").over(w)).alias("baseline_mean"),
        F.when(constant, 0.0).otherwise(F.stddev_pop("pass_rate").over(w)).alias("baseline_sd"),
    )
    w_all = Window.partitionBy("table_name").orderBy("run_ts", "job_run_id")
    stats = stats.withColumn("earlier", F.row_number().over(w_all) - 1)
    dev = F.abs(F.col("pass_rate") - F.col("baseline_mean"))
    flag = (F.col("earlier") >= min_history) & F.when(F.col("baseline_sd") == 0, dev > 0).otherwise(dev > sigmas * F.col("baseline_sd"))
    return stats.where(flag).select("job_run_id", "table_name", "run_ts", "pass_rate", "baseline_mean", "baseline_sd")


LEVEL_SCHEMA = "table_name string, level int, first_run_id bigint, first_run_ts timestamp_ntz, runs bigint, pass_rate double, change double"


def pass_rate_breaks(spark: SparkSession, base_dir: str, shortest: int = 5, penalty: float = 0.2) -> DataFrame:
    """The lasting levels of each table's pass rate, with the run at which each begins.

    A level has at least ``shortest`` runs and must pay for its ``penalty``, so single bad runs don't start one.
    """

    def cut(runs: pd.DataFrame) -> pd.DataFrame:
        """The levels of one table; a group has one row per run."""
        runs, out, before = runs.sort_values(["run_ts", "job_run_id"], ignore_index=True), [], None
        for number, (start, length, rate) in enumerate(level_rows(runs["pass_rate"].tolist(), shortest, penalty), 1):
            first = runs.iloc[start]
            out.append((first["table_name"], number, first["job_run_id"], first["run_ts"], length, rate, None if before is None else rate - before))
            before = rate
        return pd.DataFrame(out, columns=[c.split()[0] for c in LEVEL_SCHEMA.split(", ")])

    return table_runs(read_table(spark, base_dir, "check_history")).groupBy("table_name").applyInPandas(cut, LEVEL_SCHEMA)


HISTORY_POOLS = ["db_name", "table_name", "specification", "kind", "check_name", "severity", "error_message"]


def generate_history(history: DataFrame, runs: int = 8, rows_per_run: int = 100, seed: int = 42,
                     work_dir: str | None = None) -> DataFrame:
    """A synthetic verification history drawn from the value pools of ``history``.

    Pools are indexed tables (pool, idx, value) of each column's distinct
    non-null values in binary order, numbered with range partitioning (no
    pool is ranked in a single task); each generated row draws an index per
    field from a hash of (seed, row number, field), then joins the pools on
    (pool, idx). Identical parameters give identical rows on any partitioning.
    """
    spark = history.sparkSession
    pools = None
    for c in HISTORY_POOLS:
        p = history.where(F.col(c).isNotNull()).select(F.lit(c).alias("pool"), F.col(c).cast("string").alias("value")).distinct()
        pools = p if pools is None else pools.unionByName(p)
    numbered = positioned(pools, [F.col("pool").asc(), F.col("value").asc()], work_dir or run_dir(spark, "history_pools"))
    first = numbered.groupBy("pool").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    pools = numbered.join(first, "pool").select("pool", "value", (F.col("position") - F.col("first")).alias("idx"))
    sizes = first.select("pool", "size")
    base_ts = history.agg(F.max("run_ts").alias("t0"))
    n = runs * rows_per_run
    rows = spark.range(n).select(
        F.col("id").alias("row"), (F.lit(100) + F.floor(F.col("id") / rows_per_run)).cast("bigint").alias("job_run_id"),
    ).crossJoin(base_ts)  # one-row aggregate
    rows = rows.withColumn("run_ts", (F.col("t0") + F.make_interval(days=(F.col("job_run_id") - 99).cast("int"))).cast("timestamp_ntz"))
    rows = rows.withColumn("success", synthetic.draw_index(2, F.lit(seed), F.lit("success"), F.col("row")) == 0)
    for c in HISTORY_POOLS:
        size = sizes.where(F.col("pool") == c).agg(F.coalesce(F.max("size"), F.lit(0)).alias(f"{c}__n"))
        rows = rows.crossJoin(size)  # one row per pool
        rows = rows.withColumn(f"{c}__i", synthetic.draw_index(F.greatest(F.col(f"{c}__n"), F.lit(1)), F.lit(seed), F.lit(c), F.col("row")))
        pv = pools.where(F.col("pool") == c).select(F.col("idx").alias(f"{c}__i"), F.col("value").alias(c))
        rows = rows.join(pv, f"{c}__i", "left")
    return rows.select(
        "job_run_id", "run_ts", "db_name", "table_name", "specification", "kind", "check_name", "severity",
        F.when(~F.col("success"), F.col("error_message")).alias("error_message"), "success",
    )


def synthetic_history(spark: SparkSession, base_dir: str, runs: int = 8, rows_per_run: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable synthetic verification history, also written as CSV with header."""
    path = run_dir(spark, "synthetic_history")
    out = generate_history(read_table(spark, base_dir, "check_history"), runs, rows_per_run, seed, f"{path}/pools")
    out.write.parquet(f"{path}/parquet")
    saved = spark.read.parquet(f"{path}/parquet")
    csv_io.write_report_csv(saved, f"{path}/csv")
    return saved


def history_rows(results: DataFrame, run_id: int, run_ts: str, db_name: str) -> DataFrame:
    """Rule results in the verification-history form of one run."""
    msg = F.when(F.col("success"), F.lit(None).cast("string")).when(
        F.col("error_message").isNotNull(), F.col("error_message")
    ).otherwise(F.format_string("%d of %d rows failed", F.col("required") - F.col("valid"), F.col("required")))
    return results.select(
        F.lit(run_id).cast("bigint").alias("job_run_id"), F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
        F.lit(db_name).alias("db_name"), "table_name",
        F.concat(F.col("check_type"), F.lit(" "), F.coalesce(F.col("check_details"), F.lit("{}"))).alias("specification"),
        F.col("check_type").alias("kind"), F.col("columns").alias("check_name"),
        "severity", msg.alias("error_message"), F.coalesce(F.col("success"), F.lit(False)).alias("success"),
    )


def publish_run(results: DataFrame, history_path: str, run_id: int, run_ts: str, db_name: str) -> DataFrame:
    """Append one run to the history table, partitioned by run id and publication.

    Nothing is removed: ``read_history`` returns the last publication of each run.
    """
    rows = history_rows(results, run_id, run_ts, db_name)
    published = rows.withColumn("publication", F.lit(f"at-{time.time_ns():020d}"))
    published.write.mode("append").partitionBy("job_run_id", "publication").parquet(history_path)
    return rows


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The published runs; a run published again counts once, as last published."""
    history = spark.read.parquet(history_path)
    last = history.groupBy("job_run_id").agg(F.max("publication").alias("publication"))
    return history.join(last, ["job_run_id", "publication"], "left_semi").drop("publication")


def verification_publish(spark: SparkSession, base_dir: str, run_id: int = 1000,
                         run_ts: str = "2025-01-01 00:00:00", db_name: str = "warehouse",
                         history_path: str | None = None) -> DataFrame:
    """Run the rule set, publish it as one run of the history at ``history_path`` and return that run.

    Without a path the history is kept below the shared folder, one for each ``db_name``.
    """
    history_path = history_path or f"{shared_dir(spark)}/dqlake/verification_history/{db_name}"
    out = run_dir(spark, "verification")
    paths = rule_jobs.run_rule_set(spark, base_dir, f"{out}/rule_run")
    results = spark.read.parquet(paths["results"])
    publish_run(results, history_path, run_id, run_ts, db_name)
    return read_history(spark, history_path).where(F.col("job_run_id") == run_id).select(
        F.col("job_run_id").cast("bigint").alias("job_run_id"), "run_ts", "db_name", "table_name", "specification", "kind", "check_name", "severity",
        "error_message", "success")
