"""Rule jobs: run the rule set over the warehouse tables and report per rule.

Every job reads the rule table ``dq_rules``, the dictionaries
``dictionary_values`` and the four data tables from one folder of Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlake.operators import rules as R
from dqlake.session import run_dir
from dqlake.sources import csv_io
from dqlake.sources.tables import DATA_TABLES, database_tables, read_table, read_tables


def _inputs(spark: SparkSession, base_dir: str):
    tables = read_tables(spark, base_dir, DATA_TABLES)
    rules = read_table(spark, base_dir, "dq_rules")
    dictionary = read_table(spark, base_dir, "dictionary_values")
    return tables, rules, dictionary


def _ok_results(spark: SparkSession, base_dir: str, rule_filter) -> DataFrame:
    tables, rules, dictionary = _inputs(spark, base_dir)
    res = R.run_rules(spark, tables, rules.where(rule_filter), dictionary)
    return res.where(F.col("status") == "ok")


def _per_column(res: DataFrame) -> DataFrame:
    return res.select("rule_id", "table_name", F.col("columns").alias("column_name"), "required", "valid")


def check_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness: rows of the table (after the where clause) whose column is not null."""
    return _per_column(_ok_results(spark, base_dir, F.col("check_type") == "complete"))


def check_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length: non-null values whose text has at most ``max`` code points."""
    return _per_column(_ok_results(spark, base_dir, F.col("check_type") == "length"))


def _custom(kind: str):
    return (F.col("check_type") == "custom") & (
        F.get_json_object("check_details", "$.type") == F.lit(kind)
    )


def check_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL LIKE pattern rules: non-null values whose whole text matches."""
    return _per_column(_ok_results(spark, base_dir, _custom("like")))


def check_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular-expression rules: non-null values the pattern matches (partly, or wholly with full_match)."""
    return _per_column(_ok_results(spark, base_dir, _custom("regex")))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniqueness: rows whose key combination occurs exactly once among the applicable rows."""
    res = _ok_results(spark, base_dir, F.col("check_type") == "unique")
    return res.select("rule_id", "table_name", "columns", "required", "valid")


def check_in_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary membership: non-null values listed in the named dictionary (exact text)."""
    f = (F.col("check_type") == "in") & F.get_json_object("check_details", "$.dictionary").isNotNull()
    return _per_column(_ok_results(spark, base_dir, f))


def check_in_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referential integrity: non-null values present in the referenced TABLE.COLUMN."""
    f = (F.col("check_type") == "in") & F.get_json_object("check_details", "$.column").isNotNull()
    return _per_column(_ok_results(spark, base_dir, f))


def check_non_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-negative: non-null values that read as a number at least zero."""
    return _per_column(_ok_results(spark, base_dir, F.col("check_type") == "non_negative"))


def check_contained_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inline list: non-null values exactly equal to one of the listed values."""
    return _per_column(_ok_results(spark, base_dir, F.col("check_type") == "contained_in"))


def check_data_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data type: non-null values whose text reads as integer, fraction, boolean or timestamp."""
    return _per_column(_ok_results(spark, base_dir, F.col("check_type") == "data_type"))


def check_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row predicates: applicable rows for which the SQL predicate is true."""
    res = _ok_results(spark, base_dir, F.col("check_type") == "compliance")
    return res.select("rule_id", "table_name", "required", "valid")


RULE_RUN_COLUMNS = [
    "rule_id", "table_name", "columns", "check_type", "check_details", "tags",
    "required", "valid", "error_message", "success",
]


def rule_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bind every rule and report which cannot run and why, reading no table rows."""
    tables, rules, dictionary = _inputs(spark, base_dir)
    bound = R.bind_rules(spark, tables, rules, dictionary)
    return bound.select("rule_id", "table_name", "columns", "status", "table_columns")


def run_rule_set(spark: SparkSession, base_dir: str, out_dir: str, sample_size: int = 5) -> dict[str, str]:
    """The full rule run: preflight, counts, failing-row samples and fatal export.

    Writes under ``out_dir``: ``results`` (Parquet, one row per rule and bound
    column with its sample), and ``fatal`` (one '$$'-separated CSV with
    header, ordered by table, columns, rule_id). Returns the paths.
    """
    tables, rules, dictionary = _inputs(spark, base_dir)
    # Key counts of uniqueness and membership rules feed both the counts and the samples.
    plan, keyed, results = R.count_bound(spark, tables, R.bind_rules(spark, tables, rules, dictionary), dictionary)
    samples = R.failed_rows_sample(spark, tables, dictionary, plan, results, k=sample_size, key_counts=keyed)
    full = results.join(samples.select("rule_id", "columns", "sample"), ["rule_id", "columns"], "left").select(
        *results.columns,
        (F.size(F.coalesce("sample", F.array())) > 0).alias("has_sample"),
        F.col("sample").alias("failed_rows_sample"),
    )
    full_path = f"{out_dir}/results"
    full.write.parquet(full_path)
    fatal_path = f"{out_dir}/fatal"
    fatal = spark.read.parquet(full_path).where(F.col("error_message").isNotNull()).select(
        "rule_id", F.col("table_name").alias("table"), "columns", F.col("check_type").alias("check"),
        F.col("check_details"), "required", "valid", "has_sample", "tags",
        F.col("error_message").alias("errorMessage"),
    ).orderBy("table", "columns", "rule_id")
    csv_io.write_log(fatal.coalesce(1), fatal_path, sep="$$")
    return {"results": full_path, "fatal": fatal_path}


def rule_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole rule set and return one row per rule and bound column."""
    paths = run_rule_set(spark, base_dir, run_dir(spark, "rule_run"))
    return spark.read.parquet(paths["results"]).select(*RULE_RUN_COLUMNS)


def failed_rows_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five failing rows, as JSON text, per rule result that failed."""
    tables, rules, dictionary = _inputs(spark, base_dir)
    plan, keyed, results = R.count_bound(spark, tables, R.bind_rules(spark, tables, rules, dictionary), dictionary)
    return R.failed_rows_sample(spark, tables, dictionary, plan, results, key_counts=keyed)


# Load or event time of each data table, by which rule counts are split per month.
TIME_COLUMNS = {"work_orders": "etl_load_ts", "defects": "raised_ts", "delivery_updates": "landed_ts"}


def rule_run_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts per month of each table's load or event time, to see when a rule started failing.

    Covers the runnable rules of tables with a time column; rows without a
    time fall in a null month, so the months of a rule add up to its
    ``rule_run`` counts. Uniqueness is judged over the whole table.
    """
    tables, rules, dictionary = _inputs(spark, base_dir)
    on_dated = F.lower("table_name").isin(*TIME_COLUMNS)
    bound = R.bind_rules(spark, tables, rules.where(on_dated), dictionary)

    def counted(runnable: DataFrame) -> DataFrame:
        plan = R.plan_rules(runnable)
        out = run_dir(spark, "rule_run_by_month")
        keyed = R.keyed_count_table(tables, [r for r in plan if r.check_type in R.KEYED])
        if keyed is not None:
            keyed.write.parquet(f"{out}/key_counts")
            keyed = spark.read.parquet(f"{out}/key_counts")
        for t, time in TIME_COLUMNS.items():
            month = F.trunc(F.col(time).cast("date"), "month")
            months = R.counts_by(spark, tables, dictionary, plan, t, month, keyed)
            months.select("rule_id", "columns", F.col("grp").cast("date").alias("month"), "required", "valid").write.parquet(f"{out}/months/{t}")
        return spark.read.parquet(*(f"{out}/months/{t}" for t in TIME_COLUMNS))

    names = bound.select("rule_id", "columns", "table_name").distinct()
    return R.run_bound(tables, bound, counted).join(names, ["rule_id", "columns"]).select(
        "rule_id", "table_name", "columns", "month", "required", "valid")


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values that break each referential rule, with how many rows hold them."""
    tables, rules, dictionary = _inputs(spark, base_dir)
    bound = R.bind_rules(spark, tables, rules.where(F.col("check_type") == "in"), dictionary)
    return R.orphan_values(spark, tables, R.plan_rules(bound))


def compare_databases(spark: SparkSession, rules: DataFrame, dictionary: DataFrame, databases: dict[str, str]) -> DataFrame:
    """Run one rule set over two catalog databases and show where each rule fails.

    ``databases`` gives the two sides' names in the result and their catalog names. Every rule reads the tables of
    one database alone. ``status`` is 'pass', 'both_fail' or '<side>_only' for a rule that fails on one side.
    """
    runs = [
        R.run_rules(spark, database_tables(spark, database), rules, dictionary).select(
            F.lit(side).alias("side"), "rule_id", "columns", "table_name", "required", "valid", "success")
        for side, database in databases.items()
    ]

    def on(side: str, value: str, default: object) -> Column:
        return F.coalesce(F.max(F.when(F.col("side") == side, F.col(value))), F.lit(default))

    a, b = databases
    good_a, good_b = F.col(f"{a}_success"), F.col(f"{b}_success")
    counts = {f"{side}_{value}": on(side, value, 0).cast("bigint") for side in databases for value in ("required", "valid")}
    both = runs[0].unionByName(runs[1]).groupBy("rule_id", "columns").agg(
        F.max("table_name").alias("table_name"),
        *(c.alias(name) for name, c in counts.items()),
        *(on(side, "success", False).alias(f"{side}_success") for side in databases),
    )
    status = F.when(good_a & good_b, "pass").when(good_a, f"{b}_only").when(good_b, f"{a}_only").otherwise("both_fail")
    return both.select("rule_id", "columns", "table_name", *counts, status.alias("status"))
