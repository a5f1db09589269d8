"""Rules found in the data: what nearly all values of a column already satisfy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlake.operators import rules as R
from dqlake.session import run_dir

#: A listed value is held by at least this share of the non-null rows, so a list has at most 100 values.
VALUE_PERCENT = 1
NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value`` of every non-null value."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def fitting_lengths(df: DataFrame, percent: int) -> dict[str, int]:
    """The smallest length that at least ``percent`` of the non-null values of each text column fit."""
    columns = _text_columns(df)
    if not columns:
        return {}
    lengths = _cells(df, columns).groupBy("column_name", F.length("value").alias("length")).agg(F.count("*").alias("n"))
    own = Window.partitionBy("column_name")
    up_to = F.sum("n").over(own.orderBy("length")) * 100 >= F.sum("n").over(own) * percent
    return dict(lengths.withColumn("fits", up_to).where("fits").groupBy("column_name").agg(F.min("length")).collect())


def frequent_values(df: DataFrame, percent: int = VALUE_PERCENT) -> dict[str, list[str]]:
    """The values that at least ``percent`` of the non-null rows of each text column hold, in binary order.

    A sketch of frequent items per column, of fixed size, finds the candidates in one scan; it misses none at this
    share. Only their rows are then counted exactly, so long free texts are never shuffled.
    """
    columns = _text_columns(df)
    if not columns:
        return {}
    found = df.agg(*(F.expr(f"approx_top_k(`{c}`, {4 * 100 // percent}, 8192)").alias(f"top{i}") for i, c in enumerate(columns)),
                   *(F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns))).first()
    candidates = [(c, item["item"], found[f"n{i}"]) for i, c in enumerate(columns) for item in found[f"top{i}"] if item["item"] is not None]
    candidates = df.sparkSession.createDataFrame(candidates, "column_name string, value string, non_null long")
    held = _cells(df, columns).join(F.broadcast(candidates), ["column_name", "value"]).groupBy("column_name", "value", "non_null").agg(F.count("*").alias("n"))
    rows = held.where(F.col("n") * 100 >= F.col("non_null") * percent).collect()
    return {c: sorted((r["value"] for r in rows if r["column_name"] == c), key=str.encode) for c in columns}


def candidate_rules(df: DataFrame, table: str, percent: int) -> list[R.BoundRule]:
    """Every check that could hold for a column of the table, with its thresholds taken from the data."""
    lengths, values = fitting_lengths(df, percent), frequent_values(df)
    out = []
    for f in df.schema.fields:
        checks: list[tuple[str, dict]] = [("complete", {}), ("unique", {})]
        if isinstance(f.dataType, (T.StringType, *NUMBERS)):
            checks.append(("non_negative", {}))
        if f.name in lengths:
            checks.append(("length", {"max": lengths[f.name]}))
            checks += [("data_type", {"kind": kind}) for kind in R.DATA_KINDS]
        if values.get(f.name):
            checks.append(("contained_in", {"values": values[f.name]}))
        out += [R.BoundRule(0, table, check, f.name, [f.name], None, details) for check, details in checks]
    return out


def suggest_rules(spark: SparkSession, tables: dict[str, DataFrame], percent: int = 95) -> DataFrame:
    """``table_name, column_name, check_type, max_length, kind, values, required, valid`` of each check that holds.

    A check holds when at least ``percent`` of the values it applies to pass. Candidates are counted by the rule
    engine itself, so a suggestion gives the same counts when it runs as a rule. Of the data types a column
    gets the first that holds.
    """
    plan = [rule for table, df in tables.items() for rule in candidate_rules(df, table, percent)]
    for i, rule in enumerate(plan):
        rule.rule_id = rule.slot = i
    rows = [
        (r.rule_id, r.table, r.columns, r.check_type, r.details.get("max"), r.details.get("kind"), r.details.get("values")) for r in plan
    ]
    schema = "rule_id long, table_name string, column_name string, check_type string, max_length int, kind string, `values` array<string>"
    counts = R.count_rules(spark, tables, None, plan).drop("columns")
    holds = (F.col("required") > 0) & (F.col("valid") * 100 >= F.col("required") * percent)
    first = F.row_number().over(Window.partitionBy("table_name", "column_name", "check_type").orderBy("rule_id"))
    held = spark.createDataFrame(rows, schema).join(counts, "rule_id").where(holds).withColumn("first", first)
    return held.where("first = 1").drop("rule_id", "first")


def as_rules(suggestions: DataFrame, first_id: int, severity: str = "WARNING") -> DataFrame:
    """The suggestions in the form of the rule table, numbered from ``first_id`` on."""

    details = F.to_json(F.struct(F.col("max_length").alias("max"), "kind", "values"))
    order = Window.orderBy("table_name", "column_name", "check_type")  # one row per column and check
    return suggestions.select(
        (F.row_number().over(order) + F.lit(first_id - 1)).cast("long").alias("rule_id"), "table_name",
        F.array("column_name").alias("columns"), "check_type", details.alias("check_details"),
        F.lit("suggested").alias("tags"), F.lit(None).cast("string").alias("where_clause"), F.lit(severity).alias("severity"),
    )


#: Sets of up to three values ``column = value`` of a row, each value as its number; numbers ascend in column order.
_VALUE_SETS = """concat(
    transform(held, a -> array(a)),
    flatten(transform(held, a -> transform(filter(held, b -> b > a), b -> array(a, b)))),
    flatten(flatten(transform(held, a -> transform(filter(held, b -> b > a), b -> transform(filter(held, c -> c > b), c -> array(a, b, c))))))
)"""


def conditional_rules(df: DataFrame, percent: int = 95, least_rows: int = 10, least_percent: int = 1) -> DataFrame:
    """``conditions, result_column, result_value, required, valid``: one or two values of a row that imply another.

    ``required`` rows meet the conditions and ``valid`` ones also have the result. An implication has at least
    ``least_rows`` valid rows, ``least_percent`` of all rows and ``percent`` of the required ones. Left out are
    results that hold as often in all rows, and second conditions that a rule doesn't need. Text columns only; a
    null meets nothing.

    Only values that are frequent themselves can take part. Rows that agree in these become one row with a count,
    and the sets of up to three values are counted over such rows. A row has one set of three for each choice of
    columns, so the number of frequent sets has a bound that doesn't depend on the number of rows.
    """
    spark, columns, rows = df.sparkSession, _text_columns(df), df.count()
    frequent = frequent_values(df, least_percent)
    items = [(c, v) for c in columns for v in frequent.get(c, [])]
    numbers = {c: F.create_map(*(F.lit(x) for i, (own, v) in enumerate(items) if own == c for x in (v, i))) for c in columns if frequent.get(c)}
    held = F.array_compact(F.array(*(F.try_element_at(m, F.col(f"`{c}`")) for c, m in numbers.items())).cast("array<int>"))
    alike = df.select(held.alias("held")).groupBy("held").agg(F.count("*").alias("n"))
    sets = alike.select(F.explode(F.expr(_VALUE_SETS)).alias("items"), "n").groupBy("items").agg(F.sum("n").alias("n"))
    often = sets.where((F.col("n") >= least_rows) & (F.col("n") * 100 >= rows * least_percent))
    out = run_dir(spark, "frequent_value_sets")
    often.write.parquet(out)
    often = spark.read.schema(often.schema).parquet(out)

    def count_of(name: str) -> DataFrame:
        return often.select(F.col("items").alias(f"_{name}"), F.col("n").alias(name))

    rules = often.where(F.size("items") > 1).select("items", F.col("n").alias("valid"), F.explode("items").alias("result"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("result")))
    rules = rules.join(count_of("required"), F.col("given") == F.col("_required")).where(F.col("valid") * 100 >= F.col("required") * percent)
    rules = rules.join(count_of("anyway"), F.array("result") == F.col("_anyway")).where(F.col("anyway") * 100 < rows * percent)
    for i in (0, 1):
        one = F.get("given", F.lit(i))
        rules = rules.join(count_of(f"alone{i}"), F.array(one) == F.col(f"_alone{i}"), "left")
        rules = rules.join(count_of(f"both{i}"), F.array_sort(F.array(one, "result")) == F.col(f"_both{i}"), "left")
        enough = F.coalesce(F.col(f"both{i}") * 100 >= F.col(f"alone{i}") * percent, F.lit(False))
        rules = rules.where((F.size("given") == 1) | ~enough)
    names = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("value")) for c, v in items or [("", "")]))
    result = F.get(names, F.col("result"))
    return rules.select(
        F.transform("given", lambda i: F.get(names, i)).alias("conditions"),
        result["column_name"].alias("result_column"), result["value"].alias("result_value"), "required", "valid",
    )


def implications_as_rules(found: DataFrame, first_id: int, severity: str = "WARNING") -> DataFrame:
    """Implications with their ``table_name`` as 'compliance' rules of the rule table, the conditions as row filter."""

    def equals(column: Column, value: Column) -> Column:
        quoted = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
        return F.concat(F.lit("`"), column, F.lit("` = '"), quoted, F.lit("'"))

    order = Window.orderBy("table_name", "conditions", "result_column", "result_value")  # some thousands of rows at most
    return found.select(
        (F.row_number().over(order) + F.lit(first_id - 1)).cast("long").alias("rule_id"), "table_name",
        F.array().cast("array<string>").alias("columns"), F.lit("compliance").alias("check_type"),
        F.to_json(F.struct(equals(F.col("result_column"), F.col("result_value")).alias("predicate"))).alias("check_details"),
        F.lit("suggested").alias("tags"),
        F.array_join(F.transform("conditions", lambda c: equals(c["column_name"], c["value"])), " AND ").alias("where_clause"),
        F.lit(severity).alias("severity"),
    )
