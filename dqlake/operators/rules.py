"""Declarative data-quality rules over tables.

A rule is a row of the rule table: ``rule_id, table_name, columns (array),
check_type, check_details (JSON), tags, where_clause, severity``.

Running a rule set is done in three steps:

1. **bind** (``bind_rules``): a Spark job over metadata only (the tables'
   schemas, the dictionary names and the rules). Table and column names bind
   case-insensitively, ``*`` patterns expand to every matching column, and
   each rule gets a status: ``ok``, ``missing_table``, ``missing_reference``,
   ``missing_column`` or ``invalid``.
2. **plan**: the bound ``ok`` rules (plan metadata, a few hundred rows at
   most) are turned into Column expressions.
3. **count**: per table, one wide aggregate computes ``required`` and
   ``valid`` of every row-level rule in a single scan; one keyed aggregate
   counts key values for all uniqueness and membership rules of the table,
   with map-side partial aggregation so a hot key becomes one row before the
   shuffle. Membership joins distinct child values (with counts) to distinct
   parent values, so repeated parent keys never inflate counts and the join
   moves distinct values, not rows.

Semantics: ``complete`` and ``compliance`` apply to every row passing the
``where_clause``; the other checks apply to those rows whose checked columns
are non-null. A null predicate result counts as false. A rule passes when it
ran and ``valid == required``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, IllegalArgumentException, ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlake.functions import text
from dqlake.session import ensure_checkpoint_dir, run_dir

Result = TypeVar("Result")

DETAILS_SCHEMA = (
    "max bigint, type string, x string, full_match boolean, dictionary string, "
    "column string, `values` array<string>, kind string, predicate string"
)

DATA_KINDS = ("integer", "fraction", "boolean", "timestamp")
ROW_LEVEL = ("complete", "length", "custom", "non_negative", "contained_in", "data_type", "compliance")
KEYED = ("unique", "in")


# ---------------------------------------------------------------------------
# 1. binding
# ---------------------------------------------------------------------------

def table_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type) of the given tables, from their schemas."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def _validate_texts(spark: SparkSession, tables: dict[str, DataFrame], candidates: DataFrame) -> DataFrame:
    """Rules whose regex, predicate or where clause does not parse or bind.

    ``candidates`` holds rule metadata only (id, table and expression texts);
    each text is checked by Spark's own parser and analyzer on the driver.
    """
    bad = []
    for r in candidates.collect():
        df = tables.get(r["actual_table"])
        reason = None
        if r["where_clause"] is not None and df is not None:
            reason = _predicate_error(df, r["where_clause"], "where clause")
        if reason is None and r["check_type"] == "compliance" and df is not None:
            reason = _predicate_error(df, r["predicate"], "predicate")
        if reason is None and r["check_type"] == "custom" and r["dtype"] == "regex":
            reason = _regex_error(spark, r["x"])
        if reason is None and r["check_type"] == "custom" and r["dtype"] not in ("like", "regex"):
            reason = f"unknown custom check type {r['dtype']!r}"
        if reason is None and r["check_type"] == "custom" and r["x"] is None:
            reason = "missing pattern"
        if reason is None and r["check_type"] == "data_type" and (r["kind"] or "").lower() not in DATA_KINDS:
            reason = f"unknown data type kind {r['kind']!r}"
        if reason is None and r["check_type"] == "length" and (r["max_len"] is None or r["max_len"] < 0):
            reason = "length rule without a non-negative max"
        if reason is None and r["check_type"] not in ROW_LEVEL + KEYED:
            reason = f"unknown check type {r['check_type']!r}"
        if reason is not None:
            bad.append((r["rule_id"], reason))
    return spark.createDataFrame(bad, "rule_id bigint, invalid_reason string")


def _regex_error(spark: SparkSession, pattern: str | None) -> str | None:
    """Why ``pattern`` cannot run as a Spark ``rlike`` pattern (a Java regex), or None.

    Spark compiles patterns with java.util.regex, so that compiler decides;
    Python's ``re`` is the fallback where the JVM is not reachable.
    """
    if pattern is None:
        return "missing regular expression"
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return None
    except IllegalArgumentException as e:  # Java's PatternSyntaxException, as PySpark raises it
        first = str(e).strip().splitlines()[0] if str(e).strip() else "syntax error"
        return f"invalid regular expression {pattern!r}: {first}"
    except Exception:  # the JVM gateway is not reachable from this session
        pass
    try:
        re.compile(pattern)
    except re.error as e:
        return f"invalid regular expression {pattern!r}: {e}"
    return None


def _predicate_error(df: DataFrame, predicate: str | None, what: str) -> str | None:
    if predicate is None or not predicate.strip():
        return f"empty {what}"
    try:
        dtype = df.select(F.expr(predicate).alias("p")).schema[0].dataType
    except (ParseException, AnalysisException) as e:
        first = str(e).strip().splitlines()[0] if str(e).strip() else type(e).__name__
        return f"invalid {what} {predicate!r}: {first}"
    if not isinstance(dtype, (T.BooleanType, T.NullType)):
        return f"invalid {what} {predicate!r}: not a boolean expression"
    return None


def bind_rules(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    rules: DataFrame,
    dictionary_values: DataFrame | None = None,
) -> DataFrame:
    """Bind every rule to the columns it checks and decide whether it can run.

    Returns one row per rule and bound column: the rule's own fields, plus
    ``actual_table``, ``bound`` (column names as the table spells them),
    ``columns`` (joined by ','), ``status``, ``table_columns`` (only when a
    column is missing), ``ref_key`` for membership rules and ``error_message``.
    """
    cat = table_catalog(spark, tables)
    tabs = (
        cat.groupBy("table_name")
        .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
        .select(
            F.lower("table_name").alias("tkey"),
            F.col("table_name").alias("actual_table"),
            F.transform("cols", lambda x: x["column_name"]).alias("all_columns"),
        )
    )
    ccat = cat.select(
        F.lower("table_name").alias("tkey"),
        F.lower("column_name").alias("ckey"),
        F.col("column_name").alias("matched"),
        F.col("position").alias("matched_pos"),
    )

    # The catalog holds one row per column of the given tables: its size is bounded
    # by their schemas, so its derived tables are broadcast to the rule rows.
    tabs = F.broadcast(tabs)
    ccat = F.broadcast(ccat)
    r = rules.select(
        "rule_id", "table_name", "columns", "check_type", "check_details", "tags",
        "where_clause", "severity",
        F.lower("table_name").alias("tkey"),
        F.from_json("check_details", DETAILS_SCHEMA).alias("d"),
    ).join(tabs, "tkey", "left")

    single_pattern = (F.size("columns") == 1) & F.col("columns")[0].contains("*")
    names = r.select(
        "rule_id", "tkey", single_pattern.alias("is_pattern"),
        F.posexplode_outer("columns").alias("pos", "name"),
    )
    like_pat = F.replace(
        F.regexp_replace(F.col("name"), r"([\\%_])", r"\\$1"), F.lit("*"), F.lit("%")
    )
    cond = (names["tkey"] == ccat["tkey"]) & F.when(
        F.col("name").contains("*"), F.ilike(ccat["ckey"], like_pat)
    ).otherwise(ccat["ckey"] == F.lower(F.col("name")))
    matched = names.join(ccat, cond, "left").drop(ccat["tkey"])
    expand_key = F.when(F.col("is_pattern") & F.col("matched").isNotNull(), F.col("matched")).otherwise(F.lit(""))
    per_binding = (
        matched.groupBy("rule_id", expand_key.alias("expand_key"))
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "name", "matched", "matched_pos"))).alias("nm"),
        )
        .select(
            "rule_id",
            F.filter("nm", lambda x: x["name"].isNotNull()).alias("nm"),
        )
        .select(
            "rule_id",
            F.transform("nm", lambda x: x["name"]).alias("written"),
            F.transform("nm", lambda x: x["matched"]).alias("bound"),
            F.transform(F.filter("nm", lambda x: x["matched"].isNull()), lambda x: x["name"]).alias("missing"),
        )
    )

    # Membership rules: resolve the referenced TABLE.COLUMN or dictionary.
    ref_cat = F.broadcast(ccat.select(
        F.col("tkey").alias("rtkey"), F.col("ckey").alias("rckey"), F.col("matched").alias("ref_column")
    ).join(tabs.select(F.col("tkey").alias("rtkey"), F.col("actual_table").alias("ref_table")), "rtkey"))
    ref_tab = F.regexp_extract(F.col("d.column"), r"^(.*)\.([^.]*)$", 1)
    ref_col = F.regexp_extract(F.col("d.column"), r"^(.*)\.([^.]*)$", 2)
    r = r.join(
        ref_cat,
        (F.lower(ref_tab) == ref_cat["rtkey"]) & (F.lower(ref_col) == ref_cat["rckey"]) & F.col("d.column").isNotNull(),
        "left",
    )
    if dictionary_values is not None:
        dnames = dictionary_values.select(F.col("dictionary").alias("dict_name")).distinct()
        r = r.join(dnames, F.col("d.dictionary") == F.col("dict_name"), "left")
    else:
        r = r.withColumn("dict_name", F.lit(None).cast("string"))
    ref_key = F.when(F.col("d.column").isNotNull() & F.col("ref_column").isNotNull(),
                     F.concat(F.lit("c:"), F.col("ref_table"), F.lit("."), F.col("ref_column"))) \
        .when(F.col("d.column").isNull() & F.col("dict_name").isNotNull(), F.concat(F.lit("d:"), F.col("dict_name")))

    # Expression validity is decided by Spark's parser on the driver (metadata only).
    candidates = r.where(
        F.col("actual_table").isNotNull()
        & (F.col("where_clause").isNotNull() | F.col("check_type").isin("compliance", "custom", "data_type", "length")
           | ~F.col("check_type").isin(*(ROW_LEVEL + KEYED)))
    ).select(
        "rule_id", "actual_table", "check_type", "where_clause",
        F.col("d.predicate").alias("predicate"), F.col("d.type").alias("dtype"), F.col("d.x").alias("x"),
        F.col("d.kind").alias("kind"), F.col("d.max").alias("max_len"),
    )
    invalid = _validate_texts(spark, tables, candidates)

    b = r.join(per_binding, "rule_id", "left").join(invalid, "rule_id", "left")
    written_s = F.coalesce(F.array_join("written", ","), F.lit(""))
    status = (
        F.when(F.col("actual_table").isNull(), F.lit("missing_table"))
        .when((F.col("check_type") == "in") & ref_key.isNull(), F.lit("missing_reference"))
        .when(F.size("missing") > 0, F.lit("missing_column"))
        .when(F.col("invalid_reason").isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    b = b.select(
        "rule_id", "table_name", "check_type", "check_details", "tags", "where_clause", "severity",
        "actual_table", "d", "all_columns", "invalid_reason",
        F.col("written"), F.col("bound"), F.col("missing"),
        ref_key.alias("ref_key"),
        status.alias("status"),
    ).withColumn(
        "columns",
        F.when((F.col("status") == "missing_table") | (F.size("missing") > 0), written_s)
        .otherwise(F.coalesce(F.array_join("bound", ","), F.lit(""))),
    )

    def quoted(arr: Column) -> Column:
        items = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
        return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))

    message = (
        F.when(F.col("status") == "missing_table",
               F.format_string("Table '%s' not found.", F.col("table_name")))
        .when(F.col("status") == "missing_reference",
              F.when(F.col("d.column").isNotNull(),
                     F.format_string("Can't look up '%s': there is no column %s.", F.col("columns"), F.col("d.column")))
              .otherwise(F.format_string("Can't look up '%s': there is no dictionary '%s'.",
                                         F.col("columns"), F.coalesce(F.col("d.dictionary"), F.lit("")))))
        .when(F.col("status") == "missing_column",
              F.concat(F.lit("No column "), quoted(F.col("missing")), F.lit(" among "), quoted(F.col("all_columns"))))
        .when(F.col("status") == "invalid", F.col("invalid_reason"))
    )
    out = b.select(
        "rule_id", "table_name", "check_type", "check_details", "tags", "where_clause", "severity",
        "actual_table", "bound", "columns", "status",
        F.when(F.col("status") == "missing_column", F.col("all_columns")).alias("table_columns"),
        "ref_key", message.alias("error_message"), "d",
    )
    # Bound rules feed planning, counting and reporting: materialise them once in the
    # shared checkpoint folder instead of re-deriving them for each use.
    ensure_checkpoint_dir(spark)
    return out.checkpoint(eager=True)


def _fails_on_rows(df: DataFrame, conditions: list[Column]) -> str | None:
    """The message of the data error that the conditions raise on some row of ``df``, if any."""
    try:
        df.agg(*(F.count_if(c) for c in conditions)).collect()
    except PySparkException as error:
        if not (error.getSqlState() or "").startswith("22"):
            raise
        return error.getCondition() or "data error"
    return None


def _failing_sql(tables: dict[str, DataFrame], bound: DataFrame) -> dict[int, str]:
    """Why the own SQL of a rule fails on some row, by rule id.

    All such conditions of a table are tried in one scan, and one at a time only after a failure.
    """
    own_sql = bound.where((F.col("status") == "ok") & (F.col("where_clause").isNotNull() | (F.col("check_type") == "compliance")))
    by_table: dict[str, dict[int, Column]] = {}
    for r in own_sql.select("rule_id", "actual_table", "check_type", "where_clause", "d.predicate").distinct().collect():
        condition = F.coalesce(F.expr(r["where_clause"]), F.lit(False)) if r["where_clause"] else F.lit(True)
        if r["check_type"] == "compliance":
            condition = condition & F.expr(r["predicate"])
        by_table.setdefault(r["actual_table"], {})[r["rule_id"]] = condition
    failing = {}
    for table, conditions in by_table.items():
        if table in tables and _fails_on_rows(tables[table], list(conditions.values())):
            for rule_id, condition in conditions.items():
                if found := _fails_on_rows(tables[table], [condition]):
                    failing[rule_id] = f"The rule's SQL fails on a row: {found}"
    return failing


def set_aside(bound: DataFrame, failing: dict[int, str]) -> DataFrame:
    """The bound rules with those in ``failing`` marked invalid, for the reason given there."""
    if not failing:
        return bound
    message = F.create_map(*(F.lit(x) for item in failing.items() for x in item))[F.col("rule_id")]
    failed = F.col("rule_id").isin(*failing) & (F.col("status") == "ok")
    return bound.withColumns({
        "error_message": F.when(failed, message).otherwise(F.col("error_message")),
        "status": F.when(failed, F.lit("invalid")).otherwise(F.col("status")),
    })


def run_bound(tables: dict[str, DataFrame], bound: DataFrame, work: Callable[[DataFrame], Result]) -> Result:
    """``work(bound)``, again without the rules at fault if it stops because their own SQL fails on a row.

    A rule's SQL may parse and still fail on a value, such as a cast of 'abc'. That shows only when rows are read,
    so ``work`` must run its jobs before it returns. Rules at fault become ``invalid`` and stop no other rule.
    """
    try:
        return work(bound)
    except (PySparkException, Py4JJavaError):
        failing = _failing_sql(tables, bound)
        if not failing:
            raise
    return work(set_aside(bound, failing))


# ---------------------------------------------------------------------------
# 2. planning: Column expressions for one bound rule
# ---------------------------------------------------------------------------

@dataclass
class BoundRule:
    rule_id: int
    table: str
    check_type: str
    columns: str
    bound: list
    where: str | None
    details: dict
    ref_key: str | None = None
    severity: str | None = None
    slot: int = -1
    extra: dict = field(default_factory=dict)


def plan_rules(bound: DataFrame) -> list[BoundRule]:
    """Collect the runnable bound rules (plan metadata) into ``BoundRule`` objects."""
    rows = bound.where(F.col("status") == "ok").select(
        "rule_id", "actual_table", "check_type", "columns", "bound", "where_clause",
        F.to_json("d").alias("dj"), "ref_key", "severity",
    ).orderBy("rule_id", "columns").collect()
    out = []
    for i, r in enumerate(rows):
        out.append(BoundRule(
            rule_id=r["rule_id"], table=r["actual_table"], check_type=r["check_type"],
            columns=r["columns"], bound=list(r["bound"] or []), where=r["where_clause"],
            details=json.loads(r["dj"]) if r["dj"] else {}, ref_key=r["ref_key"],
            severity=r["severity"], slot=i,
        ))
    return out


def _where(rule: BoundRule) -> Column:
    return F.coalesce(F.expr(rule.where), F.lit(False)) if rule.where else F.lit(True)


_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUM_TYPES = _INT_TYPES + (T.FloatType, T.DoubleType, T.DecimalType)


def _value_pass(rule: BoundRule, c: Column, dtype: T.DataType) -> Column:
    """Whether a non-null value of column ``c`` passes a single-column rule."""
    d = rule.details
    ct = rule.check_type
    as_text = c if isinstance(dtype, T.StringType) else c.cast("string")
    if ct == "complete":
        return F.lit(True)
    if ct == "length":
        return F.length(as_text) <= F.lit(int(d.get("max") or 0))
    if ct == "custom":
        x = d.get("x") or ""
        if d.get("type") == "like":
            return as_text.rlike(text.like_to_regex(x))
        pattern = f"\\A(?:{x})\\z" if d.get("full_match") else x
        return as_text.rlike(pattern)
    if ct == "contained_in":
        vals = [v if isinstance(v, str) else json.dumps(v) for v in (d.get("values") or [])]
        if not vals:
            return F.lit(False)
        return as_text.isin(*vals)
    if ct == "non_negative":
        if isinstance(dtype, _NUM_TYPES):
            if isinstance(dtype, (T.FloatType, T.DoubleType)):
                return ~F.isnan(c) & (c >= 0)
            return c >= 0
        return text.is_number_text(as_text) & (text.strip_ws(as_text).try_cast("double") >= 0)
    if ct == "data_type":
        kind = (d.get("kind") or "").lower()
        if kind == "integer":
            return F.lit(True) if isinstance(dtype, _INT_TYPES) else as_text.rlike(text.INTEGER_RE)
        if kind == "fraction":
            return F.lit(True) if isinstance(dtype, _NUM_TYPES) else as_text.rlike(text.FRACTION_RE)
        if kind == "boolean":
            return F.lit(True) if isinstance(dtype, T.BooleanType) else as_text.rlike(text.BOOLEAN_RE)
        if kind == "timestamp":
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                return F.lit(True)
            return text.is_timestamp_text(as_text)
        return F.lit(False)
    raise ValueError(f"not a single-column check: {ct}")


def rule_condition(rule: BoundRule, schema: T.StructType) -> tuple[Column, Column]:
    """(applies, passes) Column pair of a row-level rule over one table."""
    where = _where(rule)
    if rule.check_type == "compliance":
        return where, F.coalesce(F.expr(rule.details.get("predicate")), F.lit(False))
    name = rule.bound[0]
    c = F.col(f"`{name}`")
    dtype = schema[name].dataType
    if rule.check_type == "complete":
        return where, c.isNotNull()
    return where & c.isNotNull(), _value_pass(rule, c, dtype)


def _key_of(columns: list[str] | tuple[str, ...]) -> tuple[Column, Column]:
    """(whole, key): whether no column is null, and the values as an array of text."""
    cols = [F.col(f"`{n}`") for n in columns]
    return reduce(Column.__and__, [c.isNotNull() for c in cols], F.lit(True)), F.array(*[c.cast("string") for c in cols])


def _key(rule: BoundRule) -> tuple[Column, Column]:
    """(applies, key) of a keyed rule."""
    whole, key = _key_of(rule.bound)
    return _where(rule) & whole, key


# ---------------------------------------------------------------------------
# 3. counting
# ---------------------------------------------------------------------------

RESULT_SCHEMA = "rule_id bigint, columns string, required bigint, valid bigint"


def _row_level_counts(df: DataFrame, rules: list[BoundRule]) -> DataFrame:
    """One scan, one aggregate: required/valid of every row-level rule of a table."""
    aggs, structs = [], []
    for i, r in enumerate(rules):
        applies, passes = rule_condition(r, df.schema)
        aggs += [F.count_if(applies).alias(f"q{i}"), F.count_if(applies & passes).alias(f"v{i}")]
        structs.append(F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.columns).alias("columns"),
            F.col(f"q{i}").alias("required"), F.col(f"v{i}").alias("valid"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _place(df: DataFrame) -> Column:
    """A number that never falls along the rows in table order: the first column's value, or the start of its text."""
    c, dtype = F.col(f"`{df.columns[0]}`"), df.schema[0].dataType
    number = F.lit(0)
    if isinstance(dtype, _INT_TYPES):
        number = c
    elif dtype == T.StringType():
        digits = F.rpad(F.hex(F.substring(c, 1, 14)), 28, "0")
        high, low = (F.conv(F.substring(digits, at, 14), 16, 10).cast("decimal(18,0)") for at in (1, 15))
        number = high * F.lit(1 << 56).cast("decimal(18,0)") + low
    return F.when(c.isNull(), F.lit(-(1 << 63))).otherwise(number).cast("decimal(38,0)")


def keyed_counts(df: DataFrame, rules: list[BoundRule], places: bool = False) -> DataFrame:
    """(slot, key, n): rows per key value for every keyed rule of one table; with ``places`` also the ``first`` place of its rows."""
    structs = []
    for r in rules:
        applies, key = _key(r)
        structs.append(F.struct(F.lit(r.slot).alias("slot"), F.when(applies, key).alias("key")))
    return (
        df.select(*([_place(df).alias("first")] if places else []), F.inline(F.array(*structs)))
        .where(F.col("key").isNotNull())
        .groupBy("slot", "key")
        .agg(F.count(F.lit(1)).alias("n"), *([F.min("first").alias("first")] if places else []))
    )


def keyed_count_table(tables: dict[str, DataFrame], keyed: list[BoundRule], places: bool = False) -> DataFrame | None:
    """``keyed_counts`` for every keyed rule of every table: one keyed aggregate per table."""
    out = None
    for t in sorted({r.table for r in keyed}):
        part = keyed_counts(tables[t], [r for r in keyed if r.table == t], places)
        out = part if out is None else out.unionByName(part)
    return out


def reference_values(
    tables: dict[str, DataFrame], dictionary_values: DataFrame | None, ref_keys: list[str]
) -> DataFrame | None:
    """(ref_key, key) distinct non-null values of each referenced column or dictionary."""
    parts = []
    for rk in sorted(set(ref_keys)):
        if rk.startswith("d:"):
            parts.append(
                dictionary_values.where(F.col("dictionary") == rk[2:])
                .select(F.lit(rk).alias("ref_key"), F.array(F.col("value")).alias("key"))
            )
        else:
            tname, cname = rk[2:].rsplit(".", 1)
            c = F.col(f"`{cname}`")
            parts.append(
                tables[tname].where(c.isNotNull())
                .select(F.lit(rk).alias("ref_key"), F.array(c.cast("string")).alias("key"))
            )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _slot_map(spark: SparkSession, rules: list[BoundRule]) -> DataFrame:
    return spark.createDataFrame(
        [(r.slot, r.rule_id, r.columns, r.check_type, r.ref_key) for r in rules],
        "slot int, rule_id bigint, columns string, check_type string, ref_key string",
    )


def keyed_results(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    dictionary_values: DataFrame | None,
    keyed: list[BoundRule],
    ref_tables: dict[str, DataFrame] | None = None,
    key_counts: DataFrame | None = None,
    references: DataFrame | None = None,
) -> DataFrame | None:
    """required/valid of uniqueness and membership rules from per-key counts.

    ``ref_tables`` supplies referenced (parent) tables when they differ from
    the checked ones, for example when only the checked tables are sampled.
    ``key_counts`` reuses a saved ``keyed_count_table`` instead of recounting,
    and ``references`` saved ``reference_values``.
    """
    if not keyed:
        return None
    counts = key_counts if key_counts is not None else keyed_count_table(tables, keyed)
    slots = _slot_map(spark, keyed)
    kc = counts.join(F.broadcast(slots), "slot")  # slots: one row per rule, bounded by the rule set
    refs = references
    if refs is None:
        refs = reference_values(ref_tables or tables, dictionary_values, [r.ref_key for r in keyed if r.check_type == "in"])
    if refs is not None:
        refs = refs.withColumn("member", F.lit(True))
        kc = kc.join(refs, ["ref_key", "key"], "left")
    else:
        kc = kc.withColumn("member", F.lit(None).cast("boolean"))
    passes = F.when(F.col("check_type") == "unique", F.col("n") == 1).otherwise(F.coalesce(F.col("member"), F.lit(False)))
    return kc.groupBy("rule_id", "columns").agg(
        F.sum("n").alias("required"), F.sum(F.when(passes, F.col("n")).otherwise(0)).alias("valid")
    )


def count_rules(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    dictionary_values: DataFrame | None,
    plan: list[BoundRule],
    ref_tables: dict[str, DataFrame] | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """(rule_id, columns, required, valid) for every planned rule; rules with no rows give 0."""
    parts = []
    by_table: dict[str, list[BoundRule]] = {}
    for r in plan:
        if r.check_type in ROW_LEVEL:
            by_table.setdefault(r.table, []).append(r)
    for t, rs in by_table.items():
        parts.append(_row_level_counts(tables[t], rs))
    kr = keyed_results(spark, tables, dictionary_values, [r for r in plan if r.check_type in KEYED], ref_tables,
                       key_counts)
    if kr is not None:
        parts.append(kr)
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def run_rules(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    rules: DataFrame,
    dictionary_values: DataFrame | None = None,
) -> DataFrame:
    """Run a rule set: one row per rule and bound column with its counts or its failure.

    Columns: rule_id, table_name, columns, check_type, check_details, tags,
    severity, status, required, valid, error_message, success.
    """
    return count_bound(spark, tables, bind_rules(spark, tables, rules, dictionary_values), dictionary_values).results


class Counted(NamedTuple):
    """A counted rule set: the rules that ran, their key counts (None without keyed rules) and all results."""

    plan: list[BoundRule]
    key_counts: DataFrame | None
    results: DataFrame


def count_bound(
    spark: SparkSession, tables: dict[str, DataFrame], bound: DataFrame, dictionary_values: DataFrame | None = None
) -> Counted:
    """Count every bound rule once; counts and key counts are written, so later steps read them again."""

    def counted(rules: DataFrame) -> Counted:
        out = run_dir(spark, "rule_counts")
        plan = plan_rules(rules)
        keyed = keyed_count_table(tables, [r for r in plan if r.check_type in KEYED], places=True)
        if keyed is not None:
            keyed.write.parquet(f"{out}/keys")
            keyed = spark.read.parquet(f"{out}/keys")
        attach_counts(rules, count_rules(spark, tables, dictionary_values, plan, key_counts=keyed)).write.parquet(f"{out}/results")
        return Counted(plan, keyed, spark.read.parquet(f"{out}/results"))

    return run_bound(tables, bound, counted)


def attach_counts(bound: DataFrame, counts: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    return bound.join(counts, ["rule_id", "columns"], "left").select(
        "rule_id", "table_name", "columns", "check_type", "check_details", "tags", "severity", "status",
        F.when(ok, F.coalesce("required", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("required"),
        F.when(ok, F.coalesce("valid", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("valid"),
        F.when(~ok, F.col("error_message")).alias("error_message"),
        (ok & (F.coalesce("valid", F.lit(0)) == F.coalesce("required", F.lit(0)))).alias("success"),
    )


# ---------------------------------------------------------------------------
# Row-level failures: orphans, failing rows, samples, quarantine
# ---------------------------------------------------------------------------

def orphan_values(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    plan: list[BoundRule],
) -> DataFrame:
    """(rule_id, table_name, column_name, value, rows) child values missing from the parent column."""
    keyed = [r for r in plan if r.check_type == "in" and r.ref_key and r.ref_key.startswith("c:")]
    if not keyed:
        return spark.createDataFrame([], "rule_id bigint, table_name string, column_name string, value string, rows bigint")
    kc = None
    for t in sorted({r.table for r in keyed}):
        part = keyed_counts(tables[t], [r for r in keyed if r.table == t])
        kc = part if kc is None else kc.unionByName(part)
    refs = reference_values(tables, None, [r.ref_key for r in keyed])
    slots = spark.createDataFrame(
        [(r.slot, r.rule_id, r.table, r.columns, r.ref_key) for r in keyed],
        "slot int, rule_id bigint, table_name string, column_name string, ref_key string",
    )
    return (
        kc.join(F.broadcast(slots), "slot")
        .join(refs, ["ref_key", "key"], "left_anti")
        .select("rule_id", "table_name", "column_name", F.col("key")[0].alias("value"), F.col("n").alias("rows"))
    )


def _failing_keys(
    spark: SparkSession, tables: dict[str, DataFrame], dictionary_values: DataFrame | None, keyed: list[BoundRule], key_counts: DataFrame
) -> DataFrame:
    """Key counts of repeated keys of uniqueness rules, and of values that a membership rule doesn't find."""
    columns = key_counts.columns
    counts = key_counts.join(F.broadcast(_slot_map(spark, keyed)), "slot")
    failing = counts.where((F.col("check_type") == "unique") & (F.col("n") > 1)).select(columns)
    refs = reference_values(tables, dictionary_values, [r.ref_key for r in keyed if r.check_type == "in"])
    if refs is None:
        return failing
    return failing.unionByName(counts.where("check_type = 'in'").join(refs, ["ref_key", "key"], "left_anti").select(columns))


def _first_failing_keys(failing: DataFrame, k: int) -> DataFrame:
    """The failing keys that any of a rule's first ``k`` failing rows may hold, stored: few enough to broadcast, as a rule.

    Every key has a row at its first place, so ``k`` failing rows lie no later than the ``k``-th of these places.
    """
    path = run_dir(failing.sparkSession, "first_failing_keys")
    rank = F.rank().over(Window.partitionBy("slot").orderBy("first"))
    failing.withColumn("rank", rank).where(F.col("rank") <= k).select("slot", "key").write.parquet(path)
    return failing.sparkSession.read.parquet(path)


def _last_places(failing: DataFrame, k: int) -> dict[int, Decimal]:
    """For each rule a place that its first ``k`` failing rows don't pass, from rows ``(slot, place)``.

    Rows are dealt to bins. The first rows of ``k`` bins are ``k`` rows, so the ``k``-th smallest of the bins' minima will do.
    """
    bins = failing.withColumn("bin", F.monotonically_increasing_id() % (16 * k)).groupBy("slot", "bin").agg(F.min("place").alias("place"))
    last = bins.groupBy("slot").agg(F.get(F.sort_array(F.collect_list("place")), F.lit(k - 1)).alias("place"))
    return {r.slot: r.place for r in last.where("place IS NOT NULL").collect()}  # one row per rule


def failing_rule_slots(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    dictionary_values: DataFrame | None,
    plan: list[BoundRule],
    table: str,
    key_counts: DataFrame | None = None,
    failing_keys: DataFrame | None = None,
) -> DataFrame:
    """The table's rows with ``failed``: the slots of the planned rules each row fails.

    Row-level rules are evaluated in place. The failing keys of uniqueness and
    membership rules are joined back once for each set of key columns, however
    many rules share it; AQE broadcasts them only when their runtime size is
    under the broadcast threshold. ``failing_keys`` gives the keys to look for
    instead of all failing ones.
    """
    df = tables[table]
    rules = [r for r in plan if r.table == table]
    keyed = [r for r in rules if r.check_type in KEYED]
    flags = []
    for r in rules:
        if r.check_type in ROW_LEVEL:
            applies, passes = rule_condition(r, df.schema)
            flags.append(F.when(applies & ~passes, F.lit(r.slot)))
    out = df
    if keyed:
        bad = failing_keys
        if bad is None:
            bad = _failing_keys(spark, tables, dictionary_values, keyed, keyed_counts(df, keyed) if key_counts is None else key_counts)
        by_columns: dict[tuple[str, ...], list[BoundRule]] = {}
        for r in keyed:
            by_columns.setdefault(tuple(r.bound), []).append(r)
        for i, (columns, same) in enumerate(by_columns.items()):
            # Rows without a whole key fail none of these rules. They get keys that no table holds, spread over many.
            whole, key = _key_of(columns)
            spread = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns if c not in columns)), F.lit(4096)).cast("string")
            out = out.withColumn(f"__key{i}", F.when(whole, key).otherwise(F.array(F.lit(None).cast("string"), *[spread] * len(columns))))
            slots = bad.where(F.col("slot").isin([r.slot for r in same])).groupBy(F.col("key").alias(f"__key{i}"))
            out = out.join(slots.agg(F.collect_set("slot").alias(f"__slots{i}")), f"__key{i}", "left")
            flags += [F.when(_where(r) & F.array_contains(f"__slots{i}", F.lit(r.slot)), F.lit(r.slot)) for r in same]
    failed = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<int>")
    keep = [F.col(f"`{c}`") for c in df.columns]
    return out.select(*keep, failed.alias("failed"))


def counts_by(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    dictionary_values: DataFrame | None,
    plan: list[BoundRule],
    table: str,
    group: Column,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """(group, rule_id, columns, required, valid) of the table's planned rules per value of ``group``.

    Rows carry their failed slots (``failing_rule_slots``), so uniqueness
    is judged over the whole table and attributed to each row's group; one
    aggregate grouped by ``group`` then counts every rule of the table.
    """
    rules = [r for r in plan if r.table == table]
    if not rules:
        return spark.createDataFrame([], "grp string, rule_id bigint, columns string, required bigint, valid bigint")
    df = tables[table]
    flagged = failing_rule_slots(spark, tables, dictionary_values, plan, table, key_counts)
    aggs, structs = [], []
    for i, r in enumerate(rules):
        if r.check_type in ROW_LEVEL:
            applies, _ = rule_condition(r, df.schema)
        else:
            applies, _ = _key(r)
        failed = F.array_contains("failed", F.lit(r.slot))
        aggs += [F.count_if(applies).alias(f"q{i}"), F.count_if(applies & ~failed).alias(f"v{i}")]
        structs.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.columns).alias("columns"),
                                F.col(f"q{i}").alias("required"), F.col(f"v{i}").alias("valid")))
    return flagged.groupBy(group.alias("grp")).agg(*aggs).select("grp", F.inline(F.array(*structs)))


def failed_rows_sample(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    dictionary_values: DataFrame | None,
    plan: list[BoundRule],
    results: DataFrame,
    k: int = 5,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Up to ``k`` failing rows per failed rule, as JSON text, smallest rows first.

    Rows are ordered by the table's columns in table order, ascending, nulls
    first. Places in the first column bound where a rule's ``k`` rows lie, so
    only rows up to there are sorted and shuffled, and only keys up to there
    are looked for. ``key_counts`` are those of ``count_bound``.
    """
    failed_keys = results.where((F.col("status") == "ok") & (F.col("valid") < F.col("required"))).select(
        "rule_id", "columns", (F.col("required") - F.col("valid")).alias("failing")
    )
    parts = []
    keyed, failing_keys = [r for r in plan if r.check_type in KEYED], None
    if keyed:
        counts = keyed_count_table(tables, keyed, places=True) if key_counts is None else key_counts
        failing_keys = _first_failing_keys(_failing_keys(spark, tables, dictionary_values, keyed, counts), k)
    for t in sorted({r.table for r in plan}):
        df = tables[t]
        cols = df.columns
        fr = failing_rule_slots(spark, tables, dictionary_values, plan, t, failing_keys=failing_keys)
        last = _last_places(fr.select(_place(df).alias("place"), F.explode("failed").alias("slot")), k)
        if last:
            place = _place(df)
            late = F.array_compact(F.array(*(F.when(place > F.lit(p), F.lit(slot)) for slot, p in last.items())))
            fr = fr.withColumn("failed", F.array_except("failed", late))
        order = [F.col(f"`{c}`").asc_nulls_first() for c in cols]
        ex = fr.where(F.size("failed") > 0).select(*[F.col(f"`{c}`") for c in cols], F.explode("failed").alias("slot"))
        smallest = F.row_number().over(Window.partitionBy("slot").orderBy(*order))
        kept = ex.withColumn("rn", smallest).where(F.col("rn") <= k)
        # JSON text only for the rows kept.
        js = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]),
                       {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "ignoreNullFields": "false"})
        parts.append(kept.select("slot", "rn", js.alias("row_json")))
    if not parts:
        return spark.createDataFrame([], "rule_id bigint, columns string, failing bigint, sample array<string>")
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    slots = _slot_map(spark, plan)
    samples = (
        allp.join(F.broadcast(slots), "slot")
        .groupBy("rule_id", "columns")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "row_json"))).alias("s"))
        .select("rule_id", "columns", F.transform("s", lambda x: x["row_json"]).alias("sample"))
    )
    return failed_keys.join(samples, ["rule_id", "columns"], "left").select(
        "rule_id", "columns", "failing", F.coalesce("sample", F.array().cast("array<string>")).alias("sample")
    )
