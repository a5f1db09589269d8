"""CSV readers and writers that keep every value exactly.

Spark's CSV defaults lose data: the writer trims padding and the reader turns
``""`` into null. These helpers fix the options once:

* every field is quoted; an empty string is written as ``""`` and null as the
  conventional null marker ``\\N`` (so a text value of exactly ``\\N`` reads
  back as null);
* quotes inside fields are escaped with a backslash (and backslashes too);
* padding is never trimmed, and multi-line fields are read back whole.

Array columns travel as JSON text and are parsed back on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlake.sources.paths import matches_glob, relative_path

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": "\\",
    "escapeQuotes": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "escape": "\\",
    "multiLine": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _opts(base: dict, **extra) -> dict:
    out = {k: v for k, v in base.items() if v is not None}
    out.update({k: v for k, v in extra.items() if v is not None})
    return out


def _mask_marker(c: Column) -> Column:
    """Give text that looks like the null marker, or like a masked one, a backslash more."""
    return F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)


def _unmask_marker(c: Column) -> Column:
    return F.when(c.rlike(r"\A\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c)


def _flatten(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            # Formatting functions read times in the session's zone, where some of them don't exist.
            written = c.cast("string")
            c = F.concat(F.replace(F.substring(written, 1, 19), F.lit(" "), F.lit("T")), F.lit("."), F.rpad(F.substring(written, 21, 6), 6, "0"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.StringType):
            c = _mask_marker(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_log(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write a result log as CSV with header; arrays and structs become JSON text."""
    _flatten(df).write.mode(mode).options(**_opts(WRITE_OPTIONS, sep=sep)).csv(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Read a log written by ``write_log`` back with its original types."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**_opts(READ_OPTIONS, sep=sep)).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.from_json(c, f.dataType)
        elif isinstance(f.dataType, T.StringType):
            c = _unmask_marker(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = c.try_cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """A small report as CSV with header (one file when ``single_file``)."""
    out = df.coalesce(1) if single_file else df
    write_log(out, path)


def write_name_list(df: DataFrame, column: str, path: str) -> None:
    """Names one per line, without a header."""
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.text(path)


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Names one per line (blank lines skipped)."""
    return spark.read.text(path).select(F.col("value").alias("name")).where(F.length("name") > 0)


def csv_tree_scan(
    spark: SparkSession,
    root: str,
    schema: T.StructType | str | None = None,
    exclude: list[str] | None = None,
    sep: str = ",",
) -> DataFrame:
    """Every CSV file below ``root`` at any depth (files need no extension).

    Fields are read as text with header and quoting; ``source_file`` is the
    path below ``root`` and ``exclude`` lists glob patterns of paths to skip.
    """
    reader = spark.read.options(**_opts(READ_OPTIONS, sep=sep)).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(root)
    df = df.withColumn("source_file", relative_path(F.col("_metadata.file_path"), root))
    for pat in exclude or []:
        df = df.where(~matches_glob(F.col("source_file"), pat))
    return df
