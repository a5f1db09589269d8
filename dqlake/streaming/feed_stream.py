"""Structured Streaming jobs over the order-update feed.

The feed arrives as files in a landing folder, read with ``readStream`` in
arrival order. Every query writes through ``foreachBatch`` into tables keyed
by batch id, with overwrite, so a batch replayed after a restart (Spark
replays the last uncommitted batch from the checkpoint's offset log) replaces
its own output instead of adding to it: no update is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dqlake.functions import text
from dqlake.operators import feed as FD
from dqlake.operators import rules as R


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """The landed feed (Parquet files) as a stream, a few files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", "36500d").parquet(folder)


def _run(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def latest_status_stream(stream: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep one row per order with its latest update as the stream flows.

    Each batch's per-order candidates are merged into the previous state
    version (``state_dir/v=<batch>``); the merge is idempotent, so a replayed
    batch yields the same state.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = _latest_version(spark, state_dir, below=batch_id)
        state = spark.read.parquet(prev) if prev else None
        FD.merge_state(state, FD.order_candidates(batch)).write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _latest_version(spark: SparkSession, state_dir: str, below: int | None = None) -> str | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if below is None or v < below:
                versions.append(v)
    return f"{state_dir}/v={max(versions)}" if versions else None


def read_latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return FD.state_view(spark.read.parquet(_latest_version(spark, state_dir)))


HOURLY_SCHEMA = "hour_start timestamp_ntz, status string, update_id string, event_date date"


def hourly_counts_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Distinct updates per event hour and status, counting late rows however late they land.

    Each batch reduces its valid rows to distinct (event hour, status,
    update_id) triples, drops the triples earlier batches already counted
    (an anti-join against their output, pruned to the event dates the batch
    touches because that output is partitioned by event date), and writes
    the new triples under its batch id with overwrite. The per-batch new
    triples are the count increments; ``read_hourly_counts`` sums them.
    Nothing is dropped for lateness, and a replayed batch rewrites exactly
    its own increments.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        ev = batch.select("update_id", "status", text.parse_iso_seconds(F.col("updated_at")).alias("ts")) \
            .where(F.col("ts").isNotNull())
        triples = ev.select(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"), "status",
                            "update_id").distinct().withColumn("event_date", F.to_date("hour_start"))
        earlier = _earlier_batches(spark, out_dir, batch_id, HOURLY_SCHEMA)
        if earlier is not None:
            seen = earlier.select("event_date", "hour_start", "status", "update_id")
            triples = triples.join(seen, [triples["event_date"] == seen["event_date"],
                                          triples["hour_start"] == seen["hour_start"],
                                          triples["status"].eqNullSafe(seen["status"]),
                                          triples["update_id"] == seen["update_id"]], "left_anti")
        # A date's triples go to one task, or a few if they are many, so a batch leaves few files for each date.
        triples.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{out_dir}/batch={batch_id}")

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly counts: the sum of every committed batch's increments."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(out_dir).groupBy("hour_start", "status").agg(F.count(F.lit(1)).alias("updates")).select(
        "hour_start", "status", F.col("updates").cast("bigint").alias("updates"))


FIRST_ARRIVAL_SCHEMA = ("update_id string, order_ref string, status string, quantity string, updated_at string, "
                        "landed_ts timestamp_ntz, file_path string")


def dedup_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Emit each update once, at its first arrival (landed_ts, then file_path, then line_no).

    Each batch is reduced to the earliest row of every update id. An anti-join
    that reads nothing but ids drops those that earlier batches emitted. The
    rest is written under the batch id with overwrite, so a replayed batch
    rewrites exactly its own rows.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = [c.split()[0] for c in FIRST_ARRIVAL_SCHEMA.split(", ")]
        earliest = F.min(F.struct("landed_ts", "file_path", "line_no", *(c for c in columns[1:] if c not in ("landed_ts", "file_path"))))
        first = batch.groupBy("update_id").agg(earliest.alias("row")).select("update_id", *(f"row.{c}" for c in columns[1:]))
        earlier = _earlier_batches(spark, out_dir, batch_id, FIRST_ARRIVAL_SCHEMA)
        if earlier is not None:
            # Ids of all earlier batches may be many, however small their files are.
            first = first.join(earlier.select("update_id").hint("merge"), "update_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every update that ``dedup_stream`` emitted."""
    return spark.read.schema(FIRST_ARRIVAL_SCHEMA).parquet(out_dir).drop("batch")


def _earlier_batches(spark: SparkSession, out_dir: str, batch_id: int, schema: str) -> DataFrame | None:
    """What earlier batches wrote; the schema is given, since a batch without valid rows leaves no file to take it from."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    paths = [st.getPath().toString() for st in fs.listStatus(root)
             if st.getPath().getName().startswith("batch=") and int(st.getPath().getName()[6:]) < batch_id
             and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return spark.read.schema(schema).option("basePath", out_dir).parquet(*paths) if paths else None


def rule_counts_stream(stream: DataFrame, plan: list, dictionary_values: DataFrame | None, out_dir: str,
                       checkpoint: str, table: str) -> StreamingQuery:
    """Running rule counts for one table while it streams.

    Row-level and membership rules are additive: each batch writes its own
    (rule, required, valid) counts. Uniqueness needs key counts across
    batches: each batch writes its (slot, key, n) counts and the final
    result sums them per key (``read_rule_counts``).
    """
    spark = stream.sparkSession
    additive = [r for r in plan if r.check_type != "unique"]
    uniq = [r for r in plan if r.check_type == "unique"]

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = {table: batch}
        if additive:
            R.count_rules(spark, tables, dictionary_values, additive).write.mode("overwrite") \
                .parquet(f"{out_dir}/additive/batch={batch_id}")
        if uniq:
            R.keyed_counts(batch, uniq).write.mode("overwrite").parquet(f"{out_dir}/keys/batch={batch_id}")

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_rule_counts(spark: SparkSession, out_dir: str, plan: list) -> DataFrame:
    """(rule_id, columns, required, valid) summed over all committed batches."""
    parts = []
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(out_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/additive")):
        parts.append(spark.read.parquet(f"{out_dir}/additive").groupBy("rule_id", "columns").agg(
            F.sum("required").alias("required"), F.sum("valid").alias("valid")))
    uniq = [r for r in plan if r.check_type == "unique"]
    if uniq and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/keys")):
        keys = spark.read.parquet(f"{out_dir}/keys").groupBy("slot", "key").agg(F.sum("n").alias("n"))
        slots = spark.createDataFrame([(r.slot, r.rule_id, r.columns) for r in uniq], "slot int, rule_id bigint, columns string")
        parts.append(keys.join(F.broadcast(slots), "slot").groupBy("rule_id", "columns").agg(
            F.sum("n").alias("required"), F.sum(F.when(F.col("n") == 1, F.col("n")).otherwise(0)).alias("valid")))
    if not parts:
        return spark.createDataFrame([], R.RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_id", "columns", F.col("required").cast("bigint"), F.col("valid").cast("bigint"))


run_query = _run
