"""Versioned (type-2 history) tables: snapshots, interval anomalies, load lag.

A version row carries ``etl_valid_from`` / ``etl_valid_to`` (half-open,
null end = open), ``etl_load_ts``, ``etl_seq_no`` (identical values mark
repeated loads of the same row) and ``etl_soft_del``. All operators here
group by the entity key only, so they shuffle once by key; no operator emits
pairs of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqlake.session import run_dir


def snapshot_as_of(df: DataFrame, key: str = "job_id", ts: str = "2024-07-01 00:00:00") -> DataFrame:
    """Rows live at ``ts``: latest valid version per key by sequence, soft deletes dropped."""
    t = F.lit(ts).cast("timestamp_ntz")
    valid = df.where((F.col("etl_valid_from") <= t) & (F.col("etl_valid_to").isNull() | (t < F.col("etl_valid_to"))))
    cols = [c for c in df.columns]
    latest = valid.groupBy(key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), "etl_seq_no").alias("r"))
    return latest.select("r.*").where(F.coalesce(F.col("etl_soft_del"), F.lit("N")) != "Y")


def interval_anomalies(df: DataFrame, key: str = "job_id") -> DataFrame:
    """Per key: versions, overlapping pairs, gaps, open versions and inverted intervals.

    Overlapping pairs are counted without forming pairs: among n proper
    intervals, C(n, 2) minus the pairs where one ends at or before the other
    starts; the latter are counted by a running count of end events in a
    per-key sweep ordered by time (ends before starts at equal times).
    """
    v = df.distinct().select(key, "etl_seq_no", F.col("etl_valid_from").alias("s"), F.col("etl_valid_to").alias("e"))
    inverted = F.col("e").isNotNull() & (F.col("e") <= F.col("s"))
    v = v.withColumn("inv", inverted)
    proper = v.where(~F.col("inv"))
    events = proper.select(key, F.col("s").alias("t"), F.lit(1).alias("kind")).unionByName(
        proper.where(F.col("e").isNotNull()).select(key, F.col("e").alias("t"), F.lit(0).alias("kind"))
    )
    w = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sweep = events.withColumn("ends_before", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w))
    disjoint = sweep.where(F.col("kind") == 1).groupBy(key).agg(F.sum("ends_before").alias("disjoint"))
    wg = Window.partitionBy(key).orderBy("s", "etl_seq_no")
    gaps = proper.withColumn("prev_e", F.lag("e").over(wg)).groupBy(key).agg(
        F.count_if(F.col("prev_e").isNotNull() & (F.col("prev_e") < F.col("s"))).alias("gaps"),
        F.count(F.lit(1)).alias("n_proper"),
        F.count_if(F.col("e").isNull()).alias("open"),
    )
    per = v.groupBy(key).agg(F.count(F.lit(1)).alias("versions"), F.count_if("inv").alias("inverted"))
    out = per.join(gaps, key, "left").join(disjoint, key, "left")
    n = F.coalesce("n_proper", F.lit(0))
    overlaps = n * (n - 1) / 2 - F.coalesce("disjoint", F.lit(0))
    res = out.select(
        key,
        F.col("versions").cast("bigint").alias("versions"),
        overlaps.cast("bigint").alias("overlaps"),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        F.coalesce("open", F.lit(0)).cast("bigint").alias("open"),
        F.col("inverted").cast("bigint").alias("inverted"),
    )
    return res.where((F.col("overlaps") > 0) | (F.col("gaps") > 0) | (F.col("open") > 1) | (F.col("inverted") > 0))


def late_loads(df: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per month of validity start: versions, late loads and the greatest lag in whole days."""
    d = df.distinct()
    lag_us = F.timestamp_diff("MICROSECOND", F.col("etl_valid_from"), F.col("etl_load_ts"))
    day_us = 86_400_000_000
    return d.groupBy(F.trunc(F.col("etl_valid_from").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(lag_us > F.lit(lag_days * day_us)).alias("late"),
        F.max(F.floor(lag_us / F.lit(day_us))).cast("bigint").alias("max_lag_days"),
    ).where(F.col("month").isNotNull())


def changes_between(before: DataFrame, after: DataFrame, key: str = "job_id", ignore_prefix: str = "etl_") -> DataFrame:
    """Keys whose row differs between two snapshots: (key, change, changed_columns).

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the differing columns in table order
    and is null unless the row changed. Columns that begin with ``ignore_prefix`` are not compared. Two nulls are
    equal. Both snapshots hold one row per key, so the join reuses their partitioning.
    """
    compared = [c for c in after.columns if c != key and not c.startswith(ignore_prefix)]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[F.col(f"`{c}`") for c in compared]).alias(name))

    both = packed(before, "old").join(packed(after, "new"), key, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in compared
    ]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return both.select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")).where(
        F.col("change").isNotNull()
    )


def rebuild_history(df: DataFrame, key: str = "job_id") -> DataFrame:
    """One line of versions per key, without overlaps: each version ends where the next one begins.

    Of versions that begin together the one with the greatest ``etl_seq_no`` stays, which also drops repeated
    loads. The last version keeps its own end if that lies after its beginning, else it is open. Soft-deleted
    versions shape the intervals and are then left out. One sort by key does all of this.
    """
    line = Window.partitionBy(key).orderBy("etl_valid_from", "etl_seq_no")
    own_end = F.when(F.col("etl_valid_to") > F.col("etl_valid_from"), F.col("etl_valid_to"))
    ordered = df.withColumn("_next", F.lead("etl_valid_from").over(line))
    kept = ordered.where(F.col("_next").isNull() | (F.col("_next") != F.col("etl_valid_from")))
    kept = kept.withColumn("etl_valid_to", F.coalesce("_next", own_end)).drop("_next")
    return kept.where(F.coalesce("etl_soft_del", F.lit("N")) != "Y")


#: Times are cut into blocks of 2 to the k microseconds; the largest covers every date.
_LEVELS = 60


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), c)


def _newest_covering(points: DataFrame, history: DataFrame) -> DataFrame:
    """``_row, _newest``: of the versions that are valid at each point, the one with the greatest sequence.

    An interval is the union of a few aligned blocks of time, and a point lies in one block of every size. So
    points and versions meet by equality of blocks, each of which keeps its newest version only: no point meets
    every version of its key.
    """
    odd = "pmod({0}, 2) = 1"
    blocks = f"""flatten(transform(sequence(0, {_LEVELS - 1}), k -> transform(
        array(struct(-shiftright(-_from, k) AS low, shiftright(_to, k) AS high)),
        b -> filter(array(
            if(b.low < b.high AND {odd.format("b.low")}, struct(k AS level, b.low AS block), null),
            if(b.low < b.high AND {odd.format("b.high")}, struct(k AS level, b.high - 1 AS block), null)
        ), x -> x IS NOT NULL))[0]))"""
    bounds = history.withColumns({
        "_from": _micros(F.col("_at")),
        "_to": F.coalesce(_micros(F.col("_version.ends")), F.lit((1 << (_LEVELS - 1)) - 1)),
    })
    covered = bounds.select("_key", "_version", F.inline(F.expr(blocks))).groupBy("_key", "level", "block").agg(F.max("_version").alias("_version"))
    inside = f"transform(sequence(0, {_LEVELS - 1}), k -> struct(k AS level, shiftright(_micros, k) AS block))"
    at = points.withColumn("_micros", _micros(F.col("_at"))).select("_row", "_key", F.inline(F.expr(inside)))
    return at.join(covered, ["_key", "level", "block"]).groupBy("_row").agg(F.max("_version").alias("_newest"))


def with_version_at(events: DataFrame, history: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    """``events`` with the ``columns`` of the version of their key that was live at their ``time``.

    Live is the version that ``snapshot_as_of`` gives for that key and time; where there is none, or the key or time
    is null, the columns are null. Each event comes out once.

    Events and versions of a key are put in one line by time and read in one ordered pass, which carries the
    newest version begun so far. It is the live one if it is still valid, as it nearly always is. Only events
    for which it has ended while an older one may go on are looked up among all intervals.
    """
    spark = events.sparkSession
    out = run_dir(spark, "version_at")
    version = F.struct(
        F.col("etl_seq_no").alias("seq"), F.col("etl_valid_to").alias("ends"), F.coalesce(F.col("etl_soft_del") == "Y", F.lit(False)).alias("deleted"),
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("columns"),
    )
    proper = F.col("etl_valid_to").isNull() | (F.col("etl_valid_to") > F.col("etl_valid_from"))
    begun = history.where(proper & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col("etl_valid_from").alias("_at"), version.alias("_version"))
    dated = F.col(f"`{key}`").isNotNull() & F.col(f"`{time}`").isNotNull()
    asked = events.where(dated).select(F.col(f"`{key}`").alias("_key"), F.col(f"`{time}`").alias("_at"), F.struct("*").alias("_event"))

    # At equal times versions stand before events.
    line = Window.partitionBy("_key").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    never = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    passed = begun.unionByName(asked, allowMissingColumns=True).withColumns({
        "_newest": F.max("_version").over(line),
        "_last_end": F.max(F.when(F.col("_version").isNotNull(), F.coalesce("_version.ends", never))).over(line),
    }).where(F.col("_event").isNotNull())
    valid = F.col("_newest").isNotNull() & (F.col("_newest.ends").isNull() | (F.col("_newest.ends") > F.col("_at")))
    over = F.col("_newest").isNull() | (F.col("_last_end") <= F.col("_at"))
    passed.select(
        F.monotonically_increasing_id().alias("_row"), "_event", "_key", "_at", F.when(valid, F.col("_newest")).alias("_newest"), (valid | over).alias("_decided")
    ).write.parquet(f"{out}/passed")
    passed = spark.read.parquet(f"{out}/passed")

    open_ = passed.where(~F.col("_decided")).drop("_newest")
    rest = begun.join(open_.select("_key").distinct(), "_key", "left_semi")
    _newest_covering(open_, rest).write.parquet(f"{out}/looked_up")
    found = open_.join(spark.read.parquet(f"{out}/looked_up"), "_row", "left")
    live = F.when(~F.col("_newest.deleted"), F.col("_newest.columns"))
    # The same columns in every part, with nulls where nothing can be live.
    known = passed.where("_decided").select("_event", "_newest").unionByName(found.select("_event", "_newest")).select("_event", live.alias("_live"))
    undated = events.where(~dated).select(F.struct("*").alias("_event"))
    return known.unionByName(undated, allowMissingColumns=True).select("_event.*", *(F.col(f"_live.`{c}`") for c in columns))


def live_daily(df: DataFrame, column: str, first: str, last: str, key: str = "job_id") -> DataFrame:
    """``day, <column>, keys``: how many keys are live with each value of ``column`` at the start of every day.

    Live is what ``snapshot_as_of`` gives for 00:00 of the day. Every value in the table, null too, has a row for every day.

    What is live can change only where a version begins or ends. Each key is looked up on those days alone, and adds
    one to its value there and takes it back on its next such day; running sums over the few values and days give
    the counts, so no version is repeated for each day that it lasts.
    """
    out = run_dir(df.sparkSession, "live_daily")
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")

    def day_from(c: str) -> Column:
        """The first day that begins at the time or after it."""
        day = F.col(c).cast("date")
        return F.greatest(start, F.when(day.cast("timestamp_ntz") < F.col(c), F.date_add(day, 1)).otherwise(day))

    turns = df.select(key, F.explode(F.array(day_from("etl_valid_from"), day_from("etl_valid_to"))).alias("day"))
    turns = turns.where(F.col("day") <= end).select(key, "day").distinct().withColumn("moment", F.col("day").cast("timestamp_ntz"))
    values = df.select(F.struct(F.col(column).alias("value")).alias("held"), *(c for c in df.columns if c != "held"))
    at = with_version_at(turns, values, key, "moment", ["held"])
    at = at.withColumn("until", F.lead("day").over(Window.partitionBy(key).orderBy("day"))).where(F.col("held").isNotNull())
    steps = F.array(F.struct(F.col("day").alias("day"), F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))
    moves = at.select("held.value", F.inline(steps)).where(F.col("day").isNotNull()).groupBy("value", "day").agg(F.sum("step").alias("step"))
    days = df.select(F.col(column).alias("value")).distinct().select("value", F.explode(F.sequence(start, end)).alias("day"), F.lit(0).alias("step"))
    so_far = F.sum("step").over(Window.partitionBy("value").orderBy("day"))
    summed = days.unionByName(moves).groupBy("value", "day").agg(F.sum("step").alias("step"))
    summed.select("day", F.col("value").alias(column), so_far.alias("keys")).write.parquet(out)
    return df.sparkSession.read.parquet(out)
