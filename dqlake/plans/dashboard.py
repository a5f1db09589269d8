"""Chart data sets: the job flow (department, priority, status) and the daily calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlake.operators import graph as G
from dqlake.session import run_dir
from dqlake.sources.tables import read_table


def latest_jobs(wo: DataFrame) -> DataFrame:
    """Each job once, by its row with the greatest etl_seq_no (a per-key partial aggregate)."""
    return wo.groupBy("job_id").agg(
        F.max_by(F.struct("department_id", "priority", "job_status_id"), "etl_seq_no").alias("r")
    ).select("job_id", "r.*")


def _label(prefix: str, c: str):
    return F.concat(F.lit(prefix), F.coalesce(F.col(c), F.lit("(null)")))


def flow_links(jobs: DataFrame, skip_null_priority: bool) -> DataFrame:
    """(source, target, value) job counts between consecutive chart layers."""
    d, p, s = _label("department:", "department_id"), _label("priority:", "priority"), _label("status:", "job_status_id")
    if skip_null_priority:
        first_t = F.when(F.col("priority").isNull(), s).otherwise(p)
        layer1 = jobs.select(d.alias("source"), first_t.alias("target"))
        layer2 = jobs.where(F.col("priority").isNotNull()).select(p.alias("source"), s.alias("target"))
    else:
        layer1 = jobs.select(d.alias("source"), p.alias("target"))
        layer2 = jobs.select(p.alias("source"), s.alias("target"))
    return layer1.unionByName(layer2).groupBy("source", "target").agg(F.count(F.lit(1)).alias("value"))


def flow_nodes(links: DataFrame) -> DataFrame:
    names = links.select(F.col("source").alias("node")).unionByName(links.select(F.col("target").alias("node"))).distinct()
    return names.select("node", F.split_part(F.col("node"), F.lit(":"), F.lit(1)).alias("category"))


_LATEST_JOBS = """
     j AS (SELECT job_id, arg_max_null(department_id, etl_seq_no) AS d, arg_max_null(priority, etl_seq_no) AS p,
                  arg_max_null(job_status_id, etl_seq_no) AS s FROM work_orders GROUP BY job_id)"""

_STAGES = """
     nodes AS (SELECT source AS node FROM links UNION SELECT target FROM links),
     dep(node, d) AS (SELECT node, 0 FROM nodes WHERE node NOT IN (SELECT target FROM links)
                      UNION ALL SELECT l.target, dep.d + 1 FROM dep JOIN links l ON l.source = dep.node),
     hei(node, h) AS (SELECT node, 0 FROM nodes WHERE node NOT IN (SELECT source FROM links)
                      UNION ALL SELECT l.source, hei.h + 1 FROM hei JOIN links l ON l.target = hei.node),
     depth AS (SELECT node, max(d) AS depth FROM dep GROUP BY 1),
     height AS (SELECT node, max(h) AS height FROM hei GROUP BY 1)"""

DASHBOARD_FLOW_SQL = "WITH RECURSIVE" + _LATEST_JOBS + """,
     lk AS (SELECT 'department:' || coalesce(d, '(null)') AS source, 'priority:' || coalesce(p, '(null)') AS target FROM j
            UNION ALL SELECT 'priority:' || coalesce(p, '(null)'), 'status:' || coalesce(s, '(null)') FROM j),
     links AS (SELECT source, target, count(*) AS value FROM lk GROUP BY ALL),""" + _STAGES + """,
     fin AS (SELECT target AS node, sum(value) AS v FROM links GROUP BY 1),
     fout AS (SELECT source AS node, sum(value) AS v FROM links GROUP BY 1)
SELECT n.node, split_part(n.node, ':', 1) AS category,
       greatest(coalesce(fin.v, 0), coalesce(fout.v, 0))::BIGINT AS value,
       depth::INTEGER, height::INTEGER, depth::INTEGER AS stage
FROM nodes n JOIN depth USING (node) JOIN height USING (node)
     LEFT JOIN fin USING (node) LEFT JOIN fout USING (node)
"""


def dashboard_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the department -> priority -> status flow with totals and stages; writes the chart JSON."""
    jobs = latest_jobs(read_table(spark, base_dir, "work_orders"))
    out = run_dir(spark, "dashboard_flow")
    links = flow_links(jobs, skip_null_priority=False)
    links.write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    nodes = flow_nodes(links)
    st = G.stages(nodes, links)  # raises CycleError on a cycle
    res = nodes.join(G.node_values(nodes, links), "node").join(st, "node").select(
        "node", "category", F.col("value").cast("bigint").alias("value"), "depth", "height", F.col("depth").alias("stage"))
    flagged = G.flag_links(nodes, links)
    flagged.where(~F.col("source_known") | ~F.col("target_known")).write.json(f"{out}/unknown_links")
    nodes.select(F.col("node").alias("name"), "category").write.json(f"{out}/chart/nodes")
    links.select("source", "target", "value").write.json(f"{out}/chart/links")
    return res


FLOW_STAGES_SQL = "WITH RECURSIVE" + _LATEST_JOBS + """,
     lk AS (SELECT 'department:' || coalesce(d, '(null)') AS source,
                   CASE WHEN p IS NULL THEN 'status:' || coalesce(s, '(null)') ELSE 'priority:' || p END AS target FROM j
            UNION ALL SELECT 'priority:' || p, 'status:' || coalesce(s, '(null)') FROM j WHERE p IS NOT NULL),
     links AS (SELECT DISTINCT source, target FROM lk),""" + _STAGES + """,
     big AS (SELECT max(depth) AS dmax FROM depth),
     mt AS (SELECT l.source AS node, min(depth.depth) AS min_t FROM links l JOIN depth ON depth.node = l.target GROUP BY 1)
SELECT n.node, depth::INTEGER, height::INTEGER, depth::INTEGER AS "left", (dmax - height)::INTEGER AS "right",
       (CASE WHEN n.node IN (SELECT source FROM links) THEN depth ELSE dmax END)::INTEGER AS justify,
       (CASE WHEN n.node IN (SELECT target FROM links) THEN depth WHEN min_t IS NOT NULL THEN min_t - 1 ELSE 0 END)::INTEGER AS center
FROM nodes n JOIN depth USING (node) JOIN height USING (node) LEFT JOIN mt USING (node), big
"""


def flow_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stages of every flow node under left, right, justify and center alignment."""
    jobs = latest_jobs(read_table(spark, base_dir, "work_orders"))
    links = flow_links(jobs, skip_null_priority=True)
    return G.stages(flow_nodes(links), links)


def status_transitions(wo: DataFrame) -> DataFrame:
    """Distinct (src, dst) status changes between consecutive versions of each job."""
    v = wo.distinct().where(F.col("version_number").isNotNull())
    w = Window.partitionBy("job_id").orderBy("version_number", "etl_seq_no")
    t = v.select("job_id", F.lag("job_status_id").over(w).alias("src"), F.col("job_status_id").alias("dst"))
    return t.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()


FLOW_CYCLE_CHECK_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT * FROM work_orders WHERE version_number IS NOT NULL),
     t AS (SELECT lag(job_status_id) OVER (PARTITION BY job_id ORDER BY version_number, etl_seq_no) AS src,
                  job_status_id AS dst FROM v),
     e AS (SELECT DISTINCT src, dst FROM t WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
     r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src),
     m AS (SELECT a.src AS node, a.dst AS other FROM r a JOIN r b ON a.src = b.dst AND a.dst = b.src),
     c AS (SELECT node, min(other) AS component, count(DISTINCT other) AS size FROM m
           WHERE node IN (SELECT node FROM m WHERE node = other) GROUP BY node),
     k AS (SELECT c1.component, count(*) AS links FROM e JOIN c c1 ON e.src = c1.node JOIN c c2 ON e.dst = c2.node
           WHERE c1.component = c2.component GROUP BY 1)
SELECT c.node AS status, c.component, c.size::INTEGER, coalesce(k.links, 0) AS links FROM c LEFT JOIN k USING (component)
"""


def flow_cycle_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses on a directed cycle of the job-status transition graph, with their component."""
    sc = G.strongly_connected(status_transitions(read_table(spark, base_dir, "work_orders")))
    return sc.select(F.col("node").alias("status"), "component", "size", "links")


DASHBOARD_CALENDAR_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
     j AS (SELECT CAST(opened_on AS DATE) AS day, count(DISTINCT job_id) AS n FROM work_orders
           WHERE opened_on IS NOT NULL GROUP BY 1)
SELECT days.day, coalesce(j.n, 0) AS value FROM days LEFT JOIN j USING (day)
"""


def calendar_series(df: DataFrame, ts: str, key: str, year: int) -> DataFrame:
    """(day, value): distinct ``key`` per day of ``ts`` for every day of ``year``, zeros included."""
    spark = df.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                                      F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("day"))
    counts = df.where(F.col(ts).isNotNull()).select(F.to_date(ts).alias("day"), key).where(F.year("day") == year) \
        .groupBy("day").agg(F.count_distinct(key).alias("value"))
    return days.join(counts, "day", "left").select("day", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))


def dashboard_calendar(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Jobs opened on each day of ``year``; also written as JSON pairs [yyyy-MM-dd, number]."""
    series = calendar_series(read_table(spark, base_dir, "work_orders"), "opened_on", "job_id", year)
    out = run_dir(spark, "dashboard_calendar")
    series.write.parquet(f"{out}/series")
    saved = spark.read.parquet(f"{out}/series")
    saved.orderBy("day").select(
        F.format_string('["%s",%d]', F.date_format("day", "yyyy-MM-dd"), F.col("value")).alias("value")
    ).coalesce(1).write.text(f"{out}/chart")
    return saved
