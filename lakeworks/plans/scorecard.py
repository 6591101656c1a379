"""Asset health scorecard: telemetry, gaps, maintenance and work-order spend, one row per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.maintenance import clean_maintenance_logs
from lakeworks.plans.telemetry import gap_intervals
from lakeworks.plans.work_orders import first_served, flatten_work_orders
from lakeworks.sources.tables import read_table


def asset_health_scorecard(assets: DataFrame, readings: DataFrame, clean_logs: DataFrame,
                           flat_work_orders: DataFrame) -> DataFrame:
    """Each input is reduced to one row per asset first (aggregates combine map-side), then the
    per-asset summaries are left-joined to the asset table; missing counts become 0."""
    telemetry = readings.groupBy("asset_id").agg(F.count(F.lit(1)).alias("reading_count"),
                                                 F.avg("power_kw").alias("avg_power_kw"))
    gaps = gap_intervals(readings).groupBy("asset_id").agg(F.count(F.lit(1)).alias("gap_count"))
    logs = clean_logs.filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("log_count"), F.count_if(F.col("status") == "offline").alias("offline_logs"))
    orders = first_served(flat_work_orders).filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("work_order_count"),
        F.sum(F.col("parts_total_cost").cast("decimal(38,2)")).cast("double").alias("parts_spend"))
    out = assets.select("asset_id", "facility")
    for part in (telemetry, gaps, logs, orders):
        out = out.join(part, "asset_id", "left")
    return out.select(
        "asset_id", "facility",
        F.coalesce("reading_count", F.lit(0)).cast("bigint").alias("reading_count"), "avg_power_kw",
        F.coalesce("gap_count", F.lit(0)).cast("bigint").alias("gap_count"),
        F.coalesce("log_count", F.lit(0)).cast("bigint").alias("log_count"),
        F.coalesce("offline_logs", F.lit(0)).cast("bigint").alias("offline_logs"),
        F.coalesce("work_order_count", F.lit(0)).cast("bigint").alias("work_order_count"),
        F.coalesce("parts_spend", F.lit(0.0)).alias("parts_spend"))


def run_asset_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return asset_health_scorecard(
        read_table(spark, root, "assets"), read_table(spark, root, "power_readings"),
        clean_maintenance_logs(read_table(spark, root, "maintenance_logs")),
        flatten_work_orders(read_table(spark, root, "work_orders")))


def _scorecard_sql() -> str:
    from lakeworks.plans.maintenance import CLEAN_MAINTENANCE_LOGS_SQL
    from lakeworks.plans.telemetry import GAP_INTERVALS_SQL
    from lakeworks.plans.work_orders import FLATTEN_WORK_ORDERS_SQL

    return f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
flat AS ({FLATTEN_WORK_ORDERS_SQL}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY page, position) AS rn
  FROM flat WHERE work_order_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT asset_id, count(*) AS n, avg(power_kw) AS avg_kw FROM power_readings GROUP BY 1),
g AS (SELECT asset_id, count(*) AS n FROM ({GAP_INTERVALS_SQL}) x GROUP BY 1),
l AS (SELECT asset_id, count(*) AS n, count(*) FILTER (WHERE status = 'offline') AS off FROM clean GROUP BY 1),
w AS (SELECT asset_id, count(*) AS n, CAST(sum(CAST(parts_total_cost AS DECIMAL(38,2))) AS DOUBLE) AS spend
  FROM firsts GROUP BY 1)
SELECT a.asset_id, a.facility, COALESCE(t.n, 0) AS reading_count, t.avg_kw AS avg_power_kw,
  COALESCE(g.n, 0) AS gap_count, COALESCE(l.n, 0) AS log_count, COALESCE(l.off, 0) AS offline_logs,
  COALESCE(w.n, 0) AS work_order_count, COALESCE(w.spend, 0.0) AS parts_spend
FROM assets a LEFT JOIN t ON a.asset_id = t.asset_id LEFT JOIN g ON a.asset_id = g.asset_id
  LEFT JOIN l ON a.asset_id = l.asset_id LEFT JOIN w ON a.asset_id = w.asset_id
"""


ASSET_HEALTH_SCORECARD_SQL = _scorecard_sql()
