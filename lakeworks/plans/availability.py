"""Facility reports that follow maintenance logs over time and back to their source: availability and lineage of totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import month_start
from lakeworks.functions.temporal import wall_clock
from lakeworks.operators.windows import neighbour_values, time_bucket
from lakeworks.plans.maintenance import CLEAN_MAINTENANCE_LOGS_SQL, NULLED_LOG_COLUMNS_SQL, RAW_LOG_COLUMNS, clean_maintenance_logs, logs_with_facility, without_null_tokens
from lakeworks.session import bounded_broadcast
from lakeworks.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def facility_availability_monthly(clean_logs: DataFrame, assets: DataFrame, end: dt.datetime) -> DataFrame:
    """Per facility and month: hours its assets were observed and offline, the share of time they weren't, and outages begun.

    A logged status holds until the asset's next log, or to ``end``; unknown statuses are left out. An asset counts from its
    first log on. Logs that repeat the status in force change nothing.
    """
    until = wall_clock(end)
    known = logs_with_facility(clean_logs.filter((F.col("event_ts") < until) & (F.col("status") != "unknown")), assets)
    held = neighbour_values(known.select("asset_id", "facility", "event_ts", "log_id", "status"), "asset_id", ["event_ts", "log_id"],
                            ["event_ts", "status"], time_bucket("event_ts"), next_prefix="next_")
    periods = held.select("facility", "event_ts", F.coalesce("next_event_ts", until).alias("until"), (F.col("status") == "offline").alias("offline"),
                          ((F.col("status") == "offline") & ~F.coalesce(F.col("prev_status") == "offline", F.lit(False))).alias("outage"))
    months = F.sequence(month_start("event_ts"), month_start("until"), F.expr("interval 1 month"))
    split = periods.withColumn("month", F.explode(months))
    begins, ends = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.greatest("event_ts", begins), F.least("until", ends))
    totals = split.withColumn("micros", micros).groupBy("facility", "month").agg(
        F.sum("micros").alias("observed"), F.coalesce(F.sum(F.when(F.col("offline"), F.col("micros"))), F.lit(0)).alias("offline"),
        F.count_if(F.col("outage") & (F.col("month") == month_start("event_ts"))).alias("outages"))
    return totals.filter("observed > 0").select(
        "facility", "month", (F.col("observed") / HOUR_MICROS).alias("observed_hours"), (F.col("offline") / HOUR_MICROS).alias("offline_hours"),
        ((F.col("observed") - F.col("offline")) / F.col("observed")).alias("availability"), "outages")


def trace_facility_summary(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Where each raw maintenance log went: one row per log id, with its copies and the facility total it counts in.

    ``source_rows`` adds up to the raw table. Per facility, the rows with outcome ``counted`` are the events of
    the facility summary, and their costs are its total. Rows without a log id share one row.
    """
    counts = without_null_tokens(raw).groupBy(*RAW_LOG_COLUMNS).count().groupBy("log_id").agg(
        F.sum("count").alias("source_rows"), F.count("*").alias("distinct_rows"))
    kept = clean_maintenance_logs(raw).select("log_id", "asset_id", F.col("cost_usd").alias("cost"))
    placed = counts.join(kept, "log_id", "left").join(bounded_broadcast(assets.select("asset_id", "facility", F.lit(True).alias("known"))), "asset_id", "left")
    outcome = (F.when(F.col("log_id").isNull(), "no_log_id").when(F.col("asset_id").isNull(), "no_asset")
               .when(F.col("known").isNull(), "unknown_asset").otherwise("counted"))
    return placed.select("log_id", "source_rows", "distinct_rows", outcome.alias("outcome"), "facility",
                         F.when(F.col("known"), F.col("cost")).alias("cost_usd"))


def run_facility_availability_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Availability up to the end of June 2026."""
    return facility_availability_monthly(clean_maintenance_logs(read_table(spark, root, "maintenance_logs")), read_table(spark, root, "assets"), dt.datetime(2026, 7, 1))


def run_trace_facility_summary(spark: SparkSession, root: str) -> DataFrame:
    return trace_facility_summary(read_table(spark, root, "maintenance_logs"), read_table(spark, root, "assets"))


FACILITY_AVAILABILITY_MONTHLY_SQL = f"""
WITH l AS (SELECT c.*, a.facility FROM ({CLEAN_MAINTENANCE_LOGS_SQL}) c JOIN assets a ON c.asset_id = a.asset_id
  WHERE event_ts < TIMESTAMP '2026-07-01' AND status <> 'unknown'),
p AS (SELECT *, lead(event_ts, 1, TIMESTAMP '2026-07-01') OVER w AS ends, lag(status) OVER w AS earlier
  FROM l WINDOW w AS (PARTITION BY asset_id ORDER BY event_ts, log_id)),
m AS (SELECT *, unnest(generate_series(date_trunc('month', event_ts)::TIMESTAMP, ends, INTERVAL 1 MONTH)) AS month FROM p),
h AS (SELECT *, (epoch_us(least(ends, month + INTERVAL 1 MONTH)) - epoch_us(greatest(event_ts, month))) / 3.6e9 AS hours FROM m)
SELECT facility, CAST(month AS DATE) AS month, sum(hours) AS observed_hours, coalesce(sum(hours) FILTER (WHERE status = 'offline'), 0) AS offline_hours,
  coalesce(sum(hours) FILTER (WHERE status <> 'offline'), 0) / sum(hours) AS availability,
  count(*) FILTER (WHERE status = 'offline' AND earlier IS DISTINCT FROM 'offline' AND month = date_trunc('month', event_ts)) AS outages
FROM h GROUP BY 1, 2 HAVING sum(hours) > 0
"""

TRACE_FACILITY_SUMMARY_SQL = f"""
WITH n AS (SELECT {NULLED_LOG_COLUMNS_SQL} FROM maintenance_logs),
s AS (SELECT log_id, count(*) AS source_rows FROM n GROUP BY 1),
d AS (SELECT log_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM n) GROUP BY 1)
SELECT s.log_id, source_rows, distinct_rows,
  CASE WHEN s.log_id IS NULL THEN 'no_log_id' WHEN c.asset_id IS NULL THEN 'no_asset' WHEN a.asset_id IS NULL THEN 'unknown_asset' ELSE 'counted' END AS outcome,
  a.facility, CASE WHEN a.asset_id IS NOT NULL THEN c.cost_usd END AS cost_usd
FROM s JOIN d ON s.log_id IS NOT DISTINCT FROM d.log_id LEFT JOIN ({CLEAN_MAINTENANCE_LOGS_SQL}) c ON s.log_id = c.log_id
  LEFT JOIN assets a ON c.asset_id = a.asset_id
"""
