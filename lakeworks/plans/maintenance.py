"""Maintenance-log jobs: cleaning the raw export and reporting on the cleaned logs.

The raw export is text in every column. ``clean_maintenance_logs`` turns it into
one typed row per log entry (its latest version); the reports below all start
from that cleaned table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions import (
    LOG_TIMESTAMP_FORMATS,
    NULL_TOKENS,
    month_start,
    normalize_id,
    normalize_status,
    null_tokens_to_null,
    parse_number,
    parse_timestamp,
)
from lakeworks.functions.numeric import exact_sum
from lakeworks.operators.cleansing import case_tiers
from lakeworks.operators.relational import join_with_indicator, semi_join
from lakeworks.operators.windows import latest_per_key, moving_average, running_total
from lakeworks.session import bounded_broadcast, workspace
from lakeworks.sources.tables import read_table

RAW_LOG_COLUMNS = ["log_id", "asset_id", "event_ts", "status", "labor_hours", "cost_usd", "technician"]
STATUSES = ["operational", "degraded", "offline", "unknown"]


def as_raw_text(raw: DataFrame) -> DataFrame:
    """The seven raw log columns, every one read as text."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_LOG_COLUMNS])


def without_null_tokens(raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The raw log columns with missing-value tokens as null."""
    return as_raw_text(raw).select(*[null_tokens_to_null(c, null_tokens).alias(c) for c in RAW_LOG_COLUMNS])


def typed_log_columns(nulled: DataFrame, formats: Sequence[str] = LOG_TIMESTAMP_FORMATS) -> DataFrame:
    """Cleaned, typed columns of raw rows whose missing-value tokens are already null."""
    return nulled.select(
        "log_id",
        normalize_id("asset_id").alias("asset_id"),
        parse_timestamp("event_ts", formats).alias("event_ts"),
        normalize_status("status").alias("status"),
        parse_number("labor_hours").alias("labor_hours"),
        parse_number("cost_usd").alias("cost_usd"),
        "technician",
    )


def clean_maintenance_logs(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS, formats: Sequence[str] = LOG_TIMESTAMP_FORMATS
) -> DataFrame:
    """One typed, normalised row per ``log_id``: its latest version.

    Missing-value tokens become null; rows without a log_id are dropped. The
    latest parsed ``event_ts`` wins and a real time beats a missing one; remaining
    ties go to the smallest cleaned values in column order, nulls first, so exact
    copies collapse without a separate distinct.
    """
    nulled = without_null_tokens(raw, null_tokens)
    typed = typed_log_columns(nulled.filter(F.col("log_id").isNotNull()), formats)
    order = [F.col("event_ts").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ["asset_id", "status", "labor_hours", "cost_usd", "technician"]
    ]
    return latest_per_key(typed, "log_id", order)


def _asset_dim(assets: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(assets.select("asset_id", *cols))


def logs_with_facility(clean_logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Cleaned logs inner-joined to assets on exact asset_id (null ids never match)."""
    return clean_logs.filter(F.col("asset_id").isNotNull()).join(_asset_dim(assets, "facility"), "asset_id")


def facility_summary(clean_logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Per facility: events, total cost (2 dp, 0.0 if none), mean labour hours (3 dp), offline share (3 dp)."""
    joined = logs_with_facility(clean_logs, assets)
    out = joined.groupBy("facility").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(exact_sum("cost_usd"), F.lit(0.0)).alias("_cost"),
        F.avg("labor_hours").alias("_hours"),
        F.count_if(F.col("status") == "offline").alias("_offline"),
    )
    return out.select(
        "facility",
        "total_events",
        F.round(F.col("_cost"), 2).cast("double").alias("total_cost_usd"),
        F.round(F.col("_hours"), 3).alias("avg_labor_hours"),
        F.round(F.col("_offline") / F.col("total_events"), 3).alias("pct_offline"),
    ).orderBy("facility")


def monthly_maintenance_cost(clean_logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Per (facility, month of event_ts): events, costed events and total cost."""
    joined = logs_with_facility(clean_logs, assets).filter(F.col("event_ts").isNotNull())
    return joined.groupBy("facility", month_start("event_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("cost_usd").alias("costed_events"),
        F.coalesce(exact_sum("cost_usd"), F.lit(0.0)).alias("total_cost_usd"),
    )


def daily_spend(clean_logs: DataFrame) -> DataFrame:
    """Per calendar day of event_ts: the sum of non-null cost_usd (0.0 if none)."""
    return clean_logs.filter(F.col("event_ts").isNotNull()).groupBy(F.to_date("event_ts").alias("day")).agg(
        F.coalesce(exact_sum("cost_usd"), F.lit(0.0)).alias("day_cost"))


def maintenance_spend_running_total(clean_logs: DataFrame) -> DataFrame:
    """Daily spend with the running total over all days.

    The window has no partition, but it runs over the per-day aggregate, whose
    size is bounded by the calendar (one row per day), not by the data.
    """
    days = daily_spend(clean_logs)
    out = running_total(days, "day_cost", "day", frame="rows")
    return out.select("day", F.col("day_cost").cast("double").alias("day_cost"),
                      F.col("running_total").cast("double").alias("running_total"))


def maintenance_spend_moving_average(clean_logs: DataFrame, n: int = 7) -> DataFrame:
    """Mean of day_cost over this day and the six days present before it (rows, not calendar days)."""
    days = daily_spend(clean_logs).withColumn("day_cost", F.col("day_cost").cast("double"))
    return moving_average(days, "day_cost", "day", n=n, name="ma_7")


def pivot_status_by_facility(clean_logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Status counts per facility, one fixed column per status (0 when none)."""
    joined = logs_with_facility(clean_logs, assets)
    return joined.groupBy("facility").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])


def cost_tiers(clean_logs: DataFrame) -> DataFrame:
    """gold over 1000, silver over 100, else bronze (null costs included)."""
    return clean_logs.select(
        "log_id", "cost_usd",
        case_tiers("cost_usd", [(1000, "gold"), (100, "silver")], "bronze").alias("cost_tier"))


def top_costly_logs(clean_logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most expensive logs (cost desc, log_id asc), numbered by position.

    The limit is the feature: a global top-n, planned as a per-task top-n and a merge.
    """
    top = clean_logs.filter(F.col("cost_usd").isNotNull()).orderBy(
        F.col("cost_usd").desc(), F.col("log_id").asc()).limit(n)
    w = Window.orderBy(F.col("cost_usd").desc(), F.col("log_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "log_id", "asset_id", "event_ts", "cost_usd")


def log_asset_match(clean_logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Full outer join of cleaned logs and assets on asset_id, labelled both/left_only/right_only."""
    left = clean_logs.select("log_id", "asset_id")
    right = assets.select("asset_id", "facility")
    return join_with_indicator(left, right, "asset_id").select("log_id", "asset_id", "facility", "match")


def assets_with_logs(assets: DataFrame, clean_logs: DataFrame) -> DataFrame:
    """Assets with at least one cleaned log, each once."""
    return semi_join(assets, clean_logs.filter(F.col("asset_id").isNotNull()), "asset_id")


def run_clean_maintenance_logs(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw export, write the silver table, and return it sorted by log_id."""
    cleaned = clean_maintenance_logs(read_table(spark, root, "maintenance_logs"))
    path = workspace(spark, "silver_maintenance_logs")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("log_id")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_maintenance_logs(read_table(spark, root, "maintenance_logs"))


def run_facility_summary(spark: SparkSession, root: str) -> DataFrame:
    return facility_summary(_clean(spark, root), read_table(spark, root, "assets"))


def run_monthly_maintenance_cost(spark: SparkSession, root: str) -> DataFrame:
    return monthly_maintenance_cost(_clean(spark, root), read_table(spark, root, "assets"))


def run_maintenance_spend_running_total(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_spend_running_total(_clean(spark, root))


def run_maintenance_spend_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_spend_moving_average(_clean(spark, root))


def run_pivot_status_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return pivot_status_by_facility(_clean(spark, root), read_table(spark, root, "assets"))


def run_cost_tiers(spark: SparkSession, root: str) -> DataFrame:
    return cost_tiers(_clean(spark, root))


def run_top_costly_logs(spark: SparkSession, root: str) -> DataFrame:
    return top_costly_logs(_clean(spark, root))


def run_log_asset_match(spark: SparkSession, root: str) -> DataFrame:
    return log_asset_match(_clean(spark, root), read_table(spark, root, "assets"))


def run_assets_with_logs(spark: SparkSession, root: str) -> DataFrame:
    return assets_with_logs(read_table(spark, root, "assets"), _clean(spark, root))


# Reference SQL (DuckDB dialect) for the cleaned logs; other reference queries build on it.
NULLED_LOG_COLUMNS_SQL = ", ".join(
    f"CASE WHEN {c} = '' OR {c} IN ({', '.join(repr(t) for t in NULL_TOKENS)}) THEN NULL ELSE {c} END AS {c}" for c in RAW_LOG_COLUMNS)

CLEAN_MAINTENANCE_LOGS_SQL = """
WITH nulled AS (
  SELECT {nulled}
  FROM maintenance_logs
), typed AS (
  SELECT log_id, upper(asset_id) AS asset_id,
    COALESCE(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S'), try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(event_ts, '%m/%d/%Y %H:%M:%S'),
             try_strptime(event_ts, '%m/%d/%Y %H:%M'), try_strptime(event_ts, '%d-%b-%Y %H:%M')) AS event_ts,
    CASE WHEN s IN ('op', 'operational') THEN 'operational' WHEN starts_with(s, 'degrad') THEN 'degraded'
         WHEN contains(s, 'off') THEN 'offline' ELSE 'unknown' END AS status,
    TRY_CAST(NULLIF(regexp_replace(labor_hours, '[^0-9.\\-]', '', 'g'), '') AS DOUBLE) AS labor_hours,
    TRY_CAST(NULLIF(regexp_replace(cost_usd, '[^0-9.\\-]', '', 'g'), '') AS DOUBLE) AS cost_usd,
    technician
  FROM (SELECT *, regexp_replace(lower(status), '[^a-z]', '', 'g') AS s FROM nulled WHERE log_id IS NOT NULL)
)
SELECT log_id, asset_id, event_ts, status, labor_hours, cost_usd, technician FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY event_ts DESC NULLS LAST,
    asset_id ASC NULLS FIRST, status ASC NULLS FIRST, labor_hours ASC NULLS FIRST,
    cost_usd ASC NULLS FIRST, technician ASC NULLS FIRST) AS rn
  FROM typed) WHERE rn = 1
""".replace("{nulled}", NULLED_LOG_COLUMNS_SQL)

FACILITY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
j AS (SELECT c.*, a.facility FROM clean c JOIN assets a ON c.asset_id = a.asset_id)
SELECT facility, count(*) AS total_events,
  CAST(round(COALESCE(sum(CAST(cost_usd AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS total_cost_usd,
  round(CAST(avg(labor_hours) AS DECIMAL(38,10)), 3)::DOUBLE AS avg_labor_hours,
  round(CAST(count(*) FILTER (WHERE status = 'offline') / count(*) AS DECIMAL(38,10)), 3)::DOUBLE AS pct_offline
FROM j GROUP BY facility ORDER BY facility
"""

MONTHLY_MAINTENANCE_COST_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL})
SELECT a.facility, CAST(date_trunc('month', c.event_ts) AS DATE) AS month, count(*) AS events,
  count(c.cost_usd) AS costed_events,
  CAST(COALESCE(sum(CAST(c.cost_usd AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_cost_usd
FROM clean c JOIN assets a ON c.asset_id = a.asset_id
WHERE c.event_ts IS NOT NULL GROUP BY 1, 2
"""

MAINTENANCE_SPEND_RUNNING_TOTAL_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
d AS (SELECT CAST(event_ts AS DATE) AS day, COALESCE(sum(CAST(cost_usd AS DECIMAL(38,6))), 0) AS day_cost
      FROM clean WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT day, CAST(day_cost AS DOUBLE) AS day_cost,
  CAST(sum(day_cost) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM d
"""

PIVOT_STATUS_BY_FACILITY_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL})
SELECT a.facility,
  count(*) FILTER (WHERE status = 'operational') AS operational,
  count(*) FILTER (WHERE status = 'degraded') AS degraded,
  count(*) FILTER (WHERE status = 'offline') AS offline,
  count(*) FILTER (WHERE status = 'unknown') AS unknown
FROM clean c JOIN assets a ON c.asset_id = a.asset_id GROUP BY 1
"""

COST_TIERS_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL})
SELECT log_id, cost_usd,
  CASE WHEN cost_usd > 1000 THEN 'gold' WHEN cost_usd > 100 THEN 'silver' ELSE 'bronze' END AS cost_tier
FROM clean
"""

TOP_COSTLY_LOGS_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY cost_usd DESC, log_id) AS INTEGER) AS position,
  log_id, asset_id, event_ts, cost_usd
FROM clean WHERE cost_usd IS NOT NULL ORDER BY cost_usd DESC, log_id LIMIT 100
"""

LOG_ASSET_MATCH_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL})
SELECT c.log_id, COALESCE(c.asset_id, a.asset_id) AS asset_id, a.facility,
  CASE WHEN c.log_id IS NOT NULL AND a.asset_id IS NOT NULL THEN 'both'
       WHEN c.log_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS match
FROM clean c FULL OUTER JOIN assets a ON c.asset_id = a.asset_id
"""

ASSETS_WITH_LOGS_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL})
SELECT * FROM assets a WHERE EXISTS (SELECT 1 FROM clean c WHERE c.asset_id = a.asset_id)
"""

MAINTENANCE_SPEND_MOVING_AVERAGE_SQL = f"""
WITH clean AS ({CLEAN_MAINTENANCE_LOGS_SQL}),
d AS (SELECT CAST(event_ts AS DATE) AS day,
      CAST(COALESCE(sum(CAST(cost_usd AS DECIMAL(38,6))), 0) AS DOUBLE) AS day_cost
      FROM clean WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT day, day_cost, avg(day_cost) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7 FROM d
"""
