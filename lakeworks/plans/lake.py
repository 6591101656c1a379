"""Lake-table jobs: partitioned, bucketed and clustered writes, CTAS, merges, versions, statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.maintenance import CLEAN_MAINTENANCE_LOGS_SQL, clean_maintenance_logs
from lakeworks.plans.telemetry import READING_COLUMNS
from lakeworks.session import bounded_broadcast, workspace
from lakeworks.sinks import maintenance as tm
from lakeworks.sinks.writes import ctas, land_ndjson, write_bucketed, write_clustered, write_partitioned
from lakeworks.sources.tables import read_table

ASSET_COLUMNS = ["asset_id", "facility", "asset_type", "commissioned_year", "rated_power_kw"]
CHANGE_ORDER = ["changed_at", "change_id"]


def with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS).withColumn("reading_date", F.to_date("reading_ts"))


def write_readings_partitioned(readings: DataFrame, path: str, mode: str = "overwrite",
                               dynamic: bool = False) -> str:
    """Readings as compressed Parquet in reading_date=YYYY-MM-DD folders."""
    return write_partitioned(with_reading_date(readings), path, ["reading_date"], mode=mode, dynamic=dynamic)


def facility_daily(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Per (facility, reading_date): rows, distinct assets, mean and max power."""
    j = readings.join(bounded_broadcast(assets.select("asset_id", "facility")), "asset_id")
    return j.groupBy("facility", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.count_distinct("asset_id").alias("asset_count"),
        F.avg("power_kw").alias("avg_power_kw"), F.max("power_kw").alias("max_power_kw"))


def merge_asset_changes(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the asset table from its change feed (newest change per asset wins; D deletes)."""
    return tm.merge_upsert(assets.select(*ASSET_COLUMNS), changes.select("op", "change_id", *ASSET_COLUMNS,
                                                                          "changed_at"),
                           ["asset_id"], CHANGE_ORDER)


def assets_as_of(assets: DataFrame, changes: DataFrame, at: dt.datetime) -> DataFrame:
    """The asset table at ``at`` from the base table and the change log."""
    return tm.snapshot_as_of(assets.select(*ASSET_COLUMNS), changes.select("op", "change_id", *ASSET_COLUMNS,
                                                                           "changed_at"),
                             ["asset_id"], "changed_at", at, CHANGE_ORDER)


def update_delete_logs(clean_logs: DataFrame) -> DataFrame:
    """Delete logs without a time; null negative costs; mark negative-hours logs unknown."""
    return tm.update_delete(clean_logs, F.col("event_ts").isNull(), [
        (F.col("cost_usd") < 0, {"cost_usd": F.lit(None).cast("double")}),
        (F.col("labor_hours") < 0, {"status": F.lit("unknown")}),
    ])


def run_write_readings_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = write_readings_partitioned(read_table(spark, root, "power_readings"), workspace(spark, "readings_by_date"))
    return spark.read.parquet(path).select(*READING_COLUMNS, "reading_date")


def run_ctas_facility_daily(spark: SparkSession, root: str) -> DataFrame:
    query = facility_daily(read_table(spark, root, "power_readings"), read_table(spark, root, "assets"))
    location = workspace(spark, "facility_daily")
    name = "facility_daily_" + location.rsplit("-", 1)[-1]
    ctas(spark, name, query, ["reading_date"], location)
    return spark.table(name).select("facility", "reading_date", "reading_count", "asset_count",
                                    "avg_power_kw", "max_power_kw")


def run_write_bucketed_readings(spark: SparkSession, root: str) -> DataFrame:
    location = workspace(spark, "readings_bucketed")
    name = "readings_bucketed_" + location.rsplit("-", 1)[-1]
    return write_bucketed(read_table(spark, root, "power_readings").select(*READING_COLUMNS), name,
                          "asset_id", 64, location).select(*READING_COLUMNS)


def run_write_clustered_readings(spark: SparkSession, root: str) -> DataFrame:
    path = write_clustered(read_table(spark, root, "power_readings").select(*READING_COLUMNS),
                           workspace(spark, "readings_clustered"), ["asset_id", "reading_ts"])
    return spark.read.parquet(path)


def run_update_delete_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned logs as version 1, the updated table as version 2; return version 2."""
    base = workspace(spark, "silver_logs_versions")
    clean_maintenance_logs(read_table(spark, root, "maintenance_logs")).write.parquet(f"{base}/v1")
    v1 = spark.read.parquet(f"{base}/v1")
    update_delete_logs(v1).write.parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2")


def run_merge_asset_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged asset table as a new version next to (never over) its source."""
    merged = merge_asset_changes(read_table(spark, root, "assets"), read_table(spark, root, "asset_changes"))
    path = workspace(spark, "assets_merged")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def run_assets_as_of(spark: SparkSession, root: str) -> DataFrame:
    return assets_as_of(read_table(spark, root, "assets"), read_table(spark, root, "asset_changes"),
                        dt.datetime(2026, 4, 1))


def run_table_statistics(spark: SparkSession, root: str) -> DataFrame:
    return tm.table_statistics(read_table(spark, root, "power_readings"))


def run_table_statistics_approx(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of all readings, merged from those of each arrival day."""
    readings, path = read_table(spark, root, "power_readings"), workspace(spark, "daily_statistics")
    tm.update_daily_statistics(readings, "received_at", path)
    return tm.merge_daily_statistics(spark.read.parquet(path), readings.columns)


def run_land_api_pages(spark: SparkSession, root: str, batch_id: str = "batch-0001",
                       date: dt.date = dt.date(2026, 7, 2)) -> DataFrame:
    """Land every API record as NDJSON under dt=2026-07-02/batch=ID and read the zone back."""
    zone = workspace(spark, "raw_api_orders")
    records = read_table(spark, root, "api_orders")
    land_ndjson(records, zone, date, batch_id)
    schema = "page bigint, position int, id string, email string, amount string, fetched_at timestamp, dt date, batch string"
    back = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(zone)
    return back.select("page", "position", "id", "email", "amount", "fetched_at",
                       F.col("dt").cast("date").alias("dt"), F.col("batch").cast("string").alias("batch_id"))


MERGE_ASSET_CHANGES_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY changed_at DESC,
  change_id DESC) AS rn FROM asset_changes) WHERE rn = 1)
SELECT asset_id, facility, asset_type, commissioned_year, rated_power_kw FROM assets
  WHERE asset_id NOT IN (SELECT asset_id FROM w)
UNION ALL
SELECT asset_id, facility, asset_type, commissioned_year, rated_power_kw FROM w WHERE op <> 'D'
"""

ASSETS_AS_OF_SQL = MERGE_ASSET_CHANGES_SQL.replace(
    "FROM asset_changes)", "FROM asset_changes WHERE changed_at <= TIMESTAMP '2026-04-01 00:00:00')")

CTAS_FACILITY_DAILY_SQL = """
SELECT a.facility, CAST(r.reading_ts AS DATE) AS reading_date, count(*) AS reading_count,
  count(DISTINCT r.asset_id) AS asset_count, avg(r.power_kw) AS avg_power_kw, max(r.power_kw) AS max_power_kw
FROM power_readings r JOIN assets a ON r.asset_id = a.asset_id GROUP BY 1, 2
"""

WRITE_READINGS_PARTITIONED_SQL = """
SELECT reading_id, asset_id, reading_ts, power_kw, temp_c, received_at, CAST(reading_ts AS DATE) AS reading_date
FROM power_readings
"""

READINGS_COPY_SQL = "SELECT reading_id, asset_id, reading_ts, power_kw, temp_c, received_at FROM power_readings"

WRITE_BUCKETED_READINGS_SQL = READINGS_COPY_SQL
WRITE_CLUSTERED_READINGS_SQL = READINGS_COPY_SQL

LAND_API_PAGES_SQL = """
SELECT page, position, id, email, amount, fetched_at, DATE '2026-07-02' AS dt, 'batch-0001' AS batch_id
FROM api_orders
"""


UPDATE_DELETE_LOGS_SQL = f"""
SELECT log_id, asset_id, event_ts, CASE WHEN labor_hours < 0 THEN 'unknown' ELSE status END AS status, labor_hours,
  CASE WHEN cost_usd < 0 THEN NULL ELSE cost_usd END AS cost_usd, technician
FROM ({CLEAN_MAINTENANCE_LOGS_SQL}) clean WHERE event_ts IS NOT NULL
"""



def _column_stats_sql(name: str, as_text: str) -> str:
    """One statistics row for a reading column; ``as_text`` formats the min and max (``{}``)."""
    return (f"SELECT '{name}' AS column_name, row_count, null_count, distinct_count, "
            f"{as_text.format('mn')} AS min_value, {as_text.format('mx')} AS max_value FROM ("
            f"SELECT count(*) AS row_count, count(*) - count({name}) AS null_count, "
            f"count(DISTINCT {name}) AS distinct_count, min({name}) AS mn, max({name}) AS mx FROM power_readings)")


TABLE_STATISTICS_SQL = "\nUNION ALL ".join([
    _column_stats_sql("reading_id", "CAST({} AS VARCHAR)"),
    _column_stats_sql("asset_id", "{}"),
    _column_stats_sql("reading_ts", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"),
    _column_stats_sql("power_kw", "CAST({} AS VARCHAR)"),
    _column_stats_sql("temp_c", "CAST({} AS VARCHAR)"),
    _column_stats_sql("received_at", "strftime(timezone('UTC', {}), '%Y-%m-%d %H:%M:%S.%f')"),
])
