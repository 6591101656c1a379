"""Jobs that join facts to what was true at their time: asset versions, energy by owner, outage training data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import month_start
from lakeworks.operators.windows import latest_per_key, neighbour_values, time_bucket
from lakeworks.plans.lake import ASSET_COLUMNS
from lakeworks.plans.maintenance import CLEAN_MAINTENANCE_LOGS_SQL, clean_maintenance_logs
from lakeworks.plans.telemetry import asset_feature_history, reading_bucket
from lakeworks.sources.tables import read_table

ATTRIBUTES = ASSET_COLUMNS[1:]
HOUR_MICROS = 3_600_000_000


def asset_history(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per period in which an asset's attributes held, from ``valid_from`` up to ``valid_to`` (exclusive).

    The asset table gives each asset's first version, which has no ``valid_from``; a current version has no
    ``valid_to``. Every change ends the version before it, and all but deletions start one. Of an asset's
    changes at one instant only the one with the greatest id counts.
    """
    counted = changes.groupBy("asset_id", "changed_at").agg(F.max_by(F.struct("op", *ATTRIBUTES), "change_id").alias("c"))
    dated = neighbour_values(counted, "asset_id", ["changed_at"], ["changed_at"], time_bucket("changed_at"), prev_prefix=None, next_prefix="next_")
    later = dated.filter("c.op != 'D'").select("asset_id", F.col("changed_at").alias("valid_from"), F.col("next_changed_at").alias("valid_to"),
                                               *[f"c.{a}" for a in ATTRIBUTES])
    ends = changes.groupBy("asset_id").agg(F.min("changed_at").alias("valid_to"))
    first = assets.select(*ASSET_COLUMNS).join(ends, "asset_id", "left").select(
        "asset_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to", *ATTRIBUTES)
    return first.unionByName(later)


def facility_energy_monthly(readings: DataFrame, versions: DataFrame, hold_hours: int = 3) -> DataFrame:
    """Energy per facility and month, charged to the facility that held the asset when it was read.

    A reading's power holds until the asset's next one, for at most ``hold_hours``. Each reading counts once, as first received;
    those without power, or with negative power, are left out. ``versions`` comes from :func:`asset_history`.
    """
    once = latest_per_key(readings.select("reading_id", "received_at", "asset_id", "reading_ts", "power_kw"), "reading_id", [F.col("received_at")])
    valid = once.filter("power_kw >= 0").drop("received_at")
    timed = neighbour_values(valid, "asset_id", ["reading_ts", "reading_id"], ["reading_ts"], reading_bucket(), prev_prefix=None, next_prefix="next_")
    held = F.least(F.timestamp_diff("MICROSECOND", F.col("reading_ts"), F.col("next_reading_ts")), F.lit(hold_hours * HOUR_MICROS))
    energy = timed.select("asset_id", "reading_ts", (F.col("power_kw") * held / HOUR_MICROS).alias("kwh"))
    owner = versions.filter("facility is not null").select(F.col("asset_id").alias("owned"), "facility", "valid_from", "valid_to")
    owned = energy.join(owner, (F.col("asset_id") == F.col("owned")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("reading_ts")))
                        & (F.col("valid_to").isNull() | (F.col("reading_ts") < F.col("valid_to"))))
    per_asset = owned.groupBy("facility", month_start("reading_ts").alias("month"), "asset_id").agg(F.sum("kwh").alias("kwh"))
    return per_asset.groupBy("facility", "month").agg(F.sum("kwh").alias("kwh"), F.count("*").alias("asset_count"))


def offline_risk_training_set(readings: DataFrame, clean_logs: DataFrame, start: dt.date = dt.date(2026, 2, 2), end: dt.date = dt.date(2026, 6, 22)) -> DataFrame:
    """Features of each asset as known every Monday from ``start`` to ``end``, and whether it went offline in the week that follows.

    Features read only what came before the Monday and labels only what came after, so none leaks into the other.
    """
    features = asset_feature_history(readings, start, end, every_days=7)
    offline = clean_logs.filter("status = 'offline'").select("asset_id", F.to_date(F.date_trunc("week", "event_ts")).alias("as_of"), F.lit(True).alias("offline")).distinct()
    return features.join(offline, ["asset_id", "as_of"], "left").select(
        F.col("as_of").cast("timestamp_ntz").alias("as_of"), "asset_id", "avg_power_7d", "avg_power_30d", "readings_30d", "feature_age_hours",
        F.coalesce("offline", F.lit(False)).alias("went_offline"))


def run_asset_history(spark: SparkSession, root: str) -> DataFrame:
    return asset_history(read_table(spark, root, "assets"), read_table(spark, root, "asset_changes"))


def run_facility_energy_monthly(spark: SparkSession, root: str) -> DataFrame:
    return facility_energy_monthly(read_table(spark, root, "power_readings"), run_asset_history(spark, root))


def run_offline_risk_training_set(spark: SparkSession, root: str) -> DataFrame:
    return offline_risk_training_set(read_table(spark, root, "power_readings"), clean_maintenance_logs(read_table(spark, root, "maintenance_logs")))


ASSET_HISTORY_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, changed_at ORDER BY change_id DESC) AS rn FROM asset_changes) WHERE rn = 1),
v AS (SELECT asset_id, changed_at AS valid_from, op, facility, asset_type, commissioned_year, rated_power_kw FROM c
  UNION ALL SELECT asset_id, NULL, 'I', facility, asset_type, commissioned_year, rated_power_kw FROM assets),
p AS (SELECT *, lead(valid_from) OVER (PARTITION BY asset_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v)
SELECT asset_id, valid_from, valid_to, facility, asset_type, commissioned_year, rated_power_kw FROM p WHERE op <> 'D'
"""

FACILITY_ENERGY_MONTHLY_SQL = f"""
WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM power_readings) WHERE rn = 1 AND power_kw >= 0),
n AS (SELECT *, lead(reading_ts) OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id) AS following FROM once),
e AS (SELECT asset_id, reading_ts, power_kw * least(3.0, coalesce((epoch_us(following) - epoch_us(reading_ts)) / 3.6e9, 3.0)) AS kwh FROM n)
SELECT h.facility, CAST(date_trunc('month', e.reading_ts) AS DATE) AS month, sum(e.kwh) AS kwh, count(DISTINCT e.asset_id) AS asset_count
FROM e JOIN ({ASSET_HISTORY_SQL}) h ON e.asset_id = h.asset_id AND (h.valid_from IS NULL OR h.valid_from <= e.reading_ts)
  AND (h.valid_to IS NULL OR e.reading_ts < h.valid_to)
WHERE h.facility IS NOT NULL GROUP BY 1, 2
"""

OFFLINE_RISK_TRAINING_SET_SQL = f"""
WITH m AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-02', TIMESTAMP '2026-06-22', INTERVAL 7 DAY)) AS as_of),
f AS (SELECT m.as_of, r.asset_id, avg(power_kw) FILTER (WHERE reading_ts >= as_of - INTERVAL 7 DAY) AS avg_power_7d,
  avg(power_kw) FILTER (WHERE reading_ts >= as_of - INTERVAL 30 DAY) AS avg_power_30d,
  count(*) FILTER (WHERE reading_ts >= as_of - INTERVAL 30 DAY) AS readings_30d,
  (epoch_us(as_of) - epoch_us(max(reading_ts))) / 3.6e9 AS feature_age_hours
  FROM m JOIN power_readings r ON r.reading_ts < m.as_of GROUP BY 1, 2),
o AS (SELECT DISTINCT asset_id, date_trunc('week', event_ts) AS as_of FROM ({CLEAN_MAINTENANCE_LOGS_SQL}) WHERE status = 'offline')
SELECT f.*, o.asset_id IS NOT NULL AS went_offline FROM f LEFT JOIN o ON f.asset_id = o.asset_id AND f.as_of = o.as_of
"""
