"""Promoting daily batches of readings through raw, cleansed and curated zones."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import utc_wall_clock
from lakeworks.functions.numeric import exact_mean, exact_sum
from lakeworks.operators.quality import quarantine_invalid, split_valid
from lakeworks.operators.windows import latest_per_key
from lakeworks.plans.telemetry import READING_COLUMNS
from lakeworks.session import workspace
from lakeworks.sinks.versions import publish_version, replace_rows
from lakeworks.sources.tables import read_table


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _reconcile(step: str, before: DataFrame, after: DataFrame) -> None:
    """Compare rows and total power (columns ``n`` and ``kw``, one row each) of two zones."""
    a, b = before.first(), after.first()
    if (a.n or 0) != (b.n or 0) or not math.isclose(a.kw or 0, b.kw or 0, rel_tol=1e-9, abs_tol=1e-6):
        raise RuntimeError(f"{step}: {a.n} rows and {a.kw} kW became {b.n} rows and {b.kw} kW; nothing was published")


def promote_reading_days(readings: DataFrame, assets: DataFrame, zone: str, min_share: float = 0.95, max_load: float = 1.5) -> DataFrame:
    """Readings and mean power per facility and day, from the arrival days that pass both quality gates.

    A batch is a UTC day of ``received_at``. The first gate asks that more than ``min_share`` of its rows have power
    and temperature. Rows without valid power or a known asset are then set aside with their reasons, and each
    reading is kept once, as first received. The second gate asks that more than ``min_share`` of what is left
    lies within ``max_load`` times the asset's rating.

    Under ``zone``, ``runs`` holds what each run set aside (``rejected`` rows, ``failed`` batches with the gate's
    name), ``gates`` the figures of every batch measured so far, and ``curated`` the published versions. Rows and total
    power must agree from zone to zone before anything is published. A second run gives the same table.
    """
    run = workspace(readings.sparkSession, "reading-days").rsplit("-", 1)[-1]
    folder = f"{zone}/runs/{run}"
    raw = readings.select(*READING_COLUMNS, F.to_date(utc_wall_clock(F.col("received_at"))).alias("batch_day"))
    first = _stored(raw.groupBy("batch_day").agg(
        F.count("*").alias("n"), exact_sum("power_kw").alias("kw"), (F.count("power_kw") / F.count("*")).alias("power_share"),
        (F.count("temp_c") / F.count("*")).alias("temp_share")), f"{folder}/first_gate")
    complete = first.filter((F.col("power_share") > min_share) & (F.col("temp_share") > min_share))

    known = assets.select("asset_id", "facility", "rated_power_kw", F.lit(True).alias("known"))
    checks = [("missing_power", F.col("power_kw").isNull()), ("negative_power", F.col("power_kw") < 0), ("unknown_asset", F.col("known").isNull())]
    checked = _stored(quarantine_invalid(raw.join(complete.select("batch_day"), "batch_day").join(known, "asset_id", "left"), checks), f"{folder}/checked")
    totals = F.count("*").alias("n"), exact_sum("power_kw").alias("kw")
    _reconcile("raw to checked", complete.agg(F.sum("n").alias("n"), F.sum("kw").alias("kw")), checked.agg(*totals))
    valid, rejected = split_valid(checked)
    rejected.write.parquet(f"{folder}/rejected")
    cleansed = _stored(latest_per_key(valid, "reading_id", [F.col("received_at")]), f"{folder}/cleansed")

    within = F.col("rated_power_kw").isNull() | (F.col("power_kw") <= max_load * F.col("rated_power_kw"))
    second = cleansed.groupBy("batch_day").agg(F.count("*").alias("cleansed_rows"), (F.count_if(within) / F.count("*")).alias("within_rating"))
    passed_first = (F.col("power_share") > min_share) & (F.col("temp_share") > min_share)
    failed_gate = F.when(~passed_first, "completeness").when(~F.coalesce(F.col("within_rating") > min_share, F.lit(False)), "rating")
    gates = _stored(first.join(second, "batch_day", "left").withColumn("failed_gate", failed_gate), f"{folder}/gates")
    raw.join(gates.filter("failed_gate is not null").select("batch_day", "failed_gate"), "batch_day").write.parquet(f"{folder}/failed")

    promoted = cleansed.join(gates.filter("failed_gate is null").select("batch_day"), "batch_day")
    curated = _stored(promoted.groupBy("facility", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count("*").alias("readings"), exact_mean("power_kw").alias("avg_power_kw"), exact_sum("power_kw").alias("kw")), f"{folder}/curated")
    _reconcile("cleansed to curated", promoted.agg(*totals), curated.agg(F.sum("readings").alias("n"), F.sum("kw").alias("kw")))
    replace_rows(gates, f"{zone}/gates", "batch_day")
    return readings.sparkSession.read.parquet(publish_version(curated.drop("kw"), f"{zone}/curated", time.time_ns()))


def run_promote_reading_days(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Promote all readings. ``zone`` is the folder of the zones; by default each run has its own."""
    return promote_reading_days(read_table(spark, root, "power_readings"), read_table(spark, root, "assets"), zone or workspace(spark, "reading_zones"))


PROMOTE_READING_DAYS_SQL = """
WITH r AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS batch_day FROM power_readings),
complete AS (SELECT batch_day FROM r GROUP BY 1 HAVING count(power_kw) / count(*) > 0.95 AND count(temp_c) / count(*) > 0.95),
c AS (SELECT r.*, a.facility, a.rated_power_kw, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn
  FROM r JOIN complete USING (batch_day) JOIN assets a USING (asset_id) WHERE power_kw >= 0),
rated AS (SELECT batch_day FROM c WHERE rn = 1 GROUP BY 1
  HAVING count(*) FILTER (WHERE rated_power_kw IS NULL OR power_kw <= 1.5 * rated_power_kw) / count(*) > 0.95)
SELECT facility, CAST(reading_ts AS DATE) AS reading_date, count(*) AS readings, avg(power_kw) AS avg_power_kw
FROM c JOIN rated USING (batch_day) WHERE rn = 1 GROUP BY 1, 2
"""
