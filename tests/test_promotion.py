"""Gates keep bad batches out of published tables, and reruns change nothing."""

import os

from pyspark.sql import functions as F

from lakeworks.plans.orders import run_curate_orders
from lakeworks.plans.promotion import promote_reading_days
from lakeworks.plans.quality_checks import medallion_refresh, run_dq_metric_trend


def _rows(df):
    return sorted(map(str, df.collect()))


def test_bad_log_batch_leaves_the_summary_unchanged(spark, small, tmp_path):
    logs, assets = (spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("maintenance_logs", "assets"))
    early, late = logs.filter("hash(log_id) % 2 = 0"), logs.filter("hash(log_id) % 2 != 0")
    zones = str(tmp_path)
    one = _rows(medallion_refresh(spark, early, assets, zones, "0001"))
    assert _rows(medallion_refresh(spark, late.withColumn("event_ts", F.lit("never")), assets, zones, "0002")) == one
    assert _rows(medallion_refresh(spark, late.withColumn("asset_id", F.lit("AST-0")), assets, zones, "0002")) == one
    assert spark.read.parquet(f"{zones}/quarantine/batches").select("failed_gate").distinct().count() == 1
    both = _rows(medallion_refresh(spark, late, assets, zones, "0002"))
    assert both != one and _rows(medallion_refresh(spark, early, assets, zones, "0001")) == both


def test_failed_days_and_reruns_of_readings(spark, small, tmp_path):
    readings, assets = (spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("power_readings", "assets"))
    zone = str(tmp_path)
    first = promote_reading_days(readings, assets, zone)
    assert _rows(promote_reading_days(readings, assets, zone)) == _rows(first)
    gates = spark.read.parquet(f"{zone}/gates/data").count()
    days = readings.select(F.to_date("received_at")).distinct().count()
    assert gates == 2 * days  # two versions with one row for each day
    dark = promote_reading_days(readings.withColumn("temp_c", F.lit(None).cast("double")), assets, zone)
    assert dark.count() == 0


def test_lasting_tables_keep_one_state(spark, small, tmp_path):
    for job in (run_curate_orders, run_dq_metric_trend):
        table = str(tmp_path / job.__name__)
        assert _rows(job(spark, small, table)) == _rows(job(spark, small, table)) == _rows(job(spark, small))
