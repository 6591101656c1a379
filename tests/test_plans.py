"""Physical-plan checks: pruning and pushdown reach the scan, dimensions are broadcast after a
bounded size check, and built-in jobs run no Python UDFs."""

from __future__ import annotations

import datetime as dt
import os

from lakeworks.plans import maintenance, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_filter_and_columns_reach_the_scan(spark):
    readings = spark.read.parquet(f"{_root()}/power_readings.parquet")
    plan = _plan(telemetry.asset_feature_table(readings, dt.datetime(2026, 6, 1)))
    assert "PushedFilters: [IsNotNull(reading_ts), LessThan(reading_ts" in plan
    assert "ReadSchema: struct<asset_id:string,reading_ts:timestamp_ntz,power_kw:double>" in plan


def test_small_dimension_is_broadcast(spark):
    logs = maintenance.clean_maintenance_logs(spark.read.parquet(f"{_root()}/maintenance_logs.parquet"))
    plan = _plan(maintenance.facility_summary(logs, spark.read.parquet(f"{_root()}/assets.parquet")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_built_in_jobs_run_no_python(spark):
    root = _root()
    for df in (maintenance.run_facility_summary(spark, root), telemetry.run_telemetry_gaps(spark, root),
               telemetry.run_reading_trailing_average(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_version_is_limited_before_the_shuffle(spark):
    logs = maintenance.clean_maintenance_logs(spark.read.parquet(f"{_root()}/maintenance_logs.parquet"))
    plan = logs._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_facility_load_prunes_columns_and_broadcasts_dimensions(spark):
    root = _root()
    df = telemetry.facility_hourly_load(spark.read.parquet(f"{root}/power_readings.parquet"),
                                        spark.read.parquet(f"{root}/assets.parquet"),
                                        spark.read.parquet(f"{root}/facilities.parquet"))
    plan = _plan(df)
    assert "ReadSchema: struct<asset_id:string,reading_ts:timestamp_ntz,power_kw:double>" in plan
    assert "IsNotNull(reading_ts)" in plan and "IsNotNull(power_kw)" in plan
    assert plan.count("BroadcastExchange") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_readings_are_ordered_once_for_neighbours_and_fills(spark, small):
    """Only the readings and the summary of buckets are ordered, and each is scanned once."""
    for df in (telemetry.run_reading_deltas(spark, small), telemetry.run_fill_reading_defaults(spark, small)):
        plan = _plan(df)
        assert plan.count("FileScan") == 2 and plan.count("- Window [") == 2


def test_frequent_keys_are_reduced_before_the_shuffle(spark):
    from lakeworks.operators.relational import anti_join, join_with_indicator, semi_join

    few, many = spark.createDataFrame([(1,), (2,), (None,)], "k int"), spark.createDataFrame([(2, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    assert [r.k for r in semi_join(few, many, "k").collect()] == [2]
    assert sorted(str(r.k) for r in anti_join(few, many, "k").collect()) == ["1", "None"]
    labelled = {(r.k, r.v, r.match) for r in join_with_indicator(many, few, "k").collect()}
    assert labelled == {(2, "a", "both"), (2, "b", "both"), (3, "c", "left_only"), (None, "d", "left_only"), (1, None, "right_only"), (None, None, "right_only")}
    for df in (semi_join(few, many, "k"), anti_join(few, many, "k")):
        assert "HashAggregate(keys=[k" in _plan(df)
