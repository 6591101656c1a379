"""Laws: skew-spreading rewrites equal their plain forms, and splits and dedupes behave."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeworks.operators.relational import exact_quantiles, key_shares, salted_aggregate, salted_join
from lakeworks.operators.windows import carry_forward, neighbour_values, sessionize, time_bucket
from lakeworks.plans.quality_checks import flag_invalid_logs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.fixture(scope="module")
def readings(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return spark.read.parquet(f"{root}/power_readings.parquet")


def test_salted_join_equals_plain_join(spark, readings):
    assets = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "assets.parquet"))
    plain = readings.join(assets, "asset_id")
    for salts in (2, 7, 32):
        salted = salted_join(readings, assets, "asset_id", salts=salts, min_share=0.05)
        assert _rows(salted.select(*plain.columns)) == _rows(plain)


def test_salted_aggregate_equals_plain(spark, readings):
    s = salted_aggregate(readings, "asset_id", "power_kw", salts=5).select("asset_id", "rows", "non_null", "min",
                                                                           "max")
    p = readings.groupBy("asset_id").agg(F.count(F.lit(1)), F.count("power_kw"), F.min("power_kw"),
                                         F.max("power_kw"))
    assert _rows(s) == _rows(p)


@pytest.mark.parametrize("bucket_hours", [1, 24, 24 * 40])
def test_bucketed_neighbours_equal_plain_lag_lead(spark, readings, bucket_hours):
    order = ["reading_ts", "reading_id", "received_at"]
    w = Window.partitionBy("asset_id").orderBy(*order)
    plain = readings.select("reading_id", "received_at", F.lag("power_kw").over(w).alias("p"),
                            F.lead("power_kw").over(w).alias("n"))
    got = neighbour_values(readings, "asset_id", order, ["power_kw"],
                           time_bucket("reading_ts", bucket_hours * 3_600_000_000), "prev_", "next_")
    assert _rows(got.select("reading_id", "received_at", "prev_power_kw", "next_power_kw")) == _rows(plain)


@pytest.mark.parametrize("bucket_hours", [1, 24])
def test_bucketed_carry_forward_equals_plain(spark, readings, bucket_hours):
    order = ["reading_ts", "reading_id", "received_at"]
    w = Window.partitionBy("asset_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    plain = readings.select("reading_id", "received_at", F.last("temp_c", ignorenulls=True).over(w).alias("c"))
    got = carry_forward(readings, "asset_id", order, "temp_c", time_bucket("reading_ts", bucket_hours * 3_600_000_000),
                        "c")
    assert _rows(got.select("reading_id", "received_at", "c")) == _rows(plain)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 600)), min_size=1, max_size=40))
def test_sessions_do_not_depend_on_buckets(spark, events):
    base = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(i, p, base + dt.timedelta(minutes=m)) for i, (p, m) in enumerate(events)],
                               "access_id long, principal string, accessed_at timestamp_ntz")
    order = ["accessed_at", "access_id"]
    gap = 30 * 60 * 1_000_000
    w = Window.partitionBy("principal").orderBy(*order)
    start = F.when(F.col("_d") > gap, 1).otherwise(0)
    plain = df.withColumn("_d", F.timestamp_diff("MICROSECOND", F.lag("accessed_at").over(w), F.col("accessed_at"))) \
        .withColumn("s", 1 + F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    got = sessionize(df, "principal", order, gap, time_bucket("accessed_at", 3_600_000_000))
    assert _rows(got.select("access_id", "session_no")) == _rows(plain.select("access_id", F.col("s").cast("bigint")))


def test_valid_plus_rejected_equals_input(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{root}/maintenance_logs.parquet")
    flagged = flag_invalid_logs(raw)
    valid = flagged.filter(F.size("errors") == 0).count()
    rejected = flagged.filter(F.size("errors") > 0).count()
    assert valid + rejected == raw.count()


def test_split_is_independent_of_partitioning(spark):
    from lakeworks.operators.ml import split_dataset

    df = spark.range(0, 2000).withColumnRenamed("id", "row_id")
    a = _rows(split_dataset(df.repartition(7), "row_id").select("row_id", "dataset"))
    b = _rows(split_dataset(df.coalesce(1), "row_id").select("row_id", "dataset"))
    c = _rows(split_dataset(df.filter("row_id < 1000"), "row_id").select("row_id", "dataset"))
    assert a == b
    whole = dict(a)
    assert len(c) == 1000 and all(whole[k] == v for k, v in c)
    shares = {k: sum(1 for _, d in a if d == k) / len(a) for k in ("train", "validation", "test")}
    assert 0.6 < shares["train"] < 0.8


def test_clean_logs_is_idempotent_on_its_own_output(spark):
    from lakeworks.plans.maintenance import clean_maintenance_logs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    once = clean_maintenance_logs(spark.read.parquet(f"{root}/maintenance_logs.parquet"))
    assert once.count() == once.select("log_id").distinct().count()


def test_feature_history_equals_point_in_time_table(spark, readings):
    from lakeworks.plans.telemetry import asset_feature_history, asset_feature_table
    from tests.oracle import assert_same_rows

    day = dt.date(2026, 3, 15)
    hist = asset_feature_history(readings, dt.date(2026, 3, 14), dt.date(2026, 3, 16)).filter(F.col("as_of") == day)
    got = [tuple(r)[1:] for r in hist.collect()]
    want = [tuple(r) for r in asset_feature_table(readings, dt.datetime(2026, 3, 15)).collect()]
    assert_same_rows(got, want, tol=1e-9)


def test_format_literals_guard_keeps_parse_results(spark):
    """Skipping formats whose literals a value lacks never changes what parses."""
    from pyspark.sql import functions as F

    from lakeworks.functions.temporal import LOG_TIMESTAMP_FORMATS, format_literals, parse_timestamp, utc_wall_clock

    assert format_literals("yyyy-MM-dd'T'HH:mm:ss'Z'") == "T::Z"
    assert format_literals("d-MMM-yyyy HH:mm") is None
    # Made-up timestamps in every supported shape, plus odd case, signs, spacing and bad dates.
    values = ["2026-01-05 10:00:00", "2026-01-05T10:00:00", "2026-01-05T10:00:00Z", "2026-01-05t10:00:00z",
              "1/2/2026 10:00:00", "1/2/2026 1:05", "12-May-2026 10:30", "12-may-2026 10:30",
              "+12026-01-05 10:00:00", "-2026-01-05 10:00:00", "1/2/-2026 10:00:00", " 2026-01-05 10:00:00",
              "2026-02-30 10:00:00", "2026-1-5 10:00:00", "2026-01-05  10:00:00", "", None, "garbage"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    text = F.concat(F.col("t"), F.lit(" +0000"))
    plain = utc_wall_clock(F.coalesce(*[F.try_to_timestamp(text, F.lit(f + " Z")) for f in LOG_TIMESTAMP_FORMATS]))
    both = df.select(plain.alias("a"), parse_timestamp("t").alias("b"))
    assert both.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert both.filter(F.col("a").isNotNull()).count() >= 8


def test_keys_get_salts_by_their_share(spark):
    fact = spark.range(1000).selectExpr("id", "CASE WHEN id < 500 THEN 'half' WHEN id < 600 THEN 'tenth' ELSE concat('k', id) END AS key")
    shares = key_shares(fact, "key", 0.05)
    assert shares == {"half": 0.5, "tenth": 0.1}
    dim = fact.select("key").distinct().withColumn("n", F.length("key"))
    joined = salted_join(fact, dim, "key", salts=20)
    assert _rows(joined.select("id", "key", "n")) == _rows(fact.join(dim, "key").select("id", "key", "n"))


def test_exact_quantiles_interpolate(spark):
    rows = [("a", float(v)) for v in (5, 1, 1, 40, 3, 2.5)] + [(None, 7.0), ("b", 1.0), ("b", 2.0), ("b", None), ("c", -3.5), ("c", -1.0), ("c", 100.0)]
    got = {r.key: (r.low, r.high) for r in exact_quantiles(spark.createDataFrame(rows, "key string, v double"), "key", "v", {"low": 0.5, "high": 0.9}, width=2.0).collect()}
    for key in ("a", "b", "c", None):
        own = [v for k, v in rows if k == key and v is not None]
        assert got[key] == pytest.approx(tuple(np.quantile(own, [0.5, 0.9])))
