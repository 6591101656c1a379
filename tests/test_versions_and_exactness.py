"""Published versions survive crashes; reports don't depend on row order, huge values or time zones."""

import datetime as dt
import json
import math
import os
import random
import subprocess
import sys

import pytest
from lakeworks.functions.temporal import parse_iso_wall_clock
from lakeworks.operators.privacy import tokenize_columns
from lakeworks.plans.maintenance import facility_summary
from lakeworks.plans.telemetry import feature_drift, rank_assets_by_power, top_power_consumers
from lakeworks.sources import api


@pytest.mark.parametrize("body", [{"error": "busy"}, {"results": None}, []])
def test_reply_without_results_fails_the_read(monkeypatch, body):
    pages = {1: {"results": [{"id": 1}]}, 2: body, 3: {"results": []}}
    monkeypatch.setattr(api, "fetch_with_retries", lambda get, url, *a: json.dumps(pages[int(url)]).encode())
    reader = api.PagedApiReader(None, {"url_template": "{page}", "fields": '["id"]'})
    with pytest.raises(ValueError, match="page 2"):
        list(reader.read(api.PageRange(1, 3)))


def test_equal_means_share_a_rank(spark):
    power = {"F": {"x": (0.1, 0.2, 0.3), "y": (0.3, 0.2, 0.1), "z": (0.2,)}, "G": {"p": (0.1,), "q": (0.1, 0.1, 0.1), "r": (-0.3, 0.5), "s": (-0.7,)}}
    rows = [(f, a, v) for f, assets in power.items() for a, values in assets.items() for v in values]
    readings = spark.createDataFrame(rows, "facility string, asset_id string, power_kw double")
    assets = readings.select("facility", "asset_id").distinct()
    got = {r.asset_id: (r.facility_rank, r.avg_power_kw) for r in top_power_consumers(readings.drop("facility"), assets, n=4).collect()}
    assert got == {"x": (1, 0.2), "y": (1, 0.2), "z": (1, 0.2), "p": (1, 0.1), "q": (1, 0.1), "r": (1, 0.1), "s": (4, -0.7)}
    ranks = {r.asset_id: (r.row_num, r.rnk, r.dense_rnk) for r in rank_assets_by_power(readings.drop("facility"), assets).collect()}
    assert ranks["q"] == (2, 1, 1) and ranks["s"] == (4, 4, 2)


def test_drift_from_a_constant_baseline(spark):
    jan, jun = dt.datetime(2026, 1, 5), dt.datetime(2026, 6, 5)
    rows = [(jan, 5.0, None), (jan, 5.0, None), (jun, 1.0, 2.0), (jun, 1.0, None)]
    readings = spark.createDataFrame(rows, "reading_ts timestamp_ntz, power_kw double, temp_c double")
    windows = ((dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)), (dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)))
    got = {r.column_name: r.psi for r in feature_drift(readings, *windows).collect()}
    assert got["power_kw"] > 10 and got["temp_c"] is None
    assert feature_drift(readings.filter("power_kw > 2"), *windows).count() == 2


def test_long_fractions_and_hidden_keys(spark):
    row = spark.createDataFrame([("2026-01-02T03:04:05.123456789Z", "a@example.org")], "t string, email string")
    assert row.select(parse_iso_wall_clock("t")).first()[0] == dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    plan = tokenize_columns(row, ["email"], b"made-up-key")._jdf.queryExecution().toString()
    assert "made-up-key" not in plan and bytes(b ^ 0x36 for b in b"made-up-key").hex() not in plan.lower()


def test_wall_clock_ignores_the_machine_zone():
    code = ("import datetime as dt; from pyspark.sql import SparkSession; from lakeworks.functions.temporal import wall_clock; "
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.sql.session.timeZone', 'UTC').getOrCreate(); "
            "print(s.range(1).select(wall_clock(dt.datetime(2026, 6, 1)).cast('string')).first()[0])")
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=folder, env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": folder}, capture_output=True, text=True)
    assert done.stdout.split("\n")[0] == "2026-06-01 00:00:00", done.stderr[-500:]
