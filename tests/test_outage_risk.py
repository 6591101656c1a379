"""The outage model against plain gradient steps, and its fixed cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from lakeworks.plans.outage_risk import FEATURES, predict_offline_risk, score_assets

SCHEMA = ", ".join(f"{c} double" for c in FEATURES)


def plain_fit(rows, labels, penalty=0.005):
    """Newton's method on mean log loss plus the penalty, over features divided by their standard deviation."""
    scale = rows.std(axis=0, ddof=1)
    used = scale > 0
    x = np.column_stack([np.ones(len(rows)), rows[:, used] / scale[used]])
    ridge, weights = np.diag([0.0] + [2 * penalty] * used.sum()), np.zeros(used.sum() + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge, x.T @ (p - labels) / len(x) + ridge @ weights)
    return lambda new: 1 / (1 + np.exp(-np.column_stack([np.ones(len(new)), new[:, used] / scale[used]]) @ weights))


def test_risks_equal_the_minimum(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(400, 4)) * [50, 3, 1, 0] + [200, 0, 7, 5]
    labels = (rng.random(400) < 1 / (1 + np.exp(-(rows[:, 0] - 230) / 40))).astype(float)
    training = spark.createDataFrame([(*map(float, r), float(y)) for r, y in zip(rows, labels)], f"{SCHEMA}, label double")
    got = np.array([r.offline_risk for r in score_assets(training, training.select(*FEATURES)).toPandas().itertuples()])
    assert np.allclose(np.sort(got), np.sort(plain_fit(rows, labels)(rows)), atol=1e-6)


def test_equal_or_missing_labels(spark):
    current = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], SCHEMA)
    for label, rows in ((1.0, 3), (0.0, 3), (None, 0)):
        training = current.crossJoin(spark.range(rows)).withColumn("label", F.lit(label).cast("double"))
        assert score_assets(training, current).first().offline_risk == label


def test_later_readings_change_nothing(spark, small, tmp_path):
    from lakeworks.plans.maintenance import clean_maintenance_logs
    from lakeworks.sources.tables import read_table

    readings, logs = read_table(spark, small, "power_readings"), clean_maintenance_logs(read_table(spark, small, "maintenance_logs"))
    as_of = dt.datetime(2026, 6, 29)
    every = predict_offline_risk(readings, logs, as_of, str(tmp_path / "a"), "readings").collect()
    earlier = predict_offline_risk(readings.filter("reading_ts < timestamp_ntz'2026-06-29'"), logs, as_of, str(tmp_path / "b"), "readings").collect()
    assert {r.asset_id: round(r.offline_risk, 6) for r in every} == {r.asset_id: round(r.offline_risk, 6) for r in earlier}
    test = spark.read.json(str(tmp_path / "a" / "test")).first()
    assert test.rows > 0 and test.log_loss_offline_risk < 2 * test.log_loss_mean
