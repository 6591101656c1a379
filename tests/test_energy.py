"""The energy-cost model against plain least squares."""

import numpy as np

from lakeworks.plans.energy import energy_model_metrics, predict_energy_cost


def test_predictions_are_those_of_least_squares(spark, medium):
    usage = spark.read.parquet(f"{medium}/energy_usage.parquet")
    rows = usage.toPandas()
    raw = rows[["rated_power_kw", "avg_load_pct", "runtime_hours", "asset_age_years"]].to_numpy(float)
    features = np.column_stack([np.ones(len(rows)), raw, raw[:, :3].prod(axis=1)])
    train, cost = (rows["split"] == "train").to_numpy(), rows["energy_cost_usd"].to_numpy()
    weights = np.linalg.lstsq(features[train], cost[train], rcond=None)[0]
    want = dict(zip(rows["row_id"][~train], features[~train] @ weights))
    got = {r.row_id: r.predicted_energy_cost_usd for r in predict_energy_cost(usage).collect()}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-5 for i in want)

    error = np.array([want[i] for i in rows["row_id"][~train]]) - cost[~train]
    metrics = energy_model_metrics(usage).first().asDict()
    rmse = next(v for k, v in metrics.items() if "rmse" in k.lower() and isinstance(v, float))
    assert abs(rmse - np.sqrt((error ** 2).mean())) < 1e-6 and rmse <= 12
