"""Energy-cost model: interaction feature, least-squares fit, predictions and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.ml import (
    batch_predict,
    fit_linear_model,
    interaction_feature,
    model_coefficients,
    regression_metrics,
    split_dataset,
)
from lakeworks.sources.tables import read_table

RAW_FEATURES = ["rated_power_kw", "avg_load_pct", "runtime_hours", "asset_age_years"]
FEATURES = RAW_FEATURES + ["kwh"]
LABEL = "energy_cost_usd"


def energy_features(df: DataFrame) -> DataFrame:
    """Add kwh = rated power x load fraction x runtime hours; cast features to double."""
    typed = df.withColumns({c: F.col(c).cast("double") for c in RAW_FEATURES})
    return interaction_feature(typed, ["rated_power_kw", "avg_load_pct", "runtime_hours"], "kwh")


def fit_energy_model(usage: DataFrame):
    """Fit the model on the training rows only."""
    train = energy_features(usage.filter(F.col("split") == "train"))
    return fit_linear_model(train, FEATURES, LABEL)


def predict_energy_cost(usage: DataFrame) -> DataFrame:
    """Predictions for every test row, keyed by row_id; test labels are never used for fitting."""
    model = fit_energy_model(usage)
    test = energy_features(usage.filter(F.col("split") == "test"))
    return batch_predict(model, test, ["row_id"], "predicted_energy_cost_usd")


def energy_model_metrics(usage: DataFrame) -> DataFrame:
    """MAE, RMSE and band of the test predictions, joined to labels by row_id."""
    preds = predict_energy_cost(usage)
    labels = usage.filter(F.col("split") == "test").select("row_id", LABEL)
    return regression_metrics(preds.join(labels, "row_id"), LABEL, "predicted_energy_cost_usd")


def run_predict_energy_cost(spark: SparkSession, root: str) -> DataFrame:
    return predict_energy_cost(read_table(spark, root, "energy_usage"))


def run_fit_energy_model(spark: SparkSession, root: str) -> DataFrame:
    model = fit_energy_model(read_table(spark, root, "energy_usage"))
    return spark.createDataFrame(model_coefficients(model, FEATURES), "term string, coefficient double")


def run_energy_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return energy_model_metrics(read_table(spark, root, "energy_usage"))


def run_split_dataset(spark: SparkSession, root: str) -> DataFrame:
    return split_dataset(read_table(spark, root, "energy_usage"), "row_id").select("row_id", "dataset")


SPLIT_DATASET_SQL = """
WITH h AS (SELECT row_id, CAST(('0x' || substr(sha256('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT)
  / 4294967296.0 AS u FROM energy_usage)
SELECT row_id, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'validation' ELSE 'test' END AS dataset FROM h
"""
