"""Which assets will go offline next week: a model fitted on past weeks, its test on later ones, and the scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.ml import fit_risk_model, log_loss, predict_probability
from lakeworks.plans.history import offline_risk_training_set
from lakeworks.plans.maintenance import clean_maintenance_logs
from lakeworks.plans.telemetry import asset_feature_table
from lakeworks.session import cut_lineage, workspace
from lakeworks.sources.tables import read_table

FEATURES = ["avg_power_7d", "avg_power_30d", "readings_30d", "feature_age_hours"]


def model_features(df: DataFrame) -> DataFrame:
    """Features as doubles, with 0 for averages that are missing or not finite."""

    def finite(c: str) -> Column:
        value = F.col(c).cast("double")
        return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)

    return df.withColumns({c: finite(c) for c in FEATURES})


def score_assets(training: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` rows with ``offline_risk``, by a model fitted on ``training``.

    If all labels are equal, that label is the risk; without training rows it is null.
    """
    seen = training.agg(F.count("*"), F.avg("label")).first()
    if not seen[0] or seen[1] in (0.0, 1.0):
        return current.select("*", F.lit(seen[1]).cast("double").alias("offline_risk"))
    return predict_probability(fit_risk_model(training, FEATURES, "label"), current, current.columns, "offline_risk")


def predict_offline_risk(readings: DataFrame, clean_logs: DataFrame, as_of: dt.datetime, path: str, source: str, held_out_weeks: int = 5) -> DataFrame:
    """The probability that each asset goes offline in the week from ``as_of``, learnt from the weeks before.

    ``path/test`` says how well a model fitted without the last ``held_out_weeks`` predicts those: its log loss beside that of
    always giving the mean risk. It also records the source and the weeks that the scores' own model learnt from.
    """
    last = as_of.date() - dt.timedelta(days=7)
    weeks = offline_risk_training_set(readings, clean_logs, end=last)
    training = cut_lineage(model_features(weeks).withColumn("label", F.col("went_offline").cast("double")))
    split = F.lit(last - dt.timedelta(days=7 * held_out_weeks)).cast("timestamp_ntz")
    earlier, later = training.filter(F.col("as_of") <= split), training.filter(F.col("as_of") > split)
    mean = earlier.agg(F.avg("label")).first()[0]
    tested = log_loss(score_assets(earlier, later).withColumn("mean", F.lit(mean)), "label", "offline_risk", "mean")
    learnt = training.agg(F.min("as_of").cast("string").alias("first_week"), F.max("as_of").cast("string").alias("last_week"), F.count("*").alias("rows")).first()
    record = {**tested.first().asDict(), "first_week": learnt.first_week, "last_week": learnt.last_week, "training_rows": learnt.rows}
    schema = "rows long, log_loss_offline_risk double, log_loss_mean double, first_week string, last_week string, training_rows long"
    readings.sparkSession.createDataFrame([record], schema).withColumn("source", F.lit(source)).write.json(f"{path}/test")
    return score_assets(training, model_features(asset_feature_table(readings, as_of))).select("asset_id", "offline_risk")


def run_predict_offline_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risks for the week from 29 June 2026."""
    logs = clean_maintenance_logs(read_table(spark, root, "maintenance_logs"))
    return predict_offline_risk(read_table(spark, root, "power_readings"), logs, dt.datetime(2026, 6, 29), workspace(spark, "outage_risk"), root)
