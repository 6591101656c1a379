"""Machine-learning data preparation: features, a linear model, metrics, splits, drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interaction_feature(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Product of ``cols`` as a new feature column (kwh = rated power x load fraction x hours)."""
    expr = None
    for c in cols:
        expr = F.col(c) if expr is None else expr * F.col(c)
    return df.withColumn(name, expr)


def fit_linear_model(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Unregularised least squares with intercept, solved from the normal equations.

    Executors aggregate the Gram matrix; the driver solves the small system.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                          fitIntercept=True)
    return Pipeline(stages=[assembler, lr]).fit(df)


def fit_risk_model(df: DataFrame, features: Sequence[str], label: str, penalty: float = 0.005) -> PipelineModel:
    """Logistic regression with intercept: mean log loss plus ``penalty`` times the sum of squared weights.

    Weights are those of features divided by their standard deviation; constant features get none. Executors sum the
    gradients, and the driver holds one weight per feature.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol=label, regParam=2 * penalty, elasticNetParam=0.0, standardization=True,
                               maxIter=500, tol=1e-12, family="binomial")
    return Pipeline(stages=[assembler, model]).fit(df)


def log_loss(df: DataFrame, label: str, *probabilities: str) -> DataFrame:
    """The number of rows and, per column of probabilities, its mean natural log loss against labels 0 and 1."""

    def loss(name: str) -> Column:
        likely = F.when(F.col(label) == 1, F.col(name)).otherwise(1 - F.col(name))
        return F.avg(-F.ln(F.greatest(likely, F.lit(1e-15)))).alias(f"log_loss_{name}")

    return df.agg(F.count("*").alias("rows"), *[loss(name) for name in probabilities])


def model_coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]


def batch_predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], name: str) -> DataFrame:
    """One prediction per row, not clipped, keeping the ``keep`` columns (such as a row id)."""
    return model.transform(df).select(*keep, F.col("prediction").alias(name))


def predict_probability(model: PipelineModel, df: DataFrame, keep: Sequence[str], name: str) -> DataFrame:
    """The model's probability of label 1 for each row, beside the ``keep`` columns."""
    return model.transform(df).select(*keep, vector_to_array("probability")[1].alias(name))


def regression_metrics(df: DataFrame, label: str, prediction: str,
                       full: float = 12.0, partial: float = 25.0) -> DataFrame:
    """n, MAE, RMSE and the RMSE band (full, partial or none) in one aggregate."""
    err = F.col(prediction) - F.col(label)
    out = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"))
    band = F.when(F.col("rmse") <= full, "full").when(F.col("rmse") <= partial, "partial").otherwise("none")
    return out.withColumn("band", band)


def hash_unit(seed: int | str, key: Column) -> Column:
    """A uniform number in [0, 1) from SHA-256 of ``seed:key``: first 8 hex digits / 2^32."""
    h = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def split_dataset(df: DataFrame, key: str, fractions: Sequence[float] = (0.7, 0.15, 0.15),
                  seed: int = 42, names: Sequence[str] = ("train", "validation", "test")) -> DataFrame:
    """Assign each row to a set by hashing seed and key; independent of partitioning and reruns."""
    u = hash_unit(seed, F.col(key))
    edges, acc = [], 0.0
    for f in fractions[:-1]:
        acc += f
        edges.append(acc)
    expr = None
    for edge, name in zip(edges, names):
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
    return df.withColumn("dataset", expr.otherwise(F.lit(names[len(edges)])))
