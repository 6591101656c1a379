"""Toxicity by a chain of linear classifiers."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.session import checkpoint_root, cut_lineage
from lakeworks.sources.tables import read_table

LABELLED_ROWS = 20_000
VOCABULARY = 1_000
FEATURE_ROWS = 200  # texts whose words are held at once
MIN_DOCUMENTS = 5
FOLDS = 3
MIN_PRECISION = 0.995
BEGINNING = 4
WORD = re.compile(r"[^\W_]+")


def text_features(text: str | None) -> set[str]:
    """The words of a whole text in lower case, and their beginnings, marked by a caret. Null and empty texts have none."""
    words = set(WORD.findall(text.lower())) if text else set()
    return words | {"^" + word[:BEGINNING] for word in words}


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression on 0/1 features and some dense ones."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    @staticmethod
    def probability(logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def logits(self, documents: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        return np.array([self.weights[own].sum() for own in documents]) + dense @ self.dense + self.bias

    @classmethod
    def fit(cls, documents: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, size: int, penalty: float = 0.5, steps: int = 150) -> LinearModel:
        """Minimize the log loss plus ``penalty`` times half the squared weights, by Adam over all rows."""
        column, row = np.concatenate([*documents, np.empty(0, int)]).astype(int), np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        values = np.zeros(size + dense.shape[1] + 1)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            logits = np.bincount(row, values[column], len(documents)) + dense @ values[size:-1] + values[-1]
            error = (cls.probability(logits) - labels) / max(1, len(labels))
            slope = np.concatenate((np.bincount(column, error[row], size), error @ dense, [error.sum()])) + penalty / max(1, len(labels)) * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        return cls(values[:size], values[size:-1], float(values[-1]))


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model for each category, in order, and the probability from which it holds."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    models: tuple[LinearModel, ...]
    thresholds: tuple[float, ...]

    def predict(self, texts) -> np.ndarray:
        """Probability of each category (columns) for each text; every model also reads the logits before it."""
        known = self.vocabulary.keys()
        documents = [np.array([self.vocabulary[w] for w in text_features(text) & known], int) for text in texts]
        logits = np.zeros((len(documents), 0))
        for model in self.models:
            logits = np.column_stack((logits, model.logits(documents, logits)))
        return LinearModel.probability(logits)


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: dict[str, str], rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts and 0/1 categories of at most ``rows`` labelled documents, chosen by a hash of their id.

    ``categories`` maps names to SQL conditions on ``labels``; rows where one is null are left out.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.select("doc_id", *[F.expr(f"cast({condition} as int)").alias(name) for name, condition in categories.items()]).dropna()
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(rows))
    return cut_lineage(docs.select("doc_id", "text").join(chosen, "doc_id"))


def choose_vocabulary(sample: DataFrame, categories: tuple[str, ...], size: int = VOCABULARY) -> dict[str, int]:
    """The ``size`` features whose documents differ most from the rest in some category, by the chi-squared statistic."""

    def listed(batches):
        for batch in batches:
            for at in range(0, len(batch), FEATURE_ROWS):
                part = batch.iloc[at:at + FEATURE_ROWS]
                yield part[list(categories)].assign(features=[sorted(text_features(t)) for t in part["text"]])

    features = sample.select("text", *categories).mapInPandas(listed, ", ".join(f"{c} int" for c in categories) + ", features array<string>")
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = features.select(*categories, F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).filter(F.col("n") >= MIN_DOCUMENTS)
    scores = []
    for category in categories:
        share = (totals[category] or 0) / max(1, totals["n"])
        scores.append((F.col(category) - F.col("n") * share) ** 2 / (F.col("n") * max(share * (1 - share), 1e-9)))
    best = counts.orderBy(F.greatest(*scores, F.lit(0.0)).desc(), "feature").limit(size).select("feature").collect()
    return {row.feature: number for number, row in enumerate(best)}


def fit_chain(sample: DataFrame, categories: tuple[str, ...], folds: int = FOLDS, min_precision: float = MIN_PRECISION) -> ClassifierChain:
    """Fit the chain on the bounded labelled sample.

    What a model learns from the categories before it are out-of-fold logits: each row's come from
    a model that hasn't seen that row, as with new documents. They also set the thresholds: the lowest
    probability from which ``min_precision`` of the rows belong to the category.
    """
    vocabulary = choose_vocabulary(sample, categories)

    @pandas_udf("array<int>")
    def numbers(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(vocabulary[w] for w in text_features(t) & vocabulary.keys()) for t in texts])

    rows = sample.select("doc_id", *categories, numbers("text").alias("own")).toPandas().sort_values(["doc_id", *categories])
    documents = [np.asarray(own, int) for own in rows["own"]]
    fold = np.arange(len(rows)) % folds
    logits, models, thresholds = np.zeros((len(rows), 0)), [], []
    for category in categories:
        labels, unseen = rows[category].to_numpy(float), np.zeros(len(rows))
        models.append(LinearModel.fit(documents, logits, labels, len(vocabulary)))
        for part in range(folds):
            train, test = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
            model = LinearModel.fit([documents[i] for i in train], logits[train], labels[train], len(vocabulary))
            unseen[test] = model.logits([documents[i] for i in test], logits[test]) if len(test) else 0
        order = np.argsort(-unseen, kind="stable")
        chance = LinearModel.probability(unseen[order])
        right = np.cumsum(labels[order]) / np.arange(1, len(rows) + 1)
        good = chance[right >= min_precision]
        thresholds.append(float(good.min()) if len(good) else 2.0)
        logits = np.column_stack((logits, unseen))
    return ClassifierChain(categories, vocabulary, tuple(models), tuple(thresholds))


def score_documents(docs: DataFrame, labels: DataFrame, categories: dict[str, str], labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Probability ``p_<category>`` and decision ``<category>`` for every document, one row per input row.

    The chain is fitted on at most ``labelled_rows`` labelled documents; their texts, and all others, are
    read whole. Texts without words get the probabilities of an empty text. Without labels nothing is flagged.
    """
    chain = fit_chain(labelled_sample(docs, labels, categories, labelled_rows), tuple(categories))
    schema = ", ".join(f"p_{c} double, {c} boolean" for c in categories)

    @pandas_udf(schema)
    def score(texts: pd.Series) -> pd.DataFrame:
        chances = chain.predict(texts)
        return pd.DataFrame({name: values for column, category in enumerate(chain.categories) for name, values in (
            (f"p_{category}", chances[:, column]), (category, chances[:, column] >= chain.thresholds[column]))})

    return docs.select("doc_id", score("text").alias("s")).select("doc_id", "s.*")


def run_score_documents(spark, root: str) -> DataFrame:
    """Junk and toxicity of all documents, in that order of the chain."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), {"junk": "quality = 0", "toxic": "toxic = 1"})
