"""Shared logistic regression utilities for the scoring jobs: training, persistence, scoring and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.sources import folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the holdout ROC AUC, which is None unless the holdout set contains both classes."""

    rows: DataFrame
    area_under_roc: float | None


def holdout_predicate(id_column: str) -> str:
    """Return a SQL predicate selecting the 20% of accounts held out from training for evaluation."""
    return f"{id_column} % 5 = 0"


def fit(
    training_df: DataFrame, feature_cols: Sequence[str], model_path: str, penalty: float
) -> LogisticRegressionModel | None:
    """Train on rows with a 0/1 `label` and a `weight`, and save the model to a new directory.

    Returns None if the training set is empty.
    """
    model = None
    if training_df.isEmpty():
        log.warning("no training examples; every score will be 0.5")
    else:
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_df)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=penalty,
            maxIter=30,
            tol=1e-4,
            family="binomial",
        )
        model = estimator.fit(assembled_df)
        model.save(model_path)
    folders.mark_finished(
        training_df.sparkSession,
        model_path,
        {"features": list(feature_cols), "fitted": model is not None},
    )
    return model


def probability(
    model: LogisticRegressionModel | None, feature_cols: Sequence[str]
) -> Column:
    """Return the positive-class probability as a column expression, which is much faster than `transform`."""
    if model is None:
        return F.lit(0.5)
    dot_product = " + ".join(
        f"{float(coef)!r}D * {name}"
        for coef, name in zip(model.coefficients.toArray(), feature_cols)
    )
    return 1 / (1 + F.exp(-(F.expr(dot_product) + model.intercept)))


def score_with_saved_model(
    df: DataFrame, feature_cols: Sequence[str], model_path: str
) -> DataFrame:
    """Add a `score` column using a model that `fit` saved for the same feature columns."""
    metadata = folders.read_completed_metrics(
        df.sparkSession, model_path, features=list(feature_cols)
    )
    if metadata is None:
        raise ValueError(f"{model_path} holds no saved model")
    model = LogisticRegressionModel.load(model_path) if metadata["fitted"] else None
    return df.withColumn("score", probability(model, feature_cols))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC of rows with `score`, `label` and `weight`, or return None if a class is missing."""
    if predictions.select("label").distinct().count() < 2:
        log.warning(
            "the held-out rows lack one of the classes; the model cannot be checked"
        )
        return None
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight"
    ).evaluate(predictions)
    log.info("held-out area under the ROC curve: %.4f", auc)
    return auc
