"""Spam scoring for accounts based on graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.learning import classifier
from edgeflow.operators.tie_profiles import compute_neighbourhood_features
from edgeflow.plans.scratch import materialize

# Spam accounts tend to have high out-degree, low reciprocity and a low clustering coefficient.
FEATURES = {
    "log_followers": "log1p(followers)",
    "log_followees": "log1p(followees)",
    "log_mutuals": "log1p(mutuals)",
    "log_triangles": "log1p(triangles)",
    "followed_back": "mutuals / greatest(followees, 1)",
    "follower_share": "followers / (followers + followees)",
    "clustering": "2D * triangles / neighbours / greatest(neighbours - 1, 1)",
    "neighbour_fame": "fame",
}


def build_account_features(edges: DataFrame) -> DataFrame:
    """Compute the model features for each `user_id` using only the graph."""
    return compute_neighbourhood_features(edges).selectExpr(
        "id AS user_id", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )


def score_accounts(
    edges: DataFrame, labels: DataFrame, model_path: str
) -> classifier.ScoringResult:
    """Train on the labelled accounts outside the holdout set and compute a `score` for every account.

    An account is treated as spam if any of its labels marks it as spam.
    """
    account_labels = labels.groupBy("user_id").agg(F.expr("max(is_spam) AS is_spam"))
    accounts = materialize(
        build_account_features(edges).join(account_labels, "user_id", "left"),
        dense=True,
    ).frame
    labelled_df = accounts.where("is_spam IS NOT NULL").selectExpr(
        "*", "double(is_spam) AS label", "1D AS weight"
    )
    is_holdout = classifier.holdout_predicate("user_id")

    model = classifier.fit(
        labelled_df.where(f"NOT {is_holdout}"), FEATURES, model_path, penalty=1e-3
    )
    score = classifier.probability(model, FEATURES).alias("score")
    auc = classifier.area_under_roc(
        labelled_df.where(is_holdout).select("label", "weight", score)
    )
    return classifier.ScoringResult(accounts.select("user_id", "is_spam", score), auc)


def rescore_accounts(edges: DataFrame, model_path: str) -> DataFrame:
    """Compute a `score` for every account using a model saved by `score_accounts`. Requires no labels."""
    return classifier.score_with_saved_model(
        build_account_features(edges), FEATURES, model_path
    ).select("user_id", "score")
