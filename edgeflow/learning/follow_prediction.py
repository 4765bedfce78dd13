"""Link prediction: estimate which open two-hop paths become follows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.routing import override_values
from edgeflow.learning import classifier
from edgeflow.operators.edges import drop_null_endpoints
from edgeflow.operators.events import IS_FOLLOW
from edgeflow.operators.path_counts import DIRECT, PathCounts
from edgeflow.plans.blocks import keep
from edgeflow.plans.parcels import count_pairs, count_hot_key_rows
from edgeflow.plans.scratch import MaterializedTable, materialize

# Features are integer buckets on a log scale. Candidates with identical features are aggregated into one
# weighted example, so the model trains on every candidate while iterating over a small table.
FEATURES = ("path_level", "walk_level", "activity_level", "fame_level", "follows_user")

_REVERSE, _FOLLOWED = 2 * DIRECT, 4 * DIRECT


def build_weighted_follows(edges: DataFrame) -> MaterializedTable:
    """Return each follow edge with the follower count of its `dst` as `fame`."""
    return count_pairs(
        drop_null_endpoints(edges).where("src <> dst").select("dst", "src")
    ).select("src", "dst", "total AS fame")


def build_candidate_features(
    graph: MaterializedTable, events: DataFrame, user_filter: str, folded: str = "false"
) -> DataFrame:
    """Build features and the `followed` label for each pair with a path user -> b -> candidate but no direct follow.

    `graph` comes from `build_weighted_follows`, and `user_filter` is a SQL predicate on the user column `a`.
    The level features bucket the path count, the two-hop random walk probability from user to candidate,
    the user's followee count and the candidate's follower count. For users matching the SQL predicate
    `folded`, candidates with the same features and label are pre-aggregated into one row with their count
    as `weight`, so the individual rows never leave the task that generates them.
    """
    path_counts = PathCounts(
        graph.select("src AS a", "dst AS b")
        .where(user_filter)
        .select("*", f"{folded} AS folded"),
        graph.select("src AS b", "dst AS c", "floor(log2(fame)) AS fame_level"),
    )
    hot_keys = path_counts.split_starts
    hot_key_followees = count_hot_key_rows(graph.frame, "src", hot_keys)

    def log_bucket(values, buckets_per_doubling):
        return np.floor(
            buckets_per_doubling * (np.log(values, dtype=np.float64) / np.log(2))
        ).astype(np.int32)

    def extract_features(pairs):
        (user, is_aggregated), (candidate, fame_level) = pairs.starts, pairs.ends
        followees = override_values(
            pairs.steps, pairs.accounts, hot_keys, hot_key_followees
        )[pairs.owner]
        buckets = (
            log_bucket(pairs.paths, 2),
            log_bucket((pairs.chance / followees).astype(np.float32), 2),
            log_bucket(followees, 1),
        )
        group_cols = [
            pairs.marks & _FOLLOWED > 0,
            *buckets,
            fame_level,
            pairs.marks // _REVERSE & 1,
        ]
        columns = [user, candidate, *group_cols, is_aggregated > 0]
        is_eligible = (pairs.marks & DIRECT == 0) & (user != candidate)

        detail_idx = np.flatnonzero(is_eligible & (is_aggregated == 0))
        agg_idx = np.flatnonzero(is_eligible & (is_aggregated > 0))
        yield *(column[detail_idx] for column in columns), np.ones_like(detail_idx)
        # Pack the label and features into one grouping key. Nine bits cover the bucket range of any long or float.
        group_keys = sum(
            column.astype(np.int64) << 9 * position
            for position, column in enumerate(group_cols)
        )
        _, first_idx, weights = np.unique(
            group_keys[agg_idx], return_index=True, return_counts=True
        )
        yield *(column[agg_idx[first_idx]] for column in columns), weights

    pair_flags = graph.frame.selectExpr(
        "dst AS a", "src AS c", f"{_REVERSE} AS bits"
    ).union(events.where(IS_FOLLOW).selectExpr("src", "dst", str(_FOLLOWED)))
    feature_ddl = ", ".join(f"{name} INT" for name in FEATURES)
    schema = f"user_id BIGINT, candidate_id BIGINT, followed BOOLEAN, {feature_ddl}, folded BOOLEAN, weight BIGINT"
    return path_counts.reduce(extract_features, schema, pair_flags.where(user_filter))


def score_candidates(
    edges: DataFrame, events: DataFrame, model_path: str
) -> classifier.ScoringResult:
    """Train on the candidates of non-holdout accounts and add a `score` to those of holdout accounts.

    Training candidates are pre-aggregated into weighted examples. Only holdout candidates are stored individually.
    """
    graph = build_weighted_follows(edges)
    is_holdout = classifier.holdout_predicate("a")
    features_df = keep(
        build_candidate_features(graph, events, "true", folded=f"NOT {is_holdout}"),
        dense=True,
    ).frame
    model = classifier.fit(
        _aggregate_training_examples(features_df.where("folded")),
        FEATURES,
        model_path,
        penalty=1e-6,
    )
    score = classifier.probability(model, FEATURES).alias("score")

    holdout_df = features_df.where("NOT folded")
    auc = classifier.area_under_roc(
        _aggregate_training_examples(holdout_df).select("label", "weight", score)
    )
    return classifier.ScoringResult(
        holdout_df.select("user_id", "candidate_id", "followed", score), auc
    )


def _aggregate_training_examples(candidates: DataFrame) -> DataFrame:
    grouped = candidates.groupBy(F.expr("double(followed) AS label"), *FEATURES)
    return materialize(grouped.agg(F.expr("double(sum(weight)) AS weight"))).frame
