"""Tests for label leakage, model persistence and prediction quality."""

import math
import random

import numpy as np
import pytest
from edgeflow.learning import classifier, follow_prediction, spam
from edgeflow.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, frame, to_tuples


def make_ring_communities(num_accounts: int) -> set[tuple[int, int]]:
    """Build rings of 50 accounts with three followers each, so popularity-based pruning has no effect."""
    return {
        (src, src - src % 50 + (src + offset) % 50)
        for src in range(num_accounts)
        for offset in (1, 7, 19)
    }


def test_held_out_labels_do_not_leak_into_saved_spam_model(spark, datasets, tmp_path):
    edges, labels = (
        read_table(spark, datasets["supplied"].folder, name)
        for name in ("follow_edges", "account_labels")
    )
    flipped_labels = labels.selectExpr(
        "user_id", "IF(user_id % 5 = 0, 1 - is_spam, is_spam) AS is_spam"
    )
    baseline = spam.score_accounts(edges, labels, str(tmp_path / "honest"))
    flipped = spam.score_accounts(edges, flipped_labels, str(tmp_path / "misled"))
    assert_same_rows(
        baseline.rows.drop("is_spam"), flipped.rows.drop("is_spam"), tolerance=1e-6
    )
    assert flipped.area_under_roc < 0.5 < baseline.area_under_roc
    assert_same_rows(
        spam.rescore_accounts(edges, str(tmp_path / "honest")),
        baseline.rows.drop("is_spam"),
    )
    with pytest.raises(ValueError, match="no saved model"):
        classifier.score_with_saved_model(
            edges, spam.FEATURES, str(tmp_path / "absent")
        )


def test_follow_scores_ignore_held_out_labels_and_match_saved_model(
    spark, datasets, tmp_path
):
    edges, events = (
        read_table(spark, datasets["supplied"].folder, name)
        for name in ("follow_edges", "follow_events")
    )
    scored = follow_prediction.score_candidates(edges, events, str(tmp_path / "model"))
    without_holdout = follow_prediction.score_candidates(
        edges, events.where("src % 5 <> 0"), str(tmp_path / "blind")
    )
    assert_same_rows(
        scored.rows.drop("followed"),
        without_holdout.rows.drop("followed"),
        tolerance=1e-6,
    )

    rows = to_tuples(scored.rows)
    scores_by_label = (
        [score for *_, followed, score in rows if followed is label]
        for label in (True, False)
    )
    assert scored.area_under_roc == pytest.approx(
        brute_force.area_under_roc(*scores_by_label), abs=0.01
    )

    features_df = follow_prediction.build_candidate_features(
        follow_prediction.build_weighted_follows(edges), events, "a % 5 = 0"
    )
    rescored_df = classifier.score_with_saved_model(
        features_df, follow_prediction.FEATURES, str(tmp_path / "model")
    )
    assert_same_rows(rescored_df.select(scored.rows.columns), rows)
