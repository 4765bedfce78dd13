"""Tests that follow-candidate features are computed within each user's task."""

import math
from collections import Counter, defaultdict

import numpy as np

from edgeflow.learning.follow_prediction import (
    FEATURES,
    build_candidate_features,
    build_weighted_follows,
)
from edgeflow.plans.metrics import describe_plan
from tests import brute_force
from tests.helpers import frame, to_tuples


def test_candidates_are_not_shuffled_and_aggregation_preserves_weights(
    watched, hub_edges
):
    edges = {(a, b) for a, b in hub_edges if a != b}
    successors = brute_force.successors(edges)
    in_degrees = Counter(b for _, b in edges)
    walks = defaultdict(list)
    for a, b in edges:
        for c in successors.get(b, ()):
            if a != c and (a, c) not in edges:
                walks[a, c].append(1 / len(successors[a]) / len(successors[b]))
    new_follows = set(sorted(walks)[::1000])

    def get_label_and_features(a, c):
        logs = (
            2 * math.log2(len(walks[a, c])),
            2 * math.log2(np.float32(sum(walks[a, c]))),
            math.log2(len(successors[a])),
        )
        return (
            (a, c) in new_follows,
            *map(math.floor, (*logs, math.log2(in_degrees[c]))),
            int((c, a) in edges),
        )

    events_df = frame(watched, new_follows).selectExpr("*", "'follow' AS kind")
    features_df = build_candidate_features(
        build_weighted_follows(frame(watched, hub_edges)),
        events_df,
        "true",
        folded="a % 5 <> 0",
    )
    assert "hashpartitioning" not in describe_plan(features_df)
    rows = to_tuples(
        features_df.select("user_id", "candidate_id", "weight", "followed", *FEATURES)
    )
    aggregated_weights = Counter()
    for row in rows:
        aggregated_weights[row[3:]] += row[2] if row[0] % 5 else 0
    expected_unaggregated = [
        (a, c, 1, *get_label_and_features(a, c)) for a, c in sorted(walks) if a % 5 == 0
    ]
    assert sorted(row for row in rows if row[0] % 5 == 0) == expected_unaggregated
    assert aggregated_weights == Counter(
        get_label_and_features(a, c) for a, c in walks if a % 5
    )
    assert len(rows) < len(walks) / 3
