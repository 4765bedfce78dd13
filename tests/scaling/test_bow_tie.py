"""Tests for bow-tie decomposition of a graph whose core contains most of the edges."""

import itertools

from edgeflow.operators import components
from edgeflow.plans.sizing import MIN_SALT_BUCKET_ROWS_SETTING
from tests import brute_force
from tests.helpers import assert_same_rows, frame


def test_core_edges_are_excluded_from_joins(spark, joined_rows):
    join_sizes = joined_rows(components)
    session = spark.newSession()
    session.conf.set(MIN_SALT_BUCKET_ROWS_SETTING, "200")
    non_core_edges = {(30, 1), (2, 31), (30, 32), (32, 31), (30, 33), (-5, -6)}
    edges = set(itertools.permutations(range(20), 2)) | non_core_edges
    assert_same_rows(
        components.bow_tie_decomposition(frame(session, [*edges, *non_core_edges])),
        brute_force.bow_tie(edges).items(),
    )
    assert max(join_sizes) < len(edges) / 10
