"""Check that estimates stay within their error bounds and that models perform well on held-out data."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from edgeflow.queries.changes import EDGE_TABLE_MERGE_SQL
from tests import brute_force
from tests.helpers import query, to_tuples

ACCURACY_DATASETS = ("larger", "odd", "empty")


@query("follower_sample", ACCURACY_DATASETS)
def test_follower_sample_has_expected_size_and_is_unbiased(result, tables):
    followers = {
        account: sorted(ids)
        for account, ids in brute_force.predecessors(tables.follows()).items()
    }
    sampled_rows = to_tuples(result)
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row[0] for row in sampled_rows) == {
        account: min(len(ids), 20) for account, ids in followers.items()
    }
    quantiles = []
    for account, follower, weight in sampled_rows:
        assert follower in followers[account]
        assert weight == max(len(followers[account]) / 20, 1)
        if weight > 1:
            quantiles.append(
                (followers[account].index(follower) + 0.5) / len(followers[account])
            )
    assert abs(sum(quantiles) - len(quantiles) / 2) <= math.sqrt(len(quantiles))
