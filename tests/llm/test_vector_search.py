"""Tests that bit-sliced vector search exactly matches brute-force dot-product ranking."""

import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeflow.llm import bit_slices, queries, vector_search
from edgeflow.llm.tables import SCHEMAS
from edgeflow.llm.vector_search import BitSlicedIndex
from edgeflow.plans.metrics import describe_plan
from edgeflow.sources.tables import table_path
from tests.helpers import assert_same_rows, frame
from tests.llm import samples


def run_reference_sql(data_dir: str):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "embeddings")).create_view("embeddings")
        return conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([1, 2, 300, 2**20]),
)
def test_bit_sliced_sums_and_top_k_match_numpy(seed, num_rows, num_dims, bound):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, bound, (num_rows, num_dims))
    weights = rng.integers(-bound, bound, (3, num_dims))
    eligible = rng.random((3, num_rows)) < 0.8
    scores = weights @ values.T
    sums = bit_slices.weighted_sums(bit_slices.build_bit_slices(values), weights)
    query_indices, row_indices = bit_slices.select_top_k_rows(
        sums, bit_slices.pack(eligible), 4
    )
    for query in range(3):
        assert (
            np.ptp(
                bit_slices.decode_sums(
                    sums, np.full(num_rows, query), np.arange(num_rows)
                )
                - scores[query]
            )
            == 0
        )
        top_k = sorted(
            np.flatnonzero(eligible[query]), key=lambda row: -scores[query, row]
        )[:4]
        assert row_indices[query_indices == query].tolist() == sorted(top_k)


def test_query_matches_reference_sql_without_cross_join(spark):
    actual = queries.nearest_vectors(spark, samples.get_test_data_dir("sf0.01"))
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert not any(
        operator in describe_plan(actual) for operator in ("Cartesian", "NestedLoop")
    )
    assert_same_rows(actual, run_reference_sql(samples.get_test_data_dir("sf0.01")))


def test_handles_edge_case_vectors_and_ties_across_tiles(
    crowded, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_search, "TILE_INDEX_BYTES", 1500)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 4)
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.choice([-0.5, 0.0, 0.25]) for _ in range(3)])
        for vec_id in range(-200, 400)
    ]
    rows += [
        (400, None),
        (450, [math.nan, 1.0]),
        (500, [None, 1.0]),
        (550, [math.inf]),
        (None, [9.0, 9.0, 9.0]),
    ]
    rows += [
        (600, []),
        (650, [2.0]),
        (700, [0.1, -0.1, 0.3, 70.0]),
        (701, [-1e-9] * 5),
        (650, [2.0]),
    ]
    df = samples.with_clashing_columns(
        frame(crowded, rows, SCHEMAS["embeddings"])
    ).repartition(5)
    actual = BitSlicedIndex(df).search(df.where("vec_id % 50 = 0"), 5)
    assert_same_rows(
        actual, run_reference_sql(samples.write_data_dir(tmp_path, embeddings=rows))
    )


def test_handles_fewer_candidates_than_limit_and_scores_near_64_bits(spark):
    rows = [(0, [2.0**23]), (1, [-(2.0**23)]), (2, [2.0**22]), (3, [1e30])]
    df = frame(spark, rows, SCHEMAS["embeddings"]).coalesce(1)
    actual = BitSlicedIndex(df).search(df.where("vec_id IN (0, 3)"), 5)
    assert_same_rows(actual, [(0, 1, 2, 2**61), (0, 2, 1, -(2**62))])


def test_rejects_non_positive_limit(spark):
    df = frame(spark, [], SCHEMAS["embeddings"])
    with pytest.raises(ValueError, match="limit"):
        BitSlicedIndex(df).search(df, 0)
