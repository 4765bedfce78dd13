"""Tests for PageRank convergence on a crawl graph with unevenly distributed ranks."""

import numpy as np
import pytest

from edgeflow.operators.pagerank import RankGraph, pagerank_until_converged
from tests.helpers import frame


def test_rounded_ranks_match_exact_solution_with_cycles_chains_and_dangling_nodes(
    watched,
):
    num_pages, damping, tolerance = 30, 0.5, 1e-3
    cycles = [(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 6)]
    chain = [(page, page + 1) for page in range(7, num_pages)]
    links = [*cycles, *chain, (9, 1), (9, 1), (12, 3), (15, 0), (20, 6)]
    result = pagerank_until_converged(
        RankGraph.of_crawl(frame(watched, links)), tolerance, damping=damping
    )

    weights = np.zeros((num_pages + 1, num_pages + 1))
    for src, dst in [*links, (num_pages, 0)]:
        weights[dst, src] += 1
    transition_matrix = (weights[1:, 1:] + weights[0, 1:] / num_pages) / weights[
        :, 1:
    ].sum(axis=0)
    exact = np.linalg.solve(
        np.eye(num_pages) - damping * transition_matrix,
        np.full(num_pages, (1 - damping) / num_pages),
    )
    assert dict(result.ranks("id").collect()) == pytest.approx(
        dict(enumerate(exact, start=1)), rel=tolerance
    )
