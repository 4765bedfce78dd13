"""Compare exact queries that cannot be expressed in SQL against brute-force reference implementations."""

from edgeflow.queries.shared_sql import CRAWL_CTES
from tests import brute_force
from tests.helpers import assert_same_rows, query


@query("pagerank_converged")
def test_converged_pagerank_matches_reference_within_tolerance(result, tables):
    expected = brute_force.solve_pagerank(tables.rows(f"WITH {CRAWL_CTES} FROM links"))
    assert_same_rows(result, expected.items(), tolerance=0.001)
