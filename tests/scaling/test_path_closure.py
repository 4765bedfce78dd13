"""Tests that closing edges are counted without shuffling one row per path."""

import gzip
from collections import Counter

from edgeflow.jobs.paths import export_path_closure
from edgeflow.operators.paths import list_paths, with_closing_edge_counts
from edgeflow.plans.metrics import describe_plan
from edgeflow.plans.scratch import materialize
from tests.helpers import frame, write_text_files, to_tuples


def count_expected_closures(edges):
    edge_counts = Counter(edges)
    paths = [
        (a, b, c)
        for a, b in edge_counts
        for middle, c in edge_counts
        if middle == b and a != c
    ]
    return Counter(
        {
            (a, b, c, edge_counts[c, a]): edge_counts[a, b] * edge_counts[b, c]
            for a, b, c in paths
        }
    )


def test_counts_closing_edges_without_per_path_shuffle(watched, hub_edges):
    edges = materialize(frame(watched, [*hub_edges[:-890], (None, 7)]))
    closure_df = with_closing_edge_counts(
        list_paths(edges.frame, distinct_ends=True), edges
    )
    assert "hashpartitioning(c#" not in describe_plan(closure_df)
    assert Counter(to_tuples(closure_df)) == count_expected_closures(hub_edges[:-890])


def test_paths_from_one_source_are_spread_across_partitions(watched):
    rows = [(0, 1), *((1, dst) for dst in range(2, 600)), (5, 0), (5, 0), (9, 0)]
    edges = materialize(frame(watched, rows))
    closure_df = with_closing_edge_counts(
        list_paths(edges.frame, distinct_ends=True), edges
    )
    actual = to_tuples(closure_df.selectExpr("*", "spark_partition_id()"))
    assert Counter(row[:4] for row in actual) == count_expected_closures(rows)
    assert max(Counter(row[4] for row in actual).values()) < len(actual) / 3


def test_gzip_export_contains_expected_lines(watched, edges, tmp_path):
    source = write_text_files(
        tmp_path / "in", "".join(f"{src},{dst}\n" for src, dst in edges)
    )
    report = export_path_closure(watched, source, str(tmp_path / "out"), gzip=True)
    text = b"".join(
        gzip.decompress(part.read_bytes()) for part in (tmp_path / "out").glob("part-*")
    ).decode()
    expected = count_expected_closures(edges)
    assert sorted(text.splitlines()) == sorted(
        ",".join(map(str, row)) for row in expected
    )
    assert (report["paths"], report["triangles"]) == (
        len(expected),
        sum(row[3] for row in expected),
    )
