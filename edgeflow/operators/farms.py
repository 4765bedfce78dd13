"""Detect follower farms by finding accounts with near-duplicate followee sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.sets import set_fingerprint
from edgeflow.operators.edges import follows
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach, many_to_many_join


def find_similar_follow_lists(
    edges: DataFrame, min_jaccard: float = 0.8, min_followees: int = 10
) -> DataFrame:
    """Return all pairs user_a < user_b whose followee sets have an exact `jaccard` of at least `min_jaccard`.

    Identical lists are deduplicated first, and only the pairs from `generate_candidate_pairs` are compared.
    """
    graph = materialize(follows(edges))
    accounts = materialize(
        graph.frame.groupBy("src")
        .agg(F.expr("count(1) AS size"), set_fingerprint("dst").alias("list"))
        .where(f"size >= {min_followees:d}")
    )
    distinct_lists = materialize(
        accounts.frame.groupBy("list", "size").agg(F.expr("min(src) AS owner"))
    )
    entries = materialize(
        attach(
            graph.select("src AS owner", "dst"), distinct_lists.select("owner", "size")
        )
    )

    similar_pairs = _find_similar_pairs(entries, min_jaccard)
    matches = materialize(
        similar_pairs.union(distinct_lists.frame.selectExpr("owner", "owner", "1D"))
    )
    owner_accounts = materialize(
        attach(accounts, distinct_lists).select("owner", "src")
    )
    left_expanded = materialize(
        many_to_many_join(matches, owner_accounts.select("owner AS a", "src AS first"))
    )
    return (
        many_to_many_join(
            left_expanded, owner_accounts.select("owner AS b", "src AS second")
        )
        .where("a <> b OR first < second")
        .selectExpr(
            "least(first, second) AS user_a",
            "greatest(first, second) AS user_b",
            "jaccard",
        )
    )


def generate_candidate_pairs(
    entries: MaterializedTable, min_jaccard: float
) -> DataFrame:
    """Return candidate owner pairs a < b, with `a_size` and `b_size`, from list entries (owner, dst, size).

    Uses prefix and positional filtering (Xiao et al., 2008). With each list sorted rarest followee first,
    similar lists must share a prefix entry, early enough for the remainder to reach the required overlap.
    There are no false negatives, and popular followees alone never produce a candidate.
    """
    # Lower the threshold slightly so that rounding cannot drop a pair exactly at the threshold.
    threshold_sql = f"{min_jaccard - 1e-9!r}D"
    frequencies = materialize(
        entries.frame.groupBy("dst").agg(F.expr("count(1) AS fame"))
    )
    numbered = add_row_numbers(
        materialize(attach(entries, frequencies)), ["owner"], ["fame", "dst"]
    )
    shared_entries = numbered.where("fame > 1").selectExpr(
        "dst", "owner", "size", "size - position + 1 AS rest"
    )
    prefixes = materialize(shared_entries.where(f"rest >= {threshold_sql} * size"))
    return (
        many_to_many_join(
            prefixes.select("dst", "owner AS a", "size AS a_size", "rest AS a_rest"),
            prefixes.select("dst", "owner AS b", "size AS b_size", "rest AS b_rest"),
        )
        .where(
            f"a < b AND least(a_rest, b_rest) / (a_size + b_size - least(a_rest, b_rest)) >= {threshold_sql}"
        )
        .select("a", "b", "a_size", "b_size")
        .distinct()
    )


def _find_similar_pairs(entries: MaterializedTable, min_jaccard: float) -> DataFrame:
    """Return owner pairs a < b of distinct lists with a Jaccard similarity of at least `min_jaccard`."""
    candidates = materialize(
        generate_candidate_pairs(entries, min_jaccard),
        entries="coalesce(sum(a_size), 0)",
    )
    # Count the intersection with joins so that no list has to fit in a single row.
    left_entries = materialize(
        many_to_many_join(
            candidates,
            entries.select("owner AS a", "dst"),
            pairs=candidates.metrics["entries"],
        )
    )
    return (
        attach(left_entries, entries.select("owner AS b", "dst"))
        .groupBy("a", "b", "a_size", "b_size")
        .count()
        .selectExpr("a", "b", "count / (a_size + b_size - count) AS jaccard")
        .where(f"jaccard >= {min_jaccard!r}D")
    )
