"""Build adjacency lists and sample them uniformly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.counts import follower_counts
from edgeflow.operators.edges import drop_null_endpoints, compute_degrees, follows
from edgeflow.operators.pages import DUMMY_PAGE, filter_crawled_links
from edgeflow.plans.ordering import add_row_numbers, top_n_per_group
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach


def following_sets(edges: DataFrame) -> DataFrame:
    """Return each account's distinct `followees` as a sorted array.

    Each row holds a complete list. If a list may be too large for a single row, use
    `following_chunks`, which returns the same lists in chunks.
    """
    return (
        drop_null_endpoints(edges)
        .groupBy(F.expr("src AS user_id"))
        .agg(F.expr("sort_array(collect_set(dst)) AS followees"))
        .selectExpr("*", "bigint(size(followees)) AS followee_count")
    )


def follower_chunks(edges: DataFrame, size: int) -> DataFrame:
    """Return each account's sorted, distinct followers in consecutive chunks of `size` ids."""
    return _collect_chunks(
        materialize(drop_null_endpoints(edges).distinct()), "dst", "src", size
    ).toDF("user_id", "chunk_no", "follower_ids")


def following_chunks(edges: DataFrame, size: int) -> DataFrame:
    """Return the lists from `following_sets` in consecutive chunks of `size` ids."""
    return _collect_chunks(
        materialize(drop_null_endpoints(edges).distinct()), "src", "dst", size
    ).toDF("user_id", "chunk_no", "followees")


def outlink_lists(page_links: DataFrame) -> DataFrame:
    """Return each page's sorted link `targets`, including duplicates, and a `dangling` flag.

    If a list may be too large for a single row, use `outlink_chunks`.
    """
    return (
        filter_crawled_links(page_links)
        .selectExpr(explode_rows_sql("page, target", "src, dst", "dst, NULL"))
        .where(f"page <> {DUMMY_PAGE}")
        .groupBy("page")
        .agg(
            F.expr("sort_array(collect_list(target)) AS targets"),
            F.expr("count(target) AS out_degree"),
            F.expr(f"count_if(target <> {DUMMY_PAGE}) = 0 AS dangling"),
        )
    )


def outlink_chunks(page_links: DataFrame, size: int) -> DataFrame:
    """Return the lists from `outlink_lists` in consecutive chunks of `size` ids. An empty list yields one empty chunk."""
    # A unique row id breaks ties, so even duplicates of a single link can be numbered across multiple tasks.
    links = materialize(
        filter_crawled_links(page_links).selectExpr(
            "src AS page", "dst", "monotonically_increasing_id() AS row"
        )
    )
    endpoints = links.frame.selectExpr(
        explode_rows_sql("page, target", "page, dst", "dst, NULL")
    ).where(f"page <> {DUMMY_PAGE}")
    pages = endpoints.groupBy("page").agg(
        F.expr("count(target) AS out_degree"),
        F.expr(f"count_if(target <> {DUMMY_PAGE}) = 0 AS dangling"),
    )
    chunks = _add_empty_chunks(
        _collect_chunks(links, "page", "dst", size, "row"), materialize(pages), "page"
    )
    return chunks.selectExpr(
        "page", "chunk_no", "ids AS targets", "out_degree", "dangling"
    )


def assign_dense_ids(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign a consecutive, 1-based `dense_id` to each `user_id` in `accounts` or `edges`, in ascending order."""
    all_accounts = materialize(
        compute_degrees(edges, accounts).selectExpr("id AS user_id", "0 AS everyone")
    )
    return add_row_numbers(all_accounts, ["everyone"], ["user_id"]).selectExpr(
        "user_id", "position AS dense_id"
    )


def dense_adjacency_lists(
    graph: MaterializedTable, id_mapping: MaterializedTable, size: int
) -> DataFrame:
    """Return chunks of dense `followees` ids for each account in `id_mapping`, or one empty chunk if it has none."""
    mapped_edges = attach(
        graph, id_mapping.select("user_id AS dst", "dense_id AS followee")
    )
    chunks = _collect_chunks(
        materialize(mapped_edges.selectExpr("src AS user_id", "followee")),
        "user_id",
        "followee",
        size,
    )
    return _add_empty_chunks(chunks, id_mapping, "user_id").selectExpr(
        "user_id", "dense_id", "chunk_no", "ids AS followees"
    )


def follower_sample(edges: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to `size` followers of each account, uniformly and without replacement.

    The followers with the smallest hashes are selected, so the sample does not depend on row order.
    `weight` is the number of followers that each sampled follower represents.
    """
    graph = materialize(follows(edges))
    sampled_edges = top_n_per_group(
        graph.frame, ["dst"], [F.xxhash64(F.lit(seed), "dst", "src"), "src"], size
    )
    return (
        sampled_edges.selectExpr("dst AS user_id", "src AS follower_id")
        .join(follower_counts(graph.frame), "user_id")
        .selectExpr(
            "user_id",
            "follower_id",
            f"followers / least(followers, {size:d}) AS weight",
        )
    )


def _collect_chunks(
    pairs: MaterializedTable,
    key_col: str,
    value_col: str,
    size: int,
    *tie_breakers: str,
) -> DataFrame:
    """Collect each key's sorted values into `ids` arrays of up to `size` elements, with a 0-based `chunk_no`."""
    if size < 1:
        raise ValueError(f"a chunk must hold at least one id, not {size}")
    numbered = add_row_numbers(pairs, [key_col], [value_col, *tie_breakers])
    chunk_no = F.expr(f"(position - 1) DIV {size:d} AS chunk_no")
    return numbered.groupBy(key_col, chunk_no).agg(
        F.expr(f"sort_array(collect_list({value_col})) AS ids")
    )


def _add_empty_chunks(
    chunks: DataFrame, nodes: MaterializedTable, key_col: str
) -> DataFrame:
    """Join the chunks to `nodes`, and add an empty first chunk for each node that has none."""
    chunk_table = materialize(chunks)
    unmatched_nodes = nodes.frame.join(
        chunk_table.frame.where("chunk_no = 0"), key_col, "anti"
    )
    return attach(chunk_table, nodes).unionByName(
        unmatched_nodes.selectExpr("*", "0L AS chunk_no", "array() AS ids")
    )
