"""Find connected components by running union-find on each partition of the links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from edgeflow.llm import tasks
from edgeflow.plans import sizing
from edgeflow.plans.links import advance
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

LINK_SCHEMA = "id BIGINT, root BIGINT"
MAX_LINKS_PER_BATCH = 1_000_000


def resolve_component_roots(links: MaterializedTable) -> MaterializedTable:
    """Reduce links (id, root) with root < id to one row per id, with the smallest id in its component as root.

    The roots themselves have no output row. Each task runs union-find on its own links, then each
    local root is replaced by its parent to compress paths across partitions. This repeats until
    every id has exactly one root and no root has a parent. Links are partitioned by their larger
    endpoint, so a very large component is spread across all tasks.
    """
    while links.rows:
        num_partitions = sizing.choose_num_partitions(links.spark, links.rows)
        forest = materialize(
            tasks.map_partitions(
                links.frame.repartition(num_partitions, "id"),
                _union_partition_links,
                LINK_SCHEMA,
            )
        )
        if num_partitions == 1 and links.rows <= MAX_LINKS_PER_BATCH:
            return forest
        root_bounds = forest.frame.groupBy("id").agg(
            F.min("root").alias("above"), F.max("root").alias("other")
        )
        parents = materialize(root_bounds, forks="count_if(above <> other)")
        with_parents = attach(forest, parents.select("id AS root", "above"), how="left")
        updated_links = with_parents.selectExpr(
            "id", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
        ).distinct()
        compressed = advance(forest, updated_links, moves="count_if(moved)")
        parents.discard()
        links = compressed.select("id", "root")
        if not parents.metrics["forks"] and not compressed.metrics["moves"]:
            break
    return links


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the links (left, right)."""
    parents = np.arange(num_nodes)
    while len(left):
        left, right = np.maximum(parents[left], parents[right]), np.minimum(
            parents[left], parents[right]
        )
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, left, right)
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents


def _union_partition_links(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for table in tasks.coalesce_batches(batches, MAX_LINKS_PER_BATCH):
        ids, endpoints = np.unique(
            np.stack([table["id"].to_numpy(), table["root"].to_numpy()]),
            return_inverse=True,
        )
        roots = ids[find_roots(len(ids), *endpoints.reshape(2, -1))]
        yield [ids[roots != ids], roots[roots != ids]]
