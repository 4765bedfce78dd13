"""Influence metrics beyond plain PageRank: topic-sensitive PageRank, HITS and a comparison report."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.packed import downcast_counts, concat_ranges, sum_by_pair
from edgeflow.operators.cycle_search import CycleSearch
from edgeflow.operators.edges import (
    drop_null_endpoints,
    repartition_by_pair,
    compute_degrees,
    follows,
)
from edgeflow.operators.pagerank import DAMPING, ITERATIONS, RankGraph, pagerank
from edgeflow.operators.pages import DUMMY_PAGE
from edgeflow.plans.blocks import BlockPartitionedGraph, keep, transform, unpack_blocks
from edgeflow.plans.links import PartitionedEdges, advance
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

# Scores grow by at most a factor of the link count per iteration, so normalization can be skipped
# for a few iterations without risking overflow.
ITERATIONS_PER_SCALING = 3
# Approximate number of per-topic rank contributions that a task sends in one batch.
NORMALIZATION_INTERVAL = 2**20


def topic_pagerank(
    edges: DataFrame,
    topic_accounts: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute topic-sensitive PageRank, sending teleport and dangling mass only to each topic's accounts.

    All topics are computed together as sparse (account, topic, rank) arrays, partitioned into blocks of
    accounts. The driver collects one value per topic and iteration: the total rank of dangling accounts.
    """
    graph = keep(follows(repartition_by_pair(edges)))
    members = materialize(
        topic_accounts.selectExpr("topic", "bigint(user_id) AS id").distinct()
    )
    topic_weights = materialize(
        members.frame.groupBy("topic").agg(
            F.expr("1 / count(1) AS jump"), F.expr("0 AS everyone")
        )
    )
    topics = materialize(
        add_row_numbers(topic_weights, ["everyone"], ["topic"]).selectExpr(
            "topic", "position - 1 AS number", "jump"
        )
    )
    seeds = (
        attach(members, topics)
        .where("id IS NOT NULL")
        .selectExpr("id", "0L", "number", "jump")
    )
    accounts = keep(
        compute_degrees(graph.frame, topic_accounts).select("id", "out_degree")
    )

    def build_state(block_data, node_idx, topic_ids, ranks):
        """Build a block's state, with per-topic dangling mass first, and its outgoing rank per followee."""
        out_degrees = block_data[0][node_idx]
        is_dangling = out_degrees == 0
        has_out_edges = out_degrees > 0
        dangling = sum_by_pair(
            topic_ids[is_dangling], topic_ids[is_dangling], ranks[is_dangling]
        )[1:]
        counts = downcast_counts(
            np.bincount(node_idx[has_out_edges], minlength=len(block_data[0]))
        )
        return (
            (*dangling, *block_data),
            (
                counts,
                downcast_counts(topic_ids[has_out_edges]),
                ranks[has_out_edges] / out_degrees[has_out_edges],
            ),
            0,
        )

    def init_state(entries):
        ids, out_degrees, topic_ids, teleport_probs = entries
        is_seed = teleport_probs > 0
        block_data = (
            downcast_counts(out_degrees[~is_seed]),
            np.searchsorted(ids[~is_seed], ids[is_seed]),
            topic_ids[is_seed],
            teleport_probs[is_seed],
        )
        return build_state(block_data, *block_data[1:])

    def send_contributions(links, outgoing):
        (src_idx, dst_idx), (counts, topic_ids, contributions) = links, outgoing
        offsets = np.cumsum(counts, dtype=np.int64) - counts
        lengths = counts[src_idx].astype(np.int64)
        for batch in np.array_split(
            np.flatnonzero(lengths), 1 + lengths.sum() // NORMALIZATION_INTERVAL
        ):
            entries = concat_ranges(offsets[src_idx[batch]], lengths[batch])
            yield sum_by_pair(
                np.repeat(dst_idx[batch], lengths[batch]),
                topic_ids[entries],
                contributions[entries],
            )

    def aggregate_ranks(block_data, messages, restart_mass):
        _, node_idx, topic_ids, teleport_probs = block_data
        damped_messages = ((*message[:2], damping * message[2]) for message in messages)
        return sum_by_pair(
            *map(
                np.concatenate,
                zip(
                    (node_idx, topic_ids, teleport_probs * restart_mass[topic_ids]),
                    *damped_messages,
                ),
            )
        )

    def make_update_fn(restart_mass):
        return lambda state, messages: build_state(
            state[2:], *aggregate_ranks(state[2:], messages, restart_mass)
        )

    def finalize_ranks(nodes, state, messages=()):
        node_idx, topic_ids, ranks = aggregate_ranks(state[2:], messages, restart_mass)
        return (nodes[0][node_idx], topic_ids, ranks), None, 0

    with BlockPartitionedGraph(graph, accounts.select("id")) as blocks:
        entries = blocks.pack(
            accounts.frame.selectExpr("*", "0L AS number", "0D AS jump").union(seeds)
        )
        state, restart_mass, messages_df = (
            keep(transform(entries, init_state), graph, accounts),
            np.ones(topics.rows),
            None,
        )
        for _ in range(iterations):
            if messages_df is not None:
                state = keep(
                    blocks.combine(
                        make_update_fn(restart_mass), state.frame, letters=messages_df
                    ),
                    state,
                )
            dangling = (
                unpack_blocks(state.frame, "number BIGINT, mass DOUBLE")
                .groupBy("number")
                .sum("mass")
                .toArrow()
            )
            restart_mass, messages_df = np.full(topics.rows, 1 - damping), blocks.send(
                state.frame, send_contributions
            )
            restart_mass[dangling[0].to_numpy()] += damping * dangling[1].to_numpy()
        final_blocks = blocks.combine(
            finalize_ranks, blocks.nodes, state.frame, letters=messages_df
        )
        ranks = keep(
            unpack_blocks(
                final_blocks, "user_id BIGINT, number BIGINT, page_rank DOUBLE"
            ).where("page_rank > 0"),
            state,
        )
    return attach(ranks, topics).select("topic", "user_id", "page_rank")


def hubs_and_authorities(
    page_links: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute Kleinberg's HITS `hub` and `authority` scores per page, each normalized to sum to 1."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    graph = materialize(
        follows(page_links).where(f"src <> {DUMMY_PAGE} AND dst <> {DUMMY_PAGE}")
    )
    pages = materialize(
        graph.frame.selectExpr("explode(array(src, dst)) AS id").distinct()
    )

    def propagate_scores(
        links: PartitionedEdges, scores: MaterializedTable
    ) -> MaterializedTable:
        return pages.view(
            links.send(scores)
            .groupBy(F.expr("dst AS id"))
            .agg(F.expr("sum(score) AS score"))
        )

    def normalize(scores: MaterializedTable) -> MaterializedTable:
        return scores.select("id", f"score / {scores.metrics['total']!r}D AS score")

    metrics = {"total": "coalesce(sum(score), 1D)"}
    hubs = checkpoint = pages.select("id", "1D AS score")
    with PartitionedEdges(graph) as forward, PartitionedEdges(
        graph.select("dst AS src", "src AS dst")
    ) as backward:
        for iteration in range(1, iterations):
            hubs = propagate_scores(backward, propagate_scores(forward, hubs))
            if iteration % ITERATIONS_PER_SCALING == 0:
                checkpoint = advance(checkpoint, hubs.frame, **metrics)
                hubs = normalize(checkpoint)
        authorities = normalize(
            advance(checkpoint, propagate_scores(forward, hubs).frame, **metrics)
        )
        hubs = normalize(
            materialize(propagate_scores(backward, authorities).frame, **metrics)
        )
    return (
        hubs.frame.toDF("page", "hub")
        .join(authorities.frame.toDF("page", "authority"), "page", "full")
        .fillna(0.0)
    )


def influence_report(edges: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` accounts by PageRank with their follower count, follower rank and cycle count.

    Every cycle through an account uses one of its outgoing edges, so the cycle search starts only from
    the outgoing edges of the top accounts.
    """
    rank_graph = RankGraph.of_follows(
        drop_null_endpoints(edges).where("src <> dst"), repeats=False
    )
    top_accounts = materialize(
        pagerank(rank_graph).ranks("id").orderBy(F.desc("page_rank"), "id").limit(limit)
    )
    graph = rank_graph.links.where("NOT dangles").select("src", "dst")
    follower_counts = materialize(
        graph.frame.groupBy(F.expr("dst AS id")).agg(F.expr("count(1) AS followers"))
    )
    # The unpartitioned window has one row per distinct follower count: at most about sqrt(2m) for m edges.
    follower_ranks = (
        follower_counts.frame.groupBy("followers")
        .count()
        .union(graph.spark.sql("SELECT 0L, 0L"))
        .selectExpr(
            "followers",
            "1 + sum(count) OVER (ORDER BY followers DESC) - count AS follower_place",
        )
    )
    probe_edges = materialize(
        attach(graph, top_accounts.select("id AS src"), how="semi")
    )
    closing_accounts = CycleSearch.around(graph, probe_edges).closing_accounts(
        probe_edges
    )
    return (
        top_accounts.frame.join(
            follower_counts.frame.join(top_accounts.build_side(), "id", "semi"),
            "id",
            "left",
        )
        .fillna(0, "followers")
        .join(follower_ranks, "followers")
        .join(
            closing_accounts.groupBy(F.expr("src AS id")).agg(
                F.expr("count(1) AS cycles")
            ),
            "id",
            "left",
        )
        .selectExpr(
            "id AS user_id",
            "page_rank",
            "followers",
            "follower_place",
            "coalesce(cycles, 0) AS cycles",
        )
    )
