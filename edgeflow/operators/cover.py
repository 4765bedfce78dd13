"""Greedy maximum coverage: select a few accounts that together reach the most distinct followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.edges import follows
from edgeflow.plans.links import advance
from edgeflow.plans.metrics import create_report_df
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

# Each candidate in a pass takes one bit of a signed 64-bit mask.
MAX_CANDIDATES = 63

_COVERAGE_SCHEMA = "place INT, user_id BIGINT, followers BIGINT, newly_reached BIGINT, total_reached BIGINT"


def greedy_max_coverage(
    edges: DataFrame, max_picks: int, contenders: int = MAX_CANDIDATES
) -> DataFrame:
    """Greedily select up to `max_picks` accounts by uncovered follower count, breaking ties by smallest id.

    Marginal gains never increase, so one pass over the graph can yield many picks: the top `contenders`
    accounts are selected from for as long as the best of them beats the best excluded account.
    """
    graph = materialize(follows(edges))
    uncovered, gains = graph.view(graph.frame), {}
    while len(gains) < max_picks and uncovered.rows:
        top_accounts = (
            uncovered.frame.groupBy("dst")
            .count()
            .orderBy(F.desc("count"), "dst")
            .take(contenders + 1)
        )
        threshold = (
            (top_accounts[-1]["count"], -top_accounts[-1].dst)
            if len(top_accounts) > contenders
            else (1, -(2**63))
        )
        selected = _select_greedy_picks(
            uncovered,
            [row.dst for row in top_accounts[:contenders]],
            threshold,
            max_picks - len(gains),
        )
        gains |= selected
        if len(gains) < max_picks:
            covered = materialize(
                uncovered.frame.where(F.col("dst").isin(*selected))
                .select("src")
                .distinct()
            )
            uncovered = advance(uncovered, attach(uncovered, covered, how="anti"))

    follower_counts = dict(
        graph.frame.where(F.col("dst").isin(list(gains)))
        .groupBy("dst")
        .count()
        .take(max_picks)
    )
    rows, total = [], 0
    for rank, (account, gain) in enumerate(gains.items(), start=1):
        total += gain
        metrics = {
            "followers": follower_counts[account],
            "newly_reached": gain,
            "total_reached": total,
        }
        rows.append({"place": rank, "user_id": account, **metrics})
    return create_report_df(edges.sparkSession, rows, _COVERAGE_SCHEMA)


def _select_greedy_picks(
    graph: MaterializedTable,
    candidates: list[int],
    threshold: tuple[int, int],
    max_picks: int,
) -> dict[int, int]:
    """Select from `candidates` while (gain, -id) exceeds `threshold`, using follower counts per followee bitmask."""
    bit = (
        F.array_position(
            F.array(*(F.lit(account).cast("long") for account in candidates)),
            F.col("dst"),
        )
        - 1
    )
    follower_bits = graph.frame.where(F.col("dst").isin(candidates)).select(
        "src", bit.cast("int").alias("bit")
    )
    mask_counts = materialize(
        follower_bits.groupBy("src")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy("bits")
        .count()
    )
    gains_sql = ", ".join(
        f"coalesce(sum(count * getbit(bits, {bit})), 0)"
        for bit in range(len(candidates))
    )
    selected, selected_mask = {}, 0
    while len(selected) < max_picks:
        gains = (
            mask_counts.frame.where(f"bits & {selected_mask}L = 0")
            .selectExpr(f"array({gains_sql})")
            .first()[0]
        )
        best = max(
            range(len(candidates)), key=lambda bit: (gains[bit], -candidates[bit])
        )
        if (gains[best], -candidates[best]) <= threshold:
            break
        selected[candidates[best]], selected_mask = (
            gains[best],
            selected_mask | 1 << best,
        )
    mask_counts.discard()
    return selected
