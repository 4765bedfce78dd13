"""Backtest follow recommendations against later follow events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators import two_hop
from edgeflow.operators.edges import drop_null_endpoints, compute_degrees
from edgeflow.operators.events import IS_FOLLOW
from edgeflow.plans import sizing
from edgeflow.plans.ordering import add_row_numbers, top_n_per_group
from edgeflow.plans.parcels import find_new_pairs, count_pairs
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach


def backtest_recommendations(
    edges: DataFrame, events: DataFrame, limit: int
) -> DataFrame:
    """Evaluate top-k recommendations for each k up to `limit`, over users with at least one new follow.

    The "two_step" `method` uses `two_hop.recommendations`; "popular" recommends the most-followed
    accounts. Each row reports the number of `suggestions`, `hits` and `users_hit`, and the
    `mean_recall`, which is null if there are no users.
    """
    graph = count_pairs(drop_null_endpoints(edges).where("src <> dst")).select(
        "src", "dst"
    )
    follow_events = drop_null_endpoints(events.where(IS_FOLLOW))
    new_follows = find_new_pairs(
        MaterializedTable(follow_events, follow_events.count()), graph
    ).select("src AS user_id", "dst AS candidate_id")
    users = materialize(
        new_follows.frame.groupBy("user_id").agg(F.expr("count(1) AS new_follows"))
    )
    recommendations_by_method = {
        "two_step": two_hop.recommendations(graph.frame, limit, users.frame),
        "popular": recommend_most_followed(graph, users.select("user_id"), limit),
    }
    columns = ("user_id", "candidate_id", "place")
    labeled_dfs = [
        df.selectExpr(f"'{name}' AS method", *columns)
        for name, df in recommendations_by_method.items()
    ]
    # Null out the user id of misses so they aggregate to one row per method and rank; only hits are shuffled again.
    metrics_by_rank = (
        DataFrame.union(*labeled_dfs)
        .join(
            new_follows.view(attach(new_follows, users)).build_side(),
            ["user_id", "candidate_id"],
            "left",
        )
        .groupBy(
            "method",
            "place",
            "new_follows",
            F.expr("IF(new_follows > 0, user_id, NULL) AS hit"),
        )
        .count()
        .selectExpr("*", "min(place) OVER (PARTITION BY hit, method) AS first_hit")
        .groupBy("method", "place")
        .agg(
            F.expr("sum(count) AS suggestions"),
            F.expr("count(hit) AS hits"),
            F.expr("count_if(hit IS NOT NULL AND place = first_hit) AS users_hit"),
            F.expr("sum(coalesce(1 / new_follows, 0)) AS recall"),
        )
    )
    method_literals = ", ".join(f"'{name}'" for name in recommendations_by_method)
    zero_rows = graph.spark.sql(
        f"SELECT explode(array({method_literals})), 1, 0L, 0L, 0L, 0D"
    )
    totals = [F.sum(name).alias(name) for name in ("suggestions", "hits", "users_hit")]
    return (
        metrics_by_rank.union(zero_rows)
        .selectExpr("*", f"explode(sequence(place, {limit:d})) AS k")
        .groupBy("method", "k")
        .agg(*totals, F.expr(f"try_divide(sum(recall), {users.rows}) AS mean_recall"))
    )


def recommend_most_followed(
    graph: MaterializedTable, users: MaterializedTable, limit: int
) -> DataFrame:
    """Return the `limit` most-followed other accounts that each `user_id` does not follow, ranked by `place`."""
    degrees = materialize(compute_degrees(graph.frame))
    candidates = degrees.where("in_degree > 0").select(
        "id AS candidate_id", "in_degree", "0 AS everyone"
    )
    ranking = materialize(
        add_row_numbers(candidates, ["everyone"], [F.desc("in_degree"), "candidate_id"])
    )

    # In the worst case, the user and all of their followees must be skipped in the ranking.
    user_degrees = attach(
        users, degrees.select("id AS user_id", "out_degree"), how="left"
    )
    depth_expr = f"coalesce(out_degree, 0) + {limit + 1} AS depth"
    metrics = {
        "places": "coalesce(sum(depth), 0)",
        "deepest": "coalesce(max(depth), 0)",
    }
    depths = materialize(user_degrees.selectExpr("user_id", depth_expr), **metrics)
    max_depth = min(depths.metrics["deepest"], ranking.rows)
    top_accounts = ranking.where(f"position <= {max_depth}", rows=max_depth).select(
        "position", "candidate_id"
    )

    # Explode rank ranges only after repartitioning by user, which co-locates them with the user's excluded ranks.
    excluded_pairs = graph.frame.toDF("user_id", "candidate_id").union(
        users.frame.select("user_id", "user_id")
    )
    excluded_ranks = attach(
        MaterializedTable(excluded_pairs, graph.rows + users.rows), top_accounts
    )
    rank_ranges = depths.frame.selectExpr(
        "user_id", "1L AS start", "depth", "false AS passed"
    )
    eligible_ranks = (
        rank_ranges.union(
            excluded_ranks.selectExpr("user_id", "position", "position", "true")
        )
        .repartition(
            sizing.choose_in_memory_partitions(
                graph.spark, depths.metrics["places"] + graph.rows
            ),
            "user_id",
        )
        .selectExpr("user_id", "passed", "explode(sequence(start, depth)) AS position")
        .groupBy("user_id", "position")
        .agg(F.expr("bool_or(passed) AS passed"))
        .where("NOT passed")
    )
    top_ranks = top_n_per_group(
        eligible_ranks.drop("passed"), ["user_id"], ["position"], limit
    )
    return attach(
        (
            MaterializedTable(top_ranks, limit * users.rows)
            if top_accounts.fits_broadcast
            else materialize(top_ranks)
        ),
        top_accounts,
    )
