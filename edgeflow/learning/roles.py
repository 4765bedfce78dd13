"""Cluster accounts into roles, such as celebrities, fans and mutual friends."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.triangles import UndirectedGraph
from edgeflow.plans.scratch import materialize

COUNT_COLUMNS = ("followers", "followees", "mutuals")


def cluster_roles(
    edges: DataFrame, centroids_path: str, num_roles: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each account a `cluster_no` using k-means on its log-scaled follower, followee and mutual counts.

    Most accounts share their counts with many others, so the model is fitted to the distinct points,
    weighted by their number of accounts. Cluster centroids and sizes are written to `centroids_path`.
    """
    feature_vector = array_to_vector(
        F.array(*(F.log1p(name) for name in COUNT_COLUMNS))
    ).alias("features")
    accounts = UndirectedGraph(edges).accounts.frame.selectExpr(
        "id AS user_id", *COUNT_COLUMNS
    )
    points = materialize(
        accounts.groupBy(*COUNT_COLUMNS).count().orderBy(*COUNT_COLUMNS)
    )
    kmeans = KMeans(k=num_roles, weightCol="count", seed=seed, maxIter=50, tol=1e-3)
    model = (
        kmeans.fit(points.frame.select("count", feature_vector))
        if points.rows
        else None
    )

    def assign_clusters(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("cluster_no", F.lit(0))
        return (
            model.transform(df.select("*", feature_vector))
            .drop("features")
            .withColumnRenamed("prediction", "cluster_no")
        )

    centroids = (
        assign_clusters(points.frame)
        .groupBy("cluster_no")
        .agg(
            F.expr("sum(count) AS accounts"),
            *(
                F.expr(f"sum(count * log1p({name})) / sum(count) AS log_{name}")
                for name in COUNT_COLUMNS
            ),
        )
    )
    centroids.write.parquet(centroids_path)
    return assign_clusters(accounts)
