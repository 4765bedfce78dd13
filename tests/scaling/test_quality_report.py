"""Tests that the quality report scales its partition count with input size."""

import re

from edgeflow.operators.audits import quality_report
from edgeflow.plans.metrics import describe_plan
from tests.helpers import frame, to_tuples


def test_duplicate_aggregation_uses_more_partitions_than_session_default(spark):
    edges_df = spark.range(3_200_000).selectExpr(
        "id % 1000 AS src", "nullif(id % 10, 9) AS dst"
    )
    report = quality_report(edges_df, frame(spark, [(-1,)], "user_id BIGINT"))
    assert re.search(r"hashpartitioning\(src#\w+, dst#\w+, 4\)", describe_plan(report))
    assert to_tuples(report) == [
        (3_200_000, 320_000, 28_800, 2_879_100, 2_880_000, 2_880_000, 1)
    ]
