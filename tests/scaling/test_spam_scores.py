"""Tests for the intermediate tables materialized during spam scoring."""

from edgeflow.learning.spam import score_accounts
from edgeflow.plans.scratch import temporary_tables
from edgeflow.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import frame


def test_retains_only_one_zstd_compressed_account_table(spark, edges, tmp_path):
    with temporary_tables() as scope:
        score_accounts(
            frame(spark, edges),
            frame(spark, [], SCHEMAS["account_labels"]),
            str(tmp_path / "model"),
        )
        assert [table.rows for table in scope.tables] == [len(brute_force.ends(edges))]
        assert all(
            file.endswith(".zstd.parquet")
            for file in scope.tables[0].frame.inputFiles()
        )
