"""Test that the CLI lists the corpus queries and writes their results."""

import json

import pytest

from edgeflow.llm.__main__ import QUERIES, main
from tests.helpers import to_tuples
from tests.llm import samples


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_writes_query_result_and_rejects_existing_output_dir(spark, tmp_path, capsys):
    output_dir = str(tmp_path / "counts")
    argv = [
        "token_counts",
        samples.write_data_dir(
            tmp_path, documents=samples.make_numbered_documents(["two words"])
        ),
        output_dir,
    ]
    main(argv)
    assert json.loads(capsys.readouterr().out) == {"rows": 1}
    with pytest.raises(SystemExit, match="2"):
        main(argv)
    assert to_tuples(spark.read.parquet(output_dir)) == [(0, 9, 2, False)]
