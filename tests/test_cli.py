"""Tests for the command-line interface. The malformed line is synthetic test data."""

import json

import pytest

from edgeflow import cli
from tests.helpers import write_text_files


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out


def test_job_prints_json_report(spark, tmp_path, capsys):
    source = write_text_files(tmp_path, "1,2\n2,3\n3,1\n")
    assert (
        cli.main(
            ["count-triangles", source, "--max-id", "3", "--inclusive", "--strict"]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["triangles"] == 3


def test_invalid_input_returns_error_code_and_message(spark, tmp_path, capsys):
    assert (
        cli.main(["count-paths", write_text_files(tmp_path, "1;2\n"), "--strict"]) == 1
    )
    assert "1;2" in capsys.readouterr().err


def test_stream_processes_available_files(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "stream-word-counts",
                write_text_files(tmp_path / "in", "a b\n"),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"last_batch": 0}


def test_query_writes_result_as_parquet(spark, datasets, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "top_followed",
                datasets["supplied"].folder,
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100
