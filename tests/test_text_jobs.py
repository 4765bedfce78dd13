"""Tests for the jobs that read and write directories of text files. The malformed lines are synthetic."""

import logging

import pytest

from edgeflow.jobs import counts, loads, paths
from edgeflow.plans.skew import JOIN_STRATEGIES
from edgeflow.sources.folders import FINISHED_MARKER, replacing
from edgeflow.sources.tables import write_text_folder
from edgeflow.sources.text import RejectedLinesError, read_lines
from tests.helpers import (
    assert_same_rows,
    frame,
    read_lines_by_file,
    read_output_lines,
    write_text_files,
)

# Includes a duplicate edge, a mutual follow, a self-loop and a cycle, so each counting mode gives a different result.
DIRTY_EDGES_CSV = "1,2\n1,2\n2,1\n2,2\n2,3\n3,1\n"
FOLLOWER_JOBS = [
    counts.count_followers_zero_filled,
    counts.count_followers_sorted,
    counts.export_follower_counts,
]


def test_zero_filled_counts_infer_record_type_from_field_count(spark, tmp_path):
    source = write_text_files(
        tmp_path / "in",
        "300\r\n5,100\r\n7\r\n",
        "100\n6,+0100,x\n400,9\n1,200\nid\n300\n",
    )
    report = counts.count_followers_zero_filled(spark, source, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["100,2", "200,1", "300,0"]
    assert (report["lines_read"], report["rejected_lines"], report["accounts"]) == (
        9,
        1,
        3,
    )
    assert_same_rows(
        spark.read.parquet(report["quarantine"]), [("missing_field", "id")]
    )


def test_sorted_outputs_preserve_order_with_multiple_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = write_text_files(
        tmp_path / "in",
        "".join(f"1,{account}\n" * (account % 7 + 1) for account in range(300)),
    )

    counts.count_followers_sorted(
        session, source, str(tmp_path / "by_count"), divisor=1
    )
    follower_counts = [
        int(line.strip("()").split(",")[1])
        for line in read_output_lines(tmp_path / "by_count")
    ]
    assert len(read_lines_by_file(tmp_path / "by_count")) > 1
    assert follower_counts == sorted(account % 7 + 1 for account in range(300))

    counts.count_followers_zero_filled(
        session, source, str(tmp_path / "by_id"), divisor=1
    )
    ids_by_file = [
        [int(line.split(",")[0]) for line in lines]
        for lines in read_lines_by_file(tmp_path / "by_id")
    ]
    assert len(ids_by_file) > 1
    assert all(ids == sorted(ids) for ids in ids_by_file)


def test_export_writes_both_formats_and_logs_query_plan(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "edgeflow"):
        counts.export_follower_counts(
            spark,
            write_text_files(tmp_path / "in", "1,700\n2,0700\n"),
            str(tmp_path / "out"),
        )
    assert (
        read_output_lines(tmp_path / "out/pairs"),
        read_output_lines(tmp_path / "out/rows"),
    ) == (["(700,2)"], ["[700,2]"])
    assert "HashAggregate" in caplog.text


def test_word_count_drops_only_trailing_empty_tokens(spark, tmp_path):
    counts.count_words(
        spark,
        write_text_files(tmp_path / "in", " a  b  \n\n   \na,é\n"),
        str(tmp_path / "out"),
    )
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "(,3)",
        "(a,1)",
        "(a,é,1)",
        "(b,1)",
    ]


def test_read_lines_supports_custom_line_separator(spark, tmp_path):
    assert_same_rows(
        read_lines(spark, write_text_files(tmp_path, "1,2|3,4"), line_separator="|"),
        [("1,2",), ("3,4",)],
    )


@pytest.mark.parametrize(
    "job",
    [
        *FOLLOWER_JOBS,
        paths.export_paths,
        paths.export_path_closure,
        loads.load_edge_files,
    ],
)
def test_jobs_support_custom_line_separator(spark, tmp_path, job):
    source = write_text_files(tmp_path / "in", "1,100/n100,3")
    assert (
        job(spark, source, str(tmp_path / "out"), strict=True, separator="/n")[
            "lines_read"
        ]
        == 2
    )


def test_staging_preserves_byte_order_mark_on_first_line(spark):
    lines = [("\ufeff1,2",)] * 4
    assert_same_rows(
        read_lines(
            spark, write_text_folder(frame(spark, lines, "line STRING").repartition(2))
        ),
        lines,
    )


def test_path_exports_support_distinct_endpoints_and_exclusive_max_id(spark, tmp_path):
    source = write_text_files(tmp_path / "in", DIRTY_EDGES_CSV)
    output = str(tmp_path / "listed")
    paths.export_paths(
        spark, source, output, max_id=3, inclusive=False, distinct_ends=True
    )
    assert sorted(read_output_lines(output)) == ["1,2,2", "1,2,2", "2,2,1"]
    triangle_report = paths.export_triangles(
        spark,
        source,
        str(tmp_path / "open"),
        str(tmp_path / "shut"),
        distinct_ends=True,
    )
    closure_report = paths.export_path_closure(spark, source, str(tmp_path / "closure"))
    assert (
        (triangle_report["paths"], triangle_report["triangles"])
        == (closure_report["paths"], closure_report["triangles"])
        == (9, 10)
    )


def test_count_paths_quarantines_malformed_lines_including_duplicates(spark, tmp_path):
    report = paths.count_paths(
        spark,
        write_text_files(tmp_path / "in", "x\n0,1\nx\n1,2\n"),
        str(tmp_path / "bad"),
    )
    assert (report["edges"], report["paths"]) == (2, 1)
    assert_same_rows(
        spark.read.parquet(report["quarantine"]), [("missing_field", "x")] * 2
    )


def test_failed_initial_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(OSError, match="stopped"), replacing(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise OSError("stopped")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [*FOLLOWER_JOBS, counts.count_words])
def test_raises_when_output_directory_exists(spark, tmp_path, job):
    output = write_text_files(tmp_path / "out", "keep me")
    with pytest.raises(FileExistsError):
        job(spark, write_text_files(tmp_path / "in", "1,100\n"), output)
    assert [path.read_text() for path in (tmp_path / "out").iterdir()] == ["keep me"]


@pytest.mark.parametrize(
    "job",
    [*FOLLOWER_JOBS, paths.export_paths, loads.load_edge_files, loads.load_graph_files],
)
def test_strict_mode_fails_before_writing_anything(spark, tmp_path, job):
    with pytest.raises(RejectedLinesError, match="1,x"):
        job(
            spark,
            write_text_files(tmp_path / "in", "1,x\n"),
            str(tmp_path / "out"),
            strict=True,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, 13),
        ({"distinct_ends": True}, 10),
        ({"repeats": "first_step"}, 9),
        ({"repeats": "none"}, 7),
        ({"max_id": 3}, 7),
        ({"max_id": 3, "inclusive": True}, 13),
    ],
)
def test_triangle_counting_modes(spark, tmp_path, options, expected):
    assert (
        paths.count_triangles(
            spark, write_text_files(tmp_path, DIRTY_EDGES_CSV), strict=True, **options
        )["triangles"]
        == expected
    )


def test_path_counting_modes(spark, tmp_path):
    source = write_text_files(tmp_path, DIRTY_EDGES_CSV)
    assert paths.count_paths(spark, source, strict=True)["paths"] == 14
    set_based_report = paths.count_paths_and_triangles(spark, source, strict=True)
    assert (set_based_report["paths"], set_based_report["triangles"]) == (12, 9)


def test_counts_do_not_overflow_32_bits(spark, tmp_path):
    source = write_text_files(tmp_path, "1,2\n2,3\n3,1\n" * 70_000)
    assert paths.count_paths(spark, source, strict=True)["paths"] == 3 * 70_000**2
    assert (
        paths.count_triangles(spark, source, strict=True)["triangles"] == 3 * 70_000**3
    )


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_all_join_strategies_produce_same_rows(spark, tmp_path, strategy):
    source = write_text_files(tmp_path / "in", DIRTY_EDGES_CSV)
    report = paths.export_triangles(
        spark,
        source,
        str(tmp_path / "paths"),
        str(tmp_path / "closed"),
        strategy=strategy,
    )
    assert (
        report["paths"],
        len(read_output_lines(tmp_path / "paths")),
        report["triangles"],
    ) == (14, 14, 13)
    duplicated_lines = ["1,2,3", "2,3,1", "3,1,2", "1,2,2", "2,2,1", "2,1,2"]
    assert sorted(read_output_lines(tmp_path / "closed")) == sorted(
        [*duplicated_lines, *duplicated_lines, "2,2,2"]
    )


def test_overwrite_replaces_rows_and_backs_up_previous_output(spark, tmp_path):
    source = write_text_files(tmp_path / "in", "1,2\n2,3\n3,4\n")
    output = str(tmp_path / "out")
    paths.export_paths(spark, source, output)
    assert paths.export_paths(spark, source, output, max_id=3)["paths"] == 1
    assert read_output_lines(output) == ["1,2,3"]
    assert [
        sorted(read_output_lines(backup_dir))
        for backup_dir in tmp_path.glob("out.replaced-*")
    ] == [["1,2,3", "2,3,4"]]


def test_completed_paths_output_is_reused_only_for_same_edges(spark, tmp_path):
    source = write_text_files(tmp_path / "in", DIRTY_EDGES_CSV)
    paths_dir = str(tmp_path / "paths")
    paths.export_triangles(spark, source, paths_dir, str(tmp_path / "first"))
    report = paths.export_triangles(spark, source, paths_dir, str(tmp_path / "second"))
    assert (report["reused"], report["paths"], report["triangles"]) == (
        ["paths"],
        14,
        13,
    )
    with pytest.raises(FileExistsError):
        paths.export_triangles(
            spark, source, paths_dir, str(tmp_path / "third"), max_id=2
        )


def test_incomplete_paths_output_is_not_reused(spark, tmp_path):
    incomplete_dir = write_text_files(tmp_path / "paths", "2,9,1\n")
    report = paths.export_triangles(
        spark,
        write_text_files(tmp_path / "in", DIRTY_EDGES_CSV),
        incomplete_dir,
        str(tmp_path / "closed"),
    )
    assert (report["reused"], report["triangles"]) == ([], 13)
    assert (tmp_path / "paths" / FINISHED_MARKER).exists()


def test_three_field_edge_line_is_not_parsed_as_path(spark, tmp_path):
    source = write_text_files(tmp_path / "in", "1,2,3\n3,1\n")
    report = paths.export_triangles(
        spark, source, str(tmp_path / "paths"), str(tmp_path / "closed")
    )
    assert (read_output_lines(tmp_path / "paths"), report["triangles"]) == (
        ["3,1,2"],
        0,
    )


def test_failed_load_preserves_previous_output(spark, tmp_path):
    output = str(tmp_path / "edges")
    dirty_source = write_text_files(tmp_path / "dirty", "3,4\n\n5\n")
    loads.load_edge_files(spark, write_text_files(tmp_path / "clean", "1,2\n"), output)
    with pytest.raises(RejectedLinesError):
        loads.load_edge_files(spark, dirty_source, output, strict=True)
    assert_same_rows(spark.read.parquet(output), [(1, 2)])

    report = loads.load_edge_files(spark, dirty_source, output)
    assert (report["lines_read"], report["loaded"], report["rejected_lines"]) == (
        3,
        1,
        2,
    )
    assert_same_rows(spark.read.parquet(output), [(3, 4)])
    assert_same_rows(
        spark.read.parquet(report["quarantine"]),
        [("empty", ""), ("missing_field", "5")],
    )


def test_graph_load_handles_crlf_and_formats_ranks_to_ten_decimals(spark, tmp_path):
    source = write_text_files(
        tmp_path / "in",
        "0 0 0\r\n7 8 1.0E-4\r\n7 8 1e-5\r\n8 9 0.00000000005\r\n9 0 2\r\n",
    )
    report = loads.load_graph_files(spark, source, str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out/text")) == [
        "0 0 0.0000000000",
        "7 8 0.0001000000",
        "8 9 0.0000000001",
    ]
    assert report["unknown_targets"] == 1
    assert_same_rows(spark.read.parquet(report["quarantine"]), [("bad_rank", "9 0 2")])
