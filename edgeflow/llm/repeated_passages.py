"""Exact substring deduplication with suffix arrays.

A corpus-wide suffix array would not fit in memory, and it is not needed: equal windows have equal
anchors (minimizers, see `stretches`), so each batch of anchors gets its own small suffix array.

1. Shuffle only positions and hashes at first. A segment whose anchor occurs once cannot repeat.
2. Group identical segments into a variant and keep at most two representative copies. A passage
   that appears in a million documents is therefore sorted only twice.
3. Fetch the bytes of those segments and build suffix arrays, grouped by anchor. Adjacent suffixes
   with a long enough common prefix identify repeats, which are propagated to all copies of the variant.
4. Recursively split skewed anchors (too many variants for one task, such as the edge of a common
   footer) using longer anchors. In the base case, the anchor is the whole window and has one variant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import arrays, tasks
from edgeflow.llm.rows import (
    ROW_KEY,
    row_key_columns,
    row_join_condition,
    bloom_prefilter,
)
from edgeflow.llm.stretches import split_into_segments
from edgeflow.llm.suffix_array import END, build_lcp_array, build_suffix_array
from edgeflow.llm.texts import TextBatch
from edgeflow.plans.links import advance
from edgeflow.plans.scratch import (
    MaterializedTable,
    union_materialized,
    freeing_shuffles,
    materialize,
    temporary_tables,
)
from edgeflow.plans.skew import attach

SUFFIX_ARRAY_BYTES = 512 * 1024
MAX_VARIANTS = 1024
# Each recursive split divides the number of candidate anchor positions per window by this factor.
NARROWING = 20

_PLACE = [*ROW_KEY, "start", "end"]
_PLACE_SCHEMA = "id BIGINT, version BIGINT, start INT, end INT"
_SEPARATOR = END + 1
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_repeats(
    documents: DataFrame, min_bytes: int, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Find repeated passages and return `doc_id`, `n_bytes`, `spans` and `remainder` for each input row.

    A byte is repeated if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs at another
    position, in the same text or a different one. All occurrences count, including the first. `spans`
    holds the maximal (start, end) ranges of repeated bytes and `remainder` holds the other bytes.
    `max_variants` only controls when an anchor is split and does not affect the result.

    Null texts are treated as empty, and long texts are never truncated. Each row is a separate text
    regardless of its id, so duplicate rows count as repeats of each other. Empty input produces
    empty output, and other columns are ignored.
    """
    joined_df, ranges_df = _with_repeated_ranges(documents, min_bytes, max_variants)
    text_bytes = tasks.text_column().cast("binary")
    removal = _remove_ranges(ranges_df["ranges"], whole_characters=False)
    return joined_df.select(
        tasks.id_column(), text_bytes.alias("data"), removal.alias("cut")
    ).selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "cut.spans",
        "coalesce(cut.remainder, data) AS remainder",
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, preserving all rows and columns.

    Characters only partially covered by a span are kept. A fully repeated text becomes empty.
    Nulls and texts without repeats are left unchanged.
    """
    joined_df, ranges_df = _with_repeated_ranges(documents, min_bytes, max_variants)
    remainder = _remove_ranges(ranges_df["ranges"], whole_characters=True)[
        "remainder"
    ].cast("string")
    return joined_df.withColumn("text", F.coalesce(remainder, "text")).drop(
        *(ranges_df[name] for name in ranges_df.columns)
    )


def find_repeated_windows(
    texts: TextBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and text-relative start and end offsets of each run of repeated windows."""
    symbols = np.append(
        np.insert(texts.data + (_SEPARATOR + 1), texts.offsets[1:], _SEPARATOR),
        np.uint8(END),
    )
    suffixes = build_suffix_array(symbols)
    matches = np.flatnonzero(build_lcp_array(symbols, suffixes) >= window)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffixes[matches]] = is_repeated[suffixes[matches - 1]] = True

    # Discard windows that contain a separator; they can only match other such windows.
    offsets = arrays.lengths_to_offsets(texts.lengths + 1)
    tail_lengths = np.minimum(texts.lengths + 1, window)
    is_repeated[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    starts, ends = arrays.find_true_runs(is_repeated)
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    return (
        row_indices,
        starts - offsets[row_indices],
        ends - offsets[row_indices] + window - 1,
    )


def _with_repeated_ranges(
    documents: DataFrame, window: int, max_variants: int
) -> tuple[DataFrame, DataFrame]:
    """Left-join documents to their repeated `ranges`, returning the joined DataFrame and the ranges table."""
    if window < 1:
        raise ValueError(f"min_bytes must be positive, not {window}")
    texts_df = documents.select(*row_key_columns("text"), tasks.text_column())
    with freeing_shuffles(documents.sparkSession):
        ranges_df = _find_repeated_ranges(
            texts_df, window, window - window // 6, max_variants
        ).build_side()
    return (
        documents.join(ranges_df, row_join_condition(ranges_df, "text"), "left"),
        ranges_df,
    )


def _find_repeated_ranges(
    texts_df: DataFrame, window: int, choices: int, max_variants: int
) -> MaterializedTable:
    """Return the repeated `ranges` of each text that has any. Ranges may overlap."""
    with temporary_tables() as scratch:
        shared_segments = _find_shared_segments(texts_df, window, choices)
        excerpts = _fetch_variants(
            texts_df, shared_segments, max_variants if choices > 1 else math.inf
        )
        range_tables = [
            materialize(_collect_ranges_by_row(_sort_and_compare(excerpts, window)))
        ]
        if excerpts.metrics["crowded"]:
            skewed_excerpts = advance(
                excerpts, excerpts.frame.where("crowded").select(*ROW_KEY, "text")
            )
            range_tables.append(
                _find_repeated_ranges(
                    skewed_excerpts.frame,
                    window,
                    max(1, choices // NARROWING),
                    max_variants,
                )
            )
        joined_df = attach(
            shared_segments,
            union_materialized(range_tables).select(
                "id AS anchor", "version AS digest", "ranges"
            ),
        )
        ranges_df = joined_df.selectExpr(*ROW_KEY, "start AS offset", "inline(ranges)")
        return scratch.keep(
            materialize(
                _collect_ranges_by_row(
                    ranges_df.selectExpr(
                        *ROW_KEY, "offset + start", "offset + end"
                    ).toDF(*_PLACE)
                )
            )
        )


def _find_shared_segments(
    texts_df: DataFrame, window: int, choices: int
) -> MaterializedTable:
    """Return the location, `anchor` and `digest` of each segment whose anchor occurs more than once."""
    schema = f"{_PLACE_SCHEMA}, anchor BIGINT, digest BIGINT, echoes BOOLEAN"
    segments = materialize(
        tasks.map_partitions(
            texts_df,
            partial(_extract_segment_rows, window=window, choices=choices),
            schema,
        )
    )
    is_repeated = F.expr("sum(IF(echoes, 2, 1)) > 1 AS recurs")
    repeated_anchors = materialize(
        segments.frame.groupBy("anchor")
        .agg(is_repeated)
        .where("recurs")
        .select("anchor")
    )
    return advance(
        segments, attach(segments, repeated_anchors, how="semi").drop("echoes")
    )


def _fetch_variants(
    texts_df: DataFrame, segments: MaterializedTable, max_variants: float
) -> MaterializedTable:
    """Fetch up to two copies of each variant as text rows, with the anchor as `id` and the digest as `version`.

    The `crowded` column flags skewed anchors, which have more than `max_variants` variants.
    """
    first_location, last_location = (
        F.struct(*(agg_func(name).alias(name) for name in _PLACE))
        for agg_func in (F.first, F.last)
    )
    locations = (
        F.when(F.count("*") > 1, F.array(first_location, last_location))
        .otherwise(F.array(first_location))
        .alias("places")
    )
    variants = materialize(
        segments.frame.groupBy("anchor", "digest").agg(locations),
        places="coalesce(sum(size(places)), 0)",
    )
    anchors_df = variants.frame.groupBy("anchor").agg(
        (F.count("*") > max_variants).alias("crowded")
    )
    flagged_df = attach(
        variants, materialize(anchors_df.where("crowded")), how="left"
    ).fillna({"crowded": False})

    requested_ranges = F.expr(
        "collect_list(struct(place.start, place.end, anchor, digest, copy, crowded)) AS wanted"
    )
    grouped_by_row = flagged_df.selectExpr(
        "*", "posexplode(places) AS (copy, place)"
    ).groupBy("place.id", "place.version")
    requests = advance(variants, grouped_by_row.agg(requested_ranges))
    requested_df = bloom_prefilter(texts_df, requests).join(
        requests.build_side(), ROW_KEY
    )
    schema = "id BIGINT, version BIGINT, copy INT, crowded BOOLEAN, text BINARY"
    excerpts = advance(
        requests,
        tasks.map_texts(requested_df, _extract_excerpt_rows, schema),
        crowded="bool_or(crowded)",
    )
    # Duplicate input rows match the same request, so deduplicate their excerpts.
    if excerpts.rows > variants.metrics["places"]:
        return advance(excerpts, excerpts.frame.distinct(), crowded="bool_or(crowded)")
    return excerpts


def _sort_and_compare(excerpts: MaterializedTable, window: int) -> DataFrame:
    """Build one suffix array per batch of anchors and return the locations of its repeats."""

    def find_batch_repeats(table: pa.Table) -> list:
        row_indices, starts, ends = find_repeated_windows(
            TextBatch.of(table["text"]), window
        )
        return [
            *(table[name].to_numpy()[row_indices] for name in ROW_KEY),
            starts,
            ends,
        ]

    num_batches = max(1, math.ceil(excerpts.variable_bytes / SUFFIX_ARRAY_BYTES))
    batch_expr = f"pmod(xxhash64(id), {num_batches}) AS batch"
    batched_df = excerpts.frame.where("NOT crowded").selectExpr(
        *ROW_KEY, "text", batch_expr
    )
    return tasks.map_groups(
        batched_df, "batch", num_batches, find_batch_repeats, _PLACE_SCHEMA
    )


def _collect_ranges_by_row(places: DataFrame) -> DataFrame:
    return places.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(struct(start, end)) AS ranges")
    )


def _extract_segment_rows(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[list]:
    for batch in tasks.split_text_batches(batches):
        texts = TextBatch.of(batch["text"])
        for starts, ends, *segment_columns in split_into_segments(
            texts, window, choices
        ):
            row_indices = arrays.lengths_to_row_indices(texts.count_per_text(starts))
            text_offsets = texts.offsets[row_indices]
            yield [
                *(batch[name].take(row_indices) for name in ROW_KEY),
                starts - text_offsets,
                ends - text_offsets,
                *segment_columns,
            ]


def _extract_excerpt_rows(batch: pa.RecordBatch) -> list:
    texts = TextBatch.of(batch["text"])
    starts, ends, *metadata_columns = batch["wanted"].flatten().flatten()
    text_offsets = np.repeat(texts.offsets[:-1], batch["wanted"].value_lengths())
    bounds = zip(
        (starts.to_numpy() + text_offsets).tolist(),
        (ends.to_numpy() + text_offsets).tolist(),
    )
    return [
        *metadata_columns,
        [texts.data[start:end].tobytes() for start, end in bounds],
    ]


def _remove_ranges(ranges: Column, whole_characters: bool) -> Column:
    """Return a struct of each text's merged `spans` and the `remainder` left after removing them.

    Texts without ranges are not sent to the Python worker and get a null remainder.
    """

    @F.arrow_udf(
        "STRUCT<spans: ARRAY<STRUCT<start: INT, end: INT>>, remainder: BINARY>"
    )
    def remove_ranges_udf(texts: pa.Array, row_ranges: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        remainders = [None] * len(texts)
        for row in np.flatnonzero(row_ranges.is_valid()).tolist():
            data = np.frombuffer(texts[row].as_buffer(), np.uint8)
            remove_mask = np.zeros(len(data), bool)
            for start, end in zip(
                *(bound.to_pylist() for bound in row_ranges[row].values.flatten())
            ):
                remove_mask[start:end] = True
            if whole_characters:
                char_starts = np.flatnonzero(data >> 6 != 2)
                remove_mask = np.repeat(
                    np.logical_and.reduceat(remove_mask, char_starts),
                    np.diff(char_starts, append=len(data)),
                )
            spans[row], remainders[row] = (
                list(zip(*arrays.find_true_runs(remove_mask))),
                data[~remove_mask].tobytes(),
            )
        columns = [pa.array(spans, _SPANS), pa.array(remainders, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["spans", "remainder"])

    return remove_ranges_udf(
        F.when(ranges.isNotNull(), tasks.text_column().cast("binary")), ranges
    )
