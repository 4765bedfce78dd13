"""Row keys and helpers for joining separately computed results back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.plans.scratch import MaterializedTable

# Ids may be null or duplicated, so the join key combines the id with a content hash.
ROW_KEY = ["id", "version"]

# Caps the size of a broadcast Bloom filter at this many rows of two longs each.
MAX_BLOOM_FILTER_WORDS = 2**20


def row_key_columns(*content_columns: str) -> list[Column]:
    """Return the ROW_KEY expressions for results that depend on `content_columns`."""
    doc_id = F.col("doc_id").cast("long")
    hash_inputs = [
        expr for name in content_columns for expr in (F.isnull(name), F.col(name))
    ]
    return [
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(doc_id, *hash_inputs).alias("version"),
    ]


def row_join_condition(results_df: DataFrame, *content_columns: str) -> list[Column]:
    """Return the condition for joining documents to `results_df`, regardless of their other columns."""
    return [
        key_column == results_df[name]
        for key_column, name in zip(row_key_columns(*content_columns), ROW_KEY)
    ]


def bloom_prefilter(texts_df: DataFrame, keys: MaterializedTable) -> DataFrame:
    """Drop most rows whose `version` is not in `keys`, so that a later join need not shuffle their texts.

    Matching rows are never dropped.
    """
    bloom_filter = _build_bloom_filter(keys, F.col("version"))
    return texts_df.join(*bloom_filter, "semi") if bloom_filter else texts_df


def drop_rows(
    documents: DataFrame, excluded_keys: MaterializedTable, *content_columns: str
) -> DataFrame:
    """Drop documents whose ROW_KEY is in `excluded_keys`. Rows ruled out by the Bloom filter skip the shuffle."""
    keys_df, (_, version) = excluded_keys.build_side(), row_key_columns(
        *content_columns
    )
    bloom_filter = _build_bloom_filter(excluded_keys, version)
    if not bloom_filter:
        return documents.join(
            keys_df, row_join_condition(keys_df, *content_columns), "anti"
        )
    unmatched_df, candidates_df = (
        documents.join(*bloom_filter, how) for how in ("anti", "semi")
    )
    return unmatched_df.union(
        candidates_df.join(
            keys_df, row_join_condition(keys_df, *content_columns), "anti"
        )
    )


def join_row_results(texts_df: DataFrame, results: MaterializedTable) -> DataFrame:
    """Left-join `results` on ROW_KEY. Rows ruled out by the Bloom filter skip the shuffle."""
    bloom_filter = _build_bloom_filter(results, F.col("version"))
    if not bloom_filter:
        return texts_df.join(results.build_side(), ROW_KEY, "left")
    unmatched_df, candidates_df = (
        texts_df.join(*bloom_filter, how) for how in ("anti", "semi")
    )
    return unmatched_df.unionByName(
        candidates_df.join(results.build_side(), ROW_KEY, "left"),
        allowMissingColumns=True,
    )


def _build_bloom_filter(
    keys: MaterializedTable, version: Column
) -> tuple[DataFrame, list[Column]] | None:
    """Return a blocked Bloom filter table and the join condition that probes it with `version`.

    Each key sets three bits in a single word. Returns None if the keys are small enough to broadcast
    directly, or so numerous that they would saturate the filter.
    """
    if keys.fits_broadcast or keys.rows > 32 * MAX_BLOOM_FILTER_WORDS:
        return None

    def word_index(key_hash: Column) -> Column:
        return F.pmod(
            F.shiftright(key_hash, 18),
            F.lit(min(keys.rows // 4 + 1, MAX_BLOOM_FILTER_WORDS)),
        )

    def bit_mask(key_hash: Column) -> Column:
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    build_version = F.col("version")
    filter_df = keys.frame.groupBy(word_index(build_version).alias("word")).agg(
        F.bit_or(bit_mask(build_version)).alias("bits")
    )
    all_bits_set = bit_mask(version).bitwiseAND(filter_df["bits"]) == bit_mask(version)
    return F.broadcast(filter_df), [
        word_index(version) == filter_df["word"],
        all_bits_set,
    ]
