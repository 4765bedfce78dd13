"""Interpolated modified Kneser-Ney models over UTF-8 bytes (Chen and Goodman 1998), counted with Spark.

Byte-level models need no tokenizer and work for any script. One table stores many models, keyed by a
hash of the `model` column. An n-gram is encoded as an integer: a leading 1 bit followed by its bytes,
most recent last. Its context is therefore `gram >> 8`, and n-grams of different orders never collide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import arrays, tasks
from edgeflow.llm.texts import TextBatch
from edgeflow.plans.links import advance
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

# Sentinels for the start and end of each text. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFE, 0xFF
ALPHABET = 256
MAX_ORDER = 7

# A model with this many entries uses about 100 MB in each Python worker.
MAX_BROADCAST_ENTRIES = 4_000_000
BLOCK_BYTES = 16 * 1024**2
# Chunk size that bounds memory usage for very long texts.
GRAMS_AT_ONCE = 1024**2

# Flag bit that distinguishes a context's back-off weight key from the same n-gram's probability key.
_BACKOFF = 1 << 62
_COUNTED_PORTION_BYTES = 8 * 1024**2
_MAX_PARTIAL_COUNTS = 2_000_000

Scorer = Callable[[pa.RecordBatch, np.ndarray], Sequence]


@dataclass(frozen=True)
class NgramModel:
    """Fitted n-gram models. `entries` maps each `key` (n-gram XOR model hash) to a natural-log `value`."""

    entries: MaterializedTable
    order: int

    def score(
        self,
        texts: DataFrame,
        build_output: Scorer,
        schema: str,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Compute the surprisal of each `text` under its `model`, and convert the results to rows with `build_output`.

        A small entries table is broadcast. Otherwise the texts are split into blocks within each partition,
        and each block is joined to only the entries it may need. Both strategies give identical results.
        """
        order = self.order
        texts = texts.withColumn("model", F.xxhash64("model"))

        def score_batches(
            batches: Iterator[pa.RecordBatch], table: arrays.SortedHashMap
        ) -> Iterator[Sequence]:
            for batch in tasks.split_text_batches(batches):
                yield build_output(
                    batch,
                    compute_surprisals(
                        TextBatch.of(batch["text"]),
                        batch["model"].to_numpy(),
                        table,
                        order,
                    ),
                )

        if self.entries.rows <= max_broadcast_entries:
            broadcast_table = texts.sparkSession.sparkContext.broadcast(
                _BroadcastEntries(self.entries.frame.toArrow())
            )
            return tasks.map_partitions(
                texts,
                lambda batches: score_batches(batches, broadcast_table.value),
                schema,
            )

        assign_blocks = partial(_assign_block_ids, capacity=BLOCK_BYTES)
        text_blocks = materialize(
            tasks.map_partitions(
                texts, assign_blocks, f"{texts.schema.toDDL()}, block BIGINT"
            )
        )
        suffixes = [_ngram_suffix_sql("gram", length) for length in range(1, order + 1)]
        key_exprs = [
            *suffixes,
            *(f"shiftright({suffix}, 8) | {_BACKOFF}" for suffix in suffixes),
        ]
        grams = _count_ngrams(text_blocks.frame, order, ["block", "model"])
        exploded_keys = grams.selectExpr(
            "block", "model", f"explode(array({', '.join(key_exprs)})) AS key"
        )
        lookup_keys = materialize(
            exploded_keys.selectExpr("block", "key ^ model AS key").distinct()
        )
        return tasks.map_cogroups(
            text_blocks.frame,
            attach(lookup_keys, self.entries),
            "block",
            lambda block, entries: score_batches(
                block.to_batches(), _build_lookup_table(entries)
            ),
            schema,
        )


@dataclass(frozen=True)
class _BroadcastEntries:
    """Broadcast wrapper that serializes entries as an Arrow table and unpickles to a `SortedHashMap` on the worker."""

    entries: pa.Table

    def __reduce__(self) -> tuple:
        return _build_lookup_table, (self.entries,)


def fit(texts: DataFrame, order: int) -> NgramModel:
    """Fit one model per distinct `model` value on all of its `text` rows, without pruning any n-grams."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}, not {order}")
    texts = texts.withColumn("model", F.xxhash64("model"))
    highest_order_counts = materialize(_count_ngrams(texts, order, ["model"]))
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    levels = [highest_order_counts.frame.withColumn("length", F.lit(order))]
    for length in range(order - 1, 0, -1):
        continuation_counts = (
            levels[-1]
            .groupBy("model", F.expr(_ngram_suffix_sql("gram", length)).alias("gram"))
            .count()
        )
        levels.append(continuation_counts.withColumn("length", F.lit(length)))
    counts = advance(highest_order_counts, reduce(DataFrame.union, levels))

    # A context has at most 256 continuations and an n-gram at most 256 extensions, so there are no hot keys.
    context_window = "OVER (PARTITION BY model, shiftright(gram, 8))"
    discounted = attach(counts, materialize(_discounts(counts.frame))).selectExpr(
        "model",
        "length",
        "gram",
        "count",
        "CASE count WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END AS discount",
    )
    discounted_prob_expr = f"(count - discount) / sum(count) {context_window} AS own"
    backoff_expr = (
        f"sum(discount) {context_window} / sum(count) {context_window} AS backoff"
    )
    discounted_probs = advance(
        counts,
        discounted.selectExpr(
            "model", "length", "gram", discounted_prob_expr, backoff_expr
        ),
    )
    return NgramModel(
        advance(discounted_probs, _build_model_entries(discounted_probs.frame, order)),
        order,
    )


def compute_surprisals(
    texts: TextBatch, model_hashes: np.ndarray, table: arrays.SortedHashMap, order: int
) -> np.ndarray:
    """Return each text's negative log probability in nats, including the END byte. An empty model is uniform."""
    totals = np.zeros(len(texts))
    for grams, gram_counts in iter_byte_ngrams(texts, order):
        log_probs = _log_probabilities(
            grams, np.repeat(model_hashes, gram_counts), table, order
        )
        totals -= arrays.row_sums(log_probs, gram_counts, np.float64)
    return totals


def iter_byte_ngrams(
    texts: TextBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the n-grams ending at each byte of each text (END included), with per-text counts for the chunk."""
    padding = bytes([END] + [BEGIN] * (order - 1))
    stream = np.frombuffer(
        padding.join([b"", *texts.to_arrow().to_pylist(), b""]), np.uint8
    )[1:]
    windows = arrays.read_8byte_windows(stream, ">u8")
    offsets = arrays.lengths_to_offsets(texts.lengths + 1)
    for chunk_start in range(0, offsets[-1], GRAMS_AT_ONCE):
        chunk_offsets = offsets.clip(chunk_start, chunk_start + GRAMS_AT_ONCE)
        starts = arrays.concat_ranges(
            chunk_offsets[:-1] - chunk_start + (order - 1) * np.arange(len(texts)),
            np.diff(chunk_offsets),
        )
        grams = (
            windows[chunk_start : chunk_start + starts[-1] + 1] >> 8 * (8 - order)
        ).view(np.int64)
        yield grams.take(starts) | 1 << 8 * order, np.diff(chunk_offsets)


def _log_probabilities(
    grams: np.ndarray,
    model_hashes: np.ndarray,
    table: arrays.SortedHashMap,
    length: int,
) -> np.ndarray:
    """Look up each n-gram's log probability, backing off to a lower order for unseen n-grams."""
    if not length:
        return np.full(len(grams), -math.log(ALPHABET), np.float32)
    log_probs = table[grams ^ model_hashes]
    unseen = np.flatnonzero(np.isnan(log_probs))
    grams = grams.take(unseen)
    model_hashes = model_hashes.take(unseen)
    marker = 1 << 8 * (length - 1)
    backoff_weights = np.nan_to_num(table[(grams >> 8 | _BACKOFF) ^ model_hashes])
    log_probs[unseen] = backoff_weights + _log_probabilities(
        grams & (marker - 1) | marker, model_hashes, table, length - 1
    )
    return log_probs


def _assign_block_ids(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[list]:
    """Append a block ID column. Each block holds about `capacity` bytes of text, and IDs are unique across partitions."""
    base_id = TaskContext.get().partitionId() << 32
    bytes_seen = 0
    for batch in batches:
        offsets = bytes_seen + arrays.lengths_to_offsets(
            TextBatch.of(batch["text"]).lengths + 1
        )
        yield [*batch.columns, base_id + offsets[:-1] // capacity]
        bytes_seen = offsets[-1]


def _count_ngrams(texts: DataFrame, order: int, keys: list[str]) -> DataFrame:
    schema = ", ".join(f"{name} BIGINT" for name in (*keys, "gram", "count"))
    partial_counts = tasks.map_partitions(
        texts.select(*keys, "text"),
        partial(_count_partition_ngrams, order=order, keys=keys),
        schema,
    )
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("count").alias("count"))


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, keys: list[str]
) -> Iterator[list]:
    """Pre-aggregate sorted n-gram counts by `keys` within a partition, flushing when they exceed _MAX_PARTIAL_COUNTS."""
    buffer: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[list]:
        while buffer:
            group, (grams, counts) = buffer.popitem()
            yield [*(np.full(len(grams), key) for key in group), grams, counts]

    for batch in tasks.split_text_batches(batches, _COUNTED_PORTION_BYTES):
        groups, group_ids = np.unique(
            np.column_stack([batch[key] for key in keys]), axis=0, return_inverse=True
        )
        for group_id, group in enumerate(map(tuple, groups.tolist())):
            for chunk, _ in iter_byte_ngrams(
                TextBatch.of(batch["text"].filter(group_ids.ravel() == group_id)), order
            ):
                chunk_counts = np.unique(chunk, return_counts=True)
                buffer[group] = (
                    _merge_counts(buffer[group], chunk_counts)
                    if group in buffer
                    else chunk_counts
                )
                if (
                    sum(len(grams) for grams, _ in buffer.values())
                    > _MAX_PARTIAL_COUNTS
                ):
                    yield from flush()
    yield from flush()


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(grams, kind="stable")
    run_starts = np.flatnonzero(arrays.mark_run_starts(grams.take(sort_indices)))
    return grams.take(sort_indices.take(run_starts)), np.add.reduceat(
        counts.take(sort_indices), run_starts
    )


def _discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for n-grams with counts of 1, 2 and 3 or more, per model and order.

    A discount falls back to half the count when the data is too sparse to estimate it.
    """
    count_of_counts = [F.expr(f"count_if(count = {k}) AS n{k}") for k in range(1, 5)]
    discounts = []
    for k in range(1, 4):
        estimate = (
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        discounts.append(
            f"IF({estimate} > 0 AND {estimate} < {k}, {estimate}, {k / 2}D) AS d{k}"
        )
    return (
        counts.groupBy("model", "length")
        .agg(*count_of_counts)
        .selectExpr("model", "length", *discounts)
    )


def _build_model_entries(discounted_probs: DataFrame, order: int) -> DataFrame:
    """Interpolate each order with the next lower one, and return log probabilities and back-off weights by key."""
    levels = [
        discounted_probs.where("length = 1").selectExpr(
            "model", "gram", f"own + backoff / {ALPHABET} AS weight"
        )
    ]
    for length in range(2, order + 1):
        level = discounted_probs.where(f"length = {length}").withColumn(
            "suffix", F.expr(_ngram_suffix_sql("gram", length - 1))
        )
        with_lower_order = level.join(
            levels[-1].toDF("model", "suffix", "lower"), ["model", "suffix"]
        )
        levels.append(
            with_lower_order.selectExpr(
                "model", "gram", "own + backoff * lower AS weight"
            )
        )
    backoff_weights = discounted_probs.groupBy(
        "model", F.expr(f"shiftright(gram, 8) | {_BACKOFF}")
    ).agg(F.max("backoff"))
    return reduce(DataFrame.union, [*levels, backoff_weights]).selectExpr(
        "gram ^ model AS key", "float(ln(weight)) AS value"
    )


def _ngram_suffix_sql(gram_col: str, length: int) -> str:
    marker = 1 << 8 * length
    return f"({gram_col} & {marker - 1}L | {marker}L)"


def _build_lookup_table(entries: pa.Table) -> arrays.SortedHashMap:
    return arrays.SortedHashMap(entries["key"], entries["value"].to_numpy(), np.nan)
