"""Exact top-k search by integer inner product, using a bit-sliced index.

Vectors are quantised and indexed in blocks within their partitions, without a shuffle. A search pairs
each block of queries with each index block exactly once. Scores are accumulated for 64 rows per
machine word, and each task emits only the top k rows per query and index block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import bit_slices, tasks
from edgeflow.plans import sizing
from edgeflow.plans.ordering import top_n_per_group
from edgeflow.plans.scratch import materialize

BLOCK_ROWS = 8192
# The index bytes and number of queries that a task holds in memory at a time.
TILE_INDEX_BYTES = 32 * 1024**2
TILE_QUERIES = 4096
# Queries are scored in batches, sized so that a batch's bitmap has about this many words.
WORDS_AT_ONCE = 512

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 2.0**63 * (1 - 1e-9)


class BitSlicedIndex:
    """An index over `vec_id` and `embedding` rows, with each component x quantised to floor(`scale` * x).

    A row is skipped, both when indexing and when querying, if its id or vector is null, if any
    component is null or non-finite, or if its squared norm overflows 64 bits. Shorter vectors,
    including empty ones, are zero-padded. Other columns are ignored.
    """

    def __init__(self, embeddings: DataFrame, scale: float = 256.0):
        self._scale = scale
        schema = "ids BINARY, lowest BIGINT, bits INT, attributes INT, slices BINARY"
        blocks = tasks.map_partitions(
            _select_valid_vectors(embeddings),
            partial(_build_index_blocks, scale=scale),
            schema,
        )
        self.blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

    def search(self, queries: DataFrame, limit: int) -> DataFrame:
        """Return up to `limit` top-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

        Rows with the query's own id are excluded, and ties are broken by the smaller id. Duplicate
        index rows are separate candidates, while duplicate queries are deduplicated. The result is
        empty if the index or the queries are empty.
        """
        if limit < 1:
            raise ValueError(f"the limit must be positive, not {limit}")
        unique_queries = materialize(
            _select_valid_vectors(queries)
            .distinct()
            .withColumn("query", F.monotonically_increasing_id())
        )
        # Split small inputs further to use all cores. Split the index first, as it is more expensive to replicate.
        target_tiles = 2 * sizing.get_shuffle_partitions(unique_queries.spark)
        index_partitions = max(
            1,
            math.ceil(self.blocks.size / TILE_INDEX_BYTES),
            min(target_tiles, self.blocks.rows),
        )
        query_partitions = max(
            1,
            math.ceil(unique_queries.rows / TILE_QUERIES),
            min(target_tiles // index_partitions, unique_queries.rows // 16),
        )

        first_tile = f"pmod(xxhash64(block), {index_partitions}) * {query_partitions}"
        tiled_blocks = self.blocks.frame.selectExpr(
            "*",
            f"explode(sequence({first_tile}, {first_tile} + {query_partitions - 1})) AS tile",
        )
        first_tile = f"pmod(xxhash64(query), {query_partitions})"
        last_tile = index_partitions * query_partitions - 1
        tiled_queries = unique_queries.frame.selectExpr(
            "*",
            f"explode(sequence({first_tile}, {last_tile}, {query_partitions})) AS tile",
        )
        search_tile = partial(_search_tile, scale=self._scale, limit=limit)
        schema = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
        candidates = tasks.map_cogroups(
            tiled_blocks, tiled_queries, "tile", search_tile, schema
        )
        top_matches = top_n_per_group(
            candidates, ["query"], [F.desc("score"), "vec_id"], limit, name="rank"
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        tasks.id_column("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    return typed_df.where("vec_id IS NOT NULL AND embedding IS NOT NULL")


def _quantise(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid vectors and their quantised components."""
    lengths = vectors.value_lengths().to_numpy()
    codes = np.zeros((len(vectors), lengths.max(initial=1)))
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    with np.errstate(over="ignore", invalid="ignore"):
        codes = np.floor(codes * scale)
        valid_indices = np.flatnonzero(
            np.square(codes).sum(axis=1) < _MAX_SQUARED_LENGTH
        )
    return valid_indices, codes[valid_indices].astype(np.int64)


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], scale: float
) -> Iterator[list]:
    """Build index blocks sorted by id, so that ties resolve to the smallest id."""
    for table in tasks.coalesce_batches(batches, BLOCK_ROWS):
        sorted_table = table.sort_by("vec_id")
        valid_indices, codes = _quantise(
            sorted_table["embedding"].combine_chunks(), scale
        )
        if len(valid_indices):
            slices = bit_slices.build_bit_slices(codes - codes.min())
            ids = sorted_table["vec_id"].to_numpy()[valid_indices].astype("<i8")
            yield [
                [ids.tobytes()],
                [codes.min()],
                [slices.shape[0]],
                [slices.shape[1]],
                [slices.tobytes()],
            ]


def _search_tile(
    blocks: pa.Table, queries: pa.Table, scale: float, limit: int
) -> Iterator[list]:
    valid_indices, codes = _quantise(queries["embedding"].combine_chunks(), scale)
    query_keys = queries["query"].to_numpy()[valid_indices]
    query_ids = queries["vec_id"].to_numpy()[valid_indices]
    for block in blocks.to_pylist():
        ids = np.frombuffer(block["ids"], "<i8")
        num_dims = block["attributes"]
        slices = np.frombuffer(block["slices"], "<u8").reshape(
            block["bits"], num_dims, -1
        )[:, : codes.shape[1]]
        batch_size = max(1, WORDS_AT_ONCE // slices.shape[2])
        all_ones = 2 ** block["bits"] - 1
        for start in range(0, len(codes), batch_size):
            weights = codes[start : start + batch_size, :num_dims]
            batch_ids = query_ids[start : start + batch_size]
            sums = bit_slices.weighted_sums(slices, weights)
            query_indices, row_indices = bit_slices.select_top_k_rows(
                sums, bit_slices.pack(ids != batch_ids[:, None]), limit
            )
            # Undo the shift that made the components non-negative, and the bitwise complement used for negative weights.
            offsets = block["lowest"] * weights.sum(axis=1) + all_ones * weights.clip(
                max=0
            ).sum(axis=1)
            scores = (
                bit_slices.decode_sums(sums, query_indices, row_indices)
                + offsets[query_indices]
            )
            yield [
                query_keys[start + query_indices],
                batch_ids[query_indices],
                ids[row_indices],
                scores,
            ]
