"""Near-duplicate document detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated, keeping the one with the smallest id.
2. An LSH bucket is unresolved while its documents belong to more than one group. Unresolved buckets
   with the same leader document form a neighbourhood, so a document that collides with the same
   candidates in many bands is shuffled only a few times.
3. Each neighbourhood is partitioned into tiles of bounded size. Within a tile, documents that share
   a band and are not yet in the same group are compared on their full shingle sets. Tasks emit only
   the edges that merge groups; candidate pairs are never materialized as rows.
4. A large neighbourhood first goes through two rounds of hash partitioning into disjoint tiles,
   which merges a cluster of near duplicates with linear work. Each document outside its largest
   group is then checked against all the others, so no candidate pair is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from edgeflow.llm import arrays, super_minhash, tasks
from edgeflow.llm.rows import ROW_KEY, drop_rows, row_key_columns, bloom_prefilter
from edgeflow.llm.texts import TextBatch
from edgeflow.llm.union_find import LINK_SCHEMA, resolve_component_roots
from edgeflow.plans.links import advance
from edgeflow.plans.scratch import MaterializedTable, freeing_shuffles, materialize
from edgeflow.plans.skew import attach

# A tile holds two chunks of about this size.
CHUNK_BYTES = 2 * 1024**2
# Per-document overhead added to the text size, which bounds the number of documents in a chunk.
ROW_BYTES = 512
DEALINGS = 2
# Larger than the default batch size, because a single very short text makes its whole batch iterate over all ranks.
SKETCH_PORTION_BYTES = 1024**2

_SET_KEY = ["set_high", "set_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    There are no false positives. A pair exactly at the threshold shares no band with probability at
    most `miss_rate`; for more similar pairs the probability is far lower.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def sketch(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened shingles, the shingle count per text, and one row of LSH buckets per text."""
        shingles, sizes = super_minhash.build_shingle_sets(texts, self.shingle_words)
        band_width = super_minhash.choose_band_width(self.threshold, self.miss_rate)
        return (
            shingles,
            sizes,
            super_minhash.hash_bands(
                super_minhash.compute_signatures(shingles, sizes), band_width
            ),
        )

    def is_reached(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Check `overlap / total >= threshold` in integer arithmetic, so a pair exactly at the threshold matches."""
        numerator, denominator = _to_integer_ratio(self.threshold)
        return overlap * denominator >= total * numerator


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component, and `kept` marks the
    document with that id. `chunk_bytes` bounds the work per task and does not affect the result.

    A text that is null or has no words matches nothing, and texts are never truncated. Rows with the
    same id are treated as one document and get the same group. A row with a null id matches nothing,
    has no component and is kept. Empty input produces empty output, and other columns are ignored.
    """
    shingle_counts, roots = _find_groups(documents, similarity, chunk_bytes)
    return attach(
        shingle_counts, roots.select("id AS doc_id", "root"), how="left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    If several rows share a kept id, only the one whose text sorts first is returned.
    """
    shingle_counts, roots = _find_groups(documents, similarity, CHUNK_BYTES)
    kept_df = drop_rows(
        documents,
        roots.view(roots.frame.selectExpr("id AS doc_id").select(*row_key_columns())),
    )
    duplicate_ids = materialize(
        shingle_counts.frame.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .where("rows > 1")
    )
    if not duplicate_ids.rows:
        return kept_df
    ids_df = duplicate_ids.select("doc_id AS id").build_side()
    duplicates_df, unique_df = (
        kept_df.join(ids_df, F.col("doc_id") == ids_df["id"], how)
        for how in ("semi", "anti")
    )
    packed_df = duplicates_df.select(
        "doc_id", tasks.text_column(), F.struct("*").alias("row")
    )
    return unique_df.union(
        packed_df.groupBy("doc_id")
        .agg(F.min_by("row", "text").alias("row"))
        .select("row.*")
    )


def _find_groups(
    documents: DataFrame, similarity: SimilarityConfig, chunk_bytes: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return each row's `doc_id` and `n_shingles`, and the `root` of each `id` that is not its group's smallest."""
    texts = documents.select(
        tasks.id_column(), *row_key_columns("text"), tasks.text_column()
    )
    with freeing_shuffles(documents.sparkSession):
        sketches = materialize(_compute_sketches(texts, similarity))
        representatives, roots = _deduplicate_shingle_sets(
            sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        )
        shingle_counts = advance(
            sketches, sketches.frame.select("doc_id", "n_shingles")
        )

        columns = (*ROW_KEY, "bytes", "id AS label", "explode(buckets) AS bucket")
        entries = _filter_unresolved_buckets(
            MaterializedTable(
                representatives.frame.selectExpr(*columns),
                representatives.metrics["entries"] or 0,
            )
        )
        candidates = advance(representatives, entries.frame.select(*ROW_KEY).distinct())
        prefiltered_df = bloom_prefilter(texts.drop("doc_id"), candidates)
        candidate_texts = advance(
            candidates, prefiltered_df.join(candidates.build_side(), ROW_KEY, "semi")
        )
        # Deduplicate in a separate step, so Spark remains free to split duplicate rows across tasks in the join.
        if candidate_texts.rows > candidates.rows:
            candidate_texts = advance(candidate_texts, candidate_texts.frame.distinct())

        for round_index in range(DEALINGS + 1):
            assignments, pending_leaders = _assign_tiles(
                entries, chunk_bytes, round_index
            )
            edges_df = _verify(assignments, candidate_texts, similarity, chunk_bytes)
            roots = resolve_component_roots(
                advance(assignments, roots.frame.union(edges_df).distinct())
            )
            if not pending_leaders.rows:
                break
            remaining = materialize(
                attach(entries, pending_leaders, how="semi").drop("label", "leader")
            )
            relabelled_df = (
                attach(remaining, roots, how="left")
                .withColumn("label", F.coalesce("root", "id"))
                .drop("root")
            )
            entries = _filter_unresolved_buckets(advance(remaining, relabelled_df))
        candidate_texts.discard()
    return shingle_counts, roots


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's LSH buckets and a 128-bit fingerprint of its full shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        batch_texts = TextBatch.of(batch["text"])
        shingles, sizes, buckets = similarity.sketch(batch_texts)
        shingle_sets = np.split(shingles, arrays.lengths_to_offsets(sizes)[1:-1])
        high, low = (
            np.frombuffer(b"".join(map(xxh3_128_digest, shingle_sets)), np.int64)
            .reshape(-1, 2)
            .T
        )
        bucket_lists = arrays.to_list_array(
            buckets.ravel(), np.full(len(sizes), buckets.shape[1])
        )
        return [
            batch["doc_id"],
            batch["version"],
            batch_texts.lengths + ROW_BYTES,
            sizes,
            high,
            low,
            bucket_lists,
        ]

    scalar_fields = ", ".join(
        f"{name} BIGINT"
        for name in ("doc_id", "version", "bytes", "n_shingles", *_SET_KEY)
    )
    return tasks.map_texts(
        texts,
        sketch_batch,
        f"{scalar_fields}, buckets ARRAY<BIGINT>",
        SKETCH_PORTION_BYTES,
    )


def _deduplicate_shingle_sets(
    sketches: MaterializedTable,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return the lowest-id document for each distinct shingle set, and edges (id, root) to it from its duplicates."""
    min_by_exprs = [
        F.expr(f"min_by({name}, struct(doc_id, version)) AS {name}")
        for name in ("version", "bytes")
    ]
    deduplicated_df = sketches.frame.groupBy(*_SET_KEY).agg(
        F.min("doc_id").alias("id"),
        *min_by_exprs,
        F.first("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    representatives = materialize(
        deduplicated_df, copied="count_if(copies > 1)", entries="sum(size(buckets))"
    )
    duplicate_sets_df = representatives.frame.where("copies > 1").selectExpr(
        *_SET_KEY, "id AS root"
    )
    all_documents = MaterializedTable(
        sketches.frame.selectExpr("doc_id AS id", *_SET_KEY), sketches.rows
    )
    edges_df = attach(
        all_documents,
        MaterializedTable(duplicate_sets_df, representatives.metrics["copied"]),
    )
    return representatives, materialize(
        edges_df.where("id <> root").select("id", "root")
    )


def _filter_unresolved_buckets(entries: MaterializedTable) -> MaterializedTable:
    """Keep the entries of buckets with more than one label, and add each bucket's `leader`."""
    is_unresolved = (F.min("label") != F.max("label")).alias("open")
    buckets_df = entries.frame.groupBy("bucket").agg(
        F.min("version").alias("leader"), is_unresolved
    )
    leaders = materialize(buckets_df.where("open").drop("open"))
    return advance(leaders, attach(entries, leaders))


def _assign_tiles(
    entries: MaterializedTable, chunk_bytes: int, round_index: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Assign documents to tiles, and also return the leaders of neighbourhoods that need another round.

    The largest group in a neighbourhood is its core, which needs no internal comparisons.
    Each chunk of non-core documents is paired with every other chunk, one tile per pair.
    """
    members = materialize(entries.frame.drop("bucket").distinct())
    group_sizes_df = members.frame.groupBy("leader", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    layouts_df = group_sizes_df.groupBy("leader").agg(
        F.expr("max_by(label, bytes) AS core"),
        F.expr(f"ceil(max(bytes) / {chunk_bytes}) AS core_chunks"),
        F.expr(f"ceil((sum(bytes) - max(bytes)) / {chunk_bytes}) AS outer_chunks"),
    )
    is_postponed = (F.col("outer_chunks") > 2) & F.lit(round_index < DEALINGS)
    layouts = materialize(
        layouts_df.withColumn("postponed", is_postponed),
        postponed="count_if(postponed)",
    )

    hash_expr = f"xxhash64(version, leader, {round_index})"
    chunk_expr = f"""CASE WHEN postponed THEN pmod({hash_expr}, (outer_chunks + core_chunks) DIV 2)
        WHEN label = core THEN outer_chunks + pmod({hash_expr}, core_chunks) ELSE pmod({hash_expr}, outer_chunks) END"""
    paired_chunks_expr = """IF(postponed, array(chunk),
        array_remove(sequence(0, outer_chunks + IF(label = core, 0, core_chunks) - 1), chunk))"""
    assignments_df = (
        attach(members, layouts)
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn("partner", F.explode(F.expr(paired_chunks_expr)))
        .withColumn(
            "tile",
            F.expr("xxhash64(leader, least(chunk, partner), greatest(chunk, partner))"),
        )
        .select(*ROW_KEY, "label", "bytes", "tile")
    )
    pending_leaders = layouts.where(
        "postponed", rows=layouts.metrics["postponed"]
    ).select("leader")
    return (
        advance(members, assignments_df, bytes="coalesce(sum(bytes), 0)"),
        pending_leaders,
    )


def _verify(
    seats: MaterializedTable,
    texts: MaterializedTable,
    similarity: SimilarityConfig,
    chunk_bytes: int,
) -> DataFrame:
    """Compare the documents assigned to each tile and return edges (id, root) between matching labels.

    `seats` holds the tile assignments. Small tiles share a batch.
    """
    num_batches = max(1, math.ceil(2 * seats.metrics["bytes"] / chunk_bytes))
    batched = seats.select(*ROW_KEY, "label", f"pmod(tile, {num_batches}) AS batch")
    with_texts_df = attach(batched, texts).select("batch", "label", "text")
    return tasks.map_groups(
        with_texts_df,
        "batch",
        num_batches,
        partial(_link_similar_documents, similarity=similarity),
        LINK_SCHEMA,
    )


def _link_similar_documents(table: pa.Table, similarity: SimilarityConfig) -> list:
    """Merge each document's group with those of later documents that share a band and meet the threshold."""
    batches = tasks.split_text_batches(table.to_batches(), SKETCH_PORTION_BYTES)
    sketches = [similarity.sketch(TextBatch.of(batch["text"])) for batch in batches]
    shingles, sizes, buckets = map(np.concatenate, zip(*sketches))
    unique_shingles, shingles = arrays.factorize(shingles)
    offsets = arrays.lengths_to_offsets(sizes)
    in_current = np.zeros(len(unique_shingles), bool)
    labels = table["label"].to_numpy()
    roots = labels.copy()
    for i, size in enumerate(sizes.tolist()):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        candidates = candidates[
            similarity.is_reached(
                np.minimum(sizes[candidates], size), np.maximum(sizes[candidates], size)
            )
        ]
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if not len(candidates):
            continue
        current_shingles = shingles[offsets[i] : offsets[i + 1]]
        candidate_positions = arrays.concat_ranges(
            offsets[candidates], sizes[candidates]
        )
        in_current[current_shingles] = True
        overlap = arrays.row_sums(
            in_current.take(shingles.take(candidate_positions)), sizes[candidates]
        )
        in_current[current_shingles] = False
        matched_roots = np.append(
            roots[
                candidates[
                    similarity.is_reached(overlap, size + sizes[candidates] - overlap)
                ]
            ],
            roots[i],
        )
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return [labels[labels != roots], roots[labels != roots]]


@cache
def _to_integer_ratio(threshold: float) -> tuple[int, int]:
    return Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
