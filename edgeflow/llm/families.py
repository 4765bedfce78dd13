"""Cluster near-duplicate texts that overlap enough for a language model trained on one to learn the others.

This is a much looser criterion than duplication, and a single hash cannot capture it: some edits change
even the minimum shingle hash, and a few missed texts are enough to leak their whole cluster to a model.
Each text is therefore compared with one other text in each of its LSH band buckets, and matching pairs are
merged with union-find. The cost is linear regardless of cluster size, and only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import arrays, super_minhash, tasks
from edgeflow.llm.rows import ROW_KEY
from edgeflow.llm.texts import TextBatch
from edgeflow.llm.union_find import LINK_SCHEMA, resolve_component_roots
from edgeflow.plans.scratch import MaterializedTable, materialize, temporary_tables
from edgeflow.plans.skew import attach

SHINGLE_WORDS = 3
BANDS, BAND_SLOTS = 32, 3
# Number of signature slots in a sketch, at one byte per slot. These slots are not used by any LSH band.
SKETCH_SLOTS = 128
# The Jaccard similarity of two equal-length texts that share half of their shingles.
MIN_SIMILARITY = 1 / 3
CHUNK_BYTES = 1024**2


def find_duplicate_clusters(texts: DataFrame) -> MaterializedTable:
    """Return the cluster ID (`family`) of each ROW_KEY that has exact or near duplicates in its `language`.

    The cluster ID is the smallest `text_hash` in the cluster, so hashes must differ between languages.
    `leads` marks exactly one representative key per cluster. Texts without words match only exact duplicates.
    """
    with temporary_tables() as scratch:
        sketched_rows = materialize(_compute_sketches(texts))
        roots = resolve_component_roots(materialize(_links(sketched_rows))).select(
            "id AS text_hash", "root"
        )
        labelled_df = attach(
            MaterializedTable(
                sketched_rows.frame.select(*ROW_KEY, "text_hash"), sketched_rows.rows
            ),
            roots,
            how="left",
        )
        members = materialize(
            labelled_df.selectExpr(
                *ROW_KEY, "text_hash", "coalesce(root, text_hash) AS family"
            )
        )
        representative = F.expr("min_by(version, struct(text_hash, version)) AS leader")
        clusters = materialize(
            members.frame.groupBy("family")
            .agg(representative, F.expr("count(1) AS rows"))
            .where("rows > 1")
        )
        duplicates_df = attach(members, clusters).selectExpr(
            *ROW_KEY, "family", "version = leader AS leads"
        )
        return scratch.keep(materialize(duplicates_df.distinct()))


def _compute_sketches(texts: DataFrame) -> DataFrame:
    """Compute each row's sketch and LSH band buckets. Texts without words get no buckets."""
    passthrough_cols = [*ROW_KEY, "language", "text_hash"]

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, sizes = super_minhash.build_shingle_sets(
            TextBatch.of(batch["text"]), SHINGLE_WORDS
        )
        signatures = super_minhash.compute_signatures(shingles, sizes)
        buckets = super_minhash.hash_bands(signatures, BAND_SLOTS)[sizes > 0, :BANDS]
        sketches = [
            row.tobytes() for row in signatures[:, -SKETCH_SLOTS:].astype(np.uint8)
        ]
        return [
            *(batch[name] for name in passthrough_cols),
            sketches,
            arrays.to_list_array(buckets.ravel(), BANDS * (sizes > 0)),
        ]

    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in passthrough_cols),
            "sketch BINARY",
            "buckets ARRAY<BIGINT>",
        ]
    )
    return tasks.map_texts(
        texts.select(*passthrough_cols, "text"), sketch_batch, schema, CHUNK_BYTES
    )


def _links(sketched_rows: MaterializedTable) -> DataFrame:
    """Return (id, root) edges between the hashes of similar texts.

    Each bucket picks its own pseudorandom pivot (`host`), so a text that is not similar enough to one
    pivot is still compared with many others.
    """
    exploded_df = sketched_rows.frame.selectExpr(
        "text_hash", "language", "explode(buckets) AS bucket"
    )
    bucket_entries = MaterializedTable(
        exploded_df.selectExpr("text_hash", "bucket ^ language AS bucket"),
        BANDS * sketched_rows.rows,
    )
    buckets = bucket_entries.frame.groupBy("bucket").agg(
        F.expr("min_by(text_hash, xxhash64(text_hash, bucket)) AS host"),
        F.expr("min(text_hash) < max(text_hash) AS shared"),
    )
    collisions = attach(
        bucket_entries, materialize(buckets.where("shared").drop("shared"))
    ).where("text_hash <> host")
    candidate_pairs = materialize(collisions.select("text_hash", "host").distinct())
    sketches = materialize(sketched_rows.frame.select("text_hash", "sketch").distinct())
    pairs_with_sketches = attach(
        candidate_pairs,
        sketches,
        sketches.select("text_hash AS host", "sketch AS host_sketch"),
    )
    return tasks.map_partitions(pairs_with_sketches, _filter_similar_pairs, LINK_SCHEMA)


def _filter_similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        sketches, pivot_sketches = (
            TextBatch.of(batch[name]).data.reshape(-1, SKETCH_SLOTS)
            for name in ("sketch", "host_sketch")
        )
        is_similar = (sketches == pivot_sketches).mean(axis=1) >= MIN_SIMILARITY
        endpoints = np.stack([batch["text_hash"].to_numpy(), batch["host"].to_numpy()])[
            :, is_similar
        ]
        yield [endpoints.max(axis=0), endpoints.min(axis=0)]
