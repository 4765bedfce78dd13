"""Turn raw documents into training tokens: filter, deduplicate documents and passages, mix and encode.

Each stage is a function of (spark, docs, sf_dir) that processes all rows of `docs`. Every stage but the
last preserves its input columns, including any extra ones. All stages accept an empty DataFrame, and
texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.mixing import assign_cyclic_weights, mix_sources
from edgeflow.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from edgeflow.llm.pieces import encode_pieces
from edgeflow.llm.quality import drop_low_quality
from edgeflow.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from edgeflow.llm.repeated_passages import remove_repeats
from edgeflow.llm.tables import read_corpus
from edgeflow.plans.scratch import materialize, temporary_tables
from edgeflow.session import build_session
from edgeflow.sources import folders

# A passage of more than 50 words exceeds this length even if its words average only three letters.
MIN_PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outside the perplexity range for their language.

    A null language has its own range. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact duplicates, near-duplicates or repeated rows.

    Rows with no id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and set `n_chars` to the length of the remaining text.

    All rows are kept, including those that become empty. Null texts stay null.
    """
    return remove_repeats(docs, MIN_PASSAGE_BYTES).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by weight. Upsampled rows keep their id; null is a separate source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `piece_ids`, `n_pieces` and `lossless`. Null or empty text has no pieces."""
    return encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs, previous = read_corpus(spark, sf_dir), None
    for _, stage in STAGES:
        with temporary_tables() as scratch:
            result = scratch.keep(materialize(stage(spark, docs, sf_dir)))
        if previous:
            previous.discard()
        docs, previous = result.frame, result
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the encoded documents into a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("edgeflow corpus pipeline")
    folders.require_path_absent(spark, args.output)
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
