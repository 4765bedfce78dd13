"""Corpus operators with their production settings, each exposed as a function of (spark, data directory).

Where a result, or its model-independent part, can be expressed in SQL, the equivalent DuckDB statement
is defined next to the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm import mixing, sharding
from edgeflow.llm.language_id import identify_languages
from edgeflow.llm.language_profiles import LanguageProfiles
from edgeflow.llm.licenses import scan_licenses
from edgeflow.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from edgeflow.llm.pieces import encode_pieces
from edgeflow.llm.quality import assess_quality
from edgeflow.llm.repeated_passages import find_repeats
from edgeflow.llm.tables import read_corpus
from edgeflow.llm.token_counts import count_tokens
from edgeflow.llm.vector_search import BitSlicedIndex

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(read_corpus(spark, sf_dir), BYTE_TOKENIZER)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_corpus(spark, sf_dir), SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and positions of mentions of the three most common ones."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention["name"].isin(*BASE_LICENSE_NAMES)
    )
    return (
        scan_licenses(read_corpus(spark, sf_dir))
        .withColumn("base", base_mentions)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


BASE_LICENSE_MENTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS number
    FROM documents
), words AS (
    SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), labelled AS (
    SELECT number, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
            THEN 'gpl' END AS label
    FROM words WINDOW reading AS (PARTITION BY number ORDER BY place)
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (number)
GROUP BY number
"""


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each web page, using profiles fitted on all labelled documents."""
    return identify_languages(
        read_corpus(spark, sf_dir, "pages"),
        LanguageProfiles.fit(read_corpus(spark, sf_dir)),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with at most three copies of each."""
    documents = read_corpus(spark, sf_dir)
    plan_df = mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        budget=1.0,
        max_repeats=3.0,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's piece ids with 10% BPE-dropout, and whether they decode back to its text."""
    return encode_pieces(read_corpus(spark, sf_dir), PIECE_MODEL, dropout=0.1)


def stable_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    bytes_expr = "binary(coalesce(text, ''))"
    digests_df = read_corpus(spark, sf_dir).selectExpr(
        "doc_id", f"length({bytes_expr}) + 1L AS size", f"crc32({bytes_expr}) AS crc"
    )
    return sharding.assign_shards(digests_df, SHARDS).select(
        "doc_id",
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by quantized inner product, excluding itself."""
    embeddings = read_corpus(spark, sf_dir, "embeddings")
    return BitSlicedIndex(embeddings, scale=256).search(
        embeddings.where("vec_id % 50 = 0"), limit=5
    )


NEAREST_VECTORS_SQL = """
WITH codes AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.code, other.code)]), 0)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM codes WHERE vec_id % 50 = 0) AS query
    JOIN codes AS other ON other.vec_id <> query.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its perplexity, and whether it is kept."""
    return assess_quality(read_corpus(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicated 400-byte substrings, and a hash of the remainder."""
    return find_repeats(read_corpus(spark, sf_dir), min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remainder) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )
