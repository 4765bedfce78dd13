"""Schemas and a reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
