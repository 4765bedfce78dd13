"""Small test corpora and helpers for building them. All text defined here is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.tables import SCHEMAS
from edgeflow.llm.texts import TextBatch
from tests.helpers import to_arrow_table, frame

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh wh".split(),
    "fr": "eau ou é è ier que ment aux oi elle ç tre le ai".split(),
    "de": "sch ein ung ber lich ü ä ß heit ver ge tz pf ach".split(),
}

# Column names the operators use internally, for testing name collisions with input columns.
CLASHING_COLUMNS = (
    "id version row ranges root size copies draw content copy count position name unnamed kept model block offset "
    "target rate weight key n_tokens n_words component_id _lane _range"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\x0b\x0c",
    "a",
    "A b",
    "a b",
    "\x00 \x00\x00",
    "é É 😀 中文",
    "it's we'll 'tis ''s",
    "<|endoftext|>",
    "x<|endoftext|> y",
    "\ufeffmarked",
    "▁ under ▁bar",
    "1234567 ½ ٣",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of the given language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_numbered_documents(texts: Iterable[str | None]) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, extreme and duplicate IDs, duplicate rows and texts, and a very long text."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 90)
    rows = [make_document(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        make_document(200 + i, generate_text(rng, 80), source="books")
        for i in range(40)
    ]
    rows += [
        make_document(
            300 + i,
            f"{generate_text(rng, 90)} {shared_passage} {generate_text(rng, 40)}",
        )
        for i in range(3)
    ]
    rows += [
        make_document(7, duplicate_text),
        make_document(-(2**63), duplicate_text.upper()),
        make_document(2**63 - 1, replace_random_words(rng, duplicate_text, 1)),
    ]
    rows += [
        make_document(None, duplicate_text),
        make_document(None, None, None, None),
        make_document(8, generate_text(rng, 50), None, None),
    ]
    rows += [make_document(9, generate_text(rng, 70, "fr"), "fr", "")] * 3
    return [*rows, make_document(0, generate_text(rng, 200_000), source="long")]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, SCHEMAS["documents"]).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def make_text_batch(texts: Iterable[str | bytes | None]) -> TextBatch:
    return TextBatch.of(pa.array(list(texts), pa.large_binary()))


def write_data_dir(path: Path, **tables: Iterable[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows, SCHEMAS[name]), path / f"{name}.parquet")
    return str(path)


def get_test_data_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_test_rows(
    table_name: str = "documents", scale: str = "sf0.001"
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            Path(get_test_data_dir(scale)) / f"{table_name}.parquet"
        ).to_pylist()
    ]
