"""Test the corpus pipeline end to end, and its stages and queries on edge-case and empty inputs."""

import random
import string
from collections import Counter

import pytest

import corpus_pipeline
from edgeflow.llm import queries
from edgeflow.llm.__main__ import QUERIES
from edgeflow.llm.pieces import decode_pieces
from edgeflow.plans.scratch import materialize
from tests.helpers import to_tuples
from tests.llm import samples


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_texts = [samples.generate_text(rng, 200) for _ in range(120)]
    repeated_passage = samples.generate_text(rng, 51)
    contexts = [
        (
            samples.generate_text(rng, 100) + left,
            right + samples.generate_text(rng, 100),
        )
        for left, right in ("()", "[]")
    ]
    # The low-quality texts are synthetic.
    gibberish = " ".join(
        "".join(rng.sample(string.ascii_letters, 7)) for _ in range(99)
    )
    low_quality_texts = [None, "too short", "buy now " * 50, gibberish]
    duplicates = [clean_texts[0], samples.replace_random_words(rng, clean_texts[1], 1)]
    texts = [
        *clean_texts,
        *(repeated_passage.join(context) for context in contexts),
        *low_quality_texts,
        *duplicates,
    ]

    encoded_df = corpus_pipeline.run(
        spark,
        samples.write_data_dir(
            tmp_path, documents=samples.make_numbered_documents(texts)
        ),
    )
    expected = [*clean_texts, *map("".join, contexts)]
    assert sorted(to_tuples(decode_pieces(encoded_df, queries.PIECE_MODEL))) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_clashing_columns(spark, name, stage):
    rows = samples.make_edge_case_documents()
    docs_df = samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    result_df = materialize(stage(spark, docs_df, "")).frame
    output_ids = Counter(doc_id for (doc_id,) in to_tuples(result_df.select("doc_id")))
    input_ids = Counter(row[0] for row in rows)
    if name == "sentencepiece_encoding":
        assert output_ids == input_ids
        assert result_df.where("NOT lossless").isEmpty()
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert output_ids and output_ids.keys() <= input_ids.keys()
        assert result_df.where("NOT n_chars <=> length(text) OR id <> 'mine'").isEmpty()


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert (
        to_tuples(
            query(
                spark,
                samples.write_data_dir(tmp_path, documents=[], embeddings=[], pages=[]),
            )
        )
        == []
    )
