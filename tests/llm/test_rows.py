"""Test matching rows by key, with and without a Bloom filter."""

import pytest

from edgeflow.llm.rows import drop_rows, row_key_columns, bloom_prefilter
from edgeflow.plans.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm import samples

ROWS = [
    *samples.make_numbered_documents(str(i % 10) for i in range(2000)),
    samples.make_document(None, "1"),
]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(crowded):
    texts_df = samples.create_documents_df(crowded, ROWS).select(
        *row_key_columns("text"), "text"
    )
    filtered_df = bloom_prefilter(
        texts_df, materialize(texts_df.where("text = '0'").drop("text"))
    )
    assert filtered_df.where("text = '0'").count() == 200
    assert filtered_df.count() < 260


@pytest.mark.parametrize("session", ["spark", "crowded"])
@pytest.mark.parametrize("content", [(), ("text",)])
def test_drop_rows_removes_exactly_the_matching_keys(request, session, content):
    docs_df = samples.create_documents_df(
        request.getfixturevalue(session), ROWS
    ).selectExpr("*", "1 AS word", "2 AS version")
    keys_to_drop = materialize(
        docs_df.where("text = '0'").select(*row_key_columns(*content))
    )
    assert_same_rows(
        drop_rows(docs_df, keys_to_drop, *content),
        [(*row, 1, 2) for row in ROWS if row[1] != "0"],
    )
