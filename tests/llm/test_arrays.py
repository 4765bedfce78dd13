"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeflow.llm import arrays, tasks
from edgeflow.llm.texts import TextBatch
from tests.llm.samples import make_text_batch

KEYS = st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(st.dictionaries(KEYS, st.integers(0, 99)), st.lists(KEYS))
def test_sorted_hash_map_matches_dict_lookup(entries, extra_keys):
    hash_map = arrays.SortedHashMap(
        np.array(list(entries), np.uint64),
        np.array(list(entries.values()), np.int64),
        -1,
    )
    lookup_keys = [*entries, *extra_keys]
    assert hash_map[np.array(lookup_keys, np.uint64)].tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = make_text_batch(texts).words()
    expected = [text.encode().split() for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    pairs = set(
        zip(
            words.hashes.tolist(),
            (word for text_words in expected for word in text_words),
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_text_batch_respects_offset_of_sliced_array_with_nulls():
    assert TextBatch.of(
        pa.array(["skipped", "a", None, "é"])[1:]
    ).to_arrow().to_pylist() == [b"a", b"", "é".encode()]


def test_split_text_batches_preserves_row_order_and_keeps_long_rows_intact():
    texts = ["a" * size for size in (3, 0, 4, 50, 1, 9, 9)]
    chunks = [
        batch["text"].to_pylist()
        for batch in tasks.split_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[:-1])) < 10 for chunk in chunks)
