"""Tests for compact round-trip serialization of arrays in a binary column."""

import numpy as np
import pyarrow as pa

from edgeflow.functions.packed import serialize_arrays, load


def test_round_trip_preserves_dtypes_and_values_and_returns_writable_arrays():
    longs = np.array([0, -1, 2**63 - 1, -(2**63), 300])
    arrays = [
        longs,
        longs[::2],
        longs[:0],
        longs[:1],
        longs.astype(np.uint16),
        longs / 3,
        longs > 0,
        longs[None],
    ]
    for original, restored in zip(
        arrays, load(pa.scalar(serialize_arrays(arrays))), strict=True
    ):
        np.testing.assert_array_equal(restored, original, strict=True)
        assert restored.flags.writeable


def test_ids_are_serialized_with_minimal_byte_width():
    assert (
        len(serialize_arrays([np.random.default_rng(0).integers(2**24, size=10_000)]))
        < 31_000
    )
