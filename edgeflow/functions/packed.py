"""Serialization of NumPy arrays to binary columns, and array helpers shared by tasks that process node blocks."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_arrays(arrays: tuple | None) -> bytes | None:
    if arrays is None:
        return None
    pickled = pickle.dumps(
        [_split_byte_planes(values) for values in arrays], protocol=4
    )
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def load(cell: pa.Scalar) -> tuple:
    payload = cell.as_buffer()
    pickled = pa.decompress(
        payload[8:], int.from_bytes(payload[:8].to_pybytes()), "zstd"
    )
    return tuple(_join_byte_planes(*encoded) for encoded in pickle.loads(pickled))


def _split_byte_planes(values: object) -> tuple:
    """Split an integer array into one array per significant byte to improve compression. Other values are unchanged."""
    if (
        not isinstance(values, np.ndarray)
        or values.dtype.kind not in "iu"
        or values.ndim != 1
        or values.itemsize == 1
    ):
        return None, values
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    num_planes = (
        int(
            little_endian.view(f"<u{little_endian.itemsize}").max(initial=1)
        ).bit_length()
        + 7
    ) // 8
    return little_endian.dtype.str, [
        little_endian.view(np.uint8)[offset :: little_endian.itemsize].copy()
        for offset in range(num_planes)
    ]


def _join_byte_planes(dtype: str | None, planes: object) -> object:
    if dtype is None:
        return planes
    values = np.zeros(len(planes[0]), dtype)
    for offset, plane in enumerate(planes):
        values.view(np.uint8)[offset :: values.itemsize] = plane
    return values


def rebatch_columns(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Combine Arrow batches into chunks of about `target_rows` rows and yield each chunk as NumPy columns."""
    batches = filter(len, batches)
    for first_batch in batches:
        buffered, num_rows = [first_batch], len(first_batch)
        while num_rows < target_rows and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_rows += len(batch)
        yield [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]


def pack_partitions(partition_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Return one row per partition, with its id in `part` and its serialized column values in `arrays`."""
    order = np.argsort(downcast_counts(partition_ids), kind="stable")
    starts = find_run_starts(partition_ids[order])
    payloads = [
        serialize_arrays(column[rows] for column in columns)
        for rows in np.split(order, starts)[1:]
    ]
    return pa.table(
        {
            "part": partition_ids[order[starts]].astype(np.int32),
            "arrays": pa.array(payloads, pa.binary()),
        }
    )


def concat_payloads(payloads: Iterable[pa.Scalar]) -> list[np.ndarray]:
    """Deserialize one or more payloads and concatenate them column by column."""
    return [
        np.concatenate(column_chunks) for column_chunks in zip(*map(load, payloads))
    ]


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def reduce_sorted_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce `values` by sorted `keys`, returning the distinct keys and their aggregates. May overwrite `values`."""
    starts = find_run_starts(keys)
    if values.ndim == 1:
        return keys[starts], reducer.reduceat(values, starts)
    # `reduceat` is slow on matrices, so use a pairwise tree reduction within each run.
    run_offsets = concat_ranges(0, np.diff(starts, append=len(keys)))
    pending, stride = np.flatnonzero(run_offsets), 1
    while len(pending):
        merge_mask = run_offsets[pending] & stride > 0
        rows = pending[merge_mask]
        values[rows - stride] = reducer(values[rows - stride], values[rows])
        pending, stride = pending[~merge_mask], 2 * stride
    return keys[starts], values.take(starts, axis=0)


def sum_by_slot(size: int, messages: Iterable[tuple]) -> np.ndarray:
    """Sum (slots, values) messages into a float64 array of length `size`. Slots must be unique within a message."""
    sums = np.zeros(size)
    for slots, values in messages:
        sums[slots] += values
    return sums


def sum_by_pair(
    major: np.ndarray, minor: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum `values` by (major, minor) index pair, returning the sorted distinct pairs and their sums."""
    keys = major.astype(np.int64) * (int(minor.max(initial=0)) + 1) + minor
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return (
        major[order[starts]],
        minor[order[starts]],
        np.add.reduceat(values[order], starts),
    )
