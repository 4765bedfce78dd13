"""Skew-aware routing of id columns to partitions as compressed messages, and shared array helpers for the tasks."""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from edgeflow.functions.packed import (
    serialize_arrays,
    load,
    downcast_counts,
    concat_ranges,
    find_run_starts,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task receives messages in this order: build side (HELD), probe side (PASSING), point lookups (PINPOINTED).
HELD, PASSING, PINPOINTED = range(3)
# Approximate chunk size for rows that a task streams or expands.
CHUNK_ROWS = 1_000_000


class SkewPartitioner:
    """Partition both sides of a join on an id, salting hot keys to handle skew.

    Ids are hashed into `count` partitions. Each `hot` entry (id, build rows, probe rows) gets dedicated partitions
    instead: both sides are split into salt buckets of about `capacity` rows, with one partition per pair of buckets.
    """

    def __init__(self, count: int, capacity: int, hot: Iterable[tuple] = ()):
        hot_key_stats = np.array(sorted(hot), np.int64).reshape(-1, 3).T
        self.count = count
        self.hot = hot_key_stats[0]
        self._sizes = hot_key_stats[1:]
        self._lanes = np.maximum(-(-self._sizes // capacity), 1)
        self._firsts = count + np.cumsum([0, *self._lanes.prod(axis=0)])
        self.parts = int(self._firsts[-1])

    def is_hot(self, ids: np.ndarray) -> np.ndarray:
        return search_sorted_ids(self.hot, ids)[1]

    def held_rows(self, ids: np.ndarray, local_counts: np.ndarray) -> np.ndarray:
        """Return each id's build-side row count: the local count, or a shared estimate if the id spans buckets."""
        is_split = self._lanes[HELD] > 1
        return override_values(
            local_counts, ids, self.hot[is_split], self._sizes[HELD, is_split]
        )

    def cells(
        self, ids: np.ndarray, build_salts: np.ndarray, probe_salts: np.ndarray
    ) -> np.ndarray:
        """Return the partition in which the build and probe rows with these ids and salts are joined."""
        partition_ids, (indices, hot_mask) = _hash_partition(
            ids, self.count
        ), search_sorted_ids(self.hot, ids)
        build_buckets, probe_buckets = self._lanes[:, indices[hot_mask]]
        partition_ids[hot_mask] = (
            self._firsts[indices[hot_mask]]
            + _hash_partition(build_salts[hot_mask], build_buckets) * probe_buckets
            + _hash_partition(probe_salts[hot_mask], probe_buckets)
        )
        return partition_ids

    def deal(
        self, side: int, ids: np.ndarray, salts: np.ndarray, *extra_columns: np.ndarray
    ) -> Iterator[tuple]:
        """Build messages that route each row to its salt bucket, replicated for every bucket of the other side."""
        zero_salts = np.zeros_like(ids)
        partition_ids = self.cells(
            ids, *((salts, zero_salts) if side == HELD else (zero_salts, salts))
        )
        if (self._lanes[1 - side] == 1).all():
            return build_messages(partition_ids, side, ids, salts, *extra_columns)
        replicas, strides, (indices, hot_mask) = (
            np.ones_like(ids),
            np.ones_like(ids),
            search_sorted_ids(self.hot, ids),
        )
        replicas[hot_mask] = self._lanes[1 - side, indices[hot_mask]]
        if side == PASSING:
            strides[hot_mask] = self._lanes[PASSING, indices[hot_mask]]
        partition_ids = np.repeat(partition_ids, replicas) + np.repeat(
            strides, replicas
        ) * concat_ranges(0, replicas)
        return build_messages(
            partition_ids,
            side,
            *(np.repeat(column, replicas) for column in (ids, salts, *extra_columns)),
        )

    def pinpoint(
        self, ids: np.ndarray, probe_salts: np.ndarray, build_salts: np.ndarray
    ) -> Iterator[tuple]:
        """Build point-lookup messages that route each probe row only to the partition for its (id, build salt)."""
        return build_messages(
            self.cells(ids, build_salts, probe_salts),
            PINPOINTED,
            ids,
            probe_salts,
            build_salts,
        )


class PartitionReader:
    """Reader for the (part, side, arrays) messages of one partition. Sides must be read in ascending order."""

    def __init__(self, messages: Iterator[tuple]):
        self._parcels = messages
        self._next = next(messages, None)

    def chunks(
        self, side: int, target_rows: float = CHUNK_ROWS
    ) -> Iterator[list[np.ndarray]]:
        """Yield the columns of one side in chunks of about `target_rows` rows."""
        while self._next and self._next[1] == side:
            chunk, num_rows = [], 0
            while num_rows < target_rows and self._next and self._next[1] == side:
                chunk.append(decode_message(self._next[2]))
                num_rows, self._next = num_rows + len(chunk[-1][0]), next(
                    self._parcels, None
                )
            chunk = [np.concatenate(arrays) for arrays in zip(*chunk)]
            yield chunk

    def whole(self, side: int, num_columns: int) -> list[np.ndarray]:
        """Read all rows of one side, returning `num_columns` empty arrays if there are none."""
        return next(self.chunks(side, math.inf), [np.zeros(0, np.int64)] * num_columns)


def build_messages(
    partition_ids: np.ndarray, side: int, *columns: np.ndarray
) -> Iterator[tuple]:
    """Yield one (part, side, columns) message per partition, sorted by the first column to improve compression."""
    order = np.argsort(columns[0], kind="stable")
    for partition_id, rows in group_by_partition(partition_ids[order]):
        row_indices = order[rows]
        yield partition_id, side, [column[row_indices] for column in columns]


def group_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct partition id with its row indices, preserving row order."""
    order = np.argsort(downcast_counts(partition_ids), kind="stable")
    starts = find_run_starts(partition_ids[order])
    return zip(partition_ids[order[starts]].tolist(), np.split(order, starts)[1:])


def seal(columns: Iterable[np.ndarray]) -> bytes:
    """Serialize columns, using run-length encoding for repeated ids and delta encoding for ascending ids."""
    encoded = []
    for values in columns:
        base = run_lengths = None
        if (
            values.dtype == np.int64
            and len(values) > 1
            and values.view(np.uint64).max() > 255
        ):
            starts = find_run_starts(values)
            if 3 * len(starts) < 2 * len(values):
                values, run_lengths = values[starts], np.diff(
                    starts, append=len(values)
                )
            if (values[1:] >= values[:-1]).all():
                base = int(values[0])
                values = np.diff(values, prepend=values[0])
        encoded += [values, base, run_lengths]
    return serialize_arrays(encoded)


def decode_message(payload: pa.Scalar) -> list[np.ndarray]:
    columns = []
    for values, base, run_lengths in itertools.batched(load(payload), 3):
        values = values if base is None else np.cumsum(values) + base
        columns.append(
            values if run_lengths is None else np.repeat(values, run_lengths)
        )
    return columns


def search_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search `sorted_ids` for each id, returning the indices and a mask of the ids that were found."""
    if not len(sorted_ids):
        return np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == ids


def override_values(
    values: np.ndarray, ids: np.ndarray, override_ids: np.ndarray, overrides: np.ndarray
) -> np.ndarray:
    """Return `values`, substituting `overrides` for ids found in `override_ids`, which must be sorted."""
    indices, found = search_sorted_ids(override_ids, ids)
    return np.where(found, overrides[indices], values) if len(override_ids) else values


def find_row_ranges(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and row count of each id in `sorted_ids`."""
    starts = np.searchsorted(sorted_ids, ids)
    return starts, np.searchsorted(sorted_ids, ids, "right") - starts


def chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into slices whose `sizes` sum to about `CHUNK_ROWS`."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // CHUNK_ROWS)
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def expand(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode each row's range `[start, start + length)`, yielding (row indices, range values) in chunks."""
    for chunk in chunk_slices(lengths):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), lengths[chunk]
        ), concat_ranges(starts[chunk], lengths[chunk])


def reduce_by_pair(
    major: np.ndarray,
    minor: np.ndarray,
    *values: np.ndarray,
    merge: np.ufunc = np.maximum,
) -> list[np.ndarray]:
    """Reduce `values` by (major, minor) id pair, returning the sorted distinct pairs and their aggregates."""
    keys = _encode_pair_keys(major, minor)
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return [
        major[order[starts]],
        minor[order[starts]],
        *(merge.reduceat(column[order], starts) for column in values),
    ]


def isin_pairs(
    lookup_pairs: Iterable[np.ndarray], major: np.ndarray, minor: np.ndarray
) -> np.ndarray:
    """Return a mask of the (major, minor) pairs that appear in the two `lookup_pairs` columns."""
    keys = _encode_pair_keys(*map(np.concatenate, zip((major, minor), lookup_pairs)))
    return search_sorted_ids(np.sort(keys[len(major) :]), keys[: len(major)])[1]


def lookup_pair_values(
    lookup_pairs: Iterable[np.ndarray],
    values: np.ndarray,
    major: np.ndarray,
    minor: np.ndarray,
) -> np.ndarray:
    """Look up the value of each (major, minor) pair, defaulting to 0. `lookup_pairs` must be distinct and sorted."""
    keys = _encode_pair_keys(*map(np.concatenate, zip((major, minor), lookup_pairs)))
    return override_values(
        np.zeros_like(major), keys[: len(major)], keys[len(major) :], values
    )


def encode_ids(ids: np.ndarray, headroom: int) -> tuple[np.ndarray, int]:
    """Return order-preserving, non-negative codes and an exclusive bound such that `bound * headroom` fits int64."""
    min_id = int(ids.min(initial=0))
    bound = int(ids.max(initial=0)) - min_id + 1
    return (
        (ids - min_id, bound)
        if bound * (headroom + 1) < 2**63
        else (np.unique(ids, return_inverse=True)[1], len(ids))
    )


def _encode_pair_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    minor_codes, bound = encode_ids(minor, len(major))
    return encode_ids(major, bound)[0] * bound + minor_codes


def _hash_partition(ids: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    hashes = ids.astype(np.uint64)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
        hashes = (hashes ^ (hashes >> 31)) * np.uint64(multiplier)
    return (hashes >> 32).astype(np.int64) % count
