"""NumPy building blocks for work inside a task: ragged arrays, 64-bit hashing and hash lookups.

A ragged array is a flat array together with the `lengths` of its consecutive rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row; zero for an empty one."""
    sums = np.zeros(len(lengths), dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=dtype
    )
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element and each one that differs from its predecessor in any column."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def find_true_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_slices(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Cut rows into consecutive slices of about `capacity` in size. A larger row stays whole."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // capacity)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Combine every window of `width` elements, in passes that each double the window.

    The two halves of the last pass may overlap. Each value already stands for `covered` elements.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers. Different values stay different."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def mix64_scalar(value: int) -> int:
    """`mix` for a single Python integer, taken modulo 2**64."""
    value = (value + int(GOLDEN_GAMMA)) % 2**64
    value = (value ^ value >> 30) * int(_FIRST_MULTIPLIER) % 2**64
    value = (value ^ value >> 27) * int(_SECOND_MULTIPLIER) % 2**64
    return value ^ value >> 31


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two numbers below 2**31 into one."""
    return left.astype(np.int64) << 32 | right


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hashes of two hashes in sequence."""
    chained = earlier * _FIRST_MULTIPLIER
    chained ^= chained >> 32
    chained += later
    chained *= _SECOND_MULTIPLIER
    return chained


def read_8byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same in every process."""
    lengths = ends - starts
    loads = read_8byte_windows(data)
    hashes = mix64(loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    place = concat_ranges(1, further)
    at = np.repeat(starts[longer], further) + 8 * place
    chunks = (
        loads[at]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends[longer], further) - at, 8)]
    )
    hashes[longer] += row_sums(mix64(chunks ^ mix64(place)), further, np.uint64)
    return chain(hashes, lengths.astype(np.uint64))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class SortedHashMap:
    """A read-only map from distinct 64-bit keys to numbers, held as arrays sorted by hashed key.

    The hash is a bijection, so lookups are exact. A directory of its leading bits takes a search
    to within a step or two of its key.
    """

    def __init__(
        self, keys: np.ndarray | pa.ChunkedArray, values: np.ndarray, missing: float
    ):
        # A last entry with the largest hash ends every search. All is done in place, since a map may be large.
        self._hashes = np.full(len(keys) + 1, 2**64 - 1, np.uint64)
        self._values = np.full(len(keys) + 1, missing, values.dtype)
        hashes = self._hashes[:-1]
        np.multiply(keys, GOLDEN_GAMMA, out=hashes, dtype=np.uint64, casting="unsafe")
        values.take(np.argsort(hashes), out=self._values[:-1], mode="clip")
        hashes.sort()

        bits = len(keys).bit_length() + 1
        self._shift = 64 - bits
        self._directory = np.zeros(2**bits + 1, np.int32)
        np.add.at(
            self._directory[1:], (hashes >> self._shift).view(np.int64), np.int32(1)
        )
        np.cumsum(self._directory, out=self._directory)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64)
        hashes *= GOLDEN_GAMMA
        at = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        found = self._hashes.take(at)
        behind = np.flatnonzero(found < hashes)
        while len(behind):
            at[behind] = further = at.take(behind) + 1
            found[behind] = met = self._hashes.take(further)
            behind = behind[met < hashes.take(behind)]
        return self._values.take(np.where(found == hashes, at, -1))
