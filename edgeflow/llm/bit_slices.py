"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil 2001).

A bitmap has one bit per row, packed into 64-bit words along an array's last axis. An integer column
is stored as a list of bitmaps (its bit slices), least significant bit first.
"""

from __future__ import annotations

import numpy as np


def pack(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into bitmaps."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def build_bit_slices(values: np.ndarray) -> np.ndarray:
    """Index a (rows, attributes) array of non-negative integers as (bits, attributes) bitmaps."""
    num_bits = max(1, int(values.max(initial=0)).bit_length())
    return np.stack([pack(values.T >> bit & 1 == 1) for bit in range(num_bits)])


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute the bit slices of each row's weighted attribute sum for all queries (rows of `weights`) at once.

    For a negative weight, its magnitude is applied to the complemented attribute. This adds the same
    constant to every sum of that query, so their order is preserved.
    """
    num_bits, num_attributes, num_words = slices.shape
    addends = np.concatenate(
        [slices, ~slices, np.zeros((num_bits, 1, num_words), np.uint64)], axis=1
    )
    addend_idx = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = np.abs(weights)
    # For each weight bit, collect the addend indices it selects, padded to equal length with the all-zero addend.
    selections = []
    for bit in range(int(magnitudes.max(initial=0)).bit_length()):
        selected = magnitudes >> bit & 1 == 1
        selections.append(
            np.sort(np.where(selected, addend_idx, 2 * num_attributes))[
                :, : selected.sum(axis=1).max()
            ].T
        )

    sums = []
    carries = []
    zeros = np.zeros((1, len(weights), num_words), np.uint64)
    while carries or len(sums) < num_bits + len(selections) - 1:
        position = len(sums)
        shifted = [
            addends[position - bit][indices]
            for bit, indices in enumerate(selections)
            if 0 <= position - bit < num_bits
        ]
        sum_slice, carries = _add_bitmaps(np.concatenate([zeros, *shifted, *carries]))
        sums.append(sum_slice)
    return sums


def select_top_k_rows(
    sums: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` eligible rows with the largest sums for each query, as (query, row) indices.

    Scans from the most significant slice down, tracking rows confirmed in the top k and rows still tied
    at the cutoff. Rows tied at the end have equal sums; those with the lowest indices fill the remaining slots.
    """
    confirmed = np.zeros_like(eligible)
    boundary = eligible
    for bitmap in reversed(sums):
        candidates = confirmed | boundary & bitmap
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, candidates)
        boundary = boundary & np.where(exceeds_k, bitmap, ~bitmap)
    tied = unpack_bitmaps(boundary)
    remaining = k - np.bitwise_count(confirmed).sum(
        axis=1, keepdims=True, dtype=np.int32
    )
    return np.nonzero(
        unpack_bitmaps(confirmed)
        | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )


def decode_sums(
    sums: list[np.ndarray], query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced sums at the given (query, row) indices, modulo 2**64."""
    values = np.zeros(len(row_idx), np.uint64)
    word_idx = row_idx // 64
    shifts = (row_idx % 64).astype(np.uint64)
    for position, bitmap in enumerate(sums[:64]):
        values |= (bitmap[query_idx, word_idx] >> shifts & 1) << position
    return values.view(np.int64)


def _add_bitmaps(stack: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of the same bit position with a tree of full adders. Returns the sum bit and stacks of carries.

    The first bitmap must be all zeros; it is the last adder's third input when only two addends remain.
    """
    carries = []
    while len(stack) > 2:
        num_adders = max(1, (len(stack) - 1) // 3)
        first, second, third = stack[len(stack) - 3 * num_adders :].reshape(
            3, num_adders, *stack.shape[1:]
        )
        carry = first & second
        first ^= second
        carry |= first & third
        first ^= third
        carries.append(carry)
        stack = stack[: len(stack) - 2 * num_adders]
    return stack[-1].copy(), carries
