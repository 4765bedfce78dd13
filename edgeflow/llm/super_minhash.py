"""Shingle sets, SuperMinHash signatures (Ertl 2017) and LSH banding.

Each element permutes the signature slots and generates the candidate value `rank + fraction` for the
slot at each rank; every slot keeps its minimum. One element can therefore determine only a few slots,
so the fraction of equal slots estimates Jaccard similarity with lower variance than independent hashes.
"""

from __future__ import annotations

import numpy as np

from edgeflow.llm import arrays
from edgeflow.llm.texts import TextBatch

NUM_SLOTS = 256
_EMPTY_SLOT = np.uint64(2**64 - 1)


def build_shingle_sets(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles of `shingle_size` words, and the count per text.

    ASCII letters are lowercased. A text with fewer words has one shingle, and a text without words has none.
    """
    words = texts.lowered().words()
    hashes, _, counts = words.windows(shingle_size)
    short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
    short_word_counts = words.counts[short_rows]
    word_offsets = arrays.lengths_to_offsets(words.counts)[short_rows]
    positional_hashes = words.hashes[
        arrays.concat_ranges(word_offsets, short_word_counts)
    ] ^ arrays.mix64(arrays.concat_ranges(0, short_word_counts))
    hashes = np.insert(
        hashes,
        arrays.lengths_to_offsets(counts)[short_rows],
        arrays.row_sums(arrays.mix64(positional_hashes), short_word_counts, np.uint64),
    )
    counts[short_rows] = 1

    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = arrays.mark_run_starts(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes.compress(is_distinct), arrays.row_sums(is_distinct, counts)


def compute_signatures(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one signature of NUM_SLOTS values per set.

    All sets are processed together, one rank at a time. A set stops early once all its slots are
    filled, since later ranks cannot produce a smaller value. Large sets finish after the first rank.
    """
    signatures = np.full((len(counts), NUM_SLOTS), _EMPTY_SLOT)
    active_sets = np.flatnonzero(counts)
    slot_offsets = arrays.lengths_to_row_indices(counts) * NUM_SLOTS
    # Permutations are allocated lazily, only for elements still active after the first rank.
    permutations = permutation_offsets = None
    for rank in range(NUM_SLOTS):
        random_bits = arrays.mix64(
            elements + np.uint64(rank * int(arrays.GOLDEN_GAMMA) % 2**64)
        )
        # One step of a Fisher-Yates shuffle: swap index `rank` with an index at or after it.
        swap_indices = (rank + ((random_bits >> 32) * (NUM_SLOTS - rank) >> 32)).view(
            np.int64
        )
        slots = (
            swap_indices
            if permutations is None
            else permutations.take(permutation_offsets + swap_indices)
        )
        np.minimum.at(
            signatures.ravel(),
            slot_offsets + slots,
            rank << 32 | random_bits & 0xFFFFFFFF,
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        active_indices = np.flatnonzero(np.repeat(has_empty_slots, counts[active_sets]))
        if not len(active_indices):
            break
        active_sets = active_sets[has_empty_slots]
        elements = elements.take(active_indices)
        slot_offsets = slot_offsets.take(active_indices)
        if permutations is None:
            permutations = np.tile(np.arange(NUM_SLOTS, dtype=np.uint8), len(elements))
            permutation_offsets = np.arange(len(elements)) * NUM_SLOTS
        else:
            permutation_offsets = permutation_offsets.take(active_indices)
        permutations[permutation_offsets + swap_indices.take(active_indices)] = (
            permutations.take(permutation_offsets + rank)
        )
    return signatures


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at similarity `threshold` is at most `miss_rate`."""
    valid_widths = [
        width
        for width in range(1, NUM_SLOTS + 1)
        if (1 - threshold**width) ** (NUM_SLOTS // width) <= miss_rate
    ]
    if not valid_widths:
        raise ValueError(
            f"no banding finds pairs of similarity {threshold} that reliably"
        )
    return max(valid_widths)


def hash_bands(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Split each signature into bands of `band_width` slots and return one hash per band."""
    num_bands = NUM_SLOTS // band_width
    salted_hashes = arrays.mix64(
        signatures[:, : num_bands * band_width]
        ^ arrays.mix64(np.arange(num_bands * band_width))
    )
    return (
        salted_hashes.reshape(len(signatures), num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )
