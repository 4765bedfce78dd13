"""Priority queue of candidate merges for SentencePiece BPE, with seeded dropout.

A candidate is a pair of adjacent symbols whose concatenation is a vocabulary piece. The best-ranked
candidate (leftmost on ties) is merged, which creates up to two new candidates. A candidate is dropped
if a keyed hash of its text, position and piece falls below the dropout rate. The hash is independent
of processing order, so a retried task drops the same candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

from edgeflow.llm import arrays

MERGED_SYMBOL = -1

# Vectorized merging takes one iteration per merge, so longer segments are cheaper with a per-segment heap.
MAX_BATCHED_LENGTH = 48

_NO_ENTRY = np.iinfo(np.int64).max
_POSITION_MASK = 2**32 - 1


class MergeTable:
    """Maps pairs of pieces to their merged piece, and stores each piece's merge rank."""

    def __init__(self, pair_to_piece: Mapping[tuple[int, int], int], ranks: np.ndarray):
        self.products = pair_to_piece
        self.ranks = ranks.astype(np.int64)
        keys = arrays.pack_pair_keys(*np.array(list(pair_to_piece)).T)
        self.table = arrays.SortedHashMap(
            keys, np.array(list(pair_to_piece.values()), np.int32), -1
        )


class MergeQueue:
    """Merges `symbols` in place, storing each piece at its first character and MERGED_SYMBOL at the rest.

    `seeds` holds one 64-bit value per character, derived from the text's key and the character's position.
    """

    def __init__(
        self, merges: MergeTable, symbols: np.ndarray, seeds: np.ndarray, dropout: float
    ):
        self._merges = merges
        self._symbols = symbols
        self._seeds = seeds
        self._skip_below = min(int(dropout * 2**64), 2**64 - 1)

    def work_off(self, boundaries: np.ndarray) -> None:
        """Apply merges to each segment between consecutive `boundaries` until no candidates remain."""
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_long = lengths > MAX_BATCHED_LENGTH
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            self._merge_alone(slice(start, start + length))
        is_batched = ~is_long & (lengths > 1)
        self._merge_side_by_side(starts[is_batched], lengths[is_batched])

    def _merge_side_by_side(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge the best candidate of every segment in each vectorized step, tracking symbols in a linked list."""
        symbols = self._symbols
        num_symbols = len(self._symbols)
        next_pos = np.arange(1, num_symbols + 1)
        prev_pos = np.arange(-1, num_symbols - 1)
        next_pos[starts + lengths - 1] = prev_pos[starts] = -1
        # For the candidate starting at each symbol: its piece, and its rank and position packed into one integer.
        candidate_pieces = np.empty(num_symbols, np.int32)
        priorities = np.full(num_symbols, _NO_ENTRY)

        pending = arrays.concat_ranges(starts, lengths - 1)
        while len(starts):
            pieces = self._merges.table[
                arrays.pack_pair_keys(
                    symbols.take(pending), symbols.take(next_pos.take(pending))
                )
            ]
            is_mergeable = pieces >= 0
            if self._skip_below:
                dropout_hashes = arrays.mix64(
                    self._seeds.take(pending) + (pieces.astype(np.uint64) << 32)
                )
                is_mergeable &= dropout_hashes >= self._skip_below
            pending = pending.compress(is_mergeable)
            pieces = pieces.compress(is_mergeable)
            candidate_pieces[pending], priorities[pending] = (
                pieces,
                self._merges.ranks.take(pieces) << 32 | pending,
            )

            # Finished segments between active ones hold only _NO_ENTRY, so they do not affect the minimum.
            best = np.minimum.reduceat(priorities, starts)
            is_active = best != _NO_ENTRY
            starts = starts.compress(is_active)
            left = best.compress(is_active) & _POSITION_MASK
            right = next_pos.take(left)
            before = prev_pos.take(left)
            after = next_pos.take(right)
            symbols[left], symbols[right], next_pos[left] = (
                candidate_pieces.take(left),
                MERGED_SYMBOL,
                after,
            )

            before = before.compress(before >= 0)
            left_with_next = left.compress(after >= 0)
            prev_pos[after.compress(after >= 0)] = left_with_next
            priorities[before] = priorities[left] = priorities[right] = _NO_ENTRY
            pending = np.concatenate([before, left_with_next])

    def _merge_alone(self, segment: slice) -> None:
        """Merge one long segment using a heap, skipping stale entries whose symbols have changed."""
        symbols = [*self._symbols[segment].tolist(), MERGED_SYMBOL]
        seeds = self._seeds[segment].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            piece = self._merges.products.get((symbols[left], symbols[right]))
            if (
                piece is not None
                and arrays.mix64_scalar(seeds[left] + (piece << 32)) >= self._skip_below
            ):
                heapq.heappush(
                    heap,
                    (
                        self._merges.ranks.item(piece),
                        left,
                        piece,
                        symbols[left],
                        symbols[right],
                    ),
                )

        for position in range(len(seeds) - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, piece, *pair = heapq.heappop(heap)
            right = next_pos[left]
            if pair == [symbols[left], symbols[right]]:
                after = next_pos[right]
                symbols[left], symbols[right], next_pos[left], prev_pos[after] = (
                    piece,
                    MERGED_SYMBOL,
                    after,
                    left,
                )
                push_candidate(prev_pos[left], left)
                push_candidate(left, after)
        self._symbols[segment] = symbols[:-1]
