"""Reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction


def shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    docs = [(doc_id, shingles(text, shingle_size)) for doc_id, text, *_ in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for (a, left), (b, right) in itertools.combinations(
        [row for row in docs if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if groups[a] is not groups[b] and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_set), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingle_set in docs
    ]


def find_repeated_spans(texts: list[bytes], window: int) -> list[list[tuple[int, int]]]:
    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + window])
            for start in range(len(text) - window + 1)
        ]

    counts = Counter(itertools.chain.from_iterable(map(hash_windows, texts)))
    spans_per_text = []
    for text in texts:
        spans: list[tuple[int, int]] = []
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
        spans_per_text.append(spans)
    return spans_per_text


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *itertools.chain.from_iterable(spans), len(text)]
    return b"".join(text[start:end] for start, end in itertools.batched(boundaries, 2))


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_chars, num_symbols = sum(len(word.decode()) for word in words), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class KneserNey:
    """Byte-level language model with interpolated modified Kneser-Ney smoothing, using the textbook recursion."""

    def __init__(self, texts: list[bytes], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.discounts = {
            length: self._discounts(Counter(ngram_counts.values()))
            for length, ngram_counts in counts.items()
        }
        self.after: dict[bytes, Counter] = defaultdict(Counter)
        for ngram_counts in counts.values():
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    def grams(self, text: bytes) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + text + b"\xff"
        return [padded[start : start + self.order] for start in range(len(text) + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        next_counts = self.after[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        ngram_count = next_counts[ngram[-1]]
        discount_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + discount_mass * lower_order_prob
        ) / next_counts.total()

    def surprisal(self, text: bytes) -> float:
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        discounts = [0.0]
        for count in (1, 2, 3):
            can_estimate = n[count] and n[1] + n[2]
            estimate = (
                count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
                if can_estimate
                else 0
            )
            discounts.append(estimate if 0 < estimate < count else count / 2)
        return discounts
