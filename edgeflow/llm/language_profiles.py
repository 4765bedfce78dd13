"""Per-language text likelihoods from multinomial profiles over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import arrays, tasks
from edgeflow.llm.texts import TextBatch

NGRAM_BYTES = 3
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# Together with NUM_FEATURES, this caps the profiles at 32 MB regardless of the training set size.
MAX_LANGUAGES = 256
# Interpolation weight of the mean of all profiles, so that a foreign name cannot rule out a language.
BACKGROUND_SHARE = 0.01

# Lookup table that lowercases ASCII letters, keeps non-ASCII bytes and maps everything else to a space.
_SPACE = np.uint8(ord(" "))
_LETTERS = np.uint8(
    [
        byte if byte >= 128 or chr(byte).isalpha() else _SPACE
        for byte in bytes(range(256)).lower()
    ]
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram profiles. `log_probabilities` has one row of NUM_FEATURES values per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labeled_df: DataFrame) -> LanguageProfiles:
        """Fit profiles on every `text` with a non-null `lang`. Raise ValueError for more than MAX_LANGUAGES labels."""
        training_df = labeled_df.select(
            F.col("lang").cast("string"), tasks.text_column()
        ).where("lang IS NOT NULL")
        languages = sorted(
            row.lang
            for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        language_to_index = {
            language: index for index, language in enumerate(languages)
        }

        def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            counts = np.zeros(len(languages) * NUM_FEATURES, np.int64)
            for batch in tasks.split_text_batches(batches):
                features, trigram_counts = _extract_trigram_features(
                    TextBatch.of(batch["text"])
                )
                language_indices = np.array(
                    [
                        language_to_index[language]
                        for language in batch["lang"].to_pylist()
                    ]
                )
                np.add.at(
                    counts,
                    np.repeat(language_indices * NUM_FEATURES, trigram_counts)
                    + features,
                    1,
                )
            yield [np.flatnonzero(counts), counts[counts > 0]]

        sparse_counts = (
            tasks.map_partitions(training_df, count_trigrams, "cell INT, count BIGINT")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(languages), NUM_FEATURES))
        counts.ravel()[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        background = (frequencies.sum(axis=0) + 1 / NUM_FEATURES) / (len(languages) + 1)
        return cls(
            languages,
            np.log(
                (1 - BACKGROUND_SHARE) * frequencies + BACKGROUND_SHARE * background,
                dtype=np.float32,
            ),
        )

    def log_likelihoods(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of log-likelihoods and the trigram count of each text.

        Each byte appears in three overlapping trigrams, so the log-likelihoods are divided by three.
        """
        features, trigram_counts = _extract_trigram_features(texts)
        sums = [
            arrays.row_sums(profile.take(features), trigram_counts, np.float64)
            for profile in self.log_probabilities
        ]
        return (
            np.reshape(sums, (len(self.languages), len(texts))).T / NGRAM_BYTES,
            trigram_counts,
        )


def _extract_trigram_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centered on each word byte, and the trigram count of each text."""
    letters = _LETTERS.take(texts.data)
    is_text_start = texts.first_bytes()
    prev_bytes = np.where(is_text_start[:-1], _SPACE, np.roll(letters, 1)).astype(
        np.uint32
    )
    next_bytes = np.where(is_text_start[1:], _SPACE, np.roll(letters, -1))
    letter_positions = np.flatnonzero(letters != _SPACE)
    trigrams = ((prev_bytes << 8 | letters) << 8 | next_bytes).take(letter_positions)
    return ((trigrams * arrays.GOLDEN_GAMMA) >> (64 - FEATURE_BITS)).view(
        np.int64
    ), texts.count_per_text(letter_positions)
