"""License detection with a generalized suffix automaton over the words of all known names and notices.

Each text is streamed through the automaton, which reports the length of the match ending at each word
and its position in the templates. A match that spans a complete name is a mention. Long matches within
a notice are chained in order, so notices are detected despite word substitutions, insertions or deletions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgeflow.llm import arrays, license_texts, tasks
from edgeflow.llm.suffix_automaton import SuffixAutomaton
from edgeflow.llm.texts import TextBatch, byte_class

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_BYTES = byte_class(
    bytes(byte for byte in range(256) if byte >= 128 or chr(byte).isalnum())
)

# Confidence score for a license that is only mentioned by name.
MENTION_SCORE = 0.5

SCAN_SCHEMA = """doc_id BIGINT, n_words BIGINT,
    mentions ARRAY<STRUCT<label: STRING, name: STRING, start: BIGINT>>,
    notices ARRAY<STRUCT<label: STRING, start: BIGINT, end: BIGINT, coverage: DOUBLE,
        template_spans: ARRAY<STRUCT<start: INT, end: INT>>>>"""


class LicenseMention(NamedTuple):
    label: str
    name: str
    start: int


class NoticeMatch(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float
    template_spans: list[tuple[int, int]]


@dataclass(frozen=True)
class _MatchChain:
    """A `length`-word match ending at `end` in the text and `template_end` in a notice, linked to the `earlier` match."""

    end: int
    template_end: int
    length: int
    covered: int
    earlier: _MatchChain | None = None


class LicenseScanner:
    """Finds license `names` (phrase to label) and `notices` (label to text) in texts.

    A chain consists of matches of at least `min_match` words, separated by at most `max_gap` words
    of the text. It is reported if the fraction of the notice it covers is at least `min_coverage`.
    """

    def __init__(
        self,
        names: Mapping[str, str] = license_texts.LICENSE_NAMES,
        notices: Mapping[str, str] = license_texts.LICENSE_NOTICES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.6,
    ):
        if min_match < 2:
            raise ValueError(f"a match needs at least two words, not {min_match}")
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._names = list(names)
        self._labels = [*names.values(), *notices]
        words = (
            TextBatch.of(pa.array([*names, *notices.values()], pa.string()))
            .lowered()
            .words(WORD_BYTES)
        )
        self._lengths = words.counts.tolist()
        templates = [
            hashes.tolist()
            for hashes in np.split(
                words.hashes, arrays.lengths_to_offsets(words.counts)[1:-1]
            )
        ]
        self._automaton = SuffixAutomaton(templates)
        self._lone_words = np.array(
            [template[0] for template in templates if len(template) == 1], np.uint64
        )
        bigrams = np.unique(words.windows(2)[0])
        self._known_pairs = arrays.SortedHashMap(
            bigrams, np.ones(len(bigrams), bool), False
        )

    def scan(
        self, texts: TextBatch
    ) -> tuple[np.ndarray, list[list[LicenseMention]], list[list[NoticeMatch]]]:
        """Return the word count, license mentions and notice matches of each text."""
        words = texts.lowered().words(WORD_BYTES)
        # Prefilter: a word that forms no known bigram with either neighbor ends every match, so the
        # automaton only needs to process the first word in a run of such words.
        bigrams, bigram_starts, _ = words.windows(2)
        known_starts = bigram_starts.compress(self._known_pairs[bigrams])
        scan_mask = np.isin(words.hashes, self._lone_words)
        scan_mask[known_starts] = scan_mask[known_starts + 1] = True
        tokens = np.where(scan_mask, words.hashes, 0)
        scan_mask |= np.roll(scan_mask, 1)

        mentions, notices = [], []
        offsets = arrays.lengths_to_offsets(words.counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            positions = np.flatnonzero(scan_mask[start:end])
            text_mentions, matches = self._matches(
                tokens[start + positions].tolist(), (positions + 1).tolist()
            )
            mentions.append(text_mentions)
            notices.append(self._notices(matches))
        return words.counts, mentions, notices

    def _matches(
        self, tokens: list[int], ends: list[int]
    ) -> tuple[list[LicenseMention], dict[int, Iterable[_MatchChain]]]:
        """Return a text's mentions and, for each notice, the right-maximal matches of at least `min_match` words."""
        mentions, matches = [], defaultdict(dict)
        for end, (length, state) in zip(
            ends, self._automaton.matching_statistics(tokens)
        ):
            for name_id in self._automaton.whole_sequences(state, length):
                if name_id < len(self._names):
                    mentions.append(
                        LicenseMention(
                            self._labels[name_id],
                            self._names[name_id],
                            end - self._lengths[name_id],
                        )
                    )
            if length >= self._min_match:
                for (
                    match_length,
                    template_id,
                    template_end,
                ) in self._automaton.occurrences(state, length, self._min_match):
                    if template_id >= len(self._names):
                        matches[template_id].pop((end - 1, template_end - 1), None)
                        matches[template_id][end, template_end] = _MatchChain(
                            end, template_end, match_length, match_length
                        )
        return mentions, {
            template_id: template_matches.values()
            for template_id, template_matches in matches.items()
        }

    def _notices(
        self, matches: Mapping[int, Iterable[_MatchChain]]
    ) -> list[NoticeMatch]:
        """Select each notice's best chain. If two mostly overlap, as related licenses do, keep the one with higher coverage."""
        candidates = []
        for template_id, template_matches in matches.items():
            best = max(self._chains(template_matches), key=lambda chain: chain.covered)
            if (
                coverage := best.covered / self._lengths[template_id]
            ) >= self._min_coverage:
                links = [best]
                while links[0].earlier:
                    links.insert(0, links[0].earlier)
                spans = [
                    (link.template_end - link.length, link.template_end)
                    for link in links
                ]
                start = links[0].end - links[0].length
                candidates.append(
                    NoticeMatch(
                        self._labels[template_id], start, best.end, coverage, spans
                    )
                )
        selected: list[NoticeMatch] = []
        for notice in sorted(
            candidates, key=lambda notice: (-notice.coverage, notice.label)
        ):
            overlaps = (
                min(notice.end, other.end) - max(notice.start, other.start)
                for other in selected
            )
            if all(2 * overlap <= notice.end - notice.start for overlap in overlaps):
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice.start)

    def _chains(self, matches: Iterable[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match, in order of end position."""
        chains: list[_MatchChain] = []
        for match in matches:
            best = match
            for previous in reversed(chains):
                if previous.end < match.end - match.length - self._max_gap:
                    break
                gain = min(
                    match.length,
                    match.end - previous.end,
                    match.template_end - previous.template_end,
                )
                if gain > 0 and previous.covered + gain > best.covered:
                    best = _MatchChain(
                        match.end,
                        match.template_end,
                        gain,
                        previous.covered + gain,
                        previous,
                    )
            chains.append(best)
            yield best


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words`, `mentions`, `notices`, `labels` and `score` for each input row, without a shuffle.

    Positions are zero-based word offsets with exclusive ends. All mentions are reported, including
    overlapping ones. Each notice is reported at its highest-coverage location, the first one on ties.
    `labels` is sorted and deduplicated. `score` is the best coverage, MENTION_SCORE for a mention only, or 0.

    A null or empty text has no words and no matches, and texts are never truncated.
    Null IDs and duplicate rows are preserved, empty input gives empty output, and other columns
    are ignored.
    """
    scanner = scanner or LicenseScanner()
    input_df = documents.select(tasks.id_column(), tasks.text_column())
    scanned_df = tasks.map_texts(
        input_df,
        lambda batch: [batch["doc_id"], *scanner.scan(TextBatch.of(batch["text"]))],
        SCAN_SCHEMA,
    )
    return scanned_df.selectExpr(
        "*",
        "array_sort(array_union(mentions.label, notices.label)) AS labels",
        f"greatest(array_max(notices.coverage), IF(size(mentions) > 0, {MENTION_SCORE}D, 0D)) AS score",
    )
