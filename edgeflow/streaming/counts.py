"""Streaming follower and word counts over incoming text files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeflow.functions.lines import EDGE_FORMAT
from edgeflow.operators.counts import follower_counts, word_counts
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.text import parse_lines, select_rejected_lines
from edgeflow.streaming.runner import StreamJob


class FollowerCountStream(StreamJob):
    """Maintain each account's follower count from a stream of 'src,dst' files."""

    def updates(self) -> DataFrame:
        return follower_counts(
            parse_lines(self.lines(), EDGE_FORMAT).where("verdict = 'ok'")
        )

    def side_outputs(self) -> dict[str, DataFrame]:
        return {
            "rejected": select_rejected_lines(parse_lines(self.lines(), EDGE_FORMAT))
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return self.table("counts", "user_id BIGINT, followers BIGINT", "user_id")


class WordCountStream(StreamJob):
    """Maintain word counts from a stream of UTF-8 text files."""

    def updates(self) -> DataFrame:
        return word_counts(self.lines())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return self.table("counts", "word STRING, occurrences BIGINT", "word")
