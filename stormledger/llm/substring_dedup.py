"""Substring deduplication: remove all occurrences of long repeated word sequences using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into the set by a
common offset smaller than the period. Short anchors are hashed only at those positions in each
document, so two occurrences of a window always contain the same anchor at the same offset, regardless
of alignment. Only shared anchors are extended left and right into the full windows that contain them.
Windows are matched by 128-bit fingerprints, which avoids pairwise comparison of anchor occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormledger.llm.arrays import RollingHash, Tokens, window_coverage_mask, factorize
from stormledger.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Candidates,
    SharedAnchors,
    search_repeats,
)

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalisation. Returns `doc_id`, `n_words`,
    `n_removed` (words), `removed` (maximal UTF-8 byte ranges, as `start` and `end`) and `kept` for
    every row. Whitespace following a removed word is also removed; all other whitespace is preserved.

    Nothing is removed from null, empty or short texts. Ids do not affect matching and may be null or
    duplicated, and duplicate rows match each other. Other columns are ignored. Memory use per task is
    roughly 20 times `block_bytes` or its longest document, whichever is larger.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    return search_repeats(docs, _DifferenceCoverSearch(min_words), block_bytes)


@dataclass(frozen=True)
class _DifferenceCoverSearch:
    window: int

    record_type = np.dtype([("high", "<u8"), ("low", "<u8")])
    verdict_type = np.dtype(bool)
    result_columns = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept string"

    @property
    def period(self) -> int:
        """The largest cover period that leaves a third of the window for the anchor, keeping chance matches rare."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * self.window // 3)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, block: Block) -> tuple[np.ndarray, int]:
        """Hash the anchors. Windows are partitioned by their own hashes, so hot-key detection is unnecessary."""
        words = block.texts.tokens()
        return (
            RollingHash(*words.hashes()).at(
                self._anchor_starts(words), self.anchor_words
            ),
            0,
        )

    def candidates(self, block: Block, shared: SharedAnchors) -> Candidates:
        words = block.texts.tokens()
        high, low = map(RollingHash, words.hashes(lanes=2))
        anchors = self._anchor_starts(words)
        anchors = anchors[shared.among(high.at(anchors, self.anchor_words), anchors)]

        max_offset = self.period - 1
        contains_anchor = window_coverage_mask(
            anchors, self.period, len(words) + max_offset
        )[max_offset:]
        starts = np.flatnonzero(contains_anchor & (words.remaining() >= self.window))
        windows = np.empty(len(starts), self.record_type)
        windows["high"], windows["low"] = high.at(starts, self.window), low.at(
            starts, self.window
        )
        unique_idx, codes = _group_fingerprints(windows)
        return Candidates(
            windows["high"][unique_idx], windows[unique_idx], starts, codes
        )

    def judge(self, records: np.ndarray) -> np.ndarray:
        _, codes = _group_fingerprints(records)
        return np.bincount(codes)[codes] > 1

    def apply(
        self,
        block: Block,
        positions: np.ndarray,
        numbers: np.ndarray,
        verdicts: np.ndarray,
    ) -> dict:
        texts, words = block.texts, block.texts.tokens()
        is_repeated = verdicts | (np.bincount(numbers, minlength=len(verdicts)) > 1)
        is_removed = window_coverage_mask(
            positions[is_repeated[numbers]], self.window, len(words)
        )

        ends = np.minimum(
            np.append(words.starts, len(texts.data))[1:], words.spread(texts.bounds[1:])
        )
        deltas = np.zeros(len(texts.data) + 1, np.int8)
        deltas[words.starts[is_removed]] += 1
        deltas[ends[is_removed]] -= 1
        deduplicated, removed_ranges = texts.cut(
            np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        )
        return {
            "n_words": words.counts(),
            "n_removed": words.totals(is_removed),
            "removed": removed_ranges,
            "kept": deduplicated.to_arrow(pa.large_string()).cast(pa.string()),
        }

    def _anchor_starts(self, words: Tokens) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        word_positions = np.arange(len(words)) - words.spread(words.bounds[:-1])
        return np.flatnonzero(
            in_cover[word_positions % self.period]
            & (words.remaining() >= self.anchor_words)
        )


def _group_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize 128-bit fingerprints. The high 64 bits almost always suffice and are much faster to sort."""
    unique_idx, codes = factorize(np.ascontiguousarray(fingerprints["high"]))
    if np.array_equal(fingerprints["low"][unique_idx][codes], fingerprints["low"]):
        return unique_idx, codes
    return factorize(fingerprints)
