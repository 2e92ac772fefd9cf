"""Importance resampling of a corpus towards a target distribution, with integer scores reproducible on any system.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters. A-Z is lowercased and each
word is followed by one space. Every n-gram is then a substring of the normalised text, so its hash bucket can be
computed from two prefix CRCs. A bucket's gain is the log ratio of its frequency in the target to its frequency in
the corpus. A document's score is its mean gain plus Gumbel noise, so taking the top scores samples without
replacement in proportion to importance.

Texts are never shuffled: counting emits one row per bucket per task, and ranking sorts only a few numeric columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.arrays import Texts, prefix_sums
from stormledger.llm.documents import text_or_empty
from stormledger.llm.prefix_crc import CrcShifts, compute_prefix_crcs
from stormledger.operators.ordering import number_rows
from stormledger.session import map_concurrently
from stormledger.workspace import materialize_with_metric

# Fixed-point scale: gains and noise are natural logarithms stored in thousandths.
LOG_SCALE = 1000

SPACE = ord(" ")
BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class _NgramBuckets(NamedTuple):
    """Hash buckets for n-grams of one length. Those of text `i` are `buckets[bounds[i]:bounds[i + 1]]`."""

    buckets: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing for n-grams of 1 to `longest` words, using CRC-32 modulo `buckets`."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or self.buckets < 1:
            raise ValueError(
                f"the longest n-gram and the buckets must be positive: {self}"
            )

    def of(self, texts: Texts, shifts: CrcShifts) -> list[_NgramBuckets]:
        """Return the hash buckets for each n-gram length, starting with unigrams."""
        normalised, word_bounds = _normalise(texts)
        prefix_crcs = compute_prefix_crcs(normalised)
        ends = np.flatnonzero(normalised == SPACE)
        starts = np.append(0, ends + 1)
        word_counts = np.diff(word_bounds)
        remaining_words = np.repeat(word_bounds[1:], word_counts) - np.arange(len(ends))

        def hash_ngrams(length: int) -> _NgramBuckets:
            start_idx = np.flatnonzero(remaining_words >= length)
            crcs = shifts.between(
                prefix_crcs, starts[start_idx], ends[start_idx + length - 1]
            )
            return _NgramBuckets(
                crcs % np.uint32(self.buckets),
                prefix_sums(np.maximum(word_counts - length + 1, 0)),
            )

        return [hash_ngrams(length) for length in range(1, self.longest + 1)]

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across all documents."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            shifts = CrcShifts()
            for batch in batches:
                for chunk in Texts.of(batch["text"]).portions():
                    for ngrams in self.of(chunk, shifts):
                        counts += np.bincount(ngrams.buckets, minlength=self.buckets)
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
            )

        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_partition, "bucket bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return counts


UNIGRAMS_AND_BIGRAMS = HashedNgrams()


@dataclass(frozen=True)
class TargetModel:
    """Per-bucket gains: the smoothed log ratio of target to raw frequency, scaled by `LOG_SCALE` and rounded down."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, `n_features` and `weight` (floored mean gain, or 0 if no features)."""

        def compute_stats(texts: Texts, shifts: CrcShifts) -> np.ndarray:
            by_length = self.features.of(texts, shifts)
            counts = [np.diff(ngrams.bounds) for ngrams in by_length]
            gains = sum(
                np.diff(prefix_sums(self.gains.take(ngrams.buckets))[ngrams.bounds])
                for ngrams in by_length
            )
            return np.stack(
                [counts[0], sum(counts), gains // np.maximum(sum(counts), 1)]
            )

        def weigh_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shifts = CrcShifts()
            for batch in filter(len, batches):
                columns = np.hstack(
                    [
                        compute_stats(chunk, shifts)
                        for chunk in Texts.of(batch["text"]).portions()
                    ]
                )
                yield pa.record_batch(
                    [batch["doc_id"], *columns],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        return texts.mapInArrow(
            weigh_partition,
            "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
        )


def fit_target_model(
    target: DataFrame, raw: DataFrame, features: HashedNgrams = UNIGRAMS_AND_BIGRAMS
) -> TargetModel:
    """Fit gains on all texts in both corpora. Add-one smoothing gives an empty corpus a uniform distribution."""
    target_counts, raw_counts = (
        counts + 1.0
        for counts in map_concurrently(raw.sparkSession, features.count, [target, raw])
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return TargetModel(
        features,
        np.array([math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def resample_by_importance(
    docs: DataFrame,
    model: TargetModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the output of `TargetModel.weigh` with a `score` for every row and a 1-based `rank` for sampled rows.

    Of the rows with at least `min_words` words, the top `percent` by score are sampled, rounding the count down.
    Ties go to the smaller id. Null and empty texts have no words. Duplicate rows count separately and get
    consecutive ranks. Rows with a null id derive their noise from the seed alone and sort last in ties. Other
    columns are ignored, and an empty input produces an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"the share to draw must be from 0 to 100 percent, not {percent}"
        )
    is_eligible = F.col("n_words") >= min_words
    scored, num_eligible = materialize_with_metric(
        model.weigh(docs).withColumn("score", F.col("weight") + _gumbel_noise(seed)),
        F.count_if(is_eligible),
    )
    # Use a unique row id as the final sort key to spread heavily duplicated rows across tasks and avoid skew.
    candidates = scored.filter(is_eligible).withColumn(
        "place", F.monotonically_increasing_id()
    )
    ranked = number_rows(
        candidates, [F.desc("score"), F.asc_nulls_last("doc_id"), "place"]
    )
    rank = F.when(F.col("row_no") <= percent * num_eligible // 100, F.col("row_no"))
    eligible_docs = ranked.select(*scored.columns, rank.alias("rank"))
    return eligible_docs.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.log(-F.log(uniform)))


def _normalise(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised bytes of all texts, with one space after each word, and each text's word offset."""
    lowered = np.frombuffer(
        texts.data.tobytes().translate(BYTE_NORMALISATION_TABLE), np.uint8
    )
    # Append a space to each text so its last word does not merge with the first word of the next.
    spaced = np.insert(lowered, texts.bounds[1:], SPACE)
    bounds = texts.bounds + np.arange(len(texts) + 1)
    in_word = spaced != SPACE
    prev_in_word = np.append(False, in_word[:-1])
    return spaced[in_word | prev_in_word], np.searchsorted(
        np.flatnonzero(in_word & ~prev_in_word), bounds
    )
