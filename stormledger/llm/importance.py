"""Data selection via importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Fits generative bag-of-n-grams models over hashed unigrams and bigrams to the target and raw corpora. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to weight.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.arrays import (
    HASH_MULTIPLIER,
    WORD_BYTES,
    Texts,
    Tokens,
    build_byte_classes,
    mix_hashes,
)
from stormledger.llm.documents import identity, text_or_empty, without
from stormledger.operators.joins import lookup
from stormledger.operators.ordering import number_rows
from stormledger.session import map_concurrently
from stormledger.workspace import materialize_with_metric

log = logging.getLogger(__name__)

NUM_BUCKETS = 2**16
PRIOR_COUNT = 5.0
NOISE_STDDEVS = 2.0
# Below this log weight, a document is less than 1/20 as likely to be sampled as a typical one.
NEGLIGIBLE_LOG_WEIGHT = -3.0

# A token is a run of ASCII punctuation or of other visible characters. Case is preserved as a quality signal.
TOKEN_CLASSES = WORD_BYTES * (2 - build_byte_classes(punctuation.encode()))
# All bigrams of two identical tokens share one feature, so repetition is detected even for unseen words.
REPEATED_TOKEN_HASH = np.uint64(1)
# Log ratios are summed in fixed point with this unit, so weights do not depend on how rows are batched.
LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model storing log(target probability / raw probability) for each bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of the full text, or null if it has no tokens."""
        quantised = np.rint(self.log_ratios / LOG_UNIT).astype(np.int64)

        def compute_log_weights(tokens: Tokens) -> np.ndarray:
            unigrams, bigrams = _hash_features(tokens, len(quantised))
            return np.where(
                tokens.counts() > 0,
                tokens.totals(quantised[unigrams] + quantised[bigrams]) * LOG_UNIT,
                np.nan,
            )

        @F.arrow_udf("double")
        def log_weight(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [compute_log_weights(tokens) for tokens in _tokenise(texts)]
                ),
                from_pandas=True,
            )

        return log_weight(text)


class EmptyTargetError(ValueError):
    """Raised when the target corpus contains no text."""


def fit_importance(
    target: DataFrame,
    raw: DataFrame,
    buckets: int = NUM_BUCKETS,
    tolerance: float = 0.25,
) -> ImportanceModel:
    """Fit a model from the n-gram counts of both corpora. Each task emits at most one count per bucket.

    The target model is smoothed towards the raw model. Any sample deviates from the raw distribution through
    sampling noise and its mix of languages and topics, so each deviation is soft-thresholded at two standard
    deviations plus `tolerance` times the expected count. Raises EmptyTargetError if the target has no text.
    """
    target_counts, raw_counts = map_concurrently(
        raw.sparkSession, lambda docs: _count_features(docs, buckets), [target, raw]
    )
    if not target_counts.any():
        raise EmptyTargetError("the target has no text to resample towards")
    raw_model = (
        raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1)) + PRIOR_COUNT
    )
    deviation = target_counts + PRIOR_COUNT - raw_model
    threshold = NOISE_STDDEVS * np.sqrt(raw_model) + tolerance * raw_model
    target_model = raw_model + deviation - np.clip(deviation, -threshold, threshold)
    return ImportanceModel(
        np.log(target_model / target_model.sum()) - np.log(raw_model / raw_model.sum())
    )


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit a model using documents labelled `quality` 1 as the target. The number with other labels has no effect.

    Null labels and labels with no matching document are ignored; conflicting labels resolve to the minimum. If no
    target text remains, logs a warning and returns a model that gives every document weight 1.
    """
    positives = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where(F.col("quality") == 1)
    )
    try:
        return fit_importance(
            lookup(docs.select("doc_id", "text"), positives.select("doc_id"), "doc_id"),
            docs,
        )
    except EmptyTargetError:
        log.warning(
            "no text is labelled good, so the documents are not filtered by quality"
        )
        return ImportanceModel(np.zeros(NUM_BUCKETS))


def resample(
    docs: DataFrame, model: ImportanceModel, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `log_weight`, `sample_key` (log weight plus Gumbel noise) and `kept` for every row.

    Rows with the top k keys are kept. k is the fraction `share` of rows with a non-null key, defaulting to the
    number of rows with non-negligible weight. The noise is a hash of seed, id and text, so sampling is
    deterministic. Duplicate rows get the same key, and ties with the k-th key are kept. Null, empty and blank
    texts have a null weight and key, and are never kept. Other columns are ignored.
    """
    return _sample_gumbel_top_k(docs, model, share, seed).select(
        "identity.doc_id", "log_weight", "sample_key", "kept"
    )


def keep_resampled(
    docs: DataFrame, model: ImportanceModel, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Return the input rows selected by `resample`, unchanged."""
    return without(
        docs,
        _sample_gumbel_top_k(docs, model, share, seed)
        .where(~F.col("kept"))
        .select("identity"),
    )


def _sample_gumbel_top_k(
    docs: DataFrame, model: ImportanceModel, share: float | None, seed: int
) -> DataFrame:
    if share is not None and not 0 <= share <= 1:
        raise ValueError(f"the share to draw must be from 0 to 1, not {share}")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "identity"), 12) + 0.5
    ) / 2.0**52
    weighted_docs = docs.select(
        identity().alias("identity"),
        model.log_weight(text_or_empty()).alias("log_weight"),
    )
    keyed_docs, (scored_count, non_negligible_count) = materialize_with_metric(
        weighted_docs.withColumn(
            "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
        ),
        F.array(
            F.count("log_weight"),
            F.count_if(F.col("log_weight") > NEGLIGIBLE_LOG_WEIGHT),
        ),
    )

    sample_size = non_negligible_count if share is None else round(share * scored_count)
    if sample_size == 0:
        return keyed_docs.withColumn("kept", F.lit(False))
    keys = keyed_docs.select(
        "sample_key", F.monotonically_increasing_id().alias("place")
    )
    (cutoff_row,) = (
        number_rows(keys, [F.desc("sample_key"), "place"])
        .where(F.col("row_no") == sample_size)
        .collect()
    )
    return keyed_docs.withColumn(
        "kept", F.coalesce(F.col("sample_key") >= cutoff_row.sample_key, F.lit(False))
    )


def _tokenise(texts: pa.Array) -> Iterator[Tokens]:
    return (chunk.tokens(TOKEN_CLASSES) for chunk in Texts.of(texts).portions())


def _hash_features(tokens: Tokens, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram buckets. The bigram uses the previous token or a start-of-text marker."""
    (hashes,) = tokens.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[tokens.bounds[:-1][tokens.counts() > 0]] = 0
    bigram_hashes = np.where(
        prev_hashes == hashes,
        REPEATED_TOKEN_HASH,
        prev_hashes * np.uint64(HASH_MULTIPLIER) + hashes,
    )
    return _hash_to_bucket(hashes, buckets), _hash_to_bucket(
        mix_hashes(bigram_hashes), buckets
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def _count_features(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for tokens in _tokenise(batch.column(0)):
                counts += np.bincount(
                    np.concatenate(_hash_features(tokens, buckets)), minlength=buckets
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)
