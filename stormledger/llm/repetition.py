"""Quality rules that measure how much of a text is covered by repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.arrays import (
    RollingHash,
    Texts,
    Tokens,
    build_byte_classes,
    window_coverage_mask,
    factorize,
    prefix_sums,
    mix_hashes,
)
from stormledger.llm.documents import text_or_empty, with_struct_fields

SYMBOL_CHARS = b"#*$%&|<>"
LINE_BYTES = build_byte_classes(b"\n")
REPEAT_WORDS = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter. Character fractions count only characters in words.

    `ngram_char_shares` maps an n-gram length to the maximum fraction of characters covered by n-grams that
    already occurred earlier in the text. The thresholds for lines and for n-grams of five or more words come
    from Rae et al. (2021).
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    symbols_per_word: float = 0.1
    dup_line_char_share: float = 0.2
    ngram_char_shares: Mapping[int, float] = field(
        default_factory=lambda: {
            3: 0.3,
            4: 0.2,
            5: 0.15,
            6: 0.14,
            7: 0.13,
            8: 0.12,
            9: 0.11,
            10: 0.1,
        }
    )


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the `measure_repetition` metrics, `failed_rules`, `base_failed` and `kept`, without a shuffle.

    `base_failed` flags texts that are too short (including null and empty ones) or consist mostly of repeated
    trigrams. A text exactly at a threshold passes. Each row is evaluated independently.
    """
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    base_rules = {
        "too_short": n_words < thresholds.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > thresholds.repeat_word_percent * n_words,
    }
    rules = {
        **base_rules,
        "symbols": F.col("n_symbols") > thresholds.symbols_per_word * n_words,
        "repeated_lines": F.col("dup_line_chars")
        > thresholds.dup_line_char_share * word_chars,
    }
    for length, max_fraction in thresholds.ngram_char_shares.items():
        rules[f"repeated_{length}grams"] = (
            F.col(_ngram_column(length)) > max_fraction * word_chars
        )
    failed = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    metrics_df = with_struct_fields(
        docs, measure_repetition(text_or_empty(), sorted(thresholds.ngram_char_shares))
    )
    return metrics_df.withColumns(
        {
            "failed_rules": failed,
            "base_failed": base_rules["too_short"] | base_rules["repeated_words"],
            "kept": F.size(failed) == 0,
        }
    )


def measure_repetition(text: Column, ngram_lengths: list[int]) -> Column:
    """Return a struct of counts over the whole text. Words are split on ASCII whitespace; characters are code points.

    - `n_words`, `word_chars`, and `n_symbols` (occurrences of any of #*$%&|<>)
    - `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line), and their `dup_line_chars`
    - `n_repeat_words`: words covered by repeated trigrams, including the first occurrence
    - `dup_<n>gram_chars`: characters covered by n-grams seen earlier in the text, for each n in `ngram_lengths`
    """
    field_names = [*COUNT_COLUMNS, *map(_ngram_column, ngram_lengths)]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in field_names))
    def measure(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _measure_texts(chunk, ngram_lengths) for chunk in Texts.of(texts).portions()
        ]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([counts[name] for counts in chunk_counts])
                for name in field_names
            ],
            field_names,
        )

    return measure(text)


def _ngram_column(length: int) -> str:
    return f"dup_{length}gram_chars"


def _measure_texts(texts: Texts, ngram_lengths: list[int]) -> dict[str, np.ndarray]:
    words = texts.tokens()
    word_lengths = pc.utf8_length(words.values).to_numpy()
    symbol_offsets = np.flatnonzero(
        build_byte_classes(SYMBOL_CHARS).take(texts.data) == 0
    )
    counts = {
        "n_words": words.counts(),
        "word_chars": words.totals(word_lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, texts.bounds)),
        **_measure_lines(texts.tokens(LINE_BYTES), words, word_lengths),
    }
    for length, starts, seen_before in _find_repeated_ngrams(
        words, sorted({REPEAT_WORDS, *ngram_lengths})
    ):
        counts[_ngram_column(length)] = words.totals(
            word_lengths * window_coverage_mask(starts[seen_before], length, len(words))
        )
        if length == REPEAT_WORDS:
            counts["n_repeat_words"] = words.totals(
                window_coverage_mask(starts, length, len(words))
            )
    return counts


def _measure_lines(
    lines: Tokens, words: Tokens, word_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    word_offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words))
    has_word = np.diff(word_offsets) > 0
    _, seen_before = _flag_duplicate_hashes(*lines.hashes(), lines.owners())
    return {
        "n_lines": lines.totals(has_word),
        "n_dup_lines": lines.totals(has_word & seen_before),
        "dup_line_chars": lines.totals(
            np.diff(prefix_sums(word_lengths)[word_offsets]) * seen_before
        ),
    }


def _find_repeated_ngrams(
    words: Tokens, ngram_lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the start positions of n-grams repeated within a text, and a mask of non-first occurrences.

    A longer n-gram can only repeat where a shorter one does, so each length checks fewer positions.
    """
    rolling_hash = RollingHash(*words.hashes())
    doc_indices = words.owners()
    remaining_words = words.remaining()
    starts = np.arange(len(words))
    for length in ngram_lengths:
        starts = starts[remaining_words[starts] >= length]
        is_repeated, seen_before = _flag_duplicate_hashes(
            rolling_hash.at(starts, length), doc_indices[starts]
        )
        starts = starts[is_repeated]
        yield length, starts, seen_before[is_repeated]


def _flag_duplicate_hashes(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes duplicated within a document: all occurrences, and all but the first."""
    first_positions, codes = factorize(
        hashes ^ mix_hashes(doc_indices.astype(np.uint64))
    )
    positions = np.arange(len(codes))
    np.minimum.at(first_positions, codes, positions)
    return np.bincount(codes)[codes] > 1, positions > first_positions[codes]
