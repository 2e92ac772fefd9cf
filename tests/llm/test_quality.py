"""Tests for document quality filtering with repetition rules and importance resampling."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.llm.importance import (
    ImportanceModel,
    fit_importance,
    fit_to_labels,
    keep_resampled,
    resample,
)
from stormledger.llm.repetition import QualityThresholds, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    REPETITIVE_DOC_ID,
    assert_columns_preserved,
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, table

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_repetition_counts_match_brute_force(spark):
    rng, fragments = Random(6), [
        "a",
        "b",
        "é#",
        "<😀>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "a b a b\n",
    ]
    rows = [
        *make_edge_case_documents(250_000),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(10, 200)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = apply_quality_rules(docs)
    ngram_sizes = list(QualityThresholds().ngram_char_shares)
    expected = [
        {"doc_id": doc_id, **brute_force.compute_repetition_counts(text, ngram_sizes)}
        for doc_id, text in rows
    ]
    assert_same_nested_rows(
        result_df.select(*expected[0]).collect(),
        [list(counts.values()) for counts in expected],
    )
    assert_columns_preserved(result_df, docs)
    assert apply_quality_rules(docs.limit(0)).isEmpty()


def test_reports_failed_rules_by_name(spark):
    words = [f"w{n:03d}" for n in range(200)]
    cases = [
        (None, ["too_short"]),
        (words[:49], ["too_short"]),
        (words[:50], []),
        (words + ["#"] + ["$$" + word for word in words[:20]], ["symbols"]),
        (words[:80] + words[:10], ["repeated_9grams", "repeated_10grams"]),
        (words[:90] + words[:10], []),
        (words[:60] + ["\n" + "x" * 200 + "\n"] * 2, ["repeated_lines"]),
    ]
    result_df = apply_quality_rules(
        documents(
            spark, [(n, text and " ".join(text)) for n, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (n, failed_rules, failed_rules == ["too_short"], not failed_rules)
        for n, (_, failed_rules) in enumerate(cases)
    ]
    assert_same_nested_rows(
        result_df.select("doc_id", "failed_rules", "base_failed", "kept").collect(),
        expected,
    )


@pytest.mark.parametrize(
    "given", ["true", "quality = 0 OR doc_id % 6 = 0", "quality = 1"]
)
def test_holdout_accuracy_with_uniform_balanced_or_positive_only_labels(spark, given):
    docs, labels = (
        spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_holdout = F.xxhash64("doc_id") % 2 == 0
    model = fit_to_labels(docs, labels.filter(~is_holdout).filter(given))
    predictions_df = resample(docs, model).join(labels.filter(is_holdout), "doc_id")
    keep_rates = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    # Each word adds two features (a unigram and a bigram), so it triples the weight.
    model = ImportanceModel(np.full(16, np.log(3) / 2))
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', 1 + id % 2) AS text")
    )
    sampled_rows = resample(docs, model, share=0.025).filter("kept").collect()
    assert len(sampled_rows) == 1000
    assert np.mean([row.doc_id % 2 for row in sampled_rows]) == pytest.approx(
        0.75, abs=0.04
    )
    assert_same_nested_rows(
        resample(docs.repartition(3), model, share=0.025).filter("kept").collect(),
        sampled_rows,
    )


@pytest.mark.parametrize("share", [None, 0.3])
def test_weights_and_sample_match_brute_force(spark, share):
    rng = Random(9)
    target = [(n, generate_text(rng, 80)) for n in range(100, 160)]
    # Add deliberately corrupted documents with increasing amounts of noise.
    rows = [
        *make_edge_case_documents(500),
        *target,
        *((200 + n, generate_text(rng, 80).replace(" ", "!? ", n)) for n in range(60)),
    ]
    docs = documents(spark, rows)
    actual = resample(
        docs, fit_importance(documents(spark, target), docs, buckets=512), share
    ).collect()
    weights = brute_force.compute_log_weights(
        [text for _, text in rows], [text for _, text in target], 512
    )
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, w) for (doc_id, _), w in zip(rows, weights)],
        margin=1e-4,
    )

    weights = [weight for weight in weights if weight is not None]
    k = (
        sum(weight > -3 for weight in weights)
        if share is None
        else round(share * len(weights))
    )
    top_keys = sorted(row.sample_key for row in actual if row.log_weight is not None)[
        -k:
    ]
    assert 0 < k < len(weights) and all(
        row.kept == (row.sample_key in top_keys) for row in actual
    )


def test_resampling_keeps_edge_cases_and_drops_low_quality_and_blank_text(spark):
    rng = Random(8)
    clean_rows = [
        *make_edge_case_documents(5000),
        *((n, generate_text(rng, 150)) for n in range(100, 260)),
    ]
    # Deliberately corrupted for the test.
    corrupted_rows = [
        (n, generate_text(rng, 150).upper().replace(" ", "!! "))
        for n in range(300, 330)
    ]
    corrupted_rows += [
        corrupted_rows[0],
        (None, corrupted_rows[1][1]),
        (5, corrupted_rows[2][1]),
    ]
    labels = [
        *((n, 1) for n in range(100, 200)),
        *((n, 0) for n in range(300, 320)),
        (300, 1),
        (1, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + corrupted_rows))
    filtered_df = keep_resampled(
        docs, fit_to_labels(docs, table(spark, labels, LABEL_SCHEMA))
    )
    expected = [
        (doc_id, text)
        for doc_id, text in clean_rows
        if doc_id != REPETITIVE_DOC_ID and brute_force.tokenize(text)
    ]
    assert_same_nested_rows(filtered_df.select("doc_id", "text").collect(), expected)
    assert_columns_preserved(filtered_df, docs)


@pytest.mark.parametrize(
    ("rows", "labels", "kept"), [(0, [(1, 1)], 0), (13, [], 9), (13, [(4, 0)], 9)]
)
def test_skips_quality_filtering_without_positive_examples(
    spark, caplog, rows, labels, kept
):
    docs = documents(spark, make_edge_case_documents(10)[:rows])
    assert (
        keep_resampled(
            docs, fit_to_labels(docs, table(spark, labels, LABEL_SCHEMA))
        ).count()
        == kept
    )
    assert "no text is labelled good" in caplog.text
    with pytest.raises(ValueError, match="the target has no text"):
        fit_importance(docs.filter("doc_id = 3"), docs)
