"""Tests for detecting and removing benchmark contamination by n-gram overlap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormledger.llm import decontamination
from stormledger.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from stormledger.operators import joins
from stormledger.session import session_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import scalable_plans

# The benchmark items are synthetic.
QUESTION = "Which of the following ÉTÉ gases is most common in air, by_volume?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Short one"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
    (5, make_edge_case_documents(0)[4][1]),
    (6, "ab " * 10),
]
DOCUMENT_ROWS = [
    *make_edge_case_documents(),
    (20, f"Quiz: {QUESTION.upper()} (SHORT, one!) Done."),
    (21, QUESTION.replace("ÉTÉ", "été")),
    (22, "Which of the following ÉTÉ gases is most common"),
    (23, "shortone, nameless"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_exact_contamination(spark, rows, items=BENCHMARK_ITEMS) -> None:
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "N_Hit", F.lit("replaced")
    )
    actual = find_contamination(docs_df, benchmark(spark, items)).collect()
    assert_same_nested_rows(
        [(r.doc_id, r.n_words, r.hit_spans, r["items"]) for r in actual],
        brute_force.contamination(rows, items),
    )
    assert all(
        r.n_hit == sum(end - start for start, end in r.hit_spans) for r in actual
    )
    assert all(r.contaminated == (r.n_hit > 0) for r in actual)


def test_hits_match_brute_force_without_python_udfs(spark):
    with scalable_plans(spark) as plans:
        assert_exact_contamination(spark, DOCUMENT_ROWS)
    assert not any("Arrow" in plan for plan in plans)


def test_hits_match_brute_force_when_benchmark_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(decontamination, "HASHES_PER_SCAN", 30)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), scalable_plans(spark) as plans:
        assert_exact_contamination(spark, DOCUMENT_ROWS)
    scan_plans = [plan for plan in plans if "LeftSemi" in plan]
    assert len(scan_plans) == 3 and not any(
        "hashpartitioning" in plan for plan in scan_plans
    )


def test_verification_filters_out_hash_collisions(spark, monkeypatch):
    original_hash = decontamination.window_hash
    monkeypatch.setattr(
        decontamination, "window_hash", lambda *args: original_hash(*args) % 5
    )
    assert_exact_contamination(spark, DOCUMENT_ROWS[-4:])


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (DOCUMENT_ROWS[-4:], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_exact_contamination(spark, rows, items)


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), *DOCUMENT_ROWS[-4:]]).withColumn(
            "n_chars", F.lit(-1)
        )
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark(spark))
    filtered_df = drop_contaminated(docs_df, benchmark(spark))
    expected = [
        (None, -1),
        ("Quiz: Done.", 11),
        (DOCUMENT_ROWS[-3][1], -1),
        (DOCUMENT_ROWS[-2][1], -1),
        ("shortone, ", 10),
    ]
    assert_same_nested_rows(cleaned_df.select("text", "n_chars").collect(), expected)
    assert_same_nested_rows(
        filtered_df.select("doc_id").collect(), [(1,), (21,), (22,)]
    )
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert_columns_preserved(cleaned_df, docs_df)
