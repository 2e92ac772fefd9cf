"""Test prefix CRCs against zlib, and the importance resampling built on them against brute force."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from stormledger.llm.prefix_crc import LANE_BYTES, CrcShifts, compute_prefix_crcs
from stormledger.llm.target_sampling import (
    HashedNgrams,
    resample_by_importance,
    fit_target_model,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_max_partition_fraction


@pytest.mark.parametrize("size", [0, 1, LANE_BYTES - 1, LANE_BYTES, 3 * LANE_BYTES + 1])
def test_prefix_crcs_match_zlib(size):
    data = Random(size).randbytes(size)
    assert compute_prefix_crcs(np.frombuffer(data, np.uint8)).tolist() == [
        zlib.crc32(data[:n]) for n in range(size + 1)
    ]


def test_slice_crcs_match_zlib_for_any_length():
    rng = Random(1)
    data = rng.randbytes(600_000)
    sizes = [*range(200), 4095, 4096, 4097, 64**3 - 1, 64**3, 500_001]
    starts = np.array([rng.randrange(99_999) for _ in sizes])
    crcs = CrcShifts().between(
        compute_prefix_crcs(np.frombuffer(data, np.uint8)), starts, starts + sizes
    )
    assert crcs.tolist() == [
        zlib.crc32(data[start : start + size]) for start, size in zip(starts, sizes)
    ]


@pytest.mark.parametrize(
    ("longest", "buckets", "percent", "least_words"),
    [(2, 10_000, 25, 20), (4, 97, 100, 0)],
)
def test_edge_case_scores_and_ranks_match_brute_force(
    spark, longest, buckets, percent, least_words
):
    rng = Random(2)
    alphabet = ["A", "z", "É", "é", "9", " ", "_", "[", "`", "\x7f", "\n", "😀", " "]
    rows = [
        *make_edge_case_documents(250_000),
        *((n, "".join(rng.choices(alphabet, k=n))) for n in range(10, 200)),
    ]
    target = [(1, generate_text(rng, 300)), (2, None), (None, rows[50][1])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    model = fit_target_model(
        with_conflicting_columns(documents(spark, target)),
        docs_df,
        HashedNgrams(longest, buckets),
    )
    expected = brute_force.rank_by_importance(
        rows, target, longest, buckets, percent, least_words
    )
    assert_same_nested_rows(
        resample_by_importance(docs_df, model, percent, least_words)
        .drop("n_words")
        .collect(),
        expected,
    )


@pytest.mark.parametrize(("rows", "target"), [(0, 13), (13, 0), (3, 3), (0, 0)])
def test_empty_tables_and_texts(spark, rows, target):
    rows = make_edge_case_documents(30)[:rows]
    target = make_edge_case_documents(30)[:target]
    docs_df = documents(spark, rows)
    resampled_df = resample_by_importance(
        docs_df, fit_target_model(documents(spark, target), docs_df)
    )
    assert_same_nested_rows(
        resampled_df.drop("n_words").collect(),
        brute_force.rank_by_importance(rows, target),
    )


@pytest.mark.usefixtures("many_tasks")
def test_ranks_duplicate_rows_without_partition_skew(spark):
    docs_df = spark.range(4000).selectExpr("1 AS doc_id", "repeat('word ', 20) AS text")
    resampled_df = resample_by_importance(docs_df, fit_target_model(docs_df, docs_df))
    assert sorted(filter(None, (row.rank for row in resampled_df.collect()))) == list(
        range(1, 1001)
    )
    assert get_max_partition_fraction(resampled_df) < 0.3
