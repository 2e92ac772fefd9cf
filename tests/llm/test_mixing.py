"""Tests for source mixing, compared against a slot-by-slot simulation."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import ceil, e, floor, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.llm import mixing
from stormledger.llm.mixing import (
    Mixture,
    mix_sources,
    mixture_by_tokens,
    tempered_mixture,
    to_integer_weights,
)
from stormledger.llm.pfair import Stream, earliest_deadline_first
from stormledger.llm.reshuffling import permute_index
from stormledger.operators import joins
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_same_nested_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import get_max_partition_fraction, scalable_plans, table

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}


def corpus(spark, sizes: dict[str | None, int]):
    return table(
        spark,
        [(n, "text", source) for n, source in enumerate(Counter(sizes).elements())],
        DOCUMENT_SCHEMA,
    )


def simulate_slot_assignments(
    weights: list[float], num_slots: int
) -> list[tuple[int, int]]:
    """Return the (source, block) assigned to each slot, breaking ties by lowest source index."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    block_counts = [0] * len(exact_weights)
    assignments = []
    windows = [(0, ceil(total / weight)) for weight in exact_weights]
    for slot in range(num_slots):
        _, source = min(
            (deadline, source)
            for source, (release, deadline) in enumerate(windows)
            if release <= slot
        )
        assignments.append((source, block_counts[source]))
        block_counts[source] += 1
        stride = total / exact_weights[source]
        windows[source] = floor(block_counts[source] * stride), ceil(
            (block_counts[source] + 1) * stride
        )
    return assignments


def assert_simulated_order(stream, weights: dict[str, float]) -> None:
    names = sorted(weights, key=lambda name: (-weights[name], name))
    slots = sorted(stream.select("slot", "source", "block").distinct().collect())
    expected = simulate_slot_assignments([weights[name] for name in names], len(slots))
    assert slots and slots == [
        (slot, names[source], block) for slot, (source, block) in enumerate(expected)
    ]


@pytest.mark.parametrize(
    "quotas, members, frame_slots",
    [
        ([1], [1], 1024),
        ([3, 2], [1, 2], 1),
        ([30, 1], [1, 20], 7),
        ([617, 13, 250, 1, 119], [1] * 5, 3),
        ([211, 97, 31, 7, 3, 2, 1], [2, 1, 5, 9, 1, 30, 4], 5),
        (
            [
                314159265358979323,
                271828182845904523,
                1414213562373095,
                577215664901532,
                1,
            ],
            [1, 2, 3, 1, 2],
            16,
        ),
    ],
)
def test_framed_schedule_matches_earliest_deadline_first(
    spark, quotas, members, frame_slots
):
    stream = Stream(quotas, members, 3000)
    lane_members = [
        (lane, member) for lane, count in enumerate(members) for member in range(count)
    ]
    assignments = simulate_slot_assignments(
        [quotas[lane] for lane, _ in lane_members], min(stream.period, stream.slots)
    )
    blocks = [(*lane_members[source], block) for source, block in assignments]
    turns = [
        (block * members[lane] + member) * len(quotas) + lane
        for lane, member, block in blocks
    ]
    assert_same_nested_rows(
        earliest_deadline_first(spark, stream, frame_slots)
        .select("slot", "turn")
        .collect(),
        enumerate(turns),
    )


def test_long_stream_matches_simulation_for_long_period_weights(spark):
    weights = {"a": pi, "b": e, "c": 2**-0.5, "rare": 1e-4, "rarest": 1e-9}
    stream = mix_sources(
        corpus(spark, dict.fromkeys(weights, 50)),
        Mixture(weights),
        block_rows=1,
        slots=80_000,
    )
    assert_simulated_order(stream, weights)


def test_tempered_mixture_weights_and_schedules_many_sources(spark):
    sizes = {f"site{n}": 1 + 300 // n for n in range(1, 701)}
    docs = corpus(spark, sizes)
    weights = dict(tempered_mixture(docs).collect())
    assert weights == {
        source: float(f"{size**0.7:.1e}") for source, size in sizes.items()
    }
    stream = mix_sources(docs, tempered_mixture(docs), block_rows=2)
    assert_simulated_order(stream, weights)
    assert_same_nested_rows(
        stream.filter("epoch = 0").select(*DOCUMENT_SCHEMA).collect(), docs.collect()
    )


def test_weights_table_allows_duplicates_and_nulls_but_rejects_negatives(spark):
    docs = corpus(spark, dict.fromkeys(["a", None, "b", "c", "d"], 2))
    schema = {"source": "string", "weight": "double"}
    weights = table(
        spark,
        [("a", 3.0), ("a", 1.0), (None, 1.0), ("b", None), ("c", 0.0), ("gone", 9.0)],
        schema,
    )
    stream = mix_sources(docs, weights, block_rows=1).select("source", "target_weight")
    assert_same_nested_rows(stream.collect(), [("a", 0.75)] * 6 + [(None, 0.25)] * 2)
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, table(spark, [("a", -1.0)], schema))


def test_sources_stay_within_one_block_of_target_share_without_arrow_udfs(spark):
    # Sorting by deadline alone would put the highest-weight source five blocks ahead of its share here.
    weights = {"web": 10, None: 1, **{f"small{n}": 1 for n in range(9)}}
    sizes = {**dict.fromkeys(weights, 7), "web": 300, None: 1}
    with scalable_plans(spark) as plans:
        mixed_df = mix_sources(
            corpus(spark, sizes), Mixture(weights), block_rows=3, slots=500
        )
        stream = mixed_df.orderBy("position").collect()
    assert not any("Arrow" in plan for plan in plans)
    assert [row.position for row in stream] == list(range(1500))

    source_counts, doc_counts = Counter(), Counter()
    for row in stream:
        assert (
            row.epoch
            == doc_counts[row.doc_id]
            == source_counts[row.source] // sizes[row.source]
        )
        assert (
            row.block == source_counts[row.source] // 3
            and row.release <= row.slot < row.deadline
        )
        doc_counts[row.doc_id] += 1
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - (row.position + 1) * weight / 20) < 3
            for source, weight in weights.items()
        )


def test_default_stream_includes_every_document_regardless_of_partitioning(spark):
    rows = [
        (*document, [None, "a", "A", ""][n % 4])
        for n, document in enumerate(make_edge_case_documents())
    ]
    docs = with_conflicting_columns(table(spark, rows * 2, DOCUMENT_SCHEMA))
    stream = mix_sources(docs, tempered_mixture(docs))
    assert_same_nested_rows(
        stream.filter("epoch = 0").select(*DOCUMENT_SCHEMA).collect(), rows * 2
    )
    repartitioned_stream = mix_sources(docs.repartition(5), tempered_mixture(docs))
    assert_same_nested_rows(
        repartitioned_stream.drop("notes").collect(), stream.drop("notes").collect()
    )
    assert_columns_preserved(stream, docs)


def test_sources_without_weight_or_rows_get_no_slots(spark):
    docs = corpus(spark, {"a": 4, "b": 4, "c": 4, "d": 4})
    mixture = Mixture({"a": 0.3, "b": 0.1, "c": 0, "gone": 0.6})
    stream = mix_sources(docs, mixture, block_rows=1).select("source", "target_weight")
    assert_same_nested_rows(stream.collect(), [("a", 0.75)] * 12 + [("b", 0.25)] * 4)
    assert mix_sources(docs, Mixture({})).isEmpty()
    assert mix_sources(docs, mixture, slots=0).isEmpty()
    assert mix_sources(docs.limit(0), tempered_mixture(docs.limit(0))).isEmpty()


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "sizes", [{"hot": 6000, "other": 6000}, {"hot": 6000, "other": 1}]
)
def test_large_or_oversampled_source_does_not_skew_partitions(spark, sizes):
    assert (
        get_max_partition_fraction(
            mix_sources(corpus(spark, sizes), Mixture({"hot": 1}, others=1))
        )
        < 0.3
    )


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_rows_do_not_skew_partitions_and_output_is_plan_independent(
    spark, monkeypatch
):
    docs = spark.range(0, 6000, 1, 24).selectExpr(
        "if(id % 4 = 0, id, null) doc_id", "if(id % 9 = 0, 'a', 'b') source"
    )
    mixture = Mixture({"a": 1, "b": 8})
    expected = mix_sources(docs, mixture).collect()
    monkeypatch.setattr(mixing, "CROWD_ROWS", 500)
    balanced_df = mix_sources(docs, mixture)
    assert get_max_partition_fraction(balanced_df) < 0.4
    assert_same_nested_rows(balanced_df.collect(), expected)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_nested_rows(mix_sources(docs, mixture).collect(), expected)


def test_weights_reduce_to_smallest_integer_ratio():
    assert to_integer_weights([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_weights([1 / 3, 2 / 3]) == [1, 2]
    assert to_integer_weights([1e9, 1]) == [10**9, 1]
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"a": -1})


def test_permute_index_produces_valid_uniform_permutations(spark):
    def collect_permutations(sizes_df):
        indices_df = sizes_df.withColumn(
            "place", F.explode(F.expr("sequence(0, size - 1)"))
        )
        permuted_df = indices_df.withColumn(
            "new", permute_index(F.col("place"), F.col("size"), F.col("id"))
        )
        grouped_df = permuted_df.groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("place", "new")))["new"]
        )
        return [tuple(order) for _, order in grouped_df.collect()]

    permutations = collect_permutations(
        spark.range(1, 70).withColumn("size", F.col("id"))
    )
    assert sorted(map(sorted, permutations)) == [
        list(range(size)) for size in range(1, 70)
    ]
    counts = Counter(
        collect_permutations(spark.range(2400).withColumn("size", F.lit(4)))
    )
    assert len(counts) == 24 and 60 < min(counts.values()) <= max(counts.values()) < 140


def test_each_epoch_is_an_independent_permutation_of_documents(spark):
    stream = mix_sources(
        corpus(spark, {"web": 400}), Mixture({"web": 1}), slots=200
    ).orderBy("position")
    epochs = np.array([row.doc_id for row in stream.collect()]).reshape(4, 400)
    assert (np.sort(epochs) == np.arange(400)).all()
    assert np.abs(np.corrcoef(np.argsort(epochs)) - np.eye(4)).max() < 0.2
    assert len({pair for order in epochs for pair in zip(order, order[1:])}) > 4 * 390


def test_token_shares_match_targets_with_varying_document_lengths(spark):
    sizes = {"web": 40, "books": 4, "a": 6, None: 2}
    lengths = {"web": 10, "books": 200, "a": 20, None: 40}
    rows = [
        (n, "x" * (lengths[source] + (-1) ** n), source)
        for n, source in enumerate(Counter(sizes).elements())
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    weights = mixture_by_tokens(
        docs, Mixture({"web": 5, "books": 4}, others=1), F.length("text")
    )
    stream = mix_sources(docs, weights, block_rows=1, slots=5600)
    tokens_by_source = dict(
        stream.groupBy("source").agg(F.sum(F.length("text"))).collect()
    )
    assert tokens_by_source == {"web": 50_000, "books": 40_000, "a": 6_000, None: 4_000}


def test_sources_without_tokens_or_a_share_get_no_weight(spark):
    rows = [
        (1, "four", "a"),
        (1, "four", "a"),
        (2, None, "a"),
        (3, "", "a"),
        (4, None, "blank"),
        (5, "x", "unshared"),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    shares = Mixture({"a": 1, "blank": 1, "gone": 1})
    assert_same_nested_rows(
        mixture_by_tokens(docs, shares, F.length("text")).collect(), [("a", 0.5)]
    )
    assert mixture_by_tokens(docs.limit(0), shares, F.length("text")).isEmpty()
