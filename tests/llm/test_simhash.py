"""Test SimHash fingerprints, the pigeonring filter and near-duplicate grouping against brute force."""

from __future__ import annotations

from itertools import combinations_with_replacement
from random import Random

import pytest

from stormledger.llm.pigeonring import FINGERPRINT_BITS, RingFilter, find_spanning_edges
from stormledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from stormledger.operators import joins
from stormledger.operators.components import with_component
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table


def make_near_duplicates() -> list[tuple[int, str]]:
    rng = Random(9)
    words, rows = generate_text(rng, 400).split(), []
    for doc_id in rng.sample(range(100, 200), 60):
        words[rng.randrange(len(words))] = "Changed"
        rows.append((doc_id, rng.choice([" ", "\n "]).join(words)))
    return [*make_edge_case_documents(), *rows, *((n, "ONE") for n in range(200, 240))]


@pytest.mark.parametrize(
    "ring",
    [
        RingFilter(4),
        RingFilter(4, 1),
        RingFilter(4, 3),
        RingFilter(3, 5),
        RingFilter(6),
        RingFilter(0),
    ],
)
def test_ring_filter_has_no_false_negatives(ring):
    chains, budgets = ring.chains, ring.budgets
    for segments in combinations_with_replacement(range(ring.segments), ring.distance):
        bits = [
            FINGERPRINT_BITS * segment // ring.segments + segments[:n].count(segment)
            for n, segment in enumerate(segments)
        ]
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            not diff_mask & chain.key_mask
            and all(
                (diff_mask & mask).bit_count() <= budget
                for mask, budget in zip(chain.prefix_masks, budgets)
            )
            for chain in chains
        )


@pytest.mark.parametrize(
    ("ring", "part_rows"),
    [
        (RingFilter(4), 4096),
        (RingFilter.for_rows(4, 10**10), 25),
        (RingFilter(3, 1), 5),
    ],
)
def test_spanning_edge_components_match_brute_force(spark, ring, part_rows):
    rng, values = Random(10), {0, 2**64 - 1}

    def flip_random_bits(
        value: int, num_bits: int, bit_width: int = FINGERPRINT_BITS
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    for _ in range(60):
        value = rng.getrandbits(FINGERPRINT_BITS)
        for _ in range(8):
            values.add(
                value := flip_random_bits(
                    value, rng.choice([ring.distance, ring.distance, ring.distance + 1])
                )
            )
    values |= {
        flip_random_bits(2**63, rng.randrange(8), bit_width=30) for _ in range(300)
    }
    signed_values = {value - 2**64 * (value >= 2**63) for value in values}

    fingerprints_df = table(spark, zip(signed_values), {"fingerprint": "bigint"})
    groups: dict[int, list] = {}
    edges_df = find_spanning_edges(fingerprints_df, ring, part_rows)
    for value, component_id in with_component(
        fingerprints_df, "fingerprint", edges_df
    ).collect():
        groups.setdefault(component_id, []).append(value)
    assert_same_nested_rows(
        map(sorted, groups.values()),
        map(
            sorted, brute_force.group_by_hamming_distance(signed_values, ring.distance)
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_groups_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "SIGHTINGS_OF_HOT_KEY", 20)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_near_duplicates()))
    ).collect()
    assert_same_nested_rows(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in groups
        ],
        brute_force.find_near_duplicates(make_near_duplicates()),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(documents(spark, make_near_duplicates()))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = brute_force.find_near_duplicates(make_near_duplicates())
    assert_same_nested_rows(
        deduplicated_df.select("doc_id").collect(),
        [
            (doc_id,)
            for doc_id, _, canonical_id in set(expected)
            if doc_id == canonical_id
        ],
    )
    assert_columns_preserved(deduplicated_df, docs_df)
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
