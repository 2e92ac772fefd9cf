"""Test exact deduplication of byte substrings and word sequences against brute-force references."""

from __future__ import annotations

import os
from dataclasses import replace
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm import blocks, suffix_dedup
from stormledger.llm.collection_bwt import sort_suffixes
from stormledger.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from stormledger.llm.suffix_dedup import remove_earlier_strings
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


@settings(max_examples=150, deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from([0, 97, 98, 255]), max_size=9).map(bytes), max_size=12
    ),
    shortest=st.integers(0, 4),
    chunk_rows=st.sampled_from([3, 8, 1000]),
)
def test_sort_suffixes_matches_brute_force_and_removes_temp_files(
    tmp_path_factory, strings, shortest, chunk_rows
):
    temp_dir = tmp_path_factory.mktemp("transform")
    matrix = np.frombuffer(
        b"".join(string.ljust(9, b"?") for string in strings), np.uint8
    ).reshape(-1, 9)
    result = sort_suffixes(
        matrix,
        np.array(list(map(len, strings)), int),
        shortest,
        temp_dir.as_uri(),
        chunk_rows,
    )

    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    with_lcp = [
        (pair[1], len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    actual = [
        (strings[index][offset:], lcp)
        for index, offset, lcp in zip(result.strings, result.offsets, result.lcp)
    ]
    assert actual == [
        (suffix, lcp) for suffix, lcp in with_lcp if len(suffix) >= shortest
    ]
    assert not list(temp_dir.iterdir())


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def make_pairs_at_every_alignment(length: int, separator: str) -> list[tuple[int, str]]:
    """Generate document pairs sharing a passage of length - 1, length or length + 1 tokens at varying offsets."""
    rng, texts = Random(length), []

    def generate_tokens(count: int, alphabet: str) -> list[str]:
        return [
            "".join(rng.choices(alphabet, k=1 + 3 * len(separator)))
            for _ in range(count)
        ]

    for shift in range(90):
        passage = generate_tokens(length - 1 + shift // 30, "abcdefghij")
        texts.append(
            [
                *generate_tokens(shift % 30, "klmn"),
                *passage,
                *generate_tokens(rng.randrange(3), "klmn"),
            ]
        )
        texts.append(
            [
                *generate_tokens(rng.randrange(30), "opqr"),
                *passage,
                *generate_tokens(rng.randrange(40), "opqr"),
            ]
        )
    rng.shuffle(texts)
    return list(enumerate(map(separator.join, texts), 100))


def make_hot_key_documents() -> list[tuple[int, str]]:
    rng = Random(1)
    passage = generate_text(rng, 45)
    return [
        (1000 + n, passage if n % 2 else f"{generate_text(rng, n % 23)} {passage}")
        for n in range(150)
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(50, 40_000), (7, 2**20), (120, 2**20)]
)
def test_earlier_strings_are_removed_exactly(spark, length, block_bytes):
    rows = [
        *make_edge_case_documents(20_000),
        *make_pairs_at_every_alignment(length, ""),
        *make_hot_key_documents(),
    ]
    result = remove_earlier_strings(
        with_conflicting_columns(documents(spark, rows)), length, block_bytes
    )
    assert_same_nested_rows(
        result.collect(), brute_force.remove_duplicate_substrings(rows, length)
    )


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(35, 40_000), (1, 2**20), (5, 2**20), (50, 2**20)]
)
def test_repeated_passages_are_removed_exactly(spark, length, block_bytes):
    rows = [
        *make_edge_case_documents(),
        *make_pairs_at_every_alignment(length, " "),
        *make_hot_key_documents(),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), length, block_bytes
    ).collect()
    tokenized_rows = [
        (row.doc_id, row.n_words, row.n_removed, brute_force.tokenize(row.kept))
        for row in result
    ]
    assert_same_nested_rows(
        tokenized_rows, brute_force.remove_duplicate_passages(rows, length)
    )


def test_results_are_unchanged_above_direct_block_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_DIRECT_BLOCKS", 1)
    test_earlier_strings_are_removed_exactly(spark, 50, block_bytes=10_000)
    test_repeated_passages_are_removed_exactly(spark, 35, block_bytes=20_000)


def test_removes_nothing_when_lcp_array_is_zeroed(spark, monkeypatch):
    def sort_with_zero_lcp(*args):
        result = sort_suffixes(*args)
        return replace(result, lcp=0 * result.lcp)

    monkeypatch.setattr(suffix_dedup, "sort_suffixes", sort_with_zero_lcp)
    assert (
        remove_earlier_strings(
            documents(spark, make_hot_key_documents()), block_bytes=5000
        )
        .filter("size(removed) > 0")
        .isEmpty()
    )


def test_short_common_phrase_does_not_cause_partition_skew(spark, monkeypatch):
    rng = Random(5)
    footer = "All rights are reserved by the publisher today."
    rows = [
        (n, f"{generate_text(rng, 6)} {footer} {generate_text(rng, 6)}")
        for n in range(8000)
    ]

    def sort_with_size_limit(strings, *args):
        if len(strings) > len(rows) / 2:
            raise MemoryError(f"{len(strings)} strings in one part")
        return sort_suffixes(strings, *args)

    monkeypatch.setattr(suffix_dedup, "sort_suffixes", sort_with_size_limit)
    result = remove_earlier_strings(documents(spark, rows), block_bytes=20_000)
    assert_same_nested_rows(
        result.collect(), brute_force.remove_duplicate_substrings(rows)
    )


def test_many_duplicate_rows_match_brute_force_without_block_skew(spark):
    rng = Random(8)
    shared_passage = generate_text(rng, 60)
    unshared_passage = generate_text(rng, 60)
    rows = [
        *make_edge_case_documents(500),
        *[(None, shared_passage), (9, unshared_passage), (None, None)] * 400,
        (8, f"{shared_passage} end"),
    ]
    with mock.patch.object(
        blocks, "_search_blocks", wraps=blocks._search_blocks
    ) as search_spy:
        substring_rows = remove_earlier_strings(
            documents(spark, rows), block_bytes=10_000
        ).collect()
        passage_rows = remove_repeated_passages(
            documents(spark, rows), block_bytes=10_000
        ).collect()
    assert all(call.args[0].count() < 20 for call in search_spy.call_args_list)
    assert_same_nested_rows(
        substring_rows, brute_force.remove_duplicate_substrings(rows)
    )
    tokenized_rows = [
        (row.doc_id, row.n_words, row.n_removed, brute_force.tokenize(row.kept))
        for row in passage_rows
    ]
    assert_same_nested_rows(tokenized_rows, brute_force.remove_duplicate_passages(rows))


def test_passage_removal_preserves_remaining_whitespace(spark):
    result = remove_repeated_passages(
        documents(spark, [(1, " é\n\nb c\td  e\n"), (2, "b  c")]), min_words=2
    )
    assert_same_nested_rows(
        result.select("removed", "kept").collect(),
        [([(5, 9)], " é\n\nd  e\n"), ([(0, 4)], "")],
    )


@pytest.mark.parametrize("remove", [remove_earlier_strings, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_or_null_input(spark, remove, rows):
    result = remove(documents(spark, rows)).select("doc_id", "removed")
    assert_same_nested_rows(result.collect(), [(doc_id, []) for doc_id, _ in rows])
