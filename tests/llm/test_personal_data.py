"""Tests for detecting plain and obfuscated personal data (PII). All addresses and numbers are synthetic."""

from __future__ import annotations

import time

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stormledger.llm.deobfuscation import PREFILTER_PATTERN, normalise
from stormledger.llm.personal_data import (
    find_personal_data,
    locate,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

OBFUSCATED_PII_CASES = [
    ("email", "jo.doe [at] mail [dot] example [dot] com"),
    ("email", "jo(at)example(.)org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "JO AT EXAMPLE DOT COM"),
    ("email", "jo @ example.com"),
    ("email", "jo&#64;example&#46;com"),
    ("email", "jo arroba example punto com"),
    ("email", "jо＠ехаmрlе．соm"),
    ("email", "j\u200bo\u200b@exam\u00adple.com"),
    ("email", "jo.doe at example.com"),
    ("email", "jdoe42 @example.com"),
    ("email", "jo@ example.com"),
    ("email", "jo @ example . com"),
    ("email", "jo-at-example-dot-com"),
    ("email", "jo  [at]  example  [dot]  com"),
    ("email", "jo underscore doe at my dash example dot com"),
    ("email", "jo arobase example point org"),
    ("email", "jo ät example punkt org"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "&#106;&#x6F;&#064;example&#x2e;com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot oh dot two dot one"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "l92.O.2.17"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "4111–1111–1111–1111"),
    ("card", "four " + " ".join(["triple one"] * 5)),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("card", "4111.1111.1111.1111"),
    ("card", "4111 - 1111 - 1111 - 1111"),
    ("card", "4111  1111  1111  1111"),
    ("phone", "plus one, two zero two, five five five, zero one four three"),
    ("phone", "+49 drei null 555 null eins vier drei"),
    ("phone", "+33 un deux trois quatre cinq six sept un"),
    ("phone", "+1 202 dash 555 dash 0143"),
    ("phone", "plus one two oh two triple five oh one double oh"),
    ("phone", "+49 30/5550143"),
    ("phone", "+ 49 30 5550143"),
]
PLAIN_FRAGMENTS = "a|_|@|@b.c|.|-| |+|(|0|25|256|1.2.|4111 1111| 1111|é|\n".split("|")
OBFUSCATED_FRAGMENTS = (
    " at | AT |[at]| dot |(.)| point |one|un|double |plus|O|\u200b|７".split("|")
)
OBFUSCATED_FRAGMENTS += (
    "-at-| arroba |-dot-| . |com|jo.doe| dash | underscore |oh|/|&#64;|&#x31;|ﬁ".split(
        "|"
    )
)


def make_text_strategy(fragments: list[str]):
    return st.lists(st.sampled_from(fragments), max_size=24).map("".join)


@settings(max_examples=1000, deadline=None)
@given(make_text_strategy(PLAIN_FRAGMENTS))
def test_unobfuscated_findings_match_brute_force(text):
    assert [
        finding[:3] for finding in locate(text) if not finding[3]
    ] == brute_force.plain_personal_data(text)


@settings(max_examples=500, deadline=None)
@given(make_text_strategy(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS))
def test_normalise_preserves_order_and_only_changes_text_matching_prefilter(text):
    normalised = normalise(text)
    starts, ends = (
        [normalised.source_span(i, i + 1)[side] for i in range(len(normalised.text))]
        for side in (0, 1)
    )
    assert starts == sorted(starts) and ends == sorted(ends)
    assert all(0 <= start < end <= len(text) for start, end in zip(starts, ends))
    assert all(
        text[start:end] == "é"
        for start, end, char in zip(starts, ends, normalised.text)
        if char == "é"
    )
    assert (
        normalised.text == text
        or pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
    )


def test_obfuscated_pii_spans_map_to_original_offsets(spark):
    prefix = "😀 one\u200b (at) once: "
    docs = documents(
        spark,
        [
            (n, f"{prefix}{obfuscated}; thanks")
            for n, (_, obfuscated) in enumerate(OBFUSCATED_PII_CASES)
        ],
    )
    expected = [
        (n, [(kind, len(prefix), len(prefix + obfuscated), True)])
        for n, (kind, obfuscated) in enumerate(OBFUSCATED_PII_CASES)
    ]
    assert_same_nested_rows(
        find_personal_data(docs).select("doc_id", "personal_data").collect(), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or at some point in time at the dot com boom.",
        "One or two of the nine were at 5 past 10, plus two more.",
        "Il a un 411111111111111 et un point de vue.",
        "Version 1.2.3 costs 4111 1111 1111 1112, and 999.1.1.1 is no address.",
        "We looked at example dot com, which is available at example dot org.",
        "Get report.pdf at example.com or version 2.0 at example.org, and follow us @example.com.",
        "A stay-at-home.com polka-dot-dress, oh dear . Look at me . Now.",
        "In 2001/2002/2003/2004/2005 it was 3 + 12 345 678, &#7; and &#999;.",
        "Просто обычный текст, ни одного адреса.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert locate(text) == []


def test_email_with_ligature_yields_full_and_partial_matches():
    assert locate("oﬃce@example.com") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


def test_ambiguous_digit_word_after_newline_is_not_normalised():
    assert normalise("point \nun").text == "point \nun"


def test_adjacent_normalisation_does_not_widen_unobfuscated_span():
    assert [finding for finding in locate("+1/ 192.0.2.1") if finding[0] == "ip"] == [
        ("ip", 4, 13, False)
    ]


def test_detects_adjacent_numbers_separately():
    findings = locate("192.0.2.17 4111111111111111 4111111111111111")
    assert [finding[:3] for finding in findings] == [
        ("ip", 0, 10),
        ("card", 11, 27),
        ("card", 28, 44),
    ]


@pytest.mark.parametrize(
    "piece",
    ["a", "1", "1 ", "a@", "1.", "+1", "one ", " at a.a", "a ", "a @ ", "-at-", "+1/"],
)
def test_long_repetitive_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    locate(piece * 100_000 + "@x.y")
    assert time.process_time() - start_time < 10


def test_scans_and_redacts_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (
            8,
            "Mail 4111111111111111@example.com or jo (at) example.org, +1 (202) 555-0143.",
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    scanned_df = find_personal_data(docs)
    redacted_df = redact_personal_data(docs)
    assert_same_nested_rows(
        scanned_df.select("doc_id", F.size("personal_data")).collect(),
        [(n, 4 * (n == 8)) for n, _ in rows],
    )
    expected = [*rows[:-1], (8, "Mail [EMAIL] or [EMAIL], [PHONE].")]
    assert_same_nested_rows(redacted_df.select("doc_id", "text").collect(), expected)
    assert (
        redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()
        and redacted_df.columns == docs.columns
    )
    assert_columns_preserved(scanned_df, docs)
    assert redact_personal_data(docs.limit(0)).isEmpty()
