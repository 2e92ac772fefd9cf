"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.llm.randomness import (
    ENCODINGS,
    ErrorRates,
    assess_randomness,
    run_randomness_tests,
    compute_dismissal_thresholds,
)
from stormledger.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_same_nested_rows,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import scalable_plans, table

SAMPLE_SECRET = "q7ZxR2mK9vLp4TbW8cYd3NfH6sJg1UaE"
NAME_PARTS = "get set user account manager factory request handler value index buffer stream reader config".split()


def generate_non_secret_tokens(rng: Random, count: int) -> list[str]:
    def sample_name_parts() -> list[str]:
        return rng.choices(NAME_PARTS, k=6)

    generators = [
        lambda: "".join(part.title() for part in sample_name_parts())
        + str(rng.randrange(10)),
        lambda: "_".join(sample_name_parts()) + "_v2",
        lambda: "/".join(sample_name_parts()) + "/2024",
        lambda: "-".join(
            f"{rng.getrandbits(4 * size):0{size}x}" for size in (8, 4, 4, 4, 12)
        ),
        lambda: f"ID{rng.randrange(10**6):024d}",
    ]
    return [rng.choice(generators)() for _ in range(count)]


def test_pattern_spans_match_brute_force_without_arrow_udfs(spark):
    rng = Random(2)
    fragments = [
        *'token|Api_Key|PASSWD|ſecret|=|: |"| |\n|😀é|AKIA'.split("|"),
        "B7" * 6,
        "0f" * 8,
        "x.y",
    ]
    rows = [
        *make_edge_case_documents(),
        (8, "token: secret: abcdefghij AKIA12345678901 AKIA123456789012"),
        (9, f"token='{'0f' * 16}' 😀 " * 3000),
        *((n, "".join(rng.choices(fragments, k=40))) for n in range(10, 400)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    with scalable_plans(spark) as plans:
        scanned_df = scan_secrets(docs)
        actual = [
            (row.doc_id, [span for span in row.secrets if span.kind != "random"])
            for row in scanned_df.collect()
        ]
    assert not any("Arrow" in plan for plan in plans)
    assert_same_nested_rows(
        actual, [(doc_id, brute_force.pattern_secrets(text)) for doc_id, text in rows]
    )
    assert_columns_preserved(scanned_df, docs)


def test_distinguishes_random_keys_from_non_secret_tokens(spark):
    rng = Random(4)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in (24, 40, 64) * 25
    ]
    non_secrets = generate_non_secret_tokens(rng, 1500)
    scanned_rows = scan_secrets(
        documents(spark, enumerate(f"😀 see {token}." for token in keys + non_secrets))
    ).collect()
    reported = {
        row.text[span.start : span.end]
        for row in scanned_rows
        for span in row.secrets
        if span.kind == "random"
    }
    assert len(reported & set(keys)) >= 0.96 * len(keys)
    assert len(reported - set(keys)) <= ErrorRates().reported * len(reported)


def test_detects_keys_in_url_paths_and_after_prefixes(spark):
    rng = Random(7)
    templates = [
        "{}",
        "https://a.example/web-hooks/services/{}",
        "https://a.example/api/v2/keys/{}?x=1",
        "sk_live_{}",
    ]
    cases = list(product(templates, ("base62", "base64", "base64url"))) * 50
    keys = ["".join(rng.choices(ENCODINGS[encoding], k=40)) for _, encoding in cases]
    texts = [template.format(key) for (template, _), key in zip(cases, keys)]
    texts += [
        rng.choice(templates).format(token)
        for token in generate_non_secret_tokens(rng, 1500)
    ]
    scanned_rows = scan_secrets(
        documents(spark, enumerate(f"😀 {text} " for text in texts))
    ).collect()
    reported = [
        (row.doc_id, row.text[s.start : s.end])
        for row in scanned_rows
        for s in row.secrets
        if s.kind == "random"
    ]
    detection_counts = Counter(
        cases[doc_id]
        for doc_id, span_text in reported
        if doc_id < len(keys) and keys[doc_id] in span_text
    )
    assert min(detection_counts[case] for case in cases) >= 45
    assert sum(
        doc_id >= len(keys) for doc_id, _ in reported
    ) <= ErrorRates().reported * len(reported)


def test_grades_and_thresholds_match_brute_force(spark):
    rng = Random(6)
    tokens = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in (20, 36, 90) * 12
    ]
    tokens += generate_non_secret_tokens(rng, 400)
    grades_df = (
        documents(spark, enumerate(tokens))
        .select(F.inline(F.array(assess_randomness(F.col("text")))))
        .drop("encoding")
    )
    expected = [
        brute_force.compute_randomness_grade(token, ENCODINGS) for token in tokens
    ]
    assert_same_nested_rows(grades_df.collect(), expected)
    assert dict(
        compute_dismissal_thresholds(grades_df, ErrorRates()).collect()
    ) == brute_force.dismissal_cuts(expected, 0.01, 0.05)


def test_each_randomness_test_detects_its_target_pattern_and_is_calibrated(spark):
    rng, alphabet = Random(5), ENCODINGS["base62"]
    non_random_tokens = {
        "symbols": "".join(rng.choices("AMYcoz5", k=60)),
        "classes": "".join(rng.sample(alphabet[26:52], 26)),
        "runs": "".join(
            rng.choice(alphabet[:31]) + rng.choice(alphabet[31:]) for _ in range(20)
        ),
        "serial": alphabet,
    }
    tokens = [
        *non_random_tokens.values(),
        *("".join(rng.choices(alphabet, k=40)) for _ in range(1000)),
    ]
    p_values = run_randomness_tests(F.col("text"), F.lit(alphabet))
    results = np.array(
        documents(spark, enumerate(tokens))
        .select(*(p_values[name] for name in non_random_tokens))
        .collect()
    )
    assert (results.diagonal() < 1e-5).all()
    assert np.mean(results[len(non_random_tokens) :] < 0.05, axis=0) == pytest.approx(
        0.05, abs=0.03
    )


def test_infers_narrowest_encoding(spark):
    tokens = [*ENCODINGS.values(), "a+b-c1" * 4]
    inferred = (
        documents(spark, enumerate(tokens))
        .select(assess_randomness(F.col("text"))["encoding"])
        .collect()
    )
    assert [encoding for (encoding,) in inferred] == [*ENCODINGS, None]


def test_dismissal_thresholds_are_computed_per_stratum(spark):
    random_grades = [int(-16 * np.log2((n + 1) / 200)) for n in range(200)]
    strata = {
        "all random": random_grades,
        "clear": random_grades + [400] * 900,
        "blurred": random_grades + [70] * 900,
    }
    grades_df = table(
        spark,
        [(s, g) for s in strata for g in strata[s]],
        {"stratum": "string", "grade": "int"},
    )
    thresholds = dict(compute_dismissal_thresholds(grades_df, ErrorRates()).collect())
    assert (
        thresholds.keys() == {"clear", "blurred"}
        and thresholds["clear"] > 110
        and thresholds["blurred"] == 70
    )


def test_overlapping_secrets_get_one_placeholder(spark):
    docs = documents(
        spark,
        [
            (1, f'😀 token = "{SAMPLE_SECRET}"\nand {SAMPLE_SECRET}'),
            (2, None),
            (3, "plain"),
        ],
    )
    assert_same_nested_rows(
        redact_secrets(docs).collect(),
        [(1, '😀 [SECRET]"\nand [SECRET]'), (2, None), (3, "plain")],
    )
    assert scan_secrets(docs.limit(0)).isEmpty()
