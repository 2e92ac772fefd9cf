"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.deobfuscation import PREFILTER_PATTERN, LOCAL_PART_CHARS, normalise
from stormledger.llm.documents import text_or_empty, with_struct_fields, with_text

Span = tuple[int, int]
Finding = tuple[str, int, int, bool]

EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the first digit of a run finds the same matches and avoids quadratic time on long runs.
IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile("[^0-9]")

FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("disguised", pa.bool_()),
    ]
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `personal_data` array of (`kind`, `start`, `end`, `disguised`) spans, ordered by kind, then start.

    Detectors run on both the original text and the text normalised by `deobfuscation`. Matches found only
    after normalisation are mapped back to their original offsets and flagged as `disguised`.
    Offsets are in code points, and spans may overlap. Null and empty texts have no spans. Rows are
    processed independently, without a shuffle.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [findings for _, findings in _scan_texts(texts)], pa.list_(FINDING_TYPE)
        )

    return with_struct_fields(
        docs, F.struct(detect_pii(_valid_utf8_text()).alias("personal_data"))
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with [EMAIL], [IP], [CARD] or [PHONE], keeping all rows.

    Overlapping spans are merged and use the first span's placeholder. Nulls and texts without PII are unchanged.
    """

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(text, findings) if findings else None
                for text, findings in _scan_texts(texts)
            ],
            pa.string(),
        )

    return with_text(docs, redact_pii(_valid_utf8_text()))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outwards from each @ to run in linear time regardless of word length."""
    prev_email_end = prev_domain_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_email_end, prev_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            prev_email_end = domain.end()
            yield start, domain.end()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in IPV4_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in DIGIT_GROUPS_PATTERN.finditer(text):
        digits = NON_DIGIT_PATTERN.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_phone_numbers(text: str) -> Iterator[Span]:
    for match in INTERNATIONAL_PHONE_PATTERN.finditer(text):
        if 8 <= len(NON_DIGIT_PATTERN.sub("", match[0])) <= 15:
            yield match.span()


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(DETECTORS)


def locate(text: str, deobfuscate: bool = True) -> list[Finding]:
    """Return the PII findings for a single text."""
    normalised = normalise(text) if deobfuscate else None
    findings = []
    for kind, detect in DETECTORS.items():
        spans = dict.fromkeys(detect(text), False)
        if normalised is not None and normalised.text != text:
            spans = {
                normalised.source_span(*span): True for span in detect(normalised.text)
            } | spans
        findings += [
            (kind, start, end, is_obfuscated)
            for (start, end), is_obfuscated in sorted(spans.items())
        ]
    return findings


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _scan_texts(texts: pa.Array) -> Iterator[tuple[str, list[Finding]]]:
    """Yield (text, findings) per row. Rows matching neither regex prefilter skip decoding and yield ("", [])."""
    pii_mask, obfuscation_mask = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in ("[0-9@]", PREFILTER_PATTERN)
    )
    for i, (may_have_pii, may_be_obfuscated) in enumerate(
        zip(pii_mask, obfuscation_mask)
    ):
        text = texts[i].as_py() if may_have_pii or may_be_obfuscated else ""
        yield text, locate(text, may_be_obfuscated) if text else []


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
