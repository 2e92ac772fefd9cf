"""Finding keys and passwords by known patterns and by tests of randomness, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.literals import typed_literal
from stormledger.llm.documents import text_or_empty, with_struct_fields, with_text
from stormledger.llm.expressions import (
    concat_replacing_spans,
    let,
    match_spans,
    merge_spans,
    span,
)
from stormledger.llm.randomness import (
    ErrorRates,
    assess_randomness,
    compute_dismissal_thresholds,
)

# For each kind its pattern, and the group that must have at least so many characters.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# In fewer characters the tests cannot tell a key from a name.
MIN_KEY_LENGTH = 20
TOKEN_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_KEY_LENGTH},}}"

# A key may be glued to a path or a prefix. So these runs within a token are tested too, and what follows its words.
KEY_CANDIDATE_PATTERNS = [
    f"[A-Za-z0-9{others}]{{{MIN_KEY_LENGTH},}}" for others in ("", "+/", "_-")
]
WORD_PREFIX_PATTERN = r"\A(?:[a-z]*+[0-9]?[/_-])*+"


def scan_secrets(docs: DataFrame, rates: ErrorRates = ErrorRates()) -> DataFrame:
    """Add `secrets`: spans of code points (`kind`, `start`, `end`), ordered by start and then as in `KINDS`.

    Each of the `PATTERNS` gives its whole leftmost non-overlapping matches, except the too short ones.
    Kind `random` is any token, or part of one, of 20 or more characters, among them a letter and a digit,
    that passes the tests of `randomness`. Spans of different kinds may overlap.

    A first pass over all texts sets the cuts for those tests, so a borderline token can fare differently
    in another corpus. Each distinct token counts once in it, so repeated rows change nothing. Null and
    empty texts have no secrets, ids play no part, and no text is shuffled.
    """
    return with_struct_fields(
        docs, F.struct(_find_secret_spans(docs, rates).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", rates: ErrorRates = ErrorRates()
) -> DataFrame:
    """All rows, with one placeholder for each stretch of text that `scan_secrets` finds."""

    def redacted(spans: Column) -> Column:
        characters = F.regexp_extract_all("text", F.lit("(?s)."), 0)
        return F.when(
            F.size(spans) > 0,
            concat_replacing_spans(characters, merge_spans(spans), placeholder),
        )

    return with_text(docs, let(_find_secret_spans(docs, rates), redacted))


def _has_letters_and_digits(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def _piece(token: Column, part: Column) -> Column:
    return F.substring(token, part["start"] + 1, part["end"] - part["start"])


def _extract_candidate_spans(token: Column) -> Column:
    """The distinct spans within a token that might be a key, the whole of it included."""
    after_words = F.length(F.regexp_extract(token, WORD_PREFIX_PATTERN, 0))
    tails = F.array(
        *(span(start, F.length(token)) for start in (F.lit(0), after_words))
    )
    runs = [
        match_spans(token, pattern, _has_letters_and_digits)
        for pattern in KEY_CANDIDATE_PATTERNS
    ]
    parts = F.array_distinct(
        F.when(token.rlike("[+/_-]"), F.concat(tails, *runs)).otherwise(tails)
    )
    return F.filter(
        parts,
        lambda part: (part["end"] - part["start"] >= MIN_KEY_LENGTH)
        & _has_letters_and_digits(_piece(token, part)),
    )


def _find_random_spans(text: Column, passes: Callable[[Column], Column]) -> Column:
    """The stretches of a text that are covered by parts of tokens whose assessment passes."""

    def within(token: Column, place: Column) -> Column:
        def is_random(part: Column) -> Column:
            return let(
                _piece(token, part), lambda piece: let(assess_randomness(piece), passes)
            )

        stretches = merge_spans(F.filter(_extract_candidate_spans(token), is_random))
        origin = place["start"]
        return F.transform(
            stretches, lambda part: span(origin + part["start"], origin + part["end"])
        )

    def in_tokens(places: Column) -> Column:
        tokens = F.filter(
            F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), _has_letters_and_digits
        )
        return F.when(
            F.size(places) > 0, F.flatten(F.zip_with(tokens, places, within))
        ).otherwise(F.array())

    return let(match_spans(text, TOKEN_PATTERN, _has_letters_and_digits), in_tokens)


def _compute_stratum_thresholds(docs: DataFrame, rates: ErrorRates) -> dict[str, int]:
    """The dismissal grade of each stratum. There are a few hundred strata at most, whatever the corpus."""
    tokens = docs.select(
        F.explode(F.regexp_extract_all(text_or_empty(), F.lit(TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    token = F.col("token")
    parts = tokens.select(
        F.explode(
            F.transform(_extract_candidate_spans(token), lambda at: _piece(token, at))
        ).alias("part")
    )
    assessed = parts.select(
        F.xxhash64("part").alias("part_hash"),
        F.inline(F.array(assess_randomness(F.col("part")))),
    )
    return dict(
        compute_dismissal_thresholds(
            assessed.filter(F.col("stratum").isNotNull()).distinct(), rates
        ).collect()
    )


def _find_secret_spans(docs: DataFrame, rates: ErrorRates) -> Column:
    text = text_or_empty()
    cuts = typed_literal(_compute_stratum_thresholds(docs, rates), "map<string, int>")

    def spans(kind: str, found: Column) -> Column:
        place = F.lit(SECRET_KINDS.index(kind)).alias("place")
        return F.transform(
            found,
            lambda m: F.struct(m["start"].alias("start"), place, m["end"].alias("end")),
        )

    def long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
        return lambda value: F.length(F.regexp_extract(value, pattern, group)) >= least

    def passes(result: Column) -> Column:
        return result.isNotNull() & F.coalesce(
            result["grade"] < F.try_element_at(cuts, result["stratum"]), F.lit(True)
        )

    def labelled(found: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), found["place"])
        return F.struct(
            kind.alias("kind"), found["start"].alias("start"), found["end"].alias("end")
        )

    known = [
        spans(kind, match_spans(text, rule[0], long_enough(*rule)))
        for kind, rule in SECRET_PATTERNS.items()
    ]
    random = spans(RANDOM_KIND, _find_random_spans(text, passes))
    return F.transform(F.sort_array(F.concat(*known, random)), labelled)
