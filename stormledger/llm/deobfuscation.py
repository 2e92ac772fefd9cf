"""Normalise obfuscated addresses and numbers while tracking each character's offset in the original text.

A transducer reads text and emits edits. The transducers run in sequence, each on the output of the previous
one. Spans in the final text are mapped back to the original by applying their alignments in reverse.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

Edit = tuple[int, int, str]

# Cyrillic and Greek letters mapped to their Latin look-alikes.
HOMOGLYPHS = {
    "аеіјорсѕухһԁԛԝ": "aeijopcsyxhdqw",
    "АВЕІЈКМНОРСЅТУХ": "ABEIJKMHOPCSTYX",
    "αικνορυχ": "aikvopux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。−": ".-",
}
# Soft hyphens, joiners, zero-width spaces, direction marks, keycaps and variation selectors.
INVISIBLE_CHARS = (
    "\u00ad\u034f\u200b-\u200f\u202a-\u202e\u2060-\u2069\u20e3\ufe00-\ufe0f\ufeff"
)
LIGATURES = "\ufb00-\ufb06"

# Zero to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
REPEAT_COUNTS = {"double": 2, "triple": 3}
# These are usually ordinary words, so they only count as digits next to another digit.
AMBIGUOUS_DIGIT_NAMES = ("un", "oh")

DIGIT_NAME_PATTERN = "|".join(DIGIT_BY_NAME)
UNAMBIGUOUS_DIGIT_PATTERN = "|".join(
    name for name in DIGIT_BY_NAME if name not in AMBIGUOUS_DIGIT_NAMES
)
AMBIGUOUS_DIGIT_PATTERN = "|".join(AMBIGUOUS_DIGIT_NAMES)
# Spelled-out forms of the at sign (excluding ordinary words) and of the dot.
AT_NAME = "ät|arroba|arobase"
DOT_NAME = "dot|punkt|punto"
# The most common top-level domains. In a domain, "point" or " . " only counts as a dot before one of these.
TLD_PATTERN = r"(?:com|de|edu|es|eu|fr|gov|info|io|net|org|uk)\b"
# Words after which "at" introduces a website, and extensions that mark a dotted name as a filename.
WEBSITE_CONTEXT_WORDS = frozenset(
    "available found here hosted look looked looking looks more online us works worked".split()
)
FILE_EXTENSIONS = tuple(
    ".css .csv .exe .gz .htm .html .jpg .js .json .md .pdf .php .png .py .txt .xml .zip".split()
)


def _bracketed_pattern(content: str) -> str:
    return rf"[\[({{<] ?(?:{content}) ?[\])}}>]"


OBFUSCATED_AT_PATTERN = rf"{_bracketed_pattern(AT_NAME + '|at|@')}|_at_|%40|&commat;"
OBFUSCATED_DOT_PATTERN = (
    rf"{_bracketed_pattern(DOT_NAME + '|point|[.]')}|_dot_|-dot-|%2e|&period;"
)
PADDING_PATTERN = " {0,3}"
DNS_LABEL_PATTERN = "[a-z0-9-]{1,63}"
HOST_PATTERN = rf"(?!(?:the|an?) )(?:{DNS_LABEL_PATTERN}\.){{0,8}}{DNS_LABEL_PATTERN}"
OBFUSCATED_DOMAIN_PATTERN = rf"{HOST_PATTERN}(?:(?: (?:{DOT_NAME}) |{PADDING_PATTERN}(?:{OBFUSCATED_DOT_PATTERN}){PADDING_PATTERN})[a-z]| point {TLD_PATTERN})"
ANY_DOMAIN_PATTERN = (
    rf"{OBFUSCATED_DOMAIN_PATTERN}|{HOST_PATTERN}(?:\.[a-z]{{2}}| \. {TLD_PATTERN})"
)
LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
MAX_LOCAL_PART_LENGTH = 64
# Matches email local parts that are not ordinary words, such as jo.doe or jdoe42.
MAILBOX_PATTERN = re.compile(r"[a-z]+(?:[._][a-z]+)+[0-9]*|[a-z]{2,}[0-9]{2,}")


def _build_glyph_table() -> dict[int, str]:
    """Map homoglyphs, styled forms and Unicode digits, spaces and dashes to single ASCII characters."""
    table = {
        ord(glyph): replacement
        for glyphs, replacements in HOMOGLYPHS.items()
        for glyph, replacement in zip(glyphs, replacements)
    }
    for code_point in (
        *range(0xA0, 0xC0),
        *range(0x180, 0x3400),
        *range(0xFE00, 0x10000),
        *range(0x1D400, 0x1F200),
    ):
        glyph = chr(code_point)
        normalised = str(unicodedata.digit(glyph, unicodedata.normalize("NFKC", glyph)))
        replacement = {"Zs": " ", "Pd": "-"}.get(
            unicodedata.category(glyph), normalised
        )
        if len(replacement) == 1 and replacement.isascii():
            table[code_point] = replacement
    return table


GLYPHS = _build_glyph_table()


@dataclass(frozen=True)
class Transducer:
    """A regex replacement rule. `cue` is a simpler RE2 prefilter that matches any text the rule would change."""

    cue: str
    pattern: re.Pattern[str]
    output: str | Callable[[re.Match[str]], str]

    def edits(self, text: str) -> Iterator[Edit]:
        """Yield one edit per match, or one per changed character if the replacement has the same length."""
        for match in self.pattern.finditer(text):
            replacement = (
                self.output if isinstance(self.output, str) else self.output(match)
            )
            if len(replacement) != len(match[0]):
                yield match.start(), match.end(), replacement
            else:
                yield from (
                    (i, i + 1, char)
                    for i, char in enumerate(replacement, match.start())
                    if char != text[i]
                )


def _decode_char_reference(match: re.Match[str]) -> str:
    character = chr(int(match["hex"], 16) if match["hex"] else int(match["decimal"]))
    return character if " " <= character <= "~" else match[0]


def _decode_spelled_digit(match: re.Match[str]) -> str:
    name = match["name"].lower()
    left_context = match.string[max(match.start() - 12, 0) : match.start()]
    is_trailing_ambiguous = name in AMBIGUOUS_DIGIT_NAMES and not match["gap"]
    if is_trailing_ambiguous and not re.search(
        rf"\b(?:{DIGIT_NAME_PATTERN}|point|{DOT_NAME})[ ,-]+\Z", left_context, re.I
    ):
        return match[0]
    return DIGIT_BY_NAME.get(name, name) * REPEAT_COUNTS.get(
        (match["repeat"] or "").lower(), 1
    )


def _resolve_ambiguous_at(match: re.Match[str]) -> str:
    left_context = match.string[
        max(match.start() - MAX_LOCAL_PART_LENGTH, 0) : match.start()
    ]
    local_part = left_context[len(left_context.rstrip(LOCAL_PART_CHARS)) :].lower()
    if match["disguised"]:
        return match[0] if local_part in WEBSITE_CONTEXT_WORDS else "@"
    return (
        "@"
        if MAILBOX_PATTERN.fullmatch(local_part)
        and not local_part.endswith(FILE_EXTENSIONS)
        else match[0]
    )


TRANSDUCERS = (
    Transducer(f"[{INVISIBLE_CHARS}]", re.compile(f"[{INVISIBLE_CHARS}]+"), ""),
    Transducer(
        f"[{LIGATURES}]",
        re.compile(f"[{LIGATURES}]"),
        lambda match: unicodedata.normalize("NFKC", match[0]),
    ),
    Transducer(
        "&#",
        re.compile(
            "&#(?:x0{0,6}(?P<hex>[0-9a-f]{2})|0{0,6}(?P<decimal>[0-9]{2,3}));", re.I
        ),
        _decode_char_reference,
    ),
    # Collapse email addresses written with a space after every character.
    Transducer(
        " @ ",
        re.compile(r"\b(?:[a-z0-9._+-] ){1,64}+@(?: [a-z0-9.-]){2,252} [a-z]\b", re.I),
        lambda match: match[0].replace(" ", ""),
    ),
    # Concatenate consecutive spelled-out digits, so "one nine two" becomes "192".
    Transducer(
        rf"\b(?:{UNAMBIGUOUS_DIGIT_PATTERN})\b"
        rf"|(?:{AMBIGUOUS_DIGIT_PATTERN}|point|{DOT_NAME})[ ,-]+(?:double |triple )?(?:{AMBIGUOUS_DIGIT_PATTERN})\b",
        re.compile(
            rf"\b(?:(?P<repeat>double|triple) )?(?P<name>{DIGIT_NAME_PATTERN})\b"
            rf"(?P<gap>(?:, |[ -])(?=(?:double |triple )?(?:{DIGIT_NAME_PATTERN})\b))?",
            re.I,
        ),
        _decode_spelled_digit,
    ),
    Transducer(
        "[0-9][.-]?[oli]|[oli][0-9]",
        re.compile(
            r"(?:(?<=[0-9])|(?<=[0-9][.-]))[OolI]{1,3}(?![A-Za-z])|(?<![A-Za-z])[OolI]{1,3}(?=[0-9])"
        ),
        lambda match: match[0].translate(str.maketrans("OolI", "0011")),
    ),
    Transducer(
        " (?:dash|hyphen|underscore) ",
        re.compile(r"\b (?:dash|hyphen|(underscore)) \b", re.I),
        lambda match: "_" if match[1] else "-",
    ),
    Transducer(
        f"{OBFUSCATED_AT_PATTERN}|@ | (?:{AT_NAME}|(?-i:AT)) ",
        re.compile(
            rf"{PADDING_PATTERN}(?:{OBFUSCATED_AT_PATTERN}){PADDING_PATTERN}|(?: ?@| (?:{AT_NAME}|(?-i:AT))) (?={ANY_DOMAIN_PATTERN})",
            re.I,
        ),
        "@",
    ),
    # Treat a bare "at" as a word and " @" as a mention, unless the domain is obfuscated or a mailbox name precedes it.
    Transducer(
        r"(?: at |-at-| @)[a-z0-9.-]+\.[a-z]{2}",
        re.compile(
            rf"(?: at |-at-| @)(?=(?P<disguised>{OBFUSCATED_DOMAIN_PATTERN})|{ANY_DOMAIN_PATTERN})",
            re.I,
        ),
        _resolve_ambiguous_at,
    ),
    Transducer(
        rf"{OBFUSCATED_DOT_PATTERN}| (?:{DOT_NAME}) | (?:point|\.) (?:[0-9]|{TLD_PATTERN})",
        re.compile(
            rf"{PADDING_PATTERN}(?:{OBFUSCATED_DOT_PATTERN}){PADDING_PATTERN}|\b (?:{DOT_NAME}) \b"
            rf"|(?<=[0-9]) (?:point|\.) (?=[0-9])|\b (?:point|\.) (?={TLD_PATTERN})",
            re.I,
        ),
        ".",
    ),
    # A standalone plus sign starts a phone number if a country code follows it and no number precedes it.
    Transducer(
        r"(?:plus ?|\+ )[0-9]",
        re.compile(r"\bplus ?(?=[0-9])|(?<![0-9)] )\+ (?=[0-9]{1,3} [0-9(])", re.I),
        "+",
    ),
    Transducer(
        r"\+[0-9][ ().0-9-]*/",
        re.compile(r"\+[0-9][ ()./0-9-]{7,24}"),
        lambda match: match[0].replace("/", "-"),
    ),
    # Card numbers in four groups with a consistent separator. Requiring a leading 3 to 6 excludes lists of years.
    Transducer(
        "[3-6][0-9]{3}[ */._-]{1,3}[0-9]{4}",
        re.compile(
            r"\b[3-6][0-9]{3}( ?[*/._-] ?| {2,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
        ),
        lambda match: match[0].replace(match[1], "-"),
    ),
    # Adjacent numbers can be read as one and missed, so treat a space next to a long or dotted group as a boundary.
    Transducer(
        "[0-9] [0-9]",
        re.compile(
            r"(?<=[0-9]) (?=[0-9]{13}|(?:[0-9]{1,3}\.){3}[0-9])|(?<=[0-9]{13}) (?=[0-9])"
        ),
        "\n",
    ),
)

# RE2 pattern for text that `normalise` may change: any character outside ASCII and Latin letters, or a transducer cue.
PREFILTER_PATTERN = "|".join(
    [
        r"[^\x00-\x7f\x{c0}-\x{17e}]",
        *(f"(?i:{transducer.cue})" for transducer in TRANSDUCERS),
    ]
)


@dataclass(frozen=True)
class Alignment:
    """Maps the output span of each of a transducer's edits to the input span it replaced."""

    starts: list[int]
    ends: list[int]
    sources: list[tuple[int, int]]

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at `position`."""
        edit_index = bisect_right(self.starts, position) - 1
        if edit_index >= 0 and position < self.ends[edit_index]:
            return self.sources[edit_index]
        position += (
            self.sources[edit_index][1] - self.ends[edit_index]
            if edit_index >= 0
            else 0
        )
        return position, position + 1


@dataclass(frozen=True)
class NormalisedText:
    text: str
    alignments: list[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text to the shortest span of the original text that produced it."""
        for alignment in reversed(self.alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        return start, end


def normalise(source: str) -> NormalisedText:
    """Replace homoglyphs one to one, which preserves offsets, then apply each transducer in order."""
    text = source if source.isascii() else source.translate(GLYPHS)
    alignments = []
    for transducer in TRANSDUCERS:
        alignment = Alignment([], [], [])
        parts = []
        input_pos = 0
        output_pos = 0
        for start, end, replacement in transducer.edits(text):
            parts += text[input_pos:start], replacement
            alignment.starts.append(output_pos + start - input_pos)
            input_pos = end
            output_pos = alignment.starts[-1] + len(replacement)
            alignment.ends.append(output_pos)
            alignment.sources.append((start, end))
        if parts:
            text = "".join([*parts, text[input_pos:]])
            alignments.append(alignment)
    return NormalisedText(text, alignments)
