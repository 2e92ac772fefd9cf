"""Content and boilerplate hints derived from keywords in an element's class, id and role attributes."""

from __future__ import annotations

import re
from collections.abc import Iterable

# Common class, id and role keywords, grouped by the kind of element they usually indicate.
HINTS = {
    "article": "article blog body content entry main paragraph paragraphs post prose story text txt",
    "frame": "banner bottom foot footer ftr hdr head header masthead side sidebar top topbar widget",
    "extra": (
        "ad ads adsbygoogle adv advert advertisement advertising alert author breadcrumb breadcrumbs byline cmt "
        "comment comments complementary consent contentinfo cookie cookies copyright crumbs disclaimer discussion "
        "disqus feedback gdpr legal login menu meta modal more nav navbar navigation newsletter notice notification "
        "overlay pager pagination paywall popular popup promo promoted reactions recommended related replies reply "
        "respond responses search share sharing signup social sponsor sponsored subscribe tags teaser thread toolbar "
        "trending"
    ),
    "unread": "button hidden",
    "anchor": "anchor",
}
HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
# These stems also match as substrings, e.g. in "commentlist".
HINT_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|related|sidebar|sponsor"
)

# Keywords that mark an element as boilerplate, even a short inline span within a sentence.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising consent cookie cookies gdpr hidden newsletter notice "
    "paywall popup promo promoted signup sponsor sponsored subscribe".split()
)

# Generic words in compound section names, e.g. "related-posts" or "comments-area".
GENERIC_LAYOUT_WORDS = frozenset(
    "area articles bar block box buttons container form inner items left links list news outer page panel posts "
    "primary products reader right secondary section site slot stories tools unit user wrap wrapper".split()
)


def hint_bit(word: str) -> int:
    """Return the bit flag for the word's `HINTS` category, or 0 if it has none."""
    stem_match = HINT_STEM_PATTERN.search(word)
    return HINT_BITS.get(stem_match[0] if stem_match else word, 0)


def marks_an_insert(word: str) -> bool:
    return word in BOILERPLATE_WORDS


def has_topic_word(words: Iterable[str]) -> bool:
    """Return whether an id has a non-numeric word outside the layout vocabulary, e.g. "work" in "related-work"."""
    return any(
        not (hint_bit(word) or word in GENERIC_LAYOUT_WORDS or word.isdigit())
        for word in words
    )
