"""Parse HTML, including malformed markup, into an element tree with text runs as leaves.

Nodes are created for blocks, buttons, custom elements, and inline elements that are hidden or marked as inserted content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from stormledger.llm.page_names import marks_an_insert, has_topic_word

ROOT, TEXT = "#root", "#text"
NEW_LINE = "\n"
TEXT_SEPARATORS = ("", " ", NEW_LINE)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CLICKABLE_TAGS = frozenset({"a", "button", "label"})
CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
# Void elements and document-level wrappers.
SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAG_PATTERN = "script|style|title|noscript|template|svg|iframe|object|select|textarea|canvas|video|audio"

# The open elements that each start tag implicitly closes. Any other block tag closes only a paragraph.
CELL_TAGS = {"p", "td", "th"}
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": CELL_TAGS | {"tr"},
    "tbody": CELL_TAGS | {"tr", "thead", "tbody"},
    **{tag: HEADING_TAGS | {"p"} for tag in HEADING_TAGS | {"p"}},
}

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Each alternative succeeds once its prefix matches, consuming the rest of the page if needed, so matching is linear.
TOKEN_PATTERN = re.compile(
    rf"(?P<text>[^<]++|<(?![a-z!?/]))"
    rf"|<(?P<unshown>{NON_CONTENT_TAG_PATTERN})(?=[\s/>]){ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=unshown)\s*+>|\Z))"
    rf"|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})>?"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.I | re.S | re.A,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.I
)
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|(?<=[A-Za-z])[0-9]+")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|["']|=[\w-]+)\s+hidden\b|display:\s*none|visibility:\s*hidden|aria-hidden=["']?true""",
    re.I,
)
NUMERIC_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Nodes:
    """The nodes of a batch of pages in document order. `ends[i]` is the exclusive end of node `i`'s subtree.

    `names` holds the tokens of each element's class, id and role. `texts` is set only for text nodes, and
    `clickable` counts their characters inside links and buttons. `gaps` holds the separator before each text
    node: a newline, a space or an empty string. `controls` lists the parent of each form control.
    """

    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    clickable: list[int] = field(default_factory=list)
    gaps: list[str] = field(default_factory=list)
    controls: list[int] = field(default_factory=list)

    def text_of(self, node_ids: Iterable[int], keep_mask: Sequence[bool]) -> str:
        """Join the text of consecutive nodes filtered by `keep_mask`, using the strongest separator across skipped text."""
        parts, separator = [], ""
        for node_id in node_ids:
            if self.texts[node_id]:
                separator = max(
                    separator, self.gaps[node_id], key=TEXT_SEPARATORS.index
                )
                if keep_mask[node_id]:
                    parts += [separator, self.texts[node_id]]
                    separator = ""
        return "".join(parts[1:])


def parse(pages: list[str]) -> Nodes:
    """Parse each page into a tree, decoding character references and collapsing whitespace within text runs.

    A single `<br>` counts as whitespace; two in a row, or an `<hr>`, end the text run.
    """
    nodes = Nodes()
    for page in pages:
        _TreeBuilder(nodes).read(page)
    return nodes


class _TreeBuilder:
    def __init__(self, nodes: Nodes) -> None:
        self._nodes = nodes
        self._open: list[int] = []
        self._open_blocks: list[int] = []
        self._open_tags: Counter[str] = Counter()
        # Counts open inline elements that have no node but are nested inside a node with the same tag.
        self._nested: Counter[str] = Counter()
        # Depth at which the open link started, or 0 if there is none. An unclosed link ends with its enclosing block.
        self._link_depth = 0
        self._run: list[str] = []
        self._clickable = 0
        self._after_break = False
        self._gap = NEW_LINE

    def read(self, page: str) -> None:
        self._enter(ROOT, "")
        for text, non_content_tag, slash, tag, attributes in TOKEN_PATTERN.findall(
            page
        ):
            if text:
                self._add_text(text)
            elif slash:
                self._end(tag.lower())
            elif tag or non_content_tag:
                self._start(
                    (tag or non_content_tag).lower(),
                    attributes,
                    bool(non_content_tag) or attributes.endswith("/"),
                )
        self._end_run()
        while self._open:
            self._leave()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate overlong numeric references first. They remain invalid but can be parsed as integers.
            text = html.unescape(NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text))
        self._run.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._link_depth:
            self._clickable += len(text.strip())

    def _start(self, tag: str, attributes: str, is_empty: bool) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._nodes.tags[self._open_blocks[-1]] in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._leave()
            self._enter(tag, _extract_names(tag, attributes) if attributes else "")
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_line()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        else:
            if tag in CONTROL_TAGS:
                self._nodes.controls.append(self._open[-1])
            if not (is_empty or tag in SKIPPED_TAGS):
                self._start_inline(tag, attributes)
            if tag in CLICKABLE_TAGS:
                self._link_depth = len(self._open)

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Open an inline element, creating a node only if it may be unrelated to the surrounding text."""
        names = _extract_names(tag, attributes) if attributes else ""
        if "-" in tag or tag == "button":
            names = " ".join([*NAME_PART_PATTERN.findall(tag), *names.split()])
        elif not any(map(marks_an_insert, names.split())):
            self._nested[tag] += self._open_tags[tag] > 0
            return
        self._end_run()
        self._enter(tag, names)

    def _end(self, tag: str) -> None:
        if tag in CLICKABLE_TAGS:
            self._link_depth = 0
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._nested[tag]:
            self._nested[tag] -= 1
        elif self._open_tags[tag]:
            self._end_run()
            while self._leave() != tag:
                pass

    def _end_run(self) -> None:
        if self._run:
            raw = "".join(self._run)
            text, self._gap = (
                " ".join(raw.split()),
                self._gap or " " * raw[:1].isspace(),
            )
            if text:
                self._add_node(
                    TEXT, "", text, min(self._clickable, len(text)), self._gap
                )
                self._gap = " " * raw[-1].isspace()
            self._run, self._clickable, self._after_break = [], 0, False

    def _end_line(self) -> None:
        self._end_run()
        self._gap = NEW_LINE

    def _enter(self, tag: str, names: str) -> None:
        self._open.append(self._add_node(tag, names, "", 0, NEW_LINE))
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS or tag == ROOT:
            self._open_blocks.append(self._open[-1])

    def _leave(self) -> str:
        node_id = self._open.pop()
        tag = self._nodes.tags[node_id]
        self._nodes.ends[node_id] = len(self._nodes.tags)
        self._open_tags[tag] -= 1
        if node_id == self._open_blocks[-1]:
            self._open_blocks.pop()
            self._gap = NEW_LINE
        else:
            self._nested[tag] = 0
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _add_node(
        self, tag: str, names: str, text: str, clickable_chars: int, separator: str
    ) -> int:
        nodes = self._nodes
        nodes.tags.append(tag)
        nodes.names.append(names)
        nodes.parents.append(self._open[-1] if self._open else -1)
        nodes.depths.append(len(self._open))
        nodes.ends.append(len(nodes.tags))
        nodes.texts.append(text)
        nodes.clickable.append(clickable_chars)
        nodes.gaps.append(separator)
        return len(nodes.tags) - 1


def _extract_names(tag: str, attributes: str) -> str:
    """Extract an element's name tokens. Heading and section anchor ids become "anchor": they name a topic, not a role."""
    names = ["hidden"] if HIDDEN_ATTRIBUTE_PATTERN.search(attributes) else []
    for attribute, value in NAME_ATTRIBUTE_PATTERN.findall(attributes):
        words = [word.lower() for word in NAME_PART_PATTERN.findall(value)]
        is_anchor = attribute.lower() == "id" and (
            tag in HEADING_TAGS or tag == "section" and has_topic_word(words)
        )
        names += ["anchor"] if is_anchor else words
    return " ".join(names)
