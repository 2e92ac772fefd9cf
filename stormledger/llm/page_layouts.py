"""Generate labelled synthetic training pages by rendering filler text in common web layouts.

Pages with explicit article markup expose the model to only one kind of site. Synthetic pages cover the
rest: sections identified only by class or not at all, table layouts, inline ads, and long comment threads.
The text is placeholder content because the model does not use the words as features.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
PARAGRAPH_TEMPLATES = [
    *["<p>{}</p>"] * 7,
    '<p class="x">{}</p>',
    "<div>{}</div>",
    '<div class="x">{}</div>',
    '<div class="x"><p>{}</p></div>',
    "{}<br><br>",
]
HEADLINE_TEMPLATES = ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>"]
LEAD_TEMPLATES = ['<p class="lead">{}</p>', '<div class="intro">{}</div>']

# Page section -> (semantic tags, typical class names).
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead top topbar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs pagination"),
    "notice": ("div aside p", "cookie-banner notice consent alert disclaimer"),
    "advert": ("div aside p", "ad advert sponsored promo ad-slot banner article-ad"),
    "sidebar": ("aside", "sidebar side widget-area"),
    "related": ("aside section", "related related-posts recommended more-stories"),
    "share": ("div footer", "share social tags post-meta entry-footer"),
    "form": ("form", "newsletter search subscribe login"),
    "comments": (
        "section div ol ul",
        "comments comment-list responses discussion post-comments",
    ),
    "comment": ("article div li", "comment reply comment-body item"),
    "footer": ("footer footer address", "footer site-footer bottom legal"),
    "article": (
        "article article main",
        "article post entry story content main-content",
    ),
    "heading": ("header", "entry-header article-head title"),
    "body": ("div section", "entry-content article-body text story-body"),
    "wrapper": ("div main", "page wrapper container content row main has-sidebar"),
}

# Inline and custom elements that are boilerplate, followed by custom elements that are main content.
BOILERPLATE_TEMPLATES = [
    *(
        f'<span class="{name}">{{}}</span>'
        for name in ("ad", "sponsored", "promo", "cookie-hint")
    ),
    '<ins class="adsbygoogle">{}</ins>',
    '<a class="advert">{}</a>',
    "<span hidden>{}</span>",
    '<b style="display:none">{}</b>',
    "<button>{}</button>",
    '<button class="x">{}</button>',
    *(f"<{tag}>{{}}</{tag}>" for tag in ("consent-dialog", "amp-ad", "share-links")),
]
CUSTOM_ELEMENT_TEMPLATES = [
    "<time-ago>{}</time-ago>",
    "<x-term>{}</x-term>",
    '<math-inline class="x">{}</math-inline>',
]
TABLE_CELL_SECTIONS = {"header", "menu", "sidebar", "footer", "article", "wrapper"}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, seed: int = 0
) -> DataFrame:
    """Return `num_pages` rows, each with a page's `html` and its main `text`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, texts = zip(
                *(
                    generate_page(f"{seed}/{page_id}")
                    for page_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch({"html": pages, "text": texts})

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, text string"
    )


def generate_page(seed: str) -> tuple[str, str]:
    generator = _PageGenerator(random.Random(seed))
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    """Generates one page using randomly sampled markup conventions."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._semantic = rng.choice([0, 0, 0.6, 1])
        self._named = rng.choice([0, 0.7, 1, 1])
        self._has_opaque_classes, self._in_table = self._sometimes(
            0.5
        ), self._sometimes(0.15)
        self._paragraph_words = rng.choice([2, 8, 25, 25, 50, 50, 90])
        self._punctuated = rng.choice([0.3, 0.9, 1, 1])
        self._paragraph = rng.choice(PARAGRAPH_TEMPLATES)
        self.main_text: list[str] = []

    def page(self) -> str:
        if self._sometimes(0.07):
            return self._chance.choice(
                [self._article, self._section, lambda: self._kept("{}", 1, 80)]
            )()
        if self._named == 1 and self._sometimes(0.06):
            return self._some(
                dict.fromkeys(
                    [self._menu, self._notice, self._advert, self._form, self._footer],
                    0.4,
                )
            )
        top = self._some(
            {self._notice: 0.3, self._header: 0.6, self._menu: 0.6, self._advert: 0.4}
        )
        lead = self._some({self._menu: 0.15, self._advert: 0.15})
        middle = (
            lead
            + self._article()
            + self._some({self._advert: 0.2, self._related: 0.3, self._comments: 0.45})
        )
        columns = [
            self._part("wrapper", middle) if self._sometimes(0.4) else middle,
            self._some({self._sidebar: 0.5}),
        ]
        self._chance.shuffle(columns)
        bottom = self._some({self._form: 0.15, self._footer: 0.9, self._notice: 0.15})
        if self._in_table:
            rows = [[top], [self._some({self._menu: 0.3}), *columns], [bottom]]
            cells = [
                "".join(f"<td>{cell}</td>" for cell in row if cell) for row in rows
            ]
            body = "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"
        else:
            middle = "".join(columns)
            body = (
                top
                + (self._part("wrapper", middle) if self._sometimes(0.4) else middle)
                + bottom
            )
        return f"<html><body>{self._part('wrapper', body) if self._sometimes(0.3) else body}</body></html>"

    def _article(self) -> str:
        if self._named == 1 and self._sometimes(0.06):
            return ""
        if self._named == 1 and self._sometimes(0.08):
            return self._part("article", self._kept(self._paragraph, 1, 4))
        headline = (
            self._kept(self._chance.choice(HEADLINE_TEMPLATES), 2, 14)
            if self._sometimes(0.8)
            else ""
        )
        if headline and self._sometimes(0.15):
            headline += self._kept(self._chance.choice(LEAD_TEMPLATES), 5, 70)
        if headline and self._sometimes(0.25):
            headline = self._part("heading", headline + self._some({self._byline: 0.3}))
        sections = [
            self._section() for _ in range(self._chance.choice([1, 1, 1, 1, 2, 3]))
        ]
        if self._sometimes(0.4):
            body_template = self._part("body", "{}")
            sections = [body_template.format(section) for section in sections]
        elif self._sometimes(0.25):
            sections.append(self._several(self._chapter, 1, 2))
        body = self._some({self._advert: 0.5, self._form: 0.15}).join(sections)
        trailer = self._some({self._share: 0.25, self._form: 0.08, self._related: 0.1})
        # Inside an article, only a class name distinguishes plain boilerplate paragraphs from main content.
        if self._named == 1:
            trailer += self._some(
                {self._comments: 0.25, self._sidebar: 0.06, self._footer: 0.1}
            )
        else:
            trailer += self._some({lambda: self._comments(bare=0): 0.15})
        return self._part(
            "article",
            headline
            + self._some({self._byline: 0.1, self._share: 0.1})
            + body
            + trailer,
        )

    def _section(self) -> str:
        content_probs = {
            self._subheading: 0.08,
            self._list: 0.05,
            self._inset: 0.06,
            self._table: 0.02,
        }
        boilerplate_probs = {
            self._advert: 0.06,
            self._related: 0.015,
            self._hidden: 0.01,
            self._notice: 0.015,
        }
        boilerplate_probs[self._insert] = 0.03
        num_paragraphs = self._chance.choice([1, 1, 2, 3, 4, 6, 9, 16])
        return "".join(
            self._kept(self._paragraph, 1, 2 * self._paragraph_words)
            + self._some(content_probs | boilerplate_probs)
            for _ in range(num_paragraphs)
        )

    def _chapter(self) -> str:
        anchor = (
            f' id="{self._chance.choice(FILLER_WORDS)}"' if self._sometimes(0.7) else ""
        )
        return f"<section{anchor}>{self._some({self._subheading: 0.8})}{self._section()}</section>"

    def _subheading(self) -> str:
        return self._kept(
            self._chance.choice(
                ["<h2>{}</h2>", "<h2 id=x>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]
            ),
            1,
            8,
        )

    def _list(self) -> str:
        tag, item_tag = self._chance.choice(
            [("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd")]
        )
        return f"<{tag}>{self._several(lambda: self._kept(f'<{item_tag}>{{}}</{item_tag}>', 1, 25), 1, 5)}</{tag}>"

    def _inset(self) -> str:
        templates = [
            "<blockquote>{}</blockquote>",
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
        ]
        return self._kept(
            self._chance.choice(
                [*templates, "<figure><img><figcaption>{}</figcaption></figure>"]
            ),
            3,
            50,
        )

    def _table(self) -> str:
        def render_row(tag: str) -> str:
            return f"<tr>{self._several(lambda: self._kept(f'<{tag}>{{}}</{tag}>', 1, 6), 2, 3)}</tr>"

        return f"<table>{render_row(self._chance.choice(['th', 'td']))}{self._several(lambda: render_row('td'), 1, 3)}</table>"

    def _header(self) -> str:
        template = self._chance.choice(
            [
                "<h1>{}</h1>",
                "<h1><a>{}</a></h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<a>{}</a>",
            ]
        )
        extras = self._some({self._remark: 0.3, self._menu: 0.6, self._form: 0.2})
        return self._part("header", template.format(self._words(1, 2)) + extras)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        dismiss_control = self._chance.choice(["", " <a>ok</a>", "<button>ok</button>"])
        return self._part("notice", self._sentence(6, 40) + dismiss_control)

    def _advert(self) -> str:
        template = self._chance.choice(
            ["{}", "{}", "<a>{}</a>", "{} <a>more</a>", "<p>{}</p>"]
        )
        return self._part("advert", template.format(self._sentence(2, 30)))

    def _hidden(self) -> str:
        return f'<{(tag := self._chance.choice(["div", "p"]))} style="display:none">{self._sentence(3, 50)}</{tag}>'

    def _insert(self) -> str:
        return self._chance.choice(BOILERPLATE_TEMPLATES).format(self._sentence(1, 30))

    def _byline(self) -> str:
        return f'<{(tag := self._chance.choice(["div", "p"]))} class="byline">{self._words(2, 7)}</{tag}>'

    def _sidebar(self) -> str:
        def render_widget() -> str:
            content = (
                self._some({self._title: 0.7})
                + self._chance.choice([self._remark, self._links, self._advert])()
            )
            return f"<div>{content}</div>" if self._sometimes(0.5) else content

        return self._part(
            "sidebar",
            self._several(
                self._remark if self._sometimes(0.25) else render_widget, 1, 3
            ),
        )

    def _related(self) -> str:
        def render_teaser() -> str:
            return f"<div><h3><a>{self._words(3, 9)}</a></h3>{self._remark()}</div>"

        items = (
            self._links(9)
            if self._sometimes(0.6)
            else self._several(render_teaser, 1, 4)
        )
        return self._part("related", self._some({self._title: 0.7}) + items)

    def _share(self) -> str:
        if self._sometimes(0.3 * self._semantic):
            return f"<footer>{self._sentence(3, 30)}</footer>"
        return self._part("share", self._links(2))

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 6)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", self._some({self._title: 0.3, self._remark: 0.5}) + fields
        )

    def _comments(self, bare: float = 0.25) -> str:
        comment_template = self._part("comment", "{}")
        max_words = self._chance.choice([20, 60, 150])
        author_template = self._chance.choice(
            ["<div>{}</div>", "<div><a>{}</a></div>", "<h4>{}</h4>", "<b>{}</b>"]
        )
        author_template = "" if self._sometimes(bare) else author_template

        def render_comment() -> str:
            body = self._several(lambda: f"<p>{self._sentence(2, max_words)}</p>", 1, 2)
            return comment_template.format(
                author_template.format(self._words(1, 4)) + body
            )

        thread = self._several(
            self._remark if self._sometimes(bare) else render_comment, 1, 6
        )
        return self._part(
            "comments",
            self._some({self._title: 0.6}) + thread + self._some({self._form: 0.3}),
        )

    def _footer(self) -> str:
        legal = self._chance.choice(
            ["&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>", "{}"]
        ).format(self._sentence(2, 30))
        return self._part(
            "footer", self._some({self._links: 0.5, self._remark: 0.2}) + legal
        )

    def _title(self) -> str:
        return self._chance.choice(
            ["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]
        ).format(self._words(1, 3))

    def _remark(self) -> str:
        return f"<p>{self._sentence(4, 50)}</p>"

    def _links(self, max_words: int = 4) -> str:
        wrapper, item = self._chance.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>")] * 2 + [("{}", "<a>{}</a> ")]
        )
        return wrapper.format(
            self._several(lambda: item.format(self._words(1, max_words)), 1, 6)
        )

    def _part(self, section: str, content: str) -> str:
        # The wrapper element is optional inside a table cell, and for the article on a plain page.
        if self._sometimes(
            0.7
            if self._in_table and section in TABLE_CELL_SECTIONS
            else 0.03 * (section == "article")
        ):
            return f"<hr>{content}<hr>"
        tags, classes = (names.split() for names in PAGE_SECTIONS[section])
        tag = self._chance.choice(tags) if self._sometimes(self._semantic) else "div"
        has_class_hint = self._sometimes(self._named)
        if tag == "p" and ("<p>" in content or not has_class_hint):
            tag = "div"
        opaque_class = (
            "".join(self._chance.choices("bcfjkqvwxz", k=4))
            if self._has_opaque_classes
            else ""
        )
        return f'<{tag} class="{self._chance.choice(classes) if has_class_hint else opaque_class}">{content}</{tag}>'

    def _kept(self, template: str, min_words: int, max_words: int) -> str:
        """Append a block to `main_text` and render it, randomly adding inline markup and boilerplate."""
        self.main_text.append(self._sentence(min_words, max_words))
        words = self.main_text[-1].split()
        if self._sometimes(0.15):
            start = self._chance.randrange(len(words))
            words[start : start + 4] = [f"<a>{' '.join(words[start : start + 4])}</a>"]
        elif self._sometimes(0.03):
            start = self._chance.randrange(len(words))
            words[start : start + 3] = [
                self._chance.choice(CUSTOM_ELEMENT_TEMPLATES).format(
                    " ".join(words[start : start + 3])
                )
            ]
        if self._sometimes(0.04):
            words.insert(self._chance.randint(0, len(words)), self._insert())
        return template.format(" ".join(words))

    def _sentence(self, min_words: int, max_words: int) -> str:
        ends_with_period = self._sometimes(self._punctuated if max_words > 14 else 0.3)
        return self._words(min_words, max_words) + "." * ends_with_period

    def _words(self, min_words: int, max_words: int) -> str:
        # A numeric suffix distinguishes blocks so that each one's label can be recovered from its text.
        num_words = min(self._chance.randint(min_words, max_words) for _ in range(2))
        return " ".join(self._chance.choices(FILLER_WORDS, k=num_words)) + str(
            self._chance.randrange(100)
        )

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        return "".join(
            render()
            for render, probability in probabilities.items()
            if self._sometimes(probability)
        )

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability
