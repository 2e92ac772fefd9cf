"""Tests for HTML parsing, belief propagation on DOM trees, and main text extraction from layouts unseen in training."""

from __future__ import annotations

import time
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.llm import dom
from stormledger.llm.html_extraction import (
    extract_main_text,
    train_page_model,
    build_training_pages,
)
from stormledger.llm.page_layouts import generate_synthetic_pages
from stormledger.llm.tree_model import Forest, TreeModel
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_same_nested_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

# Handwritten templates. Numbered fields are the main text, {x} is boilerplate text and {menu} is a list of links.
PAGE_TEMPLATES = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><div id=cookie-bar><p>{x}</p><button>OK</button></div><main>"
    "<article><h1>{0}</h1><p>{1}<p>{2}</p><aside class=promo>{x}</aside><p>{3}</p></article>"
    "<section id=comments><h2>3 replies</h2><article><p>{x}</p></article><article><p>{x}</p></article></section></main>"
    "<footer><p>{x}</p></footer>",
    "<div class=topNav>{menu}</div><div id=wrap><div class=sidebar><h3>About</h3><p>{x}</p>{menu}</div>"
    "<div class=post><h1>{0}</h1><div class=post-body><p>{1}</p><div class=ad-inline>{x}</div><p>{2}</p><p>{3}</p>"
    "</div><div class=comments><div class=comment><b>kim</b><p>{x}</p></div></div></div></div>"
    "<div class=foot>{x}</div>",
    "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h2>{0}</h2><p>{1}<p>{2}<p>{3}<tr><td>&copy; {x}</table>",
    "<div class=c1>{menu}</div><div class=c2><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>"
    "<div class=c3><div class=c4><a href=u>ann</a><p>{x}</p></div><div class=c4><a href=u>bo</a><p>{x}</p></div></div>"
    "<div class=c5>&copy; 2020 {menu}</div>",
    "<nav>{menu}</nav><article><header><h1>{0}</h1></header><section><p>{1}</p><blockquote><p>{2}</p></blockquote>"
    "</section><form><p>{x}</p><input><button>Go</button></form><section><p>{3}</p></section>"
    "<footer>{menu}</footer><div class=user-comments><p>{x}</p><p>{x}</p></div></article><aside><p>{x}</p></aside>",
    "<div role=navigation>{menu}</div><div class=notice>{x}</div><div role=main><h1>{0}</h1><div>{1}</div>"
    "<div>{2}</div><div hidden>{x}</div><div>{3}</div></div><div role=contentinfo>{x}</div>",
    "<body><nav>{menu}</nav><h1>{0}</h1><p>{1}</p><ul><li>{2}</ul><p>{3}</p><footer>{x}</footer></body>",
]

# Held-out templates in the same format, handwritten after feature selection.
UNSEEN_PAGE_TEMPLATES = [
    "<site-header>{menu}</site-header><app-root><news-story><h1>{0}</h1><p>{1}</p><amp-ad>{x}</amp-ad><p>{2}</p>"
    "<p>{3}</p></news-story><user-comments><p>{x}</p></user-comments></app-root><site-footer>{x}</site-footer>",
    "<div id=mw-head>{menu}</div><div id=content><h1 id=firstHeading>{0}</h1><div id=bodyContent><p>{1}</p>"
    "<div id=toc>{menu}</div><p>{2}</p><p>{3}</p><div id=catlinks>{menu}</div></div></div><div id=footer>{x}</div>",
    "<div class='flex p-4'>{menu}</div><div class='grid gap-2'><div class='col-span-2'><h1 class=text-xl>{0}</h1>"
    "<p class=mt-2>{1}</p><p class=mt-2>{2}</p><p class=mt-2>{3}</p></div><div class=w-64><h3>Top</h3>{menu}</div>"
    "</div><div class='text-xs'>&copy; {x}</div>",
    "<center>{menu}</center><hr><font size=2><h2>{0}</h2>{1}<br><br>{2}<br><br>{3}</font><hr><address>{x}</address>",
    "<nav class=docs-nav>{menu}</nav><main><section id=getting-started><h1>{0}</h1><p>{1}</p><pre>{2}</pre>"
    "<section id=next-steps><p>{3}</p></section></section><div class=prev-next>{menu}</div></main><footer>{x}</footer>",
    "<dialog open><p>{x}</p><button>Agree</button></dialog><header>{menu}</header><article><h1>{0}</h1>"
    "<div class=dek>{1}</div><div class=paragraphs><p>{2}</p><p>{3}</p></div></article>"
    "<ol class=commentlist><li><cite>al</cite><p>{x}</p><li><cite>jo</cite><p>{x}</p></ol>",
]
MENU = "<ul>" + "<li><a href=/x>Menu item</a></li>" * 4 + "</ul>"


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    return train_page_model(build_training_pages(pages(spark, [])))


def pages(spark, html: list[str | None]):
    return table(spark, enumerate(html), {"page_id": "bigint", "html": "string"})


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        (
            "<P>a <B>b</b>c\n d<p>e&amp;f &lt;p&gt; &#x1F600;&nbsp;&amp;lt; &am",
            ["a bc d", "e&f <p> 😀 &lt; &am"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script>a<!-- <p>x -->b<style>p{}</STYLE >c',
            ["abc"],
        ),
        (
            "<a title='1 > 0'>a</a> < b <3<svg/>c<svg><text>x</text></svg>",
            ["a < b <3c"],
        ),
        ("a<br>b<br> <br/>c<hr>d</p>e</span></div>", ["a b", "c", "d", "e"]),
        ("<![if x]><?php ?>a&#" + "9" * 5000 + ';<p class="open', ["a�"]),
    ],
)
def test_parsed_text_runs_match_browser_rendering(html, runs):
    assert [text for text in dom.parse([html]).texts if text] == runs


def test_unclosed_elements_are_closed_implicitly():
    nodes = dom.parse(["<ul><li>a<ul><li>b</ul><li><p>c<li>d</ul><p>e<div>f</div>"])
    assert [depth for depth, text in zip(nodes.depths, nodes.texts) if text] == [
        3,
        5,
        4,
        3,
        2,
        2,
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<!--",
        "<script>",
        "<p a='",
        "</div>",
        "<div>",
        "<x-y>",
        "&#",
        '<p  "',
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    dom.parse([piece * 100_000])
    assert time.process_time() - start_time < 10


def test_belief_propagation_marginals_match_full_enumeration():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, 4, -1]
    depths = [0, 1, 2, 2, 1, 2, 0]
    crf = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((3, 3))
    normalizer = 0.0
    for states in product(range(3), repeat=7):
        pairs = [
            (states[parent], state)
            for parent, state in zip(parents, states)
            if parent >= 0
        ]
        weight = np.exp(
            crf.node_weights[range(7), states].sum()
            + sum(crf.edge_weights[pair] for pair in pairs)
        )
        node_totals[range(7), states] += weight
        np.add.at(edge_totals, tuple(zip(*pairs)), weight)
        normalizer += weight
    actual = crf.marginals(
        Forest(np.array(parents), np.array(depths), np.arange(7)[:, None])
    )
    assert np.allclose(actual[0], node_totals / normalizer) and np.allclose(
        actual[1], edge_totals / normalizer
    )


def render_pages(templates: list[str]) -> list[tuple[str, str]]:
    """Render ten pages per template and return (html, expected main text) pairs."""
    rng, cases = Random(11), []
    for template in templates * 10:
        blocks = [
            generate_text(rng, 6),
            *(generate_text(rng, rng.randint(3, 70)) + "." for _ in range(3)),
        ]
        boilerplate = generate_text(rng, rng.randint(8, 40)) + "."
        cases.append(
            (template.format(*blocks, menu=MENU, x=boilerplate), "\n".join(blocks))
        )
    return cases


def precision_and_recall(labelled_df, model) -> list[float]:
    """Compute line-level precision and recall, weighted by line length, from the `html` and `truth` columns."""
    extracted = extract_main_text(labelled_df, model).select("text", "truth").collect()
    rows = [[set(text.split("\n")) for text in row] for row in extracted]
    matched_chars = sum(
        len(line) for predicted, truth in rows for line in predicted & truth
    )
    return [
        matched_chars / sum(len(line) for row in rows for line in row[column])
        for column in (0, 1)
    ]


def test_extraction_generalizes_to_unseen_templates(spark, model):
    metrics = precision_and_recall(
        table(
            spark,
            render_pages(UNSEEN_PAGE_TEMPLATES),
            {"html": "string", "truth": "string"},
        ),
        model,
    )
    assert min(metrics) > 0.9


def test_extracts_main_text_from_handwritten_templates(spark, model):
    cases = render_pages(PAGE_TEMPLATES)
    extracted_df = extract_main_text(pages(spark, [html for html, _ in cases]), model)
    texts = dict(extracted_df.select("page_id", "text").collect())
    mismatches = [
        n % len(PAGE_TEMPLATES) for n, (_, text) in enumerate(cases) if texts[n] != text
    ]
    assert len(mismatches) <= 0.05 * len(cases), mismatches


@pytest.mark.parametrize(
    "insert",
    [
        '<ins class="adsbygoogle">{}</ins>',
        '<span class="ad"><span>Buy</span> {}</span>',
        "<span lang=en hidden>{}</span>",
        "<button type=submit>{}</button>",
        "<cookie-notice>{}</cookie-notice>",
    ],
)
def test_removes_boilerplate_between_and_within_paragraphs(spark, model, insert):
    rng, cases = Random(13), []
    for template in ["</p>{}<p>", " {} ", "{}</p><p>"] * 5:
        title, first, second, third, boilerplate = (
            generate_text(rng, rng.randint(5, 40)) + "." for _ in range(5)
        )
        body = f"<h1>{title}</h1><p>{first}{template.format(insert.format(boilerplate))}{second}</p><p>{third}</p>"
        sep = "\n" if "<p>" in template else " "
        cases.append(
            (
                f"<nav><a>Home</a></nav><article>{body}</article>",
                f"{title}\n{first}{sep}{second}\n{third}",
            )
        )
    extracted_df = extract_main_text(pages(spark, [html for html, _ in cases]), model)
    assert_same_nested_rows(extracted_df.select("html", "text").collect(), cases)


def test_preserves_main_text_with_anchor_ids_and_inline_markup(spark, model):
    first, second, third = (generate_text(Random(n), 30) + "." for n in range(3))
    html = (
        f"<body class=has-ads><article><h1>Title</h1><p>{first} <time-ago>To</time-ago>day, <b class=author>Kim</b>"
        f'<img class=ad> said.<h2 id="related-work">Related work</h2><p>{second}<span class=ad>left open'
        f'<section id="legal-background"><h2>The law</h2><p>{third}</p></section></article>'
        f'<section id="related-posts"><h2>More</h2><p>{first}</p></section>'
    )
    expected_lines = [
        "Title",
        f"{first} Today, Kim said.",
        "Related work",
        second,
        "The law",
        third,
    ]
    assert (
        extract_main_text(pages(spark, [html]), model).first().text.split("\n")
        == expected_lines
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    held_out_df = generate_synthetic_pages(spark, 400, seed=1).withColumnRenamed(
        "text", "truth"
    )
    assert min(precision_and_recall(held_out_df, model)) > 0.96


def test_training_fits_labels_on_large_pages_and_rejects_unusable_data(spark):
    script = f"<script>{'x' * 140_000}</script>"
    html = [
        f"{script}<article><p>story {n}</p></article><aside>note {n}</aside>"
        for n in range(64)
    ]
    labelled_df = pages(spark, html).withColumn(
        "text", F.concat(F.lit("note "), "page_id")
    )
    extracted_df = extract_main_text(labelled_df, train_page_model(labelled_df)).drop(
        "n_chars"
    )
    assert_same_nested_rows(extracted_df.collect(), labelled_df.collect())
    for invalid_df in (
        labelled_df.limit(0),
        labelled_df.withColumn("text", F.lit("on no page")),
    ):
        with pytest.raises(ValueError, match="no labelled page"):
            train_page_model(invalid_df)


def test_handles_edge_case_pages(spark, model):
    lines = [generate_text(Random(n), 30) + "." for n in range(8000)]
    article = "<article><h1>Head 😀</h1><p>{}</p></article>"
    cases = [
        *[(None, "")] * 2,
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        (
            f"<div class=ad>{lines[0]}</div><article></article><footer>{lines[1]}</footer>",
            "",
        ),
        ("<article><p>Hi</p></article>", "Hi"),
        (article.format("<p>".join(lines)), "\n".join(["Head 😀", *lines])),
        ("<div>" * 3000 + article.format(lines[0]), f"Head 😀\n{lines[0]}"),
    ]
    pages_df = with_conflicting_columns(pages(spark, [html for html, _ in cases]))
    extracted_df = extract_main_text(pages_df, model)
    assert_same_nested_rows(
        extracted_df.select("text", "n_chars").collect(),
        [(text, len(text)) for _, text in cases],
    )
    assert_columns_preserved(extracted_df, pages_df)
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
