"""Main-text extraction from web pages using a graphical model over the DOM tree.

Each node has one of three states: article content, a wrapper around the article, or boilerplate. A unary
potential scores the state from the node's features, and a pairwise potential links it to the parent's state.
Belief propagation adds context, so a one-word paragraph inside the article is kept while a long reader
comment inside a comment thread is dropped. Both potentials are learnt from labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm import dom
from stormledger.llm.arrays import Texts, prefix_sums
from stormledger.llm.documents import text_or_empty, with_struct_fields
from stormledger.llm.dom_features import FEATURE_BITS, extract_node_features
from stormledger.llm.page_layouts import generate_synthetic_pages
from stormledger.llm.tree_model import Forest, TreeModel, train
from stormledger.workspace import materialize

BOILERPLATE, WRAPPER, ARTICLE = STATES = range(3)

# Default number of full pages sampled for training. Extraction has no page limit.
TRAINING_PAGES = 4000
PAGES_PER_TASK = 400

# Lower bound on the per-page maximum probability that text runs are compared against.
MIN_ARTICLE_PROBABILITY = 0.4

PROSE_TAGS = dom.HEADING_TAGS | {dom.TEXT, "p", "blockquote", "pre", "ul", "ol", "li"}


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length `n_chars`, without a shuffle.

    A text run is kept if its marginal probability of being article content exceeds `threshold` times the page
    maximum. Runs are emitted in document order, one block per line, as parsed by `dom.parse`. The text is empty
    if the page has no likely run or no HTML. Each row is processed independently.
    """

    def extract_chunk(chunk: Texts) -> list[str]:
        return _extract_main_texts(
            chunk.to_arrow(pa.large_string()).to_pylist(), model, threshold
        )

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for chunk in Texts.of(html).portions()
                for text in extract_chunk(chunk)
            ],
            pa.string(),
        )

    extracted = with_struct_fields(
        pages, F.struct(extract(_valid_utf8_html()).alias("text"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def train_page_model(
    labelled_pages: DataFrame, sample_size: int = TRAINING_PAGES, epochs: int = 6
) -> TreeModel:
    """Train the model on pages with `html` and ground-truth main `text` (one block per line).

    Samples up to `sample_size` pages of any length by content hash, skipping those with null text. Pages are
    parsed and labelled on the executors, and only the encoded examples are collected to the driver. Raises
    ValueError if no sampled page contains any of its ground-truth text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [dom.parse([html]) for html in batch["html"].to_pylist()]
            columns = {
                "draw": batch["draw"],
                "parents": [np.int32(tree.parents).tobytes() for tree in trees],
                "depths": [np.int32(tree.depths).tobytes() for tree in trees],
                "features": [extract_node_features(tree).tobytes() for tree in trees],
                "states": [
                    _label_nodes(tree, text).tobytes()
                    for tree, text in zip(trees, batch["text"].to_pylist())
                ],
            }
            yield pa.record_batch(columns)

    valid_pages = labelled_pages.select(
        _valid_utf8_html().alias("html"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    sample = _sample_pages(valid_pages, sample_size)
    encoded_schema = (
        "draw bigint, parents binary, depths binary, features binary, states binary"
    )
    examples = []
    for row in sorted(sample.mapInArrow(encode, encoded_schema).collect()):
        parents, depths = (
            np.frombuffer(buffer, np.int32) for buffer in (row.parents, row.depths)
        )
        tree = Forest(
            parents,
            depths,
            np.frombuffer(row.features, np.uint16).reshape(len(parents), -1),
        )
        examples.append((tree, np.frombuffer(row.states, np.int8)))
    if not any(ARTICLE in states for _, states in examples):
        raise ValueError("there is no labelled page to learn from")
    return train(examples, 2**FEATURE_BITS, len(STATES), epochs)


def build_training_pages(
    pages: DataFrame, sample_size: int = 250, num_synthetic: int = 3000
) -> DataFrame:
    """Build a training set for an unlabelled crawl from its self-labelled pages and `generate_synthetic_pages`.

    Samples `sample_size` crawled pages and labels those with a single <article> that contains only prose.
    """

    @F.arrow_udf("string")
    def extract_label(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_self_labelled_text(dom.parse([page]))
                for page in html.to_pylist()
            ],
            pa.string(),
        )

    sample = _sample_pages(
        pages.select(_valid_utf8_html().alias("html")).filter(
            F.col("html").contains("<article")
        ),
        sample_size,
    )
    labelled_pages = with_struct_fields(
        sample.select("html"), F.struct(extract_label("html").alias("text"))
    )
    return materialize(
        labelled_pages.unionByName(
            generate_synthetic_pages(pages.sparkSession, num_synthetic)
        )
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct pages with the smallest hashes. Only hashes are ranked, to avoid shuffling unused pages."""
    hashed_pages = pages.withColumn("draw", F.xxhash64(*pages.columns))
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    sample = hashed_pages.join(
        F.broadcast(sampled_hashes), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    return sample.repartition(1 + sample_size // PAGES_PER_TASK)


def _forest(nodes: dom.Nodes) -> Forest:
    return Forest(
        np.array(nodes.parents), np.array(nodes.depths), extract_node_features(nodes)
    )


def _extract_main_texts(
    pages: list[str], model: TreeModel, threshold: float
) -> list[str]:
    nodes = dom.parse(pages)
    forest = _forest(nodes)
    article_probs = model.marginals(forest)[0][:, ARTICLE] * [
        bool(text) for text in nodes.texts
    ]
    roots = np.flatnonzero(forest.depths == 0)
    page_max_probs = np.maximum(
        np.maximum.reduceat(article_probs, roots), MIN_ARTICLE_PROBABILITY
    )
    is_main = article_probs > threshold * np.repeat(
        page_max_probs, np.diff(roots, append=len(article_probs))
    )
    return [nodes.text_of(range(root, nodes.ends[root]), is_main) for root in roots]


def _extract_self_labelled_text(page: dom.Nodes) -> str | None:
    if page.tags.count("article") != 1:
        return None
    article = page.tags.index("article")
    descendants = range(article + 1, page.ends[article])
    for node in descendants:
        if (
            page.tags[node] not in PROSE_TAGS
            or page.names[node]
            or 2 * page.clickable[node] > len(page.texts[node])
        ):
            return None
    text = "\n".join(page.texts[node] for node in descendants if page.texts[node])
    contains_headline = (
        page.tags.count("h1")
        == page.tags[article : page.ends[article]].count("h1")
        == 1
    )
    return text if contains_headline else None


def _get_line_variants(
    page: dom.Nodes, labelled_lines: set[str]
) -> list[tuple[str, list[int]]]:
    """Return each line's text and runs, excluding runs in inline elements unless the full line is labelled."""
    lines: list[list[int]] = []
    for run in (node for node, text in enumerate(page.texts) if text):
        if page.gaps[run] == dom.NEW_LINE:
            lines.append([])
        lines[-1].append(run)
    full_mask = [True] * len(page.tags)
    block_mask = [page.tags[parent] in dom.BLOCK_TAGS for parent in page.parents]
    masks = [
        full_mask if page.text_of(runs, full_mask) in labelled_lines else block_mask
        for runs in lines
    ]
    return [
        (page.text_of(runs, mask), [run for run in runs if mask[run]])
        for runs, mask in zip(lines, masks)
    ]


def _label_nodes(page: dom.Nodes, main_text: str) -> np.ndarray:
    """Assign a state to each node by aligning the page's lines with the lines of `main_text`."""
    labelled_lines = [" ".join(line.split()) for line in main_text.split("\n")]
    page_lines = _get_line_variants(page, set(labelled_lines))
    is_main = np.zeros(len(page.tags), bool)
    for start, _, length in SequenceMatcher(
        None, [text for text, _ in page_lines], labelled_lines
    ).get_matching_blocks():
        is_main[
            [run for _, runs in page_lines[start : start + length] for run in runs]
        ] = True

    cumulative_counts = prefix_sums(is_main)
    main_run_counts = cumulative_counts[page.ends] - cumulative_counts[:-1]
    states = np.where(main_run_counts > 0, ARTICLE, BOILERPLATE).astype(np.int8)
    # The innermost element containing all the main text is the article; its ancestors are wrappers.
    states[
        np.flatnonzero((main_run_counts == max(cumulative_counts[-1], 1)) & ~is_main)[
            :-1
        ]
    ] = WRAPPER
    return states
