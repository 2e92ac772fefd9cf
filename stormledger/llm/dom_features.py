"""Extract DOM node features for the page model: markup, text statistics and position in the page.

All features are language-independent.
"""

from __future__ import annotations

import numpy as np

from stormledger.llm.arrays import (
    HASH_MULTIPLIER,
    factorize,
    prefix_sums,
    find_run_starts,
    mix_hashes,
)
from stormledger.llm.dom import BLOCK_TAGS, NEW_LINE, ROOT, TEXT, Nodes
from stormledger.llm.page_names import hint_bit

FEATURE_BITS = 16
INLINE_TAG = "#inline"
TAG_IDS = {
    tag: tag_id
    for tag_id, tag in enumerate([ROOT, TEXT, INLINE_TAG, *sorted(BLOCK_TAGS)])
}
SENTENCE_TERMINATORS = tuple('.!?…。"”')


def extract_node_features(nodes: Nodes) -> np.ndarray:
    """Return one row of hashed feature indices per node. Every index is below 2 ** `FEATURE_BITS`."""
    tree = _Tree(nodes)
    tag = np.array([TAG_IDS.get(name, TAG_IDS[INLINE_TAG]) for name in nodes.tags])
    is_text = tag == TAG_IDS[TEXT]
    starts_line = np.array([separator == NEW_LINE for separator in nodes.gaps])
    # Treat an inline element as a block if it shares no line with other text.
    run_starts_line = np.append(starts_line[is_text], True)
    run_offsets = prefix_sums(is_text)
    tag[
        (tag == TAG_IDS[INLINE_TAG])
        & run_starts_line[run_offsets[:-1]]
        & run_starts_line[run_offsets[tree.ends]]
    ] = TAG_IDS["div"]
    chars = np.array([len(text) for text in nodes.texts])
    nonlink_chars = chars - np.array(nodes.clickable)
    line_count = tree.below(is_text & starts_line)
    subtree_chars = tree.below(chars)
    subtree_nonlink_chars = tree.below(nonlink_chars)
    # Node kinds: a block with zero, one or multiple lines (0 to 2), a text run (3) or an inline element (4).
    node_kind = np.select(
        [is_text, tag == TAG_IDS[INLINE_TAG]], [3, 4], np.minimum(line_count, 2)
    )

    name_vocab = {
        names: index for index, names in enumerate(dict.fromkeys(nodes.names))
    }
    name_ids = np.array([name_vocab[names] for names in nodes.names])
    hint_mask = np.array(
        [sum(set(map(hint_bit, names.split()))) for names in name_vocab]
    )[name_ids]

    _, sibling_group = factorize(
        (tree.parents * len(TAG_IDS) + tag) * len(name_vocab) + name_ids
    )
    group_size = np.minimum(np.bincount(sibling_group)[sibling_group], 3)
    group_share = _share(
        np.bincount(sibling_group, subtree_chars)[sibling_group],
        subtree_chars[tree.parents],
        (0.1, 0.3, 0.6, 0.95),
    )

    child_paragraph_chars = np.bincount(
        tree.parents, subtree_nonlink_chars * (line_count == 1), len(tag)
    ) * (line_count > 1)
    content_node, content_relation = tree.relation_to_best(child_paragraph_chars)
    headline_node, headline_relation = tree.relation_to_best(
        subtree_nonlink_chars * (tag == TAG_IDS["h1"])
    )
    parent_content_relation = content_relation[tree.parents]
    parent_headline_relation = headline_relation[tree.parents]
    is_named = name_ids != name_vocab[""]
    matches_content_markup = (tag == tag[content_node]) & (
        name_ids == name_ids[content_node]
    )

    nonlink_offsets = prefix_sums(nonlink_chars)
    headline_distance = np.digitize(
        nonlink_offsets[:-1] - nonlink_offsets[tree.ends[headline_node]],
        (0, 1, 60, 400),
    )
    is_lead = (
        (headline_distance == 1)
        & (subtree_nonlink_chars > 0)
        & (headline_relation == _Tree.AFTER)
    )
    in_lead_group = np.bincount(sibling_group, is_lead)[sibling_group] > 0
    parent_share = _share(
        subtree_nonlink_chars,
        subtree_nonlink_chars[tree.parents],
        (0.15, 0.35, 0.55, 0.8),
    )

    length_bin = np.digitize(subtree_chars, (1, 12, 30, 80, 200, 600, 2000))
    line_length_bin = np.digitize(
        subtree_chars / np.maximum(line_count, 1), (12, 30, 80, 200)
    )
    link_density = _share(
        subtree_chars - subtree_nonlink_chars,
        subtree_chars,
        (0.001, 0.1, 0.3, 0.6, 0.9),
    )
    page_share = _share(
        subtree_nonlink_chars,
        subtree_nonlink_chars[tree.roots],
        (0.02, 0.1, 0.3, 0.6, 0.9, 0.999),
    )
    sentence_share = _share(
        tree.below([text.endswith(SENTENCE_TERMINATORS) for text in nodes.texts]),
        line_count,
        (0.01, 0.4, 0.7),
    )
    has_controls = (
        tree.below(np.bincount(np.array(nodes.controls, np.int64), minlength=len(tag)))
        > 0
    )
    has_copyright = tree.below(["©" in text for text in nodes.texts]) > 0
    sibling_position = (tree.parents + 1 == tree.nodes) + 2 * (
        tree.ends == tree.ends[tree.parents]
    )

    feature_crosses = [
        (tag,),
        (hint_mask,),
        (node_kind, hint_mask),
        (node_kind, tag),
        (node_kind, tag, tag[tree.parents]),
        (node_kind, tag, group_size),
        (node_kind, tag, headline_relation),
        (hint_mask, headline_relation == _Tree.ABOVE, page_share > 3),
        (node_kind, tag == TAG_IDS["p"], is_named, group_share),
        (node_kind, length_bin),
        (node_kind, line_length_bin),
        (node_kind, link_density),
        (node_kind, page_share),
        (node_kind, sentence_share),
        (node_kind, has_controls, has_copyright),
        (node_kind, content_relation),
        (node_kind, headline_relation, parent_headline_relation),
        (node_kind, headline_relation, content_relation),
        (node_kind, sibling_position, content_relation),
        (node_kind, headline_relation, headline_distance),
        (node_kind, headline_relation, in_lead_group),
        (in_lead_group, group_size),
        (node_kind, parent_headline_relation, parent_share),
        (
            node_kind,
            content_relation,
            parent_content_relation,
            matches_content_markup,
            is_named,
        ),
        (
            node_kind,
            content_relation,
            parent_content_relation,
            parent_headline_relation,
            tag == TAG_IDS["p"],
        ),
    ]
    return np.stack(
        [
            _hash_feature(cross_index, features)
            for cross_index, features in enumerate(feature_crosses)
        ],
        axis=1,
    )


class _Tree:
    """Computes subtree sums and relations for nodes in document order. A root counts as its own parent."""

    NONE, SAME, ABOVE, CHILD, DEEPER, BEFORE, AFTER = range(7)

    def __init__(self, nodes: Nodes) -> None:
        self.nodes = np.arange(len(nodes.tags))
        self.ends = np.array(nodes.ends)
        parents = np.array(nodes.parents)
        self.parents = np.where(parents < 0, self.nodes, parents)
        self.pages = np.cumsum(parents < 0) - 1
        self.roots = np.flatnonzero(parents < 0)[self.pages]

    def below(self, values: np.ndarray | list) -> np.ndarray:
        sums = prefix_sums(np.asarray(values))
        return sums[self.ends] - sums[:-1]

    def relation_to_best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each node, return the highest-scoring node on its page and its relation to that node."""
        best = np.lexsort((-scores, self.pages))[find_run_starts(self.pages)][
            self.pages
        ]
        conditions = [
            scores[best] <= 0,
            self.nodes == best,
            (self.nodes < best) & (best < self.ends),
            self.parents == best,
            (best < self.nodes) & (self.nodes < self.ends[best]),
            self.nodes < best,
        ]
        return best, np.select(conditions, range(len(conditions)), self.AFTER)


def _share(
    numerator: np.ndarray, denominator: np.ndarray, bin_edges: tuple[float, ...]
) -> np.ndarray:
    return np.digitize(numerator / np.maximum(denominator, 1), bin_edges)


def _hash_feature(cross_index: int, features: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.full(len(features[0]), cross_index + 1, np.uint64)
    for feature in features:
        hashes = hashes * np.uint64(HASH_MULTIPLIER) + feature.astype(np.uint64)
    return (mix_hashes(hashes) >> 64 - FEATURE_BITS).astype(np.uint16)
