"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.arrays import Texts, Tokens, prefix_sums
from stormledger.llm.documents import join_findings, identity, text_or_empty
from stormledger.llm.pigeonring import RingFilter, find_spanning_edges
from stormledger.operators.components import with_component
from stormledger.operators.joins import lookup
from stormledger.operators.tables import make_unique_column_name
from stormledger.workspace import materialize, materialize_with_metric

SHINGLE_WORDS = 4
SHINGLE_HASH_SEED = 42
MAX_HAMMING_DISTANCE = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Two documents are connected if their fingerprints differ in at most `max_distance` bits; the search is exact.
    Fingerprints are deduplicated before the search, so a group of exact duplicates costs as much as one document.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null id are matched too,
    and a group containing only such rows has a null `component_id`. Other columns are ignored.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group of `find_near_duplicate_groups`.

    Ties between different texts with that id are broken by a hash of the text. Among rows with the same id
    and text, an arbitrary one is kept.
    """
    flag_col = make_unique_column_name(docs, "is_first")
    identity_counts = (
        _with_group_representative(docs, shingle_words, max_distance)
        .groupBy("identity", (F.col("identity") == F.col("first")).alias("is_first"))
        .count()
    )
    # Limit the lookup table to documents to drop and representatives that have multiple rows.
    duplicates = identity_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop(
        "count"
    )
    duplicates, num_repeated_representatives = materialize_with_metric(
        duplicates, F.count_if("is_first")
    )
    flagged = join_findings(docs, duplicates, flag_col)
    unique_docs = flagged.filter(F.col(flag_col).isNull()).drop(flag_col)
    if not num_repeated_representatives:
        return unique_docs
    repeated = (
        flagged.filter(flag_col)
        .drop(flag_col)
        .select(identity().alias("identity"), F.struct("*").alias("row"))
    )
    return unique_docs.union(
        repeated.groupBy("identity")
        .agg(F.first("row").alias("row"))
        .select(F.inline(F.array("row")))
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit SimHash as a bigint: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` consecutive words joined
    by single spaces, or all words of a shorter text. Repeated shingles count once per occurrence.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = Texts.of(texts).portions()
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(
                        *_hash_shingles(chunk.tokens(), shingle_words)
                    )
                    for chunk in chunks
                ]
            )
        )

    return simhash(text)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted = materialize(
        docs.select(
            identity().alias("identity"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("identity.doc_id").isNull().alias("lacks_id"), "identity")
    by_fingerprint = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("order"), F.count("*").alias("size")
    )
    distinct, count = materialize_with_metric(by_fingerprint, F.count("*"))
    members = with_component(
        distinct,
        "fingerprint",
        find_spanning_edges(distinct, RingFilter.for_rows(max_distance, count)),
    )

    # Most groups are singletons, which need no entry in either lookup table.
    groups = members.groupBy("component").agg(
        F.min("order")["identity"].alias("first"), F.sum("size").alias("size")
    )
    representatives = lookup(
        members, groups.filter(F.col("size") > 1).drop("size"), "component"
    ).select("fingerprint", "first")
    return lookup(fingerprinted, representatives, "fingerprint", "left").withColumn(
        "first", F.coalesce("first", "identity")
    )


def _hash_shingles(words: Tokens, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    empty, space = pa.array(["", " "], pa.large_string())
    spaced = Texts.of(
        pc.binary_join_element_wise(pc.ascii_lower(words.values), empty, space)
    )
    lengths = words.spread(np.minimum(words.counts(), shingle_words))
    is_shingle_start = words.remaining() >= lengths
    start_idx = np.flatnonzero(is_shingle_start)
    starts = spaced.bounds[start_idx]
    ends = spaced.bounds[start_idx + lengths[start_idx]] - 1
    data = spaced.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:end], SHINGLE_HASH_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(hashes, np.uint64, len(start_idx)), words.totals(
        is_shingle_start
    )


def _compute_fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(counts), np.uint64)
    has_shingles = counts > 0
    offsets = prefix_sums(counts)[:-1][has_shingles]
    for bit in np.arange(64, dtype=np.uint64):
        set_bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), offsets)
        fingerprints[has_shingles] |= (
            2 * set_bit_counts > counts[has_shingles]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
