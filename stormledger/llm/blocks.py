"""Find repeated passages across a corpus without creating a Spark row per text position.

Documents are hash-partitioned into blocks of a few megabytes, and hash keys into the same number of buckets.
Records sent from a block to a bucket, or back, are shuffled as a single packed row, called a message.

1. Each block sends its distinct anchors. Buckets reply with those that are shared with another block or are hot,
   meaning they occur in too many distinct passages for a single bucket to handle.
2. Each block sends its distinct candidate passages, around shared anchors only, and receives a verdict for each.
3. Each block applies the verdicts to its documents.

Blocks deduplicate records before sending, so a passage that occurs in every document costs one record per block.
The text is shuffled once and the shuffle output is read three times. Every step is a pure, order-independent
function of its rows, so tasks are safe to retry. For very large corpora, records are routed through relays to
avoid tiny messages. A row duplicated often enough to overflow its block is searched only twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stormledger.llm.arrays import (
    Texts,
    factorize,
    count_occurrences,
    find_run_starts,
    mix_hashes,
)
from stormledger.llm.documents import text_or_empty
from stormledger.operators.joins import lookup
from stormledger.session import get_shuffle_partitions
from stormledger.workspace import materialize

BLOCK_BYTES = 6 * 2**20
SMALLEST_BLOCK_BYTES = 2**16
ROW_OVERHEAD_BYTES = 32

# Above this block count, a direct block-to-bucket message would hold only a few records.
MOST_DIRECT_BLOCKS = 32_768

# In messages to or from a relay, `far_ends` holds each record's final receiver or original sender.
PARCELS = "receiver int, sender int, payload binary, far_ends binary"
# Sentinel sender for the metadata message that carries a block's candidate positions until its verdicts arrive.
OWN_NOTE = -1
PLACE = np.dtype([("position", "<u4"), ("candidate", "<u4")])
TAG = np.dtype("<u4")
SIGHTING = np.dtype([("tag", TAG), ("variant", np.uint8)])
REPLY = np.dtype([("tag", TAG), ("is_hot", bool)])

# An anchor is hot if it occurs with at least this many of the 255 variants.
HOT_VARIANTS = 100


@dataclass(frozen=True)
class Block:
    """A batch of documents sorted by ID, nulls last."""

    ranks: np.ndarray
    texts: Texts


@dataclass(frozen=True)
class Candidates:
    """Distinct candidate passages, stored as `records`; those with equal `keys` are evaluated together.

    Passage `numbers[i]` occurs at `positions[i]` in the block.
    """

    keys: np.ndarray
    records: np.ndarray
    positions: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class SharedAnchors:
    """A block's shared and hot anchors. A rare collision between truncated hashes only adds a candidate."""

    elsewhere: np.ndarray
    hot: np.ndarray
    buckets: int

    def are_hot(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of anchors that occur in many distinct passages. The result is consistent across blocks."""
        return np.isin(_encode_keys(anchors, self.buckets), self.hot)

    def among(self, anchors: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return a mask of anchors that also occur in another block, or under a different owner in this block."""
        codes = _encode_keys(anchors, self.buckets)
        unique_indices, inverse = factorize(codes)
        is_shared = np.zeros(len(unique_indices), bool)
        is_shared[np.searchsorted(codes[unique_indices], self.elsewhere)] = True
        is_shared[inverse[owners != owners[unique_indices][inverse]]] = True
        return is_shared[inverse]


class RepeatSearch(Protocol):
    """The algorithm-specific steps of a repeated-passage search."""

    record_type: np.dtype
    verdict_type: np.dtype
    result_columns: str

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray | int]:
        """Return 64-bit anchor hashes and their variants. Any two occurrences of a passage must share an anchor.

        The variant is a passage hash from 1 to 255 for a sample of the distinct passages, and 0 otherwise.
        """

    def candidates(self, block: Block, shared_anchors: SharedAnchors) -> Candidates:
        """Return the candidate passages around the block's shared anchors."""

    def judge(self, records: np.ndarray) -> np.ndarray:
        """Return one verdict per record in a bucket."""

    def apply(
        self,
        block: Block,
        positions: np.ndarray,
        numbers: np.ndarray,
        verdicts: np.ndarray,
    ) -> dict:
        """Apply the verdicts and return the result columns, with one value per document."""


def search_repeats(
    docs: DataFrame, search: RepeatSearch, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and the search's result columns for every row.

    Rows with the same ID and text hash to the same block. Duplicates that would overflow it are treated as skewed:
    only two copies are searched, enough to register as a repeat, and the result is joined back on `crowd`.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    row_bytes = F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES
    row_counts = texts.groupBy(
        _row_hash().alias("row"), row_bytes.alias("bytes")
    ).count()
    is_skewed = (F.col("count") > 2) & (F.col("count") * F.col("bytes") > block_bytes)
    searched_bytes = F.when(is_skewed, 2).otherwise(F.col("count")) * F.col("bytes")
    total_bytes, skewed_key_count = row_counts.agg(
        F.sum(searched_bytes), F.count_if(is_skewed)
    ).first()
    num_blocks = _block_count(
        total_bytes or 1, block_bytes, get_shuffle_partitions(docs.sparkSession)
    )
    if not skewed_key_count:
        return _search_blocks(
            texts.withColumn("crowd", F.lit(None).cast("bigint")), search, num_blocks
        ).drop("crowd")

    skewed_keys = row_counts.filter(is_skewed).select(
        "row", F.col("row").alias("crowd")
    )
    has_skewed_key = F.col("crowd").isNotNull()
    flagged = lookup(
        texts.withColumn("row", _row_hash()), skewed_keys, "row", "left"
    ).drop("row")
    representatives = materialize(flagged.filter(has_skewed_key).distinct())
    results = materialize(
        _search_blocks(
            flagged.filter(~has_skewed_key)
            .union(representatives)
            .union(representatives),
            search,
            num_blocks,
        )
    )
    skewed_results = results.filter(has_skewed_key).dropDuplicates(["crowd"])
    expanded_results = lookup(
        flagged.filter(has_skewed_key).select("crowd"), skewed_results, "crowd"
    )
    return results.filter(~has_skewed_key).unionByName(expanded_results).drop("crowd")


def _search_blocks(texts: DataFrame, search: RepeatSearch, count: int) -> DataFrame:
    """Run the search over `count` blocks, returning `doc_id`, `crowd` and the result columns for every row."""
    router = _ShuffleRouter(
        math.isqrt(count) + 1 if count > MOST_DIRECT_BLOCKS else None
    )

    def send_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        anchors, variants = search.anchors(_build_block(_sort_documents(rows)))
        codes, variants = _distinct_code_variants(
            _encode_keys(anchors, count), np.broadcast_to(variants, len(anchors))
        )
        return router.send(
            key[0].as_py(),
            codes >> 32,
            np.rec.fromarrays([codes.astype(TAG), variants], SIGHTING),
        )

    def find_shared_anchors(key: tuple, messages: pa.Table) -> pa.Table:
        senders, occurrences = router.receive(messages, SIGHTING)
        is_sample = occurrences["variant"] > 0
        sampled_tags, variant_counts = np.unique(
            np.unique(occurrences[is_sample])["tag"], return_counts=True
        )
        senders = senders[~is_sample]
        tags = occurrences["tag"][~is_sample]
        is_hot = np.isin(tags, sampled_tags[variant_counts >= HOT_VARIANTS])
        is_shared = is_hot | (count_occurrences(tags) > 1)
        return router.send(
            key[0].as_py(),
            senders[is_shared],
            np.rec.fromarrays([tags[is_shared], is_hot[is_shared]], REPLY),
        )

    def send_candidates(key: tuple, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block_id = key[0].as_py()
        senders, replies = router.receive(messages, REPLY)
        codes = senders << 32 | replies["tag"]
        candidates = search.candidates(
            _build_block(_sort_documents(rows)),
            SharedAnchors(codes, codes[replies["is_hot"]], count),
        )
        buckets = _encode_keys(candidates.keys, count) >> 32
        order = np.argsort(buckets, kind="stable")
        locations = np.rec.fromarrays(
            [candidates.positions, np.argsort(order)[candidates.numbers]], PLACE
        )
        metadata = _pack_messages(
            OWN_NOTE, np.full(len(locations), block_id), locations
        )
        return pa.concat_tables(
            [router.send(block_id, buckets[order], candidates.records[order]), metadata]
        )

    def evaluate_candidates(key: tuple, messages: pa.Table) -> pa.Table:
        metadata, messages = _split_metadata(messages)
        senders, records = router.receive(messages, search.record_type)
        if len(records) == 0:
            return metadata
        return pa.concat_tables(
            [router.send(key[0].as_py(), senders, search.judge(records)), metadata]
        )

    def apply_verdicts(rows: pa.Table, messages: pa.Table) -> pa.Table:
        metadata, messages = _split_metadata(messages)
        (_, locations), (_, verdicts) = _unpack_messages(
            metadata, PLACE
        ), router.receive(messages, search.verdict_type)
        rows = _sort_documents(rows)
        positions = locations["position"].astype(np.int64)
        candidate_indices = locations["candidate"].astype(np.int64)
        results = search.apply(
            _build_block(rows), positions, candidate_indices, verdicts
        )
        return pa.table({"doc_id": rows["doc_id"], "crowd": rows["crowd"], **results})

    def group_by_block() -> GroupedData:
        # Fresh attribute IDs let Spark cogroup the blocks with messages derived from them.
        block_id = F.pmod(_row_hash(), F.lit(count)).cast("int")
        return (
            texts.withColumn("block", block_id)
            .toDF(*texts.columns, "block")
            .groupBy("block")
        )

    anchor_messages = router.deliver(
        group_by_block().applyInArrow(send_anchors, PARCELS), SIGHTING
    )
    reply_messages = router.deliver(
        anchor_messages.applyInArrow(find_shared_anchors, PARCELS), REPLY
    )
    candidate_messages = router.deliver(
        group_by_block().cogroup(reply_messages).applyInArrow(send_candidates, PARCELS),
        search.record_type,
    )
    verdict_messages = router.deliver(
        candidate_messages.applyInArrow(evaluate_candidates, PARCELS),
        search.verdict_type,
    )
    schema = f"doc_id bigint, crowd bigint, {search.result_columns}"
    return (
        group_by_block().cogroup(verdict_messages).applyInArrow(apply_verdicts, schema)
    )


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes records between blocks and buckets, preserving each sender's record order.

    If `district` is set (about the square root of the block count), senders and receivers form groups of that
    size, with one relay per pair of groups. This limits fan-in and fan-out to the group size.
    """

    district: int | None

    def send(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Pack records into messages. The records must be sorted by receiver."""
        if self.district is None:
            return _pack_messages(sender, receivers, records)
        return _pack_messages(
            sender,
            sender - sender % self.district + receivers // self.district,
            records,
            receivers,
        )

    def deliver(self, messages: DataFrame, record_type: np.dtype) -> GroupedData:
        def forward(key: tuple, incoming: pa.Table) -> pa.Table:
            metadata, incoming = _split_metadata(incoming)
            (senders, records), (_, receivers) = _unpack_messages(
                incoming, record_type
            ), _unpack_messages(incoming, TAG, "far_ends")
            order = np.argsort(receivers, kind="stable")
            return pa.concat_tables(
                [
                    _pack_messages(
                        key[0].as_py(), receivers[order], records[order], senders[order]
                    ),
                    metadata,
                ]
            )

        if self.district is not None:
            messages = messages.groupBy("receiver").applyInArrow(forward, PARCELS)
        return messages.groupBy("receiver")

    def receive(
        self, messages: pa.Table, record_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's original sender and the records, sorted by that sender."""
        senders, records = _unpack_messages(messages, record_type)
        return (
            senders
            if self.district is None
            else _unpack_messages(messages, TAG, "far_ends")[1].astype(np.int64)
        ), records


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _block_count(size: int, block_bytes: int, num_partitions: int) -> int:
    blocks_for_parallelism = min(num_partitions, math.ceil(size / SMALLEST_BLOCK_BYTES))
    return max(math.ceil(size / block_bytes), blocks_for_parallelism)


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_block(rows: pa.Table) -> Block:
    return Block(
        rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
        Texts.of(rows["text"]),
    )


def _encode_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Encode each key as its bucket (high 32 bits) and a tag identifying it within the bucket (low 32 bits)."""
    mixed = mix_hashes(keys)
    return ((mixed >> 32) % buckets << 32 | mixed & 0xFFFFFFFF).astype(np.int64)


def _distinct_code_variants(
    codes: np.ndarray, variants: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (code, variant) pairs and sort by code, always including variant 0 for each code."""
    sorted_codes = np.sort(codes)
    distinct_codes = sorted_codes[find_run_starts(sorted_codes)]
    sampled_codes, sampled_variants = np.unique(
        np.stack([codes[variants > 0], variants[variants > 0]]), axis=1
    )
    insert_at = np.searchsorted(distinct_codes, sampled_codes)
    return np.insert(distinct_codes, insert_at, sampled_codes), np.insert(
        np.zeros(len(distinct_codes), np.uint8), insert_at, sampled_variants
    )


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    far_ends: np.ndarray | None = None,
) -> pa.Table:
    """Build one compressed message per run of records with the same receiver."""
    run_starts = find_run_starts(receivers)
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_runs(values: np.ndarray) -> pa.Array:
        return pa.array(
            [compress(run.tobytes()) for run in np.split(values, run_starts)[1:]],
            pa.binary(),
        )

    return pa.table(
        {
            "receiver": receivers[run_starts].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "payload": compress_runs(records),
            "far_ends": (
                pa.nulls(len(run_starts), pa.binary())
                if far_ends is None
                else compress_runs(far_ends.astype(TAG))
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, record_type: np.dtype, column: str = "payload"
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress messages and return each record's sender and the records, sorted by sender."""
    messages = messages.select(["sender", column]).sort_by("sender")
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages[column].to_pylist())
    )
    counts = np.array(
        [len(payload) // record_type.itemsize for payload in payloads], np.int64
    )
    senders = np.repeat(messages["sender"].to_numpy().astype(np.int64), counts)
    return senders, np.frombuffer(b"".join(payloads), record_type)


def _split_metadata(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_metadata = messages["sender"].to_numpy() == OWN_NOTE
    return messages.filter(is_metadata), messages.filter(~is_metadata)
