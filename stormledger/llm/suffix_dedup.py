"""Suffix-array deduplication: remove byte sequences that already occur in an earlier document.

A single suffix array over the corpus would need one pass per byte of the longest document, so the array
is built in independent partitions. A window's seed is its minimizer, the smallest hash among its
half-length substrings, so equal windows have equal seeds. Documents are split into overlapping pieces
whose windows share one seed, which is used as the partition key. Seeds that occur in only one document
cannot be part of a match and are filtered out. Each partition is a collection of short strings, whose suffixes
`collection_bwt` sorts column by column; equal windows then form a run of high longest common prefix (LCP) values.

All removals are derived from those runs. At most two copies of a piece are sorted: the earliest, and one that
represents all later copies. A hot seed that occurs in many distinct pieces, such as that of a short footer, would
skew its partition. Its pieces are split into single windows, which are partitioned by their own hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stormledger.llm.arrays import (
    HASH_MULTIPLIER,
    Texts,
    window_coverage_mask,
    doubling_steps,
    factorize,
    count_occurrences,
    find_run_starts,
    mix_hashes,
)
from stormledger.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Candidates,
    SharedAnchors,
    search_repeats,
)
from stormledger.llm.collection_bwt import sort_suffixes
from stormledger.workspace import get_shared_folder

# A verdict is a bitmask with one bit per window in a piece.
VERDICT_BITS = 32
WINDOWS_AT_ONCE = 2**15

# A seed is hot at max(block_bytes // BYTES_PER_HOT_PIECE, FEWEST_HOT_PIECES) distinct pieces.
BYTES_PER_HOT_PIECE = 256
FEWEST_HOT_PIECES = 128

BYTE_HASHES = mix_hashes(mix_hashes(np.arange(1, 257, dtype=np.uint64)))


def remove_earlier_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    work_uri: str | None = None,
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, `removed` (maximal UTF-8 byte ranges, as `start` and `end`) and `kept`
    for every row. `kept` is binary because a removal may split a multi-byte character. Matches are found
    byte for byte in the original input and never span document boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Other columns are ignored.

    Memory use per task is proportional to `block_bytes` or its longest document: roughly 40 times that size for
    prose, and more when most seeds are hot. Tasks write sequential scratch files under `work_uri`, which must be
    accessible to PyArrow and defaults to the shared folder.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    hot_threshold = max(block_bytes // BYTES_PER_HOT_PIECE, FEWEST_HOT_PIECES)
    search = _SuffixSearch(
        min_bytes, hot_threshold, work_uri or get_shared_folder(docs.sparkSession)
    )
    return search_repeats(docs, search, block_bytes)


@dataclass(frozen=True)
class _SuffixSearch:
    window: int
    hot_pieces: int
    work_uri: str

    # Bitmasks of windows found in an earlier document: one for a block's first copy of a piece, one for later copies.
    verdict_type = np.dtype(
        [(field, np.uint8, VERDICT_BITS // 8) for field in ("first", "later")]
    )
    result_columns = (
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )

    @property
    def seed_bytes(self) -> int:
        return (self.window + 1) // 2

    @property
    def windows_per_piece(self) -> int:
        return min(self.window - self.seed_bytes + 1, VERDICT_BITS)

    @property
    def piece_type(self) -> np.dtype:
        return np.dtype(
            [
                ("bytes", np.uint8, (self.window + self.windows_per_piece - 1,)),
                ("windows", np.uint8),
            ]
        )

    @property
    def record_type(self) -> np.dtype:
        return np.dtype(
            [
                ("piece", f"V{self.piece_type.itemsize}"),
                ("first_rank", "<i8"),
                ("recurs", bool),
            ]
        )

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        starts, window_counts, seeds = self._pieces(block.texts)
        hash_sums = np.zeros(len(block.texts.data) + 1, np.uint32)
        np.cumsum(
            BYTE_HASHES.astype(np.uint32).take(block.texts.data),
            dtype=np.uint32,
            out=hash_sums[1:],
        )
        checksums = (
            hash_sums[starts + window_counts + self.window - 1] - hash_sums[starts]
        )
        # Sample about 128 of every `hot_pieces` distinct pieces, which yields roughly `HOT_VARIANTS` distinct variants.
        buckets = mix_hashes(checksums.astype(np.uint64)) % (2 * self.hot_pieces)
        return seeds, np.where(buckets < 256, buckets, 0).astype(np.uint8)

    def candidates(self, block: Block, shared: SharedAnchors) -> Candidates:
        starts, window_counts, seeds = self._pieces(block.texts)
        is_shared = shared.among(seeds, block.ranks[block.texts.owners(starts)])
        starts = starts[is_shared]
        window_counts = window_counts[is_shared]
        seeds = seeds[is_shared]

        is_hot = shared.are_hot(seeds)
        run_idx, starts, window_counts = _split_window_runs(
            starts, window_counts, np.where(is_hot, 1, window_counts)
        )
        pieces = np.empty(len(starts), self.piece_type)
        width = pieces["bytes"].shape[1]
        pieces["bytes"] = sliding_window_view(
            np.pad(block.texts.data, (0, width)), width
        )[starts]
        pieces["bytes"] *= np.arange(width) < (window_counts + self.window - 1)[:, None]
        pieces["windows"] = window_counts
        ranks = block.ranks[block.texts.owners(starts)]
        records, unique_idx, codes = self._distinct(
            pieces.view(self.record_type["piece"]), ranks
        )

        partition_keys = seeds[run_idx[unique_idx]]
        has_hot_seed = is_hot[run_idx[unique_idx]]
        partition_keys[has_hot_seed] = _hash_rows(
            pieces["bytes"][unique_idx[has_hot_seed], : self.window]
        )
        return Candidates(partition_keys, records, starts, codes)

    def judge(self, records: np.ndarray) -> np.ndarray:
        distinct, _, codes = self._distinct(
            records["piece"], records["first_rank"], records["recurs"]
        )
        pieces = np.ascontiguousarray(distinct["piece"]).view(self.piece_type)
        changes, seeds = self._seed_changes(pieces["bytes"][:, : self.window].ravel())
        seeds = seeds[
            np.searchsorted(changes, np.arange(len(pieces)) * self.window, "right") - 1
        ]
        # Sort the earliest copy of each piece unless it cannot match, plus one copy representing all later ones.
        needs_sort = np.column_stack(
            [distinct["recurs"] | (count_occurrences(seeds) > 1), distinct["recurs"]]
        )
        piece_idx, is_later = np.nonzero(needs_sort)
        seen_earlier = np.zeros((len(pieces), 2, VERDICT_BITS), bool)
        seen_earlier[piece_idx, is_later] = self._seen_earlier(
            pieces[piece_idx], distinct["first_rank"][piece_idx] + is_later
        )

        bitmasks = np.packbits(seen_earlier, axis=2)
        verdicts = np.empty(len(records), self.verdict_type)
        verdicts["first"] = bitmasks[
            codes, (records["first_rank"] > distinct["first_rank"][codes]).astype(int)
        ]
        verdicts["later"] = bitmasks[codes, 1] * records["recurs"][:, None]
        return verdicts

    def apply(
        self,
        block: Block,
        positions: np.ndarray,
        numbers: np.ndarray,
        verdicts: np.ndarray,
    ) -> dict:
        ranks = block.ranks[block.texts.owners(positions)]
        is_later = ranks > _min_ranks(numbers, ranks, len(verdicts))[numbers]
        bitmasks = np.where(
            is_later[:, None], verdicts["later"][numbers], verdicts["first"][numbers]
        )
        piece_idx, offsets = np.nonzero(np.unpackbits(bitmasks, axis=1).view(bool))
        deduplicated, removed_ranges = block.texts.cut(
            window_coverage_mask(
                positions[piece_idx] + offsets, self.window, len(block.texts.data)
            )
        )
        return {
            "n_bytes": np.diff(block.texts.bounds),
            "removed": removed_ranges,
            "kept": deduplicated.to_arrow(pa.large_binary()).cast(pa.binary()),
        }

    def _seen_earlier(self, pieces: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Flag the windows of each piece that match a lower-ranked window in their run of sorted suffixes.

        Sort cost is quadratic in string length, so the seed shared by all windows of a string is removed before
        sorting. Windows in the same run are equal if they have the same seed at the same offset.
        """
        piece_idx, first_window, window_counts, seed_offsets = self._around_one_seed(
            pieces
        )
        non_seed_bytes = self.window - self.seed_bytes
        texts = pieces["bytes"]
        columns = first_window[:, None] + np.arange(texts.shape[1] - self.seed_bytes)
        columns = np.minimum(
            columns + self.seed_bytes * (columns >= seed_offsets[:, None]),
            texts.shape[1] - 1,
        )
        suffixes = sort_suffixes(
            texts[piece_idx[:, None], columns],
            window_counts + non_seed_bytes - 1,
            non_seed_bytes,
            self.work_uri,
        )

        seed_texts = sliding_window_view(texts, self.seed_bytes, axis=1)[
            piece_idx, seed_offsets
        ]
        _, seed_codes = factorize(seed_texts.view(f"V{self.seed_bytes}").ravel())
        string_idx = suffixes.strings
        window_idx = first_window[suffixes.strings] + suffixes.offsets
        run_keys = (
            np.cumsum(suffixes.lcp < non_seed_bytes) * len(piece_idx)
            + seed_codes[string_idx]
        )
        unique_idx, window_codes = factorize(
            run_keys * (non_seed_bytes + 1) + seed_offsets[string_idx] - window_idx
        )
        window_ranks = ranks[piece_idx[string_idx]]
        seen = np.zeros((len(pieces), VERDICT_BITS), bool)
        seen[piece_idx[string_idx], window_idx] = (
            _min_ranks(window_codes, window_ranks, len(unique_idx))[window_codes]
            < window_ranks
        )
        return seen

    def _around_one_seed(
        self, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group windows by first seed occurrence; return each run's piece index, start, length and seed offset."""
        hashes = self._seed_hashes(pieces["bytes"])
        hashes_per_window = self.window - self.seed_bytes + 1
        is_valid = np.arange(self.windows_per_piece) < pieces["windows"][:, None]
        is_seed = hashes == hashes[:, :hashes_per_window].min(axis=1, keepdims=True)
        seed_offsets = np.where(
            is_seed, np.arange(hashes.shape[1], dtype=np.int32), hashes.shape[1]
        )
        next_seed = np.minimum.accumulate(seed_offsets[:, ::-1], axis=1)[:, ::-1][
            :, : self.windows_per_piece
        ]
        is_start = is_valid & (np.diff(next_seed, prepend=-1) != 0)
        return (
            *np.nonzero(is_start),
            np.diff(np.flatnonzero(is_start[is_valid]), append=is_valid.sum()),
            next_seed[is_start],
        )

    def _distinct(
        self, pieces: np.ndarray, ranks: np.ndarray, recurs: np.ndarray | bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one record per distinct piece, along with the output of `factorize`.

        Each record holds the rank of the earliest copy and whether the piece `recurs` at a later rank.
        """
        unique_idx, codes = factorize(pieces)
        records = np.zeros(len(unique_idx), self.record_type)
        records["piece"], records["first_rank"] = pieces[unique_idx], _min_ranks(
            codes, ranks, len(unique_idx)
        )
        records["recurs"][codes[recurs | (ranks > records["first_rank"][codes])]] = True
        return records, unique_idx, codes

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's start offset, window count and seed. Every window belongs to exactly one piece."""
        changes, seeds = self._seed_changes(texts.data)
        past_last_window = np.maximum(
            texts.bounds[1:] - self.window + 1, texts.bounds[:-1]
        )
        boundaries = np.sort(np.concatenate([changes, texts.bounds, past_last_window]))
        boundaries = boundaries[find_run_starts(boundaries)]
        in_bounds = boundaries[:-1] < past_last_window[texts.owners(boundaries[:-1])]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]

        # Only repetitive text produces same-seed runs that exceed the maximum piece size.
        _, starts, window_counts = _split_window_runs(
            starts, ends - starts, np.full(len(starts), self.windows_per_piece)
        )
        return (
            starts,
            window_counts,
            seeds[np.searchsorted(changes, starts, "right") - 1],
        )

    def _seed_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the rolling hash of every substring of length `seed_bytes` along the last axis."""
        hashes = BYTE_HASHES.take(data)
        for step in doubling_steps(self.seed_bytes):
            hashes = (
                hashes[..., :-step] * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
                + hashes[..., step:]
            )
        return hashes

    def _seed_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the seed changes, and the new seed at each."""
        changes = [np.zeros(0, np.int64)]
        seeds = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.window + 1, WINDOWS_AT_ONCE):
            hashes = self._seed_hashes(
                data[start : start + WINDOWS_AT_ONCE + self.window - 1]
            )
            for step in doubling_steps(self.window - self.seed_bytes + 1):
                hashes = np.minimum(hashes[:-step], hashes[step:])
            run_starts = find_run_starts(hashes)
            changes.append(start + run_starts)
            seeds.append(hashes[run_starts])
        merged_run_starts = find_run_starts(np.concatenate(seeds))
        return (
            np.concatenate(changes)[merged_run_starts],
            np.concatenate(seeds)[merged_run_starts],
        )


def _min_ranks(numbers: np.ndarray, ranks: np.ndarray, count: int) -> np.ndarray:
    min_ranks = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, numbers, np.ascontiguousarray(ranks))
    return min_ranks


def _hash_rows(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for column in strings.T:
        hashes = hashes * np.uint64(HASH_MULTIPLIER) + BYTE_HASHES[column]
    return hashes


def _split_window_runs(
    starts: np.ndarray, window_counts: np.ndarray, max_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most `max_windows`; return each chunk's run index, start and window count."""
    chunk_counts = -(-window_counts // max_windows)
    run_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    offsets = (
        np.arange(len(run_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[run_idx]
    ) * max_windows[run_idx]
    return (
        run_idx,
        starts[run_idx] + offsets,
        np.minimum(window_counts[run_idx] - offsets, max_windows[run_idx]),
    )
