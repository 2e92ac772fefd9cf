"""External-memory suffix sorting for many short strings, column by column, using sequential file I/O.

Based on Bauer, Cox and Rosone (2013) and Cox, Garofalo, Rosone and Sciortino (2016). A file holds one row per
suffix inserted so far, in sorted order. Each row stores the symbol preceding the suffix, forming the collection's
Burrows-Wheeler transform (BWT), and the length of its longest common prefix (LCP) with the previous row.
Each pass inserts one more symbol of every string: it streams the file into the next one, merging in the new
rows and computing the insert positions for the next pass. Only one chunk of the file is in memory at a time,
and suffixes are never compared directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

CHUNK_ROWS = 2**17
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class SortedSuffixes:
    """Suffixes in sorted order, each with its string index, offset, and LCP with the preceding suffix."""

    strings: np.ndarray
    offsets: np.ndarray
    lcp: np.ndarray


@dataclass(frozen=True)
class _Insertions:
    """The rows to insert in one pass, in ascending order, and their LCPs with the rows above and below."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def sort_suffixes(
    strings: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
    folder: str,
    chunk_rows: int = CHUNK_ROWS,
) -> SortedSuffixes:
    """Sort all suffixes of the rows of a byte matrix and return those with at least `min_length` symbols.

    String `i` is the first `lengths[i]` bytes of row `i`. Files are written to a temporary directory under the URI
    `folder`, which is deleted afterwards. Shorter strings start in later passes, so all finish in the same pass.
    """
    lcp_type = np.min_scalar_type(strings.shape[1] + 1)
    row_type = np.min_scalar_type(strings.shape[1] + 1 << 8)
    insertions = _Insertions(
        *(np.zeros(0, dtype) for dtype in (np.int64, np.int64, lcp_type, lcp_type))
    )
    output_strings, output_offsets, output_rows = (
        [np.zeros(0, np.int64)] for _ in range(3)
    )
    with _BwtFile(folder, row_type, chunk_rows) as bwt_file:
        for column in range(int(lengths.max(initial=0)), -1, -1):
            insertions = _add_empty_suffixes(
                insertions, np.flatnonzero(lengths == column)
            )
            symbols = (
                strings[insertions.strings, column - 1]
                if column
                else np.zeros(len(insertions.rows), np.uint8)
            )
            planner = _InsertionPlanner(insertions, symbols)
            bwt_file.rewrite(planner.watch(bwt_file.merged_with(insertions, symbols)))

            if lengths.max(initial=0) - column >= min_length:
                _shift_rows(output_rows, insertions.rows, chunk_rows)
                meets_min_length = lengths[insertions.strings] - column >= min_length
                output_strings.append(insertions.strings[meets_min_length])
                output_offsets.append(
                    np.full(np.count_nonzero(meets_min_length), column)
                )
                output_rows.append(insertions.rows[meets_min_length])
            insertions = planner.result()

        rows = np.concatenate(output_rows)
        order = np.argsort(rows)
        lcp = bwt_file.lcp_at(rows[order])
    return SortedSuffixes(
        np.concatenate(output_strings)[order],
        np.concatenate(output_offsets)[order],
        lcp,
    )


def _shift_rows(
    output_rows: list[np.ndarray], new_rows: np.ndarray, chunk_rows: int
) -> None:
    """Shift sorted row indices in place by the number of rows inserted before each, one batch at a time."""
    old_rows_above = new_rows - np.arange(len(new_rows))
    batch_size = 8 * chunk_rows
    last_row = max(rows.max(initial=0) for rows in output_rows)
    for start in reversed(range(0, last_row + 1, batch_size)):
        first, last = np.searchsorted(old_rows_above, [start, start + batch_size])
        gaps = np.diff(
            old_rows_above[first:last], prepend=start, append=start + batch_size
        )
        shifts = np.repeat(np.arange(first, last + 1, dtype=np.int32), gaps)
        for rows in output_rows:
            batch = rows[slice(*np.searchsorted(rows, [start, start + batch_size]))]
            batch += shifts.take(batch - start)


def _add_empty_suffixes(insertions: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add an empty suffix for each given string. Empty suffixes sort first, in insertion order."""
    active_count = len(insertions.rows)
    zeros = np.zeros(len(string_ids), insertions.above.dtype)
    return _Insertions(
        np.concatenate([string_ids, insertions.strings]),
        active_count
        + np.concatenate(
            [np.arange(len(string_ids)), len(string_ids) + insertions.rows]
        ),
        np.concatenate([zeros, insertions.above]),
        np.concatenate([zeros, insertions.below]),
    )


class _BwtFile:
    """A sequential-access BWT file. Each row stores its symbol in the low byte and its LCP in the higher bits."""

    def __init__(self, folder: str, row_type: np.dtype, chunk_rows: int) -> None:
        self._files, parent = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", folder).replace(" ", "%20")
        )
        self._folder = f"{parent}/transform-{uuid.uuid4().hex}"
        self._row_type = row_type
        self._chunk_rows = chunk_rows
        self._passes = self._size = 0

    def __enter__(self) -> _BwtFile:
        self._files.create_dir(self._folder)
        self._files.open_output_stream(self._path(0)).close()
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete_dir(self._folder)

    def _path(self, pass_index: int) -> str:
        return f"{self._folder}/{pass_index}"

    def merged_with(
        self, insertions: _Insertions, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk of the file with the new rows merged in, along with their offsets in the chunk."""
        size = self._size + len(insertions.rows)
        rows_below = insertions.rows + 1
        lcp_above, lcp_below = (
            lcp.astype(self._row_type) << 8
            for lcp in (insertions.above, insertions.below)
        )
        with self._files.open_input_stream(self._path(self._passes)) as source:
            for start in range(0, size, self._chunk_rows):
                end = min(start + self._chunk_rows, size)
                inserted, successors = (
                    slice(*np.searchsorted(rows, [start, end]))
                    for rows in (insertions.rows, rows_below)
                )
                offsets, offsets_below = (
                    insertions.rows[inserted] - start,
                    rows_below[successors] - start,
                )
                chunk, is_existing = np.empty(end - start, self._row_type), np.ones(
                    end - start, bool
                )
                is_existing[offsets] = False
                chunk[is_existing] = np.frombuffer(
                    source.read((len(chunk) - len(offsets)) * chunk.itemsize),
                    chunk.dtype,
                )
                chunk[offsets_below] = (
                    lcp_below[successors] | chunk[offsets_below] & 0xFF
                )
                chunk[offsets] = lcp_above[inserted] | symbols[inserted]
                yield chunk, offsets

    def rewrite(self, chunks: Iterable[np.ndarray]) -> None:
        with self._files.open_output_stream(self._path(self._passes + 1)) as sink:
            bytes_written = sum(sink.write(chunk.view(np.uint8)) for chunk in chunks)
        self._files.delete_file(self._path(self._passes))
        self._passes, self._size = (
            self._passes + 1,
            bytes_written // self._row_type.itemsize,
        )

    def lcp_at(self, rows: np.ndarray) -> np.ndarray:
        """Read the LCP values at the given row indices, which must be in ascending order."""
        lcp = np.empty(len(rows), self._row_type)
        with self._files.open_input_stream(self._path(self._passes)) as source:
            for start in range(0, self._size, self._chunk_rows):
                chunk = np.frombuffer(
                    source.read(self._chunk_rows * self._row_type.itemsize),
                    self._row_type,
                )
                in_chunk = slice(*np.searchsorted(rows, [start, start + len(chunk)]))
                lcp[in_chunk] = chunk[rows[in_chunk] - start] >> 8
        return lcp


class _InsertionPlanner:
    """Computes the insert position of cS for each new suffix S and its preceding symbol c while streaming the file.

    By the LF mapping, cS follows all suffixes starting with a smaller symbol, plus one for each c above the row
    of S. Its neighbors come from the nearest c above and below, and its LCP with each is one more than the
    minimum LCP in between.
    """

    def __init__(self, insertions: _Insertions, symbols: np.ndarray) -> None:
        self._strings = insertions.strings
        self._symbols = symbols
        self._ranks = np.zeros(len(symbols), np.int64)
        self._above = np.zeros_like(insertions.above)
        self._below = np.zeros_like(insertions.below)
        self._done = 0
        # Per symbol: running count, minimum LCP + 1 since its last occurrence, and the insertion awaiting its next.
        self._seen = np.zeros(ALPHABET_SIZE, np.int64)
        self._shared_since = np.zeros(ALPHABET_SIZE, insertions.above.dtype)
        self._waiting = np.full(ALPHABET_SIZE, -1)

    def watch(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        for chunk, new_rows in chunks:
            self._take(
                chunk.astype(np.uint8),
                (chunk >> 8).astype(self._above.dtype) + 1,
                new_rows,
            )
            yield chunk

    def _take(
        self, symbols: np.ndarray, extended_lcp: np.ndarray, new_rows: np.ndarray
    ) -> None:
        size = len(symbols)
        extended_lcp = np.append(
            extended_lcp, extended_lcp.dtype.type(np.iinfo(extended_lcp.dtype).max)
        )
        symbol_order = np.argsort(symbols, kind="stable")
        row_at = symbol_order.take
        symbol_starts = np.searchsorted(
            symbols, np.arange(ALPHABET_SIZE, dtype=np.uint8), sorter=symbol_order
        )
        counts = np.diff(symbol_starts, append=size)
        present = np.flatnonzero(counts)

        lcp_at_first = np.minimum(self._shared_since, extended_lcp.min())
        prefix_minima = _range_minima(
            extended_lcp, np.zeros_like(present), row_at(symbol_starts[present]) + 1
        )
        lcp_at_first[present] = np.minimum(self._shared_since[present], prefix_minima)
        pending_symbols = present[self._waiting[present] >= 0]
        self._below[self._waiting[pending_symbols]] = lcp_at_first[pending_symbols]
        self._waiting[present] = -1

        new_symbols = symbols[new_rows]
        sorted_positions = np.empty(len(new_rows), np.int64)
        is_new = np.zeros(size, bool)
        is_new[new_rows] = True
        sorted_positions[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
            is_new.take(symbol_order)
        )
        local_ranks = sorted_positions - symbol_starts[new_symbols]
        is_last = local_ranks == counts[new_symbols] - 1
        in_chunk = slice(self._done, self._done + len(new_rows))
        prev_rows = row_at(sorted_positions - (local_ranks > 0))
        next_rows = row_at(sorted_positions + ~is_last)
        self._ranks[in_chunk] = self._seen[new_symbols] + local_ranks
        self._above[in_chunk] = np.where(
            local_ranks == 0,
            lcp_at_first[new_symbols],
            _range_minima(extended_lcp, prev_rows + 1, new_rows + 1),
        )
        self._below[in_chunk] = np.where(
            is_last, 0, _range_minima(extended_lcp, new_rows + 1, next_rows + 1)
        )

        self._waiting[new_symbols[is_last]] = self._done + np.flatnonzero(is_last)
        last_rows = row_at(symbol_starts[present] + counts[present] - 1)
        self._shared_since = lcp_at_first
        self._shared_since[present] = _range_minima(
            extended_lcp, last_rows + 1, np.full_like(last_rows, size)
        )
        self._seen += counts
        self._done += len(new_rows)

    def result(self) -> _Insertions:
        """Return the next pass's insertions, with row indices relative to the first non-empty suffix."""
        order = np.argsort(self._symbols, kind="stable")
        rows = (np.cumsum(self._seen) - self._seen)[self._symbols] + self._ranks
        return _Insertions(
            self._strings[order], rows[order], self._above[order], self._below[order]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Reversing ascending ranges avoids reducing over the gaps between them."""
    edges = np.empty(2 * len(starts), np.int64)
    edges[0::2], edges[1::2] = starts[::-1], ends[::-1]
    return np.minimum.reduceat(values, edges)[0::2][::-1]
