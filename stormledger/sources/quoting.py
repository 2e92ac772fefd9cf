"""Quote state tracking for the lines of delimited text read by a single task.

A quote opens a field only at the start of the field, and a doubled quote within a field is an escaped quote. An
even-length run of quotes therefore never changes the quote state, an odd-length run after a separator or line break
toggles it, and any other odd-length run resets it to unquoted: it either closes a field or is literal text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Summary of a split for both initial states: outside and inside quotes. `top_*` describes its first non-empty line.
SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(("start", "first", "lines", "top_index"), pa.int64()),
        "top_text": pa.binary(),
        "top_is_open": pa.bool_(),
        "open_lines": pa.list_(pa.int64()),
        "ends_open": pa.list_(pa.bool_()),
    }
)

# Pickle this module by value, so executors need PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_quote_states(lines: pa.Array, separator: str) -> np.ndarray:
    """Return whether each line ends inside quotes. Row 0 assumes the input starts outside quotes, row 1 inside."""
    lines = lines.cast(pa.large_binary())
    _, offsets, content = lines.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        lines.offset : lines.offset + len(lines) + 1
    ]
    data = np.frombuffer(content or b"", np.uint8)
    quotes = bounds[0] + np.flatnonzero(data[bounds[0] : bounds[-1]] == ord('"'))
    is_line_start = np.zeros(len(data) + 1, bool)
    is_line_start[bounds] = True

    run_starts = np.flatnonzero(
        is_line_start[quotes] | (np.diff(quotes, prepend=-2) > 1)
    )
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    toggles = is_line_start[odd_runs] | (data[odd_runs - 1] == ord(separator))
    run_ids = np.arange(len(odd_runs) + 1)
    last_reset = np.maximum.accumulate(np.where(np.append(True, toggles), 0, run_ids))
    cumulative_runs = np.searchsorted(odd_runs, bounds[1:])
    is_toggled = (cumulative_runs - last_reset[cumulative_runs]) % 2 == 1
    return np.stack([is_toggled, is_toggled ^ (last_reset[cumulative_runs] == 0)])


def summarize_splits(
    batches: Iterable[pa.RecordBatch], separator: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield one `SPLIT_SUMMARY_SCHEMA` row per split. Quotes are ignored if there is no separator."""
    for (file, start), chunks in _group_by_split(batches, ["_file", "_start"]):
        summary = {"file": file, "start": start}
        count = 0
        open_lines = np.zeros(2, int)
        is_open = np.array([0, 1])
        for lines in chunks:
            texts = lines["_text"].cast(pa.binary())
            indexes = lines["_index"]
            states = (
                compute_quote_states(texts, separator)[is_open]
                if separator
                else np.zeros((2, len(lines)), bool)
            )
            count = count + len(lines)
            open_lines = open_lines + states.sum(axis=1)
            is_open = states[:, -1].astype(int)
            summary.setdefault("first", indexes[0].as_py())
            if "top_index" not in summary:
                for i in pc.indices_nonzero(
                    pc.invert(pc.is_in(texts, pa.array([b"", b"\r"])))
                )[:1].to_pylist():
                    summary.update(
                        top_index=indexes[i],
                        top_text=texts[i],
                        top_is_open=states[0, i],
                    )
        summary.update(lines=count, open_lines=open_lines, ends_open=is_open == 1)
        yield pa.RecordBatch.from_pylist([summary], SPLIT_SUMMARY_SCHEMA)


def join_lines(
    batches: Iterable[pa.RecordBatch], separator: str
) -> Iterator[pa.RecordBatch]:
    """Merge each record's lines within a split (`_piece`), joining `_text` and keeping the first line's other columns.

    A split starts inside quotes if its first line has an `_owner`. `_is_open` is set on its last record if that
    record continues into the next split.
    """
    for _, chunks in _group_by_split(batches, ["_piece"]):
        pending: list[pa.RecordBatch] = []
        for chunk in chunks:
            lines = pa.concat_batches([*pending, chunk])
            texts = lines["_text"]
            is_open = compute_quote_states(texts, separator)[
                int(lines["_owner"][0].is_valid)
            ]
            bounds = np.flatnonzero(np.concatenate([[True], ~is_open[:-1], [True]]))
            joined = pc.binary_join(
                pa.LargeListArray.from_arrays(bounds, texts),
                pa.scalar("\n", texts.type),
            )
            updates = {"_text": joined, "_is_open": is_open[bounds[1:] - 1]}
            columns = [
                updates[name] if name in updates else lines[name].take(bounds[:-1])
                for name in lines.column_names
            ]
            records = pa.record_batch(columns, schema=lines.schema)
            num_complete = len(records) - is_open[-1]
            yield records[:num_complete]
            pending = [records[num_complete:]]
        yield from pending


def _group_by_split(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Slice batches at split boundaries and group consecutive chunks by split key."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = (
                pc.indices_nonzero(pc.not_equal(batch[key][1:], batch[key][:-1]))
                for key in keys
            )
            bounds = sorted(
                {
                    0,
                    len(batch),
                    *(i + 1 for indices in changes for i in indices.to_pylist()),
                }
            )
            yield from (batch[start:end] for start, end in pairwise(bounds))

    return groupby(
        iter_chunks(), lambda chunk: tuple(chunk[key][0].as_py() for key in keys)
    )
