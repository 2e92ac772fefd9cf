"""Many texts at once as flat NumPy arrays, for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is worked on in portions of about this size, which bounds memory and suits the processor's caches.
CHUNK_BYTES = 2**20

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
WHITESPACE = b" \t\n\v\f\r"


def build_byte_classes(separators: bytes) -> np.ndarray:
    """Byte classes for `Texts.tokens` under which a token is any run of other bytes."""
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    return classes


WORD_BYTES = build_byte_classes(WHITESPACE)


@dataclass(frozen=True)
class Texts:
    """Texts laid end to end as UTF-8; text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        array = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def portions(self) -> Iterator[Texts]:
        """Consecutive groups of whole texts."""
        firsts = find_run_starts(self.bounds[:-1] // CHUNK_BYTES).tolist()
        for first, last in zip(firsts, [*firsts[1:], len(self)]):
            bounds = self.bounds[first : last + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def tokens(self, classes: np.ndarray = WORD_BYTES) -> Tokens:
        """The maximal runs of bytes of one class within a text, except those of class 0."""
        kinds = np.frombuffer(
            self.data.tobytes().translate(classes.tobytes()), np.uint8
        )
        is_cut = np.zeros(len(kinds) + 1, bool)
        is_cut[1:-1] = kinds[1:] != kinds[:-1]
        is_cut[self.bounds] = True
        cuts = np.flatnonzero(is_cut)
        wanted = np.flatnonzero(kinds[cuts[:-1]])
        starts = cuts[wanted]
        values = Texts(self.data, cuts).to_arrow(pa.large_string()).take(wanted)
        return Tokens(values, starts, np.searchsorted(starts, self.bounds))

    def to_arrow(self, kind: pa.DataType) -> pa.Array:
        """The texts as an array of large strings or large binaries, without a copy."""
        return pa.Array.from_buffers(
            kind, len(self), [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        )

    def cut(self, removed: np.ndarray) -> tuple[Texts, pa.Array]:
        """What is left without the marked bytes, and each text's maximal removed runs as (`start`, `end`)."""
        continues = np.zeros(len(removed) + 1, bool)
        continues[1:-1] = removed[1:] & removed[:-1]
        continues[self.bounds] = False
        starts = np.flatnonzero(removed & ~continues[:-1])
        ends = np.flatnonzero(removed & ~continues[1:]) + 1
        first_runs = np.searchsorted(starts, self.bounds)
        origins = self.bounds[self.owners(starts)]
        runs = pa.StructArray.from_arrays(
            [starts - origins, ends - origins], ["start", "end"]
        )
        kept = Texts(
            self.data[~removed], self.bounds - prefix_sums(ends - starts)[first_runs]
        )
        return kept, pa.ListArray.from_arrays(first_runs.astype(np.int32), runs)


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts, with their byte positions; text `i` has tokens `bounds[i]` to `bounds[i + 1]`."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Each text's value, once for each of its tokens."""
        return np.repeat(per_text, self.counts())

    def owners(self) -> np.ndarray:
        return self.spread(np.arange(len(self.bounds) - 1))

    def remaining(self) -> np.ndarray:
        """The number of tokens from each one to the end of its text, itself included."""
        return self.spread(self.bounds[1:]) - np.arange(len(self))

    def totals(self, per_token: np.ndarray) -> np.ndarray:
        """Whole numbers summed over each text."""
        return np.diff(prefix_sums(per_token)[self.bounds])

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """One or two independent 64-bit hashes of every token. Each distinct token is hashed once."""
        coded = self.values.view(pa.large_binary()).dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, coded.dictionary.to_numpy(zero_copy_only=False))
        )
        codes = coded.indices.to_numpy()
        return [np.frombuffer(digests, "<u8")[lane::2][codes] for lane in range(lanes)]


class RollingHash:
    """Polynomial hashes modulo 2**64 of any windows of a sequence of token hashes, in constant time each."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(HASH_MULTIPLIER, len(values)), out=self._sums[1:])
        self._undo = _powers(pow(HASH_MULTIPLIER, -1, 2**64), len(values))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._undo[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values after which any subset of bits is evenly spread."""
    values = (values ^ (values >> 32)) * np.uint64(HASH_MULTIPLIER)
    return values ^ (values >> 29)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Entry `i` is the sum of the first `i` whole numbers."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of one example of each distinct value, in order of value, and each value's number in that list."""
    order = np.argsort(values)
    firsts = find_run_starts(values[order])
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.repeat(
        np.arange(len(firsts)), np.diff(firsts, append=len(values))
    )
    return order[firsts], numbers


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurs."""
    _, numbers = factorize(values)
    return np.bincount(numbers)[numbers]


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a window of `length` at one of the starts."""
    marks = np.zeros(size, bool)
    marks[starts] = True
    for step in doubling_steps(length):
        marks[step:] |= marks[:-step].copy()
    return marks


def doubling_steps(width: int) -> Iterator[int]:
    """Shifts that, each merging a window with its shifted copy, widen it from 1 to `width`."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        yield step
        reach += step
