"""Split Arrow batches to a bounded size and expose their text as a contiguous byte array."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2**19

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = make_byte_mask(b" \t\n\v\f\r")
TO_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `max_size`, or of a single oversized item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` of `text` each. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans batches. The input must be sorted by the integer `key`."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(29)
    values *= np.uint64(_HASH_BASE)
    return values


class SpanHasher:
    """Computes a 64-bit polynomial hash of any byte span in O(1). Equal spans get equal hashes."""

    def __init__(self, data: np.ndarray):
        terms = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
        terms[1:] *= data + np.uint16(1)
        self._sums = np.cumsum(terms, out=terms)
        self._shifts = np.cumprod(np.full(len(data) + 1, _HASH_BASE_INVERSE, np.uint64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges in `Texts`. Text `i` contains tokens `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one byte array. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def runs(self, byte_classes: np.ndarray) -> Tokens:
        """Return the maximal runs of same-class bytes within each text, skipping class 0."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return Tokens(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Lockstep:
    """Packed, time-major layout for vectorising a recurrence over variable-length sequences.

    `lanes` holds the sequence indices, longest first. `items[steps[t]]` indexes item `t` of every
    sequence that has one, so the active sequences are always a prefix of `lanes`.
    """

    lanes: np.ndarray
    steps: list[slice]
    items: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> "Lockstep":
        """Build the layout for sequences with the given `starts` and `lengths` in a flat array."""
        lanes = np.argsort(-lengths, kind="stable")
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = lengths_to_offsets(active_counts)
        step_indices = np.repeat(np.arange(len(active_counts)), active_counts)
        items = (
            starts[lanes][np.arange(offsets[-1]) - offsets[step_indices]] + step_indices
        )
        return cls(
            lanes, list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist())), items
        )
