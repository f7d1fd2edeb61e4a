"""Ragged arrays of text or token ids, for vectorizing NumPy calls across thousands of documents."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Peak memory scales with this block size or the longest document, whichever is larger.
BLOCK_BYTES = 1 << 20
_MAX_BUFFERED_BATCHES = 10_000


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """Read a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one element per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def between(self, start: int, stop: int) -> "Ragged":
        """Slice the flat values to ``[start, stop)``, preserving the number of rows."""
        return Ragged(self.values[start:stop], self.bounds.clip(start, stop) - start)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.bounds[row_indices]
        positions = ragged_arange(starts, self.bounds[row_indices + 1] - starts)
        return Ragged(self.values[positions.values], positions.bounds)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_arange(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> Ragged:
    """Build one range per row: ``lengths[i]`` values from ``starts[i]``, spaced by ``step``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - step * offsets[:-1], lengths)
    values += np.arange(0, step * offsets[-1], step)
    return Ragged(values, offsets)


def block_spans(texts: pa.Array, block_bytes: int | None = None) -> list[slice]:
    """Return slices of about ``block_bytes`` bytes each, split at document boundaries."""
    ends = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(ends // (block_bytes or BLOCK_BYTES))) + 1
    return [
        slice(*span)
        for span in pairwise([0, *splits.tolist(), len(texts)])
        if len(texts)
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks with about ``block_bytes`` bytes of ``text`` each.

    Unused Arrow memory is released to the OS at the end so that idle workers do not retain it.
    """
    yield from (
        batch[span]
        for batch in batches
        for span in block_spans(batch["text"], block_bytes)
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def coalesce_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, flushing at ``min_rows`` rows or when the buffer is full."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows or len(buffer) == _MAX_BUFFERED_BATCHES:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
