"""NumPy utilities for Arrow batches: ragged array views and vectorised hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Ragged:
    """A ragged array backed by a flat buffer: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column, which must not contain nulls."""
        binary = _to_contiguous(texts).cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(
        cls, lists: pa.Array | pa.ChunkedArray, field: str | None = None
    ) -> "Ragged":
        """Build a ragged array from numeric lists, or one field of struct lists. Null lists are treated as empty."""
        flat = _to_contiguous(lists).flatten()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(
            (flat.field(field) if field else flat).to_numpy(zero_copy_only=False),
            lengths,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def part(self, start: int, end: int) -> "Ragged":
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence, or 0 for an empty sequence."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return totals

    def to_lists(self) -> pa.ListArray:
        return to_list_array(pa.array(self.values), self.offsets)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` item indices for chunks of at most ``max_size``. An oversized item gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of ``text``, so memory scales with the longest text, not batch size."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch.slice(start, end - start)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_indices = ranges(0, block_counts)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + 8 * block_indices]
    blocks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
    prefix_sums = np.cumsum(
        mix64(blocks + (block_indices.view(np.uint64) + 1) * GOLDEN_RATIO_64)
    )[offsets[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64))


def word_hashes(texts: Ragged, separators: bytes) -> Ragged:
    """Lowercase ASCII letters and hash the words in each text. A word is a maximal run of non-separator bytes."""
    lowercased = translate(texts.values, bytes(range(256)).lower())
    in_word = translate(
        lowercased, bytes(byte not in separators for byte in range(256))
    ).view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Ragged(
        hash_spans(lowercased, starts, inclusive_ends + 1 - starts),
        np.searchsorted(starts, texts.offsets),
    )


def _to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
