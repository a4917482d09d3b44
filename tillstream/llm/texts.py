"""NumPy-backed text buffers and vectorized word splitting."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_byte_table(classes: dict[bytes, int]) -> bytes:
    """Build a 256-entry lookup table mapping each byte to the value of its first matching pattern in ``classes``, or 0."""
    return bytes(
        next(
            (
                value
                for pattern, value in classes.items()
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


RADIX = 0x9E3779B97F4A7C15
"""An odd multiplier for polynomial hashes: 2 ** 64 divided by the golden ratio."""

_NON_WHITESPACE_TABLE = build_byte_table({rb"[^\x20\x09-\x0D]": 1})
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_CJK_OR_PUNCTUATION_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"
)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a text buffer. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return group_indices(self.counts())


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in one contiguous array of UTF-8 bytes. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def classes(self, table: bytes) -> np.ndarray:
        """Classify each byte using a lookup table from :func:`build_byte_table`."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def runs(self, classes: np.ndarray) -> Spans:
        """Find the maximal runs of bytes with the same nonzero class within each text."""
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.bounds] = True
        in_run = classes.astype(bool)
        starts = np.flatnonzero(is_boundary[:-1] & in_run)
        ends = np.flatnonzero(is_boundary[1:] & in_run) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(self.classes(_NON_WHITESPACE_TABLE))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which must be ascending and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        return (
            TextBuffer(self.data, offsets)
            .to_arrow()
            .take(np.arange(0, 2 * len(starts), 2))
        )

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` in the buffer to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(is_continuation(self.data)), byte_offsets
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span by summing the hashes of its 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64) * RADIX
            )

        sizes = spans.ends - spans.starts
        hashes = hash_blocks(spans.starts, sizes)
        long_spans = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_block_counts)
        block_offsets = 8 * positions_in_group(extra_block_counts) + 8
        np.add.at(
            hashes,
            span_indices,
            hash_blocks(
                spans.starts[span_indices] + block_offsets,
                sizes[span_indices] - block_offsets,
            ),
        )
        return hashes


def normalize_texts(column: pa.Array) -> TextBuffer:
    """Lowercase and normalize texts so that every non-ASCII byte belongs to a word.

    Non-ASCII punctuation becomes whitespace, and each Chinese or Japanese character becomes a separate word.
    """
    return TextBuffer.of(
        pc.replace_substring_regex(
            pc.utf8_lower(column), _CJK_OR_PUNCTUATION_PATTERN, r" \1 "
        )
    )


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def iter_group_chunks(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Iterate over slices of consecutive groups, each with under ``chunk_size`` elements excluding its last group."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*chunk_starts.tolist(), len(offsets) - 1])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the ``values`` between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
