"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from farelake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    row_sums,
    window_hashes,
)

LANE_BYTES = 8
LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)
# Longer spans are rare and faster to hash individually.
SHORT_SPAN_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table indicating whether each byte value matches `pattern`."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_LINE_FEED = byte_class(rb"[^\n]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TextBlock:
    """Texts concatenated into one buffer, with line feeds around each. Nulls are treated as empty.

    Text `i` starts at `bounds[i]`, and its trailing line feed is at `bounds[i + 1] - 1`.
    """

    def __init__(self, column: pa.Array, lower_case: bool = False) -> None:
        self.texts: list[bytes] = (
            column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        joined = b"\n".join([b"", *self.texts, b"\n" * LANE_BYTES])
        self.data = joined.lower() if lower_case else joined
        self.bounds = 1 + lengths_to_offsets([len(text) + 1 for text in self.texts])

    def __len__(self) -> int:
        return len(self.texts)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the byte class `table`."""
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, table: bytes) -> np.ndarray:
        """Count each text's bytes in the byte class `table`, which must exclude line feeds."""
        return row_sums(self.marks(table), self.bounds)

    def hash_spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        lanes = np.ndarray(
            (len(self.data) - LANE_BYTES + 1,), "<u8", self.data, strides=(1,)
        )
        lengths = stops - starts
        first_lanes = lanes[starts] & LANE_MASKS[np.minimum(lengths, LANE_BYTES)]
        hashes = mix64(first_lanes ^ (lengths.astype(np.uint64) * GOLDEN_GAMMA))
        pending = np.flatnonzero(lengths > LANE_BYTES)
        for offset in range(LANE_BYTES, SHORT_SPAN_BYTES, LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & LANE_MASKS[np.minimum(remaining_bytes, LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > LANE_BYTES]
        for span in pending.tolist():
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : stops[span]]
            )
        return hashes


class Words:
    """The tokens of a block (maximal runs of a byte class), as a ragged array with a row per text."""

    def __init__(self, block: TextBlock, table: bytes = NOT_SPACE) -> None:
        self.block = block
        self._inside = block.marks(table)
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = edges[::2] + 1
        self.stops = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.block.hash_spans(self.starts, self.stops)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of `width` words within a text."""
        return window_hashes(self.hashes, self.owners, width)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        word_bytes = np.frombuffer(self.block.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.stops - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
