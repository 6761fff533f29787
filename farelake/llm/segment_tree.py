"""Segment tree of character and token counts over a document's runs of pre-tokens.

Node 1 is the root, node `n` has children `2n` and `2n + 1`, and the leaves are the second half of
the nodes. Leaves are split only at the guaranteed token boundaries from `tokens.split_into_chunks`,
each of which depends only on the character on either side. An edit therefore affects only the
tokens of the leaves containing the edited characters and the two adjacent characters.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from farelake.llm.text import TextBlock, byte_class
from farelake.llm.tokens import Encoder, split_into_chunks

CHUNKS_PER_LEAF = 32
# An edited region longer than this many characters is split into new leaves.
MAX_LEAF_SIZE = 1024
SUM_DTYPE = np.dtype("<i4")
CONTINUATION = byte_class(rb"[\x80-\xBF]")


def compute_leaf_counts(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a two-row array per text with the character and token counts of each leaf."""
    block = TextBlock(texts)
    chunks = split_into_chunks(block)
    n_leaves = -(-np.diff(chunks.bounds) // CHUNKS_PER_LEAF)
    first_chunks = np.repeat(chunks.bounds[:-1], n_leaves)
    first_chunks += CHUNKS_PER_LEAF * concat_ranges(np.zeros_like(n_leaves), n_leaves)
    chunk_bounds = np.append(first_chunks, len(chunks.starts))
    byte_spans = np.stack(
        [chunks.starts[first_chunks], chunks.stops[chunk_bounds[1:] - 1]]
    )
    starts, stops = byte_spans - np.searchsorted(
        np.flatnonzero(block.marks(CONTINUATION)), byte_spans
    )
    counts = np.stack(
        [stops - starts, row_sums(encoder.count_chunks(block, chunks), chunk_bounds)]
    )
    return (
        counts[:, low:high]
        for low, high in pairwise(lengths_to_offsets(n_leaves).tolist())
    )


def build_node_sums(leaf_counts: np.ndarray) -> np.ndarray:
    """Return each node's character and token sums, padding with empty leaves to a power of two."""
    width = 1 << max(leaf_counts.shape[1] - 1, 0).bit_length()
    sums = np.zeros((2, 2 * width), SUM_DTYPE)
    sums[:, width : width + leaf_counts.shape[1]] = leaf_counts
    while width > 1:
        children = sums[:, width : 2 * width]
        sums[:, width // 2 : width] = children[:, ::2] + children[:, 1::2]
        width //= 2
    return sums


class TokenTree:
    """Editable text with an incrementally updated token count."""

    def __init__(self, encoder: Encoder, text: str, sums: bytes) -> None:
        self._encoder = encoder
        self.reencoded_chars = 0
        self._load(text, np.frombuffer(sums, SUM_DTYPE).reshape(2, -1))

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def text(self) -> str:
        return "".join(self._texts)

    def sums(self) -> bytes:
        return np.array([self._chars, self._tokens], SUM_DTYPE).tobytes()

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace `length` characters at `start`, clamping the range to the text bounds."""
        n_chars = self._chars[1]
        start = min(max(start, 0), n_chars)
        stop = min(start + max(length, 0), n_chars)
        first, offset = self._find(max(start - 1, 0))
        last = max(self._find(min(stop, n_chars - 1))[0], first)
        old_region = "".join(self._texts[first : last + 1])
        region = (
            old_region[: start - offset] + replacement + old_region[stop - offset :]
        )
        self.reencoded_chars += len(region)
        if len(region) <= MAX_LEAF_SIZE:
            self._assign(first, last, [(region, self._encoder.count(region))])
        else:
            self._divide(first, last, region)

    def _load(self, text: str, sums: np.ndarray) -> None:
        self._chars, self._tokens = sums.tolist()
        self._width = sums.shape[1] // 2
        offsets = lengths_to_offsets(sums[0, self._width :]).tolist()
        self._texts = [text[low:high] for low, high in pairwise(offsets)]

    def _find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, offset = 1, 0
        while node < self._width:
            node *= 2
            if position >= offset + self._chars[node]:
                offset += self._chars[node]
                node += 1
        return node - self._width, offset

    def _assign(self, first: int, last: int, leaves: list[tuple[str, int]]) -> None:
        """Write `leaves` from `first`, clear the rest through `last`, and update ancestor sums."""
        leaves = leaves + [("", 0)] * (last + 1 - first - len(leaves))
        for leaf, (text, n_tokens) in enumerate(leaves, first):
            self._texts[leaf] = text
            self._chars[self._width + leaf], self._tokens[self._width + leaf] = (
                len(text),
                n_tokens,
            )
        low = self._width + first
        high = self._width + last
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
                self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]

    def _divide(self, first: int, last: int, region: str) -> None:
        """Split an oversized region and rebuild the tree, reusing the other leaves' counts."""
        old_counts = np.array([self._chars, self._tokens])[:, self._width :]
        region_counts = next(compute_leaf_counts(self._encoder, pa.array([region])))
        leaf_counts = np.hstack(
            [old_counts[:, :first], region_counts, old_counts[:, last + 1 :]]
        )
        text = "".join([*self._texts[:first], region, *self._texts[last + 1 :]])
        self._load(text, build_node_sums(leaf_counts[:, leaf_counts[0] > 0]))
