"""Batched byte-level BPE encoding, with a cache in front of the tokenizer.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. Two positions
are pre-token boundaries in any context: where ASCII whitespace follows a non-whitespace character,
and where sentence punctuation follows an ASCII letter. Texts are split there into *chunks*. Most
chunks are common words, so their ids are served from a cache; the output matches the tokenizer's.
"""

import os
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farelake.llm.arrays import lengths_to_offsets, concat_ranges
from farelake.llm.text import TextBlock, byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CACHE_SLOT_BITS = 21
CACHED_IDS = 12 << 20

SPACE = byte_class(rb"[\x20\x09-\x0D]")
VISIBLE = byte_class(rb"[\x21-\xFF]")
LETTER = byte_class(rb"[A-Za-z]")
SENTENCE_MARK = byte_class(rb"[.,;:!?]")
# Non-ASCII Unicode whitespace code points.
WIDE_SPACES = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B)]
WIDE_SPACES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in WIDE_SPACES
]


def vocabulary_path(path: str | None = None) -> str:
    """Return `path` or the default vocabulary in `$TOKENIZER_DIR`. It must exist on every node."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has it"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Chunks(NamedTuple):
    """Byte ranges within a block; `bounds` holds the chunk offsets for each text."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def split_into_chunks(block: TextBlock) -> Chunks:
    """Split each text at guaranteed pre-token boundaries."""
    data = np.frombuffer(block.data, np.uint8)
    is_start = np.zeros(len(data), bool)
    is_start[1:] = block.marks(VISIBLE)[:-1] & block.marks(SPACE)[1:]
    after_non_ascii = np.flatnonzero(is_start[1:] & (data[:-1] >= 0x80)) + 1
    endings = (
        data[after_non_ascii - 2].astype(np.int64) << 8 | data[after_non_ascii - 1]
    )
    is_start[after_non_ascii[np.isin(endings, WIDE_SPACE_ENDINGS)]] = False
    is_start[1:] |= block.marks(LETTER)[:-1] & block.marks(SENTENCE_MARK)[1:]
    text_stops = block.bounds[1:] - 1
    is_start[block.bounds[:-1]] = True
    is_start[text_stops] = False

    starts = np.flatnonzero(is_start)
    bounds = np.searchsorted(starts, block.bounds)
    stops = np.roll(starts, -1)
    non_empty = np.diff(bounds) > 0
    stops[bounds[1:][non_empty] - 1] = text_stops[non_empty]
    return Chunks(starts, stops, bounds)


class Encoder:
    """A tokenizer with a bounded, direct-mapped cache keyed by chunk hash."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            not uses_byte_level_regex
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer is not None
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        block = TextBlock(texts)
        chunks = split_into_chunks(block)
        offsets, counts = self._look_up(block, chunks)
        return (
            self._ids[concat_ranges(offsets, counts)],
            lengths_to_offsets(counts)[chunks.bounds],
        )

    def count_chunks(self, block: TextBlock, chunks: Chunks) -> np.ndarray:
        """Return the number of tokens in each chunk."""
        return self._look_up(block, chunks)[1]

    def count(self, text: str) -> int:
        """Return the number of tokens in a single short text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _forget(self) -> None:
        self._keys = np.zeros(1 << CACHE_SLOT_BITS, np.uint64)
        self._firsts, self._counts = np.zeros((2, 1 << CACHE_SLOT_BITS), np.int32)
        self._ids, self._used = np.zeros(0, self.id_type), 0

    def _store(self, ids: list[int]) -> int:
        """Append token ids to the cache and return their start offset."""
        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, len(ids) + CACHED_IDS // 8))
        self._ids[offset : self._used] = ids
        return offset

    def _look_up(
        self, block: TextBlock, chunks: Chunks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's cache offset and token count, encoding any cache misses."""
        if self._used > CACHED_IDS:
            self._forget()
        keys = block.hash_spans(chunks.starts, chunks.stops)
        slots = (keys >> (64 - CACHE_SLOT_BITS)).astype(np.intp)
        offsets = self._firsts[slots]
        counts = self._counts[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            _, unique_idx, inverse_idx = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_idx = misses[unique_idx]
            spans = zip(
                chunks.starts[new_idx].tolist(),
                chunks.stops[new_idx].tolist(),
                strict=True,
            )
            chunk_texts = [
                block.data[start:stop].decode(errors="replace") for start, stop in spans
            ]
            encoding = self._tokenizer.encode(
                chunk_texts, is_pretokenized=True, add_special_tokens=False
            )
            new_counts = np.bincount(encoding.word_ids, minlength=len(new_idx))
            new_offsets = (
                self._store(encoding.ids) + lengths_to_offsets(new_counts)[:-1]
            )
            offsets[misses], counts[misses] = (
                new_offsets[inverse_idx],
                new_counts[inverse_idx],
            )
            new_slots, first_per_slot = np.unique(slots[new_idx], return_index=True)
            self._keys[new_slots] = keys[new_idx[first_per_slot]]
            self._firsts[new_slots], self._counts[new_slots] = (
                new_offsets[first_per_slot],
                new_counts[first_per_slot],
            )
        return offsets, counts


@cache
def encoder_for(path: str) -> Encoder:
    """Return the per-process encoder for `path`, so its cache is reused across tasks."""
    return Encoder(path)
