"""Hashed document features for the linear classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import lengths_to_offsets, run_start_mask
from farelake.llm.text import ALPHANUMERIC, TextBlock, Words

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Multiplier for 32-bit Fibonacci hashing.
GOLDEN_32 = np.uint32(0x9E3779B1)
# Added to a text's n-gram count to down-weight very short texts.
LENGTH_DAMPING = 20
# Feature value of a keyword, comparable to the relative frequency of a common word.
PRESENCE = 0.01
# Chunk size for character n-grams. A very long text produces multiple bags.
CHARACTERS_AT_ONCE = 1 << 20
# Chunk size for extracting stems from very long texts.
WORDS_AT_ONCE = 1 << 18


class FeatureBag(NamedTuple):
    """Sparse hashed features: each entry in a row of `buckets` contributes the row's `value`."""

    buckets: np.ndarray
    bounds: np.ndarray
    value: np.ndarray


class FeatureView(Protocol):
    """A feature extractor over the `columns` of documents. Equal views produce equal features.

    `keywords` is true if the view relies on the presence of a few features, not on frequencies.
    """

    columns: tuple[str, ...]
    keywords: bool

    def bags(self, rows: pa.RecordBatch) -> Iterator[FeatureBag]: ...


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (8 * hashes.itemsize - BUCKET_BITS)).astype(np.intp)


@dataclass(frozen=True)
class Ngrams:
    """Relative frequencies of word and character n-grams over the full text."""

    word_orders: tuple[int, ...] = (1, 2)
    character_orders: tuple[int, ...] = (2, 3, 4)
    columns = ("text",)
    keywords = False

    def bags(self, rows: pa.RecordBatch) -> Iterator[FeatureBag]:
        block = TextBlock(rows["text"])
        words = Words(block)
        for order in self.word_orders:
            positions, hashes = words.windows(order)
            if order > 1:
                # Treat a doubled word as one shared feature, regardless of the word.
                hashes[words.hashes[positions] == words.hashes[positions + 1]] = 0
            offsets = np.searchsorted(positions, words.bounds)
            yield FeatureBag(
                hashes_to_buckets(hashes),
                offsets,
                1 / (np.diff(offsets) + LENGTH_DAMPING),
            )
        if self.character_orders:
            yield from self._character_bags(block)

    def _character_bags(self, block: TextBlock) -> Iterator[FeatureBag]:
        # Pad each text so that its n-grams never cross into the next one.
        max_order = max(self.character_orders)
        texts = [text.decode(errors="replace") for text in block.texts]
        joined = ("\n" * max_order).join([*texts, ""])
        text_lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(
            np.column_stack(
                [text_lengths, np.full_like(text_lengths, max_order)]
            ).ravel()
        )
        for start in range(0, len(joined), CHARACTERS_AT_ONCE):
            chunk = joined[start : start + CHARACTERS_AT_ONCE + max_order]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            lengths = np.diff(np.clip(offsets - start, 0, CHARACTERS_AT_ONCE))
            in_text = np.repeat(np.tile([True, False], len(texts)), lengths)
            hashes = np.ones(len(in_text), np.uint32)
            for order in range(1, max_order + 1):
                next_chars = code_points[order - 1 :][: len(hashes)]
                hashes[: len(next_chars)] += next_chars
                hashes *= GOLDEN_32
                if order in self.character_orders:
                    buckets = hashes_to_buckets(hashes[in_text])
                    yield FeatureBag(
                        buckets,
                        lengths_to_offsets(lengths[::2]),
                        1 / (text_lengths + LENGTH_DAMPING),
                    )


@dataclass(frozen=True)
class Keywords:
    """Presence features for words and stems, independent of term frequency and text length.

    A stem is the first few bytes of a word. It covers inflections not seen in the labelled data.
    """

    stem_bytes: tuple[int, ...] = (4, 5, 6)
    columns = ("text",)
    keywords = True

    def bags(self, rows: pa.RecordBatch) -> Iterator[FeatureBag]:
        words = Words(TextBlock(rows["text"], lower_case=True), ALPHANUMERIC)
        flat_indices = np.empty(0, np.int64)
        for chunk_start in range(0, len(words), WORDS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + WORDS_AT_ONCE)
            starts, stops = words.starts[chunk], words.stops[chunk]
            ends = [
                stops,
                *(np.minimum(stops, starts + size) for size in self.stem_bytes),
            ]
            hashes = np.stack([words.block.hash_spans(starts, end) for end in ends])
            flat_indices = np.sort(
                np.append(
                    flat_indices,
                    words.owners[chunk] << BUCKET_BITS | hashes_to_buckets(hashes),
                )
            )
            flat_indices = flat_indices[run_start_mask(flat_indices)]
        offsets = np.searchsorted(
            flat_indices, np.arange(rows.num_rows + 1) << BUCKET_BITS
        )
        yield FeatureBag(
            flat_indices % BUCKETS, offsets, np.full(rows.num_rows, PRESENCE)
        )
