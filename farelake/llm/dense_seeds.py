"""Matching every word k-mer (seed) in a corpus to its first occurrence.

One row per word would be many times the size of the text, so each block's seeds are
hash-partitioned into buckets and shuffled as one compressed row per bucket. Within a bucket, seeds
are identified by 32 bits: up to one in 4,000 collides, so a match does not guarantee equal words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from farelake.llm import arrays
from farelake.llm.tasks import (
    Columns,
    iter_blocks,
    records_to_columns,
    map_blocks,
    map_partitions,
)
from farelake.llm.text import TextBlock, Words
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize

SEEDS_PER_BUCKET = 1 << 20
MIN_BUCKETS = 128
BLOCK_BYTES = 2 << 20

ENTRY_DTYPE = np.dtype(
    [("seed", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("uncut", "?")]
)
SEED_BATCH_SCHEMA = "bucket long, is_repeat boolean, size int, entries binary"
MATCH_SCHEMA = "doc_id long, start int, source_id long, source_start int"


def match_remaining_seeds(
    corpus: DataFrame,
    removed_spans: DataFrame,
    width: int,
    shortest_text: int,
    corpus_words: int,
) -> DataFrame:
    """Find the `width`-word seeds outside `removed_spans` that also occur in an earlier document.

    Texts with fewer than `shortest_text` words are skipped. `corpus_words` may be an estimate.
    """
    spans_by_doc = removed_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("cut")
    )
    docs = corpus.join(
        broadcast_if_small(materialize(spans_by_doc, "cut")), "doc_id", "left"
    )
    buckets = max(corpus_words // SEEDS_PER_BUCKET + 1, MIN_BUCKETS)
    seed_batches = map_blocks(
        docs,
        partial(_partition_seeds, width, shortest_text, buckets),
        SEED_BATCH_SCHEMA,
        BLOCK_BYTES,
    )
    partitioned = seed_batches.repartition("bucket").sortWithinPartitions(
        "bucket", "is_repeat"
    )
    return map_partitions(partitioned, _match_bucket_seeds, MATCH_SCHEMA)


def _partition_seeds(
    width: int, shortest_text: int, buckets: int, block: pa.RecordBatch
) -> Columns:
    """Batch the block's seeds by bucket, separating first occurrences from remaining repeats."""
    block = block.sort_by("doc_id")
    words = Words(TextBlock(block["text"], lower_case=True))
    removed_spans = block["cut"].flatten()
    span_rows = np.repeat(
        np.arange(block.num_rows), block["cut"].value_lengths().fill_null(0)
    )
    span_starts = words.bounds[span_rows] + removed_spans.field("start").to_numpy()
    is_removed = arrays.coverage_mask(
        span_starts, span_starts + removed_spans.field("length").to_numpy(), len(words)
    )
    removed_cumsum = arrays.lengths_to_offsets(is_removed)

    positions, hashes = words.windows(width)
    meets_min_length = (words.counts >= shortest_text)[words.owners[positions]]
    positions = positions[meets_min_length]
    hashes = hashes[meets_min_length] % np.uint64(buckets << 32)
    doc_indices, entries = words.owners[positions], np.empty(
        len(positions), ENTRY_DTYPE
    )
    entries["seed"], entries["start"] = hashes, positions - words.bounds[doc_indices]
    entries["doc_id"] = block["doc_id"].to_numpy()[doc_indices]
    entries["uncut"] = removed_cumsum[positions + width] == removed_cumsum[positions]

    batch_keys = (2 * (hashes >> 32) + 1).astype(np.min_scalar_type(2 * buckets))
    batch_keys[_firsts(hashes, positions)] -= 1
    order = np.flatnonzero((batch_keys % 2 == 0) | entries["uncut"])
    order = order[np.argsort(batch_keys[order], kind="stable")]
    batch_keys, entries = batch_keys[order], entries.take(order)
    seed_batches = (
        (
            int(batch_keys[start]) // 2,
            bool(batch_keys[start] % 2),
            end - start,
            _serialize_entries(entries[start:end]),
        )
        for start, end in pairwise(
            arrays.run_offsets(arrays.run_start_mask(batch_keys)).tolist()
        )
    )
    return records_to_columns(seed_batches, ("bucket", "is_repeat", "size", "entries"))


def _match_bucket_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Match each bucket's seeds, keeping only first occurrences in memory and streaming repeats."""
    seed_batches = (
        (
            row["bucket"],
            block_index if row["is_repeat"] else None,
            _deserialize_entries(row),
        )
        for block_index, block in enumerate(iter_blocks(batches))
        for row in block.to_pylist()
    )
    for (_, repeat_block_index), group in groupby(seed_batches, itemgetter(0, 1)):
        entries = np.frombuffer(b"".join(map(itemgetter(2), group)), ENTRY_DTYPE)
        if repeat_block_index is None:
            first_indices = _firsts(entries["seed"], entries["doc_id"])
            index = entries.take(first_indices)
            entries = np.delete(entries, first_indices)
            sorted_seeds = index["seed"].copy()
        sources = index.take(np.searchsorted(sorted_seeds, entries["seed"]))
        is_match = entries["uncut"] & (entries["doc_id"] != sources["doc_id"])
        yield {
            "doc_id": entries["doc_id"][is_match],
            "start": entries["start"][is_match],
            "source_id": sources["doc_id"][is_match],
            "source_start": sources["start"][is_match],
        }


def _firsts(seeds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the indices at which each seed has its lowest rank, sorted by seed."""
    order = np.argsort(seeds)
    offsets = arrays.run_offsets(arrays.run_start_mask(seeds[order]))
    ranks = ranks[order]
    return order[
        ranks == np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets))
    ]


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Compress entries with zstd, first transposing them into byte planes for a better ratio."""
    byte_planes = entries.view(np.uint8).reshape(-1, ENTRY_DTYPE.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _deserialize_entries(seed_batch: dict) -> bytes:
    byte_planes = pa.decompress(
        seed_batch["entries"], seed_batch["size"] * ENTRY_DTYPE.itemsize, "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(ENTRY_DTYPE.itemsize, -1)
        .T.tobytes()
    )
