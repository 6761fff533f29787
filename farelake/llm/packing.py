"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a low-dimensional point, and the corpus is
sorted by that point's position on a Hilbert curve. Tokens are concatenated in that order and split
at every multiple of the sequence length, so only the final sequence needs padding.

Texts are tokenized once, and the token IDs are range-partitioned along the curve in one shuffle.
Per-range token counts give each task its starting offset in the token stream, so the result is
independent of both the input partitioning and the number of ranges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from farelake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    run_start_mask,
)
from farelake.llm.hilbert import hilbert_keys
from farelake.llm.identity import deduplicate_by_id
from farelake.llm.logistic import sigmoid
from farelake.llm.tasks import (
    Columns,
    binary_column,
    iter_blocks,
    map_blocks,
    map_partitions,
)
from farelake.llm.tokens import encoder_for, vocabulary_path
from farelake.runtime.scratch import materialize

SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 0
HASHED_DIMENSIONS = 512
CURVE_DIMENSIONS = 4
CURVE_BITS = 9
# Curve keys are salted with a hash of the document ID so that a hot key can be split across ranges.
# The key and salt total 52 bits, which a double represents exactly.
SPREAD_BITS = 16
TOKENS_PER_RANGE = 128 << 20
STEPS_PER_RANGE = 32
# With this slope the logistic function approximates the standard normal CDF.
NORMAL_SLOPE = 1.7

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    A document is encoded as its token IDs followed by `separator_id`, `doc_tokens` in total; a null
    or empty text yields only the separator. Each piece holds `length` tokens beginning at `start`,
    stored as little-endian 32-bit `ids`, and is placed at `offset` in `sequence_id`. Sequences are
    numbered from 0 along the curve.
    See `identity.deduplicate_by_id` for null and duplicate IDs. Other columns are ignored.
    """
    path = vocabulary_path(tokenizer_path)
    encoded_docs = map_blocks(
        deduplicate_by_id(docs.select("doc_id", "text")),
        partial(_encode_documents, path, separator_id),
        "doc_id long, doc_tokens long, ids binary, curve_key long",
    )
    salt = pmod(xxhash64("doc_id"), lit(1 << SPREAD_BITS))
    salted_key = (shiftleft("curve_key", SPREAD_BITS) + salt).cast("double")
    encoded_docs = materialize(encoded_docs.withColumn("place", salted_key), "tokens")
    boundaries, range_starts = _compute_range_boundaries(encoded_docs)
    partitioned_docs = _assign_ranges(encoded_docs, boundaries).repartitionById(
        len(range_starts), "range"
    )
    partitioned_docs = partitioned_docs.sortWithinPartitions("place", "doc_id").drop(
        "place"
    )
    return map_partitions(
        partitioned_docs,
        partial(_split_at_sequence_boundaries, range_starts, sequence_length),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    padding_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Aggregate pieces by `sequence_id` into `n_tokens`, `doc_ids`, `offsets` and padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_bytes = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        rpad(
            token_bytes, 4 * sequence_length, lit(padding_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def curve_keys(
    token_ids: np.ndarray, doc_offsets: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a fixed random projection of its token counts."""
    token_to_dimension = (mix64(np.arange(vocabulary_size)) % HASHED_DIMENSIONS).astype(
        np.intp
    )
    flat_idx = (
        offsets_to_row_indices(doc_offsets) * HASHED_DIMENSIONS
        + token_to_dimension[token_ids]
    )
    counts = np.bincount(flat_idx, minlength=(len(doc_offsets) - 1) * HASHED_DIMENSIONS)
    # Round to integers to keep the sums exact, so that keys do not depend on summation order.
    vectors = np.rint(16 * np.sqrt(counts)).reshape(-1, HASHED_DIMENSIONS)
    signs = mix64(np.arange(HASHED_DIMENSIONS * CURVE_DIMENSIONS)) >> 63
    points = vectors @ (2.0 * signs - 1).reshape(HASHED_DIMENSIONS, CURVE_DIMENSIONS)
    points /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return hilbert_keys(
        np.rint(sigmoid(NORMAL_SLOPE * points) * (2**CURVE_BITS - 1)), CURVE_BITS
    )


def _encode_documents(path: str, separator_id: int, block: pa.RecordBatch) -> Columns:
    encoder = encoder_for(path)
    token_ids, doc_offsets = encoder.encode(block["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], separator_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    return {
        "doc_id": block["doc_id"],
        "doc_tokens": np.diff(doc_offsets),
        "ids": binary_column(token_ids, doc_offsets),
        "curve_key": curve_keys(token_ids, doc_offsets, encoder.vocabulary_size),
    }


def _compute_range_boundaries(encoded_docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return range boundaries that roughly balance token counts, and each range's token offset.

    Long documents cluster on parts of the curve, so it is first split into many small intervals
    with similar document counts. These are then merged using their exact token counts.
    """
    total_tokens = encoded_docs.agg(F.sum("doc_tokens")).first()[0] or 1
    shuffle_partitions = int(
        encoded_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_ranges = max(shuffle_partitions, math.ceil(total_tokens / TOKENS_PER_RANGE))
    sample_size = target_ranges * STEPS_PER_RANGE
    sample_fraction = min(sample_size / max(encoded_docs.count(), 1), 1.0)
    sample = encoded_docs.filter(
        xxhash64("doc_id", "place") / 2.0**64 + 0.5 <= sample_fraction
    ).select("place")
    boundaries = np.unique(sample.toArrow()["place"])

    interval_totals = (
        _assign_ranges(encoded_docs, boundaries)
        .groupBy("range")
        .agg(F.sum("doc_tokens"))
        .toArrow()
    )
    token_counts = np.zeros(len(boundaries) + 1, np.int64)
    token_counts[interval_totals[0].to_numpy()] = interval_totals[1].to_numpy()
    start_offsets = lengths_to_offsets(token_counts)[:-1]
    is_range_start = run_start_mask(
        start_offsets // math.ceil(total_tokens / target_ranges)
    )
    return boundaries[is_range_start[1:]], start_offsets[is_range_start]


def _assign_ranges(encoded_docs: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Add a `range` index: the number of boundaries at or below the non-negative `place` key."""
    splits = [-math.inf, -1.0, *boundaries.tolist(), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        encoded_docs
    )
    return bucketed.withColumn("range", col("range").cast("int") - 1)


def _split_at_sequence_boundaries(
    range_starts: np.ndarray, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split the sorted documents of adjacent ranges at sequence boundaries."""
    global_offset = None
    for block in iter_blocks(batches):
        if global_offset is None:
            global_offset = range_starts[block["range"][0].as_py()]
        doc_offsets = lengths_to_offsets(block["doc_tokens"].to_numpy())
        token_bytes = b"".join(block["ids"].to_pylist())
        token_ids = np.frombuffer(
            token_bytes, f"<u{len(token_bytes) // doc_offsets[-1]}"
        ).astype("<u4")
        sequence_starts = np.arange(
            -global_offset % sequence_length, len(token_ids), sequence_length
        )
        piece_offsets = np.union1d(doc_offsets, sequence_starts)
        doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
        sequence_ids, offsets_in_sequence = np.divmod(
            global_offset + piece_offsets[:-1], sequence_length
        )
        yield {
            **{
                name: block[name].take(doc_idx)
                for name in ("doc_id", "doc_tokens", "curve_key")
            },
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids": binary_column(token_ids, piece_offsets),
            "sequence_id": sequence_ids,
            "offset": offsets_in_sequence,
        }
        global_offset += len(token_ids)
