"""Group near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

1. Documents with identical shingle sets are reduced to one representative, the smallest ID.
2. Documents whose sketches match on a band of registers share a bucket.
3. Each document is compared with its *leader*, the most central document in any of its buckets:
   first using the likelihood estimate from the sketches, then using the full sets. This connects
   most groups, regardless of size, with one comparison per document.
4. Buckets that still span multiple groups are compared in tiles of bounded size, again using the
   sketches and then the full sets. Members of a bucket's largest group need not share a tile with
   each other, and each tile emits only the links needed to connect its matches.

Any two similar documents that share a bucket therefore end up in the same group. The probability
that a pair shares no bucket is 3e-6 at similarity 0.8 and 2e-9 at similarity 0.85.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from farelake.llm.arrays import lengths_to_offsets, run_offsets, run_start_mask
from farelake.llm.components import connected_components
from farelake.llm.identity import deduplicate_by_id, semi_join_ids, anti_join_ids
from farelake.llm.set_sketch import REGISTERS, estimate_similarity, sketch_sets
from farelake.llm.shingles import pairwise_intersection_sizes, shingle_sets
from farelake.llm.tasks import (
    Columns,
    iter_blocks,
    records_to_columns,
    map_blocks,
    map_groups,
)
from farelake.runtime.scratch import materialize, stored

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Use the widest bands that miss at most this fraction of pairs at the similarity threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is verified unless its estimate is this many standard errors below the threshold.
ESTIMATE_ERRORS = 6
# Approximate size limits for each of the two bucket parts that a tile compares.
PART_DOCUMENTS = 256
PART_SHINGLES = 400_000

LINK_SCHEMA = "doc_id long, other_id long"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    part_documents: int = PART_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Documents are linked if the Jaccard similarity of their shingle sets (`shingles.shingle_sets`)
    is at least `similarity`. `component_id` is the smallest ID in the connected component and
    identifies the document to keep. Null and empty texts are never linked, so they are all kept.
    See `identity.deduplicate_by_id` for null and duplicate IDs. Other columns are ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    corpus = deduplicate_by_id(docs.select("doc_id", "text"))
    sketches = materialize(sketch_documents(corpus, shingle_words), "sketches")
    representatives = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    representatives = materialize(
        representatives.agg(F.min("doc_id").alias("doc_id")), "classes"
    )

    threshold = Fraction(similarity).limit_denominator(10_000)
    members = _bucket_members(representatives, band_width(similarity))
    leader_id = F.min("pivot")["doc_id"].alias("other_id")
    leaders = materialize(members.groupBy("doc_id").agg(leader_id), "leaders")
    texts = materialize(semi_join_ids(corpus, leaders), "candidate-texts")
    roots = connected_components(
        _find_leader_links(leaders, representatives, texts, shingle_words, threshold)
    )
    merged_members = _merge_overlapping_buckets(members, leaders, part_documents)
    tiles = _build_comparison_tiles(
        merged_members, roots, representatives, part_documents
    )
    tile_links = materialize(
        _find_tile_links(tiles, texts, shingle_words, threshold), "late-links"
    )
    if not tile_links.isEmpty():
        roots = connected_components(roots.union(tile_links))

    digest_roots = representatives.join(roots, col("doc_id") == col("node"), "left")
    digest_roots = digest_roots.select(
        "digest", coalesce("root", "doc_id").alias("root")
    )
    component_id = coalesce("root", "doc_id")
    return sketches.join(digest_roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, with all its columns."""
    duplicates = near_duplicate_groups(docs, shingle_words, similarity).filter(
        "NOT kept"
    )
    return anti_join_ids(
        deduplicate_by_id(docs), materialize(duplicates.select("doc_id"), "copies")
    )


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, 128-bit shingle set `digest` and `registers`."""

    def sketch_block(block: pa.RecordBatch) -> Columns:
        doc_shingles = shingle_sets(block["text"], shingle_words)
        sizes = [len(shingles) for shingles in doc_shingles]
        registers = sketch_sets(np.concatenate(doc_shingles), lengths_to_offsets(sizes))
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
            "registers": [sketch.tobytes() for sketch in registers],
        }

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return map_blocks(docs.select("doc_id", "text"), sketch_block, schema)


def band_width(similarity: float) -> int:
    """Return the number of registers per LSH band."""
    widths = range(1, REGISTERS + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - similarity**w) ** (REGISTERS // w) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def _bucket_members(representatives: DataFrame, width: int) -> DataFrame:
    """Return `bucket`, `doc_id`, `n_shingles`, `count` and `pivot` for multi-member buckets.

    The pivot is the `rank` and `doc_id` of the member whose buckets have the largest total size.
    Among variants of one document this is the original, which is closest to all the others.
    """
    band_hashes = (
        xxhash64(lit(start), substring("registers", start + 1, width))
        for start in range(0, REGISTERS - width + 1, width)
    )
    bucketed = representatives.select(
        explode(array(*band_hashes)).alias("bucket"), "doc_id", "n_shingles"
    )
    shared_buckets = materialize(
        bucketed.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    with stored(
        bucketed.join(shared_buckets, "bucket").withColumn("rank", -centrality),
        "ranked",
    ) as ranked:
        pivot = F.min(struct("rank", "doc_id")).alias("pivot")
        pivots = materialize(ranked.groupBy("bucket").agg(pivot), "pivots")
        return materialize(ranked.join(pivots, "bucket").drop("rank"), "members")


def _find_leader_links(
    leaders: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    pairs = leaders.filter("doc_id != other_id")
    pair_sketches = _join_pair_attributes(
        pairs, representatives.select("doc_id", "n_shingles", "registers")
    )
    candidates = map_blocks(
        pair_sketches, partial(_filter_candidate_pairs, float(threshold)), LINK_SCHEMA
    )
    return map_blocks(
        _join_pair_attributes(candidates, texts),
        partial(_verify_candidate_pairs, width, threshold),
        LINK_SCHEMA,
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `attributes` to both documents, prefixing the second one's columns with `other_`."""
    other_attributes = attributes.toDF(
        "other_id", *(f"other_{name}" for name in attributes.columns[1:])
    )
    return pairs.join(attributes, "doc_id").join(other_attributes, "other_id")


def _filter_candidate_pairs(similarity: float, pairs: pa.RecordBatch) -> Columns:
    left = _registers_to_matrix(pairs["registers"])
    right = _registers_to_matrix(pairs["other_registers"])
    sizes = pairs["n_shingles"].to_numpy(), pairs["other_n_shingles"].to_numpy()
    is_candidate = estimate_similarity(left, right, *sizes) >= _min_similarity_estimate(
        similarity
    )
    return {name: pairs[name].filter(is_candidate) for name in ("doc_id", "other_id")}


def _registers_to_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint8).reshape(
        -1, REGISTERS
    )


def _min_similarity_estimate(similarity: float) -> float:
    standard_error = math.sqrt(
        max(similarity * (1 - similarity), 1 / REGISTERS) / REGISTERS
    )
    return similarity - ESTIMATE_ERRORS * standard_error


def _verify_candidate_pairs(
    width: int, threshold: Fraction, pairs: pa.RecordBatch
) -> Columns:
    left = shingle_sets(pairs["text"], width)
    right = shingle_sets(pairs["other_text"], width)
    is_similar = [
        _meets_jaccard_threshold(
            len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), threshold
        )
        for a, b in zip(left, right, strict=True)
    ]
    return {name: pairs[name].filter(is_similar) for name in ("doc_id", "other_id")}


def _meets_jaccard_threshold[Size: (int, np.ndarray)](
    intersection_size: Size, size_sum: Size, threshold: Fraction
) -> Size:
    return threshold.denominator * intersection_size >= threshold.numerator * (
        size_sum - intersection_size
    )


def _build_comparison_tiles(
    members: DataFrame,
    roots: DataFrame,
    representatives: DataFrame,
    part_documents: int,
) -> DataFrame:
    """Assign members and their sketches to tiles covering every cross-group pair in a bucket."""
    group_members = members.join(roots, col("doc_id") == col("node"), "left")
    group_members = group_members.select(
        *members.columns, coalesce("root", "doc_id").alias("group")
    )
    group_members = materialize(group_members, "grouped")
    unresolved_members = group_members.join(
        _split_buckets(group_members, part_documents), "bucket"
    )
    unresolved_members = unresolved_members.join(
        representatives.select("doc_id", "registers"), "doc_id"
    )

    # The parts of the smaller groups are numbered first, then those of the largest group.
    minor_parts = col("minor_parts")
    major_parts = col("major_parts")
    in_largest = col("group") == col("largest")
    doc_hash = xxhash64("doc_id")
    part_id = when(in_largest, minor_parts + pmod(doc_hash, major_parts)).otherwise(
        pmod(doc_hash, minor_parts)
    )
    other_part_ids = sequence(
        lit(0), when(in_largest, minor_parts).otherwise(minor_parts + major_parts) - 1
    )
    tile_id = xxhash64(
        "bucket", least(part_id, "partner"), greatest(part_id, "partner")
    )
    tile_members = unresolved_members.withColumn("partner", explode(other_part_ids))
    return tile_members.select(
        tile_id.alias("tile"), "group", "doc_id", "n_shingles", "registers"
    )


def _merge_overlapping_buckets(
    members: DataFrame, leaders: DataFrame, part_documents: int
) -> DataFrame:
    """Merge buckets whose pivots share a leader, if the result has fewer pairs or fits in one part.

    Similar documents collide in many bands and would otherwise be compared once per band.
    """
    members_with_leader = members.withColumn("pivot", col("pivot.doc_id"))
    members_with_leader = members_with_leader.join(
        leaders.toDF("pivot", "leader"), "pivot"
    )
    pair_counts = members_with_leader.groupBy("leader", "doc_id").agg(
        F.sum("count").cast("double").alias("partners")
    )
    merged_size = count("*").cast("double")
    should_merge = (merged_size <= part_documents) | (
        merged_size * merged_size <= F.sum("partners")
    )
    merge_flags = materialize(
        pair_counts.groupBy("leader").agg(should_merge.alias("unite")), "united"
    )
    bucket_id = when(col("unite"), xxhash64("leader")).otherwise(col("bucket"))
    merged_members = members_with_leader.join(merge_flags, "leader").select(
        bucket_id.alias("bucket"), "doc_id", "n_shingles"
    )
    return merged_members.distinct()


def _split_buckets(members: DataFrame, part_documents: int) -> DataFrame:
    """Return the largest group and the part counts for each bucket that spans multiple groups."""
    group_stats = members.groupBy("bucket", "group").agg(
        count("*").alias("documents"), F.sum("n_shingles").alias("shingles")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.max(struct("documents", "shingles", "group")).alias("major"),
        F.sum("documents").alias("documents"),
        F.sum("shingles").alias("shingles"),
    )

    def count_parts(n_docs: Column, n_shingles: Column) -> Column:
        n_parts = ceil(greatest(n_docs / part_documents, n_shingles / PART_SHINGLES))
        return least(n_parts, n_docs)

    n_major_docs = col("major.documents")
    n_major_shingles = col("major.shingles")
    bucket_splits = bucket_stats.filter(col("documents") > n_major_docs).select(
        "bucket",
        col("major.group").alias("largest"),
        count_parts(n_major_docs, n_major_shingles).alias("major_parts"),
        count_parts(
            col("documents") - n_major_docs, col("shingles") - n_major_shingles
        ).alias("minor_parts"),
    )
    return materialize(bucket_splits, "unsettled")


def _find_tile_links(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    schema = "tile long, group long, doc_id long"
    candidates = map_groups(
        tiles, "tile", partial(_filter_candidate_members, threshold), schema
    )
    verify_candidates = partial(_verify_tile_candidates, width, threshold)
    return map_groups(
        candidates.join(texts, "doc_id"), "tile", verify_candidates, LINK_SCHEMA
    )


def _filter_candidate_members(threshold: Fraction, block: pa.RecordBatch) -> Columns:
    """Keep members similar in set size and sketch to a member of another group in the same tile."""
    registers = _registers_to_matrix(block["registers"])
    sizes = block["n_shingles"].to_numpy()
    groups = block["group"].to_numpy()
    is_candidate = np.zeros(block.num_rows, bool)
    min_matches = REGISTERS * _min_similarity_estimate(float(threshold))
    tile_offsets = run_offsets(run_start_mask(block["tile"].to_numpy()))
    remaining_in_tile = (
        np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        - np.arange(block.num_rows)
        - 1
    )
    for distance in range(1, remaining_in_tile.max() + 1):
        left_idx = np.flatnonzero(remaining_in_tile >= distance)
        pair_idx = np.stack([left_idx, left_idx + distance])
        sizes_compatible = _meets_jaccard_threshold(
            sizes[pair_idx].min(axis=0), sizes[pair_idx].sum(axis=0), threshold
        )
        pair_idx = pair_idx[
            :, sizes_compatible & (groups[left_idx] != groups[left_idx + distance])
        ]
        is_candidate[
            pair_idx[
                :,
                (registers[pair_idx[0]] == registers[pair_idx[1]]).sum(axis=1)
                >= min_matches,
            ]
        ] = True
    return {
        name: block[name].filter(is_candidate) for name in ("tile", "group", "doc_id")
    }


def _verify_tile_candidates(
    width: int, threshold: Fraction, block: pa.RecordBatch
) -> Columns:
    doc_shingles = [
        shingles
        for sub_block in iter_blocks([block])
        for shingles in shingle_sets(sub_block["text"], width)
    ]
    groups, links = block["group"].to_numpy(), set()
    for start, stop in pairwise(run_offsets(run_start_mask(block["tile"].to_numpy()))):
        intersection_sizes = pairwise_intersection_sizes(doc_shingles[start:stop])
        tile_groups = groups[start:stop]
        sizes = intersection_sizes.diagonal()
        adjacency = _meets_jaccard_threshold(
            intersection_sizes, sizes[:, None] + sizes, threshold
        ) | (tile_groups[:, None] == tile_groups)
        previous_labels, labels = None, tile_groups
        while not np.array_equal(previous_labels, labels):
            previous_labels = labels
            labels = np.where(adjacency, labels, labels.max()).min(axis=1)
        is_relabelled = tile_groups != labels
        links.update(
            zip(
                tile_groups[is_relabelled].tolist(),
                labels[is_relabelled].tolist(),
                strict=True,
            )
        )
    return records_to_columns(links, ("doc_id", "other_id"))
