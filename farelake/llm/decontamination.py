"""Detection of benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array over the words of each shard and
binary-searches it for every suffix of every test item. The corpus is never shuffled. The benchmark
is broadcast in size-limited blocks, and each block costs one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has
no words. Duplicate items count once. For document id handling, see `identity.deduplicate_by_id`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from farelake.llm.arrays import offsets_to_row_indices, concat_ranges
from farelake.llm.identity import deduplicate_by_id, anti_join_ids
from farelake.llm.suffix_array import PrefixMatch, SuffixArray
from farelake.llm.tasks import Columns, list_column, map_blocks
from farelake.llm.text import ALPHANUMERIC, TextBlock, Words
from farelake.runtime.frames import union_all
from farelake.runtime.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 3 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

OVERLAP_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<start: long, length: long>>, "
    "item_ids array<string>"
)
MATCH_SCHEMA = "item_id string, item_key long, item_start long, length long, doc_id long, doc_start long"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find each document's spans that match `window` words of an item, or all of a shorter item.

    Returns `doc_id`, `n_words`, `matches` (word offset and length of each maximal exact match),
    `item_ids` (sorted, as strings) and `n_hit` (the number of words covered by matches). Items with
    a null id still match, but are omitted from `item_ids`. An empty benchmark gives no matches.
    """
    corpus = deduplicate_by_id(docs.select("doc_id", "text"))
    overlaps = union_all(
        map_blocks(
            corpus,
            partial(_find_shard_overlaps, items, window),
            OVERLAP_SCHEMA,
            SHARD_BYTES,
        )
        for items in _broadcast_blocks(benchmark, block_bytes)
    )
    # Each group has one row per benchmark block.
    merged = overlaps.groupBy("doc_id", "n_words").agg(
        *(
            sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
            for name in ("matches", "item_ids")
        )
    )
    return merged.withColumn("n_hit", _count_covered_words(col("matches")))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no match in `find_overlaps`, preserving all columns."""
    contaminated_ids = (
        find_overlaps(docs, benchmark, window).where("n_hit > 0").select("doc_id")
    )
    return anti_join_ids(
        deduplicate_by_id(docs), materialize(contaminated_ids, "contaminated")
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Find each item's spans that occur in the corpus and are not contained in a longer match.

    Returns `item_id`, `item_start`, `length` and one occurrence as `doc_id` and `doc_start`, with
    offsets and lengths in words. There is no minimum match length, so the result shows how closely
    the corpus matches an item and helps to choose a window size.
    """
    corpus = deduplicate_by_id(docs.select("doc_id", "text"))
    matches = union_all(
        map_blocks(
            corpus,
            partial(_find_shard_longest_matches, items),
            MATCH_SCHEMA,
            SHARD_BYTES,
        )
        for items in _broadcast_blocks(benchmark, block_bytes)
    )
    longest = matches.groupBy("item_id", "item_key", "item_start").agg(
        F.max(struct("length", "doc_id", "doc_start")).alias("best")
    )
    match_end = col("item_start") + col("best.length")
    item_window = Window.partitionBy("item_key").orderBy("item_start")
    max_prev_end = F.max(match_end).over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = longest.withColumn("reached", coalesce(max_prev_end, lit(0)))
    return candidates.where(match_end > col("reached")).select(
        "item_id", "item_start", "best.*"
    )


class _Numbered:
    """Texts dictionary-encoded as token ids, each terminated by a unique negative sentinel."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(TextBlock(texts, lower_case=True), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        sentinels = -1 - np.arange(len(texts))
        self.vocabulary = encoded.dictionary
        self.symbols = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], sentinels
        )
        self.counts = words.counts
        self.bounds = words.bounds + np.arange(len(texts) + 1)
        self.owners = offsets_to_row_indices(self.bounds)

    def in_vocabulary_of(self, other: "_Numbered") -> np.ndarray:
        """Re-encode with the vocabulary of `other`. Sentinels and unknown words never match."""
        unknown_id = len(other.vocabulary)
        token_ids = (
            pc.index_in(self.vocabulary, other.vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        return np.append(token_ids, unknown_id)[np.maximum(self.symbols, -1)]


class _BenchmarkItems(_Numbered):
    def __init__(self, table: pa.Table) -> None:
        super().__init__(table["text"].combine_chunks())
        self.ids = table["item_id"].combine_chunks()
        self.keys = table["item_key"].to_numpy()


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the items in blocks that exceed `block_bytes` by at most their largest item."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    items = items.withColumn("item_key", xxhash64("item_id", "text"))
    item_bytes = octet_length(concat_ws(" ", "item_key", "item_id", "text"))
    n_blocks = 1
    while True:
        block_id = pmod("item_key", lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        if block_sizes.where(col("size") > block_bytes).isEmpty():
            break
        n_blocks *= 2
    sc = benchmark.sparkSession.sparkContext
    for i in range(n_blocks):
        yield sc.broadcast(_BenchmarkItems(items.where(block_id == i).toArrow()))


def _find_shard_overlaps(
    shared_items: Broadcast, window: int, shard: pa.RecordBatch
) -> Columns:
    items = shared_items.value
    docs = _Numbered(shard["text"])
    index = SuffixArray(docs.symbols)
    min_lengths = np.minimum(items.counts, window)[items.owners]
    match_lengths = np.zeros(len(docs.symbols), np.int64)
    pairs = [np.empty((0, 2), np.int64)]
    for step in index.search(items.in_vocabulary_of(docs), settle_after=window):
        meets_min_length = step.length >= min_lengths[step.suffixes]
        if not meets_min_length.any():
            continue
        phrase_ids, positions = _find_occurrences(index, step, meets_min_length)
        match_lengths[positions] = step.length
        if step.length <= window:
            doc_phrases = pd.DataFrame(
                {"phrase": phrase_ids, "doc": docs.owners[positions]}
            )
            item_phrases = pd.DataFrame(
                {"phrase": step.low, "item": items.owners[step.suffixes]}
            )
            joined = doc_phrases.drop_duplicates().merge(
                item_phrases[meets_min_length].drop_duplicates()
            )
            pairs.append(joined[["doc", "item"]].to_numpy())

    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    starts = starts[np.diff(max_ends, prepend=0) > 0]
    doc_indices = docs.owners[starts]
    matches = pa.StructArray.from_arrays(
        [starts - docs.bounds[doc_indices], match_lengths[starts]], ["start", "length"]
    )
    hit_docs, hit_items = np.unique(np.concatenate(pairs), axis=0).T
    has_id = items.ids.is_valid().to_numpy(zero_copy_only=False)[hit_items]
    return {
        "doc_id": shard["doc_id"],
        "n_words": docs.counts,
        "matches": list_column(matches, doc_indices, shard.num_rows),
        "item_ids": list_column(
            items.ids.take(hit_items[has_id]), hit_docs[has_id], shard.num_rows
        ),
    }


def _find_occurrences(
    index: SuffixArray, step: PrefixMatch, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase id (first suffix rank) and position of each selected match occurrence."""
    phrase_ids, first_indices = np.unique(step.low[mask], return_index=True)
    counts = step.high[mask][first_indices] - phrase_ids
    return np.repeat(phrase_ids, counts), index.order[concat_ranges(phrase_ids, counts)]


def _find_shard_longest_matches(
    shared_items: Broadcast, shard: pa.RecordBatch
) -> Columns:
    items = shared_items.value
    docs = _Numbered(shard["text"])
    index = SuffixArray(docs.symbols)
    lengths, doc_positions = np.zeros((2, len(items.symbols)), np.int64)
    for step in index.search(items.in_vocabulary_of(docs), settle_after=1):
        lengths[step.suffixes], doc_positions[step.suffixes] = (
            step.length,
            index.order[step.low],
        )
    starts = np.flatnonzero(lengths)
    item_indices = items.owners[starts]
    doc_indices = docs.owners[doc_positions[starts]]
    return {
        "item_id": items.ids.take(item_indices),
        "item_key": items.keys[item_indices],
        "item_start": starts - items.bounds[item_indices],
        "length": lengths[starts],
        "doc_id": shard["doc_id"].take(doc_indices),
        "doc_start": doc_positions[starts] - docs.bounds[doc_indices],
    }


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the union of `matches`, which must be sorted by start offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["reach"], match["start"] + match["length"])
        new_words = end - greatest(acc["reach"], match["start"])
        return struct(end.alias("reach"), (acc["words"] + new_words).alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("reach"), zero.alias("words")), merge_match
    )["words"]
