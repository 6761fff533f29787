"""Substring deduplication: remove exact and near-duplicate passages of earlier documents.

1. Select the minimizers of each document's word k-mers as *seeds*. Join each seed to its first
   occurrence in the corpus, so the match count is linear in the documents that share a passage.
2. Chain the matches for each (document, source) pair (see `chaining`).
3. Fetch only the words around each chain from both documents and align them.
4. Run an exact-match pass, because matching only first occurrences can miss a passage whose seeds
   all first appeared elsewhere. It checks full-length windows that still contain an uncovered word,
   within regions dense in shared seeds. The two passes together cover all exact duplicates.
5. Match the remaining words again, because edits can destroy all of a passage's minimizers. This
   pass uses every k-mer, with k small enough that each passage has some unchanged k-mers (see
   `dense_seeds`). Every match is checked, even an isolated one.
6. Combine nearby matches into co-occurrence keys to find the first document that contains them
   together, because each part of a passage may have first appeared in a different document.

"Earlier" means a smaller ID. Text is tokenized on ASCII whitespace, with A-Z lowercased.
Duplicates within a single document are kept. For document IDs, see `identity.deduplicate_by_id`.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    substring,
)

from farelake.llm import arrays
from farelake.llm.chaining import (
    Alignment,
    Run,
    align_chain,
    alignments_through,
    find_chains,
)
from farelake.llm.dense_seeds import match_remaining_seeds
from farelake.llm.identity import (
    deduplicate_by_id,
    quote_column_names,
    semi_join_ids,
    anti_join_ids,
)
from farelake.llm.tasks import (
    Columns,
    binary_column,
    records_to_columns,
    map_blocks,
    map_groups,
)
from farelake.llm.text import TextBlock, Words
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize, stored

WORD_DTYPE = np.dtype("<u4")
# A tag is one byte of a word's hash, which is enough to rule out most matches.
TAG_DTYPE = np.dtype("u1")
# Sentinel `edits` value that marks a span as a candidate region rather than an aligned passage.
UNALIGNED = -1
# Chains are split at this length so that each needs only one page of a very long document.
PAGE_WORDS = 4096
# Seeds first seen in the same cell of this size share a cell ID, so any of them can represent it.
CELL_WORDS = 8
CELL_DTYPE = np.dtype("<u8")
# Maximum neighbourhoods per cell to compare in one task. Skewed cells above this limit are
# distributed by co-occurrence key instead.
MAX_NEIGHBOURHOODS = 2_000

SEED_SCHEMA = "seed long, doc_id long, start int, first_in_doc boolean"
NEIGHBOURHOOD_SCHEMA = (
    "cell long, doc_id long, start int, offset int, adjoining int, neighbours binary"
)
CELL_MATCH_SCHEMA = (
    "doc_id long, start int, source_id long, source_start int, offset int"
)
RUN_SCHEMA = "doc_id long, source_id long, start int, source_start int, length int"
RUN_FIELDS = ("doc_id", "source_id", "start", "source_start", "length")
CHAIN_SCHEMA = (
    "doc_id long, start int, stop int, source_id long, source_start int, source_stop int, "
    "runs binary"
)
CHAIN_FIELDS = (
    "doc_id",
    "start",
    "stop",
    "source_id",
    "source_start",
    "source_stop",
    "runs",
)
PASSAGE_SCHEMA = (
    "doc_id long, source_id long, start int, length int, source_start int, source_length int, "
    "edits int"
)
PASSAGE_FIELDS = (
    "start",
    "length",
    "source_id",
    "source_start",
    "source_length",
    "edits",
)


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and seed settings for duplicate passage detection.

    A passage needs at least `min_words` words, with an unedited fraction of at least `similarity`.
    The sparse pass selects a seed of `seed_words` words from every `seed_spacing` consecutive
    k-mers. The dense pass searches the remaining text with all k-mers of `dense_seed_words` words.
    """

    min_words: int = 50
    similarity: float = 0.8
    seed_words: int = 8
    seed_spacing: int = 14

    def __post_init__(self) -> None:
        if (
            not 0
            < self.seed_words
            <= self.min_words - self.seed_spacing + 1
            <= self.min_words
        ):
            raise ValueError("the shortest passage must be sure to contain a seed")

    @property
    def dense_seed_words(self) -> int:
        """The largest k, up to `seed_words`, for which every passage has an unchanged k-mer."""
        return max(
            filter(self.unchanged_kmers, range(1, self.seed_words + 1)), default=1
        )

    def unchanged_kmers(self, width: int) -> int:
        """Return the minimum number of unchanged k-mers of `width` words in any passage.

        Checking up to twice the minimum length suffices, as longer passages contain a shorter one.
        """
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return max(
            min(
                length + 1 - width * (self.max_edits(length) + 1) for length in lengths
            ),
            0,
        )

    def max_edits(self, length: int) -> int:
        return int(round((1 - self.similarity) * length, 9))

    def accepts(self, alignment: Alignment) -> bool:
        return (
            alignment.length >= self.min_words
            and alignment.similarity >= self.similarity
        )


def find_repeated_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that duplicates an earlier document. Passages may overlap.

    Each row has `doc_id`, `start` and `length` (in words), the same fields for the source, and the
    number of `edits` between the two. Passages of thousands of words are split across several rows.
    Null, empty and short texts produce no rows.
    """
    return _find_passages(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def cut_repeated_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_removed_words` and `passages` for every document.

    Texts without duplicate passages, including null and empty ones, are returned unchanged.
    """
    corpus = deduplicate_by_id(docs.select("doc_id", "text"))
    passages = _group_passages_by_document(corpus, rule)
    empty_passages = array().cast(passages.schema["passages"].dataType)
    defaults = {"n_removed_words": lit(0), "passages": empty_passages}
    return _remove_passages(corpus, passages).union(
        anti_join_ids(corpus, passages).withColumns(defaults)
    )


def drop_repeated_passages(
    docs: DataFrame,
    derived_columns: Mapping[str, Column] | None = None,
    rule: PassageConfig = PassageConfig(),
) -> DataFrame:
    """Remove duplicate passages, keeping all columns and dropping fully duplicated documents.

    `derived_columns`, such as a text length, are recomputed for documents whose text changed.
    """
    corpus = deduplicate_by_id(docs)
    texts = corpus.select("doc_id", "text")
    passages = _group_passages_by_document(texts, rule)
    deduped_texts = (
        _remove_passages(texts, passages).filter("text != ''").select("doc_id", "text")
    )
    updated_docs = (
        corpus.drop("text")
        .join(deduped_texts, "doc_id")
        .withColumns(dict(derived_columns or {}))
    )
    return anti_join_ids(corpus, passages).union(
        updated_docs.select(*quote_column_names(docs))
    )


def _find_passages(corpus: DataFrame, rule: PassageConfig) -> DataFrame:
    with stored(
        map_blocks(corpus, partial(_select_minimizers, rule), SEED_SCHEMA), "seeds"
    ) as seeds:
        matches = _join_first_occurrences(seeds, seeds)
        chains = materialize(
            map_groups(
                matches, "doc_id", partial(_build_sparse_chains, rule), CHAIN_SCHEMA
            ),
            "chains",
        )
        estimated_word_count = seeds.count() * (rule.seed_spacing + 1) // 2
    sparse_passages = _find_sparse_passages(corpus, chains, rule)
    return sparse_passages.unionByName(
        _find_dense_passages(corpus, sparse_passages, estimated_word_count, rule)
    )


def _find_sparse_passages(
    corpus: DataFrame, chains: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Return the passages aligned along minimizer chains, plus all exact duplicates."""
    # Rows with a null source are candidate regions with a high density of shared seeds.
    regions = chains.filter("source_id IS NULL")
    chains = chains.filter("source_id IS NOT NULL")
    candidate_ids = (
        regions.select("doc_id").union(chains.select("source_id")).distinct()
    )
    texts = semi_join_ids(corpus, materialize(candidate_ids, "involved"))
    with stored(
        map_blocks(texts, _hash_words, "doc_id long, words binary"), "words"
    ) as words:
        with_context = _join_context_words(chains, words, "doc_id", "", rule.min_words)
        with_context = _join_context_words(
            with_context, words, "source_id", "source_", rule.min_words
        )
        aligned = materialize(
            map_blocks(with_context, partial(_align_chains, rule), PASSAGE_SCHEMA),
            "aligned",
        )
        return aligned.unionByName(
            _find_missed_passages(words, regions, aligned, rule.min_words)
        )


def _find_dense_passages(
    corpus: DataFrame,
    known_passages: DataFrame,
    estimated_word_count: int,
    rule: PassageConfig,
) -> DataFrame:
    """Find passages containing any dense seed that lies outside `known_passages`."""
    min_source_words = rule.min_words - rule.max_edits(rule.min_words)
    matches = match_remaining_seeds(
        corpus,
        known_passages,
        rule.dense_seed_words,
        min_source_words,
        estimated_word_count,
    )
    with stored(
        map_groups(matches, "doc_id", partial(_build_dense_runs, rule), RUN_SCHEMA),
        "runs",
    ) as runs:
        candidate_runs = _filter_candidate_runs(
            corpus, runs.unionByName(_find_cooccurrence_runs(runs, rule)), rule
        )
        chains = materialize(
            map_groups(candidate_runs, "doc_id", _build_dense_chains, CHAIN_SCHEMA),
            "chains",
        )
    with_context = chains
    for key, side in (("doc_id", ""), ("source_id", "source_")):
        candidate_ids = materialize(
            chains.select(col(key).alias("doc_id")).distinct(), "involved"
        )
        words = map_blocks(
            semi_join_ids(corpus, candidate_ids),
            _hash_words,
            "doc_id long, words binary",
        )
        with_context = _join_context_words(
            with_context, words, key, side, 2 * rule.min_words
        )
    aligned = map_blocks(
        with_context, partial(_align_chains, rule, thorough=True), PASSAGE_SCHEMA
    )
    return materialize(aligned.distinct(), "aligned")


def _select_minimizers(rule: PassageConfig, block: pa.RecordBatch) -> Columns:
    """Select the k-mers with the minimum hash in each window of `seed_spacing` k-mers."""
    words = Words(TextBlock(block["text"], lower_case=True))
    positions, hashes = words.windows(rule.seed_words)
    row_indices = words.owners[positions]
    spacing = rule.seed_spacing
    num_windows = max(len(hashes) - spacing + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    for offset in range(1, spacing):
        np.minimum(min_hashes, hashes[offset : offset + num_windows], out=min_hashes)
    in_same_doc = row_indices[:num_windows] == row_indices[spacing - 1 :]
    is_minimizer = np.zeros(len(hashes), bool)
    for offset in range(spacing):
        shifted = slice(offset, offset + num_windows)
        is_minimizer[shifted] |= in_same_doc & (hashes[shifted] == min_hashes)
    starts = positions[is_minimizer] - words.bounds[row_indices[is_minimizer]]
    return _build_seed_columns(
        block["doc_id"], row_indices[is_minimizer], starts, hashes[is_minimizer]
    )


def _build_seed_columns(
    ids: pa.Array, row_indices: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> Columns:
    first_in_doc = np.zeros(len(hashes), bool)
    first_in_doc[
        np.unique(hashes ^ arrays.mix64(row_indices), return_index=True)[1]
    ] = True
    return {
        "seed": hashes.view(np.int64),
        "doc_id": ids.take(row_indices),
        "start": starts.astype(np.int32),
        "first_in_doc": first_in_doc,
    }


def _join_first_occurrences(
    query_seeds: DataFrame, seeds: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each query seed that occurs in multiple documents to its first occurrence in `seeds`.

    The first occurrences are materialized before the join so that Spark can split skewed seeds.
    """
    first_occurrences = (
        seeds.filter("first_in_doc")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("start", "doc_id").alias("source_start"),
            F.count("*").alias("documents"),
        )
    )
    shared_seeds = materialize(
        first_occurrences.filter("documents > 1").drop("documents"), "shared-seeds"
    )
    matches = query_seeds.join(shared_seeds, "seed")
    return matches.select(
        "doc_id", "start", "source_id", "source_start", *extra_columns
    )


def _build_sparse_chains(rule: PassageConfig, block: pa.RecordBatch) -> Columns:
    """Build candidate regions and their chains. `block` must hold all matches of its documents."""
    matches = np.stack([column.to_numpy() for column in block.columns])
    matches = matches[:, np.lexsort(matches[1::-1])]
    doc_ids, starts, source_ids, _ = matches
    has_gap = np.diff(starts, prepend=0) > rule.min_words
    bounds = arrays.run_offsets(arrays.run_start_mask(doc_ids) | has_gap)
    region_starts = np.maximum(starts[bounds[:-1]] - rule.seed_spacing + 1, 0)
    region_stops = starts[bounds[1:] - 1] + rule.seed_words + rule.seed_spacing - 1
    meets_min_length = region_stops - region_starts >= rule.min_words
    regions = np.stack([doc_ids[bounds[:-1]], region_starts, region_stops])[
        :, meets_min_length
    ]
    region_rows = [(*region, None, None, None, None) for region in regions.T.tolist()]

    is_candidate = np.repeat(meets_min_length, np.diff(bounds)) & (
        doc_ids != source_ids
    )
    runs = _merge_diagonal_matches(
        matches[:, is_candidate], rule.seed_words, rule.seed_spacing
    )
    return records_to_columns(
        [*region_rows, *_iter_chain_rows(_prune_repetitive_runs(runs, rule))],
        CHAIN_FIELDS,
    )


def _prune_repetitive_runs(runs: np.ndarray, rule: PassageConfig) -> np.ndarray:
    """Downsample redundant runs in text like "ha ha ha", where all positions match one seed."""
    return runs[
        :,
        arrays.run_start_mask(
            runs[0], runs[1], runs[2] // rule.seed_spacing, *runs[3:]
        ),
    ]


def _iter_chain_rows(runs: np.ndarray) -> Iterator[tuple]:
    run_rows = runs.T.tolist()
    for start, stop in pairwise(
        arrays.run_offsets(arrays.run_start_mask(runs[0], runs[1])).tolist()
    ):
        doc_id, source_id = run_rows[start][:2]
        for chain in _split_chains_into_pages(
            find_chains([Run(*run[2:]) for run in run_rows[start:stop]])
        ):
            first = chain[0]
            last = chain[-1]
            packed = np.array(chain, np.int32).tobytes()
            yield doc_id, first.start, last.stop, source_id, first.source_start, last.source_stop, packed


def _build_dense_runs(rule: PassageConfig, block: pa.RecordBatch) -> Columns:
    matches = np.stack([column.to_numpy() for column in block.columns])
    runs = _prune_repetitive_runs(
        _merge_diagonal_matches(matches, rule.dense_seed_words, spacing=1), rule
    )
    return dict(zip(RUN_FIELDS, runs, strict=True))


def _find_cooccurrence_runs(runs: DataFrame, rule: PassageConfig) -> DataFrame:
    """Match seeds to the first document in which they co-occur with their neighbours.

    A region of n cells has about n * n keys, most of them unique. Each cell is therefore shuffled
    as a single row with its neighbours, and its keys are generated in the task that compares them.
    """
    neighbourhoods = map_groups(
        runs, "doc_id", partial(_build_neighbourhoods, rule), NEIGHBOURHOOD_SCHEMA
    )
    with stored(neighbourhoods, "neighbourhoods") as cells:
        counts = cells.groupBy("cell").count().filter(col("count") > MAX_NEIGHBOURHOODS)
        skewed_ids = broadcast_if_small(
            materialize(counts.select("cell"), "crowded-cells")
        )
        unskewed_cells = cells.join(skewed_ids, "cell", "left_anti")
        unskewed_runs = _cell_matches_to_runs(
            map_groups(unskewed_cells, "cell", _match_in_cells, CELL_MATCH_SCHEMA), rule
        )
        if skewed_ids.isEmpty():
            return unskewed_runs
        skewed_cells = cells.join(skewed_ids, "cell", "left_semi")
        with stored(
            map_groups(
                skewed_cells,
                "doc_id",
                _build_cooccurrence_keys,
                f"{SEED_SCHEMA}, offset int",
            ),
            "keys",
        ) as keys:
            return unskewed_runs.union(
                _cell_matches_to_runs(
                    _join_first_occurrences(keys, keys, "offset"), rule
                )
            )


def _cell_matches_to_runs(matches: DataFrame, rule: PassageConfig) -> DataFrame:
    """Convert each cell match to a run covering the cell's first seed."""
    seed_starts = {
        name: col(name) + col("offset") for name in ("start", "source_start")
    }
    runs = matches.withColumns({**seed_starts, "length": lit(rule.dense_seed_words)})
    valid_runs = runs.filter("doc_id != source_id AND source_start >= 0")
    return materialize(valid_runs.select(*RUN_FIELDS).distinct(), "joint-runs")


def _build_neighbourhoods(rule: PassageConfig, block: pa.RecordBatch) -> Columns:
    """Return each cell with the IDs of the cells that follow it within `min_words`.

    The first `adjoining` neighbours also follow the cell in its source. They need no key because
    they already co-occur there, so cells with no other neighbours are omitted.
    """
    doc_ids, cell_ids, cell_starts, seed_starts, source_ids, diagonals = (
        _find_source_cells(block, rule.dense_seed_words)
    )
    next_indices = np.arange(len(doc_ids)) + 1
    position_keys = np.cumsum(arrays.run_start_mask(doc_ids)) << 32 | seed_starts
    counts = (
        np.searchsorted(position_keys, position_keys + rule.min_words) - next_indices
    )
    segment_ids = np.cumsum(arrays.run_start_mask(source_ids, diagonals))
    adjoining = np.searchsorted(segment_ids, segment_ids, side="right") - next_indices
    needs_keys = counts > adjoining
    neighbours = cell_ids[
        arrays.concat_ranges(next_indices[needs_keys], counts[needs_keys])
    ].astype(CELL_DTYPE)
    return {
        "cell": cell_ids[needs_keys].view(np.int64),
        "doc_id": doc_ids[needs_keys],
        "start": cell_starts[needs_keys],
        "offset": (seed_starts - cell_starts)[needs_keys],
        "adjoining": adjoining[needs_keys],
        "neighbours": binary_column(
            neighbours, arrays.lengths_to_offsets(counts[needs_keys])
        ),
    }


def _build_cooccurrence_keys(block: pa.RecordBatch) -> Columns:
    """For each cell and neighbour, build a key for the pair and one for the sequence they span.

    Pair keys tolerate edits between the cells; sequence keys distinguish texts of common pairs.
    """
    cell_ids, doc_ids, cell_starts, offsets, adjoining = (
        block[name].to_numpy()
        for name in ("cell", "doc_id", "start", "offset", "adjoining")
    )
    neighbours = np.frombuffer(b"".join(block["neighbours"].to_pylist()), CELL_DTYPE)
    counts = pc.binary_length(block["neighbours"]).to_numpy() // CELL_DTYPE.itemsize
    bounds = arrays.lengths_to_offsets(counts)
    rows = np.lexsort((cell_starts, cell_starts + offsets))
    sequence_hashes, key_chunks = cell_ids[rows], []
    for step in range(counts.max()):
        has_neighbour = counts[rows] > step
        rows = rows[has_neighbour]
        neighbour_ids = neighbours[bounds[rows] + step]
        sequence_hashes = arrays.mix64(sequence_hashes[has_neighbour]) + neighbour_ids
        needs_keys = adjoining[rows] <= step
        key_chunks.append((rows[needs_keys], sequence_hashes[needs_keys]))
        if step:
            key_chunks.append(
                (
                    rows[needs_keys],
                    (arrays.mix64(cell_ids[rows]) + neighbour_ids)[needs_keys],
                )
            )
    rows, keys = map(np.concatenate, zip(*key_chunks, strict=True))
    ids, doc_indices = np.unique(doc_ids[rows], return_inverse=True)
    return {
        **_build_seed_columns(pa.array(ids), doc_indices, cell_starts[rows], keys),
        "offset": offsets[rows],
    }


def _match_in_cells(block: pa.RecordBatch) -> Columns:
    """Match keys to their first occurrences. `block` must hold all neighbourhoods of its cells."""
    keys = {
        name: np.asarray(column)
        for name, column in _build_cooccurrence_keys(block).items()
    }
    order = np.lexsort((~keys["first_in_doc"], keys["doc_id"], keys["seed"]))
    bounds = arrays.run_offsets(arrays.run_start_mask(keys["seed"][order]))
    first_indices = np.repeat(order[bounds[:-1]], np.diff(bounds))
    is_duplicate = keys["doc_id"][order] != keys["doc_id"][first_indices]
    return {
        **{
            name: keys[name][order[is_duplicate]]
            for name in ("doc_id", "start", "offset")
        },
        "source_id": keys["doc_id"][first_indices[is_duplicate]],
        "source_start": keys["start"][first_indices[is_duplicate]],
    }


def _find_source_cells(block: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Find the source cells that the runs overlap, ordered by document and position.

    Returns arrays of document ID, cell ID, cell start projected onto the document, first seed
    start, source ID and diagonal.
    """
    runs = np.stack([block[name].to_numpy() for name in RUN_FIELDS])
    first_cells = runs[3] // CELL_WORDS
    counts = (runs[3] + runs[4] - width) // CELL_WORDS - first_cells + 1
    doc_ids, source_ids, starts, source_starts, _ = np.repeat(runs, counts, axis=1)
    cell_indices = arrays.concat_ranges(first_cells, counts)
    diagonals = source_starts - starts
    cell_ids = arrays.mix64(arrays.mix64(source_ids) + cell_indices.astype(np.uint64))
    cell_starts = cell_indices * CELL_WORDS - diagonals
    seed_starts = np.maximum(cell_starts, starts)
    order = np.lexsort((seed_starts, cell_starts, cell_ids, doc_ids))
    order = order[
        arrays.run_start_mask(doc_ids[order], cell_ids[order], cell_starts[order])
    ]
    order = order[np.lexsort((seed_starts[order], doc_ids[order]))]
    return [
        column[order]
        for column in (
            doc_ids,
            cell_ids,
            cell_starts,
            seed_starts,
            source_ids,
            diagonals,
        )
    ]


def _build_dense_chains(block: pa.RecordBatch) -> Columns:
    runs = np.stack([block[name].to_numpy() for name in RUN_FIELDS])
    return records_to_columns(
        _iter_chain_rows(runs[:, np.lexsort(runs[::-1])]), CHAIN_FIELDS
    )


def _filter_candidate_runs(
    corpus: DataFrame, runs: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Keep runs whose document and source contexts share enough bigrams to contain a passage."""
    word_tags = map_blocks(
        corpus, partial(_hash_words, kind=TAG_DTYPE), "doc_id long, words binary"
    )
    with stored(word_tags, "tags") as tags:
        for key, side in (("doc_id", ""), ("source_id", "source_")):
            start, prefix = col(f"{side}start"), f"near_{side}"
            runs = runs.withColumns(
                {f"{prefix}start": start, f"{prefix}stop": start + col("length")}
            )
            runs = _join_context_words(
                runs, tags, key, prefix, rule.min_words, TAG_DTYPE
            )
        with_context = runs.select(*RUN_FIELDS, "near_words", "near_source_words")
        candidate_runs = map_blocks(
            with_context,
            partial(_filter_by_shared_bigrams, rule.unchanged_kmers(2)),
            RUN_SCHEMA,
        )
        return materialize(candidate_runs, "promising")


def _filter_by_shared_bigrams(needed: int, block: pa.RecordBatch) -> Columns:
    def encode_bigrams(column: pa.Array) -> np.ndarray:
        """Return tag bigrams packed into sorted integers, with the row index in the high bits."""
        tags = np.frombuffer(b"".join(column.to_pylist()), TAG_DTYPE).astype(np.int64)
        rows = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(pc.binary_length(column).to_numpy())
        )
        return np.sort(
            (rows[1:] << 16 | tags[1:] << 8 | tags[:-1])[rows[1:] == rows[:-1]]
        )

    bigrams = encode_bigrams(block["near_words"])
    source_bigrams = encode_bigrams(block["near_source_words"])
    shared = bigrams[
        np.append(source_bigrams, -1)[np.searchsorted(source_bigrams, bigrams)]
        == bigrams
    ]
    meets_threshold = np.bincount(shared >> 16, minlength=block.num_rows) >= needed
    return {name: block[name].filter(meets_threshold) for name in RUN_FIELDS}


def _split_chains_into_pages(chains: list[list[Run]]) -> Iterator[list[Run]]:
    for chain in chains:
        subchain = chain[:1]
        for run in chain[1:]:
            if (
                max(
                    run.stop - subchain[0].start,
                    run.source_stop - subchain[0].source_start,
                )
                > PAGE_WORDS
            ):
                yield subchain
                subchain = []
            subchain.append(run)
        yield subchain


def _merge_diagonal_matches(
    matches: np.ndarray, width: int, spacing: int
) -> np.ndarray:
    """Merge matches at most `spacing` apart on the same diagonal into runs of up to half a page.

    The input rows are document ID, start, source ID and source start. The output rows are document
    ID, source ID, start, source start and length, with runs sorted by those fields in that order.
    """
    order = np.lexsort((matches[1], matches[3] - matches[1], matches[2], matches[0]))
    doc_ids, starts, source_ids, source_starts = matches[:, order]
    is_group_start = arrays.run_start_mask(
        doc_ids, source_ids, source_starts - starts, starts // (PAGE_WORDS // 2)
    )
    bounds = arrays.run_offsets(is_group_start | (np.diff(starts, prepend=0) > spacing))
    first = bounds[:-1]
    lengths = starts[bounds[1:] - 1] + width - starts[first]
    runs = np.stack(
        [
            doc_ids[first],
            source_ids[first],
            starts[first],
            source_starts[first],
            lengths,
        ]
    )
    return runs[:, np.lexsort(runs[::-1])]


def _hash_words(block: pa.RecordBatch, kind: np.dtype = WORD_DTYPE) -> Columns:
    words = Words(TextBlock(block["text"], lower_case=True))
    hashes = binary_column(words.hashes.astype(kind), words.bounds)
    return {"doc_id": block["doc_id"], "words": hashes}


def _join_context_words(
    chains: DataFrame,
    words: DataFrame,
    key: str,
    side: str,
    margin: int,
    kind: np.dtype = WORD_DTYPE,
) -> DataFrame:
    """Join one side's context words to each chain and move its `start` to the context start."""
    last_page = floor(F.length("words") / (kind.itemsize * PAGE_WORDS))
    page_words = _slice_words(
        "words", col("page") * PAGE_WORDS, 2 * (PAGE_WORDS + margin), kind
    )
    pages = words.withColumn("page", explode(sequence(lit(0), last_page))).select(
        col("doc_id").alias(key), "page", page_words.alias("paged")
    )
    start = greatest(col(f"{side}start") - margin, lit(0))
    context = _slice_words(
        "paged", start % PAGE_WORDS, col(f"{side}stop") + margin - start, kind
    )
    joined = chains.withColumn("page", floor(start / PAGE_WORDS)).join(
        pages, [key, "page"]
    )
    return joined.withColumns({f"{side}words": context, f"{side}start": start}).drop(
        "page", "paged"
    )


def _slice_words(
    words: str, start: Column, count: Column | int, kind: np.dtype
) -> Column:
    return substring(words, kind.itemsize * start + 1, kind.itemsize * count)


def _align_chains(
    rule: PassageConfig, block: pa.RecordBatch, thorough: bool = False
) -> Columns:
    passages = []
    for row in block.to_pylist():
        offset = row["start"]
        source_offset = row["source_start"]
        runs = np.frombuffer(row["runs"], np.int32).reshape(-1, 3) - (
            offset,
            source_offset,
            0,
        )
        words = np.frombuffer(row["words"], WORD_DTYPE).tolist()
        source = np.frombuffer(row["source_words"], WORD_DTYPE).tolist()
        chain = [Run(*run) for run in runs.tolist()]
        # A seed position inferred from a cell match may be past the end of the source.
        chain = [run for run in chain if run.source_stop <= len(source)]
        accepted = (
            list(filter(rule.accepts, align_chain(chain, words, source)))
            if chain
            else []
        )
        for run in chain if thorough else ():
            if not any(
                0 <= run.start - alignment.start <= alignment.length - run.length
                for alignment in accepted
            ):
                accepted += _find_best_alignment(run, words, source, rule)
        for alignment in accepted:
            absolute_alignment = alignment._replace(
                start=offset + alignment.start,
                source_start=source_offset + alignment.source_start,
            )
            passages.append((row["doc_id"], row["source_id"], *absolute_alignment))
    return records_to_columns(passages, ("doc_id", "source_id", *Alignment._fields))


def _find_best_alignment(
    run: Run, words: list[int], source: list[int], rule: PassageConfig
) -> list[Alignment]:
    """Return the accepted alignment through `run`, if any, that maximizes matches minus edits.

    Chain alignment can stop at a cluster of edits even if the passage is within its edit budget.
    """
    # An edit changes at most two bigrams, so the shared bigram count bounds the passage length.
    num_shared = sum(map(set(pairwise(source)).__contains__, pairwise(words)))
    lengths = range(2 * rule.min_words, 0, -1)
    max_length = next(
        length
        for length in lengths
        if length - 1 - 2 * rule.max_edits(length) <= num_shared
    )
    alignments = alignments_through(run, words, source, rule.max_edits(max_length))
    return sorted(
        filter(rule.accepts, alignments), key=lambda a: 2 * a.edits - a.length
    )[:1]


def _find_missed_passages(
    words: DataFrame, regions: DataFrame, aligned: DataFrame, width: int
) -> DataFrame:
    """Find exact duplicates in candidate regions that the aligned passages do not fully cover."""
    aligned_spans = aligned.select(
        "doc_id", "start", col("start") + col("length"), "edits"
    )
    spans = regions.select(
        "doc_id", "start", "stop", lit(UNALIGNED).alias("edits")
    ).union(aligned_spans)
    spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop", "edits")).alias("spans")
    )
    schema = f"{SEED_SCHEMA}, has_word_left boolean"
    windows = map_blocks(
        words.join(spans, "doc_id"), partial(_hash_windows, width), schema
    )
    with stored(windows, "windows") as seeds:
        matches = _join_first_occurrences(seeds.filter("has_word_left"), seeds)
        return materialize(
            map_groups(
                matches, "doc_id", partial(_merge_exact_matches, width), PASSAGE_SCHEMA
            ),
            "missed",
        )


def _hash_windows(width: int, block: pa.RecordBatch) -> Columns:
    """Hash the sliding windows in candidate regions.

    Windows inside an exact duplicate passage are skipped because its source also contains them.
    """
    words = np.frombuffer(b"".join(block["words"].to_pylist()), WORD_DTYPE)
    bounds = arrays.lengths_to_offsets(
        pc.binary_length(block["words"]).to_numpy() // WORD_DTYPE.itemsize
    )
    starts, stops, edits = (
        field.to_numpy() for field in block["spans"].flatten().flatten()
    )
    span_rows = np.repeat(np.arange(block.num_rows), block["spans"].value_lengths())
    starts, stops = bounds[span_rows] + starts, np.minimum(
        bounds[span_rows] + stops, bounds[span_rows + 1]
    )

    def mark_window_starts(span_mask: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of positions where a window of `length` words fits in a selected span."""
        span_mask = span_mask & (stops - starts >= length)
        return arrays.coverage_mask(
            starts[span_mask], stops[span_mask] - length + 1, len(words)
        )

    row_indices = arrays.offsets_to_row_indices(bounds)
    positions, hashes = arrays.window_hashes(words, row_indices, width)
    is_candidate = (
        mark_window_starts(edits == UNALIGNED, width)
        & ~mark_window_starts(edits == 0, width)
    )[positions]
    positions, row_indices = (
        positions[is_candidate],
        row_indices[positions[is_candidate]],
    )
    uncovered_cumsum = arrays.lengths_to_offsets(
        ~mark_window_starts(edits != UNALIGNED, 1)
    )
    columns = _build_seed_columns(
        block["doc_id"],
        row_indices,
        positions - bounds[row_indices],
        hashes[is_candidate],
    )
    return {
        **columns,
        "has_word_left": uncovered_cumsum[positions + width]
        > uncovered_cumsum[positions],
    }


def _merge_exact_matches(width: int, block: pa.RecordBatch) -> Columns:
    matches = np.stack([column.to_numpy() for column in block.columns])
    runs = _merge_diagonal_matches(
        matches[:, matches[0] != matches[2]], width, spacing=1
    )
    names = (
        "doc_id",
        "source_id",
        "start",
        "source_start",
        "length",
        "source_length",
        "edits",
    )
    return dict(zip(names, [*runs, runs[4], np.zeros_like(runs[4])], strict=True))


def _group_passages_by_document(corpus: DataFrame, rule: PassageConfig) -> DataFrame:
    """Materialize a sorted array of passages for each document that has any.

    Array size is bounded because a document has fewer passages than words.
    """
    sorted_passages = sort_array(collect_set(struct(*PASSAGE_FIELDS))).alias("passages")
    return materialize(
        _find_passages(corpus, rule).groupBy("doc_id").agg(sorted_passages), "passages"
    )


def _remove_passages(corpus: DataFrame, passages: DataFrame) -> DataFrame:
    passages_type = passages.schema["passages"].dataType.simpleString()
    schema = f"doc_id long, text string, n_removed_words long, passages {passages_type}"
    return map_blocks(
        semi_join_ids(corpus, passages).join(passages, "doc_id"),
        _remove_block_passages,
        schema,
    )


def _remove_block_passages(block: pa.RecordBatch) -> Columns:
    """Remove each passage and its trailing whitespace (leading whitespace if it ends the text)."""
    texts = TextBlock(block["text"])
    words = Words(texts)
    passages = block["passages"].flatten()
    rows = np.repeat(np.arange(block.num_rows), block["passages"].value_lengths())
    starts = words.bounds[rows] + passages.field("start").to_numpy()
    is_removed = arrays.coverage_mask(
        starts, starts + passages.field("length").to_numpy(), len(words)
    )
    segments: list[list[bytes]] = [[] for _ in range(block.num_rows)]
    for start, stop in pairwise(
        arrays.run_offsets(arrays.run_start_mask(words.owners, is_removed))
    ):
        row = words.owners[start]
        at_start = start == words.bounds[row]
        at_end = stop == words.bounds[row + 1]
        if not is_removed[start]:
            byte_start = texts.bounds[row] if at_start else words.starts[start]
            byte_stop = texts.bounds[row + 1] - 1 if at_end else words.starts[stop]
            segments[row].append(texts.data[byte_start:byte_stop])
        elif at_end and segments[row]:
            segments[row][-1] = segments[row][-1].rstrip()
    return {
        "doc_id": block["doc_id"],
        "text": [
            b"".join(doc_segments).decode(errors="replace") for doc_segments in segments
        ],
        "n_removed_words": arrays.row_sums(is_removed, words.bounds),
        "passages": block["passages"],
    }
