"""Exact token counts, updated incrementally without re-tokenizing whole documents.

`build_trees` tokenizes a corpus once and stores a segment tree with each text. `apply_edits` takes
that table and an edit log, re-encodes only the affected segments, and returns a table that can be
passed back in with the next edit log.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from farelake.llm.identity import deduplicate_by_id
from farelake.llm.segment_tree import TokenTree, compute_leaf_counts, build_node_sums
from farelake.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    records_to_columns,
    map_blocks,
    map_partitions,
)
from farelake.llm.tokens import encoder_for, vocabulary_path

TREE_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
EDITED_TREE_SCHEMA = (
    f"{TREE_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long"
)


def build_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `text`, `tree` and `n_tokens` per document, excluding special tokens.

    Null text has zero tokens. See `identity.deduplicate_by_id` for how document ids are handled.
    """
    corpus = deduplicate_by_id(docs.select("doc_id", "text"))
    return map_blocks(
        corpus,
        partial(_build_block_trees, vocabulary_path(tokenizer_path)),
        TREE_SCHEMA,
    )


def apply_edits(
    trees: DataFrame, edits: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the trees and add `n_tokens_before`, `n_edits` and `reencoded_chars`.

    Each edit replaces `length` characters of document `doc_id` with `replacement`. `start` is a
    zero-based offset into the text after all edits with a smaller `edit_id`. Ties are broken by
    the remaining columns, and duplicate edits are all applied. Ranges are clipped to the text.
    Null numbers are treated as 0 and null text as empty. Edits to unknown documents are ignored.

    Edits are sorted after their document's row and streamed through the task, so there is no
    limit on the number of edits per document.
    """
    edit_log = edits.filter(col("doc_id").isNotNull()).select(
        *(col(name).cast("long") for name in ("doc_id", "edit_id", "start", "length")),
        coalesce("replacement", lit("")).alias("text"),
    )
    rows = trees.select("doc_id", "text", "tree").unionByName(edit_log.fillna(0), True)
    sort_keys = ("doc_id", col("tree").isNull(), "edit_id", "start", "length", "text")
    sorted_rows = rows.repartition("doc_id").sortWithinPartitions(*sort_keys)
    return map_partitions(
        sorted_rows,
        partial(_apply_partition_edits, vocabulary_path(tokenizer_path)),
        EDITED_TREE_SCHEMA,
    )


def _build_block_trees(path: str, block: pa.RecordBatch) -> Columns:
    trees = [
        build_node_sums(leaves)
        for leaves in compute_leaf_counts(encoder_for(path), block["text"])
    ]
    return {
        "doc_id": block["doc_id"],
        "text": block["text"],
        "tree": [node_sums.tobytes() for node_sums in trees],
        "n_tokens": [node_sums[1, 1] for node_sums in trees],
    }


def _apply_partition_edits(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    column_names = [column.split()[0] for column in EDITED_TREE_SCHEMA.split(",")]
    records = []
    buffered_size = 0
    rows = (row for block in iter_blocks(batches) for row in block.to_pylist())
    for doc_id, doc_rows in groupby(rows, itemgetter("doc_id")):
        document = next(doc_rows)
        if document["tree"] is None:
            continue
        tree = TokenTree(encoder_for(path), document["text"] or "", document["tree"])
        n_tokens_before, n_edits = tree.n_tokens, 0
        for edit in (row for row in doc_rows if row["tree"] is None):
            tree.replace(edit["start"], edit["length"], edit["text"])
            n_edits += 1
        text = tree.text() if n_edits else document["text"]
        node_sums = tree.sums()
        records.append(
            (
                doc_id,
                text,
                node_sums,
                tree.n_tokens,
                n_tokens_before,
                n_edits,
                tree.reencoded_chars,
            )
        )
        if (
            buffered_size := buffered_size + len(text or "") + len(node_sums)
        ) > BLOCK_BYTES:
            yield records_to_columns(records, column_names)
            records, buffered_size = [], 0
    yield records_to_columns(records, column_names)
