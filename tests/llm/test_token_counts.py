import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.segment_tree import TokenTree, compute_leaf_counts, build_node_sums
from farelake.llm.token_counts import apply_edits, build_trees
from farelake.llm.tokens import encoder_for, vocabulary_path
from farelake.runtime.frames import create_small_df
from farelake.runtime.scratch import materialize
from farelake.runtime.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    add_conflicting_columns,
)
from tests.llm.test_packing import TRICKY_TEXT, ids_of

REPLACEMENT = st.tuples(TRICKY_TEXT, st.sampled_from([0, 1, 1, 80])).map(
    lambda p: p[0] * p[1]
)
EDITS = st.lists(
    st.tuples(st.integers(0, 900), st.integers(0, 300), REPLACEMENT), max_size=6
)


def make_edit_log_df(spark, rows):
    schema = "doc_id long, edit_id long, start long, length long, replacement string"
    return create_small_df(spark, rows, schema)


def build_token_tree(text):
    encoder = encoder_for(vocabulary_path())
    return TokenTree(
        encoder,
        text,
        build_node_sums(next(compute_leaf_counts(encoder, pa.array([text])))).tobytes(),
    )


@settings(max_examples=300, deadline=None)
@given(TRICKY_TEXT, EDITS)
def test_incremental_token_count_matches_full_tokenization(fragment, edits):
    text = fragment * 25
    tree = build_token_tree(text)
    for start, length, replacement in edits:
        tree.replace(start, length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text(), tree.n_tokens) == (text, len(ids_of(text)))


def test_edits_at_every_leaf_boundary():
    text = "to get her  it's \n\n on, a " * 12
    for start in range(len(text) + 1):
        for length, replacement in ((1, ""), (0, " "), (0, "s"), (2, "'")):
            tree = build_token_tree(text)
            tree.replace(start, length, replacement)
            assert tree.n_tokens == len(
                ids_of(text[:start] + replacement + text[start + length :])
            )


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    text = prose(1, 150_000)
    trees_df = build_trees(make_documents_df(spark, [text]))
    row = apply_edits(
        trees_df, make_edit_log_df(spark, [(0, 1, 777_777, 5, "new")])
    ).first()
    assert row.n_tokens == len(ids_of(text[:777_777] + "new" + text[777_782:]))
    assert row.n_tokens_before == len(ids_of(text)) and row.reencoded_chars < 600


def test_materialized_trees_support_successive_edit_logs(spark):
    docs_df = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    first_log = [
        (3, 2, 0, 0, "b"),
        (3, 1, 0, 1, "a"),
        (3, 2, 0, 0, "b"),
        (3, 3, 99, 99, " end"),
        (3, 4, -5, -5, None),
        (1, None, None, None, "from nothing"),
        (None, 1, 0, 0, "lost"),
        (99, 1, 0, 0, "lost"),
        *((6, edit_id, 0, 3, "") for edit_id in range(399)),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        edited_df = apply_edits(
            build_trees(docs_df.union(docs_df)), make_edit_log_df(spark, first_log)
        )
        edited_df = materialize(edited_df, "trees")
    actual = collect_by_id(
        apply_edits(edited_df, make_edit_log_df(spark, [(5, 1, 1, 4998, "")]))
    )
    expected = dict(enumerate(EDGE_CASE_TEXTS)) | {
        1: "from nothing",
        3: "bbane end",
        5: "xx",
        6: "ha ",
    }
    assert {doc_id: (row.text, row.n_tokens) for doc_id, row in actual.items()} == {
        doc_id: (text, len(ids_of(text))) for doc_id, text in expected.items()
    }


def test_empty_tables(spark):
    empty_trees_df = build_trees(make_documents_df(spark, []))
    assert apply_edits(
        empty_trees_df, make_edit_log_df(spark, [(1, 1, 0, 0, "")])
    ).isEmpty()
    row = apply_edits(
        build_trees(make_documents_df(spark, ["two words"])),
        make_edit_log_df(spark, []),
    ).first()
    assert (row.n_tokens, row.n_edits, row.reencoded_chars) == (2, 0, 0)
