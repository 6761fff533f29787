"""Tests for word hashing, batching, grouping, ID deduplication, connected components and calibration."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm.components import connected_components
from farelake.llm.identity import deduplicate_by_id
from farelake.llm.logistic import Calibration, fit_calibration, sigmoid
from farelake.llm.tasks import BLOCK_BYTES, iter_blocks, map_groups
from farelake.llm.text import TextBlock, Words
from farelake.runtime.frames import create_small_df
from farelake.runtime.session import setting
from tests.llm.corpora import add_conflicting_columns, split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\té\x00", max_size=90), min_size=1, max_size=6
)


@given(TEXTS)
def test_words_match_regex_split_and_map_one_to_one_to_hashes(texts):
    words = Words(TextBlock(pa.array(texts, pa.string())))
    expected_words = [word.encode() for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected_words
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected_words, words.hashes, strict=True))
    assert len(pairs) == len(set(expected_words)) == len(set(words.hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        ("a" * i + "b").ljust(size, "a") for size in (9, 32, 40) for i in range(size)
    ]
    assert len(set(Words(TextBlock(pa.array(variants))).hashes)) == len(variants)


def test_iter_blocks_limits_block_size_and_preserves_rows():
    texts = ["x" * (BLOCK_BYTES // 3)] * 7 + ["y" * 3 * BLOCK_BYTES, None, "z"]
    blocks = [
        block["text"].to_pylist()
        for block in iter_blocks([pa.record_batch({"text": texts})])
    ]
    assert sum(blocks, []) == texts
    assert all(
        sum(len(text or "") for text in block[:-1]) <= BLOCK_BYTES for block in blocks
    )


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(block):
        keys, counts = np.unique(block["key"], return_counts=True)
        return {"key": keys, "rows": counts}

    df = spark.range(1000).selectExpr("bigint(sqrt(id)) AS key")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = map_groups(df, "key", count_by_key, "key long, rows long").collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(tuple, df.groupBy("key").count().collect())
    )


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "lost"),
        (3, "c"),
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )
    deduped_df = deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_connected_components_on_shuffled_path_star_and_self_loop(spark):
    path = list(range(100, 200))
    Random(1).shuffle(path)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9, leaf) for leaf in range(-3, 9)),
        (50, 50),
    ]
    actual = dict(
        connected_components(
            create_small_df(spark, edges * 2, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(101, 200), 100) | dict.fromkeys(
        range(-2, 10), -3
    )


def test_calibration_recovers_coefficients_and_requires_both_classes():
    scores = np.linspace(-3, 3, 61)
    positives = np.rint(1000 * sigmoid(2.5 * scores - 1))
    calibration = fit_calibration(scores, positives, 1000 - positives)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2.5, -1), abs=0.02
    )
    assert fit_calibration(scores, np.ones(61), np.zeros(61)) == Calibration()
