import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm.decontamination import (
    find_overlaps,
    longest_matches,
    remove_contaminated,
)
from farelake.llm.queries import benchmark_contamination
from farelake.llm.suffix_array import SuffixArray
from farelake.runtime.frames import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column,
    make_ngrams,
)


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def split_normalized_words(text):
    lowercased = (text or "").translate(corpora.LOWER_CASE)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlaps(texts, items, ngram_size=10):
    """Return each document's word count, matched word count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_normalized_words(text):
            for ngram in make_ngrams(words, min(ngram_size, len(words))):
                ngram_index[ngram].add(str(item_id))
    ngram_lengths = {len(ngram) for ngram in ngram_index}
    overlaps = {}
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        matched_positions = set()
        item_ids = set()
        for n in ngram_lengths:
            for start, ngram in enumerate(make_ngrams(words, n)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + n))
                    item_ids |= ngram_index[ngram]
        overlaps[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(item_ids - {"None"}),
        )
    return overlaps


def summary(overlaps_df):
    return {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in collect_by_id(overlaps_df).items()
    }


def generate_short_text(seed, max_words):
    rng = Random(seed)
    return " ".join(rng.choices("abc", k=rng.randint(0, max_words)))


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols.append(-1)
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


def test_contamination_report_matches_brute_force(spark, usual_data):
    items = read_column(usual_data, "benchmark", "text").items()
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in brute_force_overlaps(
            read_column(usual_data, "documents", "text"), items
        ).items()
    }
    actual = collect_by_id(benchmark_contamination(spark, usual_data))
    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == expected
    assert any(row.contaminated for row in actual.values())


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_find_overlaps_handles_repetitive_and_edge_case_texts_at_any_block_size(
    spark, block_bytes
):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_short_text(seed, 80) for seed in range(60))]
        )
    )
    items = [(i, generate_short_text(100 + i, 14) + " b c a") for i in range(12)]
    items += [
        *enumerate(EDGE_CASE_TEXTS, 20),
        (None, "c c c c c"),
        (3, "b-B,b_b b"),
        items[0],
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), 5, block_bytes
    )
    assert summary(overlaps_df) == brute_force_overlaps(texts, items, 5)


def test_reports_full_match_span_at_end_of_long_document(spark):
    item = prose(1, 3000)
    nine_words, ten_words = (" ".join(item.split()[5 : 5 + count]) for count in (9, 10))
    docs_df = make_documents_df(
        spark,
        [
            f"{prose(2, 600_000)} {item.replace('k', 'K')}",
            nine_words,
            f"so, {ten_words}",
        ],
    )
    actual = collect_by_id(
        find_overlaps(docs_df, make_benchmark_df(spark, [(7, item)]))
    )
    assert [list(map(tuple, actual[doc_id].matches)) for doc_id in range(3)] == [
        [(600_000, 3000)],
        [],
        [(1, 10)],
    ]


def test_longest_matches_equal_brute_force(spark):
    texts = [generate_short_text(seed, 40) for seed in range(12)]
    items = [(i, generate_short_text(50 + i, 25) + " unseen a") for i in range(6)]
    corpus_ngrams = {
        ngram
        for text in texts
        for length in range(1, 41)
        for ngram in make_ngrams(text.split(), length)
    }
    expected = set()
    for item_id, text in items:
        words, max_end = text.split(), 0
        for start in range(len(words)):
            length = sum(
                tuple(words[start:stop]) in corpus_ngrams
                for stop in range(start + 1, len(words) + 1)
            )
            if length and start + length > max_end:
                expected.add((item_id, start, length))
                max_end = start + length
    actual = longest_matches(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    ).collect()
    assert {
        (int(row.item_id), row.item_start, row.length) for row in actual
    } == expected
    for row in actual:
        matched_words = items[int(row.item_id)][1].split()[row.item_start :][
            : row.length
        ]
        assert texts[row.doc_id].split()[row.doc_start :][: row.length] == matched_words


def test_remove_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = corpora.add_conflicting_columns(
        make_documents_df(spark, [None, "the secret answer", "clean"])
    )
    clean_df = remove_contaminated(
        docs_df.union(docs_df), make_benchmark_df(spark, [(1, "Secret answer!")])
    )
    assert collect_by_id(clean_df) == collect_by_id(docs_df.filter("doc_id != 1"))


def test_empty_tables(spark):
    overlaps_df = find_overlaps(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert summary(overlaps_df) == {0: (2, 0, [])}
    assert remove_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
