from itertools import combinations
from random import Random

import numpy as np
import pytest

from farelake.llm import set_sketch
from farelake.llm.arrays import mix64
from farelake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from farelake.llm.queries import near_duplicates
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column,
    replace_words,
)


def brute_force_duplicate_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = corpora.split_lowercase_words(text)
        shingles[doc_id] = (
            set(corpora.make_ngrams(words, min(shingle_size, len(words))))
            if words
            else set()
        )
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 5 * min_size >= 4 * max_size and group_ids[a] != group_ids[b]:
            intersection_size = len(shingles[a] & shingles[b])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                min_id, max_id = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }


def collect_tuples_by_id(groups_df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(groups_df).items()}


def sketch(start, stop):
    return set_sketch.sketch_sets(
        mix64(np.arange(start, stop)), np.array([0, stop - start])
    )


def test_sketch_merge_and_cardinality_estimate():
    assert (
        set_sketch.merge(sketch(0, 700), sketch(300, 1000)) == sketch(0, 1000)
    ).all()
    assert (set_sketch.merge(sketch(0, 0), sketch(0, 9)) == sketch(0, 9)).all()
    for size in (1, 50, 100_000):
        assert set_sketch.estimate_sizes(sketch(0, size))[0] == pytest.approx(
            size, rel=0.25
        )


@pytest.mark.parametrize(
    ("size", "shift"), [(9, 1), (900, 0), (900, 100), (900, 300), (900, 900)]
)
def test_jaccard_estimate_is_unbiased_and_as_precise_as_minhash(size, shift):
    true_jaccard = (size - shift) / (size + shift)
    starts = range(0, 200_000, 2000)
    left = np.vstack([sketch(start, start + size) for start in starts])
    right = np.vstack([sketch(start + shift, start + shift + size) for start in starts])
    estimates = set_sketch.estimate_similarity(
        left, right, *np.full((2, len(starts)), size)
    )
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
        and estimates.std() < 0.035
    )


def test_near_duplicates_report_matches_brute_force(spark, usual_data):
    expected = brute_force_duplicate_groups(
        read_column(usual_data, "documents", "text"), 2
    )
    assert collect_tuples_by_id(near_duplicates(spark, usual_data)) == expected


def test_similarity_threshold_transitive_matches_and_edge_case_texts(spark):
    words = prose(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f",
        "a b c d e",
        "b c d e",
        "x y",
        "y x",
    ]
    texts += [
        " ".join(words[start : start + 91]) for start in (30, 0, 50, 10, 40, 20, 61)
    ]
    texts += [prose(2, 200_000), replace_words(prose(2, 200_000), 50)]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 2)
    assert [expected[doc_id][2] for doc_id in (16, 18, 19, 23, 24, 28, 30)] == [
        3,
        17,
        19,
        22,
        22,
        28,
        29,
    ]
    assert (
        collect_tuples_by_id(near_duplicate_groups(make_documents_df(spark, texts), 2))
        == expected
    )


@pytest.mark.parametrize("part_documents", [9, 256])
def test_finds_all_duplicates_among_many_near_threshold_candidates(
    spark, part_documents
):
    """Most pairs share buckets but fall just below the threshold, including bucket leader pairs."""
    rng = Random(5)
    base_words = prose(3, 60).split()
    texts = []
    for cluster_id in range(50):
        words = list(base_words)
        for i in rng.sample(range(60), 5):
            words[i] = f"family{cluster_id}at{i}"
        for _ in range(3):
            words[rng.randrange(60)] = f"own{len(texts)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 2)
    assert 30 < sum(row[3] for row in expected.values()) <= 50
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), 2, part_documents=part_documents
    )
    assert collect_tuples_by_id(groups_df) == expected


def test_deduplicates_large_group_and_preserves_columns(spark):
    duplicates = [replace_words(prose(1, 300), 200, seed % 500) for seed in range(1500)]
    docs_df = corpora.add_conflicting_columns(
        make_documents_df(spark, [None, "", prose(2, 40), *duplicates])
    )
    assert collect_by_id(drop_near_duplicates(docs_df.union(docs_df))) == collect_by_id(
        docs_df.filter("doc_id <= 3")
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
