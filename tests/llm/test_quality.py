"""Tests for the quality rules and the co-trained classifier."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit, when

from farelake.llm.arrays import offsets_to_row_indices
from farelake.llm.classifier import labelled_sample, train_classifiers
from farelake.llm.cotraining import CoTrainingConfig, co_train, score_documents
from farelake.llm.features import Keywords, Ngrams
from farelake.llm.quality_rules import drop_rejected, score_quality, train_quality_model
from farelake.llm.queries import co_trained_quality, quality_verdicts
from farelake.llm.tables import read_documents, read_labels
from farelake.llm.text_measures import compute_text_metrics
from farelake.runtime.frames import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    junk,
    prose,
    read_column,
    rude,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXTS = st.lists(st.none() | st.text("a#é  \n\r", max_size=120), min_size=1, max_size=4)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = corpora.make_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_holdout_scores_and_labels(scores, data_dir, label_column, score_column):
    """Return probabilities and labels for the holdout set (document IDs divisible by three)."""
    labels = read_column(data_dir, "labels", label_column)
    doc_ids = [doc_id for doc_id in labels if doc_id % 3 == 0]
    return np.array([scores[doc_id][score_column] for doc_id in doc_ids]), np.array(
        [labels[doc_id] for doc_id in doc_ids]
    )


@given(TEXTS)
def test_text_metrics_match_brute_force(texts):
    metrics = compute_text_metrics(pa.array(texts, pa.string()))
    assert list(zip(*(metrics[name] for name in METRIC_COLUMNS), strict=True)) == [
        *map(brute_force, texts)
    ]


@given(TEXTS, st.sampled_from([Ngrams(), Keywords()]))
def test_features_do_not_depend_on_neighbouring_rows(texts, view):
    def get_first_row_features(batch_texts):
        bags = view.bags(pa.record_batch({"text": pa.array(batch_texts, pa.string())}))
        return [bag.buckets[: bag.bounds[1]].tolist() for bag in bags]

    assert get_first_row_features(texts) == get_first_row_features(texts[:1])


@given(TEXTS, st.integers(1, 9))
def test_ngram_features_do_not_depend_on_chunk_size(texts, chunk_size):
    def extract_features():
        bags = Ngrams().bags(pa.record_batch({"text": pa.array(texts, pa.string())}))
        return sorted(
            entry
            for bag in bags
            for entry in zip(offsets_to_row_indices(bag.bounds), bag.buckets)
        )

    expected = extract_features()
    with patch("farelake.llm.features.CHARACTERS_AT_ONCE", chunk_size):
        assert extract_features() == expected


@given(TEXTS, st.integers(1, 9))
def test_keyword_features_do_not_depend_on_chunk_size(texts, chunk_size):
    def extract_features():
        (bag,) = Keywords().bags(
            pa.record_batch({"text": pa.array(texts, pa.string())})
        )
        return bag.buckets.tolist(), bag.bounds.tolist()

    expected = extract_features()
    with patch("farelake.llm.features.WORDS_AT_ONCE", chunk_size):
        assert extract_features() == expected


def test_quality_report_computes_metrics_for_every_document(spark, small_data):
    actual = collect_by_id(quality_verdicts(spark, small_data))
    texts = read_column(small_data, "documents", "text")
    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == {
        doc_id: brute_force(text) for doc_id, text in texts.items()
    }
    for row in actual.values():
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)
        assert row.is_toxic == (row.toxic_probability >= 0.8)


def test_classifier_is_accurate_and_calibrated_on_holdout_set(spark, usual_data):
    data_dir = str(Path(usual_data).with_name("sf0.1"))
    docs_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 3 != 0"), also=["toxic"]
    )
    scores = collect_by_id(score_quality(docs_df, model))
    for label in ("quality", "toxic"):
        y_prob, y_true = get_holdout_scores_and_labels(
            scores, data_dir, label, f"{label}_probability"
        )
        assert np.mean((y_prob >= 0.5) == y_true) > 0.96
        assert abs(y_prob.mean() - y_true.mean()) < 0.02
        assert np.mean((y_prob - y_true) ** 2) < y_true.var() / 2


def test_base_rule_thresholds_apply_without_labels(spark):
    repetitive_text = f"{prose(1, 9)} {prose(2, 41)} {prose(1, 9)}"
    texts = [
        prose(1, 19),
        prose(1, 20),
        repetitive_text,
        f"{repetitive_text} sixty",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    actual = collect_by_id(
        score_quality(docs_df, train_quality_model(docs_df, make_labels_df(spark, [])))
    )
    assert {doc_id for doc_id, row in actual.items() if row.kept} == {1, 3}
    assert [actual[doc_id][1:6] for doc_id in range(len(texts))] == [
        *map(brute_force, texts)
    ]
    assert {row.quality_probability for row in actual.values()} == {0.5}


def test_drop_rejected_scores_full_text_and_preserves_columns_and_duplicates(spark):
    texts = [(junk if seed % 2 else prose)(seed, 60) for seed in range(80)]
    texts += [prose(100, 300_000), f"{prose(101, 2000)} {junk(102, 100_000)}", None]
    docs_df = corpora.add_conflicting_columns(make_documents_df(spark, texts))
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] + [
        (None, 1),
        (61, None),
        (999, 0),
    ]
    filtered_df = drop_rejected(
        docs_df.union(docs_df),
        train_quality_model(docs_df, make_labels_df(spark, label_rows)),
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == dict.fromkeys(
        range(0, 81, 2), 2
    )


def test_drops_toxic_texts_with_unseen_suffixes(spark):
    texts = [(prose if seed % 4 else rude)(seed, 60) for seed in range(400)]
    docs_df = make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS])
    rows = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels_df = create_small_df(spark, rows, "doc_id long, quality int, toxic int")
    model = train_quality_model(docs_df, labels_df, also=["toxic"])
    actual = collect_by_id(score_quality(docs_df, model))
    assert {doc_id for doc_id, row in actual.items() if row.is_toxic} == set(
        range(0, 400, 4)
    )
    assert all(actual[doc_id].kept for doc_id in range(400))
    assert set(collect_by_id(drop_rejected(docs_df, model))) == {
        doc_id for doc_id in range(400) if doc_id % 4
    }


@pytest.mark.parametrize("toxic", [None, 0])
def test_flags_nothing_without_toxic_examples(spark, toxic):
    docs_df = make_documents_df(spark, [rude(seed, 60) for seed in range(20)])
    rows = [(doc_id, 1, toxic) for doc_id in range(10)]
    labels_df = create_small_df(spark, rows, "doc_id long, quality int, toxic int")
    assert (
        drop_rejected(
            docs_df, train_quality_model(docs_df, labels_df, ["toxic"])
        ).count()
        == 20
    )


def test_sample_respects_max_rows_and_excludes_invalid_or_conflicting_labels(spark):
    rows = [(0, 1), (0, 0), (1, 1), (1, 1), (2, 7), (3, None), (4, 0), (5, 0), (77, 1)]
    docs_df = make_documents_df(spark, ["text"] * 6)
    assert set(
        collect_by_id(
            labelled_sample(docs_df, make_labels_df(spark, rows), ["quality"])
        )
    ) == {1, 4, 5}
    assert (
        labelled_sample(
            docs_df, make_labels_df(spark, rows), ["quality"], max_rows=2
        ).count()
        == 2
    )


def test_co_training_is_accurate_on_holdout_set(spark, usual_data):
    docs_df = read_documents(spark, usual_data)
    labels_df = read_labels(spark, usual_data).filter("doc_id % 3 != 0")
    model = co_train(
        docs_df, labels_df, schedule=CoTrainingConfig(labels_per_round=100)
    )
    assert len(model.received) == 2 and all(
        0 < n <= 102 for n in model.received[1].values()
    )
    scores = collect_by_id(score_documents(docs_df, model))
    y_prob, y_true = get_holdout_scores_and_labels(
        scores, usual_data, "quality", "quality_probability"
    )
    assert len(scores) == docs_df.count() and np.mean((y_prob >= 0.5) == y_true) > 0.97


def test_content_view_learns_unseen_spam_from_metadata_pseudo_labels(spark):
    """The last 30 documents use vocabulary absent from the labelled set but share its spam source."""
    texts = [(junk if seed % 2 else prose)(seed, 50) for seed in range(120)]
    texts += [" ".join(f"QX{seed}{i}ZQZQ###" for i in range(50)) for seed in range(30)]
    is_spam = (col("doc_id") % 2 == 1) | (col("doc_id") >= 120)
    docs_df = make_documents_df(spark, texts).withColumn(
        "source", when(is_spam, "spam.example")
    )
    labels_df = make_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    )

    def compute_mean_content_probability(rounds):
        model = co_train(
            docs_df,
            labels_df,
            ["source"],
            CoTrainingConfig(rounds=rounds, confidence=0.8),
        )
        scores_df = score_documents(docs_df.filter("doc_id >= 120"), model)
        return scores_df.agg(avg("content_probability")).first()[0]

    assert (
        compute_mean_content_probability(1) < 0.2 < compute_mean_content_probability(0)
    )


def test_pseudo_labelled_texts_are_deduplicated(spark):
    texts = [(junk if seed % 2 else prose)(seed, 50) for seed in range(140)]
    docs_df = make_documents_df(spark, texts + texts[120:] * 30)
    docs_df = docs_df.withColumn("source", when(col("doc_id") % 2 == 1, "spam.example"))
    labels_df = make_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    )
    with patch(
        "farelake.llm.cotraining.train_classifiers", wraps=train_classifiers
    ) as train_spy:
        co_train(docs_df, labels_df, ["source"], CoTrainingConfig(labels_per_round=4))
    for view in ("content", "metadata"):
        pseudo_labelled = (
            train_spy.call_args.args[0]
            .filter(f"doc_id >= 120 AND {view} IS NOT NULL")
            .collect()
        )
        assert len({row.text for row in pseudo_labelled}) == len(pseudo_labelled) == 8


def test_co_training_without_labels_gives_edge_cases_neutral_scores(spark):
    docs_df = corpora.add_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, prose(1, 200_000)])
    )
    docs_df = docs_df.union(docs_df).withColumns(
        {"source": lit(None).cast("string"), "lang": lit("en")}
    )
    scores = score_documents(
        docs_df, co_train(docs_df, make_labels_df(spark, []))
    ).collect()
    assert [row.quality_probability for row in scores] == pytest.approx([0.5] * 18)


def test_co_trained_report_keeps_high_quality_documents(spark, small_data):
    scores = collect_by_id(co_trained_quality(spark, small_data))
    positive_ids = [
        doc_id
        for doc_id, label in read_column(small_data, "labels", "quality").items()
        if label
    ]
    assert np.mean([scores[doc_id].kept for doc_id in positive_ids]) > 0.97


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [])
    labels_df = make_labels_df(spark, [(1, 1)])
    assert drop_rejected(docs_df, train_quality_model(docs_df, labels_df)).isEmpty()
    assert score_documents(
        docs_df, co_train(docs_df, labels_df, metadata_columns=[])
    ).isEmpty()
