from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from farelake.llm import substring_dedup
from farelake.llm.chaining import (
    GAP_COST,
    Run,
    chain_scores,
    edit_distance,
    extend_alignment,
)
from farelake.llm.queries import texts_without_repeats
from farelake.llm.substring_dedup import cut_repeated_passages, drop_repeated_passages
from farelake.runtime.frames import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    split_lowercase_words,
    prose,
    replace_words,
)
from tests.measuring import measured

RUNS = st.lists(
    st.builds(Run, st.integers(0, 150), st.integers(0, 150), st.integers(1, 20)),
    min_size=1,
)
WORDS = st.lists(st.integers(0, 2), max_size=25)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def assert_sound_and_complete(texts, actual):
    """Assert that only duplicates are removed, including every 50-gram seen in an earlier document."""
    assert set(actual) == set(texts)
    first_seen = {}
    for doc_id, row in sorted(actual.items()):
        words, removed_positions = split_lowercase_words(texts[doc_id]), set()
        for passage in row.passages:
            target = words[passage.start :][: passage.length]
            source = split_lowercase_words(texts[passage.source_id])[
                passage.source_start :
            ]
            source = source[: passage.source_length]
            assert passage.source_id < doc_id and len(target) == passage.length >= 50
            assert passage.edits <= 0.2 * max(len(target), len(source))
            assert (
                target == source
                or len(target) > 400
                or levenshtein(target, source) <= passage.edits
            )
            removed_positions.update(
                range(passage.start, passage.start + passage.length)
            )
        assert row.n_removed_words == len(removed_positions) and (
            removed_positions or row.text == texts[doc_id]
        )
        assert split_lowercase_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        for i, ngram in enumerate(corpora.make_ngrams(words, 50)):
            if first_seen.setdefault(hash(ngram), doc_id) != doc_id:
                assert removed_positions.issuperset(range(i, i + 50))


def apply_random_edits(text, n_edits, rng):
    """Randomly substitute, insert or delete words, preserving the first and last word."""
    words = text.split()
    deletion_budget = len(text.split()) - 50
    for i in sorted(rng.sample(range(1, len(words) - 1), n_edits), reverse=True):
        replacement = rng.choice(
            [[f"new{i}"], [f"new{i}", words[i]], []][: 3 if deletion_budget else 2]
        )
        words[i : i + 1], deletion_budget = (
            replacement,
            deletion_budget + len(replacement) - 1,
        )
    return " ".join(words)


@given(RUNS)
def test_fenwick_chain_scores_match_quadratic_recurrence(runs):
    runs.sort()
    expected = []
    for run in runs:
        gains = (
            score
            - GAP_COST
            * (run.start - prev_run.stop + run.source_start - prev_run.source_stop)
            for prev_run, score in zip(runs, expected, strict=False)
            if prev_run.stop <= run.start and prev_run.source_stop <= run.source_start
        )
        expected.append(run.length + max([0, *gains]))
    assert chain_scores(runs)[0] == pytest.approx(expected)


@given(WORDS, WORDS)
def test_wavefront_alignment_matches_levenshtein(left, right):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, 6) == (distance if distance <= 6 else None)
    left_length, right_length, n_edits = extend_alignment(left, right)
    assert levenshtein(left[:left_length], right[:right_length]) == n_edits


def test_dedup_report_is_sound_and_complete(spark, usual_data):
    actual = collect_by_id(texts_without_repeats(spark, usual_data))
    assert_sound_and_complete(
        corpora.read_column(usual_data, "documents", "text"), actual
    )
    assert any(passage.edits for row in actual.values() for passage in row.passages)


def test_removes_exact_and_fuzzy_duplicates_from_later_documents(spark):
    passage = prose(1, 120)
    words = replace_words(passage, 25).split()
    near_duplicate = " ".join([*words[:50], "two", "more", *words[50:70], *words[71:]])
    prefix_50, prefix_49 = (" ".join(passage.split()[:count]) for count in (50, 49))
    texts = [
        f"{prose(2, 30)} {passage} {prose(3, 30)}",
        f" Before.\n{near_duplicate}\nAfter. ",
        f"Before. {prefix_50}",
        f"Other. {prefix_49} after.",
        f"{prefix_50} {prose(4, 30)} {' '.join(passage.split()[60:])}",
        f"{prose(5, 60)} {prose(5, 60)}",
        f"{prose(6, 300_000)} {passage.replace('k', 'K')}",
    ]
    actual = collect_by_id(cut_repeated_passages(make_documents_df(spark, texts)))
    assert [actual[doc_id].text for doc_id in range(7)] == [
        texts[0],
        " Before.\nAfter. ",
        "Before.",
        texts[3],
        prose(4, 30),
        texts[5],
        prose(6, 300_000),
    ]
    assert [tuple(span) for span in actual[1].passages] == [(1, 121, 0, 30, 120, 8)]


def test_removes_near_duplicates_with_periodic_substitutions(spark):
    cases = [
        (size, interval) for size in (50, 60, 100, 1000) for interval in (5, 6, 8, 15)
    ]
    texts = [prose(seed, size) for seed, (size, _) in enumerate(cases)]
    texts += [
        replace_words(texts[seed], interval) for seed, (_, interval) in enumerate(cases)
    ]
    actual = collect_by_id(cut_repeated_passages(make_documents_df(spark, texts)))
    assert_sound_and_complete(dict(enumerate(texts)), actual)
    for doc_id, (size, interval) in enumerate(cases, len(cases)):
        assert actual[doc_id].n_removed_words >= max(50, size - 2 * interval)


def test_detects_short_passages_down_to_similarity_threshold(spark):
    rng, texts = Random(1), []
    cases = [
        (size, size * edit_pct // 100)
        for size in (50, 60, 100)
        for edit_pct in (5, 10, 15, 20)
    ]
    for seed, (size, n_edits) in enumerate(cases * 10):
        for passage in (
            prose(seed, size),
            apply_random_edits(prose(seed, size), n_edits, rng),
        ):
            texts.append(
                f"{prose(1000 + len(texts), 30)} {passage} {prose(2000 + len(texts), 30)}"
            )
    actual = collect_by_id(cut_repeated_passages(make_documents_df(spark, texts)))
    assert_sound_and_complete(dict(enumerate(texts)), actual)
    assert [bool(actual[doc_id].passages) for doc_id in range(len(texts))] == [
        False,
        True,
    ] * 120


def test_detects_exact_duplicate_when_all_seeds_first_occur_in_other_documents(spark):
    words = prose(1, 70).split()
    fragments = [" ".join(words[start : start + 30]) for start in range(0, 45, 5)]
    actual = collect_by_id(
        cut_repeated_passages(
            make_documents_df(spark, [*fragments, *[" ".join(words)] * 2])
        )
    )
    assert [actual[doc_id].n_removed_words for doc_id in range(11)] == [0] * 10 + [70]


def test_detects_near_duplicate_when_all_seeds_first_occur_in_other_documents(spark):
    texts = []
    for seed, (padding, interval) in enumerate([(0, 70), (40, 70), (40, 8)]):
        passage = prose(seed, 70)
        for start in range(0, 45, 5):
            fragment = " ".join(passage.split()[start : start + 30])
            texts.append(f"{fragment} {prose(100 + len(texts), padding)}")
        texts += [passage, replace_words(passage, interval)]
    actual = collect_by_id(cut_repeated_passages(make_documents_df(spark, texts)))
    assert_sound_and_complete(dict(enumerate(texts)), actual)
    removed_counts = {
        doc_id: row.n_removed_words for doc_id, row in actual.items() if row.passages
    }
    assert removed_counts.pop(32, 0) >= 68 and removed_counts == {10: 70, 21: 70}


def collect_merged_runs(spark, runs):
    runs_df = create_small_df(spark, runs, substring_dedup.RUN_SCHEMA)
    matches_df = substring_dedup._find_cooccurrence_runs(
        runs_df, substring_dedup.PassageConfig()
    )
    return sorted(map(tuple, matches_df.collect()))


def test_nearby_matches_are_not_materialized_pairwise(spark):
    runs = [(doc_id, i, i, 0, 4) for doc_id in (100, 101) for i in range(50)]
    with measured(spark) as metrics:
        assert collect_merged_runs(spark, runs) == [
            (101, 100, i, i, 4) for i in range(49)
        ]
    assert metrics.written_rows < 2 * len(runs)


def test_matches_are_preserved_when_neighbourhood_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MAX_NEIGHBOURHOODS", 2)
    sources = {100: (1, 2, 3), 101: (1, 2, 3), 102: (1, 4, 3), 103: (1, 4)}
    runs = [
        (doc_id, source_id, 10 * i, 0, 4)
        for doc_id in sources
        for i, source_id in enumerate(sources[doc_id])
    ]
    assert collect_merged_runs(spark, runs) == [
        (101, 100, 0, 0, 4),
        (101, 100, 10, 10, 4),
        (102, 100, 0, 0, 4),
        (103, 102, 0, 0, 4),
    ]


def test_handles_recombined_periodic_and_edge_case_texts(spark):
    rng = Random(3)
    lines = [prose(seed, rng.randint(5, 30)) for seed in range(7)] + [
        "ha " * 35,
        "a b " * 20,
    ]
    recombined_texts = ["\n".join(rng.choices(lines, k=8)) for _ in range(60)]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *recombined_texts], -5))
    assert_sound_and_complete(
        texts, collect_by_id(cut_repeated_passages(make_documents_df(spark, texts)))
    )


def test_handles_long_near_duplicates_and_repeated_word_runs(spark):
    long_text = prose(1, 50_000)
    texts = [
        long_text,
        f"{replace_words(long_text, 25)} end",
        "ha " * 200_000,
        f"{'ha ' * 200_000}end",
    ]
    actual = collect_by_id(
        cut_repeated_passages(make_documents_df(spark, texts)).drop("passages")
    )
    assert [actual[doc_id].text for doc_id in range(4)] == [
        long_text,
        "end",
        texts[2],
        "end",
    ]


def test_drop_repeated_passages_preserves_columns_and_first_occurrence(spark):
    texts = [
        None,
        prose(1, 80),
        prose(1, 80),
        *(f"{prose(1, 80)} own{n}" for n in range(3, 900)),
    ]
    docs_df = corpora.add_conflicting_columns(
        make_documents_df(spark, texts)
    ).withColumn("size", lit(-1))
    deduped_df = drop_repeated_passages(
        docs_df.union(docs_df), {"size": length("text")}
    )
    assert deduped_df.columns == docs_df.columns
    expected = {0: (None, -1), 1: (texts[1], -1)}
    expected |= {n: (f"own{n}", len(f"own{n}")) for n in range(3, 900)}
    assert {
        doc_id: (row.text, row.size)
        for doc_id, row in collect_by_id(deduped_df).items()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).isEmpty()
