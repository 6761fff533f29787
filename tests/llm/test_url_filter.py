"""Tests for URL filtering. All URLs in this module are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from farelake.llm.queries import URL_RULES, url_verdicts
from farelake.llm.url_filter import Rule, apply_rules, filter_urls
from farelake.llm.url_model import END, START, count_ngrams, compute_log_ratios
from farelake.runtime.frames import create_small_df
from tests.llm.corpora import collect_by_id, prose, read_column, add_conflicting_columns

URL_RULE_CASES = {
    "https://A.Example.COM/en/X?q=/en/": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "x://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, None),
    "http://É.net/fr/\n1": ("É.net", "/fr/\n1", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, None),
    "http://telecom/": ("telecom", "/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        padded = START * (order - 1) + text + END
        return [padded[i : i + order] for i in range(len(text) + 1)]

    training_ngrams = [
        ngram for example in training_urls for ngram in extract_ngrams(example)
    ]
    log_prob = 0
    for ngram in extract_ngrams(url):
        prob = 1 / 256
        for start in reversed(range(order)):
            next_counts = Counter(
                other[-1]
                for other in training_ngrams
                if other[start:-1] == ngram[start:-1]
            )
            if next_counts:
                prob = (next_counts[ngram[-1]] + len(next_counts) * prob) / (
                    next_counts.total() + len(next_counts)
                )
        log_prob += math.log(prob)
    return log_prob / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    actual = apply_rules(pages(spark, URL_RULE_CASES), URL_RULES).collect()
    assert {row.url: row[2:] for row in actual} == URL_RULE_CASES


def test_log_ratios_match_brute_force(spark):
    allowed = ["a.org/news/1", "a.org/news/2", "b.org/é"]
    blocked = ["win.bet/$$$", "win.org/1"]
    labelled = [(url, url in allowed) for url in allowed + blocked]
    models = count_ngrams(
        create_small_df(spark, labelled, "url string, accepted boolean"), order=4
    )
    urls = ["", "a.org/news/1", "win.org/news", "🙂\n?"]
    actual = dict(
        compute_log_ratios(pages(spark, urls), models, common_grams=5).collect()
    )
    expected = {
        url: log_likelihood(url, allowed, 4) - log_likelihood(url, blocked, 4)
        for url in urls
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    def make_url(seed, tld):
        path = "casino-bonus/win" if seed % 2 else "library/articles"
        return f"https://{prose(seed, 1)}.{tld}/{path}/{seed}"

    urls = [make_url(seed, "bet" if seed % 2 else "edu") for seed in range(400)]
    urls += [make_url(seed, "info") for seed in range(400, 500)]
    rules = [Rule("allow", "edu"), Rule("block", "bet")]
    actual = collect_by_id(filter_urls(pages(spark, urls), rules), "page_id")
    assert [actual[page_id].verdict for page_id in range(500)] == [
        "allow",
        "block",
    ] * 250
    assert all(actual[page_id].rule is None for page_id in range(400, 500))


def test_url_report_classifies_every_page_and_is_calibrated(spark, usual_data):
    actual = collect_by_id(url_verdicts(spark, usual_data), "page_id")
    assert set(actual) == set(read_column(usual_data, "pages", "url"))
    assert {row.verdict for row in actual.values()} == {"allow", "block"}
    matched_rows = [row for row in actual.values() if row.rule]
    errors = [row.allow_probability - (row.verdict == "allow") for row in matched_rows]
    assert np.mean(np.square(errors)) < 0.1


@pytest.mark.parametrize("rules", [URL_RULES, [Rule("block", "net")], []])
def test_classifies_edge_case_and_duplicate_rows(spark, rules):
    pages_df = add_conflicting_columns(
        pages(spark, [*URL_RULE_CASES, f"http://a.org/{'é' * 200_000}"])
    )
    actual = filter_urls(pages_df.union(pages_df), rules).collect()
    assert len(actual) == 26 and all(
        row.verdict in ("allow", "block") for row in actual
    )
    if rules != URL_RULES:
        unmatched_verdicts = {
            (row.verdict, row.allow_probability) for row in actual if row.rule is None
        }
        assert unmatched_verdicts == {("allow", 0.5)}


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(pages(spark, []), URL_RULES).isEmpty()
