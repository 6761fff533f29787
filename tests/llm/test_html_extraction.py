"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm.boosting import fit_trees
from farelake.llm.dom import parse_pages
from farelake.llm.dom_features import NodeTable
from farelake.llm.html_extraction import (
    compose_labelled_pages,
    extract_main_text,
    train_extractor,
)
from farelake.llm.queries import main_texts
from farelake.llm.tables import read_pages
from farelake.runtime.frames import create_small_df
from tests.llm.corpora import collect_by_id, prose, read_column, add_conflicting_columns

TITLE, *PARAGRAPHS = [
    f"{prose(seed, size)}." for seed, size in enumerate((6, 70, 45, 4, 90))
]
BODY = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
MENU = "".join(f'<li><a href="/{word}">{word}</a>' for word in prose(9, 6).split())
OTHER_PARAGRAPH = f"{prose(10, 35)}."
FRAGMENTS = [*"<>/= \"'a&", "<p>", "</p>", "<li>", "<svg>", "<!--", "<a href"]
LAYOUTS = {
    "semantic": f"""<header><p>{prose(11, 3)}</p><nav><ul>{MENU}</ul></nav></header><main><article>
        <h1>{TITLE}</h1>{BODY}</article><section id="comments"><h2>2 replies</h2><p>{OTHER_PARAGRAPH}</p>
        <p>{OTHER_PARAGRAPH}</p></section></main><aside><p>{OTHER_PARAGRAPH}</p></aside><footer>{OTHER_PARAGRAPH}</footer>""",
    "named": f"""<div class="cookie-notice">{OTHER_PARAGRAPH}<button>OK</button></div><div id="topMenu">
        <ul>{MENU}</ul></div><div class="row"><div class="post"><h1>{TITLE}</h1><div
        class="entry-content">{BODY}<div class="ad-slot">{OTHER_PARAGRAPH}</div></div></div><div
        class="sidebar"><p>{OTHER_PARAGRAPH}</p></div></div><div class="site-footer"><p>{OTHER_PARAGRAPH}</p></div>""",
    "bare": f"""<div><ul>{MENU}</ul></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>{prose(12, 2)}</h3><ul>{MENU}</ul></div><div>{prose(13, 12)}</div>""",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><h1>{TITLE}</h1>{BODY}</table>
        <div>{prose(13, 9)}</div>""",
    "cluttered": f"""<article><header><h1>{TITLE}</h1></header>{BODY}<aside>{OTHER_PARAGRAPH}</aside><form>
        <p>{OTHER_PARAGRAPH}</p><input></form><div class="comments">{f'<div><p>{OTHER_PARAGRAPH}</p></div>' * 12}</div>
        </article>""",
}


@pytest.fixture(scope="module")
def model(spark, usual_data):
    return train_extractor(compose_labelled_pages(read_pages(spark, usual_data)))


def pages(spark, sources):
    rows = [(page_id, None, source) for page_id, source in enumerate(sources)]
    return create_small_df(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<p>e &amp;lt; &#233;&nbsp;\n f", ["a bc d", "e &lt; é f"]),
        (
            "<title>t</title><script>x='</p>'</script ><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<DIV title='a>b'>x<P>y</P>z</DIV>1 < 2", ["x", "y", "z", "1 < 2"]),
        ("<p>a <svg><text>icon</text></svg>b<button>go</button><svg/></p>", ["a b"]),
        ("<div hidden><p>x</p></div><p style='display: none'>y<p>z<script>open", ["z"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></span></div>d<hr>e",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_parse_pages_extracts_text_blocks(source, blocks):
    assert [text for text in parse_pages([source]).texts if text] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_tree_with_finite_features(fragments):
    nodes = NodeTable(parse_pages(["".join(fragments), None]))
    assert (nodes.ends <= nodes.ends[nodes.parents]).all() and np.isfinite(
        nodes.features()
    ).all()


@given(st.lists(st.integers(-9, 9), min_size=9, max_size=9))
def test_decode_selects_highest_scoring_rooted_subtree(scores):
    nodes, scores = NodeTable(
        parse_pages(["<div>a<p>b</p><p>c</p></div><p>d"])
    ), np.array(scores)
    candidate_masks = map(np.array, product([False, True], repeat=9))
    best_score = max(
        scores[mask].sum()
        for mask in candidate_masks
        if (mask <= mask[nodes.parents]).all()
    )
    mask = nodes.decode(scores)
    assert (mask <= mask[nodes.parents]).all() and scores[mask].sum() == best_score


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = fit_trees(features[:3000], labels[:3000])
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_main_texts_report_returns_article_text_blocks(spark, usual_data):
    actual = collect_by_id(main_texts(spark, usual_data), "page_id")
    for page_id, source in read_column(usual_data, "pages", "html").items():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected = "\n".join(filter(None, lines))
        assert (actual[page_id].text, actual[page_id].n_chars) == (
            expected,
            len(expected),
        )


def test_extractor_generalizes_to_unseen_layouts(spark, model):
    actual = collect_by_id(
        extract_main_text(pages(spark, LAYOUTS.values()), model), "page_id"
    )
    texts = {name: actual[page_id].text for page_id, name in enumerate(LAYOUTS)}
    assert texts == dict.fromkeys(LAYOUTS, "\n".join([TITLE, *PARAGRAPHS]))


def test_handles_empty_malformed_deeply_nested_and_long_pages(spark, model):
    article = f"<article><h1>{TITLE}</h1>{BODY}</article>"
    sources = [None, "", f"<nav><ul>{MENU}</ul></nav>", "<div>" * 5000 + article]
    sources += [
        f"<nav>{MENU}</nav><article>{BODY * 3000}</article>",
        '<a x="' * 100_000,
    ]
    pages_df = add_conflicting_columns(pages(spark, sources))
    actual = extract_main_text(pages_df.union(pages_df), model).collect()
    expected = [
        "",
        "",
        "",
        "\n".join([TITLE, *PARAGRAPHS]),
        "\n".join(PARAGRAPHS * 3000),
        "",
    ]
    assert len(actual) == 12 and all(
        row.text == expected[row.page_id] for row in actual
    )


def test_no_training_text_yields_no_model_and_keeps_all_blocks(spark):
    assert train_extractor(compose_labelled_pages(pages(spark, []))) is None
    assert (
        train_extractor(compose_labelled_pages(pages(spark, [None, "<p></p>"]))) is None
    )
    assert extract_main_text(pages(spark, []), None).isEmpty()
    assert (
        extract_main_text(pages(spark, ["<nav>a</nav>b"]), None).first().text == "a\nb"
    )
