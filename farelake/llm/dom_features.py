"""DOM node features for the content extractor, and tree-constrained decoding of its predictions."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from farelake.llm.arrays import run_offsets, run_start_mask
from farelake.llm.dom import ROOT, TEXT, Forest

# Tag categories. Each is one binary feature, whose effect the model learns.
TAG_KINDS = {
    "root": ROOT,
    "text": TEXT,
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "quote": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "header": "header",
    "chrome": "nav menu aside footer address form fieldset dialog",
}
# Tokens commonly used in ids, classes and roles. Each family is also one binary feature.
NAME_FAMILIES = {
    "prose": "article body content entry main post prose story text",
    "layout": "col column container grid inner layout page row wrap wrapper",
    "top": "banner head header masthead top topbar",
    "navigation": """breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination
        skip toc toolbar""",
    "side": """aside complementary more popular rail recommended related side sidebar teaser
        trending widget""",
    "bottom": "bottom colophon contentinfo copyright foot footer legal",
    "notice": """alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall
        popup privacy""",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "action": "login newsletter search share sharing signup social subscribe tags",
    "discussion": "comment comments discussion disqus feedback replies reply respond responses",
}
_TAG_SETS = [frozenset(tags.split()) for tags in TAG_KINDS.values()]
_NAME_SETS = [frozenset(words.split()) for words in NAME_FAMILIES.values()]
_FLAGS = [*TAG_KINDS, *NAME_FAMILIES]
_BOILERPLATE_INDICES = [
    _FLAGS.index(name)
    for name in "chrome navigation side bottom notice advert action discussion".split()
]
_TITLE = _FLAGS.index("title")
_ARTICLE = _FLAGS.index("article")
_CONTEXT_INDICES = [
    _FLAGS.index(name) for name in ("article", "main", "header", "top", "prose", "list")
]


class NodeTable:
    """Array representation of a forest, with subtree and ancestor aggregations."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.parents = np.array(forest.parents)
        self.depths = np.array(forest.depths)
        self.ends = np.array(forest.ends)
        self.pages = np.array(forest.pages)
        self.roots = np.flatnonzero(self.depths == 0)[self.pages]
        self.own_chars = np.array([len(text) for text in forest.texts])
        self.chars = self.below(self.own_chars)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.cumsum(values, axis=0)
        return prefix_sums[self.ends - 1] - prefix_sums + values

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums_by_end = np.bincount(self.ends, values, len(values) + 1)[:-1]
        return np.cumsum(values - sums_by_end)

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node."""
        flags = np.array(list(map(_encode_flags, self.forest.tags, self.forest.tokens)))
        columns = [*self._densities(flags), *flags.T, *flags[self.parents].T]
        return np.array(columns, np.float32).T

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask in which no node is kept without its parent.

        A node's score is its own log-odds plus the positive scores of its children. A node is
        kept if it and all its ancestors have a positive score.
        """
        scores = log_odds.astype(np.float64)
        deepest_first = np.argsort(-self.depths, kind="stable")
        offsets = run_offsets(run_start_mask(self.depths[deepest_first]))
        for level in np.split(deepest_first, offsets[1:-1])[:-1]:
            np.add.at(scores, self.parents[level], np.maximum(scores[level], 0))
        return self.above((scores <= 0).astype(np.int64)) == 0

    def _densities(self, flags: np.ndarray) -> Iterator[np.ndarray]:
        forest = self.forest
        parents = self.parents
        roots = self.roots
        chars = self.chars
        own_nonlink_chars = self.own_chars - np.array(forest.link_chars)
        nonlink_chars = self.below(own_nonlink_chars)
        n_text_nodes = self.below(self.own_chars > 0)
        link_density = (chars - nonlink_chars) / np.maximum(chars, 1)
        page_ratio = nonlink_chars / np.maximum(nonlink_chars[roots], 1)
        text_density = chars / self.below(1 + np.array(forest.inline_tags))
        n_sentences = self.below(np.array([text.count(".") for text in forest.texts]))
        n_titles = self.below(flags[:, _TITLE])
        for metric in (link_density, page_ratio, text_density, n_text_nodes, n_titles):
            yield from (metric, metric[parents], metric[parents[parents]])
        yield from (
            chars,
            chars / np.maximum(n_text_nodes, 1),
            n_sentences / np.maximum(n_text_nodes, 1),
        )
        yield from (
            self.depths,
            nonlink_chars / np.maximum(nonlink_chars[parents], 1),
            n_titles[roots],
        )

        # Features for the node's position in the page and its surrounding context.
        nonlink_offsets = np.cumsum(own_nonlink_chars) - own_nonlink_chars
        title_cumsum = np.cumsum(flags[:, _TITLE])
        is_boilerplate = flags[:, _BOILERPLATE_INDICES].any(axis=1).astype(np.int64)
        boilerplate_depth = self.above(is_boilerplate)
        n_articles = self.below(flags[:, _ARTICLE])
        content_chars = self.below(own_nonlink_chars * (boilerplate_depth == 0))
        yield (nonlink_offsets - nonlink_offsets[roots]) / np.maximum(
            nonlink_chars[roots], 1
        )
        yield from (
            title_cumsum - title_cumsum[roots],
            is_boilerplate,
            boilerplate_depth,
        )
        yield self.above(is_boilerplate * (n_titles + n_articles == 0))
        yield from (
            content_chars / np.maximum(content_chars[roots], 1),
            n_articles,
            n_articles[roots],
        )
        yield from (
            self.above(flags[:, flag].astype(np.int64)) for flag in _CONTEXT_INDICES
        )
        yield from self._sibling_statistics(nonlink_chars)

    def _sibling_statistics(self, nonlink_chars: np.ndarray) -> Iterator[np.ndarray]:
        parents, n_nodes = self.parents, len(self.parents)
        is_nonempty_child = (self.chars > 0) & (self.depths > 0)
        n_children = np.bincount(parents, is_nonempty_child, n_nodes)
        max_child_chars = np.zeros(n_nodes, np.int64)
        np.maximum.at(max_child_chars, parents, nonlink_chars * is_nonempty_child)
        signature_to_id: dict[tuple, int] = {}
        group_ids = [
            signature_to_id.setdefault(signature, len(signature_to_id))
            for signature in zip(
                self.forest.parents, self.forest.tags, self.forest.tokens, strict=True
            )
        ]
        group_sizes = np.bincount(group_ids, is_nonempty_child)[group_ids]
        group_page_ratio = np.bincount(group_ids, nonlink_chars)[
            group_ids
        ] / np.maximum(nonlink_chars[self.roots], 1)
        yield from (
            n_children,
            n_children[parents],
            nonlink_chars / np.maximum(max_child_chars[parents], 1),
        )
        yield nonlink_chars[parents] / np.maximum(n_children[parents], 1)
        yield from (
            group_sizes,
            group_sizes[parents],
            group_page_ratio,
            group_page_ratio[parents],
        )


@lru_cache(maxsize=4096)
def _encode_flags(tag: str, tokens: frozenset[str]) -> np.ndarray:
    name_flags = (not tokens.isdisjoint(family) for family in _NAME_SETS)
    return np.array([*(tag in kind for kind in _TAG_SETS), *name_flags])
