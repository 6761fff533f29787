"""HTML parsing into a tree of block elements, tolerating malformed markup as a browser would.

Inline elements are reduced to their text. Each contiguous run of text becomes a leaf, so an element
with mixed content has both text nodes and blocks as children. Nodes are indexed in document order,
so every parent precedes its children.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

ROOT, TEXT = "#page", "#text"

# Block-level elements, and raw text elements whose content is not markup.
BLOCK_TAGS = frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog dir div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu
    nav object ol p pre section select summary svg table tbody td template tfoot th thead tr ul
    video""".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Blocks that render no prose and may appear inside a paragraph.
WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | ({"|".join(RAW_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop", "aria-label")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Forest:
    """Columnar storage for the nodes of a batch of pages. A root is its own parent."""

    pages: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    tokens: list[frozenset[str]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    inline_tags: list[int] = field(default_factory=list)
    # Exclusive end index of each node's subtree.
    ends: list[int] = field(default_factory=list)


def parse_pages(pages: list[str | None]) -> Forest:
    """Parse each page into a tree. A null or empty page produces only a root node."""
    forest = Forest()
    for page_index, html in enumerate(pages):
        _TreeBuilder(forest, page_index).read(html or "")
    return forest


@lru_cache(maxsize=4096)
def _read_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the tokens in an element's `NAMING_ATTRIBUTES` and whether it is hidden."""
    values = {
        name.lower(): "".join(groups) for name, *groups in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in NAMING_ATTRIBUTES)
    hidden = (
        "hidden" in values or HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    return frozenset(token.lower() for token in NAME_TOKEN.findall(names)), hidden


class _TreeBuilder:
    """Adds the nodes of one page to a forest."""

    def __init__(self, forest: Forest, page_index: int) -> None:
        self.forest, self.page = forest, page_index
        self.open: list[int] = []
        self.open_tags: Counter[str] = Counter()
        self.muted_by: int | None = None
        self.pieces: list[str] = []
        self.in_link = False
        self.link_chars = 0
        self.inline_tags = 0

    def read(self, html: str) -> None:
        self._push(ROOT, frozenset())
        position = 1 if html.startswith("\N{BYTE ORDER MARK}") else 0
        for markup in MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(html[position:])
        self._close(ROOT)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag not in BLOCK_TAGS:
            self.inline_tags += 1
            if tag == "a":
                self.in_link = "href" in attributes.lower()
            elif tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self._end_text()
            return
        if tag in WIDGET_TAGS and attributes.endswith("/"):
            return
        if tag not in WIDGET_TAGS:
            self._end_text()
            self._close_implied(tag)
        tokens, hidden = _read_attributes(attributes)
        self._push(tag, tokens)
        if self.muted_by is None and (hidden or tag in WIDGET_TAGS):
            self.muted_by = self.open[-1]

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags.get(tag):
            self._close(tag)
        elif tag == "p" or tag in HEADINGS:
            self._end_text()

    def _close_implied(self, tag: str) -> None:
        innermost = self.forest.tags[self.open[-1]]
        if innermost == "p" or (
            innermost in HEADINGS and (tag == "p" or tag in HEADINGS)
        ):
            self._close(innermost)
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(map(self.open_tags.get, tags_to_close)):
            for node in reversed(self.open):
                if (open_tag := self.forest.tags[node]) in tags_to_close:
                    self._close(open_tag)
                if open_tag in tags_to_close or open_tag in scope_tags:
                    return

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            self._end_text()
            node = self.open.pop()
            closed_tag = self.forest.tags[node]
            self.open_tags[closed_tag] -= 1
            self.forest.ends[node] = len(self.forest.ends)
            if node == self.muted_by:
                self.muted_by = None
        self.in_link = False

    def _add_text(self, text: str) -> None:
        if self.muted_by is None:
            self.pieces.append(unescape(text))
            if self.in_link:
                self.link_chars += len(self.pieces[-1].strip())

    def _end_text(self) -> None:
        if self.pieces and self.muted_by is None:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self._add(TEXT, frozenset(), text, link_chars, self.inline_tags)
            self.pieces, self.link_chars, self.inline_tags = [], 0, 0

    def _push(self, tag: str, tokens: frozenset[str]) -> None:
        self.open.append(self._add(tag, tokens, "", 0, 0))
        self.open_tags[tag] += 1

    def _add(
        self,
        tag: str,
        tokens: frozenset[str],
        text: str,
        link_chars: int,
        inline_tags: int,
    ) -> int:
        forest, node = self.forest, len(self.forest.tags)
        forest.pages.append(self.page)
        forest.parents.append(self.open[-1] if self.open else node)
        forest.depths.append(len(self.open))
        forest.tags.append(tag)
        forest.tokens.append(tokens)
        forest.texts.append(text)
        forest.link_chars.append(link_chars)
        forest.inline_tags.append(inline_tags)
        forest.ends.append(node + 1)
        return node
