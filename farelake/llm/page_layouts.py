"""Generate labelled pages from an unlabelled crawl by rendering its text in random layouts.

A layout marks its sections with semantic tags, descriptive class names, both or neither. This
trains the extractor to use markup hints when present and fall back on density and position.
"""

from html import escape
from random import Random

from farelake.llm.dom_features import NAME_FAMILIES

NAMES = {family: words.split() for family, words in NAME_FAMILIES.items()}
# Semantic HTML tag for each page section that has one.
SEMANTIC_TAGS = {
    "top": "header",
    "navigation": "nav",
    "side": "aside",
    "bottom": "footer",
}


def compose_page(paragraphs: list[str], rng: Random) -> tuple[str, str]:
    """Build a page from a subset of `paragraphs` and return its HTML and article text."""
    layout = _Layout(paragraphs, rng)
    page = layout.table_page() if layout.chance(0.06) else layout.page()
    return page, "\n".join(layout.main_text)


class _Layout:
    def __init__(self, paragraphs: list[str], rng: Random) -> None:
        self.paragraphs, self.random = paragraphs, rng
        self.words = [word for paragraph in paragraphs for word in paragraph.split()]
        self.semantic, self.named = self.chance(0.55), self.chance(0.55)
        self.main_text: list[str] = []
        self.phrases = 0

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, *sections: tuple[float, str]) -> str:
        """Render each boilerplate section with its given probability."""
        return "".join(
            self.part(family) for prob, family in sections if self.chance(prob)
        )

    def phrase(self, min_words: int, max_words: int) -> str:
        """Return random words with a counter suffix that makes the block unique on the page."""
        self.phrases += 1
        words = self.random.choices(
            self.words, k=self.random.randint(min_words, max_words)
        )
        return f"{' '.join(words)}{self.phrases}"

    def filler(self, min_words: int, max_words: int, tag: str | None = None) -> str:
        text = escape(self.phrase(min_words, max_words))
        tag = self.random.choice(["", "", "p", "div"]) if tag is None else tag
        return f"<{tag}>{text}</{tag}>" if tag else text

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.filler(1, max_words, "")}</a>'

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 7))]
        if self.chance(0.3):
            return self.random.choice([" ", " | ", " &gt; "]).join(links)
        outer, inner = self.random.choice(
            [("ul", "li")] * 8 + [("div", "p"), ("div", "div")]
        )
        return f"<{outer}>{''.join(f'<{inner}>{link}</{inner}>' for link in links)}</{outer}>"

    def box(
        self, family: str, content: str, tag: str = "div", hinted: bool = False
    ) -> str:
        use_hint = (self.named and self.chance(0.9 if tag == "div" else 0.4)) or hinted
        name = (
            self.random.choice(NAMES[family])
            if use_hint
            else self.random.choice("abcdefgh")
        )
        attributes = f' class="{name}"' if use_hint or self.chance(0.5) else ""
        return f"<{tag}{attributes}>{content}</{tag}>"

    def wrap(self, content: str) -> str:
        while self.chance(0.25):
            content = self.box("layout", content)
        return content

    def part(self, family: str, hinted: bool = False) -> str:
        """Render a boilerplate section. If `hinted`, its tag or class name identifies it."""
        heading = self.filler(
            1, 3, self.random.choice(["h2", "h3", "h4"])
        ) * self.chance(0.5)
        tag = (
            SEMANTIC_TAGS.get(family, "div")
            if self.semantic and self.chance(0.8)
            else "div"
        )
        match family:
            case "top":
                content = self.filler(1, 6, "h1" if self.chance(0.2) else None)
                content += self.some((0.6, "navigation"), (0.2, "action"))
            case "navigation":
                content = self.links()
            case "side":
                teasers = "".join(
                    self.teaser() for _ in range(self.random.randint(1, 3))
                )
                content = heading + self.random.choice(
                    [self.links(9), teasers, self.filler(8, 70)]
                )
            case "bottom":
                content = self.filler(3, 40) + self.links() * self.chance(0.5)
            case "notice":
                content = self.filler(6, 70) + self.link() * self.chance(0.4)
            case "advert":
                content = self.link(12) if self.chance(0.3) else self.filler(2, 30)
            case "action" if self.chance(0.5):
                tag = "form"
                content = heading + self.filler(2, 25) + "<input>"
            case "action":
                content = self.links()
            case _:
                tag = "section" if self.semantic and self.chance(0.5) else "div"
                content = heading + self.comments()
                hinted = hinted or self.named
        return self.box(
            family, self.wrap(content), tag, hinted and tag in ("div", "section")
        )

    def teaser(self) -> str:
        tag = "article" if self.semantic and self.chance(0.3) else "div"
        return f"<{tag}><h3>{self.link(8)}</h3>{self.filler(8, 35, 'p')}</{tag}>"

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        has_author = self.chance(0.8) or not self.named
        body_tag = self.random.choice(["p", "p", "div"])
        attributes = ' class="comment"' * (self.named and self.chance(0.7))
        entries = "".join(
            f"<{tag}{attributes}>{self.filler(1, 4, 'div') * has_author}"
            f"{self.filler(4, 90, body_tag)}</{tag}>"
            for _ in range(self.random.randint(1, 6))
        )
        return f"<ol>{entries}</ol>" if tag == "li" else entries

    def prose(self, text: str, tag: str) -> str:
        """Record `text` as article content and render it, sometimes with a link or bold word."""
        self.main_text.append(text)
        words = escape(text).split(" ")
        if len(words) > 8 and self.chance(0.3):
            i = self.random.randrange(len(words) - 3)
            words[i], words[i + 2] = f'<a href="/">{words[i]}', f"{words[i + 2]}</a>"
        elif self.chance(0.2):
            words[0] = f"<b>{words[0]}</b>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def insert(self) -> str:
        """Render a random element to insert between two article paragraphs."""
        count = self.random.randint(2, 5)
        match self.random.choice(["heading", "other"] * 2 + ["list", "quote", "table"]):
            case "heading":
                return self.prose(self.phrase(1, 8), self.random.choice(["h2", "h3"]))
            case "list":
                items = (self.prose(self.phrase(1, 20), "li") for _ in range(count))
                return f"<ul>{''.join(items)}</ul>"
            case "quote" if self.chance(0.5):
                return f"<blockquote>{self.prose(self.phrase(5, 40), 'p')}</blockquote>"
            case "quote":
                return self.prose(
                    self.phrase(3, 40), self.random.choice(["blockquote", "pre"])
                )
            case "table":
                cells = (self.prose(self.phrase(1, 6), "td") for _ in range(2 * count))
                rows = (f"<tr>{cell}{next(cells)}</tr>" for cell in cells)
                return f"<table>{''.join(rows)}</table>"
        return self.part(
            self.random.choice(["advert", "action", "side", "notice"]), hinted=True
        )

    def body(self) -> str:
        start = self.random.randrange(len(self.paragraphs)) if self.chance(0.4) else 0
        tag, blocks = "p" if self.chance(0.85) else "div", []
        insert_probability = self.random.choice([0, 0.2, 0.5])
        for paragraph in self.paragraphs[
            start : start + self.random.choice([1, 3, 8, 8, 25])
        ]:
            blocks.append(
                self.prose(self.phrase(1, 8) if self.chance(0.1) else paragraph, tag)
            )
            if self.chance(insert_probability):
                blocks.append(self.insert())
        if self.chance(0.15):
            section_tag = "section" if self.semantic else "div"
            groups = ("".join(blocks[i : i + 3]) for i in range(0, len(blocks), 3))
            blocks = [f"<{section_tag}>{group}</{section_tag}>" for group in groups]
        return (
            self.box("prose", "".join(blocks)) if self.chance(0.3) else "".join(blocks)
        )

    def title(self) -> str:
        if self.chance(0.1):
            return ""
        title = self.prose(self.phrase(1, 12), "h1" if self.chance(0.85) else "h2")
        tag = "header" if self.semantic else "div"
        return self.box("top", title, tag) if self.chance(0.15) else title

    def article(self) -> str:
        title, content = self.title(), self.body()
        for family in ("action", "bottom", "side", "discussion"):
            if self.chance(0.12):
                content += self.part(family, hinted=True)
        if self.chance(0.1):
            content += self.box("side", self.links(9))
        tag = self.random.choice(["article"] * 4 + ["main"]) if self.semantic else "div"
        if self.chance(0.08):
            return self.box("layout", title + self.box("prose", content, tag))
        if self.chance(0.08):
            return self.misnamed(title + content, tag)
        return self.box("prose", title + content, tag)

    def misnamed(self, content: str, tag: str = "div") -> str:
        """Wrap `content` in an element with misleading class names.

        Real article containers often have classes such as "with-sidebar" or "tag-social".
        """
        families = [["post", "page"], *self.random.sample([*NAMES.values()], 2)]
        return f'<{tag} class="{" ".join(map(self.random.choice, families))}">{content}</{tag}>'

    def page(self) -> str:
        header = self.some(
            (0.2, "notice"), (0.6, "top"), (0.6, "navigation"), (0.3, "advert")
        )
        footer = self.some((0.85, "bottom"), (0.15, "notice"))
        if self.chance(0.12):
            # The article has no container, so only add boilerplate that has markup hints.
            article = self.title() + self.body()
            has_hints = self.named and self.chance(0.9)
            return header + article + footer if has_hints else article
        main = self.some((0.15, "navigation")) + self.wrap(self.article())
        main += self.some(
            (0.15, "advert"), (0.2, "side"), (0.35, "discussion"), (0.15, "action")
        )
        if self.chance(0.4):
            main = self.box("prose", main, "main" if self.semantic else "div")
        columns = [main, self.some((0.5, "side"), (0.1, "advert"))]
        self.random.shuffle(columns)
        page_html = header + self.wrap("".join(columns)) + footer
        return self.misnamed(page_html) if self.chance(0.08) else self.wrap(page_html)

    def table_page(self) -> str:
        """Render a page with a legacy table-based layout."""
        main_row = [self.links(), self.title() + self.body(), self.some((0.3, "side"))]
        rows = ([self.filler(1, 8)], main_row, [self.filler(3, 25)])
        return f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"
