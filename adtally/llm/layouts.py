"""Synthetic labelled pages for training the extraction model, generated from crawled words.

Crawled pages are unlabelled, and a sample may cover few layouts. The generator randomizes what
differs between sites: which sections are present, their order and nesting, and whether they are
identified by a semantic tag, a class name or neither.
"""

from html import escape
from random import Random

# Prefix for every main text block. A private-use character, so real text should not need it.
MAIN_TEXT_MARKER = "\ue000"

_TITLE_TEMPLATES = ["<h1>{}</h1>", "<div><h1>{}</h1></div>", "<h2>{}</h2>", ""]
_MAX_WORD_LENGTH = 40
_FILLER_WORDS = "any words of the usual lengths will do as a filler".split()
# Maps each section to its HTML landmark element (if any) and common class names.
_PAGE_SECTIONS = {
    "article": (
        "article",
        ["content", "post", "entry-content", "story", "article-body", "main"],
    ),
    "header": ("header", ["header", "masthead", "site-header", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-content", "recommended"]),
    "footer": ("footer", ["footer", "copyright", "legal", "post-footer"]),
    "form": ("form", ["newsletter", "search", "login"]),
    "advert": ("", ["ad", "promo", "sponsored-content", "banner"]),
    "notice": ("", ["cookie-notice", "consent", "alert", "share"]),
    "comments": ("", ["comments", "discussion", "post-comments"]),
}


class LayoutGenerator:
    """Generates random HTML pages from `words`. Output is deterministic for a given `seed`."""

    def __init__(self, words: list[str], seed: int):
        valid_words = (
            word
            for word in words
            if len(word) <= _MAX_WORD_LENGTH and MAIN_TEXT_MARKER not in word
        )
        self.words = list(map(escape, valid_words)) or _FILLER_WORDS
        self.random = Random(seed)
        self.naming = 1.0

    def page(self) -> str:
        """Generate a page whose main text blocks start with `MAIN_TEXT_MARKER`."""
        # Most sites use semantic tags or class names for nearly all sections; some use none.
        self.naming = self.random.choice([1.0, 0.9, 0.9, 0.6, 0.0])
        if self._maybe(0.25):
            boilerplate = self._some("menu", "notice", "sidebar", "footer", named=True)
            choices = [
                self._prose(MAIN_TEXT_MARKER),
                self._blocks(),
                self._article(),
                boilerplate,
                boilerplate,
            ]
            fragment = self.random.choice(choices)
            return (
                f"<html><body>{fragment}</body></html>"
                if self._maybe(0.5)
                else fragment
            )
        main_column = self._some("menu", "advert", chance=0.15) + self._article()
        main_column += self._some("sidebar", "comments", "form", chance=0.3)
        columns = [self._wrapped(main_column, "main"), self._some("sidebar", "advert")]
        self.random.shuffle(columns)
        top = self._some("notice", "advert", chance=0.4) + self._some(
            "header", "menu", chance=0.6
        )
        bottom = self._some("footer", chance=0.8) + self._some("notice", chance=0.2)
        body = top + self._wrapped("".join(columns), "section") + bottom
        if self._maybe(0.1):
            rows = [self._links()], [self._links(), *columns], [self._filling("footer")]
            cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
            body = f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"
        body = self._wrapped(body, "form" if self._maybe(0.2) else "div")
        return f"<html><body>{body}</body></html>" if self._maybe(0.9) else body

    def _blocks(self) -> str:
        blocks = [
            self._block() for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 14]))
        ]
        blocks[0] = f"<p>{self._prose(MAIN_TEXT_MARKER)}</p>"
        embedded_sections = "advert", "notice", "sidebar", "form", "menu"
        boilerplate = self._some(
            *embedded_sections, chance=0.12 * self.naming, named=True
        )
        blocks.insert(self.random.randint(0, len(blocks)), boilerplate)
        markup = "".join(blocks)
        return markup.replace("p>", "div>") if self._maybe(0.2) else markup

    def _article(self) -> str:
        body = self._blocks()
        if self._maybe(0.3 * self.naming):
            body = self._named("article", body, landmark=False)
        title = self.random.choices(_TITLE_TEMPLATES, [13, 3, 2, 2])[0].format(
            MAIN_TEXT_MARKER + self._text(1, 14)
        )
        footer = self._some("footer", "comments", chance=0.15 * self.naming, named=True)
        if self._maybe(0.1):
            return title + body + footer
        return self._named(
            "article", title + body + footer, named=self._maybe(0.9 * self.naming)
        )

    def _block(self) -> str:
        def render_items(tag: str) -> str:
            return "".join(
                f"<{tag}>{MAIN_TEXT_MARKER}{self._text(1, 15)}</{tag}>"
                for _ in self._times(4)
            )

        if self._maybe(0.65):
            return f"<p>{self._prose(MAIN_TEXT_MARKER)}</p>"
        heading = f"<h2>{MAIN_TEXT_MARKER}{self._text(1, 8)}</h2>"
        prose = self._prose(MAIN_TEXT_MARKER)
        paragraphs = [prose, *(self._prose(MAIN_TEXT_MARKER) for _ in self._times(3))]
        return self.random.choice(
            [
                heading,
                f"<div><p>{'</p><p>'.join(paragraphs)}</p></div>",
                f"<div>{'<br><br>'.join(paragraphs)}</div>",
                f"<section>{heading}<p>{prose}</p></section>",
                f"<div>{prose}</div>",
                f"<hr>{prose}<hr>",
                f"<blockquote><p>{prose}</p></blockquote>",
                f"<pre>{prose}</pre>",
                f"<ul>{render_items('li')}</ul>",
                f"<table><tr>{render_items('td')}</tr><tr>{render_items('td')}</tr></table>",
            ]
        )

    def _some(self, *sections: str, chance: float = 0.5, named: bool = False) -> str:
        """Render `sections` in random order, including each with probability `chance`."""
        selected = [
            section
            for section in self.random.sample(sections, len(sections))
            if self._maybe(chance)
        ]
        return "".join(
            self._named(
                section, self._filling(section), named=named or self._maybe(self.naming)
            )
            for section in selected
        )

    def _filling(self, section: str) -> str:
        text = self._text(2, 100 if self._maybe(0.2) else 30)
        line = self.random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(text)
        heading = f"<h3>{self._text(1, 4)}</h3>" if self._maybe(0.5) else ""
        match section:
            case "menu":
                return self._links()
            case "header":
                tag = self.random.choice(["h1", "div", "p"])
                content = self.random.choice([line, self._links()])
                return f"<{tag}>{self._text(1, 5)}</{tag}>{content}"
            case "sidebar":
                prose = f"<p>{self._prose()}</p>"
                return heading + self.random.choice(
                    [prose, self._links(), line + self._links()]
                )
            case "comments":
                tag, css_class = self.random.choice(
                    [("div", "comment"), ("article", ""), ("div", "")]
                )
                posts = (
                    f"{self._text(0, 2)}<p>{self._prose()}</p>" for _ in self._times(5)
                )
                return heading + "".join(
                    f'<{tag} class="{css_class}">{post}</{tag}>' for post in posts
                )
        return line + (self._links() if self._maybe(0.3) else "")

    def _named(
        self, section: str, inner_html: str, named: bool = True, landmark: bool = True
    ) -> str:
        tag, css_classes = _PAGE_SECTIONS[section]
        if named and landmark and tag and self._maybe(0.5):
            css_class = self.random.choice(css_classes) if self._maybe(0.3) else ""
        else:
            tag = "div"
            css_class = self.random.choice(css_classes) if named else "box"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str, tag: str) -> str:
        while self._maybe(0.4):
            css_class = self.random.choices(
                ["row", "content", "with-sidebar"], [14, 5, 1]
            )[0]
            tag = self.random.choice([tag, "div"])
            inner_html = f'<{tag} class="{css_class}">{inner_html}</{tag}>'
        return inner_html

    def _links(self) -> str:
        links = [
            f"<a>{self._text(1, self.random.choice([2, 8]))}</a>"
            for _ in self._times(6)
        ]
        if self._maybe(0.4):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _prose(self, marker: str = "") -> str:
        link = f" <a>{self._text(1, 4)}</a>" if self._maybe(0.2) else ""
        return (
            marker + self._text(1, self.random.choice([2, 10, 40, 80, 80, 250])) + link
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def _times(self, max_count: int) -> range:
        return range(self.random.randint(1, max_count))

    def _maybe(self, chance: float) -> bool:
        return self.random.random() < chance
