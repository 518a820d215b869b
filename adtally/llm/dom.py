"""Parse HTML pages into trees of block elements and text nodes, and extract node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?:\s[^>]*+)?(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Keep at most eight digits: that already exceeds the Unicode range, and Python rejects thousands.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML elements grouped by role.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_TAG_FEATURES = {
    "main_tag": {"article", "main"},
    "article_tag": {"article"},
    "frame_tag": {"aside", "dialog", "footer", "form", "header", "menu", "nav"},
    "prose_tag": {"blockquote", "p", "pre"},
    "title_tag": {"h1"},
    "heading_tag": _HEADING_TAGS,
    "list_tag": {
        "dd",
        "dl",
        "dt",
        "li",
        "ol",
        "table",
        "tbody",
        "td",
        "th",
        "tr",
        "ul",
    },
}
# Tokens in class, id and role attributes that commonly indicate main content or boilerplate.
_TOKEN_FEATURES = {
    "main_token": set("article content entry main post prose story".split()),
    "frame_token": set(
        "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs byline "
        "comment comments complementary consent contentinfo cookie cookies copyright disclaimer "
        "discussion foot footer gdpr header legal login masthead menu modal nav navbar navigation "
        "newsletter notice pager pagination popup promo recommended related replies reply respond "
        "search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
        "topbar widget".split()
    ),
}
_MARKUP_FEATURES = [*_TAG_FEATURES, *_TOKEN_FEATURES]
_HIDDEN = -1


class Forest:
    """DOM nodes of multiple pages in document order. A subtree spans from its root up to its `end`.

    Each page has a root whose `parent` is -1. Text nodes are leaves and the only nodes with
    `text`. Scripts, styles, comments, controls and hidden elements are skipped.
    """

    def __init__(self, pages: Iterable[str]):
        nodes = []
        traits_cache = {}
        for html in pages:
            _PageParser(nodes, traits_cache).read(html)
        *numeric_fields, self.text = zip(*nodes)
        self.parent, self.end, self.depth, self._traits, self._link_chars = map(
            np.array, numeric_fields
        )
        self.chars = np.fromiter(map(len, self.text), np.int64)
        self.page = np.cumsum(self.parent < 0) - 1

    def has(self, feature: str) -> np.ndarray:
        """Return a mask of the nodes with a markup feature. Text nodes inherit from their parent."""
        return (self._traits >> _MARKUP_FEATURES.index(feature) & 1).astype(bool)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the elements selected by `mask` among each node and its ancestors."""
        mask = mask & (self.chars == 0)
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts)

    def frame(self) -> np.ndarray:
        """Return a mask of the nodes with boilerplate markup and no title in their subtree."""
        has_boilerplate_markup = self.has("frame_tag") | self.has("frame_token")
        return has_boilerplate_markup & (self.below(self.has("title_tag")) == 0)

    def features(self) -> np.ndarray:
        """Return one row per node with subtree density, markup, position and sibling features."""
        node_ids = np.arange(len(self.parent))
        parent = np.where(self.parent < 0, node_ids, self.parent)
        root = np.flatnonzero(self.parent < 0)[self.page]
        chars = self.below(self.chars)

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        link_density = safe_divide(self.below(self._link_chars), chars)
        page_share = safe_divide(chars, chars[root])
        char_offsets = np.cumsum(self.chars) - self.chars
        cumulative_titles = np.cumsum(self.has("title_tag"))
        n_siblings = np.bincount(parent, chars > 0, len(node_ids))[parent]
        max_child_chars = np.zeros(len(node_ids), np.int64)
        np.maximum.at(max_child_chars, parent, np.where(self.parent < 0, 0, chars))
        # Count the non-link characters in each element's own paragraphs, then take the page maximum.
        prose_chars = np.bincount(
            parent[parent], self.chars - self._link_chars, len(node_ids)
        )
        max_prose_chars = np.maximum.reduceat(
            prose_chars, np.flatnonzero(self.parent < 0)
        )[self.page]
        columns = [
            self.chars > 0,
            np.log1p(chars),
            self.below(self.chars > 0),
            chars / (self.end - node_ids),
            link_density,
            page_share,
            self.depth,
            safe_divide(char_offsets - char_offsets[root], chars[root]),
            safe_divide(char_offsets - char_offsets[root] + chars, chars[root]),
            cumulative_titles - cumulative_titles[root],
            n_siblings,
            safe_divide(chars, chars[parent]),
            safe_divide(chars, max_child_chars[parent]),
            safe_divide(chars[parent], n_siblings),
            self.above(chars < max_child_chars[parent]),
            link_density[parent],
            page_share[parent],
            page_share[parent[parent]],
            safe_divide(prose_chars, max_prose_chars),
            safe_divide(prose_chars, max_prose_chars)[parent],
            self.below(self.has("title_tag")) > 0,
        ]
        has_title_child = np.bincount(parent, self.has("title_tag"), len(node_ids)) > 0
        for mask in (
            *map(self.has, _MARKUP_FEATURES),
            self.frame(),
            has_title_child,
            prose_chars == max_prose_chars,
        ):
            ancestor_counts = self.above(mask)
            coverage = safe_divide(
                self.below(self.chars * (ancestor_counts > 0)), chars
            )
            columns += mask, ancestor_counts, coverage, coverage[parent], coverage[root]
        return np.array(columns, np.float32).T


class _PageParser:
    """Appends one page's nodes to `nodes`, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self, nodes: list[list], traits_cache: dict[tuple[str, str], int]):
        self.nodes = nodes
        self.known_traits = traits_cache
        self.open = [("", len(nodes))]
        self.open_tags = Counter()
        self.run, self.link_chars = [], 0
        self.in_link = self.after_break = False
        nodes.append([-1, 0, 0, 0, 0, ""])

    def read(self, html: str) -> None:
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        while self.open:
            self._close()

    def _text(self, text: str) -> None:
        if self.open[-1][1] != _HIDDEN:
            self.run.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            self.link_chars += self.in_link * len(self.run[-1])
            self.after_break = self.after_break and self.run[-1].isspace()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in _INVISIBLE_TAGS:
            # Two consecutive <br> tags render a blank line, which separates paragraphs like <hr>.
            if tag == "hr" or tag == "br" and self.after_break:
                self._end_run()
            elif tag == "br":
                self._text(" ")
                self.after_break = True
            return
        # A <header> inside the main content holds the article title, not the site banner.
        is_article_header = tag == "header" and (
            self.open_tags["article"] or self.open_tags["main"]
        )
        element = "div" if is_article_header else tag, attributes
        traits = self.known_traits.get(element)
        if traits is None:
            traits = self.known_traits[element] = _traits(*element)
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while self.open[-1][0] == "p" or self.open[-1][0] in implied_end_tags:
                self._close()
        parent = self.open[-1][1]
        if _HIDDEN in (traits, parent):
            self.open.append((tag, _HIDDEN))
        elif tag in _INLINE_TAGS:
            self.in_link |= tag == "a"
            return
        else:
            self._end_run()
            self.open.append((tag, len(self.nodes)))
            self.nodes.append([parent, 0, len(self.open) - 1, traits, 0, ""])
        self.open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self.open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag == "p":
            self._end_run()

    def _close(self) -> str:
        self._end_run()
        tag, node = self.open.pop()
        self.open_tags[tag] -= 1
        if node != _HIDDEN:
            self.nodes[node][1] = len(self.nodes)
        return tag

    def _end_run(self) -> None:
        parent = self.open[-1][1]
        if not self.run or parent == _HIDDEN:
            return
        if text := " ".join("".join(self.run).split()):
            link_chars = min(self.link_chars, len(text))
            traits = self.nodes[parent][3]
            self.nodes.append(
                [parent, len(self.nodes) + 1, len(self.open), traits, link_chars, text]
            )
        self.run, self.link_chars = [], 0


def _traits(tag: str, attributes: str) -> int:
    """Return an element's markup features as a bitmask, or `_HIDDEN` if its text is not visible."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or _HIDING_STYLE.search(attrs.get("style", ""))
    ):
        return _HIDDEN
    if tag in _INLINE_TAGS:
        return 0
    attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    tokens = {token.lower() for token in _TOKEN.findall(attr_text)}
    flags = [tag in tags for tags in _TAG_FEATURES.values()]
    flags += [not tokens.isdisjoint(keywords) for keywords in _TOKEN_FEATURES.values()]
    return sum(bit << position for position, bit in enumerate(flags))
