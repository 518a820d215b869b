import re
from html import unescape
from itertools import product
from random import Random

import pytest

from adtally.llm import queries
from adtally.llm.dom import Forest
from adtally.llm.html_extraction import decode, extract_main_text, fit
from tests.llm.support import to_multiset, generate_prose, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string, text string"
TITLE = generate_prose(6, 1)
FIRST = generate_prose(70, 2)
SHORT = "Yes."
LAST = generate_prose(45, 3)
BODY_TEMPLATE = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SHORT}</p>{{}}<p>{LAST}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_prose(2, n)}</a>" for n in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div class='comment'><b>reader</b><p>{generate_prose(90, n)}</p></div>"
    for n in range(4)
)
PAGE_LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article>{BODY_TEMPLATE.format('')}</article>"
    f"<section id='comments'><h2>Replies</h2>{COMMENTS_HTML}</section></main>"
    f"<aside><p>{generate_prose(80, 4)}</p></aside><footer><p>{generate_prose(30, 5)}</p></footer>",
    f"<div class='cookieBanner'><p>{generate_prose(25, 6)}</p></div><div id='menu'>{LINKS_HTML}</div>"
    f"<div class='post-content'>{BODY_TEMPLATE.format(f'<div class=ad-slot>{generate_prose(20, 7)}</div>')}</div>"
    f"<div class='sidebar'><p>{generate_prose(60, 8)}</p></div><div id='footer'>{generate_prose(9, 9)}</div>",
    f"<div><div>{LINKS_HTML}</div><div>{BODY_TEMPLATE.format('')}</div><div>{LINKS_HTML}</div></div>",
    f"<body class='has-sidebar'><nav>{LINKS_HTML}</nav><article>"
    f"{BODY_TEMPLATE.format('<form><p>Sign up now</p><button>Go</button></form>')}"
    f"<div class='comments'>{COMMENTS_HTML}</div></article>",
    f"<table><tr><td>{LINKS_HTML}<td>{BODY_TEMPLATE.format('')}</table>",
    f"<header><h1>Site</h1></header><article><header><h1>{TITLE}</h1></header>"
    f"<div>{FIRST}</div><div>{SHORT}</div><div>{LAST}</div></article>",
    BODY_TEMPLATE.format(""),
]


def extract_text_blocks(html):
    return [text for text in Forest([html]).text if text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f", ["a bc d e", "f"]),
        ("x<div>y</div>z</p>w<hr>v", ["x", "y", "z", "w", "v"]),
        (
            "<P TITLE='a>b'>&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2</P>",
            ["<p> &amp; é😀 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p>a<span hidden>b</span>c<button>d</button></p><div style='display: none'>e",
            ["ac"],
        ),
        ("<ul><li>a<li>b</ul></div></span>c<a href='", ["a", "b", "c"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long references"
        ),
        ("", []),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, expected):
    assert extract_text_blocks(html) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<script ", "<!--", '<a b="', "</x>", "<p hidden>"]
)
def test_parses_pathological_html_in_one_pass(piece):
    assert Forest(["text" + piece * 100_000]).features().shape[0] >= 2


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_consistent_labels(seed):
    rng = Random(seed)
    parents = [rng.randrange(-1, node) if node else -1 for node in range(10)]
    log_odds = [rng.gauss(0, 1) for _ in parents]
    consistent_labellings = (
        labels
        for labels in product([False, True], repeat=10)
        if all(
            parent < 0 or labels[parent] or not selected
            for selected, parent in zip(labels, parents)
        )
    )
    best_labels = max(
        consistent_labellings,
        key=lambda labels: sum(
            score for score, selected in zip(log_odds, labels) if selected
        ),
    )
    assert decode(parents, log_odds) == list(best_labels)


def test_handles_varied_layouts_and_edge_cases_without_sample_pages(spark):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    model = fit(empty_df)
    assert extract_main_text(empty_df, model).isEmpty()

    paragraphs = [generate_prose(60, seed) for seed in range(5000)]
    cases = [(html, "\n\n".join([TITLE, FIRST, SHORT, LAST])) for html in PAGE_LAYOUTS]
    cases += [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><footer>{FIRST}</footer>", ""),
    ]
    cases += [
        (FIRST, FIRST),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    rows = [(i or None, None, *case) for i, case in enumerate(cases)] * 2
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA), model)
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_consecutive_line_breaks_end_block():
    forest = Forest(
        ["a<br>b<br>c<br>&nbsp;\n<BR/>d<br><br><br>e<p>f<br></p><p><br>g<br>h"]
    )
    assert list(filter(None, forest.text)) == ["a b c", "d", "e", "f", "g h"]


def test_comments_in_article_tags_are_not_learned_as_main_text(spark):
    def make_page_row(seed):
        title, first, second, *replies = (
            generate_prose(n, 100 * seed + n) for n in (5, 60, 61, 62, 63)
        )
        article_html = (
            f"<article><h1>{title}</h1><p>{first}</p><p>{second}</p></article>"
        )
        replies_html = "".join(
            f"<article><b>Reader</b><p>{reply}</p></article>" for reply in replies
        )
        html = f"<nav>{LINKS_HTML}</nav><main>{article_html}<section>{replies_html}</section></main>"
        return seed, None, html, "\n\n".join([title, first, second])

    rows = [make_page_row(seed) for seed in range(30)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    result_df = extract_main_text(pages, fit(pages, layouts=200, trees=6))
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_extracts_article_text_from_sample_pages(spark, usual):
    def extract_article(html):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_sample_rows(usual, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert to_multiset(queries.main_text(spark, usual)) == to_multiset(expected)
