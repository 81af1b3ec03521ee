"""Test main-text extraction on synthetic pages with various layouts and on the sample data."""

import html
import random
import re

import pytest

from tallybook.llm import queries
from tallybook.llm.html_text import extract_main_text, extract_article_text
from tallybook.sources.literal import create_literal_df
from tests.llm.corpus import (
    get_final_plan,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.specification import get_sample_tables_path

BLOCKS = [
    "A title",
    generate_text(1, 70),
    "Short.",
    "A heading",
    generate_text(2, 90),
    "One",
    "Two",
    "The end.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(9))
    + "</ul>"
)
OTHER = f"<p>{generate_text(3, 120)}</p>"
LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
    "named": (
        f'<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class="story">{BODY}</div>'
        f'<div class="reader-comments">{OTHER * 3}</div></div><div role="contentinfo">{OTHER}</div>'
    ),
    "unnamed": f"{LINKS}<div><b>Buy now</b></div><div>{BODY}</div><div><p>Made by us</p></div>{LINKS}",
    "unnamed and wordy": (
        f"<div>{generate_text(4, 60)}</div>{LINKS}<div><div>{BODY}</div><div><h3>About us</h3>{OTHER}</div></div>"
        f"<div><h3>Your views</h3>{f'<div><b>Reader</b>{OTHER}</div>' * 4}</div><div>{OTHER}</div>"
    ),
    "flat": f"{LINKS}<div>Buy now</div>{BODY}<div><h3>Your views</h3><div><b>Reader</b>{OTHER}</div></div>",
    "sections": LINKS
    + BODY.replace("</h1>", "</h1><section>").replace(
        "<h2>", "</section><section><h2>"
    ),
    "title apart": '<div class="post-header">'
    + BODY.replace("</h1>", '</h1></div><div class="post-body">'),
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Made by us</table>",
    "in a form": f"<form><div>{LINKS}</div><div>{BODY}</div><button>Send</button></form>",
    "unclosed menu": f"<nav>{LINKS}<main>{BODY}</main>",
    "comments inside": f"<article>{BODY}<article>{OTHER}</article><form>{OTHER}</form></article>",
    "teasers": f"<main><article>{BODY}</article><article><p>Read on</p></article></main>{OTHER}",
    "story beside a teaser": f"<div>{BODY}</div><article><p>Read on</p></article>",
    "story after wordy teasers": f"<article><p>{generate_text(5, 40)}</p></article>" * 3
    + f"<div>{BODY}</div>",
    "story outside the main element": f"<main><p>Read on</p></main><div>{BODY}</div>",
    "wrapper named for its layout": (
        f'<div class="header"><h1>Site</h1><p>Our motto</p></div><div class="content-sidebar-wrap">'
        f'<div>{BODY}</div><div class="sidebar">{OTHER}</div></div>'
    ),
    "classes for topics": f'{LINKS}<div class="category-social tag-ads">{BODY.replace("h1", "h2")}</div>',
    "anchors named for topics": "<article>{}</section><section id='comments'>{}</section></article>".format(
        BODY.replace(
            "<h2>", '<section id="related-work"><h2 id="search"><span id="Social_life">'
        ),
        OTHER,
    ),
    "headers of chapters": "<article>{}</article>".format(
        BODY.replace("<h2>", '<header><h2 class="part-header">').replace(
            "</h2>", "</h2><p>By me</header>"
        )
    ),
    "hidden": f'<div>{BODY}<div hidden>{OTHER}</div><p style="display: none">Gone</p><!-- {OTHER} --></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Site</title><style>p{margin:0}</style><script>var end = "</p>";</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> Fish &amp;\n\t chi<b>ps</b>&nbsp;&#8364;5 &lt;b&gt; </p>",
            "Fish & chips €5 <b>",
        ),
        (
            '<p>See <a href="/x">this page</a> for it<span class="ad">Buy</span>.</p>',
            "See this page for it.",
        ),
        ("<div>One line<br>Another line</div>", "One line\nAnother line"),
        (
            "<article><header><h1>Title</h1><p>By me</p></header><p>Text</p></article>",
            "Title\nText",
        ),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', "x = 1 # one"),
        ("No markup at all", "No markup at all"),
        ("</div></p><![bogus]><p>Stray tags", "Stray tags"),
        (f"<nav>{LINKS}</nav><footer>Made by us</footer>", ""),
        ("<p>Cut off" + "<a " * 20_000, "Cut off"),
        ("<div>" * 20_000 + "Deep", "Deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_html_fragments(page, text):
    assert extract_article_text(page) == text


def test_handles_malformed_html():
    rng = random.Random(9)
    tags = "p div li td tr article main nav header form script a b br h1 table".split()
    parts = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        "<p/>",
        "<!",
        "<![",
        "&#",
        "<",
        "x y",
    ]
    for _ in range(3000):
        text = extract_article_text(
            "".join(rng.choices(parts + ["words "] * 9, k=rng.randrange(40)))
        )
        assert not text or all(
            line and line == line.strip() for line in text.split("\n")
        )


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_page_blocks = [generate_text(seed, 40) for seed in range(3000)]
    rows = [
        (1, None),
        (2, ""),
        (3, BODY),
        (3, BODY),
        (None, "".join(f"<p><b>{block}<br>" for block in long_page_blocks)),
    ]
    pages_df = create_literal_df(spark, rows, "page_id long, html string")
    pages_df = with_conflicting_columns(pages_df.selectExpr("*", "1 as text"))
    expected_texts = [
        "",
        "",
        "\n".join(BLOCKS),
        "\n".join(BLOCKS),
        "\n".join(long_page_blocks),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == list(
        zip([1, 2, 3, 3, None], expected_texts)
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_articles_from_sample_data(spark):
    def extract_expected_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    path = get_sample_tables_path("sf0.1")
    pages = collect_sorted_rows(queries.read_table(spark, path, "pages"))
    result_df = queries.page_main_texts(spark, path)
    assert collect_sorted_rows(result_df) == [
        (page_id, url, extract_expected_text(page), len(extract_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert "Exchange" not in get_final_plan(result_df)
