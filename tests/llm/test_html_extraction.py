"""Tests for HTML main content extraction. All pages are synthetic."""

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reelbook.llm.html_extraction import extract_main_text, find_content_paths
from reelbook.llm.html_page import Page
from tests.llm.corpus import prose
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
NAV_LINKS = "<a href='/'>Home</a> <a href='/?a>b'>News</a> <a href=/x/>Contact</a>"
BOILERPLATE_TEXT = (
    "Words that are no part of the article, and there are rather many of them."
)

TEMPLATES = [
    "<header><h1>Site</h1>{other}</header><main><article>{title}{body}</article><aside>{other}</aside></main>",
    "<div id=page class='has-sidebar'><div class='post post-4711'>{title}<div class=text>{body}</div></div>"
    "<div class='sideBar'><p>{other}</div></div><div id=footer>{other}</div>",
    "<form id=aspnetForm><div>{links}</div><div id=content>{title}{body}<form>{other}<input></form></div></form>",
    "<table><tr><td class=left>{links}<td class=middle>{title}{body}<tr><td class=copyright>{other}</table>",
    "<article><header>{title}<p>By someone</header><section>{body}</section><div class=ad-slot>{other}</div>"
    "<ul><li>{links}</ul><footer>{other}</footer><section id=comments><article>{other}{other}</article></section>",
    "<div class=cookie-notice>{other}</div>{title}{body}<p hidden>{other}<p style='display: none'>{other}</p>",
    "<div class=content-sidebar-wrap><div class=c1>{title}{body}</div><div class=c2><p>Short aside.</p></div></div>",
    "<nav>{links}<main><script>'</p><p>{other}'</script><!-- <p>{other} --><STYLE>p{{}}</STYLE>{title}{body}",
]


def extract_content_blocks(html):
    page = Page(html)
    return page.blocks_at(page.best_path()) if page.best_path() else []


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_from_common_layouts(template):
    paragraphs = [prose(Random(seed), 4).replace("\n", " ") for seed in range(3)] + [
        "Yes."
    ]
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    html = "<title>Tab</title>" + template.format(
        title="<h1>Title</h1>", body=body, other=BOILERPLATE_TEXT, links=NAV_LINKS
    )
    assert extract_content_blocks(html) == ["Title", *paragraphs]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> un<b>bro</b>ken<br>line \n\t&nbsp;end </p><p> </p>",
            ["unbroken line end"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F3AC; &copy &unknown; a < b",
            ["<p> &amp; é\U0001f3ac © &unknown; a < b"],
        ),
        ("<p>&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;", ["�A"]),
        ("<p><b>open<p><a href=x>link<p>text</b></i></div>", ["open", "link", "text"]),
        (
            "<ul><li>one<li>two<ul><li>three</ul>four</ul>",
            ["one", "two", "three", "four"],
        ),
        (
            "<article>before<div class=ad>x</div>after <span class=share>y</span>end",
            ["before", "after end"],
        ),
        (
            "<h2 id=related-work>Related work</h2><p>cut off <a href='",
            ["Related work", "cut off"],
        ),
        (
            f"<nav>{NAV_LINKS}</nav><div class=ad>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}</footer>",
            [],
        ),
        (
            f"<p>Site<div><h1>Title</h1><p>A <i>lead</i><div class=text>{BOILERPLATE_TEXT}</div></div>",
            ["Title", "A lead", BOILERPLATE_TEXT],
        ),
        (
            f"<div><div>{NAV_LINKS * 9}</div><div><h2>Brief</h2><p>Yes.</div></div>",
            ["Brief", "Yes."],
        ),
        (
            f"<p>{BOILERPLATE_TEXT}<pre>x <span class=comment># why</span></pre>",
            [BOILERPLATE_TEXT, "x # why"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=range(12),
)
def test_handles_markup_entities_and_whitespace(html, blocks):
    assert extract_content_blocks(html) == blocks


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/ ='\"x&!-",
                "<p>",
                "<a>",
                "</a>",
                "<div",
                "</div>",
                "<li>",
                "<h1>",
                "<header>",
            ]
        )
    )
)
def test_parses_malformed_html_and_normalizes_whitespace(parts):
    assert all(
        block == " ".join(block.split())
        for block in extract_content_blocks("".join(parts))
    )


def test_host_consensus_overrides_incorrect_page_level_path(spark):
    def make_page(number, article):
        return f"<div class='a entry-{number:04d}'><p>{article}</div><div class=b><p>{BOILERPLATE_TEXT}</div>"

    articles = [*(BOILERPLATE_TEXT.upper() * 3 for _ in range(4)), "Brief.", ""]
    pages = [
        (n, f"HTTP://user@One.example:80/{n}", make_page(n, article))
        for n, article in enumerate(articles)
    ]
    pages += [
        (6, "http://one.example/other", "<article>Own layout."),
        (7, "http://two.example", make_page(7, "Brief.")),
    ]

    actual = rows(
        extract_main_text(spark.createDataFrame(pages, PAGES_SCHEMA)),
        "page_id",
        "text",
        "by_consensus",
    )

    consensus_rows = [(n, article, True) for n, article in enumerate(articles)]
    assert sorted(actual) == [
        *consensus_rows,
        (6, "Own layout.", False),
        (7, BOILERPLATE_TEXT, False),
    ]


def test_supports_multiple_templates_per_host(spark):
    layouts = (
        ["<article>text"] * 5
        + ["<div id=story>text"] * 4
        + ["<main>text", "<article></article><p>Not found"]
    )
    pages_df = spark.createDataFrame(
        [(n, "//site.example/", html) for n, html in enumerate(layouts)], PAGES_SCHEMA
    )

    content_paths = sorted(rows(find_content_paths(pages_df), "host", "path", "votes"))
    assert content_paths == [
        ("site.example", "body article", 5),
        ("site.example", "body div#story", 4),
    ]
    assert sorted(rows(extract_main_text(pages_df), "page_id", "text")) == list(
        enumerate(["text"] * 10 + [""])
    )


def test_templates_reach_consensus_regardless_of_share_of_host_pages(spark):
    articles = list(
        enumerate([BOILERPLATE_TEXT * 3, BOILERPLATE_TEXT * 4, "Brief."] * 60)
    )
    pages = [
        (
            n,
            "site.example",
            f"<div class=t{n // 3}><p>{text}</div><div class=b>{BOILERPLATE_TEXT}",
        )
        for n, text in articles
    ]
    actual = rows(
        extract_main_text(spark.createDataFrame(pages, PAGES_SCHEMA)),
        "page_id",
        "text",
        "by_consensus",
    )
    assert sorted(actual) == [(n, text, True) for n, text in articles]


def test_consensus_rejects_path_that_is_not_main_content_in_other_templates(spark):
    layouts = [f"<p>{BOILERPLATE_TEXT}"] * 3 + [
        f"<div class={name}>{BOILERPLATE_TEXT}</div><p>Imprint" for name in "xxyy"
    ]
    pages_df = spark.createDataFrame(
        [(n, "site.example", html) for n, html in enumerate(layouts)], PAGES_SCHEMA
    )
    actual = rows(
        extract_main_text(pages_df).orderBy("page_id"), "text", "by_consensus"
    )
    assert actual == [(BOILERPLATE_TEXT, False)] * 3 + [(BOILERPLATE_TEXT, True)] * 4
