"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import queries
from barwright.llm.html_text import find_dense_lines, extract_page_text
from tests.llm.samples import collect_by_id, words
from tests.support import read_table_rows

FIRST, SECOND, NOISE = (" ".join(words(60, seed)) for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
EXPECTED = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

LAYOUTS = {
    "marked": f"""<head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>
        <aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{NOISE}</p></div>
        <div class="wrap with-sidebar"><div class="post">{ARTICLE}</div>
        <div class="side-bar sidebar">{NOISE}</div></div>
        <section id="comments"><article><p>{NOISE * 5}</p></article></section></body>""",
    "unnamed": f"""<div><div>{MENU}</div><div><b>Sale</b> <i>now</i></div><div>{MENU}</div>
        <div>{ARTICLE}</div><div>{MENU}</div><div><span>© Site</span></div></div>""",
    "obscure": f"""<div class="a1">{MENU}</div><main><div class="b2">{ARTICLE}</div><div class="c3">
        <div class="d4"><b>Someone</b><p>{NOISE * 3}</p></div></div></main>
        <div class="e5"><p>{NOISE}</p></div>""",
    "in parts": f"""{MENU}<div><h1>Title</h1><section><p>{FIRST}<p>Short.</section>
        <div class="x"><p>{NOISE[:200]}</div><section><p>{SECOND}<p>End.</section></div>""",
    "discussed": f"<article>{ARTICLE}<article><p>{NOISE}</p></article></article>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}</table>",
    "bare": ARTICLE,
    "wrapped": f'<form><div class="content-sidebar-wrap">{MENU}<div>{ARTICLE}</div></div>',
    "interrupted": f"""<article><header><h1>Title</h1><span>By someone</span></header>
        <p>{FIRST}<div class="ad">{NOISE}</div><p>Short.<form><label>Mail</label><input></form>
        <p hidden>{NOISE}</p><p>{SECOND}<!-- {NOISE} --><button>Share</button>{MENU}<p>End.""",
    "boxed paragraphs": f"""{MENU}<div><h1>Title</h1><div class="t"><p>{FIRST}</div><h2>Short.</h2>
        <div class="t"><p>{SECOND}</div><div class="t"><p>End.</div></div>{MENU}""",
    "unlike sections": f"""{MENU}<main><h1>Title</h1><section class="a"><p>{FIRST}</section>
        <section class="b"><h2>Short.</h2><p>{SECOND}<p>End.</section></main>{MENU}""",
    "title apart": f"""<main><h1>Title</h1><div class="a">{BODY}</div>
        <div class="b"><p>{NOISE * 4}</div></main>""",
    "misleading class": f"""<div class="notice">{NOISE}</div>{MENU}
        <div class="post comments-open">{ARTICLE}</div><div>All rights kept.</div>""",
    "misleading article": f"""<article class="story social-enabled">{ARTICLE}</article>
        <div class="comments"><p>{NOISE * 5}</div>""",
    "misleading layout": f"""<div>Welcome to our site</div><div class="layout-sidebar">
        <div class="post">{ARTICLE}</div><div class="sidebar"><p>{NOISE * 5}</div></div>""",
    "titled comments": f"""<div>{ARTICLE}</div>
        <div class="comments"><h1>Comments</h1><p>{NOISE * 30}</div>""",
    "marked comments": f"""{MENU}<div class="x">{ARTICLE}</div>
        <div class="y"><article><b>Someone</b><p>{NOISE * 4}</article></div>""",
    "neighbours": f"<main><article>{ARTICLE}</article><article><p>{NOISE}</article></main>",
    "plain neighbours": f"<div><p>{NOISE}</div><div>{ARTICLE}</div><div><p>{NOISE * 2}</div>",
    "article in article": f'<article class="page">{MENU}<article>{ARTICLE}</article></article>',
    "own header": f"""{MENU}<div class="post"><div class="entry-header"><h1>Title</h1>Today</div>
        <div class="entry-content">{BODY}</div></div>""",
    "two headers": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{BODY}",
    "open anchor": f'<a name="top"><div>{ARTICLE}</div>',
    "roles": f"""<article>{ARTICLE}<div aria-hidden="true">{NOISE}</div><p role="alert">{NOISE}
        <p style="DISPLAY: none">{NOISE}<p style="visibility:hidden">{NOISE}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED


def test_keeps_lead_paragraph_between_title_and_long_body():
    page = f'<div><h1>Title</h1><p>Lead.</p><div class="text">{BODY * 9}</div></div>'
    assert extract_page_text(page).startswith(f"Title\nLead.\n{FIRST}\n")


def test_extracts_untitled_article_inside_form_but_ignores_plain_form():
    assert (
        extract_page_text(f"<form>{MENU}<article><p>{FIRST}</article></form>") == FIRST
    )
    assert (
        extract_page_text(
            f"<form><p>{NOISE}</form><div class='header'><h1>Site</h1>{NOISE}</div>"
        )
        == ""
    )


def test_tied_regions_resolve_to_first_region():
    assert (
        extract_page_text(f'<div class="a"><p>{FIRST}</p></div><td><p>{FIRST[::-1]}')
        == FIRST
    )


def test_page_texts_match_reference_on_sample_data(spark, sample_dir):
    def extract_article(page_html):
        inner_html = re.search("(?s)<article>(.*)</article>", page_html)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in inner_html.split("<p>")
        )
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        return text, len(text)

    pages = read_table_rows(sample_dir, "pages")
    result = collect_by_id(
        queries.page_texts(spark, sample_dir), "url", "text", "n_chars", key="page_id"
    )
    assert result == {
        row["page_id"]: (row["url"], *extract_article(row["html"])) for row in pages
    }


def test_handles_entities_inline_markup_and_whitespace():
    page = """<article><p> A&amp;B &lt;i&gt; &#233;&#x1F600;\n\t<b>bo</b>ld<br>next
        <a>link</a><ul><li>one<li>two</ul><pre>x  =\n1</pre>
        <p><a>A linked paragraph</a></article>"""
    assert (
        extract_page_text(page)
        == "A&B <i> é😀 bold next link\none\ntwo\nx = 1\nA linked paragraph"
    )


@pytest.mark.parametrize(
    "page", ["", " ", "<html></html>", MENU, f"<footer>{NOISE}</footer>"]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_smoothing_keeps_short_line_between_long_lines_and_drops_isolated_line():
    ratios = np.array([0, 0, 9, 0, 0, 0, 300, 3, 200, 0, 0])
    assert np.flatnonzero(find_dense_lines(ratios)).tolist() == [6, 7, 8]


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_page_text("<div>" * 20_000 + ARTICLE + "</span>" * 20_000) == EXPECTED
    )
    assert extract_page_text(f"<article>{ARTICLE * 2000}</article>") == "\n".join(
        [EXPECTED] * 2000
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <article> </body> <![ <!-- --> <script> < > &# text".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_malformed_html_yields_trimmed_non_empty_lines(page):
    assert all(
        line == line.strip() != "" for line in extract_page_text(page).splitlines()
    )
