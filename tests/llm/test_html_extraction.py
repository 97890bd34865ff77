"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.html_extraction import extract_main_text, extract_main_blocks
from tests.llm.samples import generate_prose, table
from tests.support.comparison import values

FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 50)
CHATTER = generate_prose(3, 400)
ARTICLE_HTML = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
BLOCKS = ["Headline", FIRST, "Short.", SECOND]
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section {n}, and more.</a>' for n in range(40)
)
COMMENTS_HTML = "".join(
    f'<div class="x"><div class="u">Reader {n}</div><p>{generate_prose(50 + n, 70)}</p></div>'
    for n in range(12)
)
TEASERS_HTML = "".join(
    f'<article class="post"><h3><a href="/">More</a></h3><p>{generate_prose(n)}</p></article>'
    for n in range(12)
)

PAGE_LAYOUTS = {
    "semantic tags": f"""
        <html><head><title>Site</title><style>p {{}}</style><script>var s = "</p><p>no";</script></head><body>
        <header><h1>Site name</h1><nav><ul>{LINKS_HTML}</ul></nav></header><div class="ad">Buy now, or never.</div>
        <main><article><header><h1>Headline</h1><p>By someone</p></header>{ARTICLE_HTML}<aside>{CHATTER}</aside>
        <footer>Filed under news.</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p><p>{CHATTER}</p></article></section></main>
        <form><p>Sign up, today.</p><button>Go</button></form><footer>&copy; Site</footer>""",
    "no marks at all": f"""
        <div><ul>{LINKS_HTML}</ul></div><div>We use cookies, sorry.</div>
        <div class="a"><div class="b"><h1>Headline</h1><div class="c">{ARTICLE_HTML}</div></div>
        <div class="d"><h3>About</h3><p>A small site, run by us.</p><p>Thanks.</p></div></div>
        <div class="e"><p>All rights reserved.</p></div>""",
    "no names at all": f"""
        <div><div><p>Welcome, reader.</p></div><div><h1 id="social">Headline</h1>{ARTICLE_HTML}</div>
        <div><p>{generate_prose(4, 60)}</p><p>{generate_prose(5, 60)}</p></div></div>""",
    "table layout": f"""
        <table><tr><td class="l"><ul>{LINKS_HTML}</ul><p>Call us.<td class="m"><h1>Headline</h1>{ARTICLE_HTML}
        <tr><td class="f">Made in a shed.</table>""",
    "frames named like furniture": f"""
        <body class="menu-open"><form id="page"><div class="content-sidebar-wrap">
        <article class="post category-social has-comments"><h1><a href="/">Headline</a></h1>{ARTICLE_HTML}</article>
        <div class="sideBar">Elsewhere.</div></div></form>""",
    "split by an advert": f"""
        <div class="story"><h1>Headline</h1><div class="part"><p>{FIRST}</p><p>Short.</p></div>
        <div class="ad-slot"><p>{CHATTER}</p></div><p hidden>Unseen.</p>
        <div class="part"><p>{SECOND}<span style="display: none">unseen</span></p></div></div>""",
    "unclosed tags": f"<article><h1>Headline</h1><p><b>{FIRST}<br><p>Short.</i></div><p>{SECOND}",
    "a long unnamed thread": f'<div class="a"><h1>Headline</h1>{ARTICLE_HTML}</div><div class="b">{COMMENTS_HTML}</div>',
    "a thread under its heading": f"<article><h1>Headline</h1>{ARTICLE_HTML}<section><h2>12 Comments</h2>{COMMENTS_HTML}</section>",
    "chatter beside the article": f"<main><article><h1>Headline</h1>{ARTICLE_HTML}</article><div><p>{CHATTER}</p></div>",
    "teasers marked like the article": f'<article class="post"><h1>Headline</h1>{ARTICLE_HTML}</article>{TEASERS_HTML}',
    "names in other languages": f"""
        <div><h1>Headline</h1>{ARTICLE_HTML}<div class="werbung">Kaufen!</div><div id="commentaires">{CHATTER}</div></div>""",
    "a labelled advert": f'<article><h1>Headline</h1>{ARTICLE_HTML}<div aria-label="Advertisement">Buy.</div></article>',
    "a header for site and post": f"""
        <header><h1>Site</h1></header><div class="post"><header><h1>Headline</h1></header><div>{ARTICLE_HTML}</div></div>""",
    "a lesser headline": f"<header><h1>Site</h1></header><article><header><h2>Headline</h2></header>{ARTICLE_HTML}</article>",
    "a titled aside": f"<article><h1>Headline</h1><aside><h1>See also</h1><p>This.</p></aside>{ARTICLE_HTML}</article>",
    "a frame without landmarks": f'<form><div><h2>Headline</h2>{ARTICLE_HTML}</div><div id="sidebar">Hello.</div></form>',
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_only_article_blocks(design):
    assert extract_main_blocks(PAGE_LAYOUTS[design]) == BLOCKS


def test_smoothing_keeps_short_article_blocks():
    short_blocks_html = """<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>So.</p></blockquote><pre>x  =\n1</pre>
        <table><tr><td>3<td>4</table><p><a href="/">A whole link</a></p>"""
    blocks = extract_main_blocks(
        f'<div class="x">Welcome!</div><div class="y"><p>{FIRST}</p>{short_blocks_html}</div>'
    )
    assert blocks == [
        FIRST,
        "Part",
        "one",
        "two",
        "So.",
        "x = 1",
        "3",
        "4",
        "A whole link",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f'<div><div class="a">{FIRST}</div><div class="b">Call us, now.</div></div>',
        f"<div>Hello!</div><p>{FIRST}</p>",
    ],
    ids=["text without paragraphs", "paragraphs without a container"],
)
def test_smoothing_does_not_cross_region_boundaries(page):
    assert extract_main_blocks(page) == [FIRST]


def test_decodes_entities_and_preserves_words_across_inline_tags():
    page = "<p> caf&eacute; &#x41;&lt;b&gt;\n\t<em>un</em>do<!-- <p>no -->ne<br>&amp;amp; </p>"
    assert extract_main_blocks(page) == ["café A<b> undone &amp;"]


def test_inline_svg_and_form_controls_do_not_split_paragraph():
    page = "<p>One <svg><g><text>label</text></g></svg>two <select><option>no<option>no</select>three.</p>"
    assert extract_main_blocks(page) == ["One two three."]


def test_code_comments_and_table_headers_are_not_boilerplate():
    code = '<pre><code>x <span class="hljs-comment"># one</span></code></pre>'
    page = f'<article><p>{FIRST}</p>{code}<table><tr class="header"><th>Year<tr><td>2020</table></article>'
    assert extract_main_blocks(page) == [FIRST, "x # one", "Year", "2020"]


def test_keeps_repeated_entries_in_main_content():
    entries = [
        text for n in range(12) for text in (f"Reader {n}", generate_prose(50 + n, 70))
    ]
    assert extract_main_blocks(f"<nav>Home</nav><div>{COMMENTS_HTML}</div>") == entries
    assert (
        extract_main_blocks(
            f"<div><h1>Headline</h1>{ARTICLE_HTML}{COMMENTS_HTML}</div>"
        )
        == BLOCKS + entries
    )


def test_empty_article_does_not_fall_back_to_boilerplate():
    assert (
        extract_main_blocks(
            f'<article></article><div class="sidebar">{ARTICLE_HTML}</div>'
        )
        == []
    )
    assert extract_main_blocks(f'<div id="comments">{COMMENTS_HTML}</div>') == []


def test_keeps_all_paths_with_tied_scores():
    assert extract_main_blocks(
        '<div class="a"><p>One, two.</p></div><div class="b"><p>Two, one.</p></div>'
    ) == [
        "One, two.",
        "Two, one.",
    ]


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_blocks("<div>" * 30_000 + "Deep." + "</span>" * 30_000) == [
        "Deep."
    ]
    assert (
        len(extract_main_blocks("<article>" + "<p>Again, and again.</p>" * 30_000))
        == 30_000
    )


@pytest.mark.parametrize("junk", ["<!--", "<a ", "<a b='", "<script>", "<![CDATA["])
def test_skips_long_unclosed_markup_in_single_pass(junk):
    assert extract_main_blocks("<p>Kept, 1 < 2.</p>" + junk * 300_000) == [
        "Kept, 1 < 2."
    ]


def test_handles_brackets_in_attributes_and_oversized_character_references():
    assert extract_main_blocks(
        f'<P title="a > b" CLASS=x>&#{"0" * 9000}65; &#{"9" * 9000};<svg/> b'
    ) == ["A \ufffd b"]


MARKUP_FRAGMENTS = "< > </ <! <![ <!-- --> ]]> & &# p div li td a b h1 svg script article nav class= ' / x . <p> </p> <a>".split()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " "]), max_size=40).map("".join))
def test_malformed_markup_yields_normalized_non_empty_blocks(html):
    assert all(
        block == " ".join(block.split()) != "" for block in extract_main_blocks(html)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (4, "<p>A.<p>B."),
        (4, "<p>A.<p>B."),
        (None, "no markup"),
    ]
    pages = table(
        spark, [(*row, 7) for row in rows], "page_id long, html string, text int"
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (4, "A.\nB.", 2),
        (4, "A.\nB.", 2),
        (None, "no markup", 1),
    ]
    assert values(extract_main_text(pages), "page_id", "text", "n_blocks") == expected
    assert extract_main_text(table(spark, [], "html string")).collect() == []
