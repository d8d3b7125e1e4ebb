"""Tests for main-text extraction across HTML layouts. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.llm.main_text import extract_main_text, extract_page_text
from tests.building import collect_column, make_df

FIRST_PARAGRAPH = "The harbour opened in May, two years late. Traffic has grown since, though slowly, and fees are to fall."
SECOND_PARAGRAPH = "Nobody expected ferries, of all things, to return; yet three lines now call daily. More may follow."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2><ul><li>Cargo</li><li>Ferries</li></ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = "\n\n".join(
    ["New harbour", FIRST_PARAGRAPH, "Outlook", "Cargo", "Ferries", SECOND_PARAGRAPH]
)
LINKS = (
    "<ul>" + '<li><a href="/x">Another story, worth reading.</a></li>' * 12 + "</ul>"
)
COMMENTS_HTML = (
    "<p>I disagree, strongly, with all of this. It is wrong, wrong, wrong; and here, at length, is why.</p>"
    * 6
)
FRAGMENTS = "< > </ <! <![ <? & &# ; = ' x <p> </p> <td> <head> <script> <a href <h1> </div>".split()

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style><script>a = "</p>"</script></head><body>
        <header><h1>Site</h1><p>All the news.</p></header><nav>{LINKS}</nav><div class="cookie-notice">{COMMENTS_HTML}</div>
        <main><article><header><h1>New harbour</h1></header>{BODY}<div class="adSlot">Buy, now!</div>
        <form><p>Sign up, today.</p></form><footer>Filed under ports.</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>""",
    "classes": f"""<body class="with-menu"><div id="header"><h1>Site</h1></div><div class="layout has-sidebar">
        <div class="post"><div class="title"><h1>New harbour</h1></div><div class="entry">{BODY}</div></div>
        <div class="comment-list">{COMMENTS_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div></div>""",
    "no hints": f"""<div class="a">{LINKS}</div><div class="b">We use biscuits.</div>
        <div class="c"><h1>New harbour</h1>{BODY}<div>{LINKS}</div></div>
        <div class="d"><p>All rights, 2026.</p></div>""",
    "numbered classes": f"""<div class="c1">{LINKS}</div><div class="c2"><h1>New harbour</h1>{BODY}</div>
        <div class="c3">{COMMENTS_HTML}</div><div class="c4"><p>All rights, 2026.</p></div>""",
    "no classes": f"<div>{LINKS}</div><div><h1>New harbour</h1>{BODY}</div><div>{COMMENTS_HTML}</div><div><p>Bye.</p></div>",
    "divided": f"""<article><header><h1>New harbour</h1></header><div><p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2></div>
        <div><ul><li>Cargo</li><li>Ferries</li></ul></div><div><p>{SECOND_PARAGRAPH}</p></div></article>""",
    "table": f"<table><tr><td class=l>{LINKS}<td class=r><h1>New harbour</h1>{BODY}<tr><td class=f>Since 1999.</table>",
    "wrapped in a form": f'<form><div class="sidebar-layout"><h1>New harbour</h1>{BODY}</div></form>',
    "form without a top heading": f"<form><div class=menu>{LINKS}</div><div><h2>New harbour</h2>{BODY}</div></form>",
    "named after its sidebar": f"""<div class="sidebar-right"><div class="post"><h2>New harbour</h2>{BODY}</div>
        <div class="sidebar">{COMMENTS_HTML}</div></div>""",
    "open to comments": f'<article class="post comments-open"><h2>New harbour</h2>{BODY}</article>',
    "inline adverts": f"""<article><h1>New harbour</h1><span class="advert">Buy, now!</span>{BODY}
        <ins class="ad">Shoes, cheap.</ins></article>""",
    "site name on top": f"<body><h1>Site</h1><article><h1>New harbour</h1>{BODY}</article>",
    "linked logo": f'<div id="top"><h1><a href="/">Site</a></h1></div><div id="c"><h2>New harbour</h2>{BODY}</div>',
    "sections without a top heading": f"""<article><section class="a"><h2>New harbour</h2></section>
        <section class="b">{BODY}</section></article>""",
    "teasers as articles": f"""<div class="c"><h1>New harbour</h1>{BODY}</div>
        <div class="d"><article><h3><a href="/x">Other</a></h3><p>A teaser, in short.</p></article></div>""",
    "headed links": f"<article><h1>New harbour</h1>{BODY}<div><h3>Read more</h3>{LINKS}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> Fish &amp;\n\t<b>chi</b>ps&#33; &lt;b&gt; &amp;amp; </p>",
            "Fish & chips! <b> &amp;",
        ),
        (
            "<article><p><b>One<br>line<br><p>Two</article><footer>Foot",
            "One line\n\nTwo",
        ),
        (
            "<p>See <a href=x>this</a> too.<!-- <p>not this</p> --><![if x]>",
            "See this too.",
        ),
        ("<p>Shown<span hidden><span>a</span>b</span> text.</p>", "Shown text."),
        ("<head><title>Site</title><p>Text.", "Text."),
        (
            "<div class=x>A long, long, long advert.</div><article><h1>Of.</h1><p>Of.</p></article>",
            "Of.\n\nOf.",
        ),
        (
            "<div class=x><p>Equal.</p></div><div class=y><p>Level.</p></div>",
            "Equal.\n\nLevel.",
        ),
        (f"<nav>Menu</nav><div class=ad>Buy.</div><article></article>{LINKS}", ""),
        (f"<div class=sidebar>{COMMENTS_HTML}</div><div class=footer>Foot.</div>", ""),
        (
            f"<div class=comments><h3>Comments</h3><div class=comment>{COMMENTS_HTML}</div></div>",
            "",
        ),
        (
            f"<div class=sidebar>{COMMENTS_HTML}<div class=ad>Buy.</div></div><p>Brief.</p>",
            "Brief.",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("plain text", "plain text"),
    ],
)
def test_extracts_text_from_small_pages(html, expected):
    assert extract_page_text(html) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_normalized_text_without_raising(fragments):
    text = extract_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_and_duplicate_rows(spark):
    htmls = [
        None,
        "",
        "<p>Same.",
        "<p>Same.",
        "<div>" * 20_000 + "Deep.",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    rows = ({"n": n, "html": html, "text": 1} for n, html in enumerate(htmls))
    pages = make_df(spark, rows, "n INT, html STRING, text INT")
    expected = [
        "",
        "",
        "Same.",
        "Same.",
        "Deep.",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert collect_column(extract_main_text(pages), "text", "n") == expected
    assert extract_main_text(pages.limit(0)).isEmpty()
