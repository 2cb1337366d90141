"""Main text of small pages. All pages are made up for these tests."""

import pytest

from snapvault.llm import html

LONG = "A sentence of the article with enough words in it to count as text."
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>'


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("just text", "just text"), ("<p>a<p>b", "a\nb"),
    (f"<body><nav>{MENU}</nav><article><h1>Title</h1><p><b>{LONG}<br>More&nbsp;&amp; \n more.<p>Short.</article><footer>&copy; x",
     f"Title\n{LONG} More & more.\nShort."),
    (f"<body><div class='top-menu'>{MENU}</div><div id=main><p>{LONG}</p><p>{LONG}</p><ul><li>One<li>Two</ul></div>"
     f"<div class=sidebar><p>{LONG}</p></div><div class='cookie-notice'>{LONG}</div></body>", f"{LONG}\n{LONG}\nOne\nTwo"),
    (f"<article><p>{LONG}</p><section><h2>Part</h2><p>{LONG}</p></section><section id=comments><p>{LONG}</p></section></article>",
     f"{LONG}\nPart\n{LONG}"),
    (f"<body><script>var p = '<p>no</p>';</script><style>p {{}}</style><!-- {LONG} --><main><p>{LONG}</p>"
     f"<form><p>{LONG}</p></form></main></body>", LONG),
    ("<p>unclosed <a href='x", "unclosed"), ("<p>1 &lt; 2 &#233;&euro;&unknown;</p>", "1 < 2 é€&unknown;"),
])
def test_main_text(page, text):
    assert html.main_text(page) == text


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=no-sidebar", "div id=search-result", "form action='/'", "div class=has-comments"])
@pytest.mark.parametrize("inner", ["article", "main", "div", "section"])
def test_names_do_not_exclude_what_holds_the_article(wrapper, inner):
    page = (f"<body><div class=menu>{MENU}</div><{wrapper}><{inner}><p>{LONG}</p><p>{LONG}</p></{inner}>"
            f"<div class=sidebar><p>Other news.</p></div></{wrapper.split()[0]}></body>")
    assert html.main_text(page) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("article", ["article", "div"])
def test_long_comments_stay_outside(article):
    comments = f"<div class=comments>{f'<article class=comment-body><p>{LONG}</p></article>' * 9}</div>"
    assert html.main_text(f"<body><div><{article}><p>{LONG}</p></{article}>{comments}</div></body>") == LONG


def test_all_rows_come_back(spark):
    rows = [(1, "u", "<p>é b</p>"), (1, "u", "<p>é b</p>"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    assert sorted(map(tuple, html.extract_main_text(pages).collect()), key=str) == [(1, "u", "é b", 3)] * 2 + [(None, None, "", 0)]
    assert html.extract_main_text(pages.limit(0)).count() == 0


def test_deep_and_long_pages():
    assert html.main_text("<div>" * 3000 + LONG) == LONG
    assert html.main_text("<body>" + f"<p>{LONG}</p>" * 5000).count("\n") == 4999
