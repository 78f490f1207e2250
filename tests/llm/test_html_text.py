"""Main text of pages made up for the test."""

import pytest

from rankkit.llm.html_text import extract_text, main_text

LONG = "This is a long paragraph of the story that tells what happened in the town, and when, and why it matters."

PAGES = {
    "marked article": (f"""<!DOCTYPE html><html><head><title>no</title><style>p {{}}</style></head><body>
        <header><h2>Site</h2></header><nav><a href="/">Home</a></nav><div class="cookie-notice">{LONG}</div>
        <main><p>{LONG}</p><article><header><h1>Title</h1></header><p><b>{LONG}<br><p>Be.</p>
        <aside>{LONG}</aside><form><p>Name</p></form><script>var t = "</p>";</script><!-- ad -->
        <section class="comments"><article class="comment"><p>{LONG}</p></article></section>
        </article></main><footer>{LONG}</footer></body></html>""", ["Title", LONG, "Be."]),
    "divisions only": (f"""<body class="with-sidebar"><div class="site-header"><a>Home</a></div>
        <ul class=menu><li><a>One</a><li><a>Two</a></ul><div id=content><h1>Title</h1><p>{LONG}<p>Short.
        <p>{LONG} &amp;&nbsp; more<br>here<ul><li>first<li>second</ul><p>{LONG}</div>
        <div id="sidebar"><p>{LONG}</p></div><div class="adBox">{LONG}</div><div>Imprint</div></body>""",
        ["Title", LONG, "Short.", f"{LONG} & more here", "first", "second", LONG]),
    "divisions as paragraphs": (f"""<div id=content><div>{LONG}</div><div>Short.</div><div>{LONG}</div></div>
        <div class=footer>{LONG}</div>""", [LONG, "Short.", LONG]),
    "no markup": ("just  text\nwith white &lt;space", ["just text with white <space"]),
    "only furniture": (f"<nav>{LONG}</nav>", []),
    "hidden": (f"<p>{LONG}</p><p style='display: none'>{LONG}</p><p hidden>{LONG}</p>", [LONG]),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert main_text(html).split("\n\n") == (want or [""])


def test_nothing_is_cut_from_long_or_deeply_nested_pages():
    paragraphs = [f"{LONG} {i}" for i in range(20_000)]
    assert main_text("".join(f"<p>{p}</p>" for p in paragraphs)) == "\n\n".join(paragraphs)
    assert main_text("<b>" * 20_000 + "x" + "</i>" * 20_000) == "x"


def test_odd_rows(spark):
    rows = [(1, None, "old"), (2, "", "old"), (3, "<p>a</p>", "old"), (3, "<p>a</p>", "old"), (None, "<p>b", None)]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r.page_id or 0, r.text) for r in extract_text(df).collect())
    assert got == [(0, "b"), (1, ""), (2, ""), (3, "a"), (3, "a")]
    assert extract_text(df.limit(0)).collect() == []
