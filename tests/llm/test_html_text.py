"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

from shopflow.llm import html_text

BLOG = """<!DOCTYPE html><html><head><title>Site | Story</title><style>p{margin:0}</style><script>var a = "<p>no</p>";</script></head>
<body class="single has-sidebar"><div id="cookie-notice"><p>We store cookies on your device to make this site better.</p></div>
<header><h1>Site</h1><nav><ul><li><a href="/">Home</a></li></ul></nav></header>
<article class="post comments-open"><header class="entry-header"><h1>The &quot;story&quot;</h1></header>
<p>First <b>pa</b>ragraph,<br>with  a break &amp; more.<div class="ad">Buy this now!</div><p>Second.</p>
<ul><li>One<li>Two</ul><form>Your name</form><footer class="entry-footer">Filed under x</footer></article>
<section id="comments"><article class="comment"><p>A reader's comment that is much longer than the whole article above it, and then goes on for a while,
and then for another while, so that it has more text than anything else on this page.</p></article></section>
<aside>Popular today</aside><footer>&copy; all rights reserved</footer></body></html>"""

LONG = "This sentence is long enough that the window over the lines surges where it stands, and not before."
UNMARKED = f"""<body><div class="x1"><ul><li><a href="a">Home</a></li><li><a href="b">News</a></li></ul></div>
<div class="x2"><h1>Title</h1></div><div class="x3"><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p>End.</p></div><div class="x4">Made in 2024</div></body>"""


def test_only_the_article_is_kept():
    assert html_text.extract_text(BLOG) == 'The "story"\nFirst paragraph, with a break & more.\nSecond.\nOne\nTwo'


def test_surge_and_dive_on_a_page_without_marks():
    assert html_text.extract_text(UNMARKED) == f"Title\n{LONG}\nShort.\n{LONG}\nEnd."


def test_pages_without_markup_or_text():
    assert html_text.extract_text("just text &amp; more") == "just text & more"
    assert [html_text.extract_text(page) for page in (None, "", "<p> </p>", "<script>x", "<nav>Home</nav>")] == [""] * 5
    assert html_text.extract_text("<form><main><p>A page in a form</p></main></form>") == "A page in a form"
    assert html_text.extract_text("<p>unclosed <b>tags<p>next <i>one") == "unclosed tags\nnext one"


def test_long_pages_are_kept_whole():
    page = "<article>" + "".join(f"<p>{i}</p>" for i in range(50_000)) + "</article>"
    assert html_text.extract_text(page) == "\n".join(map(str, range(50_000)))


def test_extract_keeps_rows_and_other_columns(spark):
    rows = [(1, BLOG, "old", 5), (1, BLOG, "old", 5), (2, None, "old", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, place int")
    found = html_text.extract(pages)
    assert sorted(found.columns) == ["page_id", "place", "text"]
    assert sorted((r.page_id, r.place, r.text[:11]) for r in found.collect() if r.text) == [(1, 5, 'The "story"')] * 2
    assert html_text.extract(pages.limit(0)).count() == 0


def test_every_page_of_the_table_has_a_row(spark, odd):
    found = html_text.page_texts(spark, odd).toPandas()
    pages = spark.read.parquet(f"{odd}/pages.parquet").toPandas()
    assert sorted(found.page_id) == sorted(pages.page_id)
    assert (found.n_chars == found.text.map(len)).all() and found.text[found.n_chars > 0].str.contains("<p>|© |track[(]").sum() == 0
