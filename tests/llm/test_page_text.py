"""Main text of made-up pages: structure, entropy between the pages of a host, and odd markup."""

from vitrine.llm.page_text import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>
 word.<br>Next<p title="a > b">Two&nbsp;&#233;</p><aside>Side</aside><form><p>Mail</p></form><ul><li>x<li>y</ul>
<div id="comments"><p>First!</p></div></article><div class="ad">Buy</div><footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example.com/1", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "a < b &am", "x"), (None, "u", "<p>cut <b", "x")],
        "page_id long, url string, html string, text string",
    )
    rows = [tuple(r) for r in main_text(pages.coalesce(1), "page_id", "url", "html").collect()]
    text = "Title & more\nOne bold word. Next\nTwo é\nx\ny"
    assert sorted(rows, key=str) == sorted(
        [(1, "http://a.example.com/1", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (3, "u", "a < b &am", 9), (None, "u", "cut", 3)], key=str
    )


def test_text_that_a_host_repeats_is_dropped_outside_articles(spark):
    plain = "<body><div class='x'>Same on all pages</div><div class='y'><p>Own text {i}</p></div></body>"
    marked = "<body><article><p>Copied article</p></article></body>"
    rows = [(i, f"http://h.example.com/{i}", plain.format(i=i)) for i in range(20)]
    rows += [(100 + i, f"http://h.example.com/c{i}", marked) for i in range(20)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()}
    assert got == {i: f"Own text {i}" for i in range(20)} | {100 + i: "Copied article" for i in range(20)}


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string"), "page_id", "url", "html").count() == 0


def _texts(spark, pages: list[str], host: str = "h.example.com") -> list[str]:
    rows = [(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    return [r.text for r in got.orderBy("page_id").collect()]


def test_repeated_notice_in_articles_goes_but_copied_articles_stay(spark):
    page = "<article><h1>Title {i}</h1><h2>Summary</h2><p>Body {i}</p><div class='x1'>Read our terms</div></article>"
    assert _texts(spark, [page.format(i=i) for i in range(30)]) == [f"Title {i}\nSummary\nBody {i}" for i in range(30)]
    assert _texts(spark, [page.format(i=1)] * 30) == ["Title 1\nSummary\nBody 1\nRead our terms"] * 30


def test_teaser_is_not_the_article(spark):
    page = "<div class='story'><p>A long story about many things.</p></div><article><p>Read more</p></article>"
    assert _texts(spark, [page]) == ["A long story about many things."]


def test_misleading_names(spark):
    page = """<article><p>Text {i}</p><section class="related-work"><p>Others did {i}</p></section><p class="share-price">{i} euros</p>
    <div class="related-posts">More</div><div class="share-buttons">Post it</div><div class="google-ad">Buy {i}</div><p id="comment-{i}">Nice {i}</p></article>"""
    assert _texts(spark, [page.format(i=i) for i in range(30)]) == [f"Text {i}\nOthers did {i}\n{i} euros" for i in range(30)]


def test_page_inside_a_form(spark):
    assert _texts(spark, ["<form><label>Search</label><main><p>Body</p><form><p>Your mail</p></form></main></form>"]) == ["Body"]


def test_very_long_page(spark):
    page = "<article>" + "<p>one two</p>" * 50_000 + "</article>" + "<div>" * 20_000
    assert _texts(spark, [page]) == ["\n".join(["one two"] * 50_000)]
