import re
from html import unescape

from starmart.llm.pages import Page, extract_main_text, page_texts


def article(html):
    """Blocks between the article's tags, for pages whose article holds only headings and paragraphs."""
    inner = re.search("<article>(.*)</article>", html or "", re.S)
    blocks = re.split(r"</?(?:h1|p)>", inner[1]) if inner else []
    texts = [re.sub(r"\s+", " ", unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b))).strip() for b in blocks]
    return "\n".join(t for t in texts if t)


def test_articles_of_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        html = {}
        for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
            html.setdefault(r.page_id, set()).add(article(r.html))
        rows = page_texts(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
        assert all(r.text in html[r.page_id] and r.n_chars == len(r.text) for r in rows)


def test_elements_without_article_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><div id='cookie-notice'>We use</div>
    <main><h1>A &amp; B</h1><p>One <b>bo</b>ld&nbsp;word<br>two<p>Next<!-- <p>no --> one</p><aside>Also</aside><script>"</p>"</script>
    <div class="user comments"><p>First!</p></div><ul><li>x<li>y</ul>tail</main><footer>F</footer></body>"""
    assert Page(page).text(set()) == "A & B\nOne bold word two\nNext one\nx\ny\ntail"
    assert Page("plain &lt;text").text(set()) == "plain <text"
    assert Page("<div>a<span class='ad'>b</span>c").text(set()) == "a\nc"
    assert Page("<" * 5000 + '<a href="' * 2000).text(set())


def test_names_do_not_take_article_text():
    for name in ("content has-sidebar", "no-comments", "sidebar", "search-results"):
        assert Page(f"<body><div class='{name}'><h1>Title</h1><p>All of the text</p></div><p>End</p></body>").text(set()) == "Title\nAll of the text\nEnd"
    page = "<article><h2 id='related-work'>Related</h2><p>Some words on it</p><h2 id='search'>Search</h2><section id='notice-period'><p>More</p></section></article>"
    assert Page(f"<form action='/'><div class='menu'>Home</div>{page}</form>").text(set()) == "Related\nSome words on it\nSearch\nMore"


def test_headers_notices_sidebars_and_comments_go():
    """Made-up elements around an article that no tag marks."""
    around = (
        "<header>Site</header>", "<div class='site-header'>Site</div>", "<div class='notice'>Closed today</div>", "<div class='comment'>First!</div>",
        "<div class='sidebar-left'>Also</div>", "<article class='comment'><p>A comment that is much longer than all of the text it is about</p></article>",
        "<aside><article>Read this too</article></aside>", "<ul><li class='ad'>Buy</ul>",
    )
    for element in around:
        assert Page(f"<body>{element}<h1>Title</h1><p>Some words of text</p></body>").text(set()) == "Title\nSome words of text", element
    assert Page("<article><header><h1>Title</h1></header><p>Text</p></article><article class='comment'>No</article>").text(set()) == "Title\nText"
    assert Page("<ul><li class='ad'>Buy<li>one<li>two<ul><li>three</ul></ul>").text(set()) == "one\ntwo\nthree"


def test_elements_that_are_never_closed():
    for opening in ("<li>", "<td>", "<div>", "<span class='x'>"):
        html = f"{opening}word" * 50_000
        assert len(Page(html).text(set()).split()) == (1 if "span" in opening else 50_000)


def test_template_of_a_small_host_goes(spark):
    # Made-up pages: a box on each of four pages, and another on two of them.
    box, rare = "<div class='x1'><p>Call us today</p></div>", "<div><p>Rare</p></div>"
    rows = [(i, "http://a.example/x", f"<body>{box}{rare if i < 2 else ''}<p>Page {i} says something of its own</p></body>") for i in range(4)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[0] == "Rare\nPage 0 says something of its own" and out[3] == "Page 3 says something of its own"


def test_template_of_a_host_goes(spark):
    # Made-up pages that share a box whose names say nothing.
    box = '<div class="x1"><p>Call us today</p></div>'
    rows = [(i, "http://a.example/x", f"<body>{box}<div><p>Page {i} says something of its own</p></div></body>", "h") for i in range(30)]
    rows += [(90, "http://b.example/", f"<body>{box}<p>Other</p></body>", "h"), (91, None, None, "h"), (92, "", "", None)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert out[3] == "Page 3 says something of its own" and out[90] == "Call us today\nOther" and out[91] == out[92] == ""


def test_copies_of_an_article_are_no_template(spark):
    # Made-up pages: one article under many addresses, and a box that stands twice in every page.
    copy = "<body><div><p>First half</p></div><div><p>Other half</p></div></body>"
    box = '<div class="x1"><p>Call us</p></div>'
    rows = [(i, f"http://a.example/x?from={i}", copy) for i in range(40)]
    rows += [(100 + i, "http://a.example/y", f"<body>{box}<p>Page {i} says something of its own</p>{box}</body>") for i in range(30)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {out[i] for i in range(40)} == {"First half\nOther half"} and out[103] == "Page 3 says something of its own"
