"""Extraction from invented pages."""

import pytest

from tablelab.llm import extraction

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
<body class="page-7"><nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies</div>
<div class="layout"><div class="sidebar"><p>%(side)s</p></div>
<div class="story s%(n)d"><h1>Title&nbsp;%(n)d</h1><p>One <b>bo</b>ld
 word &amp; more.<p>Second<br>line &#233;.<form><input>Mail</form><ul><li>a<li>b</ul>
<div class="comments"><p>%(comment)s</p></div></div></div><footer>&copy; us</footer></body></html>"""


def page(n, side=30, comment=60):
    return PAGE % {"n": n, "side": "side " * side, "comment": "nice " * comment}


def test_article_text_of_odd_markup(spark):
    rows = [(i, f"https://Site.example:80/{i}", page(i), "h", "p") for i in range(20)]
    rows += [(100, "https://site.example/x", None, "", ""), (101, None, "", "", ""), (102, "junk", "just text &lt;", "", ""),
             (103, "https://site.example/y", "<article><p>Other layout</article>" + "<!-- cut", "", ""),
             (104, "http://big.example/", f"<main>{'<p>word' * 100_000}", "", ""), (104, "http://big.example/", "<p", "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, path string")
    got = extraction.extract_pages(pages).collect()
    text = {r.page_id: r.text for r in got if r.page_id < 104}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    for i in range(20):
        assert text[i] == f"Title {i} One bold word & more. Second line é. a b"
    assert [text[i] for i in (100, 101, 102, 103)] == ["", "", "just text <", "Other layout"]
    assert max(r.n_chars for r in got) == 499_999
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_host_outvotes_a_misleading_page(spark):
    """On one page the teasers outweigh the short article; the host's other pages show where it is."""
    usual = "<body><div class=teasers><p>{}</p></div><div class=text><p>{}</p></div>"
    rows = [(i, "http://a.example/", usual.format("see also", "story " * 40)) for i in range(5)]
    rows.append((9, "http://a.example/", usual.format("see also " * 50, "short story")))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_pages(pages).collect()}
    assert got[9] == "short story"
    joined = extraction.extract_pages(pages, broadcast_bytes=0)
    assert {r.page_id: r.text for r in joined.collect()} == got


def test_title_and_lead_around_the_inner_container():
    story = "<p>" + "A sentence of the story. " * 40
    post = "<div class=post><h1>Title</h1>{}<div class=content>" + story + "</div></div>"
    page = "<body><div class=latest><a href=/>Other story</a></div>" + post + "<div class=end>Made by us</div>"
    for lead in ("<p>Short lead.</p>", "<div class=lead><p>" + "A long lead. " * 12 + "</p></div>"):
        text = extraction.main_text(page.format(lead))
        assert text.startswith("Title " + lead.split("<p>")[1][:11]) and text.endswith("story.")
    teasers = "<div class=teasers>" + "<p><a href=/>Another story to read</a> and what it is about</p>" * 3 + "</div>"
    assert extraction.main_text(f"<body><div class=content>{story}</div>{teasers}").endswith("story.")


def test_names_made_from_headings_keep_their_text():
    body = ("<h1 id=notice>Title</h1><p class=share-price>Opening.</p><h2 id='search-results'>Search results</h2><p>Found.</p>"
            "<section id='related-work'><h2>Related work</h2><p>Others <a href=/>did</a> this.</p></section>"
            "<div class=social-history><p>Social history.</p></div>")
    links = "<div class=related-posts><a href=/1>One</a> <a href=/2>Two</a></div><div class='x share'>Share this</div>"
    for tag in ("article", "div"):
        assert extraction.main_text(f"<body><{tag}>{body}{links}</{tag}>") == (
            "Title Opening. Search results Found. Related work Others did this. Social history.")


STORY = "<h1>Title</h1><p>" + "A sentence of the story. " * 20 + "</p><p>The end.</p>"
TOLD = "Title " + "A sentence of the story. " * 20 + "The end."


@pytest.mark.parametrize("page", [
    "<body><form action=/post>{}</form>",
    "<body><form><div id=menu><a href=/>Home</a></div><div class=text>{}</div><input type=submit></form>",
    "<div class='content has-sidebar'><article>{}</article><div class=sidebar>Side</div></div>",
    "<div class='content no-sidebar'><article>{}</article></div>",
    "<div class='site has-header-image'><article>{}</article></div>",
    "<body><div class='elementor-widget'>{}</div><div class=site-footer>Made by us</div>",
    "<body><div class='widget'>{}</div>",
    "<body><nav><a href=/>Home</a><article>{}</article><footer>Us</footer>",
    "<body><nav><a href=/>Home</a><main>{}</main></body>",
    "<body><aside><article><h2>Other</h2>Teaser</article></aside><article>{}</article>",
    "<body><article>{}<section id=comments><p>I like it</p></section></article>",
    "<body><div>{}<section id=comments><p>I like it</p></section></div>",
    "<body><article>{}<div id=comments><article class=comment>I like it a lot</article></div></article>",
    "<body><article>{}<p class=ad>Buy this</p><p class=comment>Nice</p><b><span class=advert>Buy</span></b></article>",
    "<body><article>{}<ol class=comment-list><li><article>" + "I disagree with all of it. " * 60 + "</article></ol></article>",
])
def test_frames_stay_and_furniture_goes(page):
    assert extraction.main_text(page.format(STORY)) == TOLD


@pytest.mark.parametrize("head", ["<header><h1>Title</h1>By <b>us</b></header>", "<div class=entry-header><h1>Title</h1><i>1 May</i></div>",
                                  "<header class=entry-header><div><h1>Title</h1></div><nav><h2>More</h2></nav></header>"])
def test_title_in_the_header_of_an_article(head):
    story = STORY.split("</h1>")[1]
    assert extraction.main_text(f"<body><header><h1>Site</h1></header><article>{head}{story}</article>") == TOLD


@pytest.mark.parametrize("mess", ["<div>", "<b>", "<b></i>", "<nav>", "<div class=a>x", "<b><p>", "<article>"])
def test_unclosed_elements_by_the_thousand(mess):
    assert extraction.main_text(mess * 20_000 + "<p>" + "Still read. " * 9).endswith("Still read.")
