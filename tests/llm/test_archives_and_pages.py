import datetime as dt
import re
import time
from html.parser import HTMLParser

import pandas as pd
import pytest
from pyspark.sql import functions as F

from supplymart.llm import html_extraction as html
from supplymart.llm import warc_archive as warc
from supplymart.session import job_space


def test_archives_round_trip(spark):
    # Pages made up for the test: copies, empties, binary-looking text and a separator within the payload.
    odd = [(5, "http://a.example/x y\r\nz", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "u", None), (8, "u", ""), (7, "u", warc.SEPARATOR * 3),
           (6, "u", "é" * 70_000), (6, "u", "é" * 70_000)]
    pages = spark.createDataFrame([(*p, "extra") for p in odd], "page_id long, url string, html string, digest string").repartition(3)
    path = job_space(spark, "archive_test")
    warc.write_archives(pages, path, dt.datetime(2026, 1, 1))
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    first = {}
    for page, _, text in sorted(odd, key=lambda p: p[0]):
        first.setdefault(text or "", page)
    expected = set()
    for page, _, text in odd:
        data, origin = (text or "").encode(), first[text or ""]
        expected.add((page, len(data), warc.payload_digest(data), "response" if page == origin else "revisit", None if page == origin else origin))
    assert found == expected


def test_archive_files_stay_below_a_set_size(spark):
    # Pages of random digits made up for the test: they hardly compress.
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 2).alias("html"))
    path = job_space(spark, "archive_test")
    warc.write_archives(pages.coalesce(1), path, portion_bytes=2000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 3 and max(sizes) <= warc.PORTIONS_PER_FILE * 2000 + warc.DICTIONARY_BYTES + 8
    found = warc.read_archives(spark, path)
    assert sorted(r.page_id for r in found.collect()) == list(range(3000))


def test_empty_page_table_gives_no_records(spark):
    path = job_space(spark, "archive_test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="content c12"><h2>Head&shy;line &amp; more</h2><p>First  <b>bold<br>line
<p>Second &lt;tag&gt; <script>var t="</p>";</script>end</div><aside>Side</aside><div id="comments"><p>Nice long comment text here</div>
<form><p>Sign up</p></form><footer>&copy; site</footer></body></html>"""


def test_main_text_without_the_page_around_it():
    text = "Head­line & more\n\nFirst bold line\n\nSecond <tag> end"
    assert html.vote(PAGE) == "body>div.c#.content"
    assert html.main_text(PAGE, html.vote(PAGE)) == text
    assert html.main_text(PAGE, "body>article") == text
    assert html.main_text(None, None) == html.main_text("", "body") == html.main_text("<nav>x</nav>", None) == ""


def test_keeps_all_prose_of_pages_without_an_article_element():
    # Pages made up for the test.
    long = "A long story. " * 40
    menu = '<div class="links"><a href=/a>One thing</a> <a href=/b>Another thing</a></div>'
    headed = f'<body>{menu}<div class="post"><h1><a href=/>Headline</a></h1><p>The lead<div class="entry"><p>{long}</div></div></body>'
    sections = f'<body>{menu}<div class="intro"><p>First part</div><div class="rest"><p>{long}</div><div class="end">The last part.</div></body>'
    for host_path in (None, "body>div.entry", html.vote(headed), html.vote(sections)):
        assert html.main_text(headed, host_path) == f"Headline\n\nThe lead\n\n{long.strip()}"
        assert html.main_text(sections, host_path) == f"First part\n\n{long.strip()}\n\nThe last part."


@pytest.mark.parametrize("wrapper", ["page no-sidebar", "wrapper has-banner", "layout right-sidebar"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_wrappers_named_after_their_layout_keep_the_page(wrapper, element):
    # A page made up for the test.
    page = (f'<body><div class="{wrapper}"><{element}><h1>Headline</h1><p>A story of some length.</{element}><div class="sidebar"><p>Aside</div></div>'
            '<div id="comments"><article class="comment"><p>' + "A remark. " * 5 + "</article></div></body>")
    assert html.main_text(page, html.vote(page)) == "Headline\n\nA story of some length."


def test_hosts_agree_on_a_path(spark):
    short = '<body><div class="story s2">Short.</div><div class="links">A much longer list of other things on this site</div></body>'
    long = '<body><div class="story s1">' + "A long story. " * 20 + '</div><div class="links">Other things</div></body>'
    rows = [(i, "http://h.example/%d" % i, long, "p") for i in range(3)] + [(9, "http://H.example?q", short, "p"), (10, None, short, "p"), (11, "http://h.example", None, "p")]
    found = {r.page_id: r.text for r in html.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}
    assert found[9] == "Short." and found[10].startswith("A much longer") and found[11] == ""


def test_extracts_the_articles_of_generated_pages(spark, sf_small):
    pages = pd.read_parquet(f"{sf_small}/pages.parquet")
    found = {r.page_id: r for r in html.run_html_extraction(spark, sf_small).collect()}
    assert len(found) == len(pages)
    for page in pages.itertuples():
        text = found[page.page_id].text
        assert text == article_text(page.html) and found[page.page_id].n_chars == len(text)


class Articles(HTMLParser):
    """The blocks of a page's article elements, read by the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.depth, self.blocks = 0, [""]

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "article"
        if tag in ("p", "h1", "article"):
            self.blocks.append("")
        elif tag == "br":
            self.blocks[-1] += " "

    def handle_endtag(self, tag):
        self.depth -= tag == "article"
        if tag in ("p", "h1", "article"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.depth:
            self.blocks[-1] += data


def article_text(page):
    parser = Articles()
    parser.feed(page)
    return "\n\n".join(" ".join(b.split()) for b in parser.blocks if b.strip())


# Pages made up for the tests below.
STORY = "<h1>Headline</h1>" + "<p>A sentence of the story itself.</p>" * 4


@pytest.mark.parametrize("kept", [
    "".join(f'<div class="elementor-widget"><p>Paragraph {i} of the story.</p></div>' for i in range(4)),
    '<section id="related-work"><h2>Related work</h2><p>Others wrote about it too.</p></section>',
    '<section id="sharing"><h2>Sharing</h2><p>Files are shared by all of them.</p></section>',
    '<section id="notice-periods"><h2>Notice</h2><p>Three months are usual here.</p></section>',
    '<p>One <big>big</big> <strike>old</strike> <acronym>ABC</acronym> <ruby>字<rt>ji</rt></ruby> <x-y>word</x-y>.</p>',
])
def test_articles_stay_whole(kept):
    for element in ("article", "main"):
        page = f"<body><nav>Menu</nav><{element}>{STORY}{kept}</{element}><footer>Foot</footer></body>"
        blocks = html.main_text(page, html.vote(page)).split("\n\n")
        expected = [" ".join(re.sub("<[^>]*>", "", b).split()) for b in re.split("</?(?:p|h1|h2|div|section)[^>]*>", STORY + kept)]
        assert blocks == [b for b in expected if b]


@pytest.mark.parametrize("dropped", [
    '<ol class="breadcrumb"><li><a href=/>Home</a><li>News</ol>', '<p class="advert">Buy two cars today and pay for one.</p>',
    '<ul class="share-buttons"><li><a href=/>Post it</a></ul>', '<ol class="comment-list"><li><p>I liked this story a lot.</p><li>Me too, it was great.</ol>',
    '<p class="ad">Buy now. <p class="notice">This page moved to another place.</p>', '<div id="td-ad-box"><p>Cheap shoes for all of you.</p></div>',
    '<form><p>Your address, please.</p></form>', '<p><button>Copy</button></p>', '<div class="related"><a href=/>Another story of today</a></div>',
])
def test_clutter_within_articles_is_dropped(dropped):
    for element in ("article", "main"):
        page = f"<body><{element}>{STORY}{dropped}<p>The end is here.</p></{element}></body>"
        assert html.main_text(page, html.vote(page)) == "\n\n".join(["Headline", *["A sentence of the story itself."] * 4, "The end is here."])


@pytest.mark.parametrize("piece", ["<div>", "<div>x", '<p title="5" tall">word', "<a href='x", '<b c="', "<svg>", "<button>", "</div>", "<li>a", "<!-", "a<b ", "<p><ul><li>x"])
def test_broken_megabytes_are_read_within_seconds(piece):
    page = STORY + piece * (1_000_000 // len(piece))
    start = time.perf_counter()
    assert "A sentence of the story itself." in html.main_text(page, html.vote(page))
    assert time.perf_counter() - start < 30
