"""Articles cut out of small made-up pages, and of the pages table."""

import html
import re

import pytest

from adlens.llm import html_text
from adlens.llm.html_text import main_text, page_texts

P1 = "The first paragraph, which is long enough to count as text, has a few commas, too."
P2 = "A second one follows; it &amp; the first are the article&#8217;s body, all in all."
P2_TEXT = "A second one follows; it & the first are the article’s body, all in all."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><nav><ul><li>Home<li>News, more</ul></nav><div id=x><h1>Title</h1><p>{P1}<p>{P2}<p>End.</div><footer>(c) me, 2020.</footer>",
         f"Title\n{P1}\n{P2_TEXT}\nEnd."),
        (f"<header>Site, the best.</header><main><header><h1>T</h1></header><p>{P1}</p><div class='cookie-notice'>We use cookies, yes.</div>"
         f"<p>a<b>b</b>\n c<br>d</p><section class='comments'><p>{P1}</p></section></main>", f"T\n{P1}\nab c d"),
        (f"<div class=\"ad top\"><p>{P2}</p></div><p title='a>b'>{P1}</p><script>if (a<b) '</p>'</script><!-- <p>no</p> -->", P1),
        (f"<form><p>{P1}</p></form><div><p>{P2}</p><table><tr><td>1<td>2</table></div>", f"{P2_TEXT}\n1\n2"),
        (f"<body class='has-sidebar'><div class='content no-sidebar'><p>{P1}</p></div></body>", P1),
        (f"<div class='sidebar-right'><div class='sidebar'>Our offers.</div><p>{P1}</p><p>{P2}</p></div>", f"{P1}\n{P2_TEXT}"),
        (f"<article class='post category-social comments-open'><p>{P1}</p></article><div id=comments><p>{P1}</p><p>{P2}</p></div>", P1),
        (f"<div><p><a class='related'>See this</a>. {P1}</p><p><a class='related'>More</a></p></div>", f"See this. {P1}"),
        ("<div class=ad>Buy, now!</div><p>A text without any marks</p>", "A text without any marks"),
        ("<p>Hi", "Hi"), ("plain < text", "plain < text"), ("", ""), (None, ""), ("<p> </p>", ""), ("<p a='", "<p a='"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def article(page):
    """The text inside the article element, one block per line."""
    body = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>|<br>", body))
    return "\n".join(b for b in blocks if b)


def test_articles_of_the_pages_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r["page_id"]: r for r in page_texts(pages).collect()}
    for page in pages.collect():
        assert got[page["page_id"]]["text"] == article(page["html"])


def flat(page):
    """A page whose article lies between other blocks, without any element, link or class that tells them apart."""
    page = re.sub(r' class="[^"]*"|</?article>', "", page)
    page = re.sub(r"(</?)(?:nav|footer|header|aside)\b", r"\1div", page)
    return re.sub(r"</?(?:a|ul|li)\b[^>]*>", " ", page)


def test_paths_tell_the_article_from_what_lies_beside_it(spark, sf001, monkeypatch):
    pages = [r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    right = lambda: sum(main_text(flat(p)) == article(p) for p in pages) / len(pages)
    assert right() > 0.9
    monkeypatch.setattr(html_text, "content_blocks", lambda blocks: blocks)
    assert right() < 0.05


@pytest.mark.parametrize("wrap", ["{}", "<div>{}</div>", "<section><div>{}</div></section>"])
def test_a_page_of_plain_elements(wrap):
    text = f"<h1>Title</h1><p>{P1}</p><ul><li>one<li>two</ul><p>{P2}</p><h2>Part</h2><p>{P1}</p><p>End.</p>"
    page = f"<body><div>Home, News, Sport</div>{wrap.format(text)}<div>Copyright 2020</div></body>"
    assert main_text(page) == f"Title\n{P1}\none\ntwo\n{P2_TEXT}\nPart\n{P1}\nEnd."


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (None, "u", f"<p>{P1}</p>", "y")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r["text"], r["n_chars"]) for r in got) == [("", 0), ("", 0), (P1, len(P1))]
