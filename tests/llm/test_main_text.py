"""Main text of small made-up pages, and of a folder of pages."""

import html
import re

import pytest

from lexitally.llm.main_text import extract_main_text, inherited, main_text
from tests.conftest import tables

PROSE = "It was the end of the day and they were on their way to the house by the river, as it is told."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav><article><h1>T&amp;T</h1><p>One <b>t</b>wo&nbsp; \n three<p>4</article><footer>f", "T&T\nOne two three\n4"),
        (f"<div class='top menu'>{PROSE}</div><div><p>Short.</p><p>{PROSE}</p><p>End.</p></div><div id=comments><p>{PROSE}</p></div>", f"Short.\n{PROSE}\nEnd."),
        (f"<p>{PROSE}<script>var a='</p><p>no'</script> x</p><style>p{{}}</style><!-- <p>{PROSE}</p> -->", f"{PROSE} x"),
        (f"<p>{PROSE}</p><ul><li><a href=1>{PROSE}</a></li></ul><form>{PROSE}</form><aside>{PROSE}</aside>", PROSE),
        ("<article><p>a<div class='ad'>buy</div>b <div class='lead'>c</div></article>", "a\nb\nc"),
        ("<article><p>5 < 6 &lt;b&gt;", "5 < 6 <b>"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_undecided_blocks_follow_their_neighbours():
    assert inherited([None, True, None, None, False, None]) == [True, True, True, False, False, False]
    assert inherited([True, None, False]) == [True, True, False]
    assert inherited([None, None]) == [False, False]


def test_articles_of_pages(spark):
    pages = spark.read.parquet(f"{tables('sf0.01')}/pages.parquet")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|<footer|$)", r.html, re.S)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", "", p)).split()) for p in re.split("</?(?:p|h1)>", article)]
        assert got[r.page_id].text == "\n".join(p for p in parts if p)
        assert got[r.page_id].n_chars == len(got[r.page_id].text)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<article>a", "y"), (None, "u", "<article>a", "y")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in extract_main_text(df).collect()) == [(0, "a", 1), (0, "a", 1), (1, "", 0)]
    assert extract_main_text(df.limit(0)).count() == 0
