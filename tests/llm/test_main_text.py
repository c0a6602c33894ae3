"""Main text of pages made up for the test, and of held-out layouts."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertwell.llm import main_text as m

PAGES = {
    "<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title &amp; more</h1><p><b>One\n two<br><p>Three</article>"
    "<footer>&copy; Us</footer>": "Title & more\nOne two\nThree",
    "<body><div class='cookie-notice'>We use cookies.</div><div class='sidebar'><p>Other stories</p></div><main><p>The text, at some length.</p>"
    "<div class='ad'>Buy!</div><p>Its end.</p></main><div id='comments'><p>First!</p></div><form>Mail <input></form>": "The text, at some length.\nIts end.",
    "<article><p>a &lt;b&gt; <a href='x>y'>link</a>s</p><script>if (1 < 2) '</p>'</script><!-- <p>no</p> --><p>c</p></article>": "a <b> links\nc",
    "": "",
    None: "",
    "<nav>Menu</nav>": "",
    "<p" + " a='" * 50_000: "",
}


def test_pages(spark):
    df = spark.createDataFrame([(i, h, "kept") for i, h in enumerate(PAGES)], "page_id int, html string, source_html string")
    got = {r.page_id: r.text for r in m.extract_main_text(df).collect()}
    texts = list(PAGES.values())
    assert [got[i] for i in range(6)] == texts[:6]
    assert len(got) == len(PAGES)
    assert m.extract_main_text(df.limit(0)).collect() == []


@pytest.mark.parametrize("depth", [3000])
def test_deep_nesting_keeps_the_text(depth):
    page = m.parse("<article>" + "<div>" * depth + "x" + "</div>" * depth + "</article>")
    assert len(page.tags) == depth + 2
    assert m.text_of(page, np.ones(len(page.tags), dtype=bool)) == "x"


@pytest.mark.parametrize("part", ["<a ", "</ ", "<a '", '<a b="', "<!-", "<div>", "<p></b>", "<script", "<div></p>"])
def test_long_broken_markup_is_read_once(part):
    start = time.process_time()
    m.parse(part * (1_000_000 // len(part)))
    m.parse("<div>" * 100_000 + "</p>" * 100_000)
    assert time.process_time() - start < 20


@pytest.mark.parametrize("renamed", [["nav"], ["footer"], ["nav", "footer"]])
def test_parts_without_telling_tags_are_left_out(spark, sf0001, renamed):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html")
    plain = pages.withColumn("html", F.regexp_replace("html", f"<(/?)({'|'.join(renamed)})>", "<$1div>"))
    article = F.regexp_extract("html", "(?s)<article>.*</article>", 0)
    want = {r.page_id: r.text for r in m.extract_main_text(pages.withColumn("html", article)).collect()}
    assert {r.page_id: r.text for r in m.extract_main_text(plain).collect()} == want


def test_nothing_below_a_dropped_element_is_kept():
    page = m.parse("<div><p>a</p></div><div><p>b</p></div>")
    kept = m.choose(page, np.array([5.0, -9.0, 1.0, 2.0, 3.0]))
    assert kept.tolist() == [True, False, False, True, True]


def test_held_out_layouts():
    model, right, pages = m.layout_model(), 0, list(m.page_layouts(300, seed=77))
    for html in pages:
        page = m.parse(html)
        wanted = np.array([a.split()[-1:] == ["1"] for a in page.attributes])
        page.attributes = [a.removesuffix("1") for a in page.attributes]
        kept = m.choose(page, model.log_odds(m.features(page)))
        right += m.text_of(page, kept) == m.text_of(page, wanted)
    assert right / len(pages) > 0.88
