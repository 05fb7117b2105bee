"""Page texts on pages made up for the test: whole tables, odd markup and pages meant to be slow."""

from __future__ import annotations

import time

import pytest

from tidewater.llm import html_extract

SENTENCES = ["The river rose after three days of rain.", "Boats & barges lay in the harbour, and nobody went out that morning.",
             "Later the town opened its old market again.", "It was cold."]


def texts(page):
    return [t for _, t in sorted(t for n in html_extract.features(html_extract.parse(page))[0] for t in n.texts)]


def test_articles_of_a_table_come_back_whole(spark):
    pages, want = [], {}
    for i, page in enumerate(html_extract.layouts(SENTENCES, 300, seed=11)):
        nodes = html_extract.features(html_extract.parse(page))[0]
        want[i] = "\n".join(t for _, t in sorted(t for n in nodes if n.truth for t in n.texts))
        pages.append((i, "u", page.replace(" data-around", ""), "x"))
    pages += [(1000, None, None, "x"), (1001, "u", "", "x")]
    found = html_extract.extract(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = {r.page_id: r for r in found.collect()}
    assert rows[1000].text == rows[1001].text == "" and all(len(r.text) == r.n_chars for r in rows.values())
    assert sum(rows[i].text != text for i, text in want.items()) <= 6


@pytest.mark.parametrize("page, want", [
    ("<article>one</article>< 5 left", ["one", "< 5 left"]), ("<p>a <b>b</b><", ["a b<"]), ("<p>one<a href='x", ["one"]),
    ("<p>one<!-- two <p>three", ["one"]), ("<p>one<p>two</div></section>three", ["one", "two", "three"]), ("<p>1 < 2 &amp; 3 > 2", ["1 < 2 & 3 > 2"]),
])
def test_what_markup_leaves_open_ends_with_the_page(page, want):
    assert texts(page) == want


@pytest.mark.parametrize("piece", ["<a ", "<a href=\"x' ", "<! ", "<!-- ", "<script ", "<script>x</script", "</p>", "<div></p>", "<object></b>", "<div><object></i>",
                                   "<div>", "<svg>", "<p>x", "<ul><li>x"])
def test_a_large_broken_page_takes_seconds(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_extract.features(html_extract.parse(page))
    assert time.process_time() - start < 15


def test_an_empty_table_gives_no_rows(spark):
    assert html_extract.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
