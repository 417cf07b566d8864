"""Page, url, vector and mixing operators against brute force and hand-made rows."""

import time

import numpy as np
import pytest

from shelfmark.llm import html_text, mixing, neighbours, url_filter
from shelfmark.llm.common import table


def test_main_text(make):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav>"
            "<div class='ad'>Buy now</div><article><h1>Head &amp; tail</h1><p>One <b>two</b>\n three four five six"
            "<p>Short.</p><form>Sign up</form><aside>More</aside><p>Last words of this page stand here</p></article>"
            "<div class=comments><p>First!</p></div><footer>End</footer></body></html>")
    got = {r.page_id: r for r in html_text.extract_text(
        make([(1, "u", page), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")).collect()}
    assert got[1].text == "Head & tail\nOne two three four five six\nShort.\nLast words of this page stand here"
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""


@pytest.mark.parametrize("wrapper", [
    "div class='site has-sidebar'", "div class='no-sidebar'", "div class='elementor-widget'", "div class='widget'",
    "div id=sidebar", "form id=page"])
def test_an_element_around_the_article_is_read(wrapper):
    page = (f"<body><{wrapper}><div class='main_nav'>Home</div><article><p>Words of the article stand here</p>"
            "<div class='share-buttons'>Share</div></article><div class=comments><article>First!</article></div>"
            f"</{wrapper.split()[0]}><aside><article>Read this too</article></aside>")
    assert html_text.main_text(page, {}) == "Words of the article stand here"


def test_layout_names_without_an_article():
    page = "<div class='has-sidebar'>All of these words are the text of this page</div><div class='sidebar'>More</div>"
    assert html_text.main_text(page, {}) == "All of these words are the text of this page"


def test_comments_in_articles_stay_out():
    page = ("<main><p>A text of quite a few words that is the page's own</p>"
            "<div class='comments'><article>I do not agree with this</article></div></main>")
    assert html_text.main_text(page, {}) == "A text of quite a few words that is the page's own"


@pytest.mark.parametrize("name", ["id='disqus_thread'", "class='gdpr'", "class=topbar", "class='box responses'"])
def test_comments_notices_and_menus_in_or_beside_the_article_stay_out(name):
    other = f"<div {name}><p>Other words</p></div>"
    page = f"<body>{other}<article>{other}<p>A text of quite a few words</p>{other}</article>{other}</body>"
    assert html_text.main_text(page, {}) == "A text of quite a few words"


def test_a_closed_icon_hides_no_text():
    page = "<article><p>Before <svg class='icon' viewBox='0 0 1 1'/>after</p><p>Next <svg><text>x</text></svg>words</p></article>"
    assert html_text.main_text(page, {"p": -0.1}) == "Before after\nNext words"


def test_apostrophes_outside_quotes_hide_no_text():
    page = "<article><p title=o'neil>One</p><p>Two</p><p>It's three</p><p title='a > b'>Four</p></article>"
    assert html_text.main_text(page, {}) == "One\nTwo\nIt's three\nFour"


@pytest.mark.parametrize("broken", ["<a ", "<!", "<div>text ", "</b>", "<a x='", '<p class="', "<div><i>text</b>"])
def test_broken_pages_take_linear_time(broken):
    started = time.process_time()
    html_text.main_text("<article>Words" + broken * (1_000_000 // len(broken)), {})
    assert time.process_time() - started < 20


def test_blocks_reach_aliases_but_not_allowed_pages(make):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://a.example.org/es/1", link.format("https://b.net/x")), (2, "http://b.net/x?q=1", ""),
            (3, "http://c.com/fr/1", link.format("http://d.net/y")), (4, "http://d.net/y", link.format("http://e.com/de/2")),
            (5, None, None), (6, "no scheme", "x"), (7, "HTTP://E.com/de/2#t", None)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        make(rows, "page_id bigint, url string, html string")).collect()}
    assert got[1][2:] == ("example.org/es/", "block") and got[2] == ("b.net", "/x", None, "block")
    assert got[4][3] == "allow" and got[7] == ("e.com", "/de/2", "com/de/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")


def test_relative_links_join_aliases(make):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [(1, "http://e.com/start", refresh.format("/de/2")), (2, "http://e.com/de/page1.html", ""),
            (3, "https://f.net/a/b", link.format("//e.com/de/3")), (4, "http://f.net/a/c", link.format("b")),
            (5, "http://f.net/x/y", '<base href="/a/">' + link.format("c")), (6, "http://f.net/x/c", ""),
            (7, "http://f.net/z", link.format("http://[") + link.format("mailto:a@e.com"))]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(
        make(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow"}


def test_pages_named_by_query_are_not_aliases(make):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://s.net/index.php?id=1", link.format("http://e.com/de/1")), (2, "http://s.net/index.php?id=2", ""),
            (3, "http://s.net/index.php", ""), (4, "http://s.net/index.php?utm_source=a&id=1#top", ""),
            (5, "http://s.net/other", link.format("/index.php?id=1&amp;utm_medium=b")), (6, "http://e.com/de/1?id=3", "")]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(
        make(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block"}


def test_neighbours_recall_and_scores(spark, small):
    rows = table(spark, small, "embeddings")
    data = rows.toPandas()
    x, ids = np.stack(data["embedding"]).astype(float), data["vec_id"].to_numpy()
    got, hit, total = neighbours.nearest(rows, shard_rows=200).toPandas(), 0, 0
    for q, own in got.groupby("query_id"):
        score = x @ x[ids == q][0]
        best = [i for i in ids[np.lexsort((ids, -score))] if i != q][:20]
        hit, total = hit + len(set(best) & set(own["vec_id"])), total + 20
    assert got["query_id"].nunique() == (ids % 20 == 0).sum() and hit / total >= 0.9


def test_odd_vectors_take_no_part(make):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [0.5, 0.5])]
    got = neighbours.nearest(make(rows, "vec_id bigint, embedding array<float>")).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.5), (0, 2, 6, 0.5)]
    assert neighbours.nearest(make([], "vec_id bigint, embedding array<float>")).count() == 0


def test_the_most_frequent_vector_length_counts(make):
    for odd in range(6):  # whichever row comes first, the others are searched
        rows = [(i, [1.0, 0.0, 0.0] if i == odd else [1.0, float(i)]) for i in range(6)]
        got = neighbours.nearest(make(rows, "vec_id bigint, embedding array<float>"), every=1).collect()
        assert {r.query_id for r in got} == set(range(6)) - {odd} and len(got) == 20


def test_mix_meets_targets_and_repeats(spark, small, make):
    docs = table(spark, small, "documents")
    got = mixing.mix(docs).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all() and len(got) == docs.count()
    by = got.groupby("source").agg({"taken": "sum", "target": "first", "size": "max"})
    assert ((by["taken"] - by["target"]).abs() <= 2 * got["size"].max()).all()
    odd = make([(1, None, None), (1, "a b", None), (1, "a b", None), (2, "c", "s")], "doc_id bigint, text string, source string")
    assert mixing.mix(odd).count() == 4 and mixing.mix(odd.limit(0)).count() == 0
