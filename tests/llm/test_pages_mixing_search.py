import time

import numpy as np
import pytest

from tablecensus.llm.html_text import extract_pages, read_page
from tablecensus.llm.mixing import mix_to_targets
from tablecensus.llm.vector_search import MTree, top_inner_products
from tests.llm.rows import documents

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="x1"><div id=menu>Menu here</div>
<div class="post-12"><h1>Head &amp; line</h1><p>First <b>bo</b>ld&nbsp;part<br>of it<p>Second  one <a href="/">link</a>
<div class="comments">Nice!</div><ul><li>One<li>Two</ul></div><form>Name</form><div class="cookie-notice">We use cookies</div>
<footer>End</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, host int, text int")


def test_article_without_its_surroundings(spark):
    short = '<body><div id=menu>A very long menu with many words in it for once</div><div class="post-7"><p>Tiny</div></body>'
    rows = [(i, "http://a.test/x", PAGE, 1, 1) for i in range(4)] + [
        (4, "https://A.test:80/y", short, 1, 1), (5, "http://a.test/z", None, 1, 1), (6, None, "", 1, 1), (7, "no url", "bare text", 1, 1)]
    got = {r.page_id: r.text for r in extract_pages(pages(spark, rows)).collect()}
    assert got[0] == "Head & line First bold part of it Second one link One Two"
    assert (got[4], got[5], got[6], got[7]) == ("Tiny", "", "", "bare text")
    assert extract_pages(pages(spark, rows).limit(0)).collect() == []


def test_article_in_several_containers_is_read_whole(spark):
    lead, body = "A lead of some words.", "The body has many more words than the lead. " * 5
    parts = f'<h1>Head</h1><div class="lead"><p>{lead}</p></div><div class="body"><p>{body}</p></div>'
    rows = [(i, f"http://{host}.test/{i}", f"<html><body><nav>Menu</nav>{start}{parts}{end}<footer>End</footer></body></html>", 1, 1)
            for i, (host, start, end) in enumerate([("a", "<article>", "</article>"), ("b", '<div class="post">', "</div>"), ("c", "", "")] * 2)]
    assert {r.text for r in extract_pages(pages(spark, rows)).collect()} == {f"Head {lead} {body.strip()}"}


@pytest.mark.parametrize("html,expected", [
    ('<body><div class="layout has-sidebar"><article><p>Long story</article></div><div class="sidebar">Other</div>', "Long story"),
    ('<body><div class="sidebar-left"><article><p>Long story</article></div>', "Long story"),
    ('<body><div class="social-page"><p>Long story</p></div><div class="share">Send this to all of your friends</div>', "Long story"),
    ('<body><article><h2 id="related-work">Related</h2><section id="social-history"><p>Past</p></section><div class="share">Send</div>',
     "Related Past"),
    ('<body><div class="post"><p>Story</div><div class="comments"><p>A much longer comment on it</div>', "Story"),
    ('<body><p>Story <a class="share">Send</a> <span id="related-work">goes on</span></p>', "Story goes on"),
    ('<body><main><article><p>A long story</article><div class="related"><article>Next</article></div></main>', "A long story"),
])
def test_names_only_hint_at_asides(html, expected):
    assert " ".join(text for text, _ in read_page(html).blocks) == expected


@pytest.mark.parametrize("html", ["<", "<a", "<!-- open", "<script>never closed", "</div></p>text", "<p <p>x</p>", "a < b"])
def test_broken_markup_is_read(html):
    read_page(html)


@pytest.mark.parametrize("html,expected", [
    ("<!doctype html><title>x</title><p>Hello", "Hello"), ("Plain &amp; simple", "Plain & simple"), ("<ul><li>One<li>Two</ul>", "One Two"),
    ("<nav>Menu</nav>Text <b>goes</b> on<br>here", "Text goes on here"), ("</body><p>After", "After"), ("a <!-- b", "a"), ("a < b <! c <!-- d", "a < b <! c"),
    ('<p title="a > b">Quoted</p>', "Quoted"), ('<body><p class="open>Text</p>', "Text"),
])
def test_pages_without_containers_keep_their_text(html, expected):
    assert read_page(html).text([]) == expected


@pytest.mark.parametrize("part,times", [('<a "', 250_000), ("<!", 500_000), ("<div>x", 50_000), ("<p>word ", 120_000), ("<a '><b \">", 80_000), ("<i>", 300_000)])
def test_long_and_deep_pages_take_time_in_proportion(part, times):
    began = time.process_time()
    read_page(part * times + "<p>end").text([])
    assert time.process_time() - began < 60


def test_mixing_meets_targets_and_can_keep_everything(spark):
    north, south = "snow ice wind cold fir", "sun sand palm heat sea"
    texts = [f"{north} {north} text{i}" for i in range(90)] + [f"{south} {south} text{i}" for i in range(30)] + [None, "", "snow sun"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, "north" if i < 90 else "south") for i in range(0, 120, 2)] + [(3, None), (999, "north")],
                                   "doc_id long, domain string")
    for least in (0.0, 1.0):
        rows = mix_to_targets(docs, labels, {"north": 1, "south": 1}, least_rate=least).collect()
        held = {d: sum(r.n_tokens * r.rate * r.posterior[d] for r in rows) for d in ("north", "south")}
        assert len(rows) == len(texts) and min(r.rate for r in rows) >= least
        assert held["north"] == pytest.approx(held["south"], rel=0.01)
        assert all(abs(r.copies - r.rate) < 1 for r in rows)
    assert all(r.copies >= 1 for r in rows)
    assert mix_to_targets(docs.limit(0), labels, {"north": 1.0, "south": 1.0}).collect() == []


@pytest.mark.parametrize("tree_rows,query_rows", [(100_000, 100_000), (70, 9)])
def test_search_matches_brute_force(spark, tree_rows, query_rows):
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=8).tolist() for _ in range(300)]
    vectors[10:20] = [vectors[9]] * 10  # ties
    vectors[30:34] = [None, [0.5] * 7 + [None], [0.5] * 7 + [float("nan")], [float("inf")] * 8]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score int")
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in top_inner_products(table, table.filter("vec_id % 10 = 0"), tree_rows=tree_rows, query_rows=query_rows).collect()}
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors)
             if v and None not in v and np.isfinite(v).all()}
    expected = {}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(best)}
    assert got == expected


def test_search_with_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in top_inner_products(table, table).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert top_inner_products(table.limit(0), table.limit(0)).collect() == []


def test_search_with_repeated_and_missing_ids(spark):
    """Rows with the query's own id hide no others; each query row has its own results."""
    table = spark.createDataFrame([(0, [9.0])] * 8 + [(None, [9.0]), (1, [1.0]), (2, [2.0]), (2, [3.0, 1.0])],
                                  "vec_id long, embedding array<float>")
    found = top_inner_products(table, table.filter("vec_id = 0"), k=2, scale=1).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 2, 27)] * 8 + [(0, 2, 2, 18)] * 8


@pytest.mark.parametrize("largest", [3, 2**28])
def test_small_pages_give_the_brute_force_result(largest):
    """Many ties and equal vectors at one end, products too large for exact floats at the other."""
    draw = np.random.default_rng(5)
    vectors, ids = draw.integers(-largest, largest + 1, (400, 3)), draw.permutation(400)
    tree = MTree.from_bytes(MTree(vectors, ids, page=8).to_bytes())
    for row in range(0, 400, 20):
        scores = (vectors @ vectors[row]).tolist()
        ranked = sorted(((s, -int(i)) for s, i in zip(scores, ids, strict=True) if i != ids[row]), reverse=True)
        assert tree.search(vectors[row], 5, int(ids[row])) == ranked[:5]
