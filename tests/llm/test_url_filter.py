import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecensus.llm.url_filter import UrlRule, host_and_path, judge_urls, spread_over_links

RULES = [UrlRule("org/", True), UrlRule("bad.test/", False), UrlRule("site.org/es/", False), UrlRule("site.org/es/ok", True)]


def judged(spark, rows, **options):
    """Pages with extra columns whose names the operator uses itself."""
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    df = df.withColumn("host", F.lit(1)).withColumn("rule", F.lit("x")).withColumn("id", F.lit(2))
    return {r.page_id: r for r in judge_urls(df, RULES, **options).collect()}


@pytest.mark.parametrize("url", [
    None, "", "no host", "http://", "HTTP://A.Org", "https://a.org/x?y#z", "https://É.Test#top/x", "ftp://u:p@h:21/a//b?", "a://b://c/d",
    "http://two\nlines.org/a\nb?c", "http://host?x=/a/b"])
def test_host_and_path_as_split_by_hand(spark, url):
    got = spark.createDataFrame([(url,)], "url string").select(*host_and_path(F.col("url"))).first()
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    assert tuple(got) == ("".join(c.lower() if c.isascii() else c for c in host), path)


def test_longest_rule_wins_and_covers_subdomains_only(spark):
    rows = [(i, url, None) for i, url in enumerate([
        "http://site.org/en", "http://www.site.org/es/1", "http://site.org/es/okay", "http://bad.test/", "http://notbad.test/",
        "http://very.bad.test/x", "http://org/", "http://site.org", None])]
    got = judged(spark, rows)
    assert [got[i].rule for i in range(9)] == ["org/", "site.org/es/", "site.org/es/ok", "bad.test/", None, "bad.test/", "org/", None, None]
    assert [got[i].allow for i in range(9)] == [True, False, True, False, True, False, True, True, True]


def test_distrust_follows_links_backwards(spark):
    rows = [(1, "http://bad.test/", ""), (2, "http://fan.test/", '<A class=x HREF="https://BAD.test/a">x</a><a href="/own">y</a>'),
            (3, "http://calm.test/", "<a href=//good.org/>g</a> http://bad.test/ named only"), (4, "http://good.org/", '<a href="http://friend.test">f</a>'),
            (5, "http://friend.test/", None), (5, "http://friend.test/", None)]
    got = judged(spark, rows)
    assert [got[i].allow for i in (2, 3, 5)] == [False, True, True]
    assert got[2].distrust > 0 == got[2].trust and got[5].trust > 0 == got[5].distrust and got[3].trust == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).collect() == []


def test_scores_equal_the_dense_matrix_form(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    weights[3] = 0  # a host without links keeps what it gets
    links = [(f"h{a}", f"h{b}", float(weights[a, b])) for a, b in zip(*np.nonzero(weights), strict=True)]
    seed = np.zeros(12)
    seed[[0, 5]] = 1.0, 0.5
    expected = 0.3 * seed
    shares = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    for _ in range(12):
        expected = 0.3 * seed + 0.7 * expected @ shares
    got = spread_over_links(spark.createDataFrame(links, "source string, target string, weight double"),
                            spark.createDataFrame([("h0", 1.0), ("h5", 0.5)], "host string, seed double"))
    scores = {r.host: r.score for r in got.collect()}
    assert [scores.get(f"h{i}", 0.0) for i in range(12)] == pytest.approx(expected.tolist())
