"""URL filter: how URLs are taken apart, which rule wins, and what the trees learn."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from martlake.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


@pytest.fixture(scope="module")
def labelled():
    """Made-up URLs; those to block have many digits and parameters."""
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        bad = i % 3 == 0
        path = "".join(rng.choices("0123456789" if bad else "abcdefghijk", k=12))
        query = "?" + "&".join(f"p{k}=1" for k in range(rng.randint(3, 6))) if bad else ""
        rows.append((i, f"http://{rng.choice('abcd')}.org/{path}{query}", bad))
    return rows


def test_trees_tell_held_out_urls_apart_and_rules_come_first(spark, labelled):
    table = spark.createDataFrame(labelled, "page_id long, url string, blocked boolean")
    model = url_filter.fit_url_model(table.where("page_id < 800"))
    judged = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(table.where("page_id >= 800"), RULES, model).collect()}
    assert sum((judged[i] == "block") == bad for i, _, bad in labelled[800:]) > 0.95 * 400

    urls = {
        "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
        "x://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "x://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://example.com/es/": ("example.com", "/es/", "com/", "allow"),
        "x://a.net/es/://b.com/": ("a.net", "/es/://b.com/", "net/es/", "block"),
        "x://subnet/es/": ("subnet", "/es/", None, None),
        "x://shop.com": ("shop.com", "", None, None),
        "x://shop.com?q=/": ("shop.com", "", None, None),
        "x://É.com/\n": ("É.com", "/\n", "com/", "allow"),
        "com/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    out = url_filter.filter_urls(pages, RULES, model).collect()
    assert len(out) == 2 * len(urls)
    for row in out:
        host, path, rule, verdict = list(urls.values())[row["page_id"]]
        assert tuple(row)[1:4] == (host, path, rule)
        assert row["verdict"] in ((verdict,) if verdict else ("allow", "block"))


def test_features_match_a_plain_count(spark):
    urls = ["http://a.b/c/d/?x=1&y=2&&", "aaaa", "", None, "é" * 3 + "z" * 5000]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    for url, row in zip(urls, url_filter.url_features(table).collect()):
        url = url or ""
        shares = [n / len(url) for n in Counter(url).values()]
        assert row["entropy"] == pytest.approx(-sum(p * math.log2(p) for p in shares), abs=1e-9)
        assert row["length"] == len(url)
        assert row["digit_share"] == pytest.approx(sum(map(str.isdigit, url)) / max(1, len(url)))
    first = url_filter.url_features(table).first()
    assert (first["depth"], first["parameters"], first["suffix"]) == (2, 2, "b")


def test_without_both_labels_the_share_decides(spark):
    page = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    for rows, verdict in (([], "allow"), ([("http://a.org/", False)], "allow"), ([("http://b.org/", True)], "block")):
        model = url_filter.fit_url_model(spark.createDataFrame(rows, "url string, blocked boolean"))
        assert [r["verdict"] for r in url_filter.filter_urls(page, RULES, model).collect()] == [verdict]
        assert url_filter.filter_urls(page.limit(0), RULES, model).count() == 0


def test_pages_take_the_labels_of_their_documents(spark):
    pages = spark.createDataFrame([(u,) for u in (
        "x://a/en/1", "x://a/en/2.html?page=9", "x://a/3/#top", "x://a/en/4", "x://a/99999999999999999999999", "x://1", None)], "url string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 1, 0), (3, 1, 1), (5, 1, 0), (None, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, url_filter.labelled_pages(pages, labels).collect())) == [
        ("x://a/3/#top", True), ("x://a/en/1", False), ("x://a/en/2.html?page=9", True)]
