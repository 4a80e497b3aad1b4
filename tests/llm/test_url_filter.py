"""URL rules on odd addresses, and the classifier on addresses it has not seen."""

import pytest

from ordermart.llm.url_examples import labelled_urls
from ordermart.llm.url_filter import example_table, judge_urls, learn_url_classifier

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/")]


@pytest.fixture(scope="module")
def model(spark):
    return learn_url_classifier(example_table(spark, labelled_urls()))


def test_rules_and_parts(spark, model):
    cases = [
        ("http://SHOP.com/en/1?x=/y", "shop.com", "/en/1", "shop.com/en/", "block"),
        ("http://a.Shop.com/en/", "a.shop.com", "/en/", "shop.com/en/", "block"),
        ("http://www.shop.com/en/#a", "www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        ("http://myshop.com/en/", "myshop.com", "/en/", "com/", "allow"),
        ("http://x.net/es/?u=http://b.com/", "x.net", "/es/", "net/es/", "block"),
        ("http://shop.com", "shop.com", "", None, None),
        ("x://net", "net", "", None, None),
        ("shop.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, c[0], "z") for i, c in enumerate(cases)], "page_id long, url string, host string")
    rows = judge_urls(pages, model, RULES).orderBy("page_id").collect()
    for row, (_, host, path, rule, verdict) in zip(rows, cases, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_unseen_addresses_of_known_kinds(spark, model):
    """New sites are judged by the words that they share with the examples; other words say little."""
    bad = ["http://m.casino-games.example.com/en/9", "https://viagra-online-now.example.org/fr/1", "http://sports-betting-uk.example.net/x"]
    good = ["http://www.theatre.example.org/en/9", "https://blog.mountains.example.net/en/61", "http://bakery.example.org/bread"]
    pages = spark.createDataFrame([(u, u) for u in bad + good], "page_id string, url string")
    verdict = {r.page_id: r.verdict for r in judge_urls(pages, model).collect()}
    assert [verdict[u] for u in bad + good] == ["block"] * 3 + ["allow"] * 3
