"""Verdicts on page addresses made up for the test."""

import pytest

from edrflow.llm.addresses import judge_addresses

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/es/ok": "allow", "com/de/": "block"}

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("www.casino.net/xxx", "", "", None, "allow"),
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/es/okay", "example.org", "/es/okay", "example.org/es/ok", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://casino.org/", "casino.org", "/", "org/", "allow"),
    ("http://casino.org", "casino.org", "", None, "block"),
    ("http://notexample.com/de/a", "notexample.com", "/de/a", "com/de/", "block"),
    ("http://xcom/de/a", "xcom", "/de/a", None, "allow"),
    ("https://www.Casino-win.net/a", "www.casino-win.net", "/a", None, "block"),
    ("https://www.casinova.net/a", "www.casinova.net", "/a", None, "allow"),
    ("https://cheap-cheap.net/CHEAP", "cheap-cheap.net", "/CHEAP", None, "allow"),
    ("https://cheap.net/Pills2", "cheap.net", "/Pills2", None, "block"),
    ("https://cheap.net/?q=pills", "cheap.net", "/", None, "allow"),
    ("https://a://b/c", "a:", "//b/c", None, "allow"),
    ("https://a.net/li\nne", "a.net", "/li\nne", None, "allow"),
    ("https://a.net/" + "porn" * 50_000 + "/é", "a.net", "/" + "porn" * 50_000 + "/é", None, "allow"),
]


def test_rules_come_before_terms(spark):
    # Ids are missing or repeat, and the other columns have the names of results.
    rows = [(None if i % 5 == 0 else i // 2, case[0], "x", 1) for i, case in enumerate(CASES)]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string, id int")
    got = judge_addresses(pages, RULES).select("page_id", "host", "path", "rule", "verdict").collect()
    key = lambda row: [(v is not None, v) for v in row]
    assert sorted(map(tuple, got), key=key) == sorted(((r[0], *c[1:]) for r, c in zip(rows, CASES)), key=key)


def test_counts_different_terms(spark):
    pages = spark.createDataFrame([(1, "http://win.win/win-free-casino.porn")], "page_id int, url string")
    (row,) = judge_addresses(pages, {}).collect()
    assert (row.strict_terms, row.soft_terms) == (2, 2)


def test_empty_table(spark):
    assert judge_addresses(spark.createDataFrame([], "page_id int, url string"), RULES).count() == 0


@pytest.mark.parametrize("limit, verdict", [(1, "block"), (2, "allow")])
def test_soft_limit(spark, limit, verdict):
    pages = spark.createDataFrame([(1, "http://free.example.net/")], "page_id int, url string")
    assert judge_addresses(pages, {}, soft_limit=limit).first().verdict == verdict
