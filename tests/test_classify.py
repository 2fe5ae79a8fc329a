"""Truth tables of the URL domain and content-class expressions, and of the
numeric byte and strict time readers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edrflow.functions.classify import content_class_of, domain_of
from edrflow.functions.columns import normalize_columns, num, parse_event_time

# The URLs and MIME types below are made up for the test.
DOMAINS = [
    (None, ""),
    ("", ""),
    ("http://a.example/x", "a.example"),
    ("http://a.example", "a.example"),
    ("https://A.example:8080/x", "A.example:8080"),
    ("http://u@a.example/x", "u@a.example"),
    ("http://a.example?q=1", "a.example?q=1"),
    ("a.example/x/y", "y"),
    ("a.example/x", ""),
    ("a.example/x/", ""),
    ("http://", ""),
    ("file:///etc", ""),
    ("///", ""),
]

CLASSES = [
    (None, ""),
    ("", ""),
    ("text", ""),
    ("text/", ""),
    ("text//", ""),
    ("/html", ""),
    ("application/", ""),
    ("text//x", "text"),
    ("Text/HTML; charset=UTF-8", "text"),
    ("text/javascript", "text"),
    (" text/html", " text"),
    ("image/svg+xml", "image"),
    ("*/*", "*"),
    ("multipart/form-data", "multipart"),
    ("application-multipart/json", "multipart"),
    ("application/json", "json"),
    ("application/stream+json", "json"),
    ("application/vnd.oasis.opendocument.text", "text"),
    ("application/xhtml+xml", "xml"),
    ("x-application/pdf", "pdf"),
    ("application/zip; name=a.pdf", "pdf"),
    ("application/octet-stream", "stream"),
    ("application/x-javascript", "javascript"),
    ("application/zip", "unknown"),
    ("application//json", "unknown"),
    ("application/zip/json", "unknown"),
]


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_domain_truth_table(spark):
    assert evaluate(spark, [u for u, _ in DOMAINS], domain_of) == [d for _, d in DOMAINS]


def test_content_class_truth_table(spark):
    assert evaluate(spark, [t for t, _ in CLASSES], content_class_of) == [c for _, c in CLASSES]


@pytest.mark.parametrize(
    "text, value",
    [("12", 12.0), (" 7 ", 7.0), ("-3", -3.0), ("1.5", 1.5), ("1.234e3", 1234.0), ("123.0", 123.0),
     (".5", 0.5), ("n/a", None), ("-", None), ("", None), (None, None), ("1,5", None), ("0x10", None)],
)
def test_numeric_byte_counts(spark, text, value):
    assert evaluate(spark, [text], num) == [value]


@pytest.mark.parametrize(
    "text, value",
    [
        ("2026-02-02 07:05:01", dt.datetime(2026, 2, 2, 7, 5, 1)),
        ("2026-02-02T07:05:01", dt.datetime(2026, 2, 2, 7, 5, 1)),
        ("2026-02-02 07:05:01.123", dt.datetime(2026, 2, 2, 7, 5, 1, 123000)),
        ("2026-02-02 07:05:01.1234567", dt.datetime(2026, 2, 2, 7, 5, 1, 123456)),
        ("2026-02-30 07:05:01", None),
        ("2026-02-02 24:00:00", None),
        ("2026-02-02 07:60:00", None),
        ("1770000000", None),
        ("", None),
        (None, None),
        (" 2026-02-02 07:05:01", None),
    ],
)
def test_strict_start_times(spark, text, value):
    assert evaluate(spark, [text], parse_event_time) == [value]


def test_header_normalization(spark):
    # A made-up delivered header in the raw spelling of the feed.
    raw = spark.createDataFrame([("a", "b", "c")], "`#sn-end-time` string, `http-content type` string, source_file string")
    assert normalize_columns(raw).columns == ["sn_end_time", "http_content_type", "source_file"]
