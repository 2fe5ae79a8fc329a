"""The domain and class expressions agree with a direct model of the rules on
generated strings: split on '/', drop trailing empty pieces, then pick pieces."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edrflow.functions.classify import APPLICATION_SUBTYPE_WORDS, content_class_of, domain_of

ALPHABET = "/ab.:AB-x ;=jsontextxmlpdfstreamjavascriptapplicationmultipart"


def pieces(s: str) -> list[str]:
    parts = s.split("/")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_domain(url):
    if url is None or url == "":
        return ""
    p = pieces(url)
    return p[2] if len(p) > 2 else ""


def model_class(ct):
    if ct is None or ct == "":
        return ""
    p = pieces(ct)
    if len(p) <= 1:
        return ""
    major = p[0].lower()
    if "multipart" in major:
        return "multipart"
    if "application" not in major:
        return major
    minor = p[1].lower()
    for word in APPLICATION_SUBTYPE_WORDS:
        if word in minor:
            return word
    return "unknown"


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_expressions_match_the_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(domain_of(F.col("v")), content_class_of(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(model_domain(v), model_class(v)) for v in values]
