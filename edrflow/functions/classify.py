"""URL domain and content class, as native column expressions.

Both are whole-table enrichments: they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words looked for, in this order, in the subtype of an 'application' content
# type; the first one found names the class.
APPLICATION_SUBTYPE_WORDS = ["json", "text", "xml", "pdf", "stream", "javascript"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def domain_of(url: Column | str) -> Column:
    """The third '/'-separated piece of the URL, or '' when there is none.

    Case, port, user info and query text are kept, so 'https://A.x:8080/p'
    gives 'A.x:8080' and 'x.y/a/b' gives 'b'. Trailing empty pieces never
    change the answer: when the third piece is empty the result is '' anyway.
    A NULL or empty URL gives '', so the result is never NULL."""
    return F.coalesce(F.split_part(_col(url), F.lit("/"), F.lit(3)), F.lit(""))


def content_class_of(content_type: Column | str) -> Column:
    """Class of a MIME type; the first matching rule wins.

    '' when the type is NULL, empty, or has no '/' followed by a non-'/'
    character (it then has fewer than two non-trailing pieces). With major and
    minor the lower-cased first and second '/'-pieces: 'multipart' when major
    contains it; major itself when it lacks 'application'; else the first of
    the subtype words that minor contains; else 'unknown'. Nothing is trimmed.
    """
    ct = _col(content_type)
    major = F.lower(F.split_part(ct, F.lit("/"), F.lit(1)))
    minor = F.lower(F.split_part(ct, F.lit("/"), F.lit(2)))
    by_subtype = F.lit("unknown")
    for word in reversed(APPLICATION_SUBTYPE_WORDS):
        by_subtype = F.when(minor.contains(word), F.lit(word)).otherwise(by_subtype)
    return (
        F.when(ct.isNull() | ~ct.rlike("/[^/]"), F.lit(""))
        .when(major.contains("multipart"), F.lit("multipart"))
        .when(~major.contains("application"), major)
        .otherwise(by_subtype)
    )


# The same rules written for SQL engines, used to state reports as plain SQL.
DOMAIN_SQL = "coalesce(split_part(http_url, '/', 3), '')"

CONTENT_CLASS_SQL = """CASE
  WHEN http_content_type IS NULL OR NOT regexp_matches(http_content_type, '/[^/]') THEN ''
  WHEN contains(lower(split_part(http_content_type, '/', 1)), 'multipart') THEN 'multipart'
  WHEN NOT contains(lower(split_part(http_content_type, '/', 1)), 'application')
    THEN lower(split_part(http_content_type, '/', 1))
  WHEN contains(lower(split_part(http_content_type, '/', 2)), 'json') THEN 'json'
  WHEN contains(lower(split_part(http_content_type, '/', 2)), 'text') THEN 'text'
  WHEN contains(lower(split_part(http_content_type, '/', 2)), 'xml') THEN 'xml'
  WHEN contains(lower(split_part(http_content_type, '/', 2)), 'pdf') THEN 'pdf'
  WHEN contains(lower(split_part(http_content_type, '/', 2)), 'stream') THEN 'stream'
  WHEN contains(lower(split_part(http_content_type, '/', 2)), 'javascript') THEN 'javascript'
  ELSE 'unknown' END"""
