"""Field rules for usage records, as boolean column expressions.

Each rule is True when a record FAILS it. ``FIELD_CHECKS`` keeps the order in
which failures are reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edrflow.functions.columns import num, parse_event_time

# A reply code: three digits, the first one 1-5, nothing else.
REPLY_CODE = r"^[1-5][0-9]{2}\z"

# A dotted IPv4 address: four groups of one to three digits, nothing else.
DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def bad_gateway_ip(c: str = "ggsn_ip") -> Column:
    """Not four dot-separated decimal numbers 0-255 with nothing else around them."""
    ip = F.col(c)
    octets_ok = F.lit(True)
    for i in range(1, 5):
        octets_ok = octets_ok & (F.split_part(ip, F.lit("."), F.lit(i)).cast("int") <= 255)
    return ~F.coalesce(ip.rlike(DOTTED_QUAD) & octets_ok, F.lit(False))


def field_checks() -> list[tuple[str, Column]]:
    """(code, failed) pairs in reporting order."""
    return [
        ("bad_start_time", parse_event_time("sn_start_time").isNull()),
        ("missing_subscriber", _blank("radius_user_name")),
        ("bad_uplink", num("transaction_uplink_bytes").isNull()),
        ("bad_downlink", num("transaction_downlink_bytes").isNull()),
        ("missing_url", F.col("http_url").isNull() | (F.col("http_url") == "")),
        ("missing_content_type", _blank("http_content_type")),
        ("bad_reply_code", ~F.coalesce(F.col("http_reply_code").rlike(REPLY_CODE), F.lit(False))),
        ("bad_gateway_ip", bad_gateway_ip()),
    ]


# The check codes, in reporting order.
FIELD_CHECK_CODES = [
    "bad_start_time", "missing_subscriber", "bad_uplink", "bad_downlink",
    "missing_url", "missing_content_type", "bad_reply_code", "bad_gateway_ip",
]


def problems() -> Column:
    """Codes of the failed checks, in reporting order; empty when the record is clean."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(code)) for code, failed in field_checks()]))


# The field checks in SQL, in reporting order: (code, condition that is true
# when a record fails it).
FIELD_CHECKS_SQL = [
    ("bad_start_time", "({start}) IS NULL"),
    ("missing_subscriber", "radius_user_name IS NULL OR trim(radius_user_name) = ''"),
    ("bad_uplink", "({up}) IS NULL"),
    ("bad_downlink", "({down}) IS NULL"),
    ("missing_url", "http_url IS NULL OR http_url = ''"),
    ("missing_content_type", "http_content_type IS NULL OR trim(http_content_type) = ''"),
    ("bad_reply_code", "NOT coalesce(regexp_matches(http_reply_code, '^[1-5][0-9]{{2}}$'), false)"),
    (
        "bad_gateway_ip",
        "NOT coalesce(regexp_matches(ggsn_ip, '^[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}$') "
        "AND CAST(split_part(ggsn_ip, '.', 1) AS INTEGER) <= 255 AND CAST(split_part(ggsn_ip, '.', 2) AS INTEGER) <= 255 "
        "AND CAST(split_part(ggsn_ip, '.', 3) AS INTEGER) <= 255 AND CAST(split_part(ggsn_ip, '.', 4) AS INTEGER) <= 255, false)",
    ),
]
