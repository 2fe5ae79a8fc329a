"""Column expressions shared by every usage-record job.

Everything here returns a native Spark ``Column`` so that Catalyst can fold,
push down and code-generate it; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A byte count is numeric when, trimmed, it is a signed decimal number with an
# optional fraction and exponent ("12", "-3", "1.5", ".5", "1.234e3").
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A start or end time: 'YYYY-MM-DD HH:MM:SS', a 'T' allowed for the space, an
# optional fraction of a second. Once this matches, every field sits at a fixed
# position, so the parts are sliced rather than matched again.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]+)?\z"
)

# Column names of the usage-record feeds once normalized.
USAGE_FIELDS = [
    "sn_end_time",
    "sn_start_time",
    "radius_user_name",
    "transaction_uplink_bytes",
    "transaction_downlink_bytes",
    "http_url",
    "http_content_type",
    "http_reply_code",
    "ggsn_ip",
    "ip_server_ip_address",
    "http_user_agent",
    "sn_charging_action",
]

# Text buckets of the start time by which staged records and minute reports are partitioned.
BUCKETS = ["hour", "minute"]

# The nine fields that both the main feed and the backfill feed carry.
SHARED_FIELDS = USAGE_FIELDS[:9]


def normalized_name(name: str) -> str:
    """Header spelling used by every job: '-' and ' ' become '_', a leading '#' goes."""
    cleaned = name.replace("-", "_").replace(" ", "_")
    return cleaned[1:] if cleaned.startswith("#") else cleaned


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to their normalized spelling in one projection; case is kept."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def num(c: Column | str) -> Column:
    """The byte text as a double when, trimmed, it is a decimal number; else NULL."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def hour_bucket(start: Column | str = "sn_start_time") -> Column:
    """Characters 12-13 of the start time as text; days are not part of the bucket."""
    return F.substring(F.col(start) if isinstance(start, str) else start, 12, 2)


def minute_bucket(start: Column | str = "sn_start_time") -> Column:
    """Characters 15-16 of the start time as text."""
    return F.substring(F.col(start) if isinstance(start, str) else start, 15, 2)


def with_time_buckets(df: DataFrame, start: str = "sn_start_time") -> DataFrame:
    """Add or replace the text ``hour`` and ``minute`` buckets sliced from ``start``."""
    return df.withColumns({"hour": hour_bucket(start), "minute": minute_bucket(start)})


def parse_event_time(c: Column | str) -> Column:
    """Read a start or end time as a zoneless timestamp, or NULL when it is not a real
    calendar time in 'YYYY-MM-DD HH:MM:SS' form ('T' allowed, optional fraction)."""
    text = F.col(c) if isinstance(c, str) else c

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    # Microseconds: the first six fraction digits, right-padded with zeros.
    micros = F.rpad(F.substring(text, 21, 6), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), micros).cast("decimal(8,6)")
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds
        ),
    )


def tonnage(up_sum: Column, down_sum: Column) -> Column:
    """Tonnage of a group: upload sum plus download sum, NULL when either is NULL."""
    return up_sum + down_sum


def tonnage_agg(up: str = "uplink", down: str = "downlink") -> Column:
    """Aggregate tonnage over numeric byte columns: ``sum(up) + sum(down)``.

    Summing each side first keeps a group whose uplink has no number NULL,
    which ``sum(up + down)`` would not."""
    return F.sum(up) + F.sum(down)


def non_blank_subscriber(c: str = "radius_user_name") -> Column:
    """True for a subscriber that is neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != "")


# The same rules written for SQL engines, used to state reports as plain SQL
# over the input tables. ``{x}`` is the column name.
NUM_SQL = (
    "CASE WHEN regexp_matches(trim({x}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(trim({x}) AS DOUBLE) END"
)

# A start or end time in SQL: a zoneless timestamp, or NULL unless the text is
# a real calendar time in 'YYYY-MM-DD HH:MM:SS' form ('T' allowed, optional
# fraction of a second, cut to microseconds).
EVENT_TIME_SQL = (
    "CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?$') "
    "THEN try_cast(regexp_replace(replace({x}, 'T', ' '), '(\\.[0-9]{{6}})[0-9]+$', '\\1') AS TIMESTAMP) END"
)


def truncate_ntz(ts: Column | str, unit: str) -> Column:
    """Truncate a zoneless timestamp to its ``unit`` ('minute' or 'hour') without
    passing through any time zone; the result stays zoneless."""
    t = F.col(ts) if isinstance(ts, str) else ts
    minute = F.minute(t) if unit == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))
