"""Usage-record sources: delivered CSV files and staged columnar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edrflow.functions.classify import CONTENT_CLASS_SQL, DOMAIN_SQL, content_class_of, domain_of
from edrflow.functions.columns import (
    EVENT_TIME_SQL,
    NUM_SQL,
    hour_bucket,
    minute_bucket,
    normalize_columns,
    num,
    parse_event_time,
)

# How delivered CSV files spell a NULL field. A quoted empty field ("") is the
# empty string, so NULL and '' survive a write and a read unchanged.
CSV_NULL = "\\N"

# Options for reading and writing delivered usage-record files: a header row,
# RFC 4180 quoting, and white space kept exactly as delivered.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def text_schema(names: list[str]) -> StructType:
    """An all-text schema with the given column names."""
    return StructType([StructField(n, StringType(), True) for n in names])


def csv_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Load header CSV files with every column as text and no type inference.

    ``multi_line`` allows quoted fields that span lines; it makes each file a
    single split, so leave it off for large files without such fields."""
    # Without a schema of its own, a scan names the columns of all files after one header: others must not differ.
    return spark.read.options(**CSV_OPTIONS, enforceSchema="false").option("multiLine", multi_line).csv(path)


def load_usage_records(spark: SparkSession, path: str) -> DataFrame:
    """Usage records from a columnar table, names normalized."""
    return normalize_columns(spark.read.parquet(path))


def enrich(df: DataFrame) -> DataFrame:
    """Add the derived columns every report groups or sums on.

    hour, minute: text buckets of the start time; domain_url, http_content:
    URL domain and content class; uplink, downlink: numeric byte counts;
    start: the start time as a zoneless timestamp (NULL when malformed).
    Columns a report does not use are pruned away by the optimizer."""
    return df.withColumns(
        {
            "hour": hour_bucket("sn_start_time"),
            "minute": minute_bucket("sn_start_time"),
            "domain_url": domain_of("http_url"),
            "http_content": content_class_of("http_content_type"),
            "uplink": num("transaction_uplink_bytes"),
            "downlink": num("transaction_downlink_bytes"),
            "start": parse_event_time("sn_start_time"),
        }
    )


def enriched_records(df: DataFrame) -> DataFrame:
    """The enrichment report: carried fields plus every derived column but ``start``."""
    return enrich(df).select(
        "source_file",
        "radius_user_name",
        "sn_start_time",
        "http_url",
        "http_content_type",
        "hour",
        "minute",
        "domain_url",
        "http_content",
        "uplink",
        "downlink",
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Enriched records restricted to those whose start time is a real calendar time,
    with ``event_date`` and ``event_hour`` of that time."""
    return (
        enrich(df)
        .where(F.col("start").isNotNull())
        .withColumns({"event_date": F.to_date("start"), "event_hour": F.hour("start")})
    )


# The enriched record view in SQL, over a table named ``http_edr``; reports
# state themselves as plain SQL on top of it.
ENRICHED_SQL = f"""SELECT *,
  substring(sn_start_time, 12, 2) AS hour,
  substring(sn_start_time, 15, 2) AS minute,
  {DOMAIN_SQL} AS domain_url,
  {CONTENT_CLASS_SQL} AS http_content,
  {NUM_SQL.format(x="transaction_uplink_bytes")} AS uplink,
  {NUM_SQL.format(x="transaction_downlink_bytes")} AS downlink,
  {EVENT_TIME_SQL.format(x="sn_start_time")} AS start
FROM http_edr"""

# Enriched records with a real start time, and its calendar date and hour.
TIMED_SQL = f"""SELECT *, CAST(start AS DATE) AS event_date, CAST(hour(start) AS INTEGER) AS event_hour
FROM ({ENRICHED_SQL}) WHERE start IS NOT NULL"""

# The enrichment report in SQL, over a table named ``http_edr``.
ENRICHED_RECORDS_SQL = f"""SELECT source_file, radius_user_name, sn_start_time, http_url, http_content_type,
  hour, minute, domain_url, http_content, uplink, downlink FROM ({ENRICHED_SQL})"""
