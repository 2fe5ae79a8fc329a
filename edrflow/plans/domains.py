"""Per-domain and per-class reports over the whole input: audience, errors,
class mix, peak hour and response sizes. Records without a domain are left
out of the per-domain reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.functions.checks import REPLY_CODE
from edrflow.operators.ranking import order_bucket
from edrflow.sources.usage import ENRICHED_SQL, TIMED_SQL, enrich, with_event_time

# Classes that get a column of their own in the class pivot; all others are 'other'.
PIVOT_CLASSES = ["text", "image", "video", "audio", "json", "javascript", "stream"]

# Percentiles reported for response sizes.
PERCENTILES = (50, 90, 99)


def with_domain(records: DataFrame) -> DataFrame:
    return enrich(records).where(F.col("domain_url") != "")


def distinct_subscribers_per_domain(records: DataFrame) -> DataFrame:
    """Exact audience of every domain: distinct named subscribers and hits."""
    return with_domain(records).groupBy("domain_url").agg(
        F.count_distinct(F.when(F.col("radius_user_name") != "", F.col("radius_user_name"))).alias(
            "subscribers"
        ),
        F.count(F.lit(1)).alias("hits"),
    )


def domain_error_rates(records: DataFrame) -> DataFrame:
    """Client and server errors per domain, records without a valid status, error rate."""
    code = F.col("http_reply_code")
    valid = F.coalesce(code.rlike(REPLY_CODE), F.lit(False))
    return (
        with_domain(records)
        .groupBy("domain_url")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count(F.when(valid & code.startswith("4"), 1)).alias("client_errors"),
            F.count(F.when(valid & code.startswith("5"), 1)).alias("server_errors"),
            F.count(F.when(~valid, 1)).alias("no_status"),
        )
        .withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("hits"))
    )


def content_class_pivot(records: DataFrame) -> DataFrame:
    """Per domain, tonnage split into one column per main content class plus 'other'.

    Written as conditional sums in a single aggregate, so no pivot values need
    to be discovered and no second pass is made."""
    cls = F.col("http_content")

    def class_tonnage(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("uplink"))) + F.sum(F.when(condition, F.col("downlink")))

    columns = [class_tonnage(cls == c).alias(c) for c in PIVOT_CLASSES]
    columns.append(class_tonnage(~cls.isin(*PIVOT_CLASSES)).alias("other"))
    return with_domain(records).groupBy("domain_url").agg(*columns)


def peak_hour_per_domain(records: DataFrame) -> DataFrame:
    """For each domain, the hour of day (days merged) with the most tonnage, ties
    to the smaller hour, with that tonnage and the domain's total tonnage."""
    hours = (
        with_event_time(records)
        .where(F.col("domain_url") != "")
        .groupBy("domain_url", "event_hour")
        .agg(F.sum("uplink").alias("_up"), F.sum("downlink").alias("_down"))
        .withColumn("_tonnage", F.col("_up") + F.col("_down"))
    )
    domain = Window.partitionBy("domain_url")
    best = Window.partitionBy("domain_url").orderBy(F.col("_tonnage").desc_nulls_last(), "event_hour")
    return (
        hours.select(
            "*",
            (F.sum("_up").over(domain) + F.sum("_down").over(domain)).alias("total_tonnage"),
            F.row_number().over(best).alias("_pick"),
        )
        .where(F.col("_pick") == 1)
        .select(
            "domain_url",
            F.col("event_hour").alias("peak_hour"),
            F.col("_tonnage").alias("peak_tonnage"),
            "total_tonnage",
        )
    )


def response_size_percentiles(records: DataFrame, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles and maximum of downloaded bytes per class.

    pP is the smallest value with at least P% of the class's values at or
    below it: the value at position ceil(P * n / 100). Values are counted per
    (class, value) and grouped into order-preserving value buckets; a small
    per-bucket table gives each bucket's starting position, and positions
    inside a bucket come from a window over that bucket alone. No task ever
    sorts a whole class, and the position arithmetic stays in exact integers."""
    counts = (
        enrich(records)
        .where(F.col("downlink").isNotNull())
        .groupBy("http_content", "downlink")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", order_bucket(F.col("downlink")))
    )
    buckets = counts.groupBy("http_content", "_b").agg(F.sum("_c").alias("_nb"))
    earlier = Window.partitionBy("http_content").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "http_content",
        "_b",
        F.coalesce(F.sum("_nb").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_nb").over(Window.partitionBy("http_content")).alias("n"),
    )
    within = Window.partitionBy("http_content", "_b").orderBy("downlink").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    walked = counts.join(buckets, ["http_content", "_b"]).withColumn(
        "_upto", F.col("_before") + F.sum("_c").over(within)
    )
    aggs = [F.first("n").alias("n")]
    for p in percentiles:
        position = F.floor((F.col("n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_upto") >= position, F.col("downlink"))).alias(f"p{p}"))
    aggs.append(F.max("downlink").alias("max_bytes"))
    return walked.groupBy("http_content").agg(*aggs)


_DOMAIN_SQL_VIEW = f"SELECT * FROM ({ENRICHED_SQL}) WHERE domain_url <> ''"

DISTINCT_SUBSCRIBERS_PER_DOMAIN_SQL = f"""SELECT domain_url,
  count(DISTINCT CASE WHEN radius_user_name <> '' THEN radius_user_name END) AS subscribers,
  count(*) AS hits
FROM ({_DOMAIN_SQL_VIEW}) GROUP BY domain_url"""

DOMAIN_ERROR_RATES_SQL = f"""WITH e AS (
  SELECT *, coalesce(regexp_matches(http_reply_code, '^[1-5][0-9]{{2}}$'), false) AS valid
  FROM ({_DOMAIN_SQL_VIEW}))
SELECT domain_url, count(*) AS hits,
  count(*) FILTER (WHERE valid AND starts_with(http_reply_code, '4')) AS client_errors,
  count(*) FILTER (WHERE valid AND starts_with(http_reply_code, '5')) AS server_errors,
  count(*) FILTER (WHERE NOT valid) AS no_status,
  (count(*) FILTER (WHERE valid AND starts_with(http_reply_code, '4'))
   + count(*) FILTER (WHERE valid AND starts_with(http_reply_code, '5'))) / count(*) AS error_rate
FROM e GROUP BY domain_url"""

CONTENT_CLASS_PIVOT_SQL = (
    "SELECT domain_url, "
    + ", ".join(
        f"sum(uplink) FILTER (WHERE http_content = '{c}') + sum(downlink) FILTER (WHERE http_content = '{c}') AS {c}"
        for c in PIVOT_CLASSES
    )
    + ", sum(uplink) FILTER (WHERE http_content NOT IN ("
    + ", ".join(f"'{c}'" for c in PIVOT_CLASSES)
    + ")) + sum(downlink) FILTER (WHERE http_content NOT IN ("
    + ", ".join(f"'{c}'" for c in PIVOT_CLASSES)
    + f")) AS other FROM ({_DOMAIN_SQL_VIEW}) GROUP BY domain_url"
)

PEAK_HOUR_PER_DOMAIN_SQL = f"""WITH t AS ({TIMED_SQL} AND domain_url <> ''),
h AS (SELECT domain_url, event_hour, sum(uplink) + sum(downlink) AS tonnage FROM t GROUP BY domain_url, event_hour),
p AS (SELECT *, row_number() OVER (PARTITION BY domain_url ORDER BY tonnage DESC NULLS LAST, event_hour) AS k FROM h),
a AS (SELECT domain_url, sum(uplink) + sum(downlink) AS total_tonnage FROM t GROUP BY domain_url)
SELECT p.domain_url, p.event_hour AS peak_hour, p.tonnage AS peak_tonnage, a.total_tonnage
FROM p JOIN a USING (domain_url) WHERE k = 1"""

RESPONSE_SIZE_PERCENTILES_SQL = f"""WITH v AS (
  SELECT http_content, downlink,
         row_number() OVER (PARTITION BY http_content ORDER BY downlink) AS pos,
         count(*) OVER (PARTITION BY http_content) AS n
  FROM ({ENRICHED_SQL}) WHERE downlink IS NOT NULL)
SELECT http_content, max(n) AS n,
  min(downlink) FILTER (WHERE pos >= (n * 50 + 99) // 100) AS p50,
  min(downlink) FILTER (WHERE pos >= (n * 90 + 99) // 100) AS p90,
  min(downlink) FILTER (WHERE pos >= (n * 99 + 99) // 100) AS p99,
  max(downlink) AS max_bytes
FROM v GROUP BY http_content"""
