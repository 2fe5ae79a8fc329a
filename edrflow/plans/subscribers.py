"""Per-subscriber reports: daily usage, activity span, sessions, content mix,
favourite domains, tonnage percentiles and hourly spikes.

One monitoring subscriber may hold a large share of all records, so every
step that works per subscriber first reduces records to a bounded number of
rows per subscriber (per day, per 30-minute bucket, per class, per hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.functions.columns import non_blank_subscriber, truncate_ntz
from edrflow.operators.ranking import global_percent_rank, top_k_per_group
from edrflow.sources.usage import ENRICHED_SQL, TIMED_SQL, enrich, with_event_time

SESSION_GAP_MINUTES = 30

# Origin of the fixed time buckets that sessions are built from.
EPOCH = "1970-01-01 00:00:00"


def named_timed_records(records: DataFrame) -> DataFrame:
    """Records with a real start time and a subscriber that is neither NULL nor ''."""
    return with_event_time(records).where(non_blank_subscriber())


def subscriber_daily_usage(records: DataFrame) -> DataFrame:
    """Per subscriber and date: hits, bytes each way, tonnage, distinct domains,
    first and last start."""
    return (
        named_timed_records(records)
        .groupBy("radius_user_name", "event_date")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.sum("uplink").alias("uplink"),
            F.sum("downlink").alias("downlink"),
            F.count_distinct(F.when(F.col("domain_url") != "", F.col("domain_url"))).alias("domains"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
        )
        .select(
            "radius_user_name", "event_date", "hits", "uplink", "downlink",
            (F.col("uplink") + F.col("downlink")).alias("tonnage"),
            "domains", "first_start", "last_start",
        )
    )


def subscriber_activity_span(records: DataFrame) -> DataFrame:
    """Per subscriber: first and last start, distinct active dates, records."""
    return (
        named_timed_records(records)
        .groupBy("radius_user_name")
        .agg(
            F.min("start").alias("first_seen"),
            F.max("start").alias("last_seen"),
            F.count_distinct("event_date").alias("active_days"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Number sessions over per-(subscriber, bucket) rows holding ``first`` and ``last``.

    Buckets are ``gap_minutes`` wide, so two starts in one bucket are always
    closer than the gap and a session can only break between consecutive
    non-empty buckets: where the next bucket's first start is at least the gap
    after this bucket's last start. Adds ``session``, a per-subscriber number."""
    by_user = Window.partitionBy("radius_user_name").orderBy("bucket")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    opens = F.when(
        F.lag("last").over(by_user).isNull() | (F.col("first") >= F.lag("last").over(by_user) + gap), 1
    ).otherwise(0)
    return buckets.withColumn("_opens", opens).withColumn("session", F.sum("_opens").over(by_user))


def subscriber_sessions(records: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each subscriber's sessions: runs of records less than ``gap_minutes`` apart.

    Records are first reduced to one row per (subscriber, gap-wide time
    bucket), so the per-subscriber window sorts at most one row per bucket of
    the span, however many records a subscriber has."""
    buckets = (
        named_timed_records(records)
        .withColumn("bucket", F.floor(F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), "start") / gap_minutes))
        .groupBy("radius_user_name", "bucket")
        .agg(
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            F.count(F.lit(1)).alias("records"),
            F.sum("uplink").alias("_up"),
            F.sum("downlink").alias("_down"),
        )
    )
    return (
        sessions_from_buckets(buckets, gap_minutes)
        .groupBy("radius_user_name", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("records").alias("records"),
            (F.sum("_up") + F.sum("_down")).alias("tonnage"),
        )
        .drop("session")
    )


def subscriber_top_domains(records: DataFrame, k: int = 5) -> DataFrame:
    """Each subscriber's ``k`` most visited domains by hits, ties kept."""
    hits = (
        enrich(records)
        .where(non_blank_subscriber() & (F.col("domain_url") != ""))
        .groupBy("radius_user_name", "domain_url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_k_per_group(hits, ["radius_user_name"], "hits", k)


def subscriber_content_mix(records: DataFrame) -> DataFrame:
    """Downloaded bytes per subscriber and class, and the class's share of the
    subscriber's downloads."""
    per_class = (
        enrich(records)
        .where(non_blank_subscriber())
        .groupBy("radius_user_name", "http_content")
        .agg(F.sum("downlink").alias("downlink"))
    )
    total = F.sum("downlink").over(Window.partitionBy("radius_user_name"))
    return per_class.withColumn("share", F.try_divide(F.col("downlink"), total))


def subscriber_tonnage_percentiles(records: DataFrame) -> DataFrame:
    """Each subscriber's tonnage (missing numbers count 0) and its percent rank."""
    totals = (
        enrich(records)
        .where(non_blank_subscriber())
        .groupBy("radius_user_name")
        .agg(
            (F.coalesce(F.sum("uplink"), F.lit(0.0)) + F.coalesce(F.sum("downlink"), F.lit(0.0))).alias(
                "tonnage"
            )
        )
    )
    return global_percent_rank(totals, "tonnage").select("radius_user_name", "tonnage", "percent_rank")


def tonnage_spike_alerts(records: DataFrame, min_hours: int = 6, sigmas: float = 3.0) -> DataFrame:
    """Subscriber hours whose tonnage exceeds the subscriber's hourly mean by more
    than ``sigmas`` population standard deviations; non-numbers count 0."""
    hours = (
        named_timed_records(records)
        .withColumn("hour_start", truncate_ntz("start", "hour"))
        .groupBy("radius_user_name", "hour_start")
        .agg(
            (F.coalesce(F.sum("uplink"), F.lit(0.0)) + F.coalesce(F.sum("downlink"), F.lit(0.0))).alias(
                "tonnage"
            )
        )
    )
    user = Window.partitionBy("radius_user_name")
    stats = hours.select(
        "*",
        F.avg("tonnage").over(user).alias("mean"),
        F.stddev_pop("tonnage").over(user).alias("std"),
        F.count(F.lit(1)).over(user).alias("_hours"),
    )
    return stats.where(
        (F.col("_hours") >= min_hours)
        & (F.col("std") > 0)
        & (F.col("tonnage") > F.col("mean") + sigmas * F.col("std"))
    ).select(
        "radius_user_name", "hour_start", "tonnage", "mean", "std",
        ((F.col("tonnage") - F.col("mean")) / F.col("std")).alias("z"),
    )


_NAMED_TIMED_SQL = f"SELECT * FROM ({TIMED_SQL}) WHERE radius_user_name <> ''"

SUBSCRIBER_DAILY_USAGE_SQL = f"""SELECT radius_user_name, event_date, count(*) AS hits,
  sum(uplink) AS uplink, sum(downlink) AS downlink, sum(uplink) + sum(downlink) AS tonnage,
  count(DISTINCT CASE WHEN domain_url <> '' THEN domain_url END) AS domains,
  min(start) AS first_start, max(start) AS last_start
FROM ({_NAMED_TIMED_SQL}) GROUP BY radius_user_name, event_date"""

SUBSCRIBER_ACTIVITY_SPAN_SQL = f"""SELECT radius_user_name, min(start) AS first_seen, max(start) AS last_seen,
  count(DISTINCT event_date) AS active_days, count(*) AS records
FROM ({_NAMED_TIMED_SQL}) GROUP BY radius_user_name"""

# Sessions in SQL, the direct way: compare each record with the previous one.
SUBSCRIBER_SESSIONS_SQL = f"""WITH t AS ({_NAMED_TIMED_SQL}),
o AS (
  SELECT *, CASE WHEN lag(start) OVER w IS NULL OR start >= lag(start) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS opens
  FROM t WINDOW w AS (PARTITION BY radius_user_name ORDER BY start)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY radius_user_name ORDER BY start ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT radius_user_name, min(start) AS session_start, max(start) AS session_end, count(*) AS records,
       sum(uplink) + sum(downlink) AS tonnage
FROM s GROUP BY radius_user_name, session"""

SUBSCRIBER_TOP_DOMAINS_SQL = f"""WITH g AS (
  SELECT radius_user_name, domain_url, count(*) AS hits FROM ({ENRICHED_SQL})
  WHERE radius_user_name <> '' AND domain_url <> '' GROUP BY radius_user_name, domain_url),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY radius_user_name ORDER BY hits DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5"""

SUBSCRIBER_CONTENT_MIX_SQL = f"""WITH g AS (
  SELECT radius_user_name, http_content, sum(downlink) AS downlink FROM ({ENRICHED_SQL})
  WHERE radius_user_name <> '' GROUP BY radius_user_name, http_content)
SELECT *, downlink / nullif(sum(downlink) OVER (PARTITION BY radius_user_name), 0) AS share FROM g"""

SUBSCRIBER_TONNAGE_PERCENTILES_SQL = f"""WITH g AS (
  SELECT radius_user_name, coalesce(sum(uplink), 0) + coalesce(sum(downlink), 0) AS tonnage
  FROM ({ENRICHED_SQL}) WHERE radius_user_name <> '' GROUP BY radius_user_name)
SELECT radius_user_name, tonnage,
       CASE WHEN count(*) OVER () > 1
            THEN (rank() OVER (ORDER BY tonnage) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS percent_rank
FROM g"""

TONNAGE_SPIKE_ALERTS_SQL = f"""WITH h AS (
  SELECT radius_user_name, date_trunc('hour', start) AS hour_start,
         coalesce(sum(uplink), 0) + coalesce(sum(downlink), 0) AS tonnage
  FROM ({_NAMED_TIMED_SQL}) GROUP BY radius_user_name, date_trunc('hour', start)),
s AS (
  SELECT *, avg(tonnage) OVER u AS mean, stddev_pop(tonnage) OVER u AS std, count(*) OVER u AS n
  FROM h WINDOW u AS (PARTITION BY radius_user_name))
SELECT radius_user_name, hour_start, tonnage, mean, std, (tonnage - mean) / std AS z
FROM s WHERE n >= 6 AND std > 0 AND tonnage > mean + 3 * std"""
