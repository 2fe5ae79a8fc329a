"""Reports on calendar time: days kept apart, from start times that parse.

Records whose start time is not a real 'YYYY-MM-DD HH:MM:SS' calendar time are
left out of every report here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.functions.columns import non_blank_subscriber, truncate_ntz
from edrflow.operators.ranking import top_k_per_group
from edrflow.sources.usage import TIMED_SQL, with_event_time


def distinct_subscribers() -> F.Column:
    """Distinct subscriber names, NULL and '' not counted."""
    return F.count_distinct(F.when(F.col("radius_user_name") != "", F.col("radius_user_name")))


def hourly_tonnage_by_date(records: DataFrame) -> DataFrame:
    """Records, distinct subscribers and bytes per calendar date and hour."""
    return (
        with_event_time(records)
        .groupBy("event_date", "event_hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            distinct_subscribers().alias("subscribers"),
            F.sum("uplink").alias("uplink"),
            F.sum("downlink").alias("downlink"),
        )
        .withColumn("tonnage", F.col("uplink") + F.col("downlink"))
    )


def domain_traffic_by_date(records: DataFrame) -> DataFrame:
    """Hits and tonnage per domain and calendar minute; the '' domain is kept."""
    return (
        with_event_time(records)
        .withColumn("event_minute", truncate_ntz("start", "minute"))
        .groupBy("domain_url", "event_minute")
        .agg(
            F.count(F.lit(1)).alias("no_of_hits"),
            (F.sum("uplink") + F.sum("downlink")).alias("tonnage"),
        )
    )


def top_domains_per_hour(records: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar date and hour, the ``k`` domains with most tonnage, ties kept."""
    per_domain = (
        with_event_time(records)
        .where(F.col("domain_url") != "")
        .groupBy("event_date", "event_hour", "domain_url")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            (F.sum("uplink") + F.sum("downlink")).alias("tonnage"),
        )
    )
    return top_k_per_group(per_domain, ["event_date", "event_hour"], "tonnage", k).select(
        "event_date", "event_hour", "domain_url", "hits", "tonnage", "rank"
    )


def charging_action_usage(records: DataFrame) -> DataFrame:
    """Records, subscribers and tonnage per charging action and calendar date."""
    return (
        with_event_time(records)
        .groupBy("sn_charging_action", "event_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            distinct_subscribers().alias("subscribers"),
            (F.sum("uplink") + F.sum("downlink")).alias("tonnage"),
        )
    )


def subscriber_dates(records: DataFrame) -> DataFrame:
    """Distinct (subscriber, event_date) pairs of named subscribers.

    Deduplicating before any per-subscriber step means a subscriber with a
    huge share of the records costs one row per active day."""
    return (
        with_event_time(records)
        .where(non_blank_subscriber())
        .select("radius_user_name", "event_date")
        .distinct()
    )


def new_subscribers_per_day(records: DataFrame) -> DataFrame:
    """Per date: active subscribers, and those whose first start falls on it."""
    days = subscriber_dates(records)
    active = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_subscribers"))
    first = (
        days.groupBy("radius_user_name")
        .agg(F.min("event_date").alias("event_date"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("new_subscribers"))
    )
    return active.join(first, "event_date", "left").select(
        "event_date",
        "active_subscribers",
        F.coalesce(F.col("new_subscribers"), F.lit(0)).alias("new_subscribers"),
    )


def subscriber_retention(records: DataFrame) -> DataFrame:
    """Per date d: active subscribers, those also active on d + 1, and their share."""
    days = subscriber_dates(records)
    next_day = days.select("radius_user_name", F.date_sub("event_date", 1).alias("event_date"))
    retained = days.join(next_day, ["radius_user_name", "event_date"], "left_semi")
    per_day = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("active"))
    kept = retained.groupBy("event_date").agg(F.count(F.lit(1)).alias("retained_next_day"))
    return (
        per_day.join(kept, "event_date", "left")
        .select(
            "event_date",
            "active",
            F.coalesce(F.col("retained_next_day"), F.lit(0)).alias("retained_next_day"),
        )
        .withColumn("retention_rate", F.col("retained_next_day") / F.col("active"))
    )


HOURLY_TONNAGE_BY_DATE_SQL = f"""WITH t AS ({TIMED_SQL})
SELECT event_date, event_hour, count(*) AS records,
       count(DISTINCT CASE WHEN radius_user_name <> '' THEN radius_user_name END) AS subscribers,
       sum(uplink) AS uplink, sum(downlink) AS downlink, sum(uplink) + sum(downlink) AS tonnage
FROM t GROUP BY event_date, event_hour"""

DOMAIN_TRAFFIC_BY_DATE_SQL = f"""WITH t AS ({TIMED_SQL})
SELECT domain_url, date_trunc('minute', start) AS event_minute, count(*) AS no_of_hits,
       sum(uplink) + sum(downlink) AS tonnage
FROM t GROUP BY domain_url, date_trunc('minute', start)"""

TOP_DOMAINS_PER_HOUR_SQL = f"""WITH t AS ({TIMED_SQL} AND domain_url <> ''),
g AS (
  SELECT event_date, event_hour, domain_url, count(*) AS hits,
         sum(uplink) + sum(downlink) AS tonnage
  FROM t GROUP BY event_date, event_hour, domain_url),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY event_date, event_hour ORDER BY tonnage DESC NULLS LAST) AS INTEGER) AS rank
  FROM g)
SELECT * FROM r WHERE rank <= 10"""

CHARGING_ACTION_USAGE_SQL = f"""WITH t AS ({TIMED_SQL})
SELECT sn_charging_action, event_date, count(*) AS records,
       count(DISTINCT CASE WHEN radius_user_name <> '' THEN radius_user_name END) AS subscribers,
       sum(uplink) + sum(downlink) AS tonnage
FROM t GROUP BY sn_charging_action, event_date"""

_SUBSCRIBER_DATES_SQL = f"""WITH d AS (
  SELECT DISTINCT radius_user_name, event_date FROM ({TIMED_SQL})
  WHERE radius_user_name <> '')"""

NEW_SUBSCRIBERS_PER_DAY_SQL = _SUBSCRIBER_DATES_SQL + """,
f AS (SELECT radius_user_name, min(event_date) AS first_date FROM d GROUP BY radius_user_name)
SELECT a.event_date, a.active_subscribers, coalesce(n.new_subscribers, 0) AS new_subscribers
FROM (SELECT event_date, count(*) AS active_subscribers FROM d GROUP BY event_date) a
LEFT JOIN (SELECT first_date, count(*) AS new_subscribers FROM f GROUP BY first_date) n
  ON a.event_date = n.first_date"""

SUBSCRIBER_RETENTION_SQL = _SUBSCRIBER_DATES_SQL + """
SELECT d.event_date, count(*) AS active, count(n.radius_user_name) AS retained_next_day,
       count(n.radius_user_name) / count(*) AS retention_rate
FROM d LEFT JOIN d AS n
  ON n.radius_user_name = d.radius_user_name AND n.event_date = d.event_date + INTERVAL 1 DAY
GROUP BY d.event_date"""
