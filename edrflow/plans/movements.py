"""What subscribers do over a day: reach their allowance, move between gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.functions.columns import EVENT_TIME_SQL, NUM_SQL, USAGE_FIELDS, non_blank_subscriber, parse_event_time, truncate_ntz
from edrflow.operators.joins import join_dimension
from edrflow.sources.usage import with_event_time

DAILY_ALLOWANCE = 10_000_000.0
FREE_ACTION = "zero-rated"


def allowance_reached(records: DataFrame, allowance: float = DAILY_ALLOWANCE) -> DataFrame:
    """Per subscriber and calendar date on which they used ``allowance`` bytes or more: ``reached_at``, the start
    of the record that brought them there, and ``total_bytes`` of the whole date.

    Records count once however often they were delivered; zero-rated ones don't count."""
    once = with_event_time(records.select(*USAGE_FIELDS).distinct())
    counted = once.where(non_blank_subscriber() & ~F.col("sn_charging_action").eqNullSafe(FREE_ACTION))
    size = F.coalesce("uplink", F.lit(0.0)) + F.coalesce("downlink", F.lit(0.0))
    per_start = counted.groupBy("radius_user_name", "event_date", "start").agg(F.sum(size).alias("_bytes"))
    used = F.sum("_bytes").over(Window.partitionBy("radius_user_name", "event_date").orderBy("start"))
    return (
        per_start.withColumn("_used", used)
        .groupBy("radius_user_name", "event_date")
        .agg(F.min(F.when(F.col("_used") >= allowance, F.col("start"))).alias("reached_at"), F.sum("_bytes").alias("total_bytes"))
        .where("reached_at is not null")
    )


def gateway_handovers(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """How often subscribers move from one gateway to another between consecutive records, and how many do.

    A record's gateway is the first name, in code-point order, that lists its address. Records
    are compared with the one before within each minute of a subscriber, and each minute
    with the subscriber's minute before, so a probe with a large share of all records is
    spread over many tasks."""
    names = lookup.where("ggsn_ip is not null and ggsn_name is not null").groupBy("ggsn_ip").agg(F.min("ggsn_name").alias("ggsn_name"))
    timed = records.select("radius_user_name", "ggsn_ip", parse_event_time("sn_start_time").alias("start"))
    timed = timed.where(non_blank_subscriber() & F.col("start").isNotNull())
    seen = join_dimension(timed, names, "ggsn_ip", "inner").select("radius_user_name", "start", "ggsn_name")
    # Few repeat, so they are dealt out first: a task compares one small part, not all it has read.
    seen = seen.repartition(*seen.columns).distinct()
    seen = seen.withColumn("_minute", truncate_ntz("start", "minute"))
    order = F.struct("start", "ggsn_name")
    within = Window.partitionBy("radius_user_name", "_minute").orderBy("start", "ggsn_name")
    inside = seen.select("radius_user_name", F.lag("ggsn_name").over(within).alias("from_gateway"), F.col("ggsn_name").alias("to_gateway"))
    minutes = seen.groupBy("radius_user_name", "_minute").agg(F.min(order)["ggsn_name"].alias("to_gateway"), F.max(order)["ggsn_name"].alias("_last"))
    before = Window.partitionBy("radius_user_name").orderBy("_minute")
    between = minutes.select("radius_user_name", F.lag("_last").over(before).alias("from_gateway"), "to_gateway")
    moved = inside.unionByName(between).where("from_gateway <> to_gateway")
    per_subscriber = moved.groupBy("from_gateway", "to_gateway", "radius_user_name").agg(F.count(F.lit(1)).alias("moves"))
    return per_subscriber.groupBy("from_gateway", "to_gateway").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("subscribers"))


def cloned_sim_alerts(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Subscribers with records in progress at two gateways at once, which one SIM card cannot have.

    Per subscriber and date: ``clashes``, the pairs of records that overlap in time at addresses no
    gateway has both of, counted on the date of the later start, and ``first_clash``, the earliest of
    those starts. Records without a subscriber, real times in order or a configured address are left
    out; repeated ones count once.

    Pairs are counted, never formed: at each start, all records then in progress less those in
    progress at addresses of the same gateways. The numbers in progress are running sums within
    each minute on top of those at its beginning, so a probe's records are spread over many tasks.
    Records are dealt out once, to the minutes of their start and end; after that only the numbers
    per minute move."""
    start, end = parse_event_time("sn_start_time").alias("_start"), parse_event_time("sn_end_time").alias("_end")
    timed = records.select("radius_user_name", "ggsn_ip", start, end).where(non_blank_subscriber() & (F.col("_end") >= F.col("_start")))
    minute_of = lambda time: truncate_ntz(time, "minute")
    minutes_met = F.array_distinct(F.array(minute_of("_start"), minute_of("_end")))
    here = ["radius_user_name", "_minute"]
    once = timed.select("*", F.explode(minutes_met).alias("_minute")).repartition(*here).distinct()
    configured = lookup.where("ggsn_ip is not null").select("ggsn_name", "ggsn_ip").distinct()
    pairs = configured.join(configured.select("ggsn_name", F.col("ggsn_ip").alias("_near")), "ggsn_name", "left")
    sharing = pairs.groupBy("ggsn_ip").agg(F.collect_set("_near").alias("_near"))

    # Every change counts for all addresses together (a NULL place) and for those that share a gateway with its own.
    # What begins and ends within a minute only matters there to addresses at which something starts.
    starting = F.collect_set(F.when(minute_of("_start") == F.col("_minute"), F.col("ggsn_ip"))).over(Window.partitionBy(*here))
    known = join_dimension(once, sharing, "ggsn_ip", "inner").withColumn("_starting", starting)
    near = F.when(minute_of("_start") == minute_of("_end"), F.array_intersect("_near", "_starting")).otherwise(F.col("_near"))
    lasting = (F.col("_end") > F.col("_start")).cast("long")
    change = lambda time, starts, begun, over: F.struct(time.alias("_time"), starts.alias("_starts"), begun.alias("_begun"), over.alias("_over"))
    none = F.lit(0).cast("long")
    changes = F.array(change(F.col("_start"), none + 1, lasting, none), change(F.col("_end"), none, none, lasting))
    placed = known.select(*here, "ggsn_ip", F.explode(F.concat(F.array(F.lit(None).cast("string")), near)).alias("_place"), changes.alias("_changes"))
    placed = placed.select(*here, "ggsn_ip", "_place", F.inline("_changes")).where(minute_of("_time") == F.col("_minute"))
    own = F.col("_place").isNull() | (F.col("_place") == F.col("ggsn_ip"))
    moments = placed.groupBy(*here, "_place", "_time").agg(
        *[F.sum(c).alias(c) for c in ("_begun", "_over")], *[F.sum(F.when(own, F.col(c)).otherwise(0)).alias(f"{c}_here") for c in ("_starts", "_begun")]
    )
    net = F.col("_begun") - F.col("_over")
    minutes = moments.groupBy(*here, "_place").agg(F.sum(net).alias("_net"), F.sum("_starts_here").alias("_asked")).where("_net <> 0 or _asked > 0")
    earlier = Window.partitionBy("radius_user_name", "_place").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    begun = minutes.select(*here, "_asked", F.struct("_place", F.sum("_net").over(earlier).alias("_running")).alias("_begun_at"))
    # One row a minute, so that the join finds the records where they were dealt to.
    begun = begun.where("_asked > 0 and _begun_at._running > 0").groupBy(*here).agg(F.collect_list("_begun_at").alias("_begun_at"))
    before = F.get(F.filter("_begun_at", lambda at: at["_place"].eqNullSafe(F.col("_place"))), F.lit(0))["_running"]
    within = Window.partitionBy(*here, "_place").orderBy("_time").rowsBetween(Window.unboundedPreceding, 0)
    running = F.coalesce(before, F.lit(0)) + F.sum(net).over(within) - F.col("_begun")
    # Twice the pairs: with records begun before, and among those that begin together.
    twice = 2 * F.col("_starts_here") * running + F.col("_begun_here") * (F.col("_begun") - 1)
    counted = moments.join(begun, here, "left").select(*here, "_time", F.when(F.col("_place").isNull(), twice).otherwise(-twice).alias("_twice"))
    clashing = counted.groupBy(*here, "_time").agg((F.sum("_twice") / 2).cast("long").alias("_clashes")).where("_clashes > 0")
    return clashing.groupBy("radius_user_name", F.to_date("_time").alias("event_date")).agg(
        F.sum("_clashes").alias("clashes"), F.min("_time").alias("first_clash")
    )


# Reached allowances as plain SQL over ``http_edr``.
ALLOWANCE_REACHED_SQL = f"""WITH d AS (SELECT DISTINCT {", ".join(USAGE_FIELDS)} FROM http_edr),
t AS (
  SELECT radius_user_name, {EVENT_TIME_SQL.format(x="sn_start_time")} AS start,
         coalesce({NUM_SQL.format(x="transaction_uplink_bytes")}, 0) + coalesce({NUM_SQL.format(x="transaction_downlink_bytes")}, 0) AS size
  FROM d WHERE radius_user_name <> '' AND sn_charging_action IS DISTINCT FROM '{FREE_ACTION}'),
u AS (
  SELECT *, CAST(start AS DATE) AS event_date,
         sum(size) OVER (PARTITION BY radius_user_name, CAST(start AS DATE) ORDER BY start) AS used
  FROM t WHERE start IS NOT NULL)
SELECT radius_user_name, event_date, min(start) FILTER (WHERE used >= {DAILY_ALLOWANCE}) AS reached_at, sum(size) AS total_bytes
FROM u GROUP BY ALL HAVING reached_at IS NOT NULL"""
