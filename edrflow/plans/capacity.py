"""Transfer rates per gateway for capacity planning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.functions.columns import num, parse_event_time
from edrflow.operators.joins import join_dimension

INTERVAL_SECONDS = 300
INTERVALS_A_DAY = 86_400 // INTERVAL_SECONDS


def interval_bytes(records: DataFrame) -> DataFrame:
    """Spread each record's bytes evenly over its time, as changes per gateway address and interval.

    ``bytes``: those of records that start or end within the interval; ``flow``: bytes per whole interval
    of records that run on beyond it, added where they begin to fill intervals and taken away after
    the last one; ``running``: the change in their number. However long a record takes, it gives at
    most three rows, so a wrong end date costs no more than a right one."""
    micros = INTERVAL_SECONDS * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    times = {f"_{side}": F.timestamp_diff("MICROSECOND", epoch, parse_event_time(f"sn_{side}_time")) for side in ("start", "end")}
    size = F.coalesce(num("transaction_uplink_bytes"), F.lit(0.0)) + F.coalesce(num("transaction_downlink_bytes"), F.lit(0.0))
    timed = records.select("ggsn_ip", size.alias("_bytes"), *[t.alias(name) for name, t in times.items()])
    timed = timed.where("ggsn_ip is not null and _start is not null and _end >= _start")
    # The end itself is no longer part of a record, unless it takes no time at all.
    first = F.floor(F.col("_start") / micros)
    last = F.greatest(first, F.ceil(F.col("_end") / micros) - 1)
    flow = F.col("_bytes") / (F.col("_end") - F.col("_start")) * micros
    placed = timed.select("ggsn_ip", "_bytes", "_start", "_end", first.alias("_first"), last.alias("_last"), F.when(last > first, flow).alias("_flow"))

    def change(interval, size=0.0, flow=0.0, running=0):
        named = {"interval": interval, "bytes": size, "flow": flow, "running": running}
        return F.struct(*[(v if not isinstance(v, (int, float)) else F.lit(v)).alias(n) for n, v in named.items()])

    within = F.array(change(F.col("_first"), F.col("_bytes")))
    head = F.col("_flow") * (((F.col("_first") + 1) * micros - F.col("_start")) / micros)
    tail = F.col("_flow") * ((F.col("_end") - F.col("_last") * micros) / micros)
    across = F.array(
        change(F.col("_first"), head),
        change(F.col("_first") + 1, 0.0, F.col("_flow"), 1),
        change(F.col("_last"), tail, -F.col("_flow"), -1),
    )
    return (
        placed.select("ggsn_ip", F.inline(F.when(F.col("_flow").isNull(), within).otherwise(across)))
        .groupBy("ggsn_ip", "interval")
        .agg(*[F.sum(c).alias(c) for c in ("bytes", "flow", "running")])
    )


def gateway_rate_p95(records: DataFrame, lookup: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Per gateway and calendar date on which a record was in progress: the 95th-percentile and the peak
    transfer rate in bits per second over the date's five-minute intervals, idle ones included.

    The percentile is an exact rank: 5 % of the intervals, rounded up, have that rate or more.
    Records without a readable start and end, or ending before they start, are left out."""
    names = lookup.select("ggsn_name", "ggsn_ip").where("ggsn_name is not null and ggsn_ip is not null").distinct()
    changes = join_dimension(interval_bytes(records), names, "ggsn_ip", "inner")
    changes = changes.groupBy("ggsn_name", "interval").agg(*[F.sum(c).alias(c) for c in ("bytes", "flow", "running")])
    so_far = Window.partitionBy("ggsn_name").orderBy("interval")
    through = so_far.rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("running").over(through)
    steady = changes.select(
        "ggsn_name",
        "interval",
        "bytes",
        # Without a running record the flow is zero, whatever rounding has left of the sum.
        F.when(running > 0, F.greatest(F.sum("flow").over(through), F.lit(0.0))).otherwise(0.0).alias("_flow"),
        running.alias("_running"),
        F.lead("interval").over(so_far).alias("_next"),
    )
    # One piece for the interval of the change, one for the equal ones up to the next change.
    alone = F.struct(F.col("interval").alias("first"), F.col("interval").alias("last"), (F.col("bytes") + F.col("_flow")).alias("bytes"))
    rest = F.struct((F.col("interval") + 1).alias("first"), (F.col("_next") - 1).alias("last"), F.col("_flow").alias("bytes"))
    more = (F.col("_running") > 0) & (F.col("_next") > F.col("interval") + 1)
    pieces = steady.select("ggsn_name", F.inline(F.when(more, F.array(alone, rest)).otherwise(F.array(alone))))
    day = lambda interval: F.floor(F.col(interval) / INTERVALS_A_DAY)
    daily = pieces.select("*", F.explode(F.sequence(day("first"), day("last"))).alias("_day"))
    intervals = F.least("last", (F.col("_day") + 1) * INTERVALS_A_DAY - 1) - F.greatest("first", F.col("_day") * INTERVALS_A_DAY) + 1
    rated = daily.select("ggsn_name", "_day", (F.col("bytes") * 8 / INTERVAL_SECONDS).alias("_rate"), intervals.alias("_n"))
    reached = F.sum("_n").over(Window.partitionBy("ggsn_name", "_day").orderBy(F.col("_rate").desc()))
    place = math.ceil(INTERVALS_A_DAY * (1 - quantile))
    return (
        rated.withColumn("_reached", reached)
        .groupBy("ggsn_name", "_day")
        .agg(
            F.coalesce(F.max(F.when(F.col("_reached") >= place, F.col("_rate"))), F.lit(0.0)).alias("p95_bits_per_second"),
            F.max("_rate").alias("peak_bits_per_second"),
        )
        .select("ggsn_name", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")).alias("event_date"), "p95_bits_per_second", "peak_bits_per_second")
    )
