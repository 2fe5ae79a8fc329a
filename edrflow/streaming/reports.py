"""Streaming jobs over delivered usage-record files.

Jobs whose output depends only on each row run as plain Structured Streaming
queries with a file sink (exactly-once through its commit log). Jobs with
event-time rules run in ``foreachBatch``. Each delivered file is a step of
its own: its watermark is the greatest start time of all files delivered
before it minus a delay, whether those came in earlier micro-batches or
earlier in the same one, so a micro-batch may carry many files. By default it
is cut by size, not by number of files: each one has a fixed cost and looks at
what earlier ones left, so many batches of small files would cost the square of
their number. Every per-batch result is kept in a ``BatchLedger``, which makes a retried batch
replace, not add. Runs use ``trigger(availableNow=True)``: process what has
arrived, then stop; the checkpoint lets the next run resume after the last
committed file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import functions as F

from edrflow.functions.columns import (
    BUCKETS,
    SHARED_FIELDS,
    USAGE_FIELDS,
    non_blank_subscriber,
    parse_event_time,
    truncate_ntz,
    with_time_buckets,
)
from edrflow.operators.ranking import top_k_per_group
from edrflow.plans.ingest import staged_view
from edrflow.plans.records import null_safe_key
from edrflow.plans.subscribers import sessions_from_buckets
from edrflow.sources.catalog import laid_out
from edrflow.sources.usage import enrich
from edrflow.streaming.files import file_stream
from edrflow.streaming.ledger import BatchLedger, file_watermarks, with_file_watermark

STAGED_COLUMNS = [*USAGE_FIELDS, "source_file", "hour", "minute"]


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Run ``handler`` on every micro-batch of what has arrived, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def timed(stream: DataFrame, *columns: str) -> DataFrame:
    """Enriched rows whose start time is a real calendar time: their file, start and ``columns``.

    Chosen before the micro-batches are cut, so that only these columns are read and kept."""
    return enrich(stream).where(F.col("start").isNotNull()).select("source_file", "start", *columns)


# Row-wise streams with a file sink ---------------------------------------------


def stage_files(
    spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stage every delivered file not yet staged into ``output`` (ORC, partitioned by
    hour and minute) and return the staged records.

    The file source's log is the durable record of files already read; the
    file sink commits each micro-batch atomically in its own log, so a file is
    staged fully or not at all, and a restart resumes with the next file. The rows
    of a micro-batch are gathered by minute first: a partition gets one file from
    it, or a few when large, not one from every task that reads. Every micro-batch
    writes into nearly every minute, so by default it is cut by size, not by number of files."""
    staged = with_time_buckets(file_stream(spark, folder, files_per_batch=files_per_batch))
    query = (
        laid_out(staged.select(*STAGED_COLUMNS), BUCKETS)
        .writeStream.format("orc")
        .partitionBy("hour", "minute")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return staged_view(spark.read.orc(output))


def enrich_with_gateway_stream(
    spark: SparkSession,
    folder: str,
    lookup: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every arriving record, once per matching lookup row (once with a NULL
    name when nothing matches), to ``output``; return the sink's rows.

    The lookup is static and small, so it is broadcast into the stream-static
    join and the stream is never shuffled."""
    records = file_stream(spark, folder, files_per_batch=files_per_batch).select("source_file", "sn_start_time", "radius_user_name", "ggsn_ip")
    dim = F.broadcast(lookup.select("ggsn_name", "ggsn_ip").where(F.col("ggsn_ip").isNotNull()))
    query = (
        records.join(dim, "ggsn_ip", "left")
        .select("source_file", "sn_start_time", "radius_user_name", "ggsn_ip", "ggsn_name")
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


# Event-time streams through a batch ledger ------------------------------------


def domain_minute_counts(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Hits and tonnage per domain and one-minute window, with a 30-minute watermark.

    A row is late when its minute ends at or before the batch's watermark.
    Returns the final counts and the side output of late rows per file."""
    ledger = BatchLedger(spark, f"{work}/ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_file_watermark(batch.persist(), ledger, batch_id, 30)
        rows = rows.withColumn("window_start", truncate_ntz("start", "minute"))
        late = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.col("_wm"), F.lit(False))
        ledger.write(
            rows.where(late).groupBy("source_file").agg(F.count(F.lit(1)).alias("late_rows")), "late_rows", batch_id
        )
        ledger.write(
            rows.where(~late)
            .groupBy("domain_url", "window_start")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("uplink").alias("up"), F.sum("downlink").alias("down")),
            "counts",
            batch_id,
        )
        batch.unpersist()

    stream = timed(file_stream(spark, folder, files_per_batch=files_per_batch), "domain_url", "uplink", "downlink")
    run_available(stream, f"{work}/checkpoint", handle)
    counts = ledger.read("counts")
    final = counts.groupBy("domain_url", "window_start").agg(
        F.sum("hits").alias("hits"), (F.sum("up") + F.sum("down")).alias("tonnage")
    )
    return final, ledger.read("late_rows").drop("batch_id")


def sliding_gateway_tonnage(
    spark: SparkSession,
    folder: str,
    lookup: DataFrame,
    work: str,
    size_minutes: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Tonnage per gateway in ``size_minutes`` windows sliding by one minute, with a
    30-minute watermark applied to each (row, window) pair."""
    ledger = BatchLedger(spark, f"{work}/ledger")
    dim = F.broadcast(lookup.select("ggsn_name", "ggsn_ip").where(F.col("ggsn_ip").isNotNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_file_watermark(batch.persist(), ledger, batch_id, 30)
        per_minute = (
            rows.where(F.col("ggsn_ip").isNotNull())
            .groupBy("ggsn_ip", truncate_ntz("start", "minute").alias("_minute"), "_wm")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("uplink").alias("up"), F.sum("downlink").alias("down"))
        )
        windows = per_minute.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(size_minutes - 1))).alias("_back")
        ).withColumn("window_start", F.col("_minute") - F.make_dt_interval(mins=F.col("_back")))
        ends = F.col("window_start") + F.make_dt_interval(mins=F.lit(size_minutes))
        windows = windows.where(F.col("_wm").isNull() | (ends > F.col("_wm")))
        ledger.write(
            windows.join(dim, "ggsn_ip")
            .groupBy("ggsn_name", "window_start")
            .agg(F.sum("records").alias("records"), F.sum("up").alias("up"), F.sum("down").alias("down")),
            "windows",
            batch_id,
        )
        batch.unpersist()

    stream = timed(file_stream(spark, folder, files_per_batch=files_per_batch), "ggsn_ip", "uplink", "downlink")
    run_available(stream, f"{work}/checkpoint", handle)
    return (
        ledger.read("windows")
        .groupBy("ggsn_name", "window_start")
        .agg(F.sum("records").alias("records"), (F.sum("up") + F.sum("down")).alias("tonnage"))
    )


def subscriber_sessions_stream(spark: SparkSession, folder: str, work: str, gap_minutes: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Per-subscriber sessions closed after ``gap_minutes`` of silence, with a one-hour
    watermark: a row is dropped when its start plus the gap is at or before it.

    Kept rows are stored as per-(subscriber, gap-wide bucket) summaries, which
    merge across batches exactly; sessions are numbered over the merged
    buckets."""
    ledger = BatchLedger(spark, f"{work}/ledger")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_file_watermark(batch.persist(), ledger, batch_id, 60)
        kept = rows.where(F.col("_wm").isNull() | (F.col("start") + gap > F.col("_wm")))
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        ledger.write(
            kept.withColumn("bucket", F.floor(F.timestamp_diff("MINUTE", epoch, "start") / gap_minutes))
            .groupBy("radius_user_name", "bucket")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"), F.count(F.lit(1)).alias("records")),
            "buckets",
            batch_id,
        )
        batch.unpersist()

    stream = timed(file_stream(spark, folder, files_per_batch=files_per_batch).where(non_blank_subscriber()), "radius_user_name")
    run_available(stream, f"{work}/checkpoint", handle)
    buckets = (
        ledger.read("buckets")
        .groupBy("radius_user_name", "bucket")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))
    )
    return (
        sessions_from_buckets(buckets, gap_minutes)
        .groupBy("radius_user_name", "session")
        .agg(
            F.min("first").alias("session_start"),
            (F.max("last") + gap).alias("session_end"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )


def dedup_stream(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Each record once, from its first non-late copy, with a one-hour watermark.

    A new record is checked only against kept records that start at or after
    the watermark: anything older would itself be late. Kept records are laid
    out by start day, so that check reads only the days it needs, not the
    whole history."""
    ledger = BatchLedger(spark, f"{work}/ledger")
    epoch = F.lit("1970-01-01").cast("date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("start", parse_event_time("sn_start_time")).where(F.col("start").isNotNull())
        files = file_watermarks(rows, ledger, batch_id, 60)
        rows = rows.join(F.broadcast(files), "source_file")
        kept = rows.where(F.col("_wm").isNull() | (F.col("start") >= F.col("_wm")))
        # The first non-late copy in arrival order. Numbers instead of names spare the aggregate a sort.
        fresh = kept.groupBy(*USAGE_FIELDS).agg(F.min("_nth").alias("_nth"), F.min("start").alias("_start"))
        fresh = fresh.join(F.broadcast(files.select("_nth", "source_file")), "_nth")
        earlier = ledger.read("records", before=batch_id)
        if earlier is not None:
            oldest = files.agg(F.date_format(F.min("_wm"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
            if oldest is not None:
                since = F.lit(oldest).cast("timestamp_ntz")
                earlier = earlier.where(
                    (F.col("start_day") >= F.date_diff(F.to_date(since), epoch))
                    & (parse_event_time("sn_start_time") >= since)
                )
            fresh = fresh.join(earlier, null_safe_key(fresh, earlier, USAGE_FIELDS), "left_anti")
        ledger.write(
            fresh.select(*USAGE_FIELDS, "source_file", F.date_diff(F.to_date("_start"), epoch).alias("start_day")),
            "records",
            batch_id,
            ("start_day",),
        )

    run_available(file_stream(spark, folder, files_per_batch=files_per_batch), f"{work}/checkpoint", handle)
    return ledger.read("records").drop("batch_id", "start_day")


def hourly_top_subscribers_stream(spark: SparkSession, folder: str, work: str, k: int = 10, files_per_batch: int | None = None) -> DataFrame:
    """Top ``k`` subscribers by tonnage per calendar hour, with a one-hour watermark:
    a row is dropped when its hour ends at or before it."""
    ledger = BatchLedger(spark, f"{work}/ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_file_watermark(batch.persist(), ledger, batch_id, 60)
        rows = rows.withColumn("hour_start", truncate_ntz("start", "hour"))
        kept = rows.where(F.col("_wm").isNull() | (F.col("hour_start") + F.expr("INTERVAL 1 HOUR") > F.col("_wm")))
        ledger.write(
            kept.groupBy("hour_start", "radius_user_name").agg(
                F.sum("uplink").alias("up"), F.sum("downlink").alias("down")
            ),
            "hours",
            batch_id,
        )
        batch.unpersist()

    stream = timed(file_stream(spark, folder, files_per_batch=files_per_batch), "radius_user_name", "uplink", "downlink")
    run_available(stream, f"{work}/checkpoint", handle)
    totals = (
        ledger.read("hours")
        .groupBy("hour_start", "radius_user_name")
        .agg((F.sum("up") + F.sum("down")).alias("tonnage"))
    )
    return top_k_per_group(totals, ["hour_start"], "tonnage", k)


def upsert_backfill_stream(
    spark: SparkSession, staged: DataFrame, folder: str, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge streamed backfill files into the staged records on the nine shared
    fields, inserting only records not yet present; returns the merged table.

    The merged records are laid out by the date of their start time, those
    without a readable one together, and a batch is compared only with the dates it carries: a broadcast semi-join
    on that partition column lets the scan skip every other date."""
    ledger = BatchLedger(spark, f"{work}/ledger")
    base_path = f"{work}/base"
    date_text = F.substring("sn_start_time", 1, 10)
    day = F.when(date_text.rlike(r"\A[0-9]{4}-[01][0-9]-[0-3][0-9]\z"), date_text).otherwise("other")
    schema = StructType(
        [StructField(f, StringType(), True) for f in SHARED_FIELDS] + [StructField("_day", StringType(), True)]
    )
    # The note that the base is whole comes after it: a copy that was stopped is made again.
    if ledger.read("base_written") is None:
        staged.select(*SHARED_FIELDS).distinct().withColumn("_day", day).write.mode("overwrite").partitionBy(
            "_day"
        ).parquet(base_path)
        ledger.write(spark.range(1), "base_written", 0)
    base = spark.read.schema(schema).parquet(base_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*SHARED_FIELDS).distinct().withColumn("_day", day).persist()
        days = fresh.select("_day").distinct()
        candidates = base.join(F.broadcast(days), base["_day"].eqNullSafe(days["_day"]), "left_semi")
        fresh_new = fresh.join(candidates, null_safe_key(fresh, candidates, SHARED_FIELDS), "left_anti")
        earlier = ledger.read("added", before=batch_id)
        if earlier is not None:
            fresh_new = fresh_new.join(earlier, null_safe_key(fresh_new, earlier, SHARED_FIELDS), "left_anti")
        ledger.write(fresh_new.select(*SHARED_FIELDS), "added", batch_id)
        fresh.unpersist()

    run_available(file_stream(spark, folder, files_per_batch=files_per_batch), f"{work}/checkpoint", handle)
    added = ledger.read("added")
    merged = base.drop("_day")
    return merged if added is None else merged.unionByName(added.drop("batch_id"))


def domain_traffic_merge(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the per-(domain, hour, minute) traffic report current by merging each
    batch's totals into the previous version instead of recomputing.

    Version ``b`` of the report is version ``b - 1`` plus batch ``b``'s totals,
    written under batch id ``b``; a retried batch rebuilds the same version
    from the same inputs, so no file is merged twice. The report is small
    (domains times minutes of the day), so each merge rewrites it whole."""
    ledger = BatchLedger(spark, f"{work}/ledger")
    keys = ["domain_url", "hour", "minute"]

    def latest(before: int | None = None) -> DataFrame | None:
        versions = ledger.read("report", before=before)
        if versions is None:
            return None
        newest = versions.agg(F.max("batch_id")).first()[0]
        return None if newest is None else versions.where(F.col("batch_id") == newest).drop("batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = latest(batch_id)
        # Old totals and new records meet in one aggregate, which shuffles each of them once.
        merged = batch if previous is None else batch.unionByName(previous)
        ledger.write(
            merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("no_of_hits", "uplink", "downlink")]), "report", batch_id
        )

    records = enrich(file_stream(spark, folder, files_per_batch=files_per_batch))
    records = records.select(*keys, F.lit(1).cast("long").alias("no_of_hits"), "uplink", "downlink")
    run_available(records, f"{work}/checkpoint", handle)
    report = latest()
    return report.withColumn("tonnage", F.col("uplink") + F.col("downlink"))
