"""Upkeep of stored tables: fewer and ordered files, erased subscribers, records past their
retention time. Every job changes its tables through ``ReportStore.replace_together``, so a
stopped run leaves them as they were and can be started again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.functions.columns import BUCKETS, truncate_ntz
from edrflow.plans.ingest import staged_view
from edrflow.sources.catalog import ReportStore, checkpoint_root
from edrflow.sources.usage import enrich

# Data of a partition that goes into one file.
FILE_BYTES = 128 << 20


def partition_files(table: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition of a stored table: ``records``, ``files``, their ``bytes``, and ``names``, a
    number that changes when a file is added, replaced or removed."""
    path = F.col("_metadata.file_path")
    per_file = table.groupBy(*keys, path.alias("_path")).agg(
        F.count(F.lit(1)).alias("records"), F.max("_metadata.file_size").alias("_bytes")
    )
    return per_file.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("_path")).alias("names"),
    )


def beside(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", extra: str = "true") -> DataFrame:
    """Join on ``keys``, NULL equal to NULL; the right side's own columns must have other names."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    condition = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]) & F.expr(extra)
    return left.join(right, condition, how).drop(*[f"_{k}" for k in keys])


def compact_table(
    store: ReportStore, table: str, order_by: str, keys: list[str] = BUCKETS, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Rewrite a partitioned table into few files, each in order of ``order_by``, and return
    per partition its ``records``, ``files_before`` and ``files_after``.

    A partition gets one file per ``file_bytes`` of data and never more than it had. Rows of a
    large one are dealt to its files by a hash of the whole row, so a frequent value of
    ``order_by`` is spread over all of them. The counts are kept in table ``<table>_files``; a
    run that finds the same files as the run before left changes nothing."""
    checkpoint_root(store.spark)
    log = f"{table}_files"
    found = partition_files(store.table(table), keys).checkpoint()
    if store.exists(log) or store.has_files(log):
        known = store.register(log).select(*keys, F.col("names").alias("_names"))
        if beside(found, known, keys, "left_anti", "names = _names").isEmpty():
            return found.select(*keys, "records", F.col("files").alias("files_before"), F.col("files").alias("files_after"))

    rows = store.table(table)
    wanted = found.select(*keys, F.least("files", F.ceil(F.col("bytes") / file_bytes)).alias("_files"))
    size = found.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(int(store.spark.conf.get("spark.sql.shuffle.partitions")), -(-size // file_bytes))
    ordered = (
        beside(rows, F.broadcast(wanted), keys)
        .withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.col("_files")))
        .repartition(tasks, *keys, "_file")
        .sortWithinPartitions(*keys, order_by)
    )
    store.replace_together({table: (ordered.select(*rows.columns), keys)}, ordered=True)
    after = store.overwrite(partition_files(store.table(table), keys), log)
    after = after.select(*keys, F.col("files").alias("files_after"))
    return beside(found.withColumnRenamed("files", "files_before"), after, keys).select(*keys, "records", "files_before", "files_after")


def age_out_records(store: ReportStore, staged: str, archive: str, days_kept: int = 2) -> DataFrame:
    """Replace the staged records of older dates by totals per hour and subscriber; return the archive.

    The latest date on which a record started and the ``days_kept - 1`` dates before it stay in
    detail, as do records without a readable start. Older ones, late arrivals of archived
    hours included, are added to the totals of table ``archive`` (``hour_start``,
    ``radius_user_name``, ``records``, ``uplink``, ``downlink``) and leave the staged table in the same step."""
    checkpoint_root(store.spark)
    records = enrich(staged_view(store.table(staged)))
    latest = records.agg(F.date_format(F.max("start"), "yyyy-MM-dd")).first()[0]
    kept_from = F.date_sub(F.lit(latest).cast("date"), days_kept - 1)
    old = F.coalesce(F.to_date("start") < kept_from, F.lit(False))
    totals = records.where(old).select(
        truncate_ntz("start", "hour").alias("hour_start"), "radius_user_name", F.lit(1).cast("long").alias("records"), "uplink", "downlink"
    )
    known = store.exists(archive) or store.has_files(archive)
    if known:
        totals = totals.unionByName(store.register(archive))
    if not known or not records.where(old).isEmpty():
        totals = totals.groupBy("hour_start", "radius_user_name").agg(*[F.sum(c).alias(c) for c in ("records", "uplink", "downlink")])
        detailed = records.where(~old).select(*store.table(staged).columns)
        store.replace_together({staged: (detailed, BUCKETS), archive: (totals, ())})
    return store.table(archive)
