"""Ingest delivered usage-record files and stage them as a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrflow.functions.columns import BUCKETS, normalize_columns, with_time_buckets
from edrflow.sources.catalog import ReportStore
from edrflow.sources.layouts import read_by_name
from edrflow.sources.usage import csv_scan

STAGED_TABLE = "partitioned_source_table"


def with_source_file(df: DataFrame) -> DataFrame:
    """Keep a delivered ``source_file`` column, or name each row's file from its path."""
    if "source_file" in df.columns:
        return df
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def prepare_delivered(df: DataFrame) -> DataFrame:
    """Normalize names and add the hour and minute buckets; values stay untouched text."""
    return with_time_buckets(normalize_columns(with_source_file(df)))


def staged_view(table: DataFrame) -> DataFrame:
    """Read a staged table with its buckets sliced again from sn_start_time.

    Partition folders cannot tell an empty bucket from a NULL one (both read
    back as NULL), while the start time itself is stored exactly, so the
    buckets are recomputed from it."""
    data = [c for c in table.columns if c not in ("hour", "minute")]
    return with_time_buckets(table.select(*data))


def ingest_usage_records(
    spark: SparkSession,
    csv_path: str,
    store: ReportStore,
    table: str = STAGED_TABLE,
    multi_line: bool = False,
) -> DataFrame:
    """Load delivered CSV files (header row, all text), normalize names, add hour and
    minute buckets and replace the staged table, partitioned by hour and minute.

    The CSV is parsed once here; every report then reads the columnar staged
    table instead of the text files."""
    staged = prepare_delivered(csv_scan(spark, csv_path, multi_line))
    store.overwrite(staged, table, ["hour", "minute"])
    return staged_view(store.table(table))


def stage_by_name(spark: SparkSession, paths: list[str], store: ReportStore, table: str = STAGED_TABLE) -> DataFrame:
    """Stage CSV files of different layouts together, every value under the column its own file names.

    Replaces the staged table like ``ingest_usage_records``; see ``read_by_name`` for the rules."""
    store.overwrite(with_time_buckets(read_by_name(spark, paths)), table, BUCKETS)
    return staged_view(store.table(table))
