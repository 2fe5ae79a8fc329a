"""Streams of delivered usage-record files.

A delivery folder receives one CSV file per source file. Streams read it with
a fixed all-text schema taken from the delivered header, one file per micro-
batch, so that each file is a batch and the checkpoint's offset log is the
durable record of which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edrflow.functions.columns import normalized_name
from edrflow.plans.ingest import with_source_file
from edrflow.sources.usage import CSV_OPTIONS, csv_scan, text_schema

# Text that goes into one micro-batch when files are not counted.
BATCH_BYTES = 8 << 30


def delivered_schema(spark: SparkSession, folder: str) -> StructType:
    """The all-text schema of the files in ``folder``, named as delivered.

    Only one header is parsed: a scan of the whole folder would look up every file once more."""
    header = spark.read.text(folder).where("trim(value) <> ''").first()
    if header is None:
        return text_schema(csv_scan(spark, folder).columns)
    return text_schema(spark.read.options(**CSV_OPTIONS).csv(spark.sparkContext.parallelize([header["value"]], 1)).columns)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Stream the CSV files of ``folder`` in arrival order, ``files_per_batch`` at a
    time, or as many as hold ``BATCH_BYTES`` when that is None; columns are
    normalized and ``source_file`` names each row's file."""
    schema = schema or delivered_schema(spark, folder)
    raw = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option(*(("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)))
        # A redelivered file keeps its old time; by default files a week older than the newest are skipped.
        .option("maxFileAge", "36500d")
        .schema(schema)
        .csv(folder)
    )
    named = with_source_file(raw)
    return named.toDF(*[normalized_name(c) for c in named.columns])
