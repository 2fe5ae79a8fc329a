"""Exactly-once results of micro-batches, kept by batch id.

A streaming query with ``foreachBatch`` may run a micro-batch again after a
failure, with the same id and the same input. Every result of batch ``b`` is
written into folder ``batch_id=b`` of its output, replacing whatever an
earlier attempt left there, so a retried batch never counts twice. Queries
then read the union of the folders. Event-time progress (the greatest start
seen per batch) is kept the same way, which gives each batch the watermark
of the batches before it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class BatchLedger:
    """Per-batch outputs under ``root``: one folder per output, one sub-folder per batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, output: str) -> str:
        return f"{self.root}/{output}"

    def write(self, df: DataFrame, output: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        """Replace batch ``batch_id``'s rows of ``output`` with ``df``, optionally laid
        out by ``partition_by`` inside the batch folder so readers can prune."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(output)}/batch_id={batch_id}")

    def read(self, output: str, before: int | None = None) -> DataFrame | None:
        """All rows of ``output`` (of batches before ``before`` when given), or None
        when nothing has been written yet."""
        try:
            df = self.spark.read.parquet(self.path(output))
        except AnalysisException:
            return None
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def record_progress(self, event_times: DataFrame, batch_id: int) -> DataFrame:
        """Keep the greatest event time (``start``) of every file of this batch and return
        ``source_file`` and ``max_start``, read back from the few rows kept."""
        self.write(event_times.groupBy("source_file").agg(F.max("start").alias("max_start")), "_progress", batch_id)
        return self.spark.read.parquet(f"{self.path('_progress')}/batch_id={batch_id}")

    def latest_event_time(self, batch_id: int) -> Column:
        """Greatest event time of the batches before ``batch_id`` as a literal column
        (NULL before any event time was seen)."""
        progress = self.read("_progress", before=batch_id)
        latest = None
        if progress is not None:
            # Carried as text so no time zone touches the zoneless value.
            latest = progress.agg(
                F.date_format(F.max("max_start"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
            ).first()[0]
        return F.lit(latest).cast("timestamp_ntz")


# Delivery stamp in a file name: ..._<YYYYMMDD>_<HHMM>.csv
DELIVERY_STAMP = r"_([0-9]{8})_([0-9]{4})\.csv$"


def file_watermarks(rows: DataFrame, ledger: BatchLedger, batch_id: int, delay_minutes: int) -> DataFrame:
    """The files of a micro-batch (``source_file``), numbered in order of arrival (``_nth``),
    with the watermark each was delivered under (``_wm``).

    Files arrive in order of the delivery stamp in their name, then name. A
    file's watermark is the greatest start time of all files before it, in
    earlier micro-batches or earlier in this one, minus the delay; NULL for
    the very first file. A micro-batch may therefore hold many files and still
    treat every file as its own step. ``rows`` needs ``source_file`` and
    ``start``, and is read once, also to record the batch's progress."""
    per_file = ledger.record_progress(rows, batch_id)
    arrival = Window.orderBy(
        F.regexp_extract("source_file", DELIVERY_STAMP, 1),
        F.regexp_extract("source_file", DELIVERY_STAMP, 2),
        "source_file",
    )
    earlier = F.max("max_start").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(earlier, ledger.latest_event_time(batch_id))
    return per_file.select(
        "source_file", F.row_number().over(arrival).alias("_nth"), (before - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("_wm")
    )


def with_file_watermark(rows: DataFrame, ledger: BatchLedger, batch_id: int, delay_minutes: int) -> DataFrame:
    """Add ``_wm``, the watermark each row's file was delivered under; see ``file_watermarks``."""
    files = file_watermarks(rows, ledger, batch_id, delay_minutes).drop("_nth")
    return rows.join(F.broadcast(files), "source_file")
