"""Delivered CSV files whose headers differ in column order, spelling and columns.

Spark's CSV source names columns by their place. Here every file's own header says which
place holds which column, so files of any layout can be read in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrflow.functions.columns import USAGE_FIELDS
from edrflow.operators.joins import join_dimension
from edrflow.sources.usage import CSV_OPTIONS, text_schema

# Every header has this column; it tells a header line from the lines before it, if any.
REQUIRED = "sn_start_time"


def normalized_names(header: Column) -> Column:
    """The column names of a header line in their normalized spelling."""
    names = F.split(F.regexp_replace(header, '["\\r\\uFEFF]', ""), ",")
    return F.transform(names, lambda name: F.regexp_replace(F.translate(name, "- ", "__"), "^#", ""))


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(``file``, ``names``): the normalized column names of every file, in the file's order.

    The header is the first line that names the required column; later ones can only be data."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"), "value"
    )
    spelled = lines.where((F.col("_block") == 0) & F.translate("value", "- ", "__").contains(REQUIRED))
    names = spelled.select("file", "_at", normalized_names(F.col("value")).alias("names")).where(F.array_contains("names", REQUIRED))
    return names.groupBy("file").agg(F.min_by("names", "_at").alias("names"))


def read_by_name(spark: SparkSession, paths: list[str], fields: list[str] = USAGE_FIELDS) -> DataFrame:
    """All rows of the CSV files at ``paths``: ``fields`` and ``source_file``, every value as text.

    A value belongs to the column that its own file's header names at its place, whatever the
    order or spelling there ('-' or ' ' for '_', '#' in front). Columns that a file lacks are
    NULL, others than ``fields`` are left out. ``source_file`` is the file's name unless the file
    has that column. Files without a header that names the start time stop the job."""
    headers = file_headers(spark, paths)
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    places = [f"_{n}" for n in range(width)]
    raw = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(text_schema(places)).csv(paths)
    rows = join_dimension(raw.select(*places, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("_name")), headers, "file")
    names = F.when(F.col("names").isNull(), F.raise_error(F.concat(F.lit("no header in "), "file"))).otherwise(F.col("names"))

    def value(field: str) -> Column:
        return F.get(F.array(*places), F.array_position(names, field).cast("int") - 1)

    source = F.when(F.array_contains(names, "source_file"), value("source_file")).otherwise(F.col("_name"))
    return rows.select(*[value(f).alias(f) for f in fields], source.alias("source_file"))
