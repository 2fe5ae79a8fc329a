"""Top-k per group with ties kept.

``rank() <= k`` over a descending order is planned with a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most its own
top k per group and a group with few keys (24 hours) is never a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(partition_by: Sequence[str], metric: str) -> Column:
    """1 + rows of the partition with a strictly greater metric; NULLs rank last and tie."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(metric).desc_nulls_last())
    return F.rank().over(w)


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], metric: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose descending rank within their group is at most ``k``; ties are kept,
    so a group may hold more than ``k`` rows."""
    return df.withColumn(rank_col, rank_desc(partition_by, metric)).where(F.col(rank_col) <= k)


def order_bucket(value: Column) -> Column:
    """A coarse bucket that never decreases as ``value`` grows: 64 buckets per
    doubling of the magnitude, mirrored for negative values."""
    magnitude = F.floor(F.log2(F.abs(value) + 1) * 64)
    return F.signum(value) * magnitude


def global_percent_rank(df: DataFrame, value: str, out: str = "percent_rank") -> DataFrame:
    """Add (rows with a strictly smaller ``value``) / (rows - 1) to every row; 0 for one row.

    A window without partitions would sort every row in one task. Instead rows
    are ranked inside order-preserving value buckets, and each bucket adds the
    count of all lower buckets. The bucket table has at most a few thousand
    rows whatever the data size, so it is small enough to broadcast."""
    bucketed = df.withColumn("_bucket", order_bucket(F.col(value)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    below = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    in_bucket = F.rank().over(Window.partitionBy("_bucket").orderBy(value)) - 1
    ranked = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        out,
        F.when(F.col("_total") > 1, (F.col("_offset") + in_bucket) / (F.col("_total") - 1)).otherwise(
            F.lit(0.0)
        ),
    )
    return ranked.drop("_bucket", "_offset", "_total")
