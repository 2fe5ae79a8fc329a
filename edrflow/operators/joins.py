"""Joins of usage records to small dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when the dimension has at most ``max_rows`` rows; reads at most that many."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only after its
    size has been checked.

    A few gateway addresses carry all the traffic, so a shuffle join on the
    address would put a third of the rows in one task. Below ``max_rows`` the
    dimension is broadcast and the fact side is never shuffled; above it the
    join falls back to a shuffle join whose skewed fact partitions adaptive
    execution splits."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)
