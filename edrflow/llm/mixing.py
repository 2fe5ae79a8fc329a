"""Mix sources to target weights under one token budget.

Weights run down a tree of domains, languages and sources. A node that cannot
fill its share passes the shortage to its siblings first; only what they cannot
take goes up to the siblings of their parent. Each leaf then takes whole epochs
of its documents and a prefix of one more, every epoch in its own seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order buckets per leaf: sums over buckets find the end of a prefix without sorting a leaf.
ORDER_BUCKETS = 1 << 12


def allocate(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column, max_epochs: int) -> DataFrame:
    """Add ``allotted`` tokens to each leaf (``levels``, ``supply``). ``weights[level][value]``
    defaults to 1; a weight of 0 gives nothing. Nobody gets over ``max_epochs`` times its supply."""

    def weight(level: str) -> Column:
        table = weights.get(level, {}).items()
        return reduce(lambda rest, kv: F.when(F.col(level) == F.lit(kv[0]), F.lit(float(kv[1]))).otherwise(rest), table, F.lit(1.0))

    # What a leaf can take; nothing below a weight of 0.
    open_path = reduce(lambda a, b: a & b, [weight(level) > 0 for level in levels])
    nodes = leaves.withColumn("_most", F.when(open_path, max_epochs * F.col("supply")).otherwise(0))
    nodes = nodes.withColumn("allotted", F.least(budget, F.sum("_most").over(Window.partitionBy())).cast("double"))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[: depth + 1]
        room = nodes.groupBy(*node).agg(F.sum("_most").alias("_room"), F.first("allotted").alias("_share"))
        room = room.withColumn("_weight", weight(level))
        # Children fill up in order of room per weight: all those before a child are full when
        # the child's own fill level is reached, and the rest share by weight.
        order = Window.partitionBy(*parent).orderBy(F.col("_room") / F.greatest("_weight", F.lit(1e-300)), level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.greatest(F.col("_share") - F.coalesce(F.sum("_room").over(before), F.lit(0)), F.lit(0.0))
        level_at = F.coalesce(F.try_divide(left, F.sum("_weight").over(onward)), F.lit(0.0))
        # The levels of children that do not fill up fall from the first one on, which holds for all.
        room = room.withColumn("_level", F.when(F.col("_room") >= level_at * F.col("_weight"), level_at))
        fill = F.max("_level").over(Window.partitionBy(*parent))
        given = room.select(*node, F.least("_room", F.coalesce(fill, F.lit(float("inf"))) * F.col("_weight")).alias("_given"))
        given = given.withColumn("_given", F.when(F.isnan("_given"), 0.0).otherwise(F.col("_given")))
        same = reduce(lambda a, b: a & b, [nodes[c].eqNullSafe(given[c]) for c in node])
        nodes = nodes.join(given, same).select(nodes["*"], given["_given"]).withColumn("allotted", F.col("_given")).drop("_given")
    return nodes.drop("_most")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, the ``levels``, ``n_tokens`` and ``copies``, the number
    of times the mix takes it (0 for documents left out).

    Tokens are runs of anything but ASCII white space. The budget is ``budget_share`` of all
    tokens. Null level values form their own node; null and empty texts have no tokens and are
    taken with the epochs of their leaf. The last document taken may pass the leaf's allotment.
    Rows with equal ids share their place in the order and are taken together. Other columns
    are ignored; an empty table gives an empty result."""
    names = list(levels)
    counted = docs.select(
        F.col(id_col).alias("_id"),
        *[column.cast("string").alias(name) for name, column in levels.items()],
        F.coalesce(F.regexp_count(text_col, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"),
    ).checkpoint()
    leaves = counted.groupBy(*names).agg(F.sum("n_tokens").alias("supply"))
    total = F.sum("supply").over(Window.partitionBy()) * budget_share
    plan = allocate(leaves, names, weights, total, max_epochs).select(
        *[F.col(name).alias(f"_{name}") for name in names],
        F.floor(F.coalesce(F.try_divide("allotted", "supply"), F.lit(0))).alias("_epochs"),
        (F.col("allotted") - F.col("supply") * F.floor(F.coalesce(F.try_divide("allotted", "supply"), F.lit(0)))).alias("_rest"),
    ).checkpoint()
    leaf = reduce(lambda a, b: a & b, [counted[name].eqNullSafe(plan[f"_{name}"]) for name in names])
    # The place of a document in the unfinished epoch of its leaf.
    place = F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("_id"))
    placed = counted.join(F.broadcast(plan), leaf).withColumn("_place", place).withColumn("_bucket", F.shiftrightunsigned(F.col("_place"), 52).cast("int"))
    leaf_cols = [f"_{name}" for name in names]
    earlier = Window.partitionBy(*leaf_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*leaf_cols, "_rest", "_bucket").agg(F.sum("n_tokens").alias("_tokens"))
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
    # Only the bucket in which a prefix ends is put in order.
    ends = buckets.where("_before < _rest and _before + _tokens >= _rest").select(*[F.col(c).alias(f"_{c}") for c in leaf_cols], F.col("_bucket").alias("_end"), "_before")
    at_end = reduce(lambda a, b: a & b, [placed[c].eqNullSafe(ends[f"_{c}"]) for c in leaf_cols])
    last = placed.join(F.broadcast(ends), at_end & (placed["_bucket"] == ends["_end"]))
    within = Window.partitionBy(*leaf_cols).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    cut = last.withColumn("_seen", F.col("_before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    cut = cut.where("_seen < _rest").groupBy(*leaf_cols, "_end").agg(F.max("_place").alias("_last"))
    cut = cut.select(*[F.col(c).alias(f"_{c}") for c in leaf_cols], "_end", "_last")
    at_cut = reduce(lambda a, b: a & b, [placed[c].eqNullSafe(cut[f"_{c}"]) for c in leaf_cols])
    taken = (F.col("_bucket") < F.col("_end")) | ((F.col("_bucket") == F.col("_end")) & (F.col("_place") <= F.col("_last")))
    return placed.join(F.broadcast(cut), at_cut, "left").select(
        F.col("_id").alias(id_col), *names, "n_tokens", (F.col("_epochs") + F.coalesce(taken, F.lit(False)).cast("int")).cast("int").alias("copies")
    )
