"""Iterative graph algorithms written as DataFrame joins and aggregates.

Each round is a distributed join plus aggregate. Lineage is cut with a
reliable checkpoint into the session's checkpoint folder, so a lost executor
recomputes at most one round and plans stay small however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.operators.joins import fits_broadcast
from edrflow.sources.catalog import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Each round a node takes the least label among itself and its neighbours, and
    then the label of the node it points to, which halves the way left to go along
    a chain. Labels only decrease; the loop ends when a round changes none."""
    checkpoint_root(nodes.sparkSession)
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = links.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        offered = (
            links.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("_offer"))
        )
        nearer = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("_old"), F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        pointed = labels.select(F.col("id").alias("label"), F.col("label").alias("_jump"))
        updated = nearer.join(pointed, "label", "left").select(
            "id", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old"
        ).checkpoint()
        labels = updated.drop("_old")
        if updated.where("label < _old").isEmpty():
            return labels


def bipartite_pagerank(
    pairs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 300,
    rounds_per_checkpoint: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """PageRank of a bipartite graph given as weighted (left, right) pairs, each pair
    standing for an edge each way with its ``weight``.

    Same fixed point as power iteration on the two-way edges, reached with half
    the rounds: each round updates the left side from the current right scores and
    then the right side from the fresh left scores. The right side (here:
    domains) is the small one. The pair table is hash-partitioned and sorted by
    the left key once; each round then broadcasts the right scores into it,
    forms left scores with a window over that existing layout, and shuffles
    only partial sums per right key. Returns (left scores, right scores) as
    (id, score); scores that have not settled after ``max_rounds`` are an error."""
    spark = pairs.sparkSession
    checkpoint_root(spark)
    left_out = pairs.groupBy("left").agg(F.sum("weight").alias("_lw"))
    right_out = pairs.groupBy("right").agg(F.sum("weight").alias("_rw"))
    walk = (
        pairs.join(left_out, "left")
        .join(right_out, "right")
        .select(
            "left",
            "right",
            (F.col("weight") / F.col("_rw")).alias("_to_left"),
            (F.col("weight") / F.col("_lw")).alias("_to_right"),
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "left")
        .sortWithinPartitions("left")
        .checkpoint()
    )
    rights = walk.select(F.col("right").alias("id")).distinct()
    n = walk.select("left").distinct().count() + rights.count()
    base = (1 - damping) / n
    right = rights.withColumn("score", F.lit(1.0 / n)).checkpoint()
    small_right = fits_broadcast(right)
    by_left = Window.partitionBy("left")

    def with_left_scores(right_scores: DataFrame) -> DataFrame:
        scores = right_scores.select(F.col("id").alias("right"), F.col("score").alias("_s"))
        joined = walk.join(F.broadcast(scores) if small_right else scores, "right")
        left_score = F.lit(base) + damping * F.sum(F.col("_s") * F.col("_to_left")).over(by_left)
        return joined.withColumn("_left_score", left_score)

    def step(right_scores: DataFrame) -> DataFrame:
        return (
            with_left_scores(right_scores)
            .groupBy(F.col("right").alias("id"))
            .agg((F.lit(base) + damping * F.sum(F.col("_left_score") * F.col("_to_right"))).alias("score"))
        )

    for _ in range(0, max_rounds, rounds_per_checkpoint):
        old_right = right
        for _ in range(rounds_per_checkpoint):
            right = step(right)
        right = right.checkpoint()
        moved = (
            right.join(old_right.withColumnRenamed("score", "_old"), "id")
            .agg(F.sum(F.abs(F.col("score") - F.col("_old"))))
            .first()[0]
        )
        if moved < tolerance * rounds_per_checkpoint:
            break
    else:
        raise RuntimeError(f"scores still moved by {moved} after {max_rounds} rounds; allow more rounds or a larger tolerance")
    left = with_left_scores(right).select(F.col("left").alias("id"), F.col("_left_score").alias("score")).distinct()
    return left, right
