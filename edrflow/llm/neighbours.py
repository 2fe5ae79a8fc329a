"""Near-duplicate vectors by NN-descent over tight groups.

Vectors within half the linking angle of a leader are all linked to each other, so
a large group of near copies is one node. A neighbour graph over the leaders starts
from orderings by random hyperplanes: as many as it takes for a lone pair just near
enough to link to come together in one of them, which is measured on sampled nodes
with a twin at that distance. The graph is refined by comparing the neighbours of
each node with one another, until no near neighbour is new and an audit finds the
links of sampled nodes. Links are then settled between members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.operators.graph import connected_components
from edrflow.sources.catalog import checkpoint_root

NEIGHBOURS = 8
# Random orderings that group near copies, and bits in each.
ORDERINGS = 4
BITS = 20
# Bits of the orderings that start the graph, and nodes compared at once along them.
PLACE_BITS = 40
STRETCH = 1_000
# Nodes given a twin to measure how many lone pairs the orderings bring together.
TWINS = 1_000
BLOCK_NODES = 2_000
# Neighbours of a node compared with each other at once; longer lists are cut into parts.
LOCAL_JOIN = 48
AUDITED = 200
WANTED_RECALL = 0.99


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), dtype=np.float64).reshape(len(flat), -1)


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with their ``ORDERINGS`` hyperplane codes."""
    for batch in batches:
        if batch.num_rows:
            vectors = _vectors(batch.column("vec"))
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            planes = np.random.default_rng(3).standard_normal((vectors.shape[1], ORDERINGS * BITS))
            bits = (vectors @ planes > 0).reshape(-1, ORDERINGS, BITS)
            codes = bits @ (1 << np.arange(BITS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(list(vectors), pa.list_(pa.float64())), pa.array(list(codes), pa.list_(pa.int64()))],
                ["id", "label", "vec", "codes"],
            )


def _with_cosine(pairs: DataFrame, columns: str) -> DataFrame:
    """Replace ``vec_a`` and ``vec_b`` by ``cos``; ``columns`` are the others, with types."""
    names = [c.split()[0] for c in columns.split(", ")]

    def cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cos = np.einsum("ij,ij->i", _vectors(batch.column("vec_a")), _vectors(batch.column("vec_b")))
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(cos)], [*names, "cos"])

    return pairs.select(*names, "vec_a", "vec_b").mapInArrow(cosine, f"{columns}, cos double")


def _gather(points: DataFrame, half: float) -> DataFrame:
    """(``id``, ``leader``, ``cos`` to it): members lie within half the linking angle of their leader."""
    leaders = points.select("id", F.col("id").alias("leader"), F.lit(1.0).alias("cos"), F.lit(False).alias("leads")).checkpoint()
    for n in range(ORDERINGS):
        free = points.join(leaders.where("leader = id"), "id").select("id", "label", "vec", F.col("codes")[n].alias("code"), "leads")
        heads = free.groupBy("label", "code").agg(F.max(F.struct("leads", (-F.col("id")).alias("id"))).alias("head"), F.count("id").alias("n"))
        heads = heads.where("n > 1").select("label", "code", (-F.col("head.id")).alias("head"))
        heads = heads.join(free.select(F.col("id").alias("head"), F.col("vec").alias("vec_b")), "head")
        near = free.where("not leads").withColumnRenamed("vec", "vec_a").join(heads, ["label", "code"]).where("id <> head")
        joined = _with_cosine(near, "id long, head long").where(F.col("cos") >= half).withColumnRenamed("cos", "_cos")
        heads_now = joined.select(F.col("head").alias("id"), F.lit(True).alias("_leads")).distinct()
        leaders = leaders.join(joined, "id", "left").join(heads_now, "id", "left").select(
            "id", F.coalesce("head", "leader").alias("leader"), F.coalesce("_cos", "cos").alias("cos"), (F.col("leads") | F.coalesce("_leads", F.lit(False))).alias("leads")
        ).checkpoint()
    return leaders.drop("leads")


EDGE = "a long, b long, cos double"


def _with_twins(nodes: DataFrame, threshold: float) -> DataFrame:
    """The nodes (``twin`` is false) and, for ``TWINS`` of them, another vector at exactly the threshold."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch.column("vec"))
                aside = np.array([np.random.default_rng(abs(i)).standard_normal(vectors.shape[1]) for i in batch.column("id").to_pylist()])
                aside -= np.einsum("ij,ij->i", aside, vectors)[:, None] * vectors
                aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
                turned = threshold * vectors + math.sqrt(1 - threshold**2) * aside
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(list(turned), pa.list_(pa.float64()))], ["id", "label", "vec"])

    nodes = nodes.select("id", "label", "vec")
    twins = nodes.orderBy(F.xxhash64(F.lit(7), "id")).limit(TWINS).mapInArrow(turn, "id long, label long, vec array<double>")
    return nodes.withColumn("twin", F.lit(False)).union(twins.withColumn("twin", F.lit(True)))


def _meet(nodes: DataFrame, orderings: range, reach: float, parts: int) -> DataFrame:
    """Link each node to the nearest of those around it in every ordering; orderings after the
    first ``ORDERINGS`` only add neighbours within ``reach``. A node that met its twin links to itself."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch.column("vec"))
                planes = [np.random.default_rng([3, n]).standard_normal((vectors.shape[1], PLACE_BITS)) for n in orderings]
                codes = np.stack([(vectors @ p > 0) @ (1 << np.arange(PLACE_BITS)) for p in planes], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], [*batch.schema.names, "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, nth = (batch.column(c).to_numpy() for c in ("id", "label", "nth"))
            twin, vectors = batch.column("twin").to_numpy(zero_copy_only=False), _vectors(batch.column("vec"))
            least = np.where(nth < ORDERINGS, -1.0, reach)
            for low in range(0, len(ids), STRETCH):
                one, two = slice(low, low + STRETCH), slice(low, low + 2 * STRETCH)
                cos = vectors[one] @ vectors[two].T
                apart = (labels[one][:, None] != labels[two]) | (nth[one][:, None] != nth[two])
                same = ids[one][:, None] == ids[two]
                met = ids[one][(same & ~apart & (twin[one][:, None] != twin[two])).any(axis=1)]
                cos[apart | same | twin[one][:, None] | twin[two]] = -2.0
                k = min(NEIGHBOURS, cos.shape[1])
                best = np.argpartition(cos, -k, axis=1)[:, -k:]
                near = np.take_along_axis(cos, best, axis=1)
                x, y = np.nonzero(near >= np.maximum(least[one], -1.5)[:, None])
                a, b, near = ids[one][x], ids[two][best[x, y]], near[x, y]
                columns = [np.concatenate(c) for c in ((a, b, met), (b, a, met), (near, near, np.ones(len(met))))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cos"])

    placed = nodes.mapInArrow(place, "id long, label long, vec array<double>, twin boolean, codes array<long>")
    placed = placed.select("id", "label", "vec", "twin", F.posexplode("codes").alias("nth", "code")).withColumn("nth", F.col("nth") + orderings.start)
    order = ["nth", "label", "code", "id"]
    return placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(compare, EDGE)


def _first_graph(nodes: DataFrame, threshold: float, reach: float) -> DataFrame:
    """Neighbours from as many orderings as bring ``WANTED_RECALL`` of the twins together."""
    both = _with_twins(nodes, threshold).checkpoint()
    size, wanted = both.count(), WANTED_RECALL * both.where("twin").count()
    most = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # Two vectors share each bit with this chance, and must share those that tell stretches apart.
    meets = (1 - math.acos(threshold) / math.pi) ** math.log2(max(2.0, most / STRETCH))
    orderings = range(max(ORDERINGS, math.ceil(math.log(1 - WANTED_RECALL) / math.log(1 - meets))))
    edges, met = None, set()
    while True:
        # A task holds several stretches, as those at its ends are cut short.
        more = _meet(both, orderings, reach, 1 + size * len(orderings) // (8 * STRETCH)).checkpoint()
        edges = more if edges is None else edges.union(more)
        met.update(r.a for r in more.where("a = b").select("a").distinct().collect())
        if len(met) >= wanted:
            return edges.where("a <> b")
        orderings = range(orderings.stop, orderings.stop + max(1, orderings.stop // 2))


def _nearest(edges: DataFrame, k: int, blocks: int) -> DataFrame:
    """The ``k`` best distinct neighbours of every node."""

    def best(key: tuple, table: pa.Table) -> pa.Table:
        a, b, cos = (table[c].to_numpy() for c in ("a", "b", "cos"))
        order = np.lexsort((b, -cos, a))
        a, b, cos = a[order], b[order], cos[order]
        again = np.zeros(len(a), dtype=bool)
        pair = np.lexsort((np.arange(len(a)), b, a))
        again[pair[1:]] = (a[pair][1:] == a[pair][:-1]) & (b[pair][1:] == b[pair][:-1])
        a, b, cos = a[~again], b[~again], cos[~again]
        keep = np.arange(len(a)) - np.searchsorted(a, a) < k
        return pa.table({"a": a[keep], "b": b[keep], "cos": cos[keep]})

    return edges.groupBy(F.pmod(F.xxhash64("a"), F.lit(blocks))).applyInArrow(best, EDGE)


def _compare_neighbours(graph: DataFrame, nodes: DataFrame, k: int, blocks: int) -> DataFrame:
    """Pairs with a common neighbour that are nearer than the worst neighbour of the first."""

    def local_join(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("via")
        via, ids, worst, vectors = table["via"].to_numpy(), table["id"].to_numpy(), table["worst"].to_numpy(), _vectors(table["vec"])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(via)) + 1, [len(via)]])
        found = []
        for start, stop in zip(cuts, cuts[1:]):
            for low in range(start, stop, LOCAL_JOIN):
                part = slice(low, min(stop, low + LOCAL_JOIN))
                cos = vectors[part] @ vectors[part].T
                x, y = np.nonzero((cos > worst[part][:, None]) & (ids[part][:, None] != ids[part]))
                found.append((ids[part][x], ids[part][y], cos[x, y]))
        a, b, cos = (np.concatenate(c) for c in zip(*found))
        return pa.table({"a": a, "b": b, "cos": cos})

    both = graph.select(F.col("a").alias("via"), F.col("b").alias("id")).union(graph.select(F.col("b").alias("via"), F.col("a").alias("id"))).distinct()
    worst = graph.groupBy(F.col("a").alias("id")).agg(F.when(F.count("b") >= k, F.min("cos")).otherwise(-1.0).alias("worst"))
    known = nodes.select("id", "vec").join(worst, "id")
    rows = both.join(known, "id").withColumn("block", F.pmod(F.xxhash64("via"), F.lit(blocks)))
    return rows.groupBy("block").applyInArrow(local_join, EDGE)


def _audit(graph: DataFrame, nodes: DataFrame, reach: float) -> float:
    """Share of the pairs nearer than ``reach`` that the graph holds, over ``AUDITED`` sampled nodes.

    It tells whether groups are complete. Where links are so rare that the sample has none,
    it says nothing; lone pairs were measured by twins when the graph was started."""
    sample = nodes.select("id", "label", "vec").orderBy(F.xxhash64(F.lit(5), "id")).limit(AUDITED).collect()
    ids, labels = np.array([r.id for r in sample]), np.array([r.label for r in sample])
    vectors = np.array([r.vec for r in sample])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                other = batch.column("id").to_numpy()
                cos = vectors @ _vectors(batch.column("vec")).T
                x, y = np.nonzero((cos >= reach) & (labels[:, None] == batch.column("label").to_numpy()) & (ids[:, None] != other))
                yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(other[y])], ["a", "b"])

    true = nodes.select("id", "label", "vec").mapInArrow(scan, "a long, b long")
    held = graph.select("a", "b", F.lit(1).alias("held"))
    found, all_pairs = true.join(held, ["a", "b"], "left").agg(F.count("held"), F.count("a")).first()
    return found / all_pairs if all_pairs else 1.0


def link_near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``threshold``. ``component_id`` is the least id reachable by links. Vectors that are null,
    zero, or hold a null or non-finite component link with nothing. Ids are distinct; all
    vectors that link have one length. Other columns are ignored."""
    checkpoint_root(vectors.sparkSession)
    all_ids = vectors.select(F.col(id_col).cast("long").alias("id"))
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad & F.exists(vector_col, lambda x: x != 0)
    points = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vec")
    )
    points = points.mapInArrow(_normalise, "id long, label long, vec array<double>, codes array<long>").checkpoint()
    angle = math.acos(threshold)
    groups = _gather(points, math.cos(angle / 2))
    sizes = groups.groupBy("leader").agg(F.count("id").alias("size"), F.acos(F.least(F.min("cos"), F.lit(1.0))).alias("radius")).checkpoint()
    nodes = points.join(sizes.select(F.col("leader").alias("id")), "id", "left_semi").checkpoint()
    count = nodes.count()
    blocks = max(1, -(-count // BLOCK_NODES))
    widest = sizes.agg(F.max("radius")).first()[0] or 0.0
    reach = math.cos(min(math.pi, angle + 2 * widest))

    k = NEIGHBOURS
    graph = _nearest(_first_graph(nodes, threshold, reach), k, blocks).checkpoint()
    while count > 1:
        better = _nearest(graph.union(_compare_neighbours(graph, nodes, k, blocks)), k, blocks).checkpoint()
        # Only neighbours near enough to hold links matter; the rest need not settle.
        settled = better.where(F.col("cos") >= reach).join(graph, ["a", "b"], "left_anti").isEmpty()
        graph = better
        if not settled:
            continue
        # A list full of links may have left some out.
        full = graph.where(F.col("cos") >= reach).groupBy("a").count().where(F.col("count") >= k)
        if k < count and (not full.isEmpty() or _audit(graph, nodes, max(reach, threshold)) < WANTED_RECALL):
            k *= 2
            continue
        break

    near = graph.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cos").dropDuplicates(["a", "b"])
    near = near.join(sizes.toDF("a", "size_a", "radius_a"), "a").join(sizes.toDF("b", "size_b", "radius_b"), "b")
    apart, slack = F.acos(F.least("cos", F.lit(1.0))), F.col("radius_a") + F.col("radius_b")
    near = near.where(apart - slack <= angle + 1e-9).withColumn("whole", (apart + slack <= angle - 1e-9)).checkpoint()
    whole = near.where("whole")
    members = groups.select("leader", "id").join(points.select("id", "vec"), "id")
    sides = near.where("not whole").select("a", "b")
    sides = sides.join(members.toDF("_a", "a", "vec_a"), "a").join(members.toDF("_b", "b", "vec_b"), "b")
    single = _with_cosine(sides, "a long, b long, _a long, _b long").where(F.col("cos") >= threshold).checkpoint()

    by_group = whole.select(F.col("a").alias("leader"), F.col("size_b").alias("n")).union(whole.select("b", "size_a")).groupBy("leader").agg(F.sum("n").alias("_whole"))
    by_member = single.select(F.explode(F.array("_a", "_b")).alias("id")).groupBy("id").agg(F.count("id").alias("_single"))
    edges = whole.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(single.select("a", "b"))
    parts = connected_components(nodes.select("id"), edges).select(F.col("id").alias("leader"), "label")
    placed = groups.join(sizes.select("leader", "size"), "leader").join(parts, "leader").join(by_group, "leader", "left").join(by_member, "id", "left")
    placed = placed.select("id", "label", (F.col("size") - 1 + F.coalesce("_whole", F.lit(0)) + F.coalesce("_single", F.lit(0))).alias("n_links"))
    least = placed.groupBy("label").agg(F.min("id").alias("component_id"))
    found = all_ids.join(placed.join(least, "label"), "id", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
