"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with an index of its own. Two codes
within distance ``d`` agree in some segment to within ``d // 4`` bits, so segments
are searched with radius 0, 1, 2, ... until the k-th verified distance is less than
any code still unseen can have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 4
WIDTH = 16
INDEX_ROWS = 8_192
QUERY_ROWS = 16_384
QUERIES_AT_ONCE = 64


@lru_cache(maxsize=WIDTH + 1)
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    values = np.arange(1 << WIDTH, dtype=np.uint64)
    return values[np.bitwise_count(values) == radius]


def _segment(codes: np.ndarray, n: int) -> np.ndarray:
    return codes >> np.uint64(WIDTH * n) & np.uint64((1 << WIDTH) - 1)


class CodeIndex:
    """The distinct codes of a block with up to ``k`` of their least ids, indexed by segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, codes))
        ids, codes = ids[order], codes[order]
        self.codes, first, size = np.unique(codes, return_index=True, return_counts=True)
        self.ids, self.first, self.size = ids, first, np.minimum(size, k)
        self.k = k
        self.orders = [np.argsort(_segment(self.codes, n), kind="stable") for n in range(SEGMENTS)]
        edges = np.arange((1 << WIDTH) + 1, dtype=np.uint64)
        self.starts = [np.searchsorted(_segment(self.codes, n)[o], edges) for n, o in enumerate(self.orders)]

    def _probe(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) positions whose nearest segment is ``radius`` bits away, once each."""
        found = []
        for n in range(SEGMENTS):
            wanted = (_segment(queries, n)[:, None] ^ _masks(radius)).astype(np.int64).ravel()
            low, size = self.starts[n][wanted], self.starts[n][wanted + 1] - self.starts[n][wanted]
            query = np.repeat(np.repeat(np.arange(len(queries)), len(_masks(radius))), size)
            within = np.arange(len(query)) - np.repeat(np.cumsum(size) - size, size)
            code = self.orders[n][np.repeat(low, size) + within]
            apart = queries[query] ^ self.codes[code]
            others = np.stack([np.bitwise_count(_segment(apart, m)) for m in range(SEGMENTS)])
            new = (others[:n] > radius).all(axis=0) & (others[n:] >= radius).all(axis=0)
            found.append((query[new], code[new]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, distance) of the ``k`` nearest other ids of each query; ties by id."""
        best = [np.zeros(0, dtype=np.int64)] * 3
        active = np.arange(len(queries))
        for radius in range(WIDTH + 1):
            query, code = self._probe(queries[active], radius)
            query = active[query]
            distance = np.bitwise_count(queries[query] ^ self.codes[code]).astype(np.int64)
            size = self.size[code]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            ids = self.ids[np.repeat(self.first[code], size) + within]
            query, distance = np.repeat(query, size), np.repeat(distance, size)
            other = ids != query_ids[query]
            best = [np.concatenate([b, new[other]]) for b, new in zip(best, (query, ids, distance))]
            order = np.lexsort((best[1], best[2], best[0]))
            best = [b[order] for b in best]
            rank = np.arange(len(order)) - np.searchsorted(best[0], best[0])
            best = [b[rank < self.k] for b in best]
            # Unseen codes differ in every segment by more than the radius.
            sure = np.bincount(best[0], best[2] < SEGMENTS * (radius + 1), minlength=len(queries)) >= self.k
            active = active[~sure[active]]
            if not len(active):
                break
        return tuple(best)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``codes`` by Hamming distance:
    ``query_id``, ``id``, ``distance``, ``rank``.

    Both tables have a long ``id`` and a 64-bit ``code`` as long; rows where either is null are
    left out, other columns ignored. Ties go to the lower id, and a row is not its own
    neighbour. Ids may repeat: each row counts. Queries with no other code get no row. The
    index and the queries are both cut into blocks, and every pair of blocks is one unit of
    work; ``k + 1`` ids of equal codes per block are enough for an exact answer."""
    codes, queries = (t.select("id", "code").where("id is not null and code is not null") for t in (codes, queries))
    n_index, n_query = max(1, -(-codes.count() // INDEX_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))

    def packed(rows: DataFrame, blocks: int) -> DataFrame:
        def pack(key: tuple, table: pa.Table) -> pa.Table:
            ids, values = (table[c].to_numpy().astype(np.int64).tobytes() for c in ("id", "code"))
            return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "ids": pa.array([ids], pa.binary()), "codes": pa.array([values], pa.binary())})

        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
        return rows.select("id", "code", block).groupBy("block").applyInArrow(pack, "block int, ids binary, codes binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                values, wanted = (np.frombuffer(row[c], np.uint64) for c in ("codes", "query_codes"))
                index = CodeIndex(ids, values, k + 1)
                for at in range(0, len(wanted), QUERIES_AT_ONCE):
                    part = query_ids[at : at + QUERIES_AT_ONCE]
                    query, found, distance = index.search(part, wanted[at : at + QUERIES_AT_ONCE])
                    yield pa.RecordBatch.from_arrays([pa.array(part[query]), pa.array(found), pa.array(distance)], ["query_id", "id", "distance"])

    # Each block of queries is sent to every block of the index.
    asked = packed(queries.distinct(), n_query).select(F.explode(F.sequence(F.lit(0), F.lit(n_index - 1))).alias("block"), F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"))
    pairs = packed(codes, n_index).hint("shuffle_hash").join(asked, "block").repartition(n_index * n_query, "block", F.length("query_ids"))
    found = pairs.mapInArrow(search, "query_id long, id long, distance long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(``id``, ``code``): one bit per sign of the first 64 components. Vectors that are null or
    hold a null get a null code; missing components count as not positive."""
    bits = [F.when(F.get(vector_col, F.lit(i)) > 0, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)) for i in range(64)]
    code = bits[0].cast("long")
    for bit in bits[1:]:
        code = code.bitwiseOR(bit.cast("long"))
    whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.when(whole, code).alias("code"))
