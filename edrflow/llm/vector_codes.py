"""Compress vectors to one byte-sized code per part, with codebooks found by active-entry Lloyd rounds.

Components are scaled to integers, so every distance and mean is exact whatever the
partitioning. Between rounds each part keeps its entry and the distance to it. While that
entry stays where it was, only entries that moved can be nearer, so only those are compared;
parts whose own entry moved are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.sources.catalog import checkpoint_root

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Larger scaled components could make a squared distance too large for a long.
LARGEST = 1 << 27


def scaled(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows of integers, floor(``SCALE`` * component)."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return values.astype(np.int32).reshape(-1, dims)


def squared_distances(part: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = part.astype(np.int64) - entry
    return np.einsum("ij,ij->i", apart, apart)


def assign(part: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``code`` and ``distance`` of the rows of ``part`` up to date with ``book``, in which the
    entries marked in ``moved`` have changed since. The lower of two equally near entries wins."""
    lost = moved[code]
    distance[lost] = np.iinfo(np.int64).max
    code[lost] = len(book)
    for n, entry in enumerate(book):
        # A part that has lost its entry looks at all entries, another only at those that moved.
        rows = np.arange(len(part)) if moved[n] else np.flatnonzero(lost)
        if len(rows):
            new = squared_distances(part[rows], entry)
            nearer = (new < distance[rows]) | ((new == distance[rows]) & (n < code[rows]))
            code[rows[nearer]], distance[rows[nearer]] = n, new[nearer]


def entry_sums(parts: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """For every part position and entry: the component sums of its parts, then their count."""
    count, positions, width = parts.shape
    sums = np.zeros((positions, entries, width + 1), dtype=np.int64)
    for p in range(positions):
        order = np.argsort(codes[p], kind="stable")
        used, first = np.unique(codes[p][order], return_index=True)
        sums[p, used, :width] = np.add.reduceat(parts[order, p].astype(np.int64), first, axis=0)
        sums[p, used, width] = np.diff(np.append(first, count))
    return sums


def _first_vectors(usable: DataFrame, n: int) -> pa.Array:
    found = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(n).select("vector").toArrow()
    return pc.list_flatten(pa.array([found["vector"].to_pylist()])) if found.num_rows else pa.array([])


# Many vectors in one row: their ids and labels, scaled components, entries, distances, and sums for the next codebooks.
BLOCK = "ids array<{id}>, labels array<{label}>, parts binary, codes binary, distances binary, sums array<long>"


def compress_vectors(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """(one row per usable vector, the codebooks as an array of part, entry, component).

    The rows hold ``id_col``, ``label_col``, ``codes`` (the entry of each part) and ``error``
    (squared distances to them, summed). Codebooks start as the parts of the ``entries``
    vectors of least id (equal ids: of least components), or of all if there are fewer.
    Each round moves every entry to the rounded-down mean of its parts; unused ones stay.
    Vectors that are null, hold null or non-finite components, or differ in length from the
    first are left out; without any vector both results are empty. The length must be a multiple
    of ``parts``, and components lie within +-32,768. Equal rows each get a row.
    Other columns are ignored.

    The rounds are a fixed number of narrow steps over the input: blocks lost with an executor
    are computed again from it, so nothing but the result is written to the checkpoint folder."""
    checkpoint_root(vectors.sparkSession)
    column = F.col(vector_col)
    finite = column.isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), column.alias("vector")).where(finite & (F.size(column) > 0))
    first = _first_vectors(usable, entries)
    types = {c: usable.schema[c].dataType.simpleString() for c in ("id", "label")}
    row_type = "{id_col} {id}, {label_col} {label}, codes array<int>, error long".format(id_col=f"`{id_col}`", label_col=f"`{label_col}`", **types)
    if not len(first):
        return vectors.sparkSession.createDataFrame([], row_type), np.zeros((parts, 0, 0), dtype=np.int64)
    dims = len(first[0])
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == dims)
    if len(first.flatten()) != dims * len(first):
        first = _first_vectors(usable, entries)
    books = scaled(first, dims).reshape(len(first), parts, -1).transpose(1, 0, 2).astype(np.int64)
    entries = len(first)
    moved = np.ones((parts, entries), dtype=bool)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n = batch.num_rows
                state = [scaled(batch.column("vector"), dims), np.zeros((parts, n), np.uint8), np.zeros((parts, n), np.int64)]
                row = [[batch.column("id").to_pylist()], [batch.column("label").to_pylist()], *([s.tobytes()] for s in state), [[]]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, batch_types)], batch_names)

    def refined(books: np.ndarray, moved: np.ndarray):
        def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    packed, codes, distances = (np.frombuffer(batch.column(c)[at].as_buffer(), t) for c, t in (("parts", np.int32), ("codes", np.uint8), ("distances", np.int64)))
                    values, codes, distances = packed.reshape(-1, parts, dims // parts), codes.reshape(parts, -1).copy(), distances.reshape(parts, -1).copy()
                    for p in range(parts):
                        assign(values[:, p], books[p], moved[p], codes[p], distances[p])
                    new = [[codes.tobytes()], [distances.tobytes()], [entry_sums(values, codes, entries).ravel()]]
                    row = batch.slice(at, 1)
                    yield pa.RecordBatch.from_arrays([*row.columns[:3], *(pa.array(v, t) for v, t in zip(new, batch_types[3:]))], batch_names)

        return refine

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(parts * entries * (dims // parts + 1), dtype=np.int64)
        for batch in batches:
            total += batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "sum"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                codes, distances = (np.frombuffer(batch.column(c)[at].as_buffer(), t).reshape(parts, -1) for c, t in (("codes", np.uint8), ("distances", np.int64)))
                listed = pa.array(list(codes.T.astype(np.int32)), pa.list_(pa.int32()))
                columns = [batch.column("ids")[at].values, batch.column("labels")[at].values, listed, pa.array(distances.sum(axis=0))]
                yield pa.RecordBatch.from_arrays(columns, [id_col, label_col, "codes", "error"])

    block = BLOCK.format(**types)
    arrow = vectors.sparkSession.createDataFrame([], block).toArrow().schema
    batch_names, batch_types = arrow.names, arrow.types
    blocks = usable.mapInArrow(pack, block)
    held = None
    for _ in range(rounds):
        blocks = blocks.mapInArrow(refined(books, moved), block).persist(StorageLevel.MEMORY_AND_DISK)
        totals = blocks.select("sums").mapInArrow(add_up, "at long, sum long").groupBy("at").agg(F.sum("sum").alias("sum")).toArrow()
        sums = np.empty(totals.num_rows, dtype=np.int64)
        sums[totals["at"].to_numpy()] = totals["sum"].to_numpy()
        sums = sums.reshape(parts, entries, -1)
        used = sums[:, :, -1:] > 0
        new = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
        books, moved = new, (new != books).any(axis=2)
        if held is not None:
            held.unpersist()
        held = blocks
    found = blocks.mapInArrow(refined(books, moved), block).mapInArrow(unpack, row_type).checkpoint()
    if held is not None:
        held.unpersist()
    return found, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
