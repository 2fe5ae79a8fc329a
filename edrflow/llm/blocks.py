"""Look up what the whole corpus knows about every word or passage of a document.

Documents are dealt into blocks of about ``BLOCK_BYTES`` of text. Each block
sends its distinct keys once, sorted and packed, to buckets of keys; a bucket
compares the blocks and answers each of them in the same order. A passage
shared by a third of all documents therefore costs one key per block, not one
row per document, and no task sees more than one block or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
KEYS_PER_BUCKET = 4 << 20


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: the high planes of small values are runs of zeros,
    which the shuffle compresses away."""
    width = values.dtype.itemsize
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes()


def unpack(packed: bytes, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def deal_into_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """(docs as ``block``, ``id``, ``text``; number of key buckets). Null text reads as empty."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    # Text has about one word in six bytes.
    return dealt, max(1, -(-size // (6 * KEYS_PER_BUCKET)))


def send_keys(buckets: int, keys_and_counts: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]):
    """Group function: the sorted distinct keys of one block, cut into buckets by key range."""

    def send(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = keys_and_counts(table)
        cuts = np.searchsorted(keys, bucket_starts(buckets)).tolist() + [len(keys)]
        rows = [(b, i, j) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                "bucket": pa.array([b for b, _, _ in rows], pa.int32()),
                "keys": pa.array([pack(np.diff(keys[i:j], prepend=np.uint64(0))) for _, i, j in rows], pa.binary()),
                "counts": pa.array([pack(counts[i:j].astype(np.uint32)) for _, i, j in rows], pa.binary()),
            }
        )

    return send


SENT = "block int, bucket int, keys binary, counts binary"


def bucket_starts(buckets: int) -> np.ndarray:
    return np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)


def open_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, counts, row of each key, first key of each row) of all blocks in one bucket."""
    keys = [np.cumsum(unpack(k, "<u8"), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = [unpack(c, "<u4") for c in table["counts"].to_pylist()]
    sizes = np.array([len(k) for k in keys])
    return np.concatenate(keys), np.concatenate(counts), np.repeat(np.arange(len(keys)), sizes), np.cumsum(sizes)[:-1]
