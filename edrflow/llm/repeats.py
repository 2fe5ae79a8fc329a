"""Passages that occur more than once, found by counting word sequences.

The corpus is cut into blocks, and the keys of all ``window``-word sequences of
each block are compared with those of all others. Every sequence that occurs
elsewhere is removed, wherever the repeat begins. Factors describe the result:
neighbouring repeated sequences that name the same block. They decide nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edrflow.llm.blocks import SENT, deal_into_blocks, open_bucket, pack, send_keys, unpack
from edrflow.llm.words import split_words, text_slices

# Reference values of a window in the answers: not held elsewhere.
_NOWHERE = -1


def _window_keys(table: pa.Table, window: int):
    """Per slice of a block: its rows, words, and for each window its key and start word."""
    for batch in text_slices(table.to_batches()):
        words = split_words(batch.column("text"))
        starts = np.flatnonzero(words.inside(window))
        yield batch, words, words.sequence_keys(window)[starts], starts


def _factors(starts: np.ndarray, refs: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Repeated runs of one document: (first word, words, reference block) of each factor."""
    if not len(starts):
        return []
    cut = np.flatnonzero((np.diff(starts) != 1) | (np.diff(refs) != 0)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(starts)]]) - 1
    return [(int(starts[i]), int(starts[j] - starts[i]) + window, int(refs[i])) for i, j in zip(first, last)]


def repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed``, ``kept_text`` (the words
    outside repeated passages, joined by one space), ``kept_sha256`` of it, and ``factors``
    (first word, length in words, a block that holds each ``window`` words of it, though
    not always in one run).

    A word is removed when some ``window`` consecutive words around it also start at
    another place of the corpus, the same document included. Every occurrence is
    removed, judged on the input as it is. Words are runs of anything but ASCII white
    space, compared byte by byte through 64-bit keys. A null or empty text has no words;
    a text shorter than ``window`` keeps all. Other columns are ignored, repeated rows
    count as repeats of each other, and an empty table gives an empty result."""
    blocks, buckets = deal_into_blocks(docs, id_col, text_col)

    def keys_and_counts(table: pa.Table):
        found = [keys for _, _, keys, _ in _window_keys(table, window)]
        return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        """For each key of each block: a block that holds it too, or ``_NOWHERE``."""
        keys, counts, row, cuts = open_bucket(table)
        block = table["block"].to_numpy().astype(np.int32)[row]
        del row
        order = np.lexsort((block, keys))
        # A bucket holds millions of keys: what is not needed any more goes at once.
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(first, append=len(keys))
        del keys
        holder, once = block[order], counts[order] < 2
        del block, counts
        lowest = np.repeat(holder[first], size)
        other = np.where(holder == lowest, np.repeat(holder[first + size - 1], size), lowest)
        other[(other == holder) & once] = _NOWHERE
        refs = np.empty(len(order), dtype=np.int32)
        refs[order] = other
        return pa.table(
            {
                "block": table["block"].cast(pa.int32()),
                "bucket": table["bucket"].cast(pa.int32()),
                "refs": pa.array([pack(r) for r in np.split(refs, cuts)], pa.binary()),
            }
        )

    def parse(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = keys_and_counts(table)
        answers = answers.sort_by("bucket")
        refs = np.concatenate([unpack(r, "<i4") for r in answers["refs"].to_pylist()] or [np.zeros(0, np.int32)])
        out = []
        for batch, words, found, starts in _window_keys(table, window):
            ref = refs[np.searchsorted(keys, found)]
            starts, ref = starts[ref != _NOWHERE], ref[ref != _NOWHERE]
            edge = np.zeros(len(words.keys) + 1, dtype=np.int32)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + window, -1)
            removed = np.cumsum(edge[:-1]) > 0
            where = np.searchsorted(starts, words.bounds)
            for d, (doc, text) in enumerate(zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())):
                lo, hi = words.bounds[d], words.bounds[d + 1]
                gone = removed[lo:hi]
                kept = text.encode("utf-8", "surrogatepass").split()
                if gone.any():
                    kept = [kept[i] for i in np.flatnonzero(~gone)]
                kept = b" ".join(kept)
                factors = _factors(starts[where[d] : where[d + 1]] - lo, ref[where[d] : where[d + 1]], window)
                out.append((doc, int(hi - lo), int(gone.sum()), kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).hexdigest(), factors))
        columns = list(zip(*out)) or [[]] * 6
        factor = pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("block", pa.int32())])
        types = [table.schema.field("id").type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(factor)]
        names = [id_col, "n_words", "n_removed", "kept_text", "kept_sha256", "factors"]
        columns[5:] = [[[dict(zip(("start", "n_words", "block"), f)) for f in row] for row in columns[5]]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    sent = blocks.groupBy("block").applyInArrow(send_keys(buckets, keys_and_counts), SENT)
    answers = sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, refs binary")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string, "
        "factors array<struct<start:long,n_words:long,block:int>>"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, schema)
