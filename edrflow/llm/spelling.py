"""Group spelling variants: link every word to the much more frequent word one edit away.

All words one edit from a word are generated and looked up in Bloom filters of the
vocabulary, one per word length, which every task holds. Only the few edits that the filters
know are shuffled, to an exact join with the vocabulary that removes false positives. The
work therefore grows with the vocabulary, not with pairs of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.llm.words import mix, text_slices
from edrflow.sources.catalog import checkpoint_root

# Letters of a word once A-Z are lowered: every one fits a byte in Latin-1.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
LETTER = "a-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as the word it stands for.
DOMINANCE = 10

# Different words a task counts before it passes the counts on.
WORDS_AT_ONCE = 1_000_000
# Words handled by one task when edits are generated.
WORDS_PER_TASK = 32_768
# Longer words share the filter of this length.
LONGEST = 40
# A word sets this many bits of one 64-bit block; a filter has so many bits a word.
BITS_SET, BITS_PER_WORD = 5, 24
# Blocks of a filter are built and sent in segments, at most so many (64 MB) at a time.
SEGMENT_BLOCKS = 1 << 16
SEGMENTS_AT_ONCE = 128

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CODES = np.random.default_rng(77).integers(1, 2**64 - 1, size=256, dtype=np.uint64)


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(``word``, ``n``) of the whole texts: runs of letters up to U+00FF, with A-Z in lower case."""
    word = re.compile(f"[{LETTER}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            for text in batch.column("text"):
                # Lowering bytes changes A-Z only.
                seen.update(word.findall(text.as_buffer().to_pybytes().lower().decode()) if text.is_valid else ())
            if len(seen) > WORDS_AT_ONCE:
                yield counted()
                seen.clear()
        yield counted()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: (their places in the list, their letters as rows of bytes)."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer("".join(words[i] for i in at).encode("latin-1"), np.uint8).reshape(-1, size)


class Shards:
    """Where the filter of each word length lies among all blocks, from the number of words of each length."""

    def __init__(self, words: dict[int, int]):
        self.blocks = np.zeros(LONGEST + 1, dtype=np.uint64)
        for size, n in words.items():
            self.blocks[size] = -(-n * BITS_PER_WORD // 64)
        self.first = np.concatenate([[0], np.cumsum(self.blocks)]).astype(np.uint64)
        self.segments = -(-int(self.first[-1]) // SEGMENT_BLOCKS)

    def place(self, size: int, keys: np.ndarray) -> np.ndarray:
        """Block of each word of ``size`` letters."""
        size = min(size, LONGEST)
        return self.first[size] + ((keys >> np.uint64(32)) * self.blocks[size] >> np.uint64(32))


def _bit(keys: np.ndarray, nth: int) -> np.ndarray:
    return keys >> np.uint64(6 * nth) & np.uint64(63)


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.repeat(_BASE, n)), dtype=np.uint64)


def word_sums(letters: np.ndarray) -> np.ndarray:
    """Per word (row) the hash sums of its first 0, 1, 2, ... letters."""
    sums = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(_CODES[letters] * powers(letters.shape[1])[:-1], axis=1, out=sums[:, 1:])
    return sums


def known_edits(letters: np.ndarray, shards: Shards, bits: np.ndarray, first_block: int) -> Iterator[tuple[np.ndarray, int, np.ndarray | None]]:
    """Edits of words of one length that the filter ``bits`` knows: (rows, place, new letters), the
    letters None for a deletion. A letter is only replaced by a greater one, and none is inserted:
    the other word of such a pair finds it."""
    size, up = letters.shape[1], powers(letters.shape[1])
    sums = word_sums(letters)

    def known(keys: np.ndarray, size: int) -> np.ndarray:
        """Places of the keys whose bits are all set, in the part of the filters that is here."""
        block = shards.place(size, keys).astype(np.int64) - first_block
        at = np.flatnonzero((block >= 0) & (block < len(bits)))
        held, keys = bits[block[at]], keys[at]
        for nth in range(BITS_SET):
            hit = np.flatnonzero(held >> _bit(keys, nth) & np.uint64(1))
            at, held, keys = at[hit], held[hit], keys[hit]
        return at

    for place in range(size):
        if shards.blocks[min(size, LONGEST)]:
            rows, new = np.nonzero(LETTERS > letters[:, place, None])
            changed = (_CODES[LETTERS[new]] - _CODES[letters[rows, place]]) * up[place]
            at = known(mix(sums[rows, -1] + changed), size)
            yield rows[at], place, LETTERS[new[at]]
        if shards.blocks[min(size - 1, LONGEST)]:
            # Deleting any letter of a run of equal ones gives the same word.
            rows = np.flatnonzero(letters[:, place] != letters[:, place - 1]) if place else np.arange(len(letters))
            left = sums[rows, place] + (sums[rows, -1] - sums[rows, place + 1]) * _INVERSE
            yield rows[known(mix(left), size - 1)], place, None


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: (``word``, ``n``,
    ``near``, ``near_n``), each pair both ways. ``vocabulary`` has each ``word`` once, with its ``n``."""
    spark = vocabulary.sparkSession
    size = F.least(F.length("word"), F.lit(LONGEST))
    sizes = {r.size: r.words for r in vocabulary.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect()}
    shards = Shards(sizes)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column("word").to_pylist()):
                keys = mix(word_sums(letters)[:, -1])
                block = shards.place(letters.shape[1], keys).astype(np.int64)
                mask = np.bitwise_or.reduce([np.uint64(1) << _bit(keys, nth) for nth in range(BITS_SET)])
                columns = [pa.array(block // SEGMENT_BLOCKS), pa.array(block % SEGMENT_BLOCKS), pa.array(mask.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "block", "mask"])

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        bits = np.zeros(SEGMENT_BLOCKS, dtype=np.uint64)
        np.bitwise_or.at(bits, table["block"].to_numpy(), table["mask"].to_numpy().view(np.uint64))
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})

    filters = vocabulary.select("word").mapInArrow(hashed, "segment long, block long, mask long")
    filters = filters.groupBy("segment").applyInArrow(fill, "segment long, bits binary").checkpoint()
    spread = vocabulary.repartition(max(1, -(-sum(sizes.values()) // WORDS_PER_TASK)), "word")

    def probing(first_segment: int, held: Broadcast):
        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(held.value, np.uint64)
            for batch in batches:
                words, counts = batch.column("word").to_pylist(), batch.column("n")
                for at, letters in by_length(words):
                    for rows, place, new in known_edits(letters, shards, bits, first_segment * SEGMENT_BLOCKS):
                        rows = at[rows]
                        with_letter = new.tobytes().decode("latin-1") if new is not None else [""] * len(rows)
                        edits = [words[i][:place] + letter + words[i][place + 1 :] for i, letter in zip(rows, with_letter)]
                        columns = [pa.array([words[i] for i in rows], pa.string()), counts.take(pa.array(rows)), pa.array(edits, pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

        return probe

    found = spark.createDataFrame([], "word string, n long, near string")
    for first in range(0, shards.segments, SEGMENTS_AT_ONCE):
        part = filters.where(F.col("segment").between(first, first + SEGMENTS_AT_ONCE - 1)).toArrow()
        bits = np.zeros((min(SEGMENTS_AT_ONCE, shards.segments - first), SEGMENT_BLOCKS), dtype=np.uint64)
        for segment, packed in zip(part["segment"].to_pylist(), part["bits"]):
            bits[segment - first] = np.frombuffer(packed.as_buffer(), np.uint64)
        held = spark.sparkContext.broadcast(bits.tobytes())
        found = found.unionByName(spread.mapInArrow(probing(first, held), "word string, n long, near string"))
    pairs = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE,
) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters up to U+00FF with A-Z in lower case, at least ``min_letters``
    long and found ``min_count`` times (``n``) in all texts together. ``n_near`` counts the
    words one edit away. The most frequent of these (ties: the first in code-point order) is the
    ``form`` and ``form_n`` its count, if that is at least ``dominance`` times ``n``; else both are
    null. ``root`` is the last word reached by going from form to form, the word itself without
    one. Null and empty texts have no words, repeated rows count each time, an empty table gives
    an empty result, and other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    vocabulary = word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count).checkpoint()
    nearest = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    )
    dominant = -F.col("best.less") >= F.col("n") * dominance
    linked = vocabulary.join(nearest, "word", "left").select(
        "word",
        F.when(dominant, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, -F.col("best.less")).alias("form_n"),
    ).checkpoint()

    # Each step doubles how far a word sees. Counts grow tenfold from form to form, so few are needed.
    sees = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = sees.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = sees.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        sees = stepped.drop("_moved")
        if stepped.where("_moved").isEmpty():
            break
    return linked.join(sees, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
