"""Near copies of documents by Order MinHash, verified by banded alignment.

Every five-word sequence of a text is labelled with its occurrence number. Each
hash function picks the two least of them and keeps their order in the text, so
a sketch is equal for texts that are close in edit distance, not only in
vocabulary. Texts sharing a sketch are compared word by word, unless links already
connect them or they differ in too many words to be near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.llm.words import mix, split_words, text_slices
from edrflow.operators.graph import connected_components
from edrflow.operators.joins import join_dimension
from edrflow.sources.catalog import checkpoint_root

SHINGLE = 5
SKETCHES = 24
SIMILARITY = 0.8
# Sketches by which most classes are found.
FIRST_SLOTS = 3
# Words of all texts in a pair that are sent to every task; more are shuffled.
BROADCAST_BYTES = 8 << 20
# Longs of a text's word signature, which has one bit set per kind of word.
SIGNATURE = 16

_SEEDS = np.random.default_rng(11).integers(1, 2**64 - 1, size=SKETCHES, dtype=np.uint64) | np.uint64(1)


def order_sketches(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SKETCHES`` sketches per text from the keys of its word sequences
    (``keys[bounds[i]:bounds[i + 1]]``, at least one each)."""
    size = np.diff(bounds)
    text = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    own = keys ^ mix(text + np.uint64(1))
    order = np.argsort(own, kind="stable")
    run = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) != 0]))
    label = np.empty(len(keys), dtype=np.uint64)
    label[order] = np.arange(len(keys)) - np.repeat(run, np.diff(np.append(run, len(keys))))
    labelled = mix(keys + label * np.uint64(0x9E3779B97F4A7C15))
    # The low bits carry the place, so one minimum gives both the sequence and where it is.
    bits = np.uint64(max(22, int(len(keys)).bit_length()))
    place = np.arange(len(keys), dtype=np.uint64)
    found = np.empty((len(size), SKETCHES), dtype=np.uint64)
    for n, seed in enumerate(_SEEDS):
        hashed = ((labelled * seed) >> bits << bits) | place
        one = (np.minimum.reduceat(hashed, bounds[:-1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        hashed[one] = np.iinfo(np.uint64).max
        two = np.minimum.reduceat(hashed, bounds[:-1])
        two = np.where(size > 1, two & ((np.uint64(1) << bits) - np.uint64(1)), one.astype(np.uint64)).astype(np.int64)
        found[:, n] = mix(labelled[np.minimum(one, two)] * np.uint64(3) + mix(labelled[np.maximum(one, two)]))
    return found


def word_signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SIGNATURE`` longs per text. A bit that only one of two texts has set stands for a word the other lacks."""
    bits = np.zeros((len(bounds) - 1, SIGNATURE * 64), dtype=np.uint8)
    bits[np.repeat(np.arange(len(bits)), np.diff(bounds)), (mix(keys) % np.uint64(SIGNATURE * 64)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots = mix(np.arange(SKETCHES, dtype=np.uint64))
    for batch in text_slices(batches):
        words = split_words(batch.column("text"), lower=True)
        inside = words.inside(SHINGLE)
        bounds = np.concatenate([[0], np.cumsum(inside)])[np.minimum(words.bounds, len(inside))]
        some = np.flatnonzero(np.diff(bounds))
        sketches = [[] for _ in range(batch.num_rows)]
        if len(some):
            kept = order_sketches(words.sequence_keys(SHINGLE)[inside], np.append(bounds[some], bounds[-1])) ^ slots
            for at, row in zip(some, kept.view(np.int64)):
                sketches[at] = row
        codes = (words.keys >> np.uint64(32)).astype(np.uint32)
        columns = [
            *(batch.column(c) for c in ("row", "id", "digest")),
            pa.array(words.counts(), pa.int64()),
            pa.array(sketches, pa.list_(pa.int64())),
            pa.array(list(word_signatures(words.keys, words.bounds)), pa.list_(pa.int64())),
            pa.array([codes[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:])], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["row", "id", "digest", "n_words", "sketches", "signature", "words"])


def banded_distance(a: list[int], b: list[int], limit: int) -> int:
    """Edit distance of two word lists when it is at most ``limit``, else ``limit + 1``.

    Works through the alignment matrix column by column, holding only the cells
    within ``limit`` of the diagonal, one bit each for "one more" and "one less"
    than the cell above."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    if len(a) < len(b):
        a, b = b, a
    rows: dict[int, int] = {}
    for i, word in enumerate(a):
        rows[word] = rows.get(word, 0) | 1 << i
    width = 2 * limit + 1
    full = (1 << width) - 1
    # Bit k of column j stands for row j - limit + k; rows above the matrix never match.
    up, down, distance = full & ~((1 << limit) - 1), 0, min(limit, len(a))
    # The distance is followed along the lower edge of the band, then up the last row.
    edge, last = 1 << (width - 1), len(a) - limit
    bottom = min(width - 2, len(a) + limit - 1)
    for j, word in enumerate(b):
        shift = j - limit
        match = rows.get(word, 0)
        match = (match >> shift if shift >= 0 else match << -shift) & full
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        more = (down | ~(diagonal | up)) & full
        less = diagonal & up
        if j < last:
            distance += not diagonal & edge
        else:
            distance += (more >> bottom & 1) - (less >> bottom & 1)
            bottom -= 1
        if distance > 2 * limit + 1:
            return limit + 1
        next_diagonal = diagonal >> 1
        up = (less | ~(next_diagonal | more)) & full
        down = next_diagonal & more
    return min(distance, limit + 1)


def are_near(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Is 1 - edit distance / longer length at least ``similarity``?"""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    limit = int(len(longer) * (1 - similarity) + 1e-9)
    if len(longer) - len(shorter) > limit:
        return False
    same = longer[: len(shorter)] == shorter
    head = len(shorter) if same.all() else int(same.argmin())
    longer, shorter = longer[head:], shorter[head:]
    same = longer[len(longer) - len(shorter) :][::-1] == shorter[::-1]
    tail = len(shorter) if same.all() else int(same.argmin())
    longer, shorter = longer[: len(longer) - tail], shorter[: len(shorter) - tail]
    # Words that have no partner cost one edit each, whatever the order.
    values, at = np.unique(np.concatenate([longer, shorter]), return_inverse=True)
    here, there = np.bincount(at[: len(longer)], minlength=len(values)), np.bincount(at[len(longer) :], minlength=len(values))
    if len(longer) - np.minimum(here, there).sum() > limit:
        return False
    band = 8
    while band < limit:
        if banded_distance(longer.tolist(), shorter.tolist(), band) <= band:
            return True
        band *= 4
    return banded_distance(longer.tolist(), shorter.tolist(), limit) <= limit


def _pairs_with_heads(members: DataFrame, labels: DataFrame | None, similarity: float) -> DataFrame:
    """Pairs (``head``, ``row``) of every member of a sketch and the member of the least label there, unless
    they have the same label already or differ too much in length."""
    members = members.withColumn("label", F.col("row")) if labels is None else _labelled(members, labels)
    heads = members.groupBy("sketch").agg(F.min(F.struct("label", "row", "n_words")).alias("head"), F.max("label").alias("_last"))
    pairs = members.join(heads.where("head.label <> _last"), "sketch").where(F.col("label") != F.col("head.label"))
    fits = F.least("n_words", "head.n_words") >= F.greatest("n_words", "head.n_words") * similarity - 1e-6
    return pairs.where(fits).select(F.col("head.row").alias("head"), "row").distinct()


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members with their ``label``: that of ``labels``, which lists linked texts only, or their own number."""
    return members.join(labels, "row", "left").withColumn("label", F.coalesce("label", "row"))


def _pairs_left(members: DataFrame, labels: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``head``, ``row``) that share a sketch, have different labels (``src``, ``dst``) and may still be near.
    Nobody is paired within a class, so members of a group's largest class only meet the others."""
    members = _labelled(members, labels)
    classes = members.groupBy("sketch", "label").agg(F.count("row").alias("n"))
    mixed = classes.groupBy("sketch").agg(F.max(F.struct("n", "label")).alias("most"), F.count("label").alias("classes")).where("classes > 1")
    members = members.join(mixed.select("sketch", F.col("most.label").alias("largest")), "sketch").join(signatures, "row").checkpoint()
    a, b = members.where("label <> largest").alias("a"), members.alias("b")
    once = (F.col("b.label") == F.col("b.largest")) | (F.col("a.row") < F.col("b.row"))
    longer = F.greatest("a.n_words", "b.n_words")
    fits = F.least("a.n_words", "b.n_words") >= longer * similarity - 1e-6

    def lacking(one: str, two: str):
        """Words of one text that the other lacks, at least; each costs an edit."""
        return sum((F.bit_count(F.col(f"{one}.signature")[n].bitwiseAND(F.bitwise_not(F.col(f"{two}.signature")[n]))) for n in range(SIGNATURE)), F.lit(0))

    may = F.greatest(lacking("a", "b"), lacking("b", "a")) <= longer * (1 - similarity) + 1e-6
    pairs = a.join(b, (F.col("a.sketch") == F.col("b.sketch")) & (F.col("a.label") != F.col("b.label")) & once & fits & may)
    return pairs.select(F.col("b.row").alias("head"), F.col("a.row").alias("row"), F.col("b.label").alias("src"), F.col("a.label").alias("dst")).distinct()


def _verified(words: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``head``, ``row`` and other numbers) whose words align. Only words of texts in a pair are moved."""
    pairs, columns = pairs.checkpoint(), pairs.columns
    words = join_dimension(words, pairs.select(F.explode(F.array("head", "row")).alias("row")).distinct(), "row", "left_semi")
    few = (words.agg(F.sum(F.octet_length("words"))).first()[0] or 0) <= BROADCAST_BYTES
    heads, members = words.toDF("head", "words_a"), words.withColumnRenamed("words", "words_b")
    # Otherwise every pair would be shuffled with the words of its head.
    both = pairs.join(F.broadcast(heads) if few else heads, "head").join(F.broadcast(members) if few else members, "row")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("words_a"), batch.column("words_b"))
            near = [are_near(*(np.frombuffer(t.as_buffer(), np.uint32) for t in pair), similarity) for pair in texts]
            yield batch.select(columns).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(verify, ", ".join(f"{c} long" for c in columns)).checkpoint()


def _nearby_labels(links: DataFrame) -> DataFrame:
    """(``row``, ``label``) of texts linked to a head: its least head, or that one's. Equal labels are connected,
    while different ones may be, too: enough to leave out most pairs, at a fraction of the cost of components."""
    hop = links.groupBy(F.col("dst").alias("row")).agg(F.min("src").alias("label"))
    above = hop.select(F.col("row").alias("label"), F.col("label").alias("_above"))
    return hop.join(above, "label", "left").select("row", F.coalesce("_above", "label").alias("label"))


def _components(links: DataFrame) -> DataFrame:
    """(``row``, ``label``) of all linked texts."""
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links).withColumnRenamed("id", "row")


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``class_id`` (least id of its class) and ``kept`` (has it that id?).

    Two texts link when they are equal, or share a sketch and at least ``similarity`` of
    the longer one's words align. Classes are what links connect. Words are compared in
    lower case (A-Z). In a group sharing a sketch, every text is first compared with one of the
    least class, then with all it is not connected to yet. Texts of under five words, null and
    empty ones included, link to equal texts only. Ids may be missing or repeat: every row has
    the class of its own text, and a class without any id has a null one. Other columns are
    ignored; an empty table gives an empty result."""
    checkpoint_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketched = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        _sketch, f"row long, id {id_type}, digest binary, n_words long, sketches array<long>, signature array<long>, words binary"
    )
    sketched = sketched.checkpoint()
    # The first row of equal texts stands for all of them.
    copies = sketched.groupBy("digest").agg(F.min("row").alias("row"), F.min("id").alias("id")).checkpoint()
    first = sketched.select("row", "n_words", "sketches", "signature").join(copies.select("row"), "row", "left_semi")
    members = first.select("row", "n_words", F.posexplode("sketches").alias("slot", "sketch"))
    shared = members.groupBy("sketch").agg(F.count("row").alias("n")).where("n > 1")
    members = members.join(shared, "sketch", "left_semi").checkpoint()
    words = sketched.select("row", "words")

    # Few sketches join most classes. The others are only looked at across classes, first with one head
    # a group, then with all that is left, so a large class costs a few rows a text.
    links = _verified(words, _pairs_with_heads(members.where(F.col("slot") < FIRST_SLOTS), None, similarity), similarity).toDF("src", "dst")
    links = links.union(_verified(words, _pairs_with_heads(members, _nearby_labels(links), similarity), similarity))
    labels = _components(links)
    left = _verified(words, _pairs_left(members, labels, first.select("row", "signature"), similarity), similarity)
    classes = _labelled(copies, labels)
    # A text may be near to every member of a large class; one link joins it, and classes are few.
    between = left.select("src", "dst").distinct().checkpoint()
    if not between.isEmpty():
        joined = _components(between).toDF("label", "_joined")
        classes = classes.join(joined, "label", "left").withColumn("label", F.coalesce("_joined", "label"))
    least = classes.groupBy("label").agg(F.min("id").alias("class_id"))
    found = sketched.select("id", "digest").join(classes.join(least, "label").select("digest", "class_id"), "digest")
    return found.select(F.col("id").alias(id_col), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
