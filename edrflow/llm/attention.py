"""Log probabilities of texts from a small causal self-attention model in numpy.

The model reads subword ids. At each position one attention head over the ids so
far chooses how to mix a few distributions over the next id. It is trained on all
training texts: tasks add up slopes and counts, and only the model travels. Its word probabilities are interpolated with word frequencies
counted over the whole corpus and within the text so far, by how well each did on
the words just before.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from edrflow.llm.blocks import SENT, deal_into_blocks, open_bucket, pack, send_keys, unpack
from edrflow.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN, share_rank_file
from edrflow.llm.words import Words, mix, split_words, text_slices
from edrflow.sources.catalog import checkpoint_root

CONTEXT, STRIDE = 24, 20
SIZE, MIXED = 8, 8
BATCH = 256
# Parts of the training texts, chosen by hash. Reading one moves the gates a step and re-estimates the
# distributions. Few texts make few parts, which are read up to ``EPOCHS`` times.
PARTS, PART_TEXTS, EPOCHS, RATE = 40, 50, 5, 0.05
# How much what a part tells about an id's distributions still counts one part later.
KEEP = 0.8
# Logarithms of weights stay within these bounds.
LIMIT = 40
LEARNED = ("embed", "query", "key", "value", "gate")
# Words whose probabilities so far decide how far to trust the model or the counts.
TRUST_WORDS = 30
# Closes every text, and stands before the first.
END_WORD = "\n"


@lru_cache(maxsize=1)
def _subwords(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _begins_word(coder: tiktoken.Encoding) -> np.ndarray:
    """For every id: does it begin with a space?"""
    begins = np.zeros(coder.n_vocab, dtype=bool)
    begins[[coder.encode_single_token(t) for t in coder.token_byte_values() if t[:1] == b" "]] = True
    return begins


def word_ids(words: list[bytes], coder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of words with a space before each, and where those of each word begin and end among them."""
    spelled = b" ".join([b"", *words]).decode("utf-8", "replace").split(" ")[1:]
    # The split pattern cuts before each space, so words are encoded together. Only next to
    # other white space, which words may hold, it could cut elsewhere.
    alone = ~np.fromiter(map(str.isprintable, spelled), dtype=bool, count=len(spelled))
    together = " ".join(["", *(word for word in spelled if word.isprintable())])
    ids = np.array(coder.encode_ordinary(together), dtype=np.int32)
    starts, size = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
    starts[~alone] = np.flatnonzero(_begins_word(coder)[ids])
    size[~alone] = np.diff(starts[~alone], append=len(ids))
    others = [coder.encode_ordinary(" " + spelled[i]) for i in np.flatnonzero(alone)]
    size[alone] = [len(i) for i in others]
    starts[alone] = len(ids) + np.cumsum(size[alone]) - size[alone]
    return np.concatenate([ids, *(np.array(i, dtype=np.int32) for i in others)]), starts, starts + size


_SCALE = np.float32(SIZE**-0.5)
_EARLIER = np.tril(np.ones((CONTEXT, CONTEXT), dtype=np.float32))
_ONES = np.ones((MIXED, 1), dtype=np.float32)


def _rows(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Vectors of all positions, by rows of ``ids``."""
    return values.reshape(*ids.shape, values.shape[1])


class AttentionModel:
    """One attention head that gates ``MIXED`` distributions over ids below ``vocabulary``."""

    def __init__(self, vocabulary: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.embed = rng.normal(0, 0.3, (vocabulary, SIZE)).astype(np.float32)
        self.query, self.key, self.value = (rng.normal(0, SIZE**-0.5, (SIZE, SIZE)).astype(np.float32) for _ in range(3))
        self.gate = rng.normal(0, 0.3, (2 * SIZE, MIXED)).astype(np.float32)
        self.experts = np.full((vocabulary, MIXED), 1 / vocabulary, dtype=np.float32)

    def forward(self, ids: np.ndarray):
        """Gates after each position of all rows of ``ids``, one row each, and what training needs."""
        x = np.ones((ids.size, SIZE + 1), dtype=np.float32)
        x[:, :SIZE] = self.embed.take(ids.ravel(), axis=0)
        asked = x[:, :SIZE] @ (self.query @ self.key.T * _SCALE)
        weights = _rows(asked, ids) @ _rows(x[:, :SIZE], ids).transpose(0, 2, 1)
        np.exp(np.clip(weights, -LIMIT, LIMIT, out=weights), out=weights)
        weights *= _EARLIER
        # The column of ones adds up the weights.
        read = (weights @ _rows(x, ids)).reshape(x.shape)
        total = read[:, SIZE:].copy()
        read = read[:, :SIZE] / total
        gates = x[:, :SIZE] @ self.gate[:SIZE] + read @ (self.value @ self.gate[SIZE:])
        np.exp(np.clip(gates, -LIMIT, LIMIT, out=gates), out=gates)
        gates /= gates @ _ONES
        return gates, (x, asked, weights, total, read)

    def sums(self, stream: np.ndarray, bounds: np.ndarray, first: bool) -> np.ndarray:
        """What texts add to a step, in one row: slopes by ``LEARNED``, counts for the
        distributions, ids predicted. The ``first`` time, windows count for one distribution each."""
        # Every id is learned from once.
        rows, starts, _, stops = windows(stream, bounds, CONTEXT)
        known = starts[:, None] + np.arange(1, CONTEXT + 1) < stops[:, None]
        slopes = {name: np.zeros(getattr(self, name).shape, dtype=np.float32) for name in LEARNED}
        counts = np.zeros(self.experts.size, dtype=np.float32)
        if first:
            group = mix(rows.astype(np.uint64).sum(axis=1)) % np.uint64(MIXED)
            cells = rows[:, 1:] * MIXED + group.astype(np.int64)[:, None]
            counts += np.bincount(cells[known], minlength=len(counts))
            rows = rows[:0]
        for at in range(0, len(rows), BATCH):
            part, real = rows[at : at + BATCH], known[at : at + BATCH].reshape(-1, 1)
            ids, following = part[:, :-1], part[:, 1:].reshape(-1, 1)
            gates, kept = self.forward(ids)
            taken = gates * self.experts.take(following.ravel(), axis=0)
            taken /= taken @ _ONES
            to_x, others = self._slopes(ids, (gates - taken) * real, kept)
            for name, slope in others.items():
                slopes[name] += slope
            # Adding at single numbers is many times faster than at rows.
            np.add.at(slopes["embed"].reshape(-1), (ids.reshape(-1, 1) * SIZE + np.arange(SIZE)).ravel(), to_x.ravel())
            np.add.at(counts, (following * MIXED + np.arange(MIXED)).ravel(), (taken * real).ravel())
        return np.concatenate([*(slopes[name].ravel() for name in LEARNED), counts, [known.sum()]], dtype=np.float32)

    def train(self, add_up: Callable[[AttentionModel, int | None], np.ndarray], parts: int) -> None:
        """Read the parts one after another. Each moves the gates a step and tells how the ids divide
        among the distributions; how often an id occurs is counted over all texts.
        ``add_up`` gives the ``sums`` over one part of the texts, or the first ones over all."""
        shapes = [getattr(self, name).shape for name in LEARNED] + [self.experts.shape]
        cuts = np.cumsum([np.prod(shape) for shape in shapes])
        unpack_sums = lambda sums: [part.reshape(shape) for part, shape in zip(np.split(sums, cuts), shapes)]
        counts = unpack_sums(add_up(self, None))[-1]
        total = counts.sum(axis=1, keepdims=True)
        share = total + 0.01
        share /= share.sum()
        self.experts = self._distributions(counts, share)
        divided = counts / parts
        first, second = ({n: np.zeros(getattr(self, n).shape) for n in LEARNED} for _ in range(2))
        step = 0
        for part in [*range(parts)] * min(EPOCHS, -(-PARTS // parts)):
            sums = add_up(self, part)
            if not np.any(sums):
                continue
            *slopes, counts = unpack_sums(sums)
            step += 1
            for name, slope in zip(LEARNED, slopes):
                slope = slope / sums[-1]
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                scale = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                getattr(self, name)[...] -= scale * first[name] / (np.sqrt(second[name]) + 1e-8)
            divided = KEEP * divided + counts
            self.experts = self._distributions(total * divided / np.maximum(divided.sum(axis=1, keepdims=True), 1e-30), share)

    @staticmethod
    def _distributions(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
        counts = counts + 20 * share
        return (counts / counts.sum(axis=0)).astype(np.float32)

    def _slopes(self, ids: np.ndarray, slope: np.ndarray, kept: tuple) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Slopes by the vector of each position, and by everything learned but ``embed``."""
        x, asked, weights, total, read = kept
        own = x[:, :SIZE]
        to_read = np.empty_like(x)
        np.divide(slope @ (self.value @ self.gate[SIZE:]).T, total, out=to_read[:, :SIZE])
        to_read[:, SIZE] = -np.einsum("ij,ij->i", to_read[:, :SIZE], read)
        to_weights = _rows(to_read, ids) @ _rows(x, ids).transpose(0, 2, 1)
        to_weights *= weights
        to_asked = (to_weights @ _rows(own, ids)).reshape(own.shape)
        to_x = to_weights.transpose(0, 2, 1) @ _rows(asked, ids) + weights.transpose(0, 2, 1) @ _rows(to_read[:, :SIZE], ids)
        to_x = to_x.reshape(own.shape) + slope @ self.gate[:SIZE].T + to_asked @ (self.query @ self.key.T * _SCALE).T
        pairs, through = own.T @ to_asked * _SCALE, read.T @ slope
        return to_x, {
            "query": pairs @ self.key,
            "key": pairs.T @ self.query,
            "value": through @ self.gate[SIZE:].T,
            "gate": np.concatenate([own.T @ slope, self.value.T @ through]),
        }

    def log_probabilities(self, stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of every id of the texts ``stream[bounds[i]:bounds[i + 1]]`` but
        the first of each, which reads only the ids before it in its own text."""
        out = np.zeros(len(stream), dtype=np.float64)
        rows, starts, first, stops = windows(stream, bounds)
        for at in range(0, len(rows), BATCH):
            part, begin = rows[at : at + BATCH], starts[at : at + BATCH]
            gates, _ = self.forward(part[:, :-1])
            gates *= self.experts.take(part[:, 1:].ravel(), axis=0)
            logs = np.log10(gates @ _ONES).reshape(len(part), CONTEXT)
            # A window that is not the first only scores what the one before did not reach.
            place = begin[:, None] + np.arange(1, CONTEXT + 1)
            new = (np.arange(CONTEXT) >= np.where(first[at : at + BATCH], 0, CONTEXT - STRIDE)[:, None]) & (place < stops[at : at + BATCH, None])
            out[place[new]] = logs[new]
        return np.delete(out, bounds[:-1])


def windows(stream: np.ndarray, bounds: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``CONTEXT + 1`` ids of each text, one every ``stride`` ids, the last filled up with zeros;
    where each row starts, whether it is the first of its text, and where that text ends."""
    count = np.maximum(1, -(-(np.diff(bounds) - 1 - (CONTEXT - stride)) // stride))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts, stops = np.repeat(bounds[:-1], count) + nth * stride, np.repeat(bounds[1:], count)
    place = starts[:, None] + np.arange(CONTEXT + 1)
    inside = place < stops[:, None]
    return np.where(inside, stream[np.where(inside, place, 0)], 0), starts, nth == 0, stops


def subword_stream(words: Words, coder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, each text closed by an end id, and the position
    of the first id of every word or end. Each distinct word is encoded once, with the space before it."""
    _, first, which = np.unique(words.keys, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    flat, begin, stop = word_ids([data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], coder)
    end = np.array(coder.encode_ordinary(END_WORD), dtype=np.int32)
    size = np.append(stop - begin, len(end))
    begin, flat = np.append(begin, len(flat)), np.concatenate([flat, end])
    at = np.insert(which, words.bounds[1:], len(size) - 1)
    starts = np.cumsum(size[at]) - size[at]
    return flat[np.repeat(begin[at] - starts, size[at]) + np.arange(size[at].sum())], starts


def train_model(texts: DataFrame, size: int, name: str) -> AttentionModel:
    """A model of the ``size`` training texts (column ``text``)."""
    spark = texts.sparkSession
    model = AttentionModel(_subwords(SparkFiles.get(name)).n_vocab)
    if not size:
        return model
    parts = min(PARTS, 1 + size // PART_TEXTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _subwords(SparkFiles.get(name))
        end = np.array(coder.encode_ordinary(END_WORD), dtype=np.int32)
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), lower=True)
            stream, starts = subword_stream(words, coder)
            cuts = np.append(starts, len(stream))[words.bounds + np.arange(len(words.bounds))]
            ids = [pack(np.concatenate([end, stream[a:b]])) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["part", "ids"])

    # A step reads the files of its part only.
    folder = f"{checkpoint_root(spark)}/subwords-{uuid.uuid4().hex}"
    coded = texts.select(F.pmod(F.xxhash64("text"), F.lit(parts)).alias("id"), "text").mapInArrow(encode, "part long, ids binary")
    coded.write.partitionBy("part").parquet(folder)
    coded = spark.read.schema("ids binary, part long").parquet(folder)

    def add_up(model: AttentionModel, part: int | None) -> np.ndarray:
        sent = spark.sparkContext.broadcast(model)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = 0.0
            for batch in batches:
                if batch.num_rows:
                    ids = [unpack(i, "<i4") for i in batch.column("ids").to_pylist()]
                    bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                    sums = sums + sent.value.sums(np.concatenate(ids), bounds, part is None)
            if np.any(sums):
                yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        chosen = coded if part is None else coded.where(F.col("part") == part)
        found = chosen.select("ids").mapInArrow(add, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums, np.float32))
        total = found.treeAggregate(0.0, np.add, np.add)
        sent.destroy()
        return total

    model.train(add_up, parts)
    return model


def repeated_share(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, the share of its own kind among the words before it in its text."""
    own = keys ^ mix(texts.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) != 0]))
    earlier = np.empty(len(keys))
    earlier[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return earlier / np.maximum(np.arange(len(keys)) - texts, 1)


def interpolate(read: np.ndarray, counted: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Mix two log10 probabilities per word, weighing each by its product over the last
    ``TRUST_WORDS`` words of the same text; ``texts`` is the first word of each word's text.
    At the start of a text ``counted`` holds nine tenths."""
    lead = np.concatenate([[0.0], np.cumsum(read - counted)])
    here = np.arange(len(read))
    lead = np.clip(lead[here] - lead[np.maximum(here - TRUST_WORDS, texts)] - 1, -3, 3)
    trust = 1 / (1 + 10.0**-lead)
    return np.log10(trust * 10.0**read + (1 - trust) * 10.0**counted)


def score_texts(docs: DataFrame, training: Column, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``, both log10 probabilities of the whole text.

    Tokens are words in lower case (A-Z) and one end per text. ``training`` marks the rows
    learned from: all of them count words and train the attention model. ``base_score``
    uses the counts alone, adding one to each and to one unknown word; ``score`` interpolates
    them with the model, an unseen word counting at least as that unknown word. Null text reads as
    empty, which is just an end. Other columns are ignored; repeated rows stay; an empty table
    gives an empty result."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    name = share_rank_file(docs, tokenizer_dir)
    marked = docs.select(F.col(id_col).alias("_doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    size = marked.where("learn").count()
    model = spark.sparkContext.broadcast(train_model(marked.where("learn"), size, name))

    dealt, buckets = deal_into_blocks(marked.select(F.struct("_doc", "learn").alias("id"), "text"), "id", "text")

    def keys_and_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """All words of a block, with their occurrences in training texts."""
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in text_slices(table.to_batches()):
            words = split_words(batch.column("text"), lower=True)
            learn = np.array([r["learn"] for r in batch.column("id").to_pylist()], dtype=bool)
            distinct, which = np.unique(words.keys, return_inverse=True)
            keys.append(distinct)
            counts.append(np.bincount(which, np.repeat(learn, words.counts()), minlength=len(distinct)).astype(np.int64))
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        return distinct, np.bincount(which, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts, _, cuts = open_bucket(table)
        distinct, which = np.unique(keys, return_inverse=True)
        sums = np.bincount(which, counts, minlength=len(distinct)).astype(np.int64)
        rows = table.num_rows
        return pa.table(
            {
                "block": table["block"].cast(pa.int32()),
                "bucket": table["bucket"].cast(pa.int32()),
                "totals": pa.array([pack(t) for t in np.split(sums[which], cuts)], pa.binary()),
                # Told once per bucket.
                "tokens": [int(sums.sum())] + [0] * (rows - 1),
                "distinct": [int((sums > 0).sum())] + [0] * (rows - 1),
            }
        )

    sent = dealt.groupBy("block").applyInArrow(send_keys(buckets, keys_and_counts), SENT)
    totals = sent.groupBy("bucket").applyInArrow(total, "block int, bucket int, totals binary, tokens long, distinct long").checkpoint()
    seen = totals.agg(F.sum("tokens"), F.sum("distinct")).first()
    # Ends are tokens too: one kind, as often as there are training texts.
    train_tokens, kinds = (seen[0] or 0) + size, (seen[1] or 0) + (size > 0)
    divisor = np.log10(train_tokens + kinds + 1)

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [(batch, split_words(batch.column("text"), lower=True)) for batch in text_slices(table.to_batches())]
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words.keys for _, words in parts)]))
        known = np.concatenate([np.zeros(0, np.int64), *(unpack(t, "<i8") for t in answers.sort_by("bucket")["totals"].to_pylist())])
        coder = _subwords(SparkFiles.get(name))
        end = np.array(coder.encode_ordinary(END_WORD), dtype=np.int32)
        out = []
        for batch, words in parts:
            counts = np.insert(known[np.searchsorted(keys, words.keys)] if len(keys) else words.keys, words.bounds[1:], size)
            counted = np.log10(counts + 1.0) - divisor
            stream, starts = subword_stream(words, coder)
            bounds = words.bounds + np.arange(len(words.bounds))
            # Every text is read by itself, after an end.
            cuts = np.append(starts, len(stream))[bounds]
            opened = np.insert(stream, np.repeat(cuts[:-1], len(end)), np.tile(end, len(cuts) - 1))
            logs = model.value.log_probabilities(opened, cuts + len(end) * np.arange(len(cuts)))
            read = np.add.reduceat(logs, starts)
            texts = np.repeat(bounds[:-1], np.diff(bounds))
            # A text repeats its own words more than the corpus does.
            again = repeated_share(np.insert(words.keys, words.bounds[1:], np.uint64(0)), texts)
            mixed = interpolate(np.log10(0.2 * 10.0**read + 0.3 * again + 0.5 * 10.0**counted), counted, texts)
            sums = [np.add.reduceat(v, bounds[:-1]) for v in ((counts > 0).astype(np.int64), counted, mixed)]
            ids = pa.array([r["_doc"] for r in batch.column("id").to_pylist()], id_arrow)
            out.append(pa.table([ids, pa.array(np.diff(bounds)), pa.array(sums[0]), pa.array(np.full(len(ids), train_tokens)), pa.array(sums[1]), pa.array(sums[2])], columns))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (id_arrow, pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], columns)

    columns = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    id_arrow = to_arrow_type(docs.schema[id_col].dataType)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(totals.select("block", "bucket", "totals").groupBy("block")).applyInArrow(score, schema)
