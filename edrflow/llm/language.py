"""Language of mixed-language texts: character statistics per word, then Viterbi over words.

The script of a word narrows the languages it can belong to. Each word scores
the remaining ones by its character trigrams, and the best path through a
document pays a penalty for every change of language, which labels spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents learned from, per language at most (about; chosen by hash).
TRAINING_DOCUMENTS = 2_000
SWITCH_PENALTY = 8.0
TRIGRAM_SLOTS = 1 << 15
# Cost of a word in a script that a language was never seen in.
FOREIGN_SCRIPT = 50.0
SLICE_CHARS = 2 << 20
UNDETERMINED = "und"

# First code points of the ranges told apart as scripts; a range reaches to the next.
SCRIPT_STARTS = np.array(
    [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xE00, 0xE80, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD7B0]
)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


@dataclass
class LettersOfTexts:
    """Letter runs ("words") of some texts: first character and end of each, words of each
    text as ``bounds``, and the trigram slot of every character."""

    slots: np.ndarray
    script: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def read_letters(texts: list[str]) -> LettersOfTexts:
    lowered = [text.lower() + " " for text in texts]
    at = np.cumsum([0, *map(len, lowered)])
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = letters()[chars]
    edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    known = np.where(letter, chars, np.uint32(32))
    before = np.concatenate([[np.uint32(32)], known[:-1]])
    after = np.concatenate([known[1:], [np.uint32(32)]])
    slots = (before * np.uint32(0x9E3779B1) ^ known * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    script = np.searchsorted(SCRIPT_STARTS, chars[starts], side="right") - 1
    return LettersOfTexts(slots, script, starts, ends, np.searchsorted(starts, at))


@dataclass
class LanguageModel:
    """``trigrams[language, slot]`` log probabilities, and the scripts of each language."""

    names: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, read: LettersOfTexts) -> np.ndarray:
        scores = np.empty((len(read.starts), len(self.names)))
        for n, table in enumerate(self.trigrams):
            total = np.concatenate([[0.0], np.cumsum(table[read.slots], dtype=np.float64)])
            scores[:, n] = total[read.ends] - total[read.starts]
        return scores - FOREIGN_SCRIPT * ~self.scripts[:, read.script].T

    def label_words(self, read: LettersOfTexts, penalty: float = SWITCH_PENALTY) -> np.ndarray:
        """Language of every word on the best path of its text, all texts in step."""
        scores = self.word_scores(read)
        order = np.argsort(-np.diff(read.bounds), kind="stable")
        first, size = read.bounds[:-1][order], np.diff(read.bounds)[order]
        came_from = np.empty(scores.shape, dtype=np.int16)
        own = np.arange(len(self.names), dtype=np.int16)
        steps = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(steps), side="left")
        labels = np.empty(len(scores), dtype=np.int16)
        best = np.zeros((len(size), len(self.names)))
        for step, n in enumerate(active):
            path = best[:n]
            leader = path.argmax(axis=1)
            switched = path[np.arange(n), leader][:, None] - penalty
            at = first[:n] + step
            stay = path >= switched
            came_from[at] = np.where(stay, own, leader[:, None])
            best[:n] = np.where(stay, path, switched) + scores[at]
        state = best.argmax(axis=1)
        for step in range(steps - 1, -1, -1):
            n = active[step]
            at = first[:n] + step
            labels[at] = state[:n]
            state[:n] = came_from[at, state[:n]]
        return labels


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from rows with a text and a language; about ``max_documents`` rows per language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1, TRIGRAM_SLOTS)), np.ones((1, len(SCRIPT_STARTS)), dtype=bool))
    pick = F.lit(False)
    for name, size in sizes.items():
        pick = pick | ((F.col("lang") == name) & in_share("text", max_documents, size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in set(langs):
                read = read_letters([t for t, l in zip(batch.column("text").to_pylist(), langs) if l == lang])
                inside = np.zeros(len(read.slots) + 1, dtype=np.int8)
                inside[read.starts] += 1
                inside[read.ends] -= 1
                trigrams = np.bincount(read.slots[np.cumsum(inside[:-1]) > 0], minlength=TRIGRAM_SLOTS)
                scripts = np.bincount(read.script, minlength=len(SCRIPT_STARTS))
                totals[lang] = totals.get(lang, 0) + np.concatenate([trigrams, scripts])
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": list(totals.values())})

    counts = np.zeros((len(names), TRIGRAM_SLOTS + len(SCRIPT_STARTS)))
    for row in rows.where(pick).mapInArrow(count, "lang string, counts array<long>").toLocalIterator():
        counts[names.index(row.lang)] += row.counts
    trigrams, scripts = counts[:, :TRIGRAM_SLOTS] + 0.1, counts[:, TRIGRAM_SLOTS:]
    seen = scripts > 0.001 * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return LanguageModel(names, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)), seen)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language holding most letters of the whole text, ``score`` the
    share of letters it holds, and ``spans`` lists (language, words) in text order. A null
    text, or one without a letter, gives ``und``, score 0 and no spans; equal shares go to
    the first language by name. Other columns are ignored and repeated rows stay."""
    names = model.names

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            row = 0
            while row < len(texts):
                stop, chars = row + 1, len(texts[row])
                while stop < len(texts) and chars + len(texts[stop]) <= SLICE_CHARS:
                    chars += len(texts[stop])
                    stop += 1
                read = read_letters(texts[row:stop])
                labels = model.label_words(read)
                langs, scores, spans = [], [], []
                for lo, hi in zip(read.bounds, read.bounds[1:]):
                    own = labels[lo:hi]
                    held = np.bincount(own, weights=(read.ends - read.starts)[lo:hi], minlength=len(names))
                    langs.append(names[held.argmax()] if hi > lo else UNDETERMINED)
                    scores.append(float(held.max() / held.sum()) if hi > lo else 0.0)
                    cut = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [hi - lo]]) if hi > lo else np.zeros(1, int)
                    spans.append([{"lang": names[own[a]], "n_words": int(b - a)} for a, b in zip(cut, cut[1:])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, stop - row),
                        pa.array(langs, pa.string()),
                        pa.array(scores, pa.float64()),
                        pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int64())]))),
                    ],
                    [id_col, "lang_pred", "score", "spans"],
                )
                row = stop

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        label, f"`{id_col}` {id_type}, lang_pred string, score double, spans array<struct<lang:string,n_words:long>>"
    )


def in_share(text_col: str, wanted: int, size: int) -> Column:
    """True for about ``wanted`` of ``size`` texts, chosen by all bits of their hash, so that
    some are left however small the share; equal texts go together."""
    last = min(wanted, size) * 2**64 // max(size, 1) - 2**63 - 1
    return F.xxhash64(text_col) <= F.lit(max(last, -(2**63)))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Does the CRC-32 of the id as text leave the remainder ``fold``?"""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
