"""Repeated passages against a word-by-word definition, on texts made up for the test."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from edrflow.llm import blocks
from edrflow.llm.repeats import _window_keys, repeated_passages


def by_definition(texts, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    seen = Counter(tuple(w[s : s + window]) for w in words.values() for s in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s : s + window])] > 1:
                gone.update(range(s, s + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(5)
    word = lambda: rng.choice(["ab", "Ab", "é", "x y", "z.", "中文", "q", "rs", "t"])
    shared = [[word() for _ in range(n)] for n in (5, 6, 7, 12, 30)]
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "same " * 40), (4, "one"), (5, "ab cd ef gh ij kl"), (6, "ab cd ef gh ij kl")]
    for i in range(7, 120):
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts += rng.choice(shared) if rng.random() < 0.5 else [word() + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 9))]
        texts.append((i, rng.choice([" ", "\n", "  ", "\x0b"]).join(parts)))
    return texts


def test_equals_definition_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(blocks, "KEYS_PER_BUCKET", 200)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, block string, n_words int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in repeated_passages(docs, 6).collect()}
    assert got == by_definition(texts, 6)


def test_factors_cover_what_is_removed(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for r in repeated_passages(docs, 6).collect():
        covered = {w for f in r.factors for w in range(f.start, f.start + f.n_words)}
        assert len(covered) == r.n_removed and all(f.n_words >= 6 for f in r.factors)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keys_of_a_full_block_take_little_memory():
    rows = ["some made up words " * 200] * (blocks.BLOCK_BYTES // 3800)
    table = pa.table({"text": rows})
    tracemalloc.start()
    found = sum(len(keys) for _, _, keys, _ in _window_keys(table, 35))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(rows) * (800 - 34) and peak < 100 << 20
