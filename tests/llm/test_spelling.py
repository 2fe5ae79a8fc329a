"""Spelling groups against comparing all words, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from edrflow.llm import spelling
from edrflow.llm.spelling import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparing_all(texts):
    lowered = [re.sub("[A-Z]", lambda m: m.group().lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def made_up_texts():
    rng = random.Random(3)
    letters = "abcéÀzß"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 12))) for _ in range(25)] + ["aaaaaaaa", "b" * 60]
    words = []
    for i, word in enumerate(base):
        words += [word] * (1000 if i % 4 == 0 else 3)
        for _ in range(30):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            changed = word[:at] + ("" if kind == 0 else rng.choice(letters)) + word[at + (kind < 2) :]
            words += [changed.upper().replace("SS", "ß") if rng.random() < 0.1 else changed] * rng.choice([1, 2, 3, 30])
    rng.shuffle(words)
    return [rng.choice([" ", "1", "\n", "中"]).join(words[i::40]) for i in range(40)] + [None, "", "short words"]


@pytest.mark.parametrize("blocks", [1 << 16, 4])
def test_equals_comparing_all_words(spark, monkeypatch, blocks):
    # With small segments the filters are sent in several parts.
    monkeypatch.setattr(spelling, "SEGMENT_BLOCKS", blocks)
    monkeypatch.setattr(spelling, "SEGMENTS_AT_ONCE", 20)
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 50)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    want = by_comparing_all(texts)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert any(w[1] and w[2] != w[1] for w in want) and any(w[4] > 5 for w in want)


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([("some short words",), (None,)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
