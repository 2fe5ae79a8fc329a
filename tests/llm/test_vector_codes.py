"""Vector codes against plain Lloyd rounds over all entries, on vectors made up for the test."""

import math

import numpy as np
import pytest

from edrflow.llm.vector_codes import compress_vectors


def plain_rounds(rows, parts, entries, rounds):
    """Python integers throughout: every part is compared with every entry in each round."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    pieces = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0], kept[k][1]))[:entries]
    books = [[pieces[k][p] for k in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for piece in pieces:
                members.setdefault(nearest(piece[p], books[p])[1], []).append(piece[p])
            for n, own in members.items():
                books[p][n] = [sum(c) // len(own) for c in zip(*own)]
    best = [[nearest(piece[p], books[p]) for p in range(parts)] for piece in pieces]
    return sorted((i, [n for _, n in b], sum(d for d, _ in b)) for (i, _), b in zip(kept, best)), books


@pytest.mark.parametrize("rounds, step", [(0, 1.0), (1, 0.5), (6, 0.001), (9, 0.7)])
def test_equals_comparing_all_entries(spark, rounds, step):
    rng = np.random.default_rng(rounds)
    # Coarse steps give many equal distances and equal vectors.
    values = np.round(rng.standard_normal((700, 12)) / step) * step
    rows = [(int(i), v) for i, v in zip(rng.permutation(700), values.tolist())]
    rows += [(-5, None), (-4, [None] * 12), (-3, [float("nan")] * 12), (-2, [float("inf")] * 12), (900, rows[0][1]), (900, rows[0][1])]
    vectors = spark.createDataFrame([(i, v, None, 1) for i, v in rows], "vec_id int, embedding array<double>, label string, codes int")
    found, books = compress_vectors(vectors.repartition(5), parts=4, entries=8, rounds=rounds)
    want, want_books = plain_rounds(rows, 4, 8, rounds)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, r.codes, r.error) for r in found.collect()) == want


def test_fewer_vectors_than_entries_and_other_lengths(spark):
    rows = [(3, [0.5, -0.5], "a"), (1, [1.0, 2.0], "b"), (2, [1.0], "b"), (4, [], "b")]
    found, books = compress_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>, label string"), parts=2)
    assert books.tolist() == [[[4096], [2048]], [[8192], [-2048]]]
    assert sorted(map(tuple, found.collect())) == [(1, "b", [0, 0], 0), (3, "a", [1, 1], 0)]


def test_no_vector(spark):
    found, books = compress_vectors(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert found.count() == 0 and books.size == 0
