"""Vector operators against all pairs, on vectors made up for the tests."""

import numpy as np
import pyarrow as pa

from edrflow.llm.hamming import nearest_codes
from edrflow.llm.neighbours import link_near_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 16))
    sizes = [60, 20, 9, *[2] * 40, *[1] * 107]
    vectors = np.concatenate([c + rng.normal(0, 0.12, (n, 16)) for c, n in zip(centres, sizes)])
    labels = [None if i % 50 == 7 else i % 97 % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.93) & same & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in range(len(unit)):
        new = np.minimum(component, np.where(linked, component, len(unit)).min(axis=1))
        if (new == component).all():
            break
        component = new
    want = {i: (int(linked[i].sum()), int(component[i])) for i in range(len(unit))} | {1000 + i: (0, 1000 + i) for i in range(5)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(table).collect()}
    assert got == want


def test_lone_pairs_are_found_among_many_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, cos in enumerate(np.linspace(0.935, 0.98, 40)):
        aside = vectors[i + 100] - vectors[i + 100] @ vectors[i] * vectors[i]
        vectors[10_000 + i] = cos * vectors[i] + np.sqrt(1 - cos**2) * aside / np.linalg.norm(aside)
    columns = {"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors)), "label": np.ones(len(vectors), dtype=np.int32)}
    found = link_near_vectors(spark.createDataFrame(pa.table(columns))).where("n_links > 0")
    assert {(r.vec_id, r.component_id) for r in found.collect()} == {(v, i) for i in range(40) for v in (i, 10_000 + i)}


def test_nearest_codes_equal_full_scan(spark):
    rng = np.random.default_rng(5)
    codes = rng.integers(-(2**63), 2**63 - 1, 400)
    codes[100:160] = codes[3]
    codes[200:220] = codes[3] ^ (1 << np.arange(20))
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, (999, None)], "id long, code long")
    got = {}
    for r in nearest_codes(table, table.where("id % 20 = 0"), 7).collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    for q in range(0, 400, 20):
        far = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        assert sorted(got[q]) == sorted((int(far[i]), i) for i in range(400) if i != q)[:7]
    assert nearest_codes(table.limit(0), table).count() == 0
