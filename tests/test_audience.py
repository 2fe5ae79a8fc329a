"""Approximate and graph reports against exact, brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from edrflow.plans import audience
from edrflow.sources.usage import ENRICHED_SQL, TIMED_SQL, load_usage_records
from tests.support import duckdb_rows


@pytest.fixture(scope="module")
def recs(spark, data_dir):
    return load_usage_records(spark, f"{data_dir}/http_edr.parquet")


def test_distinct_subscriber_estimates_within_bounds(recs, data_dir):
    _, exact = duckdb_rows(
        f"""SELECT domain_url, event_date, event_hour,
        count(DISTINCT CASE WHEN radius_user_name <> '' THEN radius_user_name END), count(*)
        FROM ({TIMED_SQL}) WHERE domain_url <> '' GROUP BY ALL""",
        data_dir,
    )
    want = {(d, day, h): (n, hits) for d, day, h, n, hits in exact}
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in audience.approx_distinct_subscribers_per_domain_hour(recs).collect()}
    assert got.keys() == want.keys()
    close = 0
    for key, (n, hits) in want.items():
        est, got_hits = got[key]
        assert got_hits == hits
        assert abs(est - n) <= 0.10 * n
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(want)


def test_percentile_positions_within_one_percent(recs, data_dir):
    _, values = duckdb_rows(
        f"SELECT http_content, list(downlink ORDER BY downlink) FROM ({ENRICHED_SQL}) WHERE downlink IS NOT NULL GROUP BY 1",
        data_dir,
    )
    sorted_values = dict(values)
    for r in audience.approx_downlink_percentiles_per_class(recs).collect():
        vals = sorted_values[r["http_content"]]
        n = len(vals)
        assert r["n"] == n
        for p in (50, 90, 99):
            target = math.ceil(p / 100 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[f"p{p}"]]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_heavy_hitters(recs, data_dir):
    _, counts = duckdb_rows(f"SELECT domain_url, count(*) FROM ({ENRICHED_SQL}) WHERE domain_url <> '' GROUP BY 1", data_dir)
    exact = dict(counts)
    n = sum(exact.values())
    got = {r[0]: r[1] for r in audience.approx_heavy_hitter_domains(recs).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= got.keys()
    for d, est in got.items():
        assert exact[d] >= 0.005 * n and abs(est - exact[d]) <= 0.001 * n


def test_similar_audiences_against_exact_jaccard(recs, data_dir):
    _, pairs = duckdb_rows(
        f"SELECT DISTINCT domain_url, radius_user_name FROM ({ENRICHED_SQL}) WHERE domain_url <> '' AND radius_user_name <> ''",
        data_dir,
    )
    members = defaultdict(set)
    for d, u in pairs:
        members[d].add(u)
    big = sorted(d for d, m in members.items() if len(m) >= 20)
    got = {(r[0], r[1]): r[2] for r in audience.similar_domain_audiences(recs).collect()}
    for i, a in enumerate(big):
        for b in big[i + 1:]:
            j = len(members[a] & members[b]) / len(members[a] | members[b])
            if j >= 0.6:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1


def test_a_task_reduces_its_pairs_to_one_signature_per_domain(monkeypatch):
    monkeypatch.setattr(audience, "PARTIAL_ROWS", 7)
    pairs = [(f"d{n % 3}", n * 104_729 % audience.MINHASH_PRIME) for n in range(60)]
    batches = [pa.RecordBatch.from_pylist([{"domain_url": d, "_x": x} for d, x in pairs[at : at + 25]]) for at in range(0, 60, 25)]
    coefficients = audience.minhash_coefficients(8)
    (found,) = audience.partial_signatures(coefficients)(iter(batches))
    want = {d: [min((a * x + b) % audience.MINHASH_PRIME for e, x in pairs if e == d) for a, b in coefficients] for d in ("d0", "d1", "d2")}
    assert dict(zip(found.column(0).to_pylist(), found.column(1).to_pylist())) == want


def test_audience_rank_is_the_stationary_pagerank(recs, data_dir):
    _, edges = duckdb_rows(
        f"""SELECT radius_user_name, domain_url, count(*) FROM ({ENRICHED_SQL})
        WHERE domain_url <> '' AND radius_user_name <> '' GROUP BY 1, 2""",
        data_dir,
    )
    nodes = sorted({("u", u) for u, _, _ in edges} | {("d", d) for _, d, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for u, d, w in edges:
        m[index[("d", d)], index[("u", u)]] += w
        m[index[("u", u)], index[("d", d)]] += w
    m = m / m.sum(axis=0)
    n = len(nodes)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        score = 0.15 / n + 0.85 * m @ score
    want = {d: score[index[("d", d)]] for kind, d in nodes if kind == "d"}
    got = {r[0]: r[1] for r in audience.domain_audience_rank(recs).collect()}
    assert got.keys() == want.keys()
    for d, s in want.items():
        assert abs(got[d] - s) <= 1e-9 + 1e-6 * s
