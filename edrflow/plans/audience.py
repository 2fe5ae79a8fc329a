"""Audience analytics with bounded error: approximate distinct counts and
percentiles, heavy-hitter domains, similar audiences and a random-walk rank."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.functions.columns import non_blank_subscriber
from edrflow.operators.graph import bipartite_pagerank
from edrflow.operators.joins import fits_broadcast
from edrflow.sources.usage import enrich, with_event_time

# Relative standard deviation asked of the distinct-count sketch; 10% and 5%
# bounds are then 10 and 5 standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000

# MinHash signature: BANDS bands of ROWS hashes each.
MINHASH_BANDS = 128
MINHASH_ROWS = 4


def approx_distinct_subscribers_per_domain_hour(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct named subscribers and exact hits per domain, date and hour."""
    named = F.when(F.col("radius_user_name") != "", F.col("radius_user_name"))
    return (
        with_event_time(records)
        .where(F.col("domain_url") != "")
        .groupBy("domain_url", "event_date", "event_hour")
        .agg(
            F.approx_count_distinct(named, rsd).cast("double").alias("subscribers_estimate"),
            F.count(F.lit(1)).alias("hits"),
        )
    )


def approx_downlink_percentiles_per_class(records: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of numeric downloaded bytes per class; n exact."""
    p = F.percentile_approx("downlink", [0.5, 0.9, 0.99], accuracy)
    return (
        enrich(records)
        .where(F.col("downlink").isNotNull())
        .groupBy("http_content")
        .agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
        .select("http_content", "n", *[F.col("_p")[i].alias(f"p{q}") for i, q in enumerate((50, 90, 99))])
    )


def approx_heavy_hitter_domains(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains carrying at least ``share`` of all hits, with their hit counts.

    One pass: hits are counted per domain with map-side partial aggregation,
    whose state is one counter per domain seen by a task, then compared with
    the grand total taken over the per-domain table, one row per domain.
    Counts are exact, so every error bound holds trivially."""
    per_domain = (
        enrich(records)
        .where(F.col("domain_url") != "")
        .groupBy("domain_url")
        .agg(F.count(F.lit(1)).cast("double").alias("hits_estimate"))
    )
    total = F.sum("hits_estimate").over(Window.partitionBy())
    return (
        per_domain.withColumn("_n", total)
        .where(F.col("hits_estimate") >= F.col("_n") * share)
        .select("domain_url", "hits_estimate")
    )


def domain_audiences(records: DataFrame) -> DataFrame:
    """Distinct (domain_url, radius_user_name) pairs of named subscribers."""
    return (
        enrich(records)
        .where(non_blank_subscriber() & (F.col("domain_url") != ""))
        .select("domain_url", "radius_user_name")
        .distinct()
    )


# Prime modulus of the MinHash permutations (2^31 - 1), so a * x + b stays
# inside 64-bit integers.
MINHASH_PRIME = 2_147_483_647

# Pairs hashed at a time, and domains whose signatures a task holds, at 4 KB each.
PARTIAL_ROWS = 2_000
PARTIAL_DOMAINS = 4_000
# Parts into which the pairs of a domain are dealt, so that no task gets all of a frequent one.
DOMAIN_SHARES = 4

# Seed of the permutation coefficients, fixed so signatures are reproducible.
MINHASH_SEED = 20_240_101


def minhash_coefficients(k: int, seed: int = MINHASH_SEED) -> list[tuple[int, int]]:
    """``k`` pairs (a, b) of the permutations x -> (a * x + b) mod MINHASH_PRIME."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MINHASH_PRIME), rng.randrange(0, MINHASH_PRIME)) for _ in range(k)]


def partial_signatures(coefficients: list[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of (domain, x) that yields the least hashes of every domain it has met,
    as one row; a domain may get another row after ``PARTIAL_DOMAINS`` domains."""
    a, b = (np.array(c, dtype=np.int64) for c in zip(*coefficients))

    def packed(least: dict[str, np.ndarray]) -> pa.RecordBatch:
        parts = pa.array(list(least.values()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(list(least), pa.string()), parts], ["domain_url", "_part"])

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, np.ndarray] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, PARTIAL_ROWS):
                batch = whole.slice(start, PARTIAL_ROWS)
                domains = batch.column(0).dictionary_encode()
                codes = domains.indices.to_numpy()
                order = np.argsort(codes, kind="stable")
                x = batch.column(1).to_numpy()[order]
                first = np.flatnonzero(np.diff(codes[order], prepend=-1))
                found = np.minimum.reduceat((x[:, None] * a + b) % MINHASH_PRIME, first, axis=0)
                for domain, values in zip(domains.dictionary.to_pylist(), found):
                    known = least.get(domain)
                    least[domain] = values.copy() if known is None else np.minimum(known, values)
                if len(least) >= PARTIAL_DOMAINS:
                    yield packed(least)
                    least = {}
        if least:
            yield packed(least)

    return reduce_batches


def minhash_signatures(audiences: DataFrame, bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS) -> DataFrame:
    """Per domain: audience size and a MinHash signature of bands * rows values.

    Each subscriber is hashed once to x in [0, p); value i of the signature is
    the minimum of (a_i * x + b_i) mod p over the audience, so the share of
    equal positions in two signatures estimates the Jaccard similarity of the
    audiences. Pairs are gathered by domain, each domain in ``DOMAIN_SHARES`` shares, and a
    task reduces a share to one signature. Only those are expanded to a row per
    position, to find the least values of all shares in a narrow aggregate."""
    hashed = audiences.select("domain_url", F.pmod(F.xxhash64("radius_user_name"), F.lit(MINHASH_PRIME)).alias("_x"))
    sizes = hashed.groupBy("domain_url").agg(F.count(F.lit(1)).alias("audience"))
    tasks = int(audiences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_position = (
        hashed.repartition(tasks, "domain_url", F.pmod("_x", F.lit(DOMAIN_SHARES)))
        .mapInArrow(partial_signatures(minhash_coefficients(bands * rows)), "domain_url string, _part array<long>")
        .select("domain_url", F.posexplode("_part").alias("_i", "_h"))
        .groupBy("domain_url", "_i")
        .agg(F.min("_h").alias("_h"))
    )
    signatures = per_position.groupBy("domain_url").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_h"))), lambda e: e["_h"]).alias("signature")
    )
    return sizes.join(signatures, "domain_url")


def similar_domain_audiences(
    records: DataFrame,
    min_audience: int = 20,
    threshold: float = 0.5,
    bands: int = MINHASH_BANDS,
    rows: int = MINHASH_ROWS,
) -> DataFrame:
    """Pairs of domains with estimated audience Jaccard similarity >= ``threshold``.

    Candidates come from locality-sensitive hashing: two domains are compared
    only when all hashes of some band agree, which a pair of similarity 0.6
    misses with probability below 1e-7 for 128 bands of 4. Only candidate
    pairs are scored, on their signatures, never on their audiences."""
    # One row per domain; it feeds the band keys and both sides of the scoring,
    # so it is computed once and kept (domains do not grow with the records).
    audiences = domain_audiences(records).persist(StorageLevel.MEMORY_AND_DISK)
    # Only domains with a large enough audience take part; dropping the others
    # before hashing spares their pairs the signature expansion. One row per
    # qualifying domain, and domains do not grow with the records.
    qualifying = (
        audiences.groupBy("domain_url").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_audience)
    )
    kept = audiences.join(
        F.broadcast(qualifying.select("domain_url")) if fits_broadcast(qualifying) else qualifying.select("domain_url"),
        "domain_url",
        "left_semi",
    )
    sig = minhash_signatures(kept, bands, rows).persist(StorageLevel.MEMORY_AND_DISK)
    band_keys = F.array(
        *[F.xxhash64(*[F.col("signature")[b * rows + r] for r in range(rows)]) for b in range(bands)]
    )
    buckets = sig.select("domain_url", F.posexplode(band_keys).alias("band", "bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.domain_url") < F.col("b.domain_url"))
        .select(F.col("a.domain_url").alias("domain_a"), F.col("b.domain_url").alias("domain_b"))
        .distinct()
    )
    sa = sig.select(F.col("domain_url").alias("domain_a"), F.col("signature").alias("_sa"))
    sb = sig.select(F.col("domain_url").alias("domain_b"), F.col("signature").alias("_sb"))
    equal = F.aggregate(
        F.zip_with("_sa", "_sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    return (
        candidates.join(sa, "domain_a")
        .join(sb, "domain_b")
        .select("domain_a", "domain_b", (equal / F.lit(bands * rows)).alias("jaccard_estimate"))
        .where(F.col("jaccard_estimate") >= threshold)
    )


def domain_audience_rank(records: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of domains over the subscriber-domain traffic graph: an edge each
    way per (subscriber, domain) pair, weighted by its number of records."""
    pairs = (
        enrich(records)
        .where(non_blank_subscriber() & (F.col("domain_url") != ""))
        .groupBy("radius_user_name", "domain_url")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    _, domains = bipartite_pagerank(
        pairs.select(F.col("radius_user_name").alias("left"), F.col("domain_url").alias("right"), "weight"),
        damping,
    )
    return domains.select(F.col("id").alias("domain_url"), "score")
