"""Capacity, handovers, attribution, restatement and missing deliveries against plain definitions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from edrflow.plans import capacity, movements, records, restatement
from edrflow.sources.gateways import gateway_lookup, load_gateway_config, register_gateway_files
from edrflow.sources.usage import load_usage_records
from tests.support import assert_same_rows, deals_rows_out_first
from tests.test_records import NUMBER, real_time


@pytest.fixture(scope="module")
def recs(spark, data_dir):
    return load_usage_records(spark, f"{data_dir}/http_edr.parquet")


@pytest.fixture(scope="module")
def lookup(spark, data_dir):
    return gateway_lookup(load_gateway_config(spark, f"{data_dir}/ggsn_config.parquet"))


def time_of(text):
    return dt.datetime.fromisoformat(text.replace("T", " ")) if real_time(text) else None


def size_of(text):
    return float(text.strip(" ")) if text is not None and NUMBER.fullmatch(text.strip(" ")) else 0.0


def names_by_address(lookup):
    names = defaultdict(set)
    for r in lookup.collect():
        names[r.ggsn_ip].add(r.ggsn_name)
    return names


def spread_by_interval(rows, names):
    """Each record's bytes dealt to every five-minute interval it touches, one by one."""
    rates = defaultdict(lambda: [0.0] * 288)
    epoch, micro, interval = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1), 300_000_000
    for r in rows:
        start, end = time_of(r.sn_start_time), time_of(r.sn_end_time)
        if start is None or end is None or end < start:
            continue
        size = size_of(r.transaction_uplink_bytes) + size_of(r.transaction_downlink_bytes)
        start, end = (start - epoch) // micro, (end - epoch) // micro
        for k in range(start // interval, max(start // interval, -(-end // interval) - 1) + 1):
            share = (min(end, interval * (k + 1)) - max(start, interval * k)) / (end - start) if end > start else 1
            for name in names.get(r.ggsn_ip, ()):
                rates[name, dt.date(1970, 1, 1) + dt.timedelta(days=k // 288)][k % 288] += size * share * 8 / 300
    return [(*key, sorted(r)[-15], max(r)) for key, r in rates.items()]


def test_rates_equal_spreading_record_by_record(recs, lookup):
    want = spread_by_interval(recs.collect(), names_by_address(lookup))
    assert_same_rows(capacity.gateway_rate_p95(recs, lookup), want)


def test_rates_of_long_and_momentary_records(spark):
    """Made-up records: over midnight and idle days, without duration, ending on a border."""
    rows = [
        ("2026-01-01 23:52:30", "2026-01-04 00:10:00", "1000000", "0", "a"),
        ("2026-01-01 10:00:00", "2026-01-01 10:00:00", "7", "n/a", "a"),
        ("2026-01-02 23:55:00", "2026-01-03 00:00:00", "77", "", "b"),
        ("2026-01-06 00:00:00.25", "2026-01-06T08:00:00", None, " 5e7 ", "a"),
        ("2026-01-06 01:00:00", "2026-01-06 00:00:00", "1", "1", "a"),
        ("2026-01-07 00:00:00", "2026-01-07 00:00:00", None, None, "a"),
    ]
    fields = ["sn_start_time", "sn_end_time", "transaction_uplink_bytes", "transaction_downlink_bytes", "ggsn_ip"]
    records = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    gateways = spark.createDataFrame([("A", "a"), ("A", "a"), ("A", "b"), ("B", "b")], "ggsn_name string, ggsn_ip string")
    found = capacity.gateway_rate_p95(records, gateways)
    assert_same_rows(found, spread_by_interval(records.collect(), names_by_address(gateways)))
    assert found.count() == 7


def test_handovers_equal_walking_through_the_records(recs, lookup):
    names = {ip: min(n for n in found if n is not None) for ip, found in names_by_address(lookup).items() if ip is not None}
    seen = defaultdict(list)
    for r in recs.collect():
        if r.radius_user_name and r.ggsn_ip in names and time_of(r.sn_start_time):
            seen[r.radius_user_name].append((time_of(r.sn_start_time), names[r.ggsn_ip]))
    moves, movers = Counter(), defaultdict(set)
    for subscriber, steps in seen.items():
        steps.sort()
        for (_, a), (_, b) in zip(steps, steps[1:]):
            if a != b:
                moves[a, b] += 1
                movers[a, b].add(subscriber)
    assert_same_rows(movements.gateway_handovers(recs, lookup), [(*k, n, len(movers[k])) for k, n in moves.items()])


def clashes_by_pairs(rows, names):
    """The alerts by comparing every two records of a subscriber."""
    seen = defaultdict(set)
    for r in rows:
        start, end = time_of(r.sn_start_time), time_of(r.sn_end_time)
        if r.radius_user_name and r.ggsn_ip in names and start and end and start <= end:
            seen[r.radius_user_name].add((start, end, r.ggsn_ip))
    found = defaultdict(list)
    for subscriber, spans in seen.items():
        running = []
        for start, end, ip in sorted(spans):
            running = [r for r in running if r[1] > start or r[0] == start]
            for other in running:
                if other[0] < end and start < other[1] and not {n for n in names[ip] & names[other[2]] if n is not None}:
                    found[subscriber, start.date()].append(start)
            running.append((start, end, ip))
    return [(*key, len(starts), min(starts)) for key, starts in found.items()]


def test_clashes_equal_comparing_every_pair(recs, lookup):
    names = {ip: set(found) for ip, found in names_by_address(lookup).items() if ip is not None}
    want = clashes_by_pairs(recs.collect(), names)
    assert_same_rows(movements.cloned_sim_alerts(recs, lookup), want)


def test_clashes_of_made_up_records(spark):
    """Made-up records of few seconds and addresses: many ties, no duration, over midnight, repeated."""
    draw = random.Random(3)
    at = lambda second: str(dt.datetime(2026, 1, 1, 23, 59, 40) + dt.timedelta(seconds=second))
    rows = [(draw.choice(["x", "y", "", None]), draw.choice("abcd"), at(s := draw.randrange(90)), at(s + draw.choice([-1, 0, 0, 1, 5, 70]))) for _ in range(400)]
    rows += rows[:50] + [("x", "a", None, at(1)), ("x", None, at(0), at(9)), ("z", "a", at(0), at(5)), ("z", "c", at(5), at(9))]
    records = spark.createDataFrame(rows, "radius_user_name string, ggsn_ip string, sn_start_time string, sn_end_time string")
    gateways = spark.createDataFrame([("A", "a"), ("A", "b"), ("B", "b"), ("B", "b"), ("C", "c"), (None, "c"), ("C", None)], "ggsn_name string, ggsn_ip string")
    names = {"a": {"A"}, "b": {"A", "B"}, "c": {"C"}}
    want = clashes_by_pairs(records.collect(), names)
    assert {w[0] for w in want} == {"x", "y"}
    assert_same_rows(movements.cloned_sim_alerts(records, gateways), want)
    assert movements.cloned_sim_alerts(records.limit(0), gateways).count() == 0


def test_clashes_deal_records_out_once(spark, recs, lookup):
    """Both uses of the records read the same shuffle by minute; the others carry numbers per minute or date."""
    plan = movements.cloned_sim_alerts(recs, lookup)._jdf.queryExecution().executedPlan().toString()
    by_subscriber = [line for line in plan.splitlines() if "Exchange hashpartitioning(radius_user_name" in line]
    assert len(by_subscriber) == 5 and sum("REPARTITION_BY_COL" in line for line in by_subscriber) == 2


def test_gaps_and_deliveries_fill_the_same_span(spark):
    names = ["edr_a_20260101_0000.csv", "edr_a_20260101_0014.csv", "edr_a_20260101_0100.csv", "edr_b_b_20260101_0030.csv"]
    names += ["edr__20260101_0000.csv", "edr_a_20260231_0000.csv", "EDR_c_20260101_0000.csv", "edr_c_20260101_0000.csv\n", "xedr_c_20260101_0000.csv"]
    files = spark.createDataFrame([(n,) for n in names * 2], "source_file string")
    at = lambda minutes: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)
    assert_same_rows(records.delivery_gaps(files), [("a", at(15), at(45), 3), ("b_b", at(0), at(15), 2), ("b_b", at(45), at(60), 2)])
    assert records.delivery_gaps(files.limit(0)).count() == 0


def test_registered_gateway_files(spark, tmp_path):
    """Gateway documents made up for the test."""
    (tmp_path / "f").mkdir()
    first = '<config><ggsn name=" A "><rule><condition value="1"/><condition><value> 2 </value></condition></rule><rule/><rule><condition value="1"/></rule></ggsn><ggsn name="B"/></config>'
    (tmp_path / "f" / "a.xml").write_text(first)
    (tmp_path / "f" / "b.xml").write_text('<?xml version="1.0"?>\n<config>\n<ggsn name="B">\n<rule>\n</rule>\n</ggsn>\n</config>\n')
    for _ in range(2):
        table = register_gateway_files(spark, "lying_gateways", f"{tmp_path}/f")
        assert sorted((r.ggsn_name, [c.value for c in r.ggsn_ip]) for r in table.collect()) == [(" A ", ["1", " 2 ", "1"]), ("B", []), ("B", [])]
    (tmp_path / "f" / "c.xml").write_text('<config><ggsn name="C"/></config>')
    spark.catalog.refreshTable("lying_gateways_elements")
    assert spark.table("lying_gateways").count() == 4
    spark.sql("DROP VIEW lying_gateways")
    spark.sql("DROP TABLE lying_gateways_elements")
    assert len(list((tmp_path / "f").glob("*.xml"))) == 3


def test_handovers_collapse_small_parts(recs, lookup):
    assert deals_rows_out_first(movements.gateway_handovers(recs, lookup))
