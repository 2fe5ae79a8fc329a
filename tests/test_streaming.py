"""Streams over delivered files: what they store, and how much of it."""

from __future__ import annotations

import os

import pytest

from edrflow.functions.columns import USAGE_FIELDS
from edrflow.streaming import reports
from edrflow.streaming.reports import stage_files


@pytest.fixture
def delivery(tmp_path):
    """Twelve files, each with a record in the same three minutes."""
    folder = tmp_path / "delivered"
    folder.mkdir()
    for n in range(12):
        rows = [[f"2026-02-02 10:0{m}:00" if f == "sn_start_time" else f"{n}" for f in USAGE_FIELDS] for m in range(3)]
        lines = [",".join(r) for r in [USAGE_FIELDS, *rows]]
        (folder / f"edr_c0_20260202_10{n + 15}.csv").write_text("\n".join(lines) + "\n")
    return folder


def stored_files(folder) -> int:
    return sum(name.endswith(".orc") for _, _, names in os.walk(folder) for name in names)


def test_staging_stores_one_file_per_minute_and_batch(spark, delivery, tmp_path):
    staged = stage_files(spark, str(delivery), f"{tmp_path}/staged", f"{tmp_path}/checkpoint")
    assert staged.count() == 36 and staged.select("hour", "minute").distinct().count() == 3
    assert stored_files(tmp_path / "staged") == 3


def test_later_runs_stage_only_new_files_and_few_of_their_own(spark, delivery, tmp_path):
    late = [p.rename(tmp_path / p.name) for p in sorted(delivery.iterdir())[6:]]
    folders = str(delivery), f"{tmp_path}/staged", f"{tmp_path}/checkpoint"
    assert stage_files(spark, *folders).count() == 18
    for path in late:
        path.rename(delivery / path.name)
    assert stage_files(spark, *folders).count() == 36 and stored_files(tmp_path / "staged") == 6


def test_many_small_files_are_staged_together(spark, delivery, tmp_path):
    text = sorted(delivery.iterdir())[0].read_text()
    for n in range(500):
        (delivery / f"edr_c1_20260203_{n:04}.csv").write_text(text)
    assert stage_files(spark, str(delivery), f"{tmp_path}/staged", f"{tmp_path}/checkpoint").count() == 3 * 512
    assert stored_files(tmp_path / "staged") == 3


def sliding_tonnage(spark, folder, work):
    lookup = spark.createDataFrame([("gateway", "1")], "ggsn_name string, ggsn_ip string")
    return reports.sliding_gateway_tonnage(spark, folder, lookup, work)


@pytest.mark.parametrize(
    "job, columns",
    [
        (sliding_tonnage, {"source_file", "start", "ggsn_ip", "uplink", "downlink"}),
        (reports.domain_minute_counts, {"source_file", "start", "domain_url", "uplink", "downlink"}),
        (reports.hourly_top_subscribers_stream, {"source_file", "start", "radius_user_name", "uplink", "downlink"}),
        (reports.subscriber_sessions_stream, {"source_file", "start", "radius_user_name"}),
        (reports.domain_traffic_merge, {"domain_url", "hour", "minute", "no_of_hits", "uplink", "downlink"}),
    ],
)
def test_streams_carry_only_the_columns_they_need(spark, delivery, tmp_path, monkeypatch, job, columns):
    seen, run = [], reports.run_available
    monkeypatch.setattr(reports, "run_available", lambda stream, *others: (seen.append(set(stream.columns)), run(stream, *others)))
    job(spark, str(delivery), str(tmp_path))
    assert seen == [columns]


def test_deduplication_keeps_no_batch_in_memory(spark, delivery, tmp_path, monkeypatch):
    (delivery / "edr_c0_20260202_1100.csv").write_bytes((delivery / "edr_c0_20260202_1020.csv").read_bytes())
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda rows, *level: (kept.append(rows.columns), rows)[1])
    found = reports.dedup_stream(spark, str(delivery), str(tmp_path))
    assert not kept and found.count() == 36 and found.where("source_file like '%1100.csv'").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        reports.dedup_stream,
        reports.domain_traffic_merge,
        reports.domain_minute_counts,
        reports.hourly_top_subscribers_stream,
        reports.subscriber_sessions_stream,
    ],
)
def test_many_small_files_make_one_batch(spark, delivery, tmp_path, job):
    text = sorted(delivery.iterdir())[0].read_text()
    for n in range(500):
        (delivery / f"edr_c1_20260203_{n:04}.csv").write_text(text)
    job(spark, str(delivery), f"{tmp_path}/work")
    assert [name for name in os.listdir(f"{tmp_path}/work/checkpoint/commits") if name.isdigit()] == ["0"]
