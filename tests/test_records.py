"""Record hygiene: repeats, field checks, per-file quality, lateness and backfill."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edrflow.functions.checks import FIELD_CHECK_CODES
from edrflow.functions.columns import SHARED_FIELDS, USAGE_FIELDS
from edrflow.plans import records
from edrflow.sources.catalog import ReportStore
from edrflow.sources.usage import CSV_OPTIONS, load_usage_records
from edrflow.streaming.reports import upsert_backfill_stream
from tests.support import assert_matches_sql, deals_rows_out_first, duckdb_rows

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?")
QUAD = re.compile(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}")


def real_time(s):
    import datetime as dt

    m = s is not None and TIME.fullmatch(s)
    if not m:
        return False
    try:
        dt.datetime(*[int(g) for g in m.groups()[:6]])
        return True
    except ValueError:
        return False


def problems(r):
    """The field checks, written out row by row."""
    out = []
    if not real_time(r["sn_start_time"]):
        out.append("bad_start_time")
    if r["radius_user_name"] is None or r["radius_user_name"].strip(" ") == "":
        out.append("missing_subscriber")
    for code, col in (("bad_uplink", "transaction_uplink_bytes"), ("bad_downlink", "transaction_downlink_bytes")):
        if r[col] is None or not NUMBER.fullmatch(r[col].strip(" ")):
            out.append(code)
    if not r["http_url"]:
        out.append("missing_url")
    if r["http_content_type"] is None or r["http_content_type"].strip(" ") == "":
        out.append("missing_content_type")
    if r["http_reply_code"] is None or not re.fullmatch(r"[1-5]\d\d", r["http_reply_code"]):
        out.append("bad_reply_code")
    ip = r["ggsn_ip"]
    if ip is None or not QUAD.fullmatch(ip) or any(int(p) > 255 for p in ip.split(".")):
        out.append("bad_gateway_ip")
    return out


@pytest.fixture(scope="module")
def rows(data_dir):
    import pandas as pd

    df = pd.read_parquet(f"{data_dir}/http_edr.parquet")
    return df.astype(object).where(df.notna(), None).to_dict("records")


@pytest.fixture(scope="module")
def recs(spark, data_dir):
    return load_usage_records(spark, f"{data_dir}/http_edr.parquet")


def test_dedup_counts_copies(recs, data_dir):
    out = records.dedup_usage_records(recs)
    assert_matches_sql(out, records.DEDUP_USAGE_RECORDS_SQL, data_dir)
    assert out.agg({"copies": "sum"}).first()[0] == recs.count()


def test_quarantine_holds_failing_rows_with_reasons(recs, rows, spark, scratch):
    want = Counter(
        (*[r[c] for c in records.CHECKED_COLUMNS], tuple(p)) for r in rows if (p := problems(r))
    )
    got = Counter(
        (*[r[c] for c in records.CHECKED_COLUMNS], tuple(r["problems"]))
        for r in records.quarantined_records(recs).collect()
    )
    assert got == want
    store = ReportStore(spark, root=f"{scratch}/validated-{len(rows)}", database="validated")
    clean, quarantine = records.write_validated(recs, store)
    assert clean.columns == recs.columns
    assert quarantine.columns == [*recs.columns, "problems"]
    assert (clean.count(), quarantine.count()) == (len(rows) - sum(want.values()), sum(want.values()))


def test_quality_report_per_file(recs, rows):
    per_file = {}
    seen = {}
    for r in rows:
        f = per_file.setdefault(r["source_file"], Counter())
        f["rows"] += 1
        p = problems(r)
        f["valid_rows"] += not p
        for code in p:
            f[code] += 1
        key = tuple(r[c] for c in [*USAGE_FIELDS, "source_file"])
        f["repeated_rows"] += key in seen
        seen[key] = True
    cols = ["rows", "valid_rows", *FIELD_CHECK_CODES, "repeated_rows"]
    want = {f: tuple(c[k] for k in cols) for f, c in per_file.items()}
    got = {r["source_file"]: tuple(r[k] for k in cols) for r in records.quality_report_per_file(recs).collect()}
    assert got == want


def test_late_records(recs, data_dir):
    assert_matches_sql(records.late_records(recs), records.LATE_RECORDS_SQL, data_dir)


def test_merge_backfill(spark, recs, data_dir, scratch):
    backfill = load_usage_records(spark, f"{data_dir}/http_edr_backfill.parquet")
    merged = records.merged_deliveries(recs, backfill)
    assert_matches_sql(merged, records.MERGE_BACKFILL_SQL, data_dir)
    n = recs.count()
    store = ReportStore(spark, root=f"{scratch}/merged-{n}", database=f"merged_{n}")
    records.upsert_records(store, "records", recs)
    records.upsert_records(store, "records", backfill)
    table = records.upsert_records(store, "records", backfill)
    _, distinct = duckdb_rows(
        f"SELECT DISTINCT {', '.join(SHARED_FIELDS)} FROM (SELECT {', '.join(SHARED_FIELDS)} FROM http_edr "
        f"UNION ALL SELECT {', '.join(SHARED_FIELDS)} FROM http_edr_backfill)",
        data_dir,
    )
    assert Counter(tuple(r) for r in table.select(*SHARED_FIELDS).collect()) == Counter(distinct)


def test_quarantine_and_quality_equal_their_sql(recs, data_dir):
    assert_matches_sql(records.quarantined_records(recs), records.VALIDATE_USAGE_RECORDS_SQL, data_dir)
    assert_matches_sql(records.quality_report_per_file(recs), records.QUALITY_REPORT_PER_FILE_SQL, data_dir)


def test_odd_texts_stop_nothing(spark):
    """Made-up records: a file name with an impossible date, and values ending in a line break."""
    row = dict.fromkeys(USAGE_FIELDS, "1") | {"sn_start_time": "2024-01-01 00:00:00", "http_reply_code": "200\n", "ggsn_ip": "10.0.0.1\n"}
    rows = [tuple({**row, "source_file": name}.values()) for name in ("edr_a_20240231_0915.csv", "edr_a_20240201_0915.csv")]
    odd = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*USAGE_FIELDS, "source_file"]))
    assert [r.source_file for r in records.late_records(odd).collect()] == ["edr_a_20240201_0915.csv"]
    assert {tuple(r.problems) for r in records.quarantined_records(odd).collect()} == {("bad_reply_code", "bad_gateway_ip")}


def test_streamed_backfill_inserts_only_new_records(spark, scratch):
    """Made-up records whose start times hold no date: blank, missing, epoch seconds."""
    columns = ", ".join(f"{c} string" for c in SHARED_FIELDS)
    rows = [("e", start, *("1" * 7)) for start in ("", None, "1700000000", "2024-01-01 00:00:00")]
    staged = spark.createDataFrame(rows, columns)
    backfill = spark.createDataFrame([*rows, ("new", "", *("1" * 7))], columns)
    backfill.coalesce(1).write.options(**CSV_OPTIONS).csv(f"{scratch}/backfill/files")
    merged = upsert_backfill_stream(spark, staged, f"{scratch}/backfill/files", f"{scratch}/backfill/work")
    assert sorted((r.sn_end_time, r.sn_start_time or repr(r.sn_start_time)) for r in merged.collect()) == sorted(
        [("e", "''"), ("e", "None"), ("e", "1700000000"), ("e", "2024-01-01 00:00:00"), ("new", "''")]
    )


def test_backfill_stream_survives_a_stopped_first_copy(spark, scratch):
    """Made-up records; the first copy of the staged ones is stopped after some files."""
    columns = ", ".join(f"{c} string" for c in SHARED_FIELDS)
    staged = spark.createDataFrame([(str(i), "2024-01-01 00:00:00", *("1" * 7)) for i in range(6)], columns)
    staged.limit(1).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{scratch}/stopped/files")
    staged.limit(1).withColumn("_day", F.lit("2024-01-01")).write.partitionBy("_day").parquet(f"{scratch}/stopped/work/base")
    for _ in range(2):
        assert upsert_backfill_stream(spark, staged, f"{scratch}/stopped/files", f"{scratch}/stopped/work").count() == 6


def test_quality_report_collapses_small_parts(recs):
    assert deals_rows_out_first(records.quality_report_per_file(recs))
