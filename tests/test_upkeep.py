"""Upkeep of stored tables: nothing is lost or repeated, also when a run is stopped half-way."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edrflow.functions.columns import BUCKETS, USAGE_FIELDS, with_time_buckets
from edrflow.plans.upkeep import age_out_records, compact_table
from edrflow.sources.catalog import ReportStore

COLUMNS = [*USAGE_FIELDS, "source_file"]
STARTS = ["2026-01-01 10:00:01", "2026-01-02 10:00:05", "2026-01-03T10:01:00.5", "2026-01-04 23:59:59", "", None, "1700000000"]


def made_up_records(spark, n=120, source="a"):
    """Records made up for the tests; some start times are blank, missing or not times."""
    rows = []
    for i in range(n):
        row = dict.fromkeys(COLUMNS, None) | {"sn_start_time": STARTS[i % len(STARTS)], "radius_user_name": [None, "", "u7", "u8", "u17"][i % 5]}
        row |= {"transaction_uplink_bytes": str(i), "transaction_downlink_bytes": ["1", "n/a"][i % 3 == 0], "source_file": source}
        row |= {"http_url": f"http://d{i % 4}.test/", "http_content_type": "text/html", "http_reply_code": "200", "ggsn_ip": "10.0.0.1"}
        rows.append(tuple(row.values()))
    return with_time_buckets(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)))


def bag(df, columns=COLUMNS):
    return Counter(map(tuple, df.select(*columns).collect()))


def files_of(path):
    return sorted(glob.glob(f"{path.removeprefix('file:')}/**/*.orc", recursive=True))


@pytest.fixture
def store(spark, request):
    return ReportStore(spark, database=f"upkeep_{abs(hash(request.node.name)) % 10**9}")


def test_compaction_keeps_rows_and_orders_files(spark, store):
    rows = made_up_records(spark)
    for run in range(3):
        store.append(rows.where(F.col("transaction_uplink_bytes").cast("int") % 3 == run), "staged", BUCKETS)
    before = bag(store.table("staged"))
    first = {(r.hour, r.minute): tuple(r)[2:] for r in compact_table(store, "staged", "radius_user_name").collect()}
    assert bag(store.table("staged")) == before == bag(rows)
    assert sum(n for n, _, _ in first.values()) == 120 and all(old > new == 1 for _, old, new in first.values())
    assert (None, None) in first
    files = files_of(store.path("staged"))
    assert len(files) == len(first)
    for file in files:
        names = [r[0] for r in spark.read.orc(file).select("radius_user_name").collect()]
        assert names == sorted(names, key=lambda n: (n is not None, n))
    again = {(r.hour, r.minute): tuple(r)[2:] for r in compact_table(store, "staged", "radius_user_name").collect()}
    assert again == {k: (n, 1, 1) for k, (n, _, _) in first.items()} and bag(store.table("staged")) == before
    assert files == files_of(store.path("staged"))


def test_large_partitions_get_several_files_but_never_more(spark, store):
    rows = made_up_records(spark, 600).withColumns({"hour": F.lit("01"), "minute": F.lit("02")})
    for run in range(4):
        store.append(rows.where(F.col("transaction_uplink_bytes").cast("int") % 4 == run), "staged", BUCKETS)
    (row,) = compact_table(store, "staged", "radius_user_name", file_bytes=1000).collect()
    assert row.files_before == 4 and 1 < row.files_after <= 4 and bag(store.table("staged")) == bag(rows)


@pytest.mark.parametrize("stop_at", ["_finish_moves", "register", "_empty"])
def test_stopped_replacement_leaves_whole_tables(spark, monkeypatch, stop_at):
    name = f"stopped_{stop_at.strip('_')}"
    store = ReportStore(spark, database=name)
    for table in ("one", "two"):
        store.overwrite(spark.range(5), table)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(ReportStore, stop_at, stop)
        with pytest.raises(InterruptedError):
            store.replace_together({t: (store.table(t).where("id > 1"), ()) for t in ("one", "two")})
    # Opening the store again ends what was begun; a stop before the switch would keep the old rows.
    opened = ReportStore(spark, database=name)
    assert [opened.table(t).count() for t in ("one", "two")] == [3, 3]
    assert spark.read.orc(f"{opened.root}/one").count() == 0
    # A session whose catalog has forgotten the tables finds the same rows.
    spark.sql(f"DROP DATABASE {name} CASCADE")
    assert [ReportStore(spark, database=name).table(t).count() for t in ("one", "two")] == [3, 3]


def test_stop_before_the_switch_changes_nothing(spark, store, monkeypatch):
    store.overwrite(spark.range(5), "one")
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_together({"one": (spark.range(2), ()), "two": (broken, ())})
    assert ReportStore(spark, database=store.database).table("one").count() == 5


def test_aging_out_in_runs_equals_one_run(spark, store):
    rows = made_up_records(spark)
    late = F.col("transaction_uplink_bytes").cast("int") % 2 == 1
    for part in (rows.where(~late), rows.where(late)):
        store.append(part, "in_runs", BUCKETS)
        archive = age_out_records(store, "in_runs", "archive_of_runs")
    store.append(rows, "at_once", BUCKETS)
    columns = ["hour_start", "radius_user_name", "records", "uplink", "downlink"]
    at_once = bag(age_out_records(store, "at_once", "archive"), columns)
    assert bag(archive, columns) == at_once == bag(age_out_records(store, "at_once", "archive"), columns)
    # The last two dates and records without a readable start stay.
    old = ("2026-01-01", "2026-01-02")
    kept = Counter({r: n for r, n in bag(rows).items() if not (r[1] or "").startswith(old)})
    assert bag(store.table("in_runs")) == kept == bag(store.table("at_once"))
    assert sum(r[2] for r in at_once) + sum(kept.values()) == 120
