"""Delivered CSV files whose headers differ. The files are made up for the test."""

from __future__ import annotations

import pytest

from edrflow.functions.columns import USAGE_FIELDS
from edrflow.plans.ingest import stage_by_name
from edrflow.sources.catalog import ReportStore
from edrflow.sources.layouts import read_by_name
from edrflow.sources.usage import csv_scan

MAIN = [f.replace("_", "-") for f in USAGE_FIELDS]
MAIN[0] = "#" + MAIN[0]


def deliver(folder, name, header, rows):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(",".join(cells) for cells in [header, *rows]) + "\n")


def row(n, fields=USAGE_FIELDS):
    values = {f: f"{f}{n}" for f in USAGE_FIELDS} | {"sn_start_time": f"2026-01-01 1{n}:05:00", "http_url": '"http://a.test/x,sn_start_time"'}
    values |= {"http_content_type": '""', "ggsn_ip": "\\N"}
    return [values[f] for f in fields]


def test_values_follow_the_names_of_their_own_file(spark, tmp_path):
    shuffled = [*USAGE_FIELDS[5:], *USAGE_FIELDS[:5]]
    few = USAGE_FIELDS[8::-1]
    deliver(tmp_path / "main", "a.csv", MAIN, [row(1), row(1)])
    deliver(tmp_path / "main", "b.csv", [f'"{f.replace("_", " ")}"' for f in shuffled], [row(2, shuffled)])
    deliver(tmp_path / "late", "c.csv", ["extra column", *few], [["x", *row(3, few)]])
    deliver(tmp_path / "late", "empty.csv", MAIN, [])
    store = ReportStore(spark, database="mixed_layouts")
    found = stage_by_name(spark, [f"{tmp_path}/main", f"{tmp_path}/late"], store)
    assert found.columns == [*USAGE_FIELDS, "source_file", "hour", "minute"]
    want = []
    for n, name in ((1, "a.csv"), (1, "a.csv"), (2, "b.csv"), (3, "c.csv")):
        plain = {f: f"{f}{n}" for f in USAGE_FIELDS} | {"sn_start_time": f"2026-01-01 1{n}:05:00", "http_url": "http://a.test/x,sn_start_time"}
        plain |= {"http_content_type": "", "ggsn_ip": None}
        if n == 3:
            plain |= dict.fromkeys(USAGE_FIELDS[9:])
        want.append((*plain.values(), name, f"1{n}", "05"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_a_file_without_header_stops_the_job(spark, tmp_path):
    deliver(tmp_path / "x", "a.csv", MAIN, [row(1)])
    deliver(tmp_path / "x", "b.csv", ["1", "2"], [["3", "4"]])
    with pytest.raises(Exception, match="no header in"):
        read_by_name(spark, [f"{tmp_path}/x"]).collect()


def test_plain_scan_keeps_text_and_rejects_other_column_orders(spark, tmp_path):
    deliver(tmp_path / "one", "a.csv", MAIN, [row(1)])
    found = csv_scan(spark, f"{tmp_path}/one")
    assert found.columns == MAIN and set(found.dtypes) == {(c, "string") for c in MAIN}
    assert found.first()["http-content-type"] == "" and found.first()["ggsn-ip"] is None
    deliver(tmp_path / "one", "b.csv", MAIN[::-1], [row(2, USAGE_FIELDS[::-1])])
    with pytest.raises(Exception, match="CSV header"):
        csv_scan(spark, f"{tmp_path}/one").collect()
