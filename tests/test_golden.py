"""A hand-checked case through ingest and the five reports.

The records, addresses and gateway document below are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from edrflow.plans.ingest import ingest_usage_records
from edrflow.sources.catalog import ReportStore
from edrflow.sources.gateways import gateway_lookup

CSV = """#sn-end-time,sn-start-time,radius-user-name,transaction-uplink-bytes,transaction-downlink-bytes,http-url,http-content type,http-reply code,ggsn-ip
2024-01-01 07:05:09,2024-01-01 07:05:01,u1,10,90,http://a.example/x,text/html,200,192.0.2.1
2024-01-01 07:05:09,2024-01-01 07:05:02,u1,20,80,http://a.example/y,text/css,404,192.0.2.1
2024-01-01 07:05:09,2024-01-01 07:05:03,u1,30,170,http://a.example/z,image/png,200,192.0.2.2
2024-01-02 07:05:09,2024-01-02 07:05:04,u2,60,40,http://a.example/j,application/json,500,192.0.2.3
2024-01-02 07:06:09,2024-01-02 07:06:00,u2,0,0,http://b.example/,application/json,200,192.0.2.9
2024-01-01 08:00:09,2024-01-01 08:00:00,u3,n/a,50,http://c.example/v,video/mp4,206,192.0.2.3
2024-01-01 08:00:09,2024-01-01 08:00:01,,5,5,,,200,
"""

XML = """<config>
  <ggsn name="gw-a">
    <rule><condition value="192.0.2.1"/><condition value="192.0.2.2"/></rule>
    <rule><condition value="192.0.2.2"/></rule>
  </ggsn>
  <ggsn name="gw-b"><rule><condition><value>192.0.2.3</value></condition></rule></ggsn>
  <ggsn name="gw-c"></ggsn>
</config>"""


@pytest.fixture(scope="module")
def staged(spark, scratch):
    folder = os.path.join(scratch, "golden-delivery")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "edr_c000_20240102_0815.csv"), "w") as f:
        f.write(CSV)
    store = ReportStore(spark, root=os.path.join(scratch, "golden-store"), database="golden")
    return ingest_usage_records(spark, folder, store)


@pytest.fixture(scope="module")
def lookup(spark):
    config = spark.createDataFrame([("golden.xml", dt.datetime(2024, 1, 1), XML)], "config_file string, modified_at timestamp_ntz, xml string")
    return gateway_lookup(config)


def test_ingest_keeps_rows_and_nulls(staged):
    assert staged.count() == 7
    last = staged.where("sn_start_time = '2024-01-01 08:00:01'").first()
    assert last["radius_user_name"] is None and last["http_url"] is None and last["hour"] == "08"
    assert staged.columns[-3:] == ["source_file", "hour", "minute"]


def test_lookup_counts_the_repeated_address_twice(lookup):
    assert sorted(tuple(r) for r in lookup.collect()) == [
        ("gw-a", "192.0.2.1"), ("gw-a", "192.0.2.2"), ("gw-a", "192.0.2.2"), ("gw-b", "192.0.2.3"),
    ]
