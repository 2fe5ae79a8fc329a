"""Gateway reports against a lookup built with Python's own XML parser."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from edrflow.plans import gateway_config
from edrflow.sources.catalog import ReportStore
from edrflow.sources.gateways import gateway_lookup, load_gateway_config
from edrflow.sources.usage import  load_usage_records
from tests.support import assert_same_rows


def listings(data_dir):
    """(config_file, modified_at, region, ggsn_name, ggsn_ip) per <condition>."""
    docs = pd.read_parquet(f"{data_dir}/ggsn_config.parquet")
    out = []
    for _, d in docs.iterrows():
        root = ET.fromstring(d["xml"].encode())
        for g in root.findall("ggsn"):
            for rule in g.findall("rule"):
                for c in rule.findall("condition"):
                    ip = c.get("value")
                    if ip is None:
                        v = c.find("value")
                        ip = None if v is None else (v.text or "")
                    out.append((d["config_file"], d["modified_at"], root.get("region"), g.get("name"), ip))
    return pd.DataFrame(out, columns=["config_file", "modified_at", "region", "ggsn_name", "ggsn_ip"])


def duck(sql, data_dir, lookup):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW http_edr AS SELECT * FROM read_parquet('{data_dir}/http_edr.parquet')")
    con.register("lookup", lookup)
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return (
        load_usage_records(spark, f"{data_dir}/http_edr.parquet"),
        load_gateway_config(spark, f"{data_dir}/ggsn_config.parquet"),
        listings(data_dir),
    )


def test_lookup_has_one_row_per_condition(inputs):
    _, config, ref = inputs
    got = Counter(tuple(r) for r in gateway_lookup(config).collect())
    assert got == Counter(zip(ref["ggsn_name"], ref["ggsn_ip"]))


def test_latest_lookup_and_history(inputs, spark, scratch):
    _, config, ref = inputs
    latest_docs = set(ref.sort_values(["modified_at", "config_file"]).drop_duplicates("region", keep="last")["config_file"])
    kept = ref[ref["config_file"].isin(latest_docs)]
    want = Counter(kept.groupby(["ggsn_name", "ggsn_ip"])["config_file"].max().reset_index().itertuples(index=False, name=None))
    store = ReportStore(spark, root=f"{scratch}/latest-{len(ref)}", database=f"latest_{len(ref)}")
    got = gateway_config.upsert_latest_lookup(store, "lookup", config)
    assert Counter(tuple(r) for r in got.select("ggsn_name", "ggsn_ip", "config_file").collect()) == want
    # Reprocessing the same (or older) documents changes nothing.
    again = gateway_config.upsert_latest_lookup(store, "lookup", config)
    assert Counter(tuple(r) for r in again.select("ggsn_name", "ggsn_ip", "config_file").collect()) == want
    # History: a pair is valid from the first document of a run to the next document lacking it.
    rows = []
    for region, g in ref.groupby("region"):
        docs = g[["config_file", "modified_at"]].drop_duplicates().sort_values(["modified_at", "config_file"]).values.tolist()
        pairs = set(zip(g["ggsn_name"], g["ggsn_ip"]))
        for pair in pairs:
            present = [pair in set(zip(g[g["config_file"] == f]["ggsn_name"], g[g["config_file"] == f]["ggsn_ip"])) for f, _ in docs]
            i = 0
            while i < len(docs):
                if present[i]:
                    j = i
                    while j + 1 < len(docs) and present[j + 1]:
                        j += 1
                    rows.append((region, *pair, docs[i][1], docs[j + 1][1] if j + 1 < len(docs) else None))
                    i = j + 1
                else:
                    i += 1
    cols = ["region", "ggsn_name", "ggsn_ip", "valid_from", "valid_to"]
    assert_same_rows(gateway_config.gateway_config_history(config), rows, cols)
    # Merging: one document after the other, then all again.
    hist_store = ReportStore(spark, root=f"{scratch}/history-{len(ref)}", database=f"history_{len(ref)}")
    for r in config.select("config_file", "modified_at").distinct().orderBy("modified_at", "config_file").collect():
        gateway_config.merge_config_history(hist_store, "history", config.where(F.col("config_file") == r["config_file"]))
    merged = gateway_config.merge_config_history(hist_store, "history", config)
    assert_same_rows(merged, rows, cols)


def test_newer_document_without_addresses_clears_its_region(spark, scratch):
    """Made-up documents: region a loses its only address, region b keeps its own."""

    def document(region, revision, rules):
        xml = f'<config region="{region}" revision="{revision}"><ggsn name="G-{region}">{rules}</ggsn></config>'
        row = (f"ggsn_{region}_r{revision}.xml", f"2024-01-0{revision} 00:00:00", xml)
        return spark.createDataFrame([row], "config_file string, at string, xml string").select(
            "config_file", F.col("at").cast("timestamp").alias("modified_at"), "xml"
        )

    rule = '<rule><condition value="10.0.0.1"/></rule>'
    first = document("a", 1, rule).union(document("b", 1, rule))
    store = ReportStore(spark, root=f"{scratch}/cleared", database="cleared")
    assert gateway_config.upsert_latest_lookup(store, "lookup", first).count() == 2
    gateway_config.merge_config_history(store, "history", first)
    assert [r.ggsn_name for r in gateway_config.upsert_latest_lookup(store, "lookup", document("a", 2, "")).collect()] == ["G-b"]
    history = gateway_config.merge_config_history(store, "history", document("a", 2, ""))
    assert {r.region: r.valid_to and r.valid_to.day for r in history.collect()} == {"a": 2, "b": None}
