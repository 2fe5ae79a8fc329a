"""Pseudonymized records against Python's own HMAC, on records made up for the test."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from edrflow.functions.columns import USAGE_FIELDS
from edrflow.plans.sharing import SHARED_COLUMNS, pseudonymized

URLS = {
    None: None,
    "": "",
    "http://guest@a.test/x@y?u=1@2": "http://a.test/x@y",
    "http://a:b@c@d.test": "http://d.test",
    "http://a.test/b://u@c/d": "http://a.test/b://u@c/d",
    "a@b.test/x": "a@b.test/x",
    "#http://a@b": "",
    "a?://b@c": "a",
    "x\ny://u@h\n/p#": "x\ny://h\n/p",
}


@pytest.mark.parametrize("secret", [b"made up", b"k" * 64, b"long " * 40])
def test_equals_hmac(spark, secret):
    names = [None, "", "001", "001", " 001", "é", "P", "p", "001"]
    rows = [{f: f"{f}{i}" for f in USAGE_FIELDS} | {"radius_user_name": n, "http_url": u} for i, (n, u) in enumerate(zip(names, URLS))]
    records = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{f} string" for f in USAGE_FIELDS))
    shared = pseudonymized(records, secret)
    assert shared.columns == ["subscriber", *SHARED_COLUMNS]
    want = {n: "p-" + hmac.new(secret, n.encode(), hashlib.sha256).hexdigest() if n else n for n in names}
    for r, original in zip(sorted(shared.collect(), key=lambda r: r.sn_end_time), rows):
        assert r.subscriber == want[original["radius_user_name"]]
        assert tuple(r)[1:] == tuple(URLS[original[c]] if c == "http_url" else original[c] for c in SHARED_COLUMNS)
    plan = shared._jdf.queryExecution().toString()
    assert secret.decode() not in plan and secret.hex() not in plan.lower()
