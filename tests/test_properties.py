"""Laws the reports keep whatever the layout of their input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from edrflow.functions.columns import USAGE_FIELDS
from edrflow.plans import  records
from edrflow.sources.usage import load_usage_records


@pytest.fixture(scope="module")
def recs(spark):
    return load_usage_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd", "http_edr.parquet"))


def test_dedup_copies_add_up_and_files_never_exceed_copies(recs):
    out = records.dedup_usage_records(recs)
    assert out.agg(F.sum("copies")).first()[0] == recs.count()
    assert out.where(F.col("files") > F.col("copies")).count() == 0
    assert out.count() == recs.select(*USAGE_FIELDS).distinct().count()
