"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("http_edr", "http_edr_backfill", "ggsn_config")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the input tables registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns: list[str] | None = None) -> None:
    """The DataFrame holds exactly ``expected_rows`` as a multiset (floats to 9 digits)."""
    cols = columns or spark_df.columns
    got = as_bag(tuple(r) for r in spark_df.select(*cols).collect())
    want = as_bag(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )


def assert_matches_sql(spark_df, sql: str, data_dir: str) -> None:
    names, rows = duckdb_rows(sql, data_dir)
    assert sorted(names) == sorted(spark_df.columns), (names, spark_df.columns)
    assert_same_rows(spark_df, rows, names)


def deals_rows_out_first(df) -> bool:
    """True when the plan moves the input's rows by a key before any aggregate collapses them."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    dealt = [n for n, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    return bool(dealt) and "Aggregate" in lines[dealt[0] - 1]
