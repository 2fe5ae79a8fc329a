"""Dropping, appending to, creating once and registering catalog tables."""

from edrflow.operators.graph import connected_components
from edrflow.sources.catalog import ReportStore, external_table


def test_append_after_drop_starts_afresh(spark):
    store = ReportStore(spark, database="append_after_drop")
    for parts in ((), ("hour",)):
        name = f"t{len(parts)}"
        rows = spark.createDataFrame([("07", 1), ("x", 2)], "hour string, n int")
        for _ in range(2):
            store.drop(name)
            store.append(rows, name, parts)
            assert store.append(rows, name, parts).distinct().count() == 2
            assert store.table(name).count() == 4
            assert dict(store.table(name).dtypes)["hour"] == "string"


def test_append_keeps_rows_the_catalog_forgot(spark):
    store = ReportStore(spark, database="append_forgotten")
    rows = spark.createDataFrame([("07", 1)], "hour string, n int").select("n", "hour")
    store.append(rows, "t", ("hour",))
    spark.sql("DROP TABLE append_forgotten.t")
    assert [tuple(r) for r in store.append(rows, "t", ("hour",)).collect()] == [(1, "07"), (1, "07")]


def test_create_once_keeps_first_content(spark):
    store = ReportStore(spark, database="create_once")
    store.create_once(spark.range(2), "t")
    assert store.create_once(spark.range(5), "t").count() == 2


def test_external_table_reads_files_where_they_lie(spark, tmp_path):
    spark.range(3).write.csv(f"{tmp_path}/files")
    for _ in range(2):
        assert external_table(spark, "lying_files", "id long", f"{tmp_path}/files", "csv").count() == 3
    spark.sql("DROP TABLE lying_files")


def test_long_chain_is_one_component(spark):
    nodes = spark.range(150)
    edges = nodes.where("id > 0").selectExpr("id as src", "id - 1 as dst")
    assert connected_components(nodes, edges).select("label").distinct().collect()[0][0] == 0
    assert connected_components(nodes, edges).select("label").distinct().count() == 1
