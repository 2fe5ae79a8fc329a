"""Catalog tables: where staged records and reports are written and read back.

A ``ReportStore`` is one catalog database whose tables keep their files under
one root folder (shared storage on a cluster). Tables are registered with an
explicit path, so a rerun in a fresh session overwrites the same folder
instead of failing on a location left by an earlier run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One row per table and move: where the table's files lie since, and where they lay before.
MOVES = "move long, table string, folder string, before string, columns string, partition_by array<string>"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, the default home of report tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming progress.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session names
    none is a folder under the warehouse taken and set for the session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    root = configured or current
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class ReportStore:
    """Reports and staged tables of one database, stored as files under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str = "edr_reports",
        fmt: str = "orc",
    ) -> None:
        self.spark = spark
        self.root = (root or f"{warehouse_root(spark)}/{database}_files").rstrip("/")
        self.database = database
        self.fmt = fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self._finish_moves()

    def name(self, table: str) -> str:
        """Qualified catalog name of a table."""
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        """Folder holding a table's files: its own name, or where ``replace_together`` has put it."""
        return f"{self.root}/{self._moves().get(table, {'folder': table})['folder']}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """Read a catalog table by its qualified name."""
        return self.spark.table(self.name(table))

    def overwrite(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace a table (all partitions) with ``df`` and return the table."""
        writer = laid_out(df, partition_by).write.format(self.fmt).mode("overwrite")
        writer = writer.option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _by_all_cores(self.spark):
            writer.saveAsTable(self.name(table))
        return self.table(table)

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append ``df`` to a table, creating it when absent, and return the table.

        Rows of a table that only the catalog has forgotten are kept; those of a
        dropped table are not."""
        if not self.exists(table) and self.has_rows(table):
            self.register(table, partition_by, df.schema)
        writer = laid_out(df, partition_by).write.format(self.fmt).mode("append" if self.exists(table) else "overwrite")
        writer = writer.option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _by_all_cores(self.spark):
            writer.saveAsTable(self.name(table))
        return self.table(table)

    def drop(self, table: str) -> None:
        """Empty a table and remove it from the catalog, so the next write starts it afresh."""
        self._empty(self.path(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def _empty(self, path: str) -> None:
        if self._holds_rows(path):
            columns = self.spark.read.format(self.fmt).load(path).schema
            self.spark.createDataFrame([], columns).write.format(self.fmt).mode("overwrite").save(path)

    def replace_together(self, tables: dict[str, tuple[DataFrame, Sequence[str]]], ordered: bool = False) -> None:
        """Replace tables, given as (rows, partition columns), so that a stop leaves all old or all new.

        The rows may be read from the tables they replace. They are written to new folders
        beside the old ones; then a single small file, which appears whole or not at all, makes
        all of them current. Whatever a stop leaves undone after that (pointing the catalog
        to the new folders, emptying the old ones) is done when the store is opened again.
        Rows that are ``ordered`` are written as they come, instead of gathered by partition."""
        moves = self._moves()
        number = max((m["move"] for m in moves.values()), default=0) + 1
        rows = []
        for table, (df, partition_by) in tables.items():
            folder = f"{table}-{uuid.uuid4().hex}"
            df = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
            writer = (df if ordered else laid_out(df, partition_by)).write.format(self.fmt)
            with _by_all_cores(self.spark):
                (writer.partitionBy(*partition_by) if partition_by else writer).save(f"{self.root}/{folder}")
            before = moves.get(table, {"folder": table})["folder"]
            rows.append((number, table, folder, before, df.schema.json(), list(partition_by)))
        self.spark.createDataFrame(rows, MOVES).coalesce(1).write.mode("append").parquet(f"{self.root}/_moves")
        self._finish_moves()

    def _moves(self) -> dict[str, dict]:
        """The last move of each table that was ever moved."""
        try:
            moves = self.spark.read.schema(MOVES).parquet(f"{self.root}/_moves")
        except AnalysisException:
            return {}
        last = moves.groupBy("table").agg(F.max_by(F.struct(*moves.columns), "move").alias("last"))
        return {r["table"]: r["last"].asDict() for r in last.collect()}

    def _finish_moves(self) -> None:
        for table, move in self._moves().items():
            path = f"{self.root}/{move['folder']}"
            if self.exists(table):
                about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'")
                if not about.first()["data_type"].rstrip("/").endswith(f"/{move['folder']}"):
                    self.spark.sql(f"DROP TABLE {self.name(table)}")
            if not self.exists(table) and self._holds_files(path):
                self.register(table, move["partition_by"], StructType.fromJson(json.loads(move["columns"])))
            self._empty(f"{self.root}/{move['before']}")

    def register(self, table: str, partition_by: Sequence[str] = (), schema: StructType | None = None) -> DataFrame:
        """Register files already in the table's folder as a catalog table, unless it exists.

        Give the ``schema`` of a partitioned table: folder names alone do not tell text from numbers."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) if schema else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} "
            + (f"({columns}) " if columns else "")
            + f"USING {self.fmt} "
            + (f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if columns and partition_by else "")
            + f"LOCATION '{self.path(table)}'"
        )
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")
        return self.table(table)

    def create_once(self, df: DataFrame, table: str) -> DataFrame:
        """Materialize ``df`` only when the table does not exist yet.

        A later call keeps the first content, even from a fresh session whose
        catalog has forgotten the table: committed files are then registered
        again instead of being rewritten."""
        if not self.exists(table):
            if self.has_files(table):
                self.register(table)
            else:
                self.overwrite(df, table)
        return self.table(table)

    def has_rows(self, table: str) -> bool:
        """True when the table's folder holds rows, registered or not."""
        return self._holds_rows(self.path(table))

    def has_files(self, table: str) -> bool:
        """True when the table's folder holds readable files, registered or not."""
        return self._holds_files(self.path(table))

    def _holds_rows(self, path: str) -> bool:
        return self._holds_files(path) and not self.spark.read.format(self.fmt).load(path).isEmpty()

    def _holds_files(self, path: str) -> bool:
        try:
            self.spark.read.format(self.fmt).load(path).schema
            return True
        except AnalysisException:
            return False


@contextmanager
def _by_all_cores(spark: SparkSession) -> Iterator[None]:
    """Let all cores share the writing of a small table into many folders: there, creating
    the files takes the time, not the rows. Large tables are cut by size either way."""
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "16KB")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def laid_out(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write, so each
    folder is written by few tasks instead of every task writing a small file
    into every folder; adaptive execution splits a folder that is too large."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def external_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str,
    fmt: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Register existing files as a table unless a table of that name exists."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + f"LOCATION '{location}'"
    )
    return spark.table(name)
