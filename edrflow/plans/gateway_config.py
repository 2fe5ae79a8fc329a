"""Gateway configuration over time: the current lookup, the history of every
(gateway, address) pair, and groups of gateways that share addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrflow.operators.graph import connected_components
from edrflow.sources.catalog import ReportStore, checkpoint_root
from edrflow.sources.gateways import gateway_elements, gateway_listings, parse_config_documents


def latest_documents(config: DataFrame) -> DataFrame:
    """Per region, the document with the greatest (modified_at, config_file)."""
    parsed = parse_config_documents(config)
    newest = Window.partitionBy("region").orderBy(F.col("modified_at").desc(), F.col("config_file").desc())
    return (
        parsed.withColumn("_pick", F.row_number().over(newest))
        .where(F.col("_pick") == 1)
        .select("config_file", "modified_at", "region")
    )


def region_lookup_rows(config: DataFrame) -> DataFrame:
    """Distinct (ggsn_name, ggsn_ip) pairs of each region's newest document, with the
    document's name, time and region. A document without pairs gives one row that is
    not ``listed``, so that it still replaces the region's earlier rows."""
    latest = latest_documents(config)
    pairs = gateway_listings(config).select("config_file", "ggsn_name", "ggsn_ip", F.lit(True).alias("listed"))
    return latest.join(pairs, "config_file", "left").fillna(False, ["listed"]).distinct()


def current_lookup(table: DataFrame) -> DataFrame:
    """The current lookup from stored region rows: one row per (ggsn_name, ggsn_ip),
    with the greatest document name holding it."""
    return table.where("listed").groupBy("ggsn_name", "ggsn_ip").agg(F.max("config_file").alias("config_file"))


def upsert_latest_lookup(store: ReportStore, table: str, config: DataFrame) -> DataFrame:
    """Bring the stored lookup up to date with ``config`` and return the current lookup.

    The table is partitioned by region. Only regions whose newest incoming
    document is newer than the stored one are rewritten, by dynamic partition
    overwrite; other regions stay untouched, and reprocessing an old document
    changes nothing."""
    incoming = region_lookup_rows(config).select("ggsn_name", "ggsn_ip", "listed", "config_file", "modified_at", "region")
    if store.exists(table) or store.has_files(table):
        stored = store.register(table, ["region"])
        stored_docs = stored.groupBy("region").agg(
            F.max(F.struct("modified_at", "config_file")).alias("_stored")
        )
        newer = incoming.join(stored_docs, "region", "left").where(
            F.col("_stored").isNull()
            | (F.struct("modified_at", "config_file") > F.col("_stored"))
        ).select(*incoming.columns)
        # The comparison read the table being rewritten; a reliable checkpoint
        # ends that dependency before the region partitions are replaced.
        checkpoint_root(store.spark)
        newer = newer.checkpoint()
        (
            newer.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("region")
            .format(store.fmt)
            .save(store.path(table))
        )
        store.spark.catalog.recoverPartitions(store.name(table))
    else:
        store.overwrite(incoming, table, ["region"])
    store.spark.catalog.refreshTable(store.name(table))
    return current_lookup(store.table(table))


def gateway_config_history(config: DataFrame) -> DataFrame:
    """Validity intervals of every (gateway, address) pair across the revisions of
    its region.

    Documents of a region are numbered in (modified_at, config_file) order. A
    pair's documents form runs of consecutive numbers; number minus position
    within the pair is constant along a run (gaps and islands). A run is valid
    from its first document's time to the next document's time, open when it
    reaches the newest document."""
    parsed = parse_config_documents(config)
    seq = Window.partitionBy("region").orderBy("modified_at", "config_file")
    docs = parsed.select(
        "config_file",
        "region",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        F.row_number().over(seq).alias("doc_no"),
        F.lead(F.col("modified_at").cast("timestamp_ntz")).over(seq).alias("next_modified_at"),
    )
    pairs = gateway_listings(config).select("config_file", "ggsn_name", "ggsn_ip").distinct()
    present = docs.join(pairs, "config_file")
    in_pair = Window.partitionBy("region", "ggsn_name", "ggsn_ip").orderBy("doc_no")
    runs = present.withColumn("_run", F.col("doc_no") - F.row_number().over(in_pair))
    return runs.groupBy("region", "ggsn_name", "ggsn_ip", "_run").agg(
        F.min_by("modified_at", "doc_no").alias("valid_from"),
        F.max_by("next_modified_at", "doc_no").alias("valid_to"),
    ).drop("_run")


HISTORY_COLUMNS = ["ggsn_name", "ggsn_ip", "valid_from", "valid_to", "region"]


def continued_history(stored: DataFrame, config: DataFrame) -> DataFrame:
    """The whole history of every region that ``config`` has newer documents for.

    Only documents later than all that the stored history has seen count. An open
    interval goes on when the first of them lists its pair, and else ends there."""
    seen = stored.groupBy("region").agg(F.max(F.greatest("valid_from", F.coalesce("valid_to", "valid_from"))).alias("_seen"))
    docs = parse_config_documents(config).select("config_file", "region", F.col("modified_at").cast("timestamp_ntz").alias("_at"))
    docs = docs.join(seen, "region", "left").where(F.col("_seen").isNull() | (F.col("_at") > F.col("_seen")))
    first = docs.groupBy("region").agg(F.min("_at").alias("_first"))
    added = gateway_config_history(config.join(docs.select("config_file"), "config_file", "left_semi")).join(first, "region")
    before = stored.join(first, "region")
    open_before = before.where("valid_to is null").select(
        F.col("region").alias("_region"), F.col("ggsn_name").alias("_name"), F.col("ggsn_ip").alias("_ip"), F.col("valid_from").alias("_since"), F.col("_first").alias("_end")
    )
    same = (
        (F.col("region") == F.col("_region"))
        & F.col("ggsn_name").eqNullSafe(F.col("_name"))
        & F.col("ggsn_ip").eqNullSafe(F.col("_ip"))
        & (F.col("valid_from") == F.col("_end"))
    )
    current = added.join(open_before, same, "full").select(
        F.coalesce("ggsn_name", "_name").alias("ggsn_name"),
        F.coalesce("ggsn_ip", "_ip").alias("ggsn_ip"),
        F.coalesce("_since", "valid_from").alias("valid_from"),
        F.when(F.col("region").isNull(), F.col("_end")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.coalesce("region", "_region").alias("region"),
    )
    return before.where("valid_to is not null").select(*HISTORY_COLUMNS).unionByName(current)


def merge_config_history(store: ReportStore, table: str, config: DataFrame) -> DataFrame:
    """Keep the history table current as documents arrive, and return it.

    Documents may come one by one or together, in order of time; each closes the open
    intervals of pairs it lacks and opens intervals for its new ones. The table is
    partitioned by region, and only regions with newer documents are rewritten.
    Documents no later than those already merged change nothing."""
    if store.exists(table) or store.has_files(table):
        checkpoint_root(store.spark)
        changed = continued_history(store.register(table, ["region"]), config).select(*HISTORY_COLUMNS).checkpoint()
        (
            changed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("region")
            .format(store.fmt)
            .save(store.path(table))
        )
        store.spark.catalog.recoverPartitions(store.name(table))
    else:
        store.overwrite(gateway_config_history(config).select(*HISTORY_COLUMNS), table, ["region"])
    store.spark.catalog.refreshTable(store.name(table))
    return store.table(table).select("region", "ggsn_name", "ggsn_ip", "valid_from", "valid_to")


def gateway_groups_by_shared_ips(config: DataFrame) -> DataFrame:
    """Group gateway names linked, directly or through others, by a shared address.

    Names are nodes (gateways without rules included); a name is linked to
    each address it lists. The least name of each connected component is the
    group id."""
    names = gateway_elements(config).select(F.col("_name").alias("id")).where(F.col("id").isNotNull())
    listings = gateway_listings(config).where(F.col("ggsn_ip").isNotNull() & F.col("ggsn_name").isNotNull())
    # Address nodes are tagged so they never collide with a gateway name; the
    # tag sorts after every printable character, so a component's least node
    # is always a gateway name.
    tagged_ip = F.concat(F.lit("￿"), F.col("ggsn_ip"))
    edges = listings.select(F.col("ggsn_name").alias("src"), tagged_ip.alias("dst"))
    nodes = names.unionByName(edges.select(F.col("dst").alias("id")))
    labels = connected_components(nodes, edges)
    gateways = labels.where(~F.col("id").startswith("￿"))
    size = Window.partitionBy("label")
    return gateways.select(
        F.col("id").alias("ggsn_name"),
        F.col("label").alias("group_id"),
        F.count(F.lit(1)).over(size).alias("group_size"),
    )
