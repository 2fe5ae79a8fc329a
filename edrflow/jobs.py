"""Runnable jobs: each takes a session and the folder holding the input tables
(``http_edr``, ``http_edr_backfill``, ``ggsn_config`` as Parquet) and returns
the job's result as a DataFrame. Jobs that maintain a table write it to the
session's report store first.
"""

from __future__ import annotations

import os
import re
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from edrflow.functions.columns import BUCKETS, hour_bucket, minute_bucket
from edrflow.plans import (
    audience,
    calendar,
    capacity,
    content,
    domains,
    gateways,
    leaderboards,
    models,
    movements,
    records,
    restatement,
    subscribers,
    traffic,
)
from edrflow.plans import gateway_config as gateway_config_plans
from edrflow.sources.catalog import ReportStore
from edrflow.sources.gateways import gateway_listings, gateway_lookup, load_gateway_config
from edrflow.sources.usage import enriched_records, load_usage_records


def usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_usage_records(spark, f"{data_dir.rstrip('/')}/http_edr.parquet")


def backfill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_usage_records(spark, f"{data_dir.rstrip('/')}/http_edr_backfill.parquet")


def gateway_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_gateway_config(spark, f"{data_dir.rstrip('/')}/ggsn_config.parquet")


def report_store(spark: SparkSession, data_dir: str) -> ReportStore:
    """The store jobs write their tables to: one database in the session's warehouse
    per input folder, so tables kept across runs (create-once, upserts, merges)
    only ever see runs over the same input."""
    folder = data_dir.rstrip("/")
    tag = re.sub(r"[^a-z0-9]+", "_", os.path.basename(folder).lower()).strip("_")
    return ReportStore(spark, database=f"edr_reports_{tag}_{crc32(folder.encode()):08x}")


def _stored(store: ReportStore, report: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
    """Write a report by its time buckets and return what is stored, so it is computed once.

    Folders tell no empty bucket from a missing one; the start time carried along does."""
    buckets = {"hour": hour_bucket(), "minute": minute_bucket()}
    stored = store.overwrite(report, table, partition_by)
    return stored.withColumns({c: buckets[c] for c in partition_by}).select(*report.columns)


# Hourly leaderboards ---------------------------------------------------------


def top_subscribers_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.top_subscribers(usage_records(spark, data_dir), "upload_bytes")


def top_subscribers_download(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.top_subscribers(usage_records(spark, data_dir), "download_bytes")


def top_subscribers_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.top_subscribers(usage_records(spark, data_dir), "tonnage")


def top_subscribers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stacked leaderboards, partitioned by hour, after dropping the old table."""
    report = leaderboards.top_subscribers_report(usage_records(spark, data_dir))
    store = report_store(spark, data_dir)
    store.drop("top_10_customer")
    return _stored(store, report, "top_10_customer", ["hour"])


def top_subscribers_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored leaderboards by the backfill and return every place that changed."""
    return restatement.restate_top_subscribers(
        usage_records(spark, data_dir), backfill_records(spark, data_dir), report_store(spark, data_dir)
    )


# Domain traffic and content share --------------------------------------------


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    report = traffic.domain_traffic(usage_records(spark, data_dir))
    return _stored(report_store(spark, data_dir), report, "count_of_hits_per_domain", BUCKETS)


def content_share(spark: SparkSession, data_dir: str) -> DataFrame:
    report = traffic.content_share(usage_records(spark, data_dir))
    return _stored(report_store(spark, data_dir), report, "content_share", BUCKETS)


def attribute_traffic_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.attribute_traffic_by_server(usage_records(spark, data_dir))


# Content rankings ------------------------------------------------------------


def top_content_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.top_content_hits(usage_records(spark, data_dir))


def top_content_download(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.top_content_download(usage_records(spark, data_dir))


def top_content_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.top_content_upload(usage_records(spark, data_dir))


def subscriber_content_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    report = content.subscriber_content_profile(usage_records(spark, data_dir))
    return report_store(spark, data_dir).overwrite(report, "subscriber_content_profile")


# Gateways --------------------------------------------------------------------


def gateway_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every configuration document and write the lookup table."""
    lookup = gateway_lookup(gateway_config(spark, data_dir))
    return report_store(spark, data_dir).overwrite(lookup, "ggsn_lookup")


def gateway_lookup_create_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lookup only when absent; a later run keeps the first content."""
    lookup = gateway_lookup(gateway_config(spark, data_dir))
    return report_store(spark, data_dir).create_once(lookup, "ggsn_lookup_first")


def gateway_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    report = gateways.gateway_tonnage(
        usage_records(spark, data_dir), gateway_lookup(gateway_config(spark, data_dir))
    )
    return report_store(spark, data_dir).overwrite(report, "tonnage_per_ggsn_name")


def records_with_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.records_with_gateway(
        usage_records(spark, data_dir), gateway_lookup(gateway_config(spark, data_dir))
    )


# Record preparation ----------------------------------------------------------


def enrich_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_records(usage_records(spark, data_dir))


# Calendar reports ------------------------------------------------------------


def hourly_tonnage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.hourly_tonnage_by_date(usage_records(spark, data_dir))


def domain_traffic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.domain_traffic_by_date(usage_records(spark, data_dir))


def top_domains_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.top_domains_per_hour(usage_records(spark, data_dir))


def charging_action_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.charging_action_usage(usage_records(spark, data_dir))


def new_subscribers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.new_subscribers_per_day(usage_records(spark, data_dir))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.subscriber_retention(usage_records(spark, data_dir))


# Subscriber reports ----------------------------------------------------------


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriber_daily_usage(usage_records(spark, data_dir))


def subscriber_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriber_activity_span(usage_records(spark, data_dir))


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriber_sessions(usage_records(spark, data_dir))


def subscriber_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriber_top_domains(usage_records(spark, data_dir))


def subscriber_content_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriber_content_mix(usage_records(spark, data_dir))


def subscriber_tonnage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriber_tonnage_percentiles(usage_records(spark, data_dir))


def tonnage_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.tonnage_spike_alerts(usage_records(spark, data_dir))


def allowance_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.allowance_reached(usage_records(spark, data_dir))


# Domain and class reports ----------------------------------------------------


def distinct_subscribers_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.distinct_subscribers_per_domain(usage_records(spark, data_dir))


def domain_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.domain_error_rates(usage_records(spark, data_dir))


def content_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.content_class_pivot(usage_records(spark, data_dir))


def peak_hour_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.peak_hour_per_domain(usage_records(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return domains.response_size_percentiles(usage_records(spark, data_dir))


# Record hygiene --------------------------------------------------------------


def dedup_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dedup_usage_records(usage_records(spark, data_dir))


def validate_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and the quarantine table; return the quarantine."""
    _, quarantine = records.write_validated(usage_records(spark, data_dir), report_store(spark, data_dir))
    return quarantine.select(*records.CHECKED_COLUMNS, "problems")


def quality_report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.quality_report_per_file(usage_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.late_records(usage_records(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.delivery_gaps(usage_records(spark, data_dir))


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both feeds' distinct records into the merged record table, and return
    every distinct record with its deliveries and whether only the backfill has it."""
    main, backfill = usage_records(spark, data_dir), backfill_records(spark, data_dir)
    store = report_store(spark, data_dir)
    records.upsert_records(store, "merged_records", main)
    records.upsert_records(store, "merged_records", backfill)
    return records.merged_deliveries(main, backfill)


# Gateway reports -------------------------------------------------------------


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateway_lookup(gateway_config(spark, data_dir))


def gateway_hourly_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.gateway_hourly_tonnage(usage_records(spark, data_dir), _lookup(spark, data_dir))


def unmatched_gateway_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.unmatched_gateway_ips(usage_records(spark, data_dir), _lookup(spark, data_dir))


def traffic_rollup_gateway_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.traffic_rollup_gateway_hour(usage_records(spark, data_dir), _lookup(spark, data_dir))


def top_subscribers_per_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.top_subscribers_per_gateway(usage_records(spark, data_dir), _lookup(spark, data_dir))


def gateway_concurrency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.gateway_concurrency_per_minute(usage_records(spark, data_dir), _lookup(spark, data_dir))


def busy_minute_per_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.busy_minute_per_gateway(usage_records(spark, data_dir), _lookup(spark, data_dir))


def gateway_rate_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.gateway_rate_p95(usage_records(spark, data_dir), _lookup(spark, data_dir))


def gateway_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.gateway_handovers(usage_records(spark, data_dir), _lookup(spark, data_dir))


def cloned_sim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.cloned_sim_alerts(usage_records(spark, data_dir), _lookup(spark, data_dir))


def gateway_ip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.gateway_ip_conflicts(gateway_listings(gateway_config(spark, data_dir)))


def gateway_tonnage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateways.gateway_tonnage_as_of(usage_records(spark, data_dir), gateway_config(spark, data_dir))


def gateway_dimension_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the region-partitioned current lookup and return it."""
    return gateway_config_plans.upsert_latest_lookup(
        report_store(spark, data_dir), "ggsn_lookup_latest", gateway_config(spark, data_dir)
    )


def gateway_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the documents into the region-partitioned history table and return it."""
    return gateway_config_plans.merge_config_history(
        report_store(spark, data_dir), "ggsn_config_history", gateway_config(spark, data_dir)
    )


def gateway_groups_by_shared_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateway_config_plans.gateway_groups_by_shared_ips(gateway_config(spark, data_dir))


# Audience analytics ----------------------------------------------------------


def approx_distinct_subscribers_per_domain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.approx_distinct_subscribers_per_domain_hour(usage_records(spark, data_dir))


def approx_downlink_percentiles_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.approx_downlink_percentiles_per_class(usage_records(spark, data_dir))


def approx_heavy_hitter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.approx_heavy_hitter_domains(usage_records(spark, data_dir))


def similar_domain_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.similar_domain_audiences(usage_records(spark, data_dir))


def domain_audience_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.domain_audience_rank(usage_records(spark, data_dir))


# Learned reports -------------------------------------------------------------


def subscriber_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.subscriber_clustering(usage_records(spark, data_dir))


def gateway_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.gateway_traffic_forecast(usage_records(spark, data_dir), _lookup(spark, data_dir))


def content_class_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.content_class_from_url(usage_records(spark, data_dir))


def predict_returning_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predict_returning_subscribers(usage_records(spark, data_dir))
