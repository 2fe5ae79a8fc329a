"""Calendar, subscriber and domain reports equal their plain-SQL statements."""

from __future__ import annotations

import pytest

from edrflow.plans import calendar, domains, subscribers
from edrflow.sources.usage import load_usage_records
from tests.support import assert_matches_sql

CASES = {
    "hourly_tonnage_by_date": (calendar.hourly_tonnage_by_date, calendar.HOURLY_TONNAGE_BY_DATE_SQL),
    "domain_traffic_by_date": (calendar.domain_traffic_by_date, calendar.DOMAIN_TRAFFIC_BY_DATE_SQL),
    "top_domains_per_hour": (calendar.top_domains_per_hour, calendar.TOP_DOMAINS_PER_HOUR_SQL),
    "charging_action_usage": (calendar.charging_action_usage, calendar.CHARGING_ACTION_USAGE_SQL),
    "new_subscribers_per_day": (calendar.new_subscribers_per_day, calendar.NEW_SUBSCRIBERS_PER_DAY_SQL),
    "subscriber_retention": (calendar.subscriber_retention, calendar.SUBSCRIBER_RETENTION_SQL),
    "subscriber_daily_usage": (subscribers.subscriber_daily_usage, subscribers.SUBSCRIBER_DAILY_USAGE_SQL),
    "subscriber_activity_span": (subscribers.subscriber_activity_span, subscribers.SUBSCRIBER_ACTIVITY_SPAN_SQL),
    "subscriber_sessions": (subscribers.subscriber_sessions, subscribers.SUBSCRIBER_SESSIONS_SQL),
    "subscriber_top_domains": (subscribers.subscriber_top_domains, subscribers.SUBSCRIBER_TOP_DOMAINS_SQL),
    "subscriber_content_mix": (subscribers.subscriber_content_mix, subscribers.SUBSCRIBER_CONTENT_MIX_SQL),
    "subscriber_tonnage_percentiles": (
        subscribers.subscriber_tonnage_percentiles,
        subscribers.SUBSCRIBER_TONNAGE_PERCENTILES_SQL,
    ),
    "tonnage_spike_alerts": (subscribers.tonnage_spike_alerts, subscribers.TONNAGE_SPIKE_ALERTS_SQL),
    "distinct_subscribers_per_domain": (
        domains.distinct_subscribers_per_domain,
        domains.DISTINCT_SUBSCRIBERS_PER_DOMAIN_SQL,
    ),
    "domain_error_rates": (domains.domain_error_rates, domains.DOMAIN_ERROR_RATES_SQL),
    "content_class_pivot": (domains.content_class_pivot, domains.CONTENT_CLASS_PIVOT_SQL),
    "peak_hour_per_domain": (domains.peak_hour_per_domain, domains.PEAK_HOUR_PER_DOMAIN_SQL),
    "response_size_percentiles": (domains.response_size_percentiles, domains.RESPONSE_SIZE_PERCENTILES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, data_dir, name):
    build, sql = CASES[name]
    records = load_usage_records(spark, f"{data_dir}/http_edr.parquet")
    assert_matches_sql(build(records), sql, data_dir)
