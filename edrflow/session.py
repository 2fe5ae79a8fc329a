"""A session configured for the usage-record jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are planned around. Adaptive execution re-plans joins at
# run time, coalesces small shuffle partitions and splits skewed ones; a few
# gateways and one monitoring subscriber carry a large share of all records.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "edrflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ``JOB_SETTINGS`` applied.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` so one partition of the largest shuffle fits in
    executor memory; adaptive execution coalesces what turns out smaller."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
