"""Record hygiene: repeated records, field checks, per-file quality, late
deliveries and merging the backfill feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrflow.functions.checks import FIELD_CHECK_CODES, FIELD_CHECKS_SQL, field_checks, problems
from edrflow.functions.columns import EVENT_TIME_SQL, NUM_SQL, SHARED_FIELDS, USAGE_FIELDS, parse_event_time
from edrflow.sources.catalog import ReportStore

# Delivery slot stamp inside a file name: edr_<collector>_<YYYYMMDD>_<HHMM>.csv
DELIVERY_STAMP = r"_([0-9]{8})_([0-9]{4})\.csv$"

# A collector's file in full, and the minutes between its deliveries.
COLLECTOR_FILE = r"(?s)\Aedr_(.+)_[0-9]{8}_[0-9]{4}\.csv\z"
SLOT_MINUTES = 15

CHECKED_COLUMNS = ["source_file", *USAGE_FIELDS[:9]]


def dedup_usage_records(records: DataFrame) -> DataFrame:
    """One row per distinct record (every field but source_file, NULL equal to
    NULL) with its number of copies and of distinct files carrying it."""
    return records.groupBy(*USAGE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")
    )


def checked_records(records: DataFrame) -> DataFrame:
    """Records with ``problems``: the codes of the field checks they fail, in order."""
    return records.select("*", problems().alias("problems"))


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records failing at least one check, with their problems; repeats each kept."""
    return checked_records(records).where(F.size("problems") > 0).select(*CHECKED_COLUMNS, "problems")


def write_validated(
    records: DataFrame, store: ReportStore, clean: str = "usage_clean", quarantine: str = "usage_quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Write whole records that pass every check to the clean table and the others, with
    their problems, to the quarantine table. Returns (clean, quarantine)."""
    checked = checked_records(records)
    passed = checked.where(F.size("problems") == 0).drop("problems")
    return store.overwrite(passed, clean), store.overwrite(checked.where(F.size("problems") > 0), quarantine)


def quality_report_per_file(records: DataFrame) -> DataFrame:
    """Per source file: rows, rows passing every check, failures per check, and
    rows repeating an earlier row of the same file.

    Rows are first collapsed to distinct (file, record) pairs with their
    multiplicity, so the checks run once per distinct row and the repeat
    count falls out of the same aggregate. Rows rarely repeat, so they are dealt
    out first: a task collapses one small part, not all it has read."""
    keys = ["source_file", *USAGE_FIELDS]
    distinct_rows = records.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    checks = field_checks()
    failed_any = reduce(lambda a, b: a | b, [failed for _, failed in checks])
    aggs: list[Column] = [
        F.sum("_n").alias("rows"),
        F.sum(F.when(~failed_any, F.col("_n")).otherwise(0)).alias("valid_rows"),
    ]
    aggs += [F.sum(F.when(failed, F.col("_n")).otherwise(0)).alias(code) for code, failed in checks]
    aggs.append((F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"))
    return distinct_rows.groupBy("source_file").agg(*aggs)


def delivery_slot(source_file: Column | str = "source_file") -> Column:
    """The 15-minute delivery slot stamped in the file name, as a zoneless time."""
    name = F.col(source_file) if isinstance(source_file, str) else source_file
    date, time = F.regexp_extract(name, DELIVERY_STAMP, 1), F.regexp_extract(name, DELIVERY_STAMP, 2)
    parts = [date.substr(1, 4), date.substr(5, 2), date.substr(7, 2)]
    text = F.concat(F.concat_ws("-", *parts), F.lit(" "), time.substr(1, 2), F.lit(":"), time.substr(3, 2), F.lit(":00"))
    return F.when(name.rlike(DELIVERY_STAMP), text.try_cast("timestamp_ntz"))


def late_records(records: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Records delivered more than ``max_seconds`` after they started."""
    timed = records.select(
        "source_file",
        "radius_user_name",
        "sn_start_time",
        delivery_slot().alias("delivery_slot"),
        parse_event_time("sn_start_time").alias("_start"),
    ).where(F.col("_start").isNotNull())
    lateness = F.timestamp_diff("SECOND", F.col("_start"), F.col("delivery_slot"))
    return (
        timed.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > max_seconds)
        .drop("_start")
    )


def delivery_gaps(records: DataFrame) -> DataFrame:
    """Per collector, each unbroken run of delivery slots without a file: ``first_missing``,
    ``last_missing`` and ``missing_slots``.

    Every collector is expected in each slot from the earliest to the latest slot seen of any.
    Gaps lie between neighbouring deliveries, so no grid of all slots is built. File names
    other than ``edr_<collector>_<YYYYMMDD>_<HHMM>.csv`` with a real date and time are skipped."""
    files = records.select("source_file").distinct()
    stamp, epoch = delivery_slot(), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("MINUTE", epoch, stamp) / SLOT_MINUTES)
    named = files.where(F.col("source_file").rlike(COLLECTOR_FILE) & stamp.isNotNull())
    delivered = named.select(F.regexp_extract("source_file", COLLECTOR_FILE, 1).alias("collector"), slot.alias("_slot")).distinct()
    # A delivery just outside the span on either side turns missing ends into ordinary gaps.
    ends = F.array(delivered.agg(F.min("_slot") - 1).scalar(), delivered.agg(F.max("_slot") + 1).scalar())
    known = delivered.unionByName(delivered.select("collector").distinct().select("collector", F.explode(ends).alias("_slot")))
    before = F.lag("_slot").over(Window.partitionBy("collector").orderBy("_slot"))
    gaps = known.withColumn("_before", before).where(F.col("_slot") - F.col("_before") > 1)
    time = lambda slot: epoch + F.make_dt_interval(mins=(slot * SLOT_MINUTES).cast("int"))
    return gaps.select(
        "collector",
        time(F.col("_before") + 1).alias("first_missing"),
        time(F.col("_slot") - 1).alias("last_missing"),
        (F.col("_slot") - F.col("_before") - 1).alias("missing_slots"),
    )


def merged_deliveries(main: DataFrame, backfill: DataFrame) -> DataFrame:
    """One row per distinct nine-field record of either feed, with the number of
    rows carrying it in both feeds and whether only the backfill has it."""
    both = main.select(*SHARED_FIELDS, F.lit(True).alias("_main")).unionByName(
        backfill.select(*SHARED_FIELDS, F.lit(False).alias("_main"))
    )
    return both.groupBy(*SHARED_FIELDS).agg(
        F.count(F.lit(1)).alias("deliveries"), (~F.bool_or("_main")).alias("backfill_only")
    )


def null_safe_key(left: DataFrame, right: DataFrame, fields: list[str]) -> Column:
    """Join condition: every field equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[f].eqNullSafe(right[f]) for f in fields])


def upsert_records(store: ReportStore, table: str, incoming: DataFrame, fields: list[str] = SHARED_FIELDS) -> DataFrame:
    """Insert the distinct records of ``incoming`` that ``table`` lacks; a rerun adds nothing.

    Keyed on ``fields`` with NULL equal to NULL. Without a table format that
    merges in place, the upsert is an anti-join against the current table
    followed by an append of only the new records."""
    fresh = incoming.select(*fields).distinct()
    if store.exists(table) or store.has_files(table):
        current = store.register(table)
        fresh = fresh.join(current, null_safe_key(fresh, current, fields), "left_anti")
    return store.append(fresh, table)


_FIELDS_SQL = ", ".join(USAGE_FIELDS)

DEDUP_USAGE_RECORDS_SQL = f"""SELECT {_FIELDS_SQL}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM http_edr GROUP BY {_FIELDS_SQL}"""

LATE_RECORDS_SQL = f"""WITH t AS (
  SELECT source_file, radius_user_name, sn_start_time,
         {EVENT_TIME_SQL.format(x="sn_start_time")} AS s,
         CASE WHEN regexp_matches(source_file, '_[0-9]{{8}}_[0-9]{{4}}\\.csv$')
              THEN strptime(regexp_extract(source_file, '_([0-9]{{8}}_[0-9]{{4}})\\.csv$', 1), '%Y%m%d_%H%M') END AS delivery_slot
  FROM http_edr)
SELECT source_file, radius_user_name, sn_start_time, delivery_slot,
       CAST(trunc((epoch_us(delivery_slot) - epoch_us(s)) / 1000000) AS BIGINT) AS lateness_seconds
FROM t WHERE s IS NOT NULL AND trunc((epoch_us(delivery_slot) - epoch_us(s)) / 1000000) > 3600"""

# Missing deliveries as plain SQL, from the full grid of collectors and slots.
DELIVERY_GAPS_SQL = """WITH f AS (
  SELECT DISTINCT regexp_extract(source_file, '^edr_(.+)_[0-9]{8}_[0-9]{4}\\.csv$', 1) AS collector,
         time_bucket(INTERVAL 15 MINUTE, try_strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{4})\\.csv$', 1), '%Y%m%d_%H%M')) AS slot
  FROM http_edr WHERE regexp_matches(source_file, '^edr_(.+)_[0-9]{8}_[0-9]{4}\\.csv$')),
d AS (SELECT * FROM f WHERE slot IS NOT NULL),
g AS (SELECT unnest(generate_series((SELECT min(slot) FROM d), (SELECT max(slot) FROM d), INTERVAL 15 MINUTE)) AS slot),
m AS (SELECT collector, slot FROM (SELECT DISTINCT collector FROM d), g EXCEPT SELECT collector, slot FROM d),
n AS (SELECT *, slot - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY collector ORDER BY slot) AS run FROM m)
SELECT collector, min(slot) AS first_missing, max(slot) AS last_missing, count(*) AS missing_slots FROM n GROUP BY collector, run"""

MERGE_BACKFILL_SQL = f"""WITH b AS (
  SELECT {", ".join(SHARED_FIELDS)}, true AS main FROM http_edr
  UNION ALL SELECT {", ".join(SHARED_FIELDS)}, false FROM http_edr_backfill)
SELECT {", ".join(SHARED_FIELDS)}, count(*) AS deliveries, NOT bool_or(main) AS backfill_only
FROM b GROUP BY {", ".join(SHARED_FIELDS)}"""

_CHECKS = [
    (code, cond.format(
        start=EVENT_TIME_SQL.format(x="sn_start_time"),
        up=NUM_SQL.format(x="transaction_uplink_bytes"),
        down=NUM_SQL.format(x="transaction_downlink_bytes"),
    ))
    for code, cond in FIELD_CHECKS_SQL
]

VALIDATE_USAGE_RECORDS_SQL = f"""WITH c AS (
  SELECT {", ".join(CHECKED_COLUMNS)},
         list_filter([{", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in _CHECKS)}], lambda x: x IS NOT NULL) AS problems
  FROM http_edr)
SELECT * FROM c WHERE len(problems) > 0"""

QUALITY_REPORT_PER_FILE_SQL = f"""SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE NOT ({" OR ".join(f"({cond})" for _, cond in _CHECKS)})) AS valid_rows,
  {", ".join(f"count(*) FILTER (WHERE {cond}) AS {code}" for code, cond in _CHECKS)},
  count(*) - count(DISTINCT ({", ".join(USAGE_FIELDS)})) AS repeated_rows
FROM http_edr GROUP BY source_file"""
