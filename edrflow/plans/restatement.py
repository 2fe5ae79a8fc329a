"""Correcting the published leaderboards after a later delivery, and what changed by it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrflow.operators.ranking import top_k_per_group
from edrflow.plans.leaderboards import BASES, REPORT_COLUMNS, subscriber_hour_totals
from edrflow.plans.records import merged_deliveries
from edrflow.sources.catalog import ReportStore, checkpoint_root
from edrflow.sources.usage import ENRICHED_SQL

LEADERBOARD_TABLE = "top_10_customer"


def restated_totals(main: DataFrame, backfill: DataFrame) -> DataFrame:
    """Per subscriber, hour and basis: ``total_before`` from the main records alone, and ``total_after``
    with the backfill records that are not among them, once each. ``published`` tells whether the
    main records have the group at all.

    The main records are summed once and the few new ones added to their sums, so a total
    that no new record touches stays exactly as published."""
    new = merged_deliveries(main, backfill).where("backfill_only")
    summed = [subscriber_hour_totals(records, BASES[:2]).withColumn("_main", F.lit(is_main)) for records, is_main in ((main, True), (new, False))]
    both = summed[0].unionByName(summed[1]).groupBy("radius_user_name", "hour").agg(
        *[F.sum(F.when(F.col("_main"), F.col(b))).alias(f"before_{b}") for b in BASES[:2]],
        *[F.sum(b).alias(f"after_{b}") for b in BASES[:2]],
        F.min("sn_start_time").alias("sn_start_time"),
        F.bool_or("_main").alias("published"),
    )
    both = both.withColumns({f"{side}_tonnage": F.col(f"{side}_upload_bytes") + F.col(f"{side}_download_bytes") for side in ("before", "after")})
    by_basis = F.array(*[F.struct(F.lit(b).alias("basis_of"), F.col(f"before_{b}").alias("total_before"), F.col(f"after_{b}").alias("total_after")) for b in BASES])
    return both.select("radius_user_name", "hour", "sn_start_time", "published", F.inline(by_basis))


def restate_top_subscribers(main: DataFrame, backfill: DataFrame, store: ReportStore, k: int = 10) -> DataFrame:
    """Replace the stored leaderboards by the corrected ones, and return every place that changed:
    ``basis_of``, ``hour``, ``radius_user_name``, and rank and total before and after.

    A place is listed when its subscriber was or is among the top ``k`` (ties kept) and its rank
    or total differs; the side on which it is not among them is NULL."""
    checkpoint_root(store.spark)
    totals = restated_totals(main, backfill).persist(StorageLevel.MEMORY_AND_DISK)
    keys = ["basis_of", "hour", "radius_user_name"]
    before = top_k_per_group(totals.where("published"), keys[:2], "total_before", k)
    after = top_k_per_group(totals, keys[:2], "total_after", k).withColumn("total_bytes", F.col("total_after"))
    store.replace_together({LEADERBOARD_TABLE: (after.select(*REPORT_COLUMNS), ["hour"])})
    places = before.select(*keys, F.lit("before").alias("_side"), "rank", F.col("total_before").alias("total")).unionByName(
        after.select(*keys, F.lit("after").alias("_side"), "rank", F.col("total_after").alias("total"))
    )
    changes = places.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_side") == side, F.col(c))).alias(f"{c}_{side}") for side in ("before", "after") for c in ("rank", "total")]
    ).checkpoint()
    totals.unpersist()
    # Sums of the same numbers in another order differ in their last digits.
    close = F.abs(F.col("total_before") - F.col("total_after")) <= 1e-9 * F.greatest(F.abs("total_before"), F.abs("total_after"))
    same = F.col("rank_before").eqNullSafe(F.col("rank_after")) & F.coalesce(close, F.col("total_before").isNull() & F.col("total_after").isNull())
    return changes.where(~same)


_SHARED = "sn_end_time, sn_start_time, radius_user_name, transaction_uplink_bytes, transaction_downlink_bytes, http_url, http_content_type, http_reply_code, ggsn_ip"

# The changed places as plain SQL over ``http_edr`` and ``http_edr_backfill``: both rankings from scratch.
RESTATEMENT_SQL = f"""WITH late AS (SELECT {_SHARED} FROM http_edr_backfill EXCEPT SELECT {_SHARED} FROM http_edr),
r AS (
  SELECT 0 AS side, {_SHARED} FROM http_edr UNION ALL SELECT 1, {_SHARED} FROM http_edr UNION ALL SELECT 1, {_SHARED} FROM late),
e AS ({ENRICHED_SQL.replace("FROM http_edr", "FROM r")}),
g AS (SELECT side, radius_user_name, hour, sum(uplink) AS upload_bytes, sum(downlink) AS download_bytes FROM e GROUP BY ALL),
m AS (
  SELECT side, radius_user_name, hour, 'upload_bytes' AS basis_of, upload_bytes AS total FROM g
  UNION ALL SELECT side, radius_user_name, hour, 'download_bytes', download_bytes FROM g
  UNION ALL SELECT side, radius_user_name, hour, 'tonnage', upload_bytes + download_bytes FROM g),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY side, basis_of, hour ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank FROM m QUALIFY rank <= 10)
SELECT coalesce(b.basis_of, a.basis_of) AS basis_of, CASE WHEN b.side = 0 THEN b.hour ELSE a.hour END AS hour,
       CASE WHEN b.side = 0 THEN b.radius_user_name ELSE a.radius_user_name END AS radius_user_name,
       b.rank AS rank_before, b.total AS total_before, a.rank AS rank_after, a.total AS total_after
FROM (SELECT * FROM k WHERE side = 0) b FULL JOIN (SELECT * FROM k WHERE side = 1) a
  ON b.basis_of = a.basis_of AND b.hour IS NOT DISTINCT FROM a.hour AND b.radius_user_name IS NOT DISTINCT FROM a.radius_user_name
WHERE b.rank IS DISTINCT FROM a.rank OR (b.total IS NULL) <> (a.total IS NULL)
   OR abs(b.total - a.total) > 1e-9 * greatest(abs(b.total), abs(a.total))"""
