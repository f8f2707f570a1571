"""Landing bookkeeping: dated folders, pending and late days, page completeness, row checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.columns import snapshot_date_from_path
from lotpulse.operators import pages as pg
from lotpulse.operators import snapshots as sn
from lotpulse.operators.listings import normalize_listings
from lotpulse.operators.quality import rule_violations
from lotpulse.operators.quality import validate_listings as _validate_listings
from lotpulse.plans import base
from lotpulse.plans.base import LISTINGS_SQL, SNAPSHOT_DATE_SQL
from lotpulse.schemas import STAGE_ENRICHED
from lotpulse.sources.sinks import write_quarantine


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates present in the landed listings, with file and row counts."""
    return sn.list_snapshots(base.landed_listings(spark, root))


def invalid_paths(spark: SparkSession, root: str) -> DataFrame:
    """Landed files outside a valid dated folder."""
    return sn.invalid_paths(base.landed_listings(spark, root))


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The latest and the previous snapshot dates."""
    return sn.latest_snapshots(sn.snapshot_dates(base.landed_listings(spark, root)), 2)


def rank_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates newest first, beside their order by landing time."""
    return sn.rank_snapshots(base.landed_listings(spark, root))


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per stage, landed snapshot dates that are not finished yet."""
    return sn.pending_snapshots(base.landed_listings(spark, root), base.finished_days(spark, root))


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after their date's listings were first processed."""
    return sn.late_files(base.landed_listings(spark, root), base.finished_days(spark, root))


def reprocess_late_days(spark: SparkSession, root: str) -> DataFrame:
    """The listings of every date that received late files, rebuilt from all of its files."""
    landed = base.landed_listings(spark, root)
    affected = sn.late_files(landed, base.finished_days(spark, root)).select("snapshot_date").distinct()
    dated = landed.withColumn("_date", snapshot_date_from_path("source_path"))
    # One row per affected date: a calendar-sized semi-join side.
    rows = dated.join(F.broadcast(affected), dated["_date"] == affected["snapshot_date"], "left_semi").drop("_date")
    return normalize_listings(rows)


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows breaking identity rules, counted per date and rule."""
    return _validate_listings(base.landed_listings(spark, root))


def quarantine(spark: SparkSession, root: str, out_root: str) -> list[str]:
    """Store what cannot be used, with the reason, below ``out_root``; returns the tables' paths.

    ``listings`` holds every landed row that breaks an identity rule, once per rule, and
    ``pages`` the response pages to fetch again. A rerun replaces both.
    """
    rejected = {
        "listings": rule_violations(base.landed_listings(spark, root)),
        "pages": pg.page_errors(base.landed_pages(spark, root)),
    }
    for name, rows in rejected.items():
        write_quarantine(rows, f"{out_root}/{name}")
    return [f"{out_root}/{name}" for name in rejected]


def region_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much overlapping search regions inflate each day's landed records."""
    landed = base.landed_listings(spark, root).withColumn("snapshot_date", snapshot_date_from_path("source_path"))
    landed = landed.where(F.col("snapshot_date").isNotNull())
    raw = landed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("source_path").alias("files")
    )
    per_vin = (
        landed.where(F.col("vin").isNotNull())
        .groupBy("snapshot_date", "vin")
        .agg(F.countDistinct("source_path").alias("n_files"))
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("distinct_vins"),
            F.count(F.when(F.col("n_files") > 1, True)).alias("multi_file_vins"),
        )
    )
    listed = base.listings(spark, root).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("listings"))
    return (
        raw.join(listed, "snapshot_date", "left")
        .join(per_vin, "snapshot_date", "left")
        .select(
            "snapshot_date",
            "raw_rows",
            "files",
            F.coalesce("listings", F.lit(0)).alias("listings"),
            F.coalesce("distinct_vins", F.lit(0)).alias("distinct_vins"),
            F.coalesce("multi_file_vins", F.lit(0)).alias("multi_file_vins"),
        )
    )


def unpack_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing records unpacked from the landed response pages."""
    return pg.unpack_pages(base.landed_pages(spark, root))


def page_errors(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that cannot be used, with the reason."""
    return pg.page_errors(base.landed_pages(spark, root))


def active_regions(spark: SparkSession, root: str) -> DataFrame:
    """The ``region`` of every active search area."""
    return base.search_regions(spark, root).where("active").select("region").distinct()


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Expected response pages that are missing or unusable."""
    return pg.missing_pages(base.landed_pages(spark, root), active_regions(spark, root))


def dealer_fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Dealer codes on not-yet-enriched days that still have no dealer document."""
    listings = base.listings(spark, root)
    done = base.finished_days(spark, root).where(F.col("stage") == STAGE_ENRICHED).select("snapshot_date").distinct()
    pending = listings.where(F.col("dealerCd").isNotNull()).join(done, "snapshot_date", "left_anti")
    files = base.dealer_documents(spark, root).select("file_name").distinct()
    codes = pending.groupBy("dealerCd").agg(
        F.min("snapshot_date").alias("first_date"), F.count(F.lit(1)).alias("listing_rows")
    )
    return codes.join(files, F.concat(codes["dealerCd"], F.lit(".json")) == files["file_name"], "left_anti")


# ---------------------------------------------------------------- reference SQL

_DATED_SQL = f"SELECT *, {SNAPSHOT_DATE_SQL} AS snapshot_date FROM listing_snapshots"

LIST_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, count(DISTINCT source_path) AS files, count(*) AS rows
FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""

INVALID_PATHS_SQL = f"""
SELECT source_path, split_part(source_path, '/', 1) AS folder, count(*) AS rows, max(landed_at) AS landed_at
FROM ({_DATED_SQL}) WHERE snapshot_date IS NULL GROUP BY source_path
"""

LATEST_SNAPSHOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY snapshot_date DESC) AS INTEGER) AS recency, snapshot_date
FROM (SELECT DISTINCT snapshot_date FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL)
QUALIFY recency <= 2
"""

RANK_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, latest_landed_at,
  CAST(row_number() OVER (ORDER BY snapshot_date DESC) AS INTEGER) AS recency,
  CAST(row_number() OVER (ORDER BY latest_landed_at DESC, snapshot_date DESC) AS INTEGER) AS landing_rank
FROM (SELECT snapshot_date, max(landed_at) AS latest_landed_at FROM ({_DATED_SQL})
      WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date)
"""

PENDING_SNAPSHOTS_SQL = f"""
SELECT s.stage, d.snapshot_date
FROM (SELECT DISTINCT snapshot_date FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL) d,
     (VALUES ('listings'), ('enriched')) s(stage)
WHERE NOT EXISTS (SELECT 1 FROM finished_days f WHERE f.stage = s.stage AND f.snapshot_date = d.snapshot_date)
"""

LATE_FILES_SQL = f"""
WITH first_done AS (SELECT snapshot_date, min(finished_at) AS finished_at FROM finished_days
                    WHERE stage = 'listings' GROUP BY snapshot_date),
files AS (SELECT source_path, snapshot_date, max(landed_at) AS landed_at, count(*) AS rows
          FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL GROUP BY ALL)
SELECT f.source_path, f.snapshot_date, f.landed_at, d.finished_at, f.rows
FROM files f JOIN first_done d USING (snapshot_date) WHERE f.landed_at > d.finished_at
"""

REPROCESSED_LATE_DAYS_SQL = f"""
SELECT * FROM ({LISTINGS_SQL}) WHERE snapshot_date IN (SELECT snapshot_date FROM ({LATE_FILES_SQL}))
"""

VALIDATE_LISTINGS_SQL = f"""
SELECT snapshot_date, rule, count(*) AS rows FROM (
  SELECT snapshot_date, 'vin_null' AS rule FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL AND vin IS NULL
  UNION ALL SELECT snapshot_date, 'vin_space' FROM ({_DATED_SQL})
    WHERE snapshot_date IS NOT NULL AND vin <> regexp_replace(vin, '^\\s+|\\s+$', '', 'g')
  UNION ALL SELECT snapshot_date, 'dealer_null' FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL AND dealerCd IS NULL
  UNION ALL SELECT snapshot_date, 'name_null' FROM ({_DATED_SQL})
    WHERE snapshot_date IS NOT NULL AND dealerMarketingName IS NULL
  UNION ALL SELECT snapshot_date, 'price_null' FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL AND price IS NULL
) GROUP BY ALL
"""

REGION_OVERLAP_SQL = f"""
WITH d AS (SELECT * FROM ({_DATED_SQL}) WHERE snapshot_date IS NOT NULL),
raw AS (SELECT snapshot_date, count(*) AS raw_rows, count(DISTINCT source_path) AS files FROM d GROUP BY ALL),
v AS (SELECT snapshot_date, count(*) AS distinct_vins, count(*) FILTER (WHERE n > 1) AS multi_file_vins
      FROM (SELECT snapshot_date, vin, count(DISTINCT source_path) AS n FROM d WHERE vin IS NOT NULL GROUP BY ALL)
      GROUP BY ALL),
l AS (SELECT snapshot_date, count(*) AS listings FROM ({LISTINGS_SQL}) GROUP BY ALL)
SELECT raw.snapshot_date, raw_rows, files, coalesce(listings, 0) AS listings,
       coalesce(distinct_vins, 0) AS distinct_vins, coalesce(multi_file_vins, 0) AS multi_file_vins
FROM raw LEFT JOIN l USING (snapshot_date) LEFT JOIN v USING (snapshot_date)
"""

_PAGES_SQL = """
SELECT *, json_type(json_extract(b, '$.data.locateVehiclesByZip.vehicleSummary')) = 'ARRAY' AS has_summary,
       json_type(json_extract(b, '$.data.locateVehiclesByZip.pagination')) = 'OBJECT' AS has_pagination,
       CAST(json_extract(b, '$.data.locateVehiclesByZip.pagination.totalPages') AS INTEGER) AS total_pages
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM inventory_pages)
"""

PAGE_ERRORS_SQL = f"""
SELECT page_id, snapshot_date, region, series, page_no, http_status,
  CASE WHEN http_status <> 200 THEN 'status' WHEN b IS NULL THEN 'unparsable' ELSE 'shape' END AS reason
FROM ({_PAGES_SQL})
WHERE http_status <> 200 OR b IS NULL OR NOT coalesce(has_summary AND has_pagination, false)
"""

UNPACKED_PAGES_SQL = f"""
WITH u AS (SELECT * FROM ({_PAGES_SQL}) WHERE http_status = 200 AND b IS NOT NULL AND coalesce(has_summary, false)
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, region, series, page_no
                                      ORDER BY fetched_at DESC, page_id DESC) = 1),
e AS (SELECT snapshot_date, region, series, page_no, CAST(i AS INTEGER) AS position,
             json_extract(b, '$.data.locateVehiclesByZip.vehicleSummary[' || i || ']') AS item
      FROM u, range(CAST(json_array_length(json_extract(b, '$.data.locateVehiclesByZip.vehicleSummary')) AS BIGINT)) t(i))
SELECT snapshot_date, region, series, page_no, position,
  json_extract_string(item, '$.vin') AS vin, json_extract_string(item, '$.dealerCd') AS dealerCd,
  json_extract_string(item, '$.dealerMarketingName') AS dealerMarketingName,
  json_extract_string(item, '$.marketingSeries') AS marketingSeries,
  CAST(json_extract_string(item, '$.year') AS INTEGER) AS year,
  CAST(json_extract_string(item, '$.distance') AS DOUBLE) AS distance,
  CAST(json_extract_string(item, '$.price.advertizedPrice') AS DECIMAL(12,2)) AS advertizedPrice,
  CAST(json_extract_string(item, '$.price.totalMsrp') AS DECIMAL(12,2)) AS totalMsrp,
  json_extract_string(item, '$.model.modelCd') AS modelCd,
  CAST(CASE WHEN json_type(json_extract(item, '$.options')) = 'ARRAY'
            THEN json_array_length(json_extract(item, '$.options')) END AS INTEGER) AS option_count
FROM e
"""

MISSING_PAGES_SQL = f"""
WITH u AS (SELECT * FROM ({_PAGES_SQL}) WHERE http_status = 200 AND b IS NOT NULL AND has_summary AND has_pagination),
searches AS (SELECT DISTINCT p.snapshot_date, r.region, p.series FROM inventory_pages p,
             (SELECT region FROM search_regions WHERE active) r),
totals AS (SELECT snapshot_date, region, series, max(total_pages) AS n FROM u GROUP BY ALL),
expected AS (SELECT s.snapshot_date, s.region, s.series, CAST(g.page_no AS INTEGER) AS page_no
             FROM searches s LEFT JOIN totals t USING (snapshot_date, region, series),
             generate_series(1, greatest(coalesce(t.n, 0), 1)) g(page_no))
SELECT * FROM expected e WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE u.snapshot_date = e.snapshot_date AND u.region = e.region
    AND u.series = e.series AND u.page_no = e.page_no)
"""

DEALER_FETCH_WORKLIST_SQL = f"""
SELECT dealerCd, min(snapshot_date) AS first_date, count(*) AS listing_rows FROM ({LISTINGS_SQL})
WHERE dealerCd IS NOT NULL
  AND snapshot_date NOT IN (SELECT snapshot_date FROM finished_days WHERE stage = 'enriched')
  AND dealerCd || '.json' NOT IN (SELECT file_name FROM dealer_documents)
GROUP BY dealerCd
"""
