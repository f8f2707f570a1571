"""Listings through time: versions with validity dates, late corrections, and files checked against their pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators.backfill import new_since_previous, previous_positions
from lotpulse.operators.listings import flatten_listings, normalize_listings, with_snapshot_date
from lotpulse.operators.markups import THRESHOLD
from lotpulse.operators.pages import unpack_listing_records
from lotpulse.plans import base
from lotpulse.plans.base import ENRICHED_SQL, LISTINGS_SQL
from lotpulse.schemas import LISTING_COLUMNS, STAGE_LISTINGS
from lotpulse.session import ensure_checkpoint_dir
from lotpulse.sources.tables import RESPONSE_PAGES, read_source, within_days

VERSION_COLUMNS = tuple(c for c in LISTING_COLUMNS if c != "snapshot_date")


def listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct listing once for each run of snapshots that have it, with the run's first and last date.

    Overlapping regions collapse in the same grouping, so the wide rows are shuffled once.
    """
    flat = base.sightings(spark, root)
    dates = base.all_days(spark, root)
    all_dates = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    seen = flat.groupBy(*VERSION_COLUMNS).agg(F.array_sort(F.collect_set("snapshot_date")).alias("seen"))
    at = F.transform("seen", lambda d: F.array_position(all_dates, d).cast("int"))
    runs = seen.withColumn("at", at).select(
        *VERSION_COLUMNS,
        F.inline(F.arrays_zip(
            F.filter("at", lambda x: ~F.array_contains("at", x - 1)).alias("first"),
            F.filter("at", lambda x: ~F.array_contains("at", x + 1)).alias("last"),
        )).alias("first", "last"),
    )
    return runs.select(
        F.get(all_dates, F.col("first") - 1).alias("valid_from"),
        F.get(all_dates, F.col("last") - 1).alias("valid_to"),
        (F.col("last") - F.col("first") + 1).alias("snapshots"),
        (F.col("last") == F.lit(len(dates))).alias("is_current"),
        *VERSION_COLUMNS,
    )


def store_listing_versions(spark: SparkSession, root: str, path: str) -> str:
    """Write the versions as a new table in ``path``, sorted by validity so that a day reads few row groups.

    The table gets a folder of its own for each newest day, which is returned: yesterday's stays readable
    while today's is written.
    """
    newest = base.all_days(spark, root)[-1:]
    path = f"{path.rstrip('/')}/until-{newest[0].isoformat() if newest else 'none'}"
    listing_versions(spark, root).repartitionByRange("valid_from", "valid_to", "vin").sortWithinPartitions(
        "valid_from", "valid_to"
    ).write.mode("overwrite").parquet(path)
    return path


def listings_of_day(versions: DataFrame, day: date) -> DataFrame:
    """The daily listings table of one snapshot date, rebuilt from the versions."""
    valid = versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day)))
    return valid.select(F.lit(day).alias("snapshot_date"), *VERSION_COLUMNS)


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Cars that each day's report of new low-markup cars missed or listed wrongly, because files landed late.

    The report is computed from all rows and from those that had landed when their day was
    finished; a car that only one of them has is returned.
    """
    ensure_checkpoint_dir(spark)
    landed = with_snapshot_date(base.landed_listings(spark, root)).where(
        F.col("snapshot_date").isin(base.passing_days(spark, root))
    )
    rows = (
        flatten_listings(landed, "landed_at")
        .groupBy(*LISTING_COLUMNS)
        .agg(F.min("landed_at").alias("landed_at"))
        .select("snapshot_date", "vin", "markup", "landed_at")
    )
    finished = (
        base.finished_days(spark, root).where(F.col("stage") == STAGE_LISTINGS)
        .groupBy("snapshot_date").agg(F.min("finished_at").alias("finished_at"))
    )
    late = F.coalesce(F.col("landed_at") > F.col("finished_at"), F.lit(False))
    # One row per finished date.
    known = rows.join(F.broadcast(finished), "snapshot_date", "left").select("snapshot_date", "vin", "markup", late.alias("late"))
    known = previous_positions(known.checkpoint())

    def report(of: DataFrame, name: str) -> DataFrame:
        before = of.select((F.col("pos") + 1).alias("next_pos"), F.col("vin").alias("prev_vin"))
        fresh = new_since_previous(of.where(F.col("pos") > 1), before).where(F.col("markup") < F.lit(THRESHOLD))
        return fresh.select("snapshot_date", "vin", "markup", F.lit(name).alias("change"))

    both = report(known, "missed").unionByName(report(known.where(~F.col("late")), "withdrawn"))
    return (
        both.groupBy("snapshot_date", "vin")
        .agg(F.min("change").alias("change"), F.max("change").alias("other"), F.min("markup").alias("lowest_markup"))
        .where(F.col("change") == F.col("other"))
        .select("snapshot_date", "vin", "change", "lowest_markup")
    )


def page_file_differences(spark: SparkSession, root: str) -> DataFrame:
    """Listings that only the response pages or only the landed files of a day have.

    ``altered`` tells whether the other side has the car with other details.
    """
    pages = normalize_listings(unpack_listing_records(read_source(spark, root, RESPONSE_PAGES)))
    # One value per crawl date of the pages.
    days = [r["snapshot_date"] for r in pages.select("snapshot_date").distinct().collect()]
    files = flatten_listings(with_snapshot_date(within_days(base.landed_listings(spark, root), days)))
    days = [r["snapshot_date"] for r in files.select("snapshot_date").distinct().collect() if r["snapshot_date"] in days]
    sides = pages.withColumn("side", F.lit("pages")).unionByName(files.withColumn("side", F.lit("files")))
    rows = (
        sides.where(F.col("snapshot_date").isin(days))
        .groupBy(*LISTING_COLUMNS)
        .agg(F.min("side").alias("side"), F.max("side").alias("other"))
        .select("snapshot_date", "vin", "dealerCd", "dealerMarketingName", "markup", "side", "other")
    )
    cars = rows.where(F.col("vin").isNotNull()).groupBy("snapshot_date", "vin").agg(
        F.min("side").alias("least"), F.max("other").alias("most")
    )
    return (
        rows.where(F.col("side") == F.col("other"))
        .join(cars, ["snapshot_date", "vin"], "left")
        .select(
            "snapshot_date", "side", F.coalesce(F.col("least") != F.col("most"), F.lit(False)).alias("altered"),
            "vin", "dealerCd", "dealerMarketingName", "markup",
        )
    )


# ---------------------------------------------------------------- reference SQL

_VERSION = ", ".join(VERSION_COLUMNS)

LISTING_VERSIONS_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos FROM (SELECT DISTINCT snapshot_date FROM l)),
runs AS (SELECT l.*, pos, pos - row_number() OVER (PARTITION BY {_VERSION} ORDER BY pos) AS run FROM l JOIN dates USING (snapshot_date))
SELECT min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, CAST(count(*) AS INTEGER) AS snapshots,
  max(pos) = (SELECT max(pos) FROM dates) AS is_current, {_VERSION}
FROM runs GROUP BY run, {_VERSION}
"""

# The listings with the time at which the first record of each landed.
_TIMED_SQL = LISTINGS_SQL.replace("SELECT DISTINCT * FROM (", "SELECT * EXCLUDE (landed_at), min(landed_at) AS landed_at FROM (").replace(
    "SELECT snapshot_date,", "SELECT landed_at, snapshot_date,"
) + " GROUP BY ALL"

REPORT_RESTATEMENTS_SQL = f"""
WITH e AS (SELECT t.snapshot_date, t.vin, t.markup, coalesce(t.landed_at > f.finished_at, false) AS late
  FROM ({_TIMED_SQL}) t
  LEFT JOIN (SELECT snapshot_date, min(finished_at) AS finished_at FROM finished_days WHERE stage = 'listings' GROUP BY ALL) f USING (snapshot_date)
  WHERE t.snapshot_date IN (SELECT snapshot_date FROM ({ENRICHED_SQL}))),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM e)),
c AS (SELECT e.*, prev FROM e JOIN dates USING (snapshot_date) WHERE prev IS NOT NULL AND markup < 500),
restated AS (SELECT snapshot_date, vin, min(markup) AS markup FROM c WHERE NOT EXISTS (
  SELECT 1 FROM e q WHERE q.snapshot_date = c.prev AND q.vin IS NOT DISTINCT FROM c.vin) GROUP BY ALL),
published AS (SELECT snapshot_date, vin, min(markup) AS markup FROM c WHERE NOT late AND NOT EXISTS (
  SELECT 1 FROM e q WHERE NOT q.late AND q.snapshot_date = c.prev AND q.vin IS NOT DISTINCT FROM c.vin) GROUP BY ALL)
SELECT snapshot_date, vin, 'missed' AS change, markup AS lowest_markup FROM restated r WHERE NOT EXISTS (
  SELECT 1 FROM published p WHERE p.snapshot_date = r.snapshot_date AND p.vin IS NOT DISTINCT FROM r.vin)
UNION ALL
SELECT snapshot_date, vin, 'withdrawn', markup FROM published p WHERE NOT EXISTS (
  SELECT 1 FROM restated r WHERE p.snapshot_date = r.snapshot_date AND p.vin IS NOT DISTINCT FROM r.vin)
"""
