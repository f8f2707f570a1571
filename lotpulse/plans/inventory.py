"""Inventory and pricing statistics over the daily listings.

These are plain grouped aggregations: Spark combines partial aggregates on every
map partition before the shuffle, so a dealer holding a large share of all rows
sends one partial row per partition instead of its rows. Jobs that look at the
newest snapshot bring that one date back first, so that the scan of the landed rows
skips all other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.columns import exact_average, parse_iso_date, region_from_path
from lotpulse.operators.listings import with_snapshot_date
from lotpulse.operators.markups import NAME
from lotpulse.plans import base
from lotpulse.plans.base import LISTINGS_SQL, SNAPSHOT_DATE_SQL
from lotpulse.schemas import MARKUP
from lotpulse.sources.tables import within_days

# Delivery status of a listing by its dealer category code.
CATEGORY_STATUS = {"A": "allocated", "F": "in transit", "GT": "on truck", "G": "on ground"}
IN_TRANSIT_CATEGORIES = ("A", "F", "GT")
BUCKET_WIDTH = 500


def _count() -> F.Column:
    return F.count(F.lit(1))


def _newest_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows of the newest snapshot."""
    newest = base.newest_days(spark, root)
    return with_snapshot_date(within_days(base.landed_listings(spark, root), newest)).where(F.col("snapshot_date").isin(newest))


def _newest_listings(spark: SparkSession, root: str) -> DataFrame:
    return base.listings_on(spark, root, base.newest_days(spark, root))


def _markup_stats(markup: str = "markup") -> list[F.Column]:
    priced = F.count(markup)
    return [
        F.min(markup).alias("minimum_markup"),
        F.when(priced > 0, exact_average(F.sum(markup), priced)).alias("average_markup"),
        F.max(markup).alias("maximum_markup"),
    ]


def daily_dealer_markup_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer name's daily inventory size and markup range across the history."""
    stats = _markup_stats()
    return (
        base.listings(spark, root)
        .where(F.col(NAME).isNotNull())
        .groupBy("snapshot_date", NAME)
        .agg(
            _count().alias("listings"),
            F.count("markup").alias("priced"),
            *stats,
            F.countDistinct("vin").alias("distinct_vins"),
        )
    )


def daily_inventory_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer code's daily rows, distinct cars, priced rows and pre-sold rows."""
    return (
        base.listings(spark, root)
        .where(F.col("dealerCd").isNotNull())
        .groupBy("snapshot_date", "dealerCd")
        .agg(
            _count().alias("rows"),
            F.countDistinct("vin").alias("distinct_vins"),
            F.count("markup").alias("priced"),
            F.count(F.when(F.col("isPreSold"), True)).alias("presold"),
        )
    )


def category_status(code: F.Column) -> F.Column:
    """Decode a dealer category code; unknown codes and null give 'unknown'."""
    out = F.lit("unknown")
    for key, label in reversed(list(CATEGORY_STATUS.items())):
        out = F.when(code == F.lit(key), F.lit(label)).otherwise(out)
    return out


def inventory_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each day's inventory by delivery status."""
    return (
        base.listings(spark, root)
        .groupBy("snapshot_date", "dealerCategory")
        .agg(_count().alias("rows"), F.countDistinct("vin").alias("distinct_vins"))
        .select("snapshot_date", "dealerCategory", category_status(F.col("dealerCategory")).alias("status"),
                "rows", "distinct_vins")
    )


def conflicting_listings(spark: SparkSession, root: str) -> DataFrame:
    """Cars listed more than once on one day, with how their dealers and prices differ."""
    return (
        base.listings(spark, root)
        .where(F.col("vin").isNotNull())
        .groupBy("snapshot_date", "vin")
        .agg(
            _count().alias("rows"),
            F.countDistinct("dealerCd").alias("dealers"),
            F.min("price_advertizedPrice").alias("min_price"),
            F.max("price_advertizedPrice").alias("max_price"),
        )
        .where(F.col("rows") > 1)
    )


def model_markup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Markup by model and model year in the newest snapshot."""
    day = _newest_listings(spark, root)
    return day.groupBy("model_modelCd", "year").agg(
        F.min("model_marketingTitle").alias("model_marketingTitle"),
        _count().alias("rows"),
        F.count("markup").alias("priced"),
        (F.count("markup") / _count()).alias("priced_share"),
        *_markup_stats(),
    ).select(
        "model_modelCd", "year", "model_marketingTitle", "rows", "priced", "priced_share",
        "average_markup", "minimum_markup", "maximum_markup",
    )


def option_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Installed options ranked by how many distinct cars in the newest snapshot carry them."""
    day = _newest_landed(spark, root)
    total = day.where(F.col("vin").isNotNull()).select("vin").distinct().count()
    carried = day.select("vin", F.explode(F.col("options.marketingName")).alias("option_name")).where(
        F.col("option_name").isNotNull()
    )
    return carried.groupBy("option_name").agg(F.countDistinct("vin").alias("vins")).select(
        "option_name", "vins", (F.col("vins") / F.lit(total or None)).alias("share")
    )


def dealer_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Marketing names shared by several codes, and codes listed under several names."""
    pairs = base.listings(spark, root).where(F.col("dealerCd").isNotNull() & F.col(NAME).isNotNull())

    def side(kind: str, key: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.sort_array(F.collect_set(other)).alias("variants"), _count().alias("rows"))
            .where(F.size("variants") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "variants", "rows")
        )

    return side("name", NAME, "dealerCd").unionByName(side("code", "dealerCd", NAME))


def eta_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """In-transit cars in the newest snapshot per dealer and expected arrival date."""
    day = _newest_listings(spark, root).where(
        F.col("dealerCategory").isin(*IN_TRANSIT_CATEGORIES) & F.col("dealerCd").isNotNull()
    )
    return day.groupBy("dealerCd", parse_iso_date(F.col("eta_currFromDate")).alias("expected_date")).agg(
        F.countDistinct("vin").alias("cars")
    )


def markup_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Markup levels per search region in the newest snapshot."""
    day = _newest_landed(spark, root)
    markup = F.when(F.col("vin").isNotNull(), F.col("price.advertizedPrice") - F.col("price.totalMsrp"))
    per_car = day.groupBy(region_from_path("source_path").alias("region"), "vin").agg(
        F.min(markup).alias("markup")
    )
    return per_car.groupBy("region").agg(
        F.count("vin").alias("vins"),
        F.count("markup").alias("priced_vins"),
        F.when(F.count("markup") > 0, exact_average(F.sum("markup"), F.count("markup"))).alias("average_markup"),
    )


def markup_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Each day's markup distribution in 500-dollar buckets."""
    bucket = (F.floor(F.col("markup") / F.lit(BUCKET_WIDTH)) * F.lit(BUCKET_WIDTH)).cast(MARKUP)
    return (
        base.listings(spark, root)
        .where(F.col("markup").isNotNull())
        .groupBy("snapshot_date", bucket.alias("bucket"))
        .agg(_count().alias("rows"))
    )


def markup_anomalies(spark: SparkSession, root: str, min_rows: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Listings in the newest snapshot priced far above the rest of their dealer's listings.

    Per-name mean and population deviation come from a grouped aggregate (partial
    aggregation, one row per name) joined back to the day's rows, so the largest
    dealer never has to fit in one window partition.
    """
    day = _newest_listings(spark, root).where(F.col("markup").isNotNull() & F.col(NAME).isNotNull())
    stats = (
        day.groupBy(NAME)
        .agg(
            _count().alias("n"),
            F.avg(F.col("markup").cast("double")).alias("name_mean"),
            F.stddev_pop(F.col("markup").cast("double")).alias("name_sd"),
        )
        .where((F.col("n") >= min_rows) & (F.col("name_sd") > 0))
    )
    return (
        day.join(stats, NAME)
        .where(F.col("markup").cast("double") > F.col("name_mean") + F.lit(sigmas) * F.col("name_sd"))
        .select(
            "vin", "dealerCd", NAME, "markup", "name_mean", "name_sd",
            ((F.col("markup").cast("double") - F.col("name_mean")) / F.col("name_sd")).alias("z"),
        )
    )


# ---------------------------------------------------------------- reference SQL

_L = f"({LISTINGS_SQL})"
_NEWEST = f"(SELECT max(snapshot_date) FROM {_L})"

DAILY_DEALER_MARKUP_STATS_SQL = f"""
SELECT snapshot_date, dealerMarketingName, count(*) AS listings, count(markup) AS priced,
  min(markup) AS minimum_markup, CAST(sum(markup) AS DOUBLE) / count(markup) AS average_markup,
  max(markup) AS maximum_markup, count(DISTINCT vin) AS distinct_vins
FROM {_L} WHERE dealerMarketingName IS NOT NULL GROUP BY ALL
"""

DAILY_INVENTORY_BY_DEALER_SQL = f"""
SELECT snapshot_date, dealerCd, count(*) AS rows, count(DISTINCT vin) AS distinct_vins,
  count(markup) AS priced, count(*) FILTER (WHERE isPreSold) AS presold
FROM {_L} WHERE dealerCd IS NOT NULL GROUP BY ALL
"""

INVENTORY_BY_CATEGORY_SQL = f"""
SELECT snapshot_date, dealerCategory,
  CASE dealerCategory WHEN 'A' THEN 'allocated' WHEN 'F' THEN 'in transit' WHEN 'GT' THEN 'on truck'
       WHEN 'G' THEN 'on ground' ELSE 'unknown' END AS status,
  count(*) AS rows, count(DISTINCT vin) AS distinct_vins
FROM {_L} GROUP BY ALL
"""

CONFLICTING_LISTINGS_SQL = f"""
SELECT snapshot_date, vin, count(*) AS rows, count(DISTINCT dealerCd) AS dealers,
  min(price_advertizedPrice) AS min_price, max(price_advertizedPrice) AS max_price
FROM {_L} WHERE vin IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

MODEL_MARKUP_SUMMARY_SQL = f"""
SELECT model_modelCd, year, min(model_marketingTitle) AS model_marketingTitle, count(*) AS rows,
  count(markup) AS priced, count(markup) / count(*) AS priced_share,
  CAST(sum(markup) AS DOUBLE) / count(markup) AS average_markup, min(markup) AS minimum_markup,
  max(markup) AS maximum_markup
FROM {_L} WHERE snapshot_date = {_NEWEST} GROUP BY ALL
"""

_NEWEST_LANDED_SQL = f"""
(SELECT * FROM listing_snapshots WHERE {SNAPSHOT_DATE_SQL} =
  (SELECT max({SNAPSHOT_DATE_SQL}) FROM listing_snapshots))
"""

OPTION_POPULARITY_SQL = f"""
WITH d AS {_NEWEST_LANDED_SQL},
o AS (SELECT vin, unnest(list_transform(options, lambda x: x.marketingName)) AS option_name FROM d)
SELECT option_name, count(DISTINCT vin) AS vins,
  count(DISTINCT vin) / (SELECT count(DISTINCT vin) FROM d) AS share
FROM o WHERE option_name IS NOT NULL GROUP BY option_name
"""

DEALER_NAME_CONFLICTS_SQL = f"""
WITH p AS (SELECT * FROM {_L} WHERE dealerCd IS NOT NULL AND dealerMarketingName IS NOT NULL)
SELECT 'name' AS kind, dealerMarketingName AS value, list_sort(list(DISTINCT dealerCd)) AS variants, count(*) AS rows
FROM p GROUP BY dealerMarketingName HAVING count(DISTINCT dealerCd) > 1
UNION ALL
SELECT 'code', dealerCd, list_sort(list(DISTINCT dealerMarketingName)), count(*)
FROM p GROUP BY dealerCd HAVING count(DISTINCT dealerMarketingName) > 1
"""

ETA_ARRIVALS_SQL = f"""
SELECT dealerCd,
  CASE WHEN regexp_full_match(eta_currFromDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(eta_currFromDate, '%Y-%m-%d') AS DATE) END AS expected_date,
  count(DISTINCT vin) AS cars
FROM {_L} WHERE snapshot_date = {_NEWEST} AND dealerCategory IN ('A', 'F', 'GT') AND dealerCd IS NOT NULL
GROUP BY ALL
"""

MARKUP_BY_REGION_SQL = f"""
WITH d AS {_NEWEST_LANDED_SQL},
r AS (SELECT regexp_extract(
          CASE WHEN starts_with(split_part(source_path, '/', -1), split_part(source_path, '/', 1) || '-')
               THEN substr(split_part(source_path, '/', -1), length(split_part(source_path, '/', 1)) + 2)
               ELSE split_part(source_path, '/', -1) END, '^([^. ]*)', 1) AS region,
        vin, CASE WHEN vin IS NOT NULL THEN price.advertizedPrice - price.totalMsrp END AS m FROM d),
c AS (SELECT region, vin, min(m) AS markup FROM r GROUP BY ALL)
SELECT region, count(vin) AS vins, count(markup) AS priced_vins,
  CAST(sum(markup) AS DOUBLE) / count(markup) AS average_markup
FROM c GROUP BY region
"""

MARKUP_HISTOGRAM_SQL = f"""
SELECT snapshot_date, CAST(floor(markup / 500) * 500 AS DECIMAL(13,2)) AS bucket, count(*) AS rows
FROM {_L} WHERE markup IS NOT NULL GROUP BY ALL
"""

MARKUP_ANOMALIES_SQL = f"""
WITH d AS (SELECT * FROM {_L} WHERE snapshot_date = {_NEWEST} AND markup IS NOT NULL
           AND dealerMarketingName IS NOT NULL),
s AS (SELECT dealerMarketingName, count(*) AS n, avg(CAST(markup AS DOUBLE)) AS name_mean,
             stddev_pop(CAST(markup AS DOUBLE)) AS name_sd FROM d GROUP BY ALL)
SELECT vin, dealerCd, dealerMarketingName, markup, name_mean, name_sd,
  (CAST(markup AS DOUBLE) - name_mean) / name_sd AS z
FROM d JOIN s USING (dealerMarketingName)
WHERE n >= 5 AND name_sd > 0 AND CAST(markup AS DOUBLE) > name_mean + 3 * name_sd
"""
