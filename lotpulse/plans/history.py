"""Car histories: how long cars stay listed, when they are repriced, move dealer or arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.functions.columns import parse_iso_date
from lotpulse.operators import history as hs
from lotpulse.plans import base
from lotpulse.plans.base import LISTINGS_SQL


def vehicle_listing_spans(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of consecutive snapshots per car."""
    return hs.listing_spans(hs.car_days(base.listings(spark, root)))


def vehicle_days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting, snapshots present and whether each car is still listed."""
    return hs.days_on_market(hs.car_days(base.listings(spark, root)))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every repricing between two consecutive snapshots."""
    return hs.price_changes(hs.car_days(base.listings(spark, root)))


def dealer_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Cars that moved between dealers from one snapshot to the next."""
    return hs.dealer_transfers(hs.car_days(base.listings(spark, root)))


def removed_listings(spark: SparkSession, root: str) -> DataFrame:
    """Cars on the previous snapshot that are gone from the latest one."""
    latest, previous = base.newest_days(spark, root, 2)
    return hs.removed_listings(base.listings_on(spark, root, [latest, previous]), latest, previous)


def sale_hazard(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle series, the share of cars that go after each further snapshot, and the share still listed.

    Cars that are still listed count as long as they have been seen, but never as gone. Cars from the
    first snapshot are left out, since nobody knows when they came.
    """
    days = base.all_days(spark, root)
    position = F.array_position(F.array(*[F.lit(d) for d in days]).cast("array<date>"), F.col("snapshot_date")).cast("int")
    cars = (
        base.sightings(spark, root)
        .where(F.col("vin").isNotNull())
        .select("vin", "marketingSeries", position.alias("at"))
        .groupBy("vin")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("marketingSeries").alias("marketingSeries"))
        .where(F.col("first") > 1)
    )
    ends = cars.groupBy("marketingSeries", (F.col("last") - F.col("first") + 1).alias("snapshots")).agg(
        F.count(F.lit(1)).alias("cars"), F.count_if(F.col("last") < len(days)).alias("gone")
    )
    # Lengths of stay at which no car ended have a row too.
    steps = ends.groupBy("marketingSeries").agg(F.max("snapshots").alias("longest")).select(
        "marketingSeries", F.explode(F.sequence(F.lit(1), "longest")).alias("snapshots"), F.lit(0).alias("cars"), F.lit(0).alias("gone")
    )
    ends = ends.unionByName(steps).groupBy("marketingSeries", "snapshots").agg(F.sum("cars").alias("cars"), F.sum("gone").alias("gone"))
    series = Window.partitionBy("marketingSeries")
    return (
        ends.withColumn("at_risk", F.sum("cars").over(series.orderBy(F.desc("snapshots"))))
        .withColumn("hazard", F.col("gone") / F.col("at_risk"))
        .withColumn("share_listed", F.product(1 - F.col("hazard")).over(series.orderBy("snapshots")))
        .select("marketingSeries", "snapshots", "at_risk", "gone", "hazard", "share_listed")
    )


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """For each car once promised for a span of dates, when it stood at the dealer and by how many days that missed the span."""
    span = F.struct(parse_iso_date("eta_currToDate").alias("to"), parse_iso_date("eta_currFromDate").alias("from"))
    promise = F.when(F.col("dealerCategory").isin("A", "F", "GT") & span["to"].isNotNull() & span["from"].isNotNull(), span)
    days = (
        base.sightings(spark, root)
        .where(F.col("vin").isNotNull())
        .groupBy("vin", "snapshot_date")
        .agg(F.min(promise).alias("promise"), F.min("dealerCd").alias("dealerCd"), F.max(F.when(F.col("dealerCategory") == "G", F.col("snapshot_date"))).alias("there"))
    )
    first = F.struct("snapshot_date", "promise", "dealerCd")
    # At most one date for each snapshot a car was seen on.
    cars = days.groupBy("vin").agg(F.min(F.when(F.col("promise").isNotNull(), first)).alias("first"), F.collect_set("there").alias("there"))
    arrived = F.array_min(F.filter("there", lambda d: d > F.col("first.snapshot_date")))
    late, early = F.date_diff("arrived", "promised_to"), F.date_diff("arrived", "promised_from")
    return (
        cars.where(F.col("first").isNotNull())
        .select(
            "vin", "first.dealerCd", F.col("first.snapshot_date").alias("promised_on"), F.col("first.promise.from").alias("promised_from"),
            F.col("first.promise.to").alias("promised_to"), arrived.alias("arrived"),
        )
        .withColumn("days_late", F.when(late > 0, late).when(early < 0, early).when(F.col("arrived").isNotNull(), 0))
    )


# ---------------------------------------------------------------- reference SQL

_CAR_DAYS_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
pos AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos,
               snapshot_date = max(snapshot_date) OVER () AS is_newest
        FROM (SELECT DISTINCT snapshot_date FROM l)),
cd AS (SELECT vin, snapshot_date, min(price_advertizedPrice) AS price, min(dealerCd) AS dealerCd
       FROM l WHERE vin IS NOT NULL GROUP BY ALL)
SELECT cd.*, pos.pos, pos.is_newest FROM cd JOIN pos USING (snapshot_date)
"""

LISTING_SPANS_SQL = f"""
SELECT vin, min(snapshot_date) AS span_start, max(snapshot_date) AS span_end, CAST(count(*) AS INTEGER) AS snapshots
FROM (SELECT *, pos - row_number() OVER (PARTITION BY vin ORDER BY pos) AS island FROM ({_CAR_DAYS_SQL}))
GROUP BY vin, island
"""

DAYS_ON_MARKET_SQL = f"""
SELECT vin, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS snapshots,
       CAST(max(snapshot_date) - min(snapshot_date) + 1 AS INTEGER) AS calendar_days, bool_or(is_newest) AS still_listed
FROM ({_CAR_DAYS_SQL}) GROUP BY vin
"""

_ADJACENT_SQL = f"""
SELECT cur.vin, cur.snapshot_date, prev.snapshot_date AS previous_date, prev.price AS previous_price, cur.price,
       prev.dealerCd AS previous_dealer, cur.dealerCd
FROM ({_CAR_DAYS_SQL}) cur JOIN ({_CAR_DAYS_SQL}) prev ON cur.vin = prev.vin AND prev.pos = cur.pos - 1
"""

PRICE_CHANGES_SQL = f"""
SELECT vin, snapshot_date, previous_date, previous_price, price, price - previous_price AS change
FROM ({_ADJACENT_SQL}) WHERE price IS DISTINCT FROM previous_price
"""

DEALER_TRANSFERS_SQL = f"""
SELECT vin, snapshot_date, previous_date, previous_dealer AS from_dealerCd, dealerCd AS to_dealerCd
FROM ({_ADJACENT_SQL}) WHERE dealerCd <> previous_dealer
"""

REMOVED_LISTINGS_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
dd AS (SELECT DISTINCT snapshot_date FROM l ORDER BY snapshot_date DESC LIMIT 2)
SELECT vin, min(dealerCd) AS dealerCd, count(*) AS rows_on_previous FROM l
WHERE snapshot_date = (SELECT min(snapshot_date) FROM dd) AND vin IS NOT NULL
  AND vin NOT IN (SELECT vin FROM l WHERE snapshot_date = (SELECT max(snapshot_date) FROM dd) AND vin IS NOT NULL)
GROUP BY vin
"""

SALE_HAZARD_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos FROM (SELECT DISTINCT snapshot_date FROM l)),
cars AS (SELECT vin, min(marketingSeries) AS marketingSeries, min(pos) AS first, max(pos) - min(pos) + 1 AS stay,
           max(pos) < (SELECT max(pos) FROM dates) AS gone
         FROM l JOIN dates USING (snapshot_date) WHERE vin IS NOT NULL GROUP BY vin HAVING min(pos) > 1),
steps AS (SELECT marketingSeries, unnest(range(1, max(stay) + 1)) AS snapshots FROM cars GROUP BY marketingSeries),
counted AS (SELECT s.marketingSeries, s.snapshots, count(*) AS at_risk, count(*) FILTER (WHERE gone AND stay = snapshots) AS gone
            FROM steps s JOIN cars c ON c.marketingSeries IS NOT DISTINCT FROM s.marketingSeries AND c.stay >= s.snapshots GROUP BY ALL)
SELECT marketingSeries, CAST(snapshots AS INTEGER) AS snapshots, at_risk, gone, gone / at_risk AS hazard,
  product(1 - gone / at_risk) OVER (PARTITION BY marketingSeries ORDER BY snapshots) AS share_listed FROM counted
"""

ARRIVAL_DELAYS_SQL = f"""
WITH l AS (SELECT * FROM ({LISTINGS_SQL}) WHERE vin IS NOT NULL),
p AS (SELECT vin, snapshot_date AS promised_on,
        CASE WHEN regexp_full_match(eta_currFromDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(eta_currFromDate, '%Y-%m-%d') AS DATE) END AS f,
        CASE WHEN regexp_full_match(eta_currToDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(eta_currToDate, '%Y-%m-%d') AS DATE) END AS t
      FROM l WHERE dealerCategory IN ('A', 'F', 'GT')),
first AS (SELECT * FROM p WHERE f IS NOT NULL AND t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY vin ORDER BY promised_on, t, f) = 1),
a AS (SELECT first.*, (SELECT min(dealerCd) FROM l WHERE l.vin = first.vin AND l.snapshot_date = promised_on) AS dealerCd,
        (SELECT min(snapshot_date) FROM l WHERE l.vin = first.vin AND l.snapshot_date > promised_on AND dealerCategory = 'G') AS arrived
      FROM first)
SELECT vin, dealerCd, promised_on, f AS promised_from, t AS promised_to, arrived,
  CAST(CASE WHEN arrived > t THEN arrived - t WHEN arrived < f THEN arrived - f WHEN arrived IS NOT NULL THEN 0 END AS INTEGER) AS days_late
FROM a
"""
