"""What the market offers: cheaper cars elsewhere, fair comparisons of dealers and prices, and which searches find cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.functions.columns import exact_average, markup, region_from_path
from lotpulse.operators.dealers import enrich_listings
from lotpulse.operators.effects import separate_effects
from lotpulse.operators.listings import with_snapshot_date
from lotpulse.operators.markups import NAME
from lotpulse.plans import base
from lotpulse.plans.base import ENRICHED_SQL, LISTINGS_SQL
from lotpulse.session import ensure_checkpoint_dir
from lotpulse.sources.tables import ARCHIVED_LISTINGS, read_source

FIRST_INDEX = 100.0
_MODEL = ("model_modelCd", "year")
_SEASON_CAR = ("dealerCd", "marketingSeries", "vin")
_OFFER = ("markup", "vin", "dealerCd", "dealerName", "phoneNumber")


def better_offers(spark: SparkSession, root: str) -> DataFrame:
    """For each priced car of the newest enriched snapshot, the same model at another dealer with the lowest markup.

    The best offer at another dealer is the best of all, or else the best of the second-best
    dealer, so two offers for each model and year answer for every car.
    """
    newest = base.passing_days(spark, root)[-1:]
    rows = enrich_listings(base.listings_on(spark, root, newest), base.dealers(spark, root))
    priced = rows.where(
        (F.col("price_advertizedPrice") > 0) & F.col("markup").isNotNull() & F.col("vin").isNotNull()
        & F.col("model_modelCd").isNotNull() & F.col("year").isNotNull()
    )
    cars = priced.groupBy("vin", "dealerCd", *_MODEL).agg(F.min("markup").alias("markup"))
    unsold = priced.where(~F.coalesce("isPreSold", F.lit(False)))
    of_dealer = unsold.groupBy(*_MODEL, "dealerCd").agg(F.min(F.struct(*_OFFER)).alias("offer"))
    place = F.row_number().over(Window.partitionBy(*_MODEL).orderBy("offer"))
    best = of_dealer.select(*_MODEL, "offer", place.alias("place")).where(F.col("place") <= 2)
    best = best.groupBy(*_MODEL).agg(
        F.max(F.when(F.col("place") == 1, F.col("offer"))).alias("first"),
        F.max(F.when(F.col("place") == 2, F.col("offer"))).alias("second"),
    )
    offer = F.when(F.col("first.dealerCd") != F.col("dealerCd"), F.col("first")).otherwise(F.col("second"))
    return (
        cars.join(best, list(_MODEL))
        .withColumn("offer", offer)
        .where(F.col("offer.markup") < F.col("markup"))
        .select(
            "vin", "dealerCd", *_MODEL, "markup",
            *[F.col(f"offer.{c}").alias(f"offer_{c}") for c in ("vin", "dealerCd", "dealerName", "phoneNumber", "markup")],
            (F.col("markup") - F.col("offer.markup")).alias("saving"),
        )
    )


def same_car_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Price level of every vehicle series on every snapshot date, from cars priced on that date and the one before.

    Cars that arrive or leave do not move the index, since each step compares the same cars.
    """
    dated = with_snapshot_date(base.landed_listings(spark, root))
    # One value per snapshot date.
    dates = sorted(r["snapshot_date"] for r in dated.select("snapshot_date").distinct().collect())
    all_dates = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    rows = dated.where(F.col("vin").isNotNull() & F.col("marketingSeries").isNotNull()).select(
        "marketingSeries", "vin", F.array_position(all_dates, F.col("snapshot_date")).alias("pos"),
        F.when(F.col("price.advertizedPrice") > 0, F.col("price.advertizedPrice")).alias("price"),
    )
    daily = rows.where(F.col("price").isNotNull()).groupBy("marketingSeries", "vin", "pos").agg(F.min("price").alias("price"))
    car = Window.partitionBy("marketingSeries", "vin").orderBy("pos")
    steps = (
        daily.select("marketingSeries", "pos", "price", F.lag("pos").over(car).alias("before"), F.lag("price").over(car).alias("old"))
        .where(F.col("before") == F.col("pos") - 1)
        .groupBy("marketingSeries", "pos")
        .agg(F.count(F.lit(1)).alias("matched_cars"), (F.sum("price").cast("double") / F.sum("old").cast("double")).alias("step"))
    )
    grid = rows.select("marketingSeries").distinct().select("marketingSeries", F.posexplode(all_dates).alias("at", "snapshot_date"))
    so_far = Window.partitionBy("marketingSeries").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.select("marketingSeries", "snapshot_date", (F.col("at") + 1).cast("long").alias("pos"))
        .join(steps, ["marketingSeries", "pos"], "left")
        .select(
            "marketingSeries",
            "snapshot_date",
            F.coalesce("matched_cars", F.lit(0)).cast("long").alias("matched_cars"),
            (F.lit(FIRST_INDEX) * F.product(F.coalesce("step", F.lit(1.0))).over(so_far)).alias("price_index"),
        )
    )


def search_region_plan(spark: SparkSession, root: str) -> DataFrame:
    """The search regions, each time the one that adds most sightings of a car on a day to those before it.

    Sightings are first counted by the set of regions that have them. Each choice then is a
    small grouped count over these sets, and only the chosen region comes to the driver.
    """
    ensure_checkpoint_dir(spark)
    rows = with_snapshot_date(base.landed_listings(spark, root)).select(
        "snapshot_date", "vin", region_from_path("source_path").alias("region")
    )
    sets = (
        rows.where(F.col("vin").isNotNull())
        .groupBy("snapshot_date", "vin")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .groupBy("regions")
        .agg(F.count(F.lit(1)).alias("sightings"))
        .checkpoint()
    )
    chosen: list[tuple[str, int, int]] = []
    left = sets
    while True:
        counts = left.select(F.explode("regions").alias("region"), "sightings").groupBy("region").agg(F.sum("sightings").alias("new"))
        best = counts.orderBy(F.desc("new"), "region").first()
        if best is None:
            break
        chosen.append((best["region"], len(chosen) + 1, best["new"]))
        left = sets.where(~F.arrays_overlap("regions", F.array(*[F.lit(c[0]) for c in chosen])))
    # One row per chosen search region.
    plan = spark.createDataFrame(chosen, "region string, position int, new_sightings long")
    total = sum(c[2] for c in chosen)
    covered = F.sum("new_sightings").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    plan = plan.withColumn("covered_share", covered / F.lit(total or None).cast("double"))
    found = sets.select(F.explode("regions").alias("region"), "sightings").groupBy("region").agg(F.sum("sightings").alias("sightings"))
    return (
        rows.select("region").distinct()
        .join(found, "region", "left")
        .join(plan, "region", "left")
        .select(
            "region", "position", F.coalesce("sightings", F.lit(0)).cast("long").alias("sightings"),
            F.coalesce("new_sightings", F.lit(0)).cast("long").alias("new_sightings"), "covered_share",
        )
    )


def dealer_markup_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each dealer name adds to a car's price, apart from what the models it sells usually carry.

    Only names with the same ``comparable_group`` can be compared: they sell common models, at least through others.
    """
    priced = base.listings(spark, root).where(F.col("price_advertizedPrice") > 0)
    return separate_effects(priced, NAME, "model_modelCd", "markup").select(
        F.col("dealer").alias(NAME), "comparable_group", "rows",
        F.col("average").alias("average_markup"), F.col("adjusted").alias("adjusted_markup"),
    )


def markup_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Markup of each priced car of the newest snapshot, split into dealer-installed accessories and plain adjustment.

    ``accessory_share`` is the share of the dealer's cars that come with accessories: 1 if none can be had without.
    """
    accessories = F.coalesce("price_dioTotalMsrp", F.lit(0).cast("decimal(12,2)"))
    newest = base.listings_on(spark, root, base.newest_days(spark, root)).withColumn("accessories", accessories)
    shares = newest.where(F.col("dealerCd").isNotNull()).groupBy("dealerCd").agg(
        (F.count_if(F.col("accessories") > 0) / F.count(F.lit(1))).alias("accessory_share")
    )
    priced = newest.where((F.col("price_advertizedPrice") > 0) & F.col("markup").isNotNull())
    return priced.join(shares, "dealerCd", "left").select(
        "vin", "dealerCd", NAME, "markup", "accessories",
        (F.col("markup") - F.col("accessories")).cast("decimal(14,2)").alias("adjustment"), "accessory_share",
    )


def season_markup_changes(spark: SparkSession, root: str, current_root: str | None = None) -> DataFrame:
    """Average markup by dealer and series in the archived season and now, each car at its first price.

    ``current_root`` names another folder for the current listings: that of the daily job, whose
    stored days give the same result as the landed records.
    """
    archived = read_source(spark, root, ARCHIVED_LISTINGS).withColumn("markup", markup("advertizedPrice", "totalMsrp"))
    current = base.sightings(spark, current_root or root).withColumnRenamed("price_advertizedPrice", "advertizedPrice")

    def cars(rows: DataFrame, season: str) -> DataFrame:
        rows = rows.where(F.col("advertizedPrice") > 0).select(*_SEASON_CAR, "snapshot_date", "markup").dropna()
        # The earliest date first, and the lowest markup on it.
        first = rows.groupBy(*_SEASON_CAR).agg(F.min(F.struct("snapshot_date", "markup")).alias("first"))
        return first.select("dealerCd", "marketingSeries", F.col("first.markup").alias(season))

    both = cars(archived, "archived").unionByName(cars(current, "current"), allowMissingColumns=True)
    averages = both.groupBy("dealerCd", "marketingSeries").agg(*[
        column
        for season in ("archived", "current")
        for column in (
            F.count(season).alias(f"{season}_cars"),
            F.when(F.count(season) > 0, exact_average(F.sum(season), F.count(season))).alias(f"{season}_average"),
        )
    ])
    return averages.withColumn("change", F.col("current_average") - F.col("archived_average"))


# ---------------------------------------------------------------- reference SQL

BETTER_OFFERS_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
r AS (SELECT * FROM e WHERE snapshot_date = (SELECT max(snapshot_date) FROM e) AND price_advertizedPrice > 0
      AND markup IS NOT NULL AND vin IS NOT NULL AND model_modelCd IS NOT NULL AND year IS NOT NULL),
cars AS (SELECT vin, dealerCd, model_modelCd, year, min(markup) AS markup FROM r GROUP BY ALL),
offers AS (SELECT vin, dealerCd, model_modelCd, year, dealerName, phoneNumber, min(markup) AS markup
           FROM r WHERE isPreSold IS NOT TRUE GROUP BY ALL)
SELECT c.vin, c.dealerCd, c.model_modelCd, c.year, c.markup, o.vin AS offer_vin, o.dealerCd AS offer_dealerCd,
  o.dealerName AS offer_dealerName, o.phoneNumber AS offer_phoneNumber, o.markup AS offer_markup, c.markup - o.markup AS saving
FROM cars c JOIN offers o ON o.model_modelCd = c.model_modelCd AND o.year = c.year AND o.dealerCd <> c.dealerCd AND o.markup < c.markup
QUALIFY row_number() OVER (PARTITION BY c.vin, c.dealerCd, c.model_modelCd, c.year ORDER BY o.markup, o.vin, o.dealerCd) = 1
"""

SAME_CAR_PRICE_INDEX_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos FROM (SELECT DISTINCT snapshot_date FROM l)),
p AS (SELECT marketingSeries, vin, pos, min(price_advertizedPrice) AS price FROM l JOIN dates USING (snapshot_date)
      WHERE vin IS NOT NULL AND marketingSeries IS NOT NULL AND price_advertizedPrice > 0 GROUP BY ALL),
steps AS (SELECT a.marketingSeries, a.pos, count(*) AS matched, CAST(sum(a.price) AS DOUBLE) / CAST(sum(b.price) AS DOUBLE) AS step
          FROM p a JOIN p b ON a.marketingSeries = b.marketingSeries AND a.vin = b.vin AND b.pos = a.pos - 1 GROUP BY ALL),
series AS (SELECT DISTINCT marketingSeries FROM l WHERE vin IS NOT NULL AND marketingSeries IS NOT NULL)
SELECT s.marketingSeries, d.snapshot_date, coalesce(matched, 0) AS matched_cars,
  100 * product(coalesce(step, 1)) OVER (PARTITION BY s.marketingSeries ORDER BY d.pos) AS price_index
FROM series s CROSS JOIN dates d LEFT JOIN steps ON steps.marketingSeries = s.marketingSeries AND steps.pos = d.pos
"""

MARKUP_BREAKDOWN_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
n AS (SELECT *, CAST(coalesce(price_dioTotalMsrp, 0) AS DECIMAL(12,2)) AS accessories FROM l WHERE snapshot_date = (SELECT max(snapshot_date) FROM l)),
s AS (SELECT dealerCd, count(*) FILTER (WHERE accessories > 0) / count(*) AS accessory_share FROM n GROUP BY dealerCd)
SELECT vin, n.dealerCd, dealerMarketingName, markup, accessories, markup - accessories AS adjustment, accessory_share
FROM n LEFT JOIN s ON n.dealerCd = s.dealerCd WHERE price_advertizedPrice > 0 AND markup IS NOT NULL
"""

SEASON_MARKUP_CHANGES_SQL = f"""
WITH rows AS (
  SELECT 'archived' AS season, dealerCd, marketingSeries, vin, snapshot_date, advertizedPrice AS price, advertizedPrice - totalMsrp AS markup FROM archived_listings
  UNION ALL SELECT 'current', dealerCd, marketingSeries, vin, snapshot_date, price_advertizedPrice, markup FROM ({LISTINGS_SQL})),
cars AS (SELECT * FROM rows WHERE price > 0 AND markup IS NOT NULL AND vin IS NOT NULL AND dealerCd IS NOT NULL AND marketingSeries IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, dealerCd, marketingSeries, vin ORDER BY snapshot_date, markup) = 1),
averages AS (SELECT dealerCd, marketingSeries, count(*) FILTER (WHERE season = 'archived') AS archived_cars,
    CAST(sum(markup) FILTER (WHERE season = 'archived') AS DOUBLE) / nullif(count(*) FILTER (WHERE season = 'archived'), 0) AS archived_average,
    count(*) FILTER (WHERE season = 'current') AS current_cars,
    CAST(sum(markup) FILTER (WHERE season = 'current') AS DOUBLE) / nullif(count(*) FILTER (WHERE season = 'current'), 0) AS current_average
  FROM cars GROUP BY ALL)
SELECT *, current_average - archived_average AS change FROM averages
"""
