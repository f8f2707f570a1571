"""Report history: the daily reports recomputed as of every past snapshot date.

The as-of computations run as one set-based job over the whole history (see
``lotpulse.operators.backfill``), so their cost grows with the answer, not with the
number of dates times the history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators import backfill as bf
from lotpulse.operators import markups as mk
from lotpulse.operators.reports import report_dates
from lotpulse.operators.snapshots import union_batches
from lotpulse.plans import base
from lotpulse.plans.base import ENRICHED_SQL
from lotpulse.schemas import DEALER_COLUMNS
from lotpulse.session import ensure_checkpoint_dir

# The columns the report history reads from the enriched listings.
HISTORY_COLUMNS = ("snapshot_date", "vin", "dealerCd", mk.NAME, "markup")
REPORT_WITHOUT_MARKUP = "without_markup"
REPORT_LOW_MARKUP_DEALER = "low_markup_dealer"
_REPORT_COLUMNS = ("snapshot_date", "vin", "dealerCd", mk.NAME, "markup")


def enriched_history(spark: SparkSession, root: str) -> DataFrame:
    """The enriched listings, narrowed to the history columns and checkpointed.

    Every as-of computation reads the same enriched rows several times (date positions,
    samples, both report days); the narrow copy in the shared checkpoint folder is built
    once, so the whole-row de-duplication and the dealer join run a single time.
    """
    ensure_checkpoint_dir(spark)
    return base.enriched(spark, root).select(*HISTORY_COLUMNS).checkpoint()


def backfill_dealer_markups(spark: SparkSession, root: str) -> DataFrame:
    """The dealer markup profile as of every snapshot date."""
    return bf.markup_history(enriched_history(spark, root))


def dealer_markup_profile_as_of(spark: SparkSession, root: str, as_of: date | None = None,
                                enriched: DataFrame | None = None) -> DataFrame:
    """The dealer markup report with its dealer details as it stood on every snapshot date, or on ``as_of`` alone.

    ``enriched`` may be the stored enriched listings; otherwise they are derived from the
    landed tables. Dealer details are those known now.
    """
    ensure_checkpoint_dir(spark)
    rows = base.enriched(spark, root) if enriched is None else enriched
    if as_of is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(as_of))
    reports = bf.markup_history(rows.select(*HISTORY_COLUMNS).checkpoint(), dimension=base.dealer_dimension(spark, root))
    return reports if as_of is None else reports.where(F.col("snapshot_date") == F.lit(as_of))


def backfill_new_listing_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both new-listing reports for every snapshot date that has an earlier one."""
    enriched = enriched_history(spark, root)
    history = bf.markup_history(enriched)
    without = bf.new_listings_every_date(enriched).select(
        F.lit(REPORT_WITHOUT_MARKUP).alias("report"), *_REPORT_COLUMNS
    )
    low = bf.new_at_low_markup_dealers_every_date(enriched, history).select(
        F.lit(REPORT_LOW_MARKUP_DEALER).alias("report"), *_REPORT_COLUMNS
    )
    return union_batches(without, low)


def store_history(history: DataFrame, path: str) -> None:
    """Store a report history, one folder per snapshot date.

    Every date is recomputed, so the whole table is replaced: a date whose report is now
    empty loses its old rows, and a rerun writes the same content again.
    """
    (
        history.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def store_reports(spark: SparkSession, root: str, out_root: str) -> list[str]:
    """Store both report histories below ``out_root``; returns the tables' paths."""
    histories = {
        "dealer_markups": backfill_dealer_markups,
        "dealer_profiles": dealer_markup_profile_as_of,
        "new_listings": backfill_new_listing_reports,
    }
    for name, history in histories.items():
        store_history(history(spark, root), f"{out_root}/{name}")
    return [f"{out_root}/{name}" for name in histories]


def dealer_markup_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer name's sampled average markup on the previous and the latest snapshot."""
    enriched = enriched_history(spark, root)
    latest, previous = report_dates(enriched)
    before = mk.dealer_markups(enriched.where(F.col("snapshot_date") <= F.lit(previous)), attributes=())
    now = mk.dealer_markups(enriched, attributes=())
    return (
        before.select(mk.NAME, F.col("average_markup").alias("previous_average"))
        .join(now.select(mk.NAME, F.col("average_markup").alias("latest_average")), mk.NAME, "full_outer")
        .select(
            mk.NAME,
            "previous_average",
            "latest_average",
            (F.col("latest_average") - F.col("previous_average")).alias("change"),
        )
    )


# ---------------------------------------------------------------- reference SQL

# Every as-of date D with the priced rows dated on or before it, ranked per name.
_AS_OF_SAMPLE_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
dates AS (SELECT DISTINCT snapshot_date AS d FROM e),
p AS (SELECT * FROM e WHERE markup IS NOT NULL AND dealerMarketingName IS NOT NULL),
s AS (SELECT dates.d AS as_of, p.*, row_number() OVER (PARTITION BY dates.d, p.dealerMarketingName
        ORDER BY p.snapshot_date DESC, p.markup DESC, p.vin ASC NULLS LAST, p.dealerCd ASC NULLS LAST) AS rn
      FROM dates JOIN p ON p.snapshot_date <= dates.d),
nd AS (SELECT dealerMarketingName AS n, snapshot_date AS d, count(*) AS c FROM p GROUP BY ALL),
status AS (SELECT as_of, c, count(*) FILTER (WHERE tot < 10) AS short FROM (
    SELECT a.d AS as_of, c.d AS c, nd.n, sum(nd.c) AS tot
    FROM dates a JOIN dates c ON c.d <= a.d JOIN nd ON nd.d >= c.d AND nd.d <= a.d GROUP BY ALL)
  GROUP BY ALL),
cut AS (SELECT as_of, max(c) FILTER (WHERE short = 0) AS cutoff FROM status GROUP BY as_of),
prof AS (SELECT as_of, dealerMarketingName, max(snapshot_date) AS newest, count(*) AS number_of_cars_with_markup,
  min(markup) AS minimum_markup, CAST(sum(markup) AS DOUBLE) / count(*) AS average_markup,
  max(markup) AS maximum_markup FROM s WHERE rn <= 10 GROUP BY ALL)
"""

MARKUP_HISTORY_SQL = f"""
{_AS_OF_SAMPLE_SQL}
SELECT prof.as_of AS snapshot_date, dealerMarketingName, number_of_cars_with_markup, minimum_markup,
       average_markup, maximum_markup
FROM prof LEFT JOIN cut USING (as_of) WHERE cut.cutoff IS NULL OR prof.newest >= cut.cutoff
"""

DEALER_PROFILE_HISTORY_SQL = f"""
{_AS_OF_SAMPLE_SQL},
details AS (SELECT as_of, dealerMarketingName, {", ".join(f"arg_min({c}, rn) AS {c}" for c in DEALER_COLUMNS)}
  FROM s WHERE rn <= 10 GROUP BY ALL)
SELECT prof.as_of AS snapshot_date, dealerMarketingName, {", ".join(DEALER_COLUMNS)},
       number_of_cars_with_markup, minimum_markup, average_markup, maximum_markup
FROM prof JOIN details USING (as_of, dealerMarketingName) LEFT JOIN cut USING (as_of)
WHERE cut.cutoff IS NULL OR prof.newest >= cut.cutoff
"""

NEW_LISTING_REPORT_HISTORY_SQL = f"""
{_AS_OF_SAMPLE_SQL},
hist AS (SELECT prof.as_of, dealerMarketingName, average_markup FROM prof LEFT JOIN cut USING (as_of)
         WHERE cut.cutoff IS NULL OR prof.newest >= cut.cutoff),
pd AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM dates),
ep AS (SELECT e.*, pd.prev FROM e JOIN pd ON e.snapshot_date = pd.d WHERE pd.prev IS NOT NULL),
low AS (SELECT as_of, dealerMarketingName FROM hist WHERE average_markup < 500)
SELECT 'without_markup' AS report, snapshot_date, vin, dealerCd, dealerMarketingName, markup FROM ep
WHERE markup < 500 AND NOT EXISTS (SELECT 1 FROM e q WHERE q.snapshot_date = ep.prev AND q.vin IS NOT DISTINCT FROM ep.vin)
UNION ALL
SELECT 'low_markup_dealer', snapshot_date, vin, dealerCd, dealerMarketingName, markup FROM ep
WHERE EXISTS (SELECT 1 FROM low WHERE low.as_of = ep.snapshot_date AND low.dealerMarketingName = ep.dealerMarketingName)
  AND NOT EXISTS (SELECT 1 FROM e q JOIN low l ON l.as_of = ep.snapshot_date AND l.dealerMarketingName = q.dealerMarketingName
                  WHERE q.snapshot_date = ep.prev AND q.vin IS NOT DISTINCT FROM ep.vin)
"""

DEALER_MARKUP_CHANGES_SQL = f"""
WITH h AS ({MARKUP_HISTORY_SQL}),
dd AS (SELECT DISTINCT snapshot_date FROM ({ENRICHED_SQL}) ORDER BY snapshot_date DESC LIMIT 2),
p AS (SELECT dealerMarketingName, average_markup FROM h WHERE snapshot_date = (SELECT min(snapshot_date) FROM dd)),
l AS (SELECT dealerMarketingName, average_markup FROM h WHERE snapshot_date = (SELECT max(snapshot_date) FROM dd))
SELECT coalesce(l.dealerMarketingName, p.dealerMarketingName) AS dealerMarketingName,
       p.average_markup AS previous_average, l.average_markup AS latest_average,
       l.average_markup - p.average_markup AS change
FROM p FULL OUTER JOIN l ON p.dealerMarketingName = l.dealerMarketingName
"""
