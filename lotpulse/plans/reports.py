"""The three daily reports and the tables right under them.

* ``dealer_markups``: how much each dealer name marks up, from a recency-first sample;
* ``new_from_low_markup_dealers``: cars newly listed among low-markup dealers;
* ``new_without_markup``: newly listed cars advertised less than 500 above MSRP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators import markups as mk
from lotpulse.operators import reports as rp
from lotpulse.operators.dealers import extract_dealers as _extract_dealers
from lotpulse.operators.dealers import enrich_listings as _enrich_listings
from lotpulse.operators.dealers import join_violations as _join_violations
from lotpulse.operators.dealers import unseen_dealers as _unseen_dealers
from lotpulse.plans import base
from lotpulse.plans.base import DEALER_DOCUMENTS_SQL, DEALERS_SQL, ENRICHED_SQL, LISTINGS_SQL
from lotpulse.schemas import DEALER_ATTRIBUTES, DEALER_COLUMNS, ENRICHED_COLUMNS


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    """The flat, de-duplicated daily listings table with markup."""
    return base.listings(spark, root)


def refresh_dealers(spark: SparkSession, root: str) -> DataFrame:
    """The dealer dimension extended with dealers whose documents are new."""
    return base.dealers(spark, root)


def extract_dealers(spark: SparkSession, root: str) -> DataFrame:
    """One flat dealer record per usable dealer document file."""
    return _extract_dealers(base.dealer_documents(spark, root))


def unseen_dealers(spark: SparkSession, root: str) -> DataFrame:
    """Dealer document files whose code the stored dimension lacks, marked usable or not."""
    return _unseen_dealers(base.dealer_documents(spark, root), base.dealer_directory(spark, root))


def join_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the dealer codes that would make enrichment fail."""
    return _join_violations(base.listings(spark, root), base.dealers(spark, root))


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with dealer details, for the dates on which every listing matches one dealer."""
    return base.enriched(spark, root)


def _profile(spark: SparkSession, root: str, early_stop: bool = True, days: list | None = None) -> DataFrame:
    return mk.dealer_markups(
        base.passing_listings(spark, root, days), early_stop=early_stop, dimension=base.dealer_dimension(spark, root)
    )


def _report_days(days: list) -> tuple:
    if len(days) < 2:
        raise ValueError(f"new-listing reports need two snapshot dates, found {len(days)}")
    return days[-1], days[-2]


def _enriched_days(spark: SparkSession, root: str, days: tuple) -> DataFrame:
    """Enriched rows of the given passing days only."""
    return _enrich_listings(base.listings_on(spark, root, list(days)), base.dealers(spark, root))


def dealer_markups(spark: SparkSession, root: str) -> DataFrame:
    """Markup profile per dealer name as of the newest snapshot, with the early stop."""
    return _profile(spark, root)


def dealer_markups_full(spark: SparkSession, root: str) -> DataFrame:
    """Markup profile per dealer name without the early stop, so no name is dropped."""
    return _profile(spark, root, early_stop=False)


def low_markup_dealers(spark: SparkSession, root: str) -> DataFrame:
    """Dealer names whose sampled average markup is strictly below 500."""
    return mk.low_markup_names(_profile(spark, root))


def recent_sample(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer name's recency-first sample of up to ten priced listings."""
    sample = mk.recent_sample(mk.priced_named(base.listings(spark, root)))
    return sample.select(
        mk.NAME, F.col("rank").cast("int").alias("rank"), "snapshot_date", "vin", "dealerCd", "markup"
    )


def sample_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per date, how many dealer names are still short of a full sample, and the cutoff."""
    return mk.sample_cutoff(mk.priced_named(base.listings(spark, root)))


def top_markups(spark: SparkSession, root: str) -> DataFrame:
    """Per date and dealer name, the ten listings with the highest markup."""
    top = mk.top_markups(mk.priced_named(base.listings(spark, root)))
    return top.select(
        "snapshot_date", mk.NAME, F.col("rank").cast("int").alias("rank"), "vin", "dealerCd", "markup"
    )


def new_without_markup(spark: SparkSession, root: str) -> DataFrame:
    """Cars new in the newest snapshot with a markup under 500."""
    dates = _report_days(base.passing_days(spark, root))
    return rp.new_without_markup(_enriched_days(spark, root, dates), dates=dates).select(*ENRICHED_COLUMNS)


def new_from_low_markup_dealers(spark: SparkSession, root: str) -> DataFrame:
    """Cars new among the listings of low-markup dealers in the newest snapshot."""
    days = base.passing_days(spark, root)
    dates = _report_days(days)
    profile = _profile(spark, root, days=days)
    return rp.new_from_low_markup_dealers(_enriched_days(spark, root, dates), profile, dates=dates).select(
        *ENRICHED_COLUMNS
    )


def highest_markup_listings(spark: SparkSession, root: str) -> DataFrame:
    """The hundred highest-markup listings of the newest enriched snapshot."""
    days = base.passing_days(spark, root)
    if not days:
        return rp.highest_markup_listings(base.enriched(spark, root))
    return rp.highest_markup_listings(_enriched_days(spark, root, (days[-1],)), latest=days[-1])


# ---------------------------------------------------------------- reference SQL

NORMALIZED_LISTINGS_SQL = LISTINGS_SQL

REFRESHED_DEALERS_SQL = DEALERS_SQL

EXTRACTED_DEALERS_SQL = f"""
SELECT file_name, {", ".join(DEALER_COLUMNS)} FROM ({DEALER_DOCUMENTS_SQL}) WHERE valid
"""

UNSEEN_DEALER_FILES_SQL = f"""
SELECT file_name, dealerCd, coalesce(valid, false) AS valid FROM ({DEALER_DOCUMENTS_SQL})
WHERE dealerCd NOT IN (SELECT dealerCd FROM dealer_directory WHERE dealerCd IS NOT NULL)
"""

JOIN_VIOLATIONS_SQL = f"""
WITH l AS ({LISTINGS_SQL}), d AS ({DEALERS_SQL}),
m AS (SELECT dealerCd, count(*) AS matches FROM d GROUP BY dealerCd),
c AS (SELECT snapshot_date, dealerCd, count(*) AS listings FROM l GROUP BY ALL)
SELECT c.snapshot_date, c.dealerCd, c.listings, coalesce(m.matches, 0) AS matches
FROM c LEFT JOIN m ON c.dealerCd = m.dealerCd WHERE coalesce(m.matches, 0) <> 1
"""

ENRICHED_LISTINGS_SQL = ENRICHED_SQL

_PRICED_SQL = f"""
SELECT * FROM ({ENRICHED_SQL}) WHERE markup IS NOT NULL AND dealerMarketingName IS NOT NULL
"""


def _profile_sql(priced: str, early_stop: bool) -> str:
    firsts = ",\n  ".join(
        f"arg_min({c}, CASE WHEN {c} IS NOT NULL THEN rn END) AS {c}" for c in ("dealerCd",) + DEALER_ATTRIBUTES
    )
    cutoff_filter = (
        "WHERE newest >= coalesce((SELECT max(d) FROM status WHERE short = 0), DATE '0001-01-01')"
        if early_stop
        else ""
    )
    return f"""
WITH p AS ({priced}),
s AS (SELECT *, row_number() OVER (PARTITION BY dealerMarketingName
        ORDER BY snapshot_date DESC, markup DESC, vin ASC NULLS LAST, dealerCd ASC NULLS LAST) AS rn FROM p),
nd AS (SELECT dealerMarketingName AS n, snapshot_date AS d, count(*) AS c FROM p GROUP BY ALL),
dates AS (SELECT DISTINCT d FROM nd),
status AS (SELECT d, count(*) FILTER (WHERE tot < 10) AS short FROM (
    SELECT dates.d, nd.n, sum(nd.c) AS tot FROM dates JOIN nd ON nd.d >= dates.d GROUP BY ALL) GROUP BY d),
prof AS (SELECT dealerMarketingName, max(snapshot_date) AS newest,
  {firsts},
  count(*) AS number_of_cars_with_markup, min(markup) AS minimum_markup,
  CAST(sum(markup) AS DOUBLE) / count(*) AS average_markup, max(markup) AS maximum_markup
  FROM s WHERE rn <= 10 GROUP BY dealerMarketingName)
SELECT (SELECT max(snapshot_date) FROM p) AS snapshot_date, dealerMarketingName,
  {", ".join(("dealerCd",) + DEALER_ATTRIBUTES)},
  number_of_cars_with_markup, minimum_markup, average_markup, maximum_markup
FROM prof {cutoff_filter}
"""


DEALER_MARKUP_PROFILE_SQL = _profile_sql(_PRICED_SQL, early_stop=True)

DEALER_MARKUP_PROFILE_FULL_SQL = _profile_sql(_PRICED_SQL, early_stop=False)

LOW_MARKUP_DEALERS_SQL = f"""
SELECT dealerMarketingName, average_markup FROM ({DEALER_MARKUP_PROFILE_SQL}) WHERE average_markup < 500
"""

_LISTED_PRICED_SQL = f"""
SELECT * FROM ({LISTINGS_SQL}) WHERE markup IS NOT NULL AND dealerMarketingName IS NOT NULL
"""

RECENT_SAMPLE_SQL = f"""
SELECT dealerMarketingName, CAST(rn AS INTEGER) AS rank, snapshot_date, vin, dealerCd, markup FROM (
  SELECT *, row_number() OVER (PARTITION BY dealerMarketingName
    ORDER BY snapshot_date DESC, markup DESC, vin ASC NULLS LAST, dealerCd ASC NULLS LAST) AS rn
  FROM ({_LISTED_PRICED_SQL})
) WHERE rn <= 10
"""

SAMPLE_CUTOFF_SQL = f"""
WITH p AS ({_LISTED_PRICED_SQL}),
nd AS (SELECT dealerMarketingName AS n, snapshot_date AS d, count(*) AS c FROM p GROUP BY ALL),
dates AS (SELECT DISTINCT d FROM nd),
status AS (SELECT d, count(*) AS names_seen, count(*) FILTER (WHERE tot < 10) AS names_short FROM (
    SELECT dates.d, nd.n, sum(nd.c) AS tot FROM dates JOIN nd ON nd.d >= dates.d GROUP BY ALL) GROUP BY d)
SELECT d AS snapshot_date, names_seen, names_short,
  coalesce(d = (SELECT max(d) FROM status WHERE names_short = 0), false) AS is_cutoff
FROM status
"""

TOP_MARKUPS_SQL = f"""
SELECT snapshot_date, dealerMarketingName, CAST(rn AS INTEGER) AS rank, vin, dealerCd, markup FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, dealerMarketingName
    ORDER BY markup DESC, vin ASC NULLS LAST, dealerCd ASC NULLS LAST) AS rn
  FROM ({_LISTED_PRICED_SQL})
) WHERE rn <= 10
"""

_ENRICHED_COLS_SQL = ", ".join(ENRICHED_COLUMNS)

NEW_WITHOUT_MARKUP_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
dd AS (SELECT DISTINCT snapshot_date FROM e ORDER BY snapshot_date DESC LIMIT 2),
lp AS (SELECT max(snapshot_date) AS l, min(snapshot_date) AS p FROM dd)
SELECT {_ENRICHED_COLS_SQL} FROM e
WHERE snapshot_date = (SELECT l FROM lp)
  AND NOT EXISTS (SELECT 1 FROM e AS q WHERE q.snapshot_date = (SELECT p FROM lp) AND q.vin IS NOT DISTINCT FROM e.vin)
  AND markup < 500
"""

NEW_FROM_LOW_MARKUP_DEALERS_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
low AS (SELECT dealerMarketingName FROM ({DEALER_MARKUP_PROFILE_SQL}) WHERE average_markup < 500),
dd AS (SELECT DISTINCT snapshot_date FROM e ORDER BY snapshot_date DESC LIMIT 2),
lp AS (SELECT max(snapshot_date) AS l, min(snapshot_date) AS p FROM dd),
el AS (SELECT * FROM e WHERE dealerMarketingName IN (SELECT dealerMarketingName FROM low))
SELECT {_ENRICHED_COLS_SQL} FROM el
WHERE snapshot_date = (SELECT l FROM lp)
  AND NOT EXISTS (SELECT 1 FROM el AS q WHERE q.snapshot_date = (SELECT p FROM lp) AND q.vin IS NOT DISTINCT FROM el.vin)
"""

HIGHEST_MARKUP_LISTINGS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT CAST(rn AS INTEGER) AS rank, vin, dealerCd, dealerMarketingName, model_marketingTitle,
       price_advertizedPrice, price_totalMsrp, markup FROM (
  SELECT *, row_number() OVER (ORDER BY markup DESC, vin ASC NULLS LAST, dealerCd ASC NULLS LAST,
                                        options ASC NULLS LAST, dealerMarketingName ASC NULLS LAST,
                                        model_marketingTitle ASC NULLS LAST, price_advertizedPrice ASC NULLS LAST,
                                        price_totalMsrp ASC NULLS LAST) AS rn
  FROM e WHERE snapshot_date = (SELECT max(snapshot_date) FROM e) AND markup IS NOT NULL
) WHERE rn <= 100
"""

