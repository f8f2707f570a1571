"""Shared inputs of the jobs, as lazy DataFrames over a folder of landed or stored tables.

Every job takes ``(spark, root)`` where ``root`` holds the landed tables
(``listing_snapshots``, ``inventory_pages``, ``dealer_documents``,
``dealer_directory``, ``search_regions``, ``finished_days``). The derived tables
(listings, dealers, enriched listings) are built from them on the fly, so a job's
work grows with the landed data; Catalyst prunes the columns each job needs.

``root`` may also be the folder that the daily job writes to. The derived tables are then
read as stored, only the days that a report needs, with the same results.

The reference SQL strings below state the same derivations in plain SQL over views
named like the landed tables. Jobs carry such SQL where the result can be stated
exactly; tests compare the Spark result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators.dealers import code_pairs, dealer_matches, enrich_listings, passing_dates, refresh_dealers
from lotpulse.operators.listings import flatten_listings, normalize_listings, with_snapshot_date
from lotpulse.operators.snapshots import newest_dates, snapshot_dates
from lotpulse.schemas import (
    DEALER_ATTRIBUTES,
    DEALER_COLUMNS,
    ENRICHED_COLUMNS,
    FLATTENED_STRUCTS,
    LISTING_COLUMNS,
    LISTING_SCALARS,
)
from lotpulse.sources.sinks import table_exists
from lotpulse.sources.tables import (
    DEALER_DIRECTORY,
    DEALER_DOCUMENTS,
    FINISHED_DAYS,
    INVENTORY_PAGES,
    LISTING_SNAPSHOTS,
    SEARCH_REGIONS,
    read_source,
    read_table,
    within_days,
)

# Tables that the daily job keeps below its output folder.
LISTINGS, DEALERS, ENRICHED = "listings", "dealers", "enriched"


def stored_table(spark: SparkSession, root: str, name: str, days: list | None = None) -> DataFrame | None:
    """A table as the daily job stored it below ``root``, or only some of its days; None if there is none."""
    path = f"{root.rstrip('/')}/{name}"
    return read_table(spark, path, days) if table_exists(spark, path) else None


def landed_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, LISTING_SNAPSHOTS)


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, INVENTORY_PAGES)


def dealer_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, DEALER_DOCUMENTS)


def dealer_directory(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, DEALER_DIRECTORY)


def search_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, SEARCH_REGIONS)


def finished_days(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, FINISHED_DAYS)


def listings(spark: SparkSession, root: str) -> DataFrame:
    """The flat, de-duplicated daily listings table."""
    stored = stored_table(spark, root, LISTINGS)
    return normalize_listings(landed_listings(spark, root)) if stored is None else stored.select(*LISTING_COLUMNS)


def sightings(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily listings in which repeats may remain.

    For results that repeats don't change: only the columns in use are read, and the wide rows are
    never compared with each other.
    """
    stored = stored_table(spark, root, LISTINGS)
    if stored is not None:
        return stored.select(*LISTING_COLUMNS)
    return flatten_listings(with_snapshot_date(landed_listings(spark, root)))


def all_days(spark: SparkSession, root: str) -> list:
    """Every snapshot date of the daily listings, oldest first (one value per calendar day)."""
    return sorted(r["snapshot_date"] for r in sightings(spark, root).select("snapshot_date").distinct().collect())


def newest_days(spark: SparkSession, root: str, n: int = 1) -> list:
    """The ``n`` newest snapshot dates, newest first, read from the path column only."""
    stored = stored_table(spark, root, LISTINGS)
    dates = snapshot_dates(landed_listings(spark, root)) if stored is None else stored.select("snapshot_date").distinct()
    return newest_dates(dates, n)


def listings_on(spark: SparkSession, root: str, days: list) -> DataFrame:
    """The daily listings of ``days``; the scan skips the row groups or folders of other days."""
    stored = stored_table(spark, root, LISTINGS, days)
    if stored is not None:
        return stored.select(*LISTING_COLUMNS)
    return normalize_listings(within_days(landed_listings(spark, root), days)).where(F.col("snapshot_date").isin(days))


def dealers(spark: SparkSession, root: str) -> DataFrame:
    """The dealer dimension after refreshing it with the landed documents."""
    stored = stored_table(spark, root, DEALERS)
    if stored is not None:
        return stored.select(*DEALER_COLUMNS)
    return refresh_dealers(dealer_documents(spark, root), dealer_directory(spark, root))


def listing_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (snapshot_date, dealerCd) pairs of the listings, read from two columns."""
    stored = stored_table(spark, root, LISTINGS)
    return code_pairs(with_snapshot_date(landed_listings(spark, root)) if stored is None else stored)


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Listings with dealer attributes, for the dates that pass the join check."""
    stored = stored_table(spark, root, ENRICHED)
    if stored is not None:
        return stored.select(*ENRICHED_COLUMNS)
    return enrich_listings(listings(spark, root), dealers(spark, root), listing_code_pairs(spark, root))


def passing_days(spark: SparkSession, root: str) -> list:
    """The snapshot dates that pass the dealer check, oldest first (one value per day)."""
    return sorted(r["snapshot_date"] for r in enriched_dates(spark, root).collect())


def passing_listings(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """Listings of the days that pass the dealer check, without the dealer attributes.

    The same rows as the enriched listings; jobs that need dealer attributes for a few
    rows only join them on afterwards. The days become a literal filter, which a stored,
    date-partitioned table prunes on.
    """
    if days is None:
        days = passing_days(spark, root)
    stored = stored_table(spark, root, ENRICHED, days)
    if stored is not None:
        return stored.select(*LISTING_COLUMNS)
    return listings(spark, root).where(F.col("snapshot_date").isin(days))


def enriched_dates(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot dates that pass the dealer join check, from the path and code columns only."""
    stored = stored_table(spark, root, ENRICHED)
    if stored is not None:
        return stored.select("snapshot_date").distinct()
    return passing_dates(listing_code_pairs(spark, root), dealers(spark, root))


def dealer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed dealer dimension keyed by code: match count and one row's attributes."""
    return dealer_matches(dealers(spark, root))


# ---------------------------------------------------------------- reference SQL

# The valid snapshot date of a landed row, or NULL outside a dated folder.
SNAPSHOT_DATE_SQL = (
    "CASE WHEN regexp_full_match(split_part(source_path, '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(split_part(source_path, '/', 1), '%Y-%m-%d') AS DATE) END"
)

_FLAT_SQL = ",\n  ".join(
    f"{struct}.{leaf} AS {struct}_{leaf}" for struct, leaves in FLATTENED_STRUCTS for leaf in leaves
)

# The daily listings table derived from the landed listing records.
LISTINGS_SQL = f"""
SELECT DISTINCT * FROM (
 SELECT snapshot_date, {", ".join(LISTING_SCALARS)},
  CASE WHEN options IS NULL THEN NULL
       ELSE array_to_string(list_filter(list_transform(options, lambda o: o.marketingName), lambda x: x IS NOT NULL), ', ')
  END AS options,
  cab, bed,
  {_FLAT_SQL},
  price.advertizedPrice - price.totalMsrp AS markup
 FROM (SELECT *, {SNAPSHOT_DATE_SQL} AS snapshot_date FROM listing_snapshots)
 WHERE snapshot_date IS NOT NULL
)
"""

_ORG = (
    "'$.showDealerLocatorDataArea.dealerLocator[0].dealerLocatorDetail[0].dealerParty.specifiedOrganization'"
)

# One flat record per dealer document file named *.json, with its validity.
DEALER_DOCUMENTS_SQL = f"""
SELECT file_name, dealerCd, json_type(org) = 'OBJECT' AS valid,
  json_extract_string(org, '$.companyName.value') AS dealerName,
  list_filter(from_json(json_extract(org, '$.primaryContact[0].telephoneCommunication'),
      '[{{"channelCode": {{"value": "VARCHAR"}}, "completeNumber": {{"value": "VARCHAR"}}}}]'),
      lambda x: x.channelCode.value = 'Phone')[1].completeNumber.value AS phoneNumber,
  list_filter(from_json(json_extract(org, '$.primaryContact[0].uricommunication'),
      '[{{"channelCode": {{"value": "VARCHAR"}}, "uriid": {{"value": "VARCHAR"}}}}]'),
      lambda x: x.channelCode.value = 'Website')[1].uriid.value AS webSite,
  json_extract_string(org, '$.primaryContact[0].postalAddress.lineOne.value') AS postalAddress,
  json_extract_string(org, '$.primaryContact[0].postalAddress.cityName.value') AS cityName,
  json_extract_string(org, '$.primaryContact[0].postalAddress.stateOrProvinceCountrySubDivisionID.value') AS state,
  json_extract_string(org, '$.primaryContact[0].postalAddress.postcode.value') AS zipCode
FROM (
  SELECT file_name, split_part(file_name, '.', 1) AS dealerCd,
         CASE WHEN json_valid(body) THEN json_extract(body, {_ORG}) END AS org
  FROM dealer_documents WHERE file_name LIKE '%.json'
)
"""

_DEALER_COLS_SQL = ", ".join(("dealerCd",) + DEALER_ATTRIBUTES)

# The dealer dimension after the refresh: stored rows plus one row per new valid code.
DEALERS_SQL = f"""
SELECT {_DEALER_COLS_SQL} FROM dealer_directory
UNION ALL
SELECT {_DEALER_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY dealerCd ORDER BY file_name) AS rn
  FROM ({DEALER_DOCUMENTS_SQL}) d
  WHERE valid AND dealerCd NOT IN (SELECT dealerCd FROM dealer_directory WHERE dealerCd IS NOT NULL)
) WHERE rn = 1
"""

# Listings with dealer attributes, for dates where every row matches exactly one dealer.
ENRICHED_SQL = f"""
WITH l AS ({LISTINGS_SQL}),
d AS ({DEALERS_SQL}),
m AS (SELECT dealerCd, count(*) AS matches FROM d GROUP BY dealerCd),
bad AS (SELECT DISTINCT l.snapshot_date FROM l LEFT JOIN m ON l.dealerCd = m.dealerCd
        WHERE coalesce(m.matches, 0) <> 1)
SELECT l.*, {", ".join("d." + c for c in DEALER_ATTRIBUTES)}
FROM l JOIN d ON l.dealerCd = d.dealerCd
WHERE l.snapshot_date NOT IN (SELECT snapshot_date FROM bad)
"""
