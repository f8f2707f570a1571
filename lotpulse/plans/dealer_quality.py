"""Data-quality views of the dealer dimension: gaps in contact data and stale stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.columns import blank
from lotpulse.operators.dealers import extract_dealers
from lotpulse.plans import base
from lotpulse.plans.base import DEALER_DOCUMENTS_SQL, DEALERS_SQL, LISTINGS_SQL
from lotpulse.schemas import DEALER_ATTRIBUTES, DEALER_COLUMNS
from lotpulse.sources.tables import ARCHIVED_DEALERS, ARCHIVED_LISTINGS, DEALER_DIRECTORY, read_source

CONTACT_FIELDS = ("phoneNumber", "webSite", "postalAddress", "zipCode")


def _names_where(conditions: dict[str, F.Column]) -> F.Column:
    """The names whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions.items()]), lambda x: x.isNotNull()
    )


def dealer_contact_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dealers in the refreshed dimension lacking a phone, website, street address or postcode."""
    missing = _names_where({c: blank(c) for c in CONTACT_FIELDS})
    return (
        base.dealers(spark, root)
        .select("dealerCd", "dealerName", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )


def dealer_doc_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored dealer rows that disagree with the dealer's current document."""
    current = (
        extract_dealers(base.dealer_documents(spark, root))
        .groupBy("dealerCd")
        .agg(F.min_by(F.struct(*DEALER_ATTRIBUTES), F.col("file_name")).alias("doc"))
    )
    stored = base.dealer_directory(spark, root)
    changed = _names_where(
        {c: ~stored[c].eqNullSafe(current["doc"].getField(c)) for c in DEALER_ATTRIBUTES}
    )
    return (
        stored.join(current, "dealerCd")
        .select("dealerCd", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def stale_directory_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored dealers, archived ones included, that no current listing names, with the last day they listed a car."""
    stored = read_source(spark, root, DEALER_DIRECTORY).select(F.lit("directory").alias("source"), *DEALER_COLUMNS).unionByName(
        read_source(spark, root, ARCHIVED_DEALERS).select(F.lit("archive").alias("source"), *DEALER_COLUMNS)
    )
    current = base.listing_code_pairs(spark, root).select("dealerCd").distinct()
    last = read_source(spark, root, ARCHIVED_LISTINGS).groupBy("dealerCd").agg(F.max("snapshot_date").alias("last_listed"))
    return stored.join(current, "dealerCd", "left_anti").join(last, "dealerCd", "left").select(
        "source", *DEALER_COLUMNS, "last_listed"
    )


# ---------------------------------------------------------------- reference SQL

STALE_DIRECTORY_ROWS_SQL = f"""
WITH stored AS (SELECT 'directory' AS source, {", ".join(DEALER_COLUMNS)} FROM dealer_directory
  UNION ALL SELECT 'archive', {", ".join(DEALER_COLUMNS)} FROM archived_dealers)
SELECT s.*, (SELECT max(snapshot_date) FROM archived_listings a WHERE a.dealerCd = s.dealerCd) AS last_listed
FROM stored s WHERE NOT EXISTS (SELECT 1 FROM ({LISTINGS_SQL}) l WHERE l.dealerCd = s.dealerCd)
"""

DEALER_CONTACT_GAPS_SQL = f"""
SELECT dealerCd, dealerName, list_filter([
  CASE WHEN coalesce(regexp_replace(phoneNumber, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'phoneNumber' END,
  CASE WHEN coalesce(regexp_replace(webSite, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'webSite' END,
  CASE WHEN coalesce(regexp_replace(postalAddress, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'postalAddress' END,
  CASE WHEN coalesce(regexp_replace(zipCode, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'zipCode' END], lambda x: x IS NOT NULL) AS missing
FROM ({DEALERS_SQL})
WHERE coalesce(regexp_replace(phoneNumber, '^\\s+|\\s+$', '', 'g'), '') = '' OR coalesce(regexp_replace(webSite, '^\\s+|\\s+$', '', 'g'), '') = ''
   OR coalesce(regexp_replace(postalAddress, '^\\s+|\\s+$', '', 'g'), '') = '' OR coalesce(regexp_replace(zipCode, '^\\s+|\\s+$', '', 'g'), '') = ''
"""

DEALER_DOC_CHANGES_SQL = f"""
WITH cur AS (SELECT * FROM ({DEALER_DOCUMENTS_SQL}) WHERE valid
             QUALIFY row_number() OVER (PARTITION BY dealerCd ORDER BY file_name) = 1),
ch AS (SELECT s.dealerCd, list_filter([{", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM cur.{c} THEN '{c}' END" for c in DEALER_ATTRIBUTES
)}], lambda x: x IS NOT NULL) AS changed
       FROM dealer_directory s JOIN cur USING (dealerCd))
SELECT dealerCd, changed FROM ch WHERE len(changed) > 0
"""
