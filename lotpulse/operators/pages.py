"""Landed inventory response pages: usability, unpacking and crawl completeness.

A page body is parsed once, for the pagination header and the listing array. Listings stay
JSON text at first, so that one odd listing never costs the others, and each job then reads
the fields that it needs. Invalid or truncated bodies parse to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.columns import is_whole_json, json_fields, whole_json_object
from lotpulse.schemas import LISTING_SCHEMA

SEARCH_KEYS = ("snapshot_date", "region", "series")
PAGE_KEYS = SEARCH_KEYS + ("page_no",)
_REPLY = """data: struct<locateVehiclesByZip: struct<
    pagination: struct<totalPages: string>, vehicleSummary: array<string>>>"""
_RECORD = """vin string, dealerCd string, dealerMarketingName string, marketingSeries string, year string,
    distance string, price struct<advertizedPrice: string, totalMsrp: string>, model struct<modelCd: string>,
    options array<string>"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the facts that decide usability, and their listings as JSON texts.

    ``has_summary`` and ``has_pagination`` tell whether the listing array and the pagination
    object are there; both are false for a body that is not valid JSON.
    """
    reply = F.col("parsed.data.locateVehiclesByZip")
    return pages.select(
        "page_id",
        *PAGE_KEYS,
        "fetched_at",
        "http_status",
        "body",
        whole_json_object("body", _REPLY).alias("parsed"),
    ).select(
        "page_id",
        *PAGE_KEYS,
        "fetched_at",
        "http_status",
        "body",
        reply["vehicleSummary"].alias("summary"),
        reply["pagination"].isNotNull().alias("has_pagination"),
        reply["pagination"]["totalPages"].try_cast("int").alias("total_pages"),
    ).withColumn("has_summary", F.col("summary").isNotNull())


def page_problem() -> Column:
    """The first reason a parsed page is unusable, or null for a usable page."""
    return F.when(F.col("http_status") != 200, F.lit("status")).when(
        ~(F.col("has_pagination") & F.col("has_summary")),
        # Only these few bodies are looked at again.
        F.when(is_whole_json("body"), F.lit("shape")).otherwise(F.lit("unparsable")),
    )


def page_errors(pages: DataFrame) -> DataFrame:
    """Landed pages that cannot be used, with the first failing reason."""
    return (
        parse_pages(pages)
        .withColumn("reason", page_problem())
        .where(F.col("reason").isNotNull())
        .select("page_id", *PAGE_KEYS, "http_status", "reason")
    )


def usable_pages(pages: DataFrame, require_pagination: bool = True) -> DataFrame:
    """Pages fetched with status 200 whose body holds the listing array
    (and the pagination object when ``require_pagination``)."""
    parsed = parse_pages(pages).where((F.col("http_status") == 200) & F.col("has_summary"))
    if require_pagination:
        parsed = parsed.where(F.col("has_pagination"))
    return parsed


def latest_usable_copies(pages: DataFrame) -> DataFrame:
    """Usable pages, one per (snapshot_date, region, series, page_no): the latest fetch,
    then the highest page id.

    A grouped ``max_by`` rather than a window: each map task keeps only its best copy of a
    page before the shuffle, so a page fetched very many times never lands whole in one task.
    """
    usable = usable_pages(pages, require_pagination=False)
    best = F.max_by(
        F.struct("page_id", "fetched_at", "http_status", "summary"), F.struct("fetched_at", "page_id")
    )
    return usable.groupBy(*PAGE_KEYS).agg(best.alias("p")).select(
        *PAGE_KEYS,
        F.col("p.page_id").alias("page_id"),
        F.col("p.fetched_at").alias("fetched_at"),
        F.col("p.http_status").alias("http_status"),
        F.col("p.summary").alias("summary"),
    )


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One raw listing record per element of each usable page's listing array.

    A page fetched more than once contributes only its latest usable copy. Prices come
    out as exact decimals.
    """
    items = latest_usable_copies(pages).select(*PAGE_KEYS, F.posexplode("summary").alias("position", "item"))
    records = items.select(*PAGE_KEYS, F.col("position").cast("int").alias("position"), json_fields("item", _RECORD).alias("r"))
    return records.select(
        *PAGE_KEYS,
        "position",
        "r.vin",
        "r.dealerCd",
        "r.dealerMarketingName",
        "r.marketingSeries",
        F.col("r.year").try_cast("int").alias("year"),
        F.col("r.distance").try_cast("double").alias("distance"),
        F.col("r.price.advertizedPrice").try_cast("decimal(12,2)").alias("advertizedPrice"),
        F.col("r.price.totalMsrp").try_cast("decimal(12,2)").alias("totalMsrp"),
        F.col("r.model.modelCd").alias("modelCd"),
        F.array_size("r.options").cast("int").alias("option_count"),
    )


def missing_pages(pages: DataFrame, active_regions: DataFrame) -> DataFrame:
    """Expected pages of every search that have no usable copy.

    Every (snapshot_date, series) seen in the pages is searched in every ``region`` of
    ``active_regions``. A search expects pages 1..N, N the largest ``totalPages`` among its
    usable pages, and page 1 alone when N is 0, negative or unknown.
    """
    usable = usable_pages(pages)
    # Each pair is a search that the crawl makes, so the pages outnumber the result.
    searches = pages.select("snapshot_date", "series").distinct().join(active_regions.select("region"))
    totals = usable.groupBy(*SEARCH_KEYS).agg(F.max("total_pages").alias("total_pages"))
    expected = searches.join(totals, list(SEARCH_KEYS), "left").select(
        *SEARCH_KEYS,
        F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce("total_pages", F.lit(0)), F.lit(1)))).alias("page_no"),
    )
    have = usable.select(*PAGE_KEYS).distinct()
    return expected.join(have, list(PAGE_KEYS), "left_anti").select(
        *SEARCH_KEYS, F.col("page_no").cast("int").alias("page_no")
    )


def unpack_listing_records(pages: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Full landed listing records from the usable pages, shaped like landed listing rows.

    A field of an unexpected type becomes null without losing the rest of the record. The record
    gets the path its region file would have (``<date>/<date>-<region>.json``) and the
    page's fetch time as its landing time; ``keep_keys`` also keeps the page's
    ``snapshot_date`` and ``region``.
    """
    items = latest_usable_copies(pages).select("snapshot_date", "region", "fetched_at", F.explode("summary").alias("item"))
    fields = LISTING_SCHEMA.toDDL()
    items = items.select("snapshot_date", "region", "fetched_at", json_fields("item", fields).alias("record"))
    day = F.date_format("snapshot_date", "yyyy-MM-dd")
    keys = [F.col("snapshot_date"), F.col("region")] if keep_keys else []
    return items.select(
        F.concat(day, F.lit("/"), day, F.lit("-"), F.col("region"), F.lit(".json")).alias("source_path"),
        F.col("fetched_at").alias("landed_at"),
        "record.*",
        *keys,
    )


def counted_replies(pages: DataFrame) -> DataFrame:
    """One row per page of a search over all series: its latest usable reply's listings, as JSON texts.

    ``total_pages`` is the largest that any usable reply to the page names.
    """
    latest = F.max_by("summary", F.struct("fetched_at", "page_id"))
    return usable_pages(pages).groupBy("snapshot_date", "region", "page_no").agg(
        latest.alias("summary"), F.max("total_pages").alias("total_pages")
    )


def search_completeness(replies: DataFrame, searches: DataFrame) -> DataFrame:
    """For each ``(snapshot_date, region)`` its number of ``pages``, those ``missing``, and if it is complete."""
    found = replies.groupBy("snapshot_date", "region").agg(
        F.max("total_pages").alias("total_pages"), F.collect_set("page_no").alias("found")
    )
    pages = F.greatest(F.coalesce("total_pages", F.lit(1)), F.lit(1))
    missing = F.array_except(F.sequence(F.lit(1), "pages"), F.coalesce("found", F.array().cast("array<int>")))
    return (
        searches.join(found, ["snapshot_date", "region"], "left")
        .withColumn("pages", pages)
        .select("snapshot_date", "region", "pages", missing.alias("missing"))
        .withColumn("landed", F.size("missing") == 0)
    )


def search_records(replies: DataFrame, completeness: DataFrame) -> DataFrame:
    """``snapshot_date, region, landed, record``: every listing in the replies to expected pages, as JSON text."""
    return (
        replies.join(completeness.select("snapshot_date", "region", "pages", "landed"), ["snapshot_date", "region"])
        .where(F.col("page_no").between(1, F.col("pages")))
        .select("snapshot_date", "region", "landed", F.explode("summary").alias("record"))
    )
