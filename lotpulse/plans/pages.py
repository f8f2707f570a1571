"""Listings rebuilt from the raw response pages, the path a fresh crawl takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.operators.listings import normalize_listings
from lotpulse.operators.pages import counted_replies, search_completeness, search_records, unpack_listing_records
from lotpulse.plans import base
from lotpulse.schemas import LANDED_SCHEMA, LISTING_SCHEMA
from lotpulse.session import new_work_folder
from lotpulse.sources.sinks import write_raw_listings, write_searches
from lotpulse.sources.tables import RESPONSE_PAGES, read_source


def pages_listings(spark: SparkSession, root: str) -> DataFrame:
    """The daily listings table built from the landed response pages."""
    return normalize_listings(unpack_listing_records(base.landed_pages(spark, root)))


def land_pages(spark: SparkSession, root: str, raw_root: str) -> None:
    """Store the listing records of the response pages as JSON by snapshot date and region.

    Rewriting a day replaces that day's earlier copy and leaves other days alone.
    """
    records = unpack_listing_records(base.landed_pages(spark, root), keep_keys=True)
    write_raw_listings(records.drop("source_path"), raw_root)


def read_landed_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read records stored by :func:`land_pages` back as landed listing rows.

    The stored files are JSON Lines below ``snapshot_date=`` and ``region=`` folders, so
    they are read line by line (not as multi-line arrays) with the declared schema.
    """
    fields = [f for f in LANDED_SCHEMA.fields if f.name != "source_path"]
    schema = T.StructType(fields + [T.StructField("snapshot_date", T.DateType()), T.StructField("region", T.StringType())])
    stored = spark.read.schema(schema).option("mode", "FAILFAST").json(raw_root)
    day = F.date_format("snapshot_date", "yyyy-MM-dd")
    return stored.select(
        F.concat(day, F.lit("/"), day, F.lit("-"), F.col("region"), F.lit(".json")).alias("source_path"),
        *[f.name for f in LANDED_SCHEMA.fields if f.name != "source_path"],
    )


def land_searches(pages: DataFrame, active_regions: DataFrame, raw_root: str) -> DataFrame:
    """Store the listings of every complete search below ``raw_root``, by day and region; returns a row per search.

    A search is one region on one day; every active region is searched on every day of ``pages``. An
    incomplete search lacks the pages in ``missing`` and leaves its earlier copy untouched. Landing the
    same pages again writes the same records.
    """
    spark = pages.sparkSession
    folder = new_work_folder(spark, "replies")
    counted_replies(pages).write.parquet(folder)
    replies = spark.read.parquet(folder)
    days = pages.select("snapshot_date").distinct()
    # Each pair is a search that the crawl makes, so the pages outnumber the searches.
    searches = pages.select("snapshot_date", "region").union(days.join(active_regions.select("region"))).distinct()
    completeness = search_completeness(replies, searches)
    records = search_records(replies, completeness)
    complete = [(r["snapshot_date"], r["region"]) for r in completeness.where("landed").select("snapshot_date", "region").collect()]
    write_searches(records.where("landed").drop("landed"), complete, raw_root)
    counts = records.groupBy("snapshot_date", "region").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(F.from_json("record", "vin string")["vin"]).alias("vins")
    )
    return completeness.join(counts, ["snapshot_date", "region"], "left").na.fill(0, ["records", "vins"])


def read_searches(spark: SparkSession, raw_root: str) -> DataFrame:
    """Records stored by :func:`land_searches` as landed listing rows, the input of the daily job."""
    schema = T.StructType([*LISTING_SCHEMA.fields, T.StructField("snapshot_date", T.DateType()), T.StructField("region", T.StringType())])
    stored = spark.read.schema(schema).json(raw_root)
    day = F.date_format("snapshot_date", "yyyy-MM-dd")
    return stored.select(
        F.concat(day, F.lit("/"), day, F.lit("-"), F.col("region"), F.lit(".json")).alias("source_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *LISTING_SCHEMA.names,
    )


def land_response_pages(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land the searches of the complete response pages, by default below the shared checkpoint folder."""
    active = base.search_regions(spark, root).where("active")
    return land_searches(read_source(spark, root, RESPONSE_PAGES), active, raw_root or new_work_folder(spark, "raw-listings"))


# ---------------------------------------------------------------- reference SQL

LANDED_SEARCHES_SQL = """
WITH usable AS (SELECT *, json_extract(body, '$.data.locateVehiclesByZip') AS reply FROM response_pages
  WHERE http_status = 200 AND json_valid(body)),
r AS (SELECT snapshot_date, region, page_no, fetched_at, page_id, json_extract(reply, '$.vehicleSummary') AS summary,
        CAST(json_extract(reply, '$.pagination.totalPages') AS INTEGER) AS total
      FROM usable WHERE json_type(reply, '$.pagination') = 'OBJECT' AND json_type(reply, '$.vehicleSummary') = 'ARRAY'),
searches AS (SELECT snapshot_date, region FROM response_pages
  UNION SELECT snapshot_date, s.region FROM response_pages CROSS JOIN search_regions s WHERE s.active),
n AS (SELECT s.snapshot_date, s.region, greatest(coalesce(max(total), 1), 1) AS pages, coalesce(list(page_no) FILTER (WHERE page_no IS NOT NULL), []) AS found
      FROM searches s LEFT JOIN r USING (snapshot_date, region) GROUP BY ALL),
m AS (SELECT *, list_filter([CAST(x AS INTEGER) FOR x IN range(1, pages + 1)], lambda x: NOT list_contains(found, x)) AS missing FROM n),
kept AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY snapshot_date, region, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
e AS (SELECT snapshot_date, region, unnest(CAST(summary AS JSON[])) AS record FROM kept JOIN n USING (snapshot_date, region) WHERE page_no BETWEEN 1 AND pages)
SELECT m.snapshot_date, m.region, m.pages, m.missing, len(m.missing) = 0 AS landed,
  count(record) AS records, count(DISTINCT json_extract_string(record, '$.vin')) AS vins
FROM m LEFT JOIN e USING (snapshot_date, region) GROUP BY ALL
"""
