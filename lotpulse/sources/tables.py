"""Readers for the landed tables and for landed files.

The landed data comes in two forms:

* tables, one Parquet dataset per name (``<root>/<name>.parquet``), holding the
  crawler's output with the landing metadata as columns;
* raw files, as the crawler writes them: listing files ``<root>/<folder>/<date>-<region>.json``
  (one pretty-printed JSON array each) and dealer documents ``<root>/<code>.json``.

Both give the same DataFrame shapes, so every job runs on either.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.schemas import LANDED_SCHEMA, LISTING_SCHEMA

LISTING_SNAPSHOTS = "listing_snapshots"
INVENTORY_PAGES = "inventory_pages"
DEALER_DOCUMENTS = "dealer_documents"
DEALER_DIRECTORY = "dealer_directory"
SEARCH_REGIONS = "search_regions"
FINISHED_DAYS = "finished_days"
RESPONSE_PAGES = "response_pages"
ARCHIVED_LISTINGS = "archived_listings"
ARCHIVED_DEALERS = "archived_dealers"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet scan of one landed table below ``root``; filters and columns push down."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, dates: Iterable | None = None,
               date_column: str = "snapshot_date") -> DataFrame:
    """Scan a date-partitioned table, pruned to ``dates`` when given.

    The dates become literals in the filter, so only their partition folders are listed
    and read.
    """
    df = spark.read.parquet(path)
    if dates is not None:
        df = df.where(F.col(date_column).isin(list(dates)))
    return df


def _path_part(location: str) -> str:
    """The path of a location without its scheme and authority (``hdfs://nn:8020/a`` -> ``/a``)."""
    if "://" in location:
        rest = location.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if location.startswith("file:"):
        return "/" + location[len("file:"):].lstrip("/")
    return location


def _relative_path(root: str) -> Column:
    """Path of the scanned file relative to ``root`` (``<folder>/<file>``)."""
    # Spark reports the path as a URI, where a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    marker = _path_part(root.rstrip("/")) + "/"
    return F.substring_index(full, marker, -1)


def within_days(landed: DataFrame, days: list[date]) -> DataFrame:
    """Landed rows narrowed to the paths from the first to the last of ``days``.

    The paths begin with their day, so this is a plain range that the Parquet scan uses to
    skip row groups. Days between the given ones may remain: filter by date as well.
    """
    if not days:
        return landed.limit(0)
    # "0" is the character after "/", so the bound lies behind every path of the last day.
    return landed.where(
        (F.col("source_path") >= f"{min(days).isoformat()}/") & (F.col("source_path") < f"{max(days).isoformat()}0")
    )


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """``source_path, landed_at`` of every listing file ``<folder>/<name>.json`` below ``root``.

    The files are listed, never opened.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.json", recursiveFileLookup=True)
        .load(root)
        .select(_relative_path(root).alias("source_path"), F.col("modificationTime").alias("landed_at"))
    )
    return files.where(F.col("source_path").rlike("^[^/]+/[^/]+$"))


def read_landed_listings(spark: SparkSession, root: str, pattern: str = "*/*.json",
                         folders: Iterable[str] | None = None) -> DataFrame:
    """Read listing files exactly as the crawler lands them.

    Each file is one JSON array of listing records. The declared schema keeps
    ``dealerCd`` and ``stockNum`` as text, and ``FAILFAST`` makes a truncated file an
    error instead of a silent all-null row. ``source_path`` is the file's path below
    ``root`` and ``landed_at`` its modification time, as in the landed table. With
    ``folders``, only the files of those day folders are listed and read.
    """
    base = root.rstrip("/")
    if folders is not None:
        paths = [f"{base}/{folder}/*.json" for folder in folders]
    else:
        paths = [f"{base}/{pattern}"]
    if not paths:
        return spark.createDataFrame([], LANDED_SCHEMA)
    raw = (
        spark.read.schema(LISTING_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
        .json(paths)
    )
    return raw.select(
        _relative_path(root).alias("source_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *[F.col(f.name) for f in LISTING_SCHEMA.fields],
    ).select(*[F.col(f.name) for f in LANDED_SCHEMA.fields])


def read_landed_documents(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read dealer document files as ``(file_name, modified_at, body)`` rows.

    Bodies stay text so that error replies and half-written files can be told apart
    from valid documents.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(root)
    return files.select(
        F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )
