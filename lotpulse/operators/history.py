"""Per-car history across snapshots: presence runs, repricing and dealer moves.

"Adjacent" means adjacent in the list of snapshot dates that exist, not calendar
days. Each date gets its position in that list once (a calendar-sized table that is
broadcast); per-car windows then see at most one row per date, so no car can make a
task large, however skewed the dealers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_positions(listings: DataFrame) -> DataFrame:
    """Every snapshot date with its position (1 = oldest) and whether it is the newest."""
    dates = listings.select("snapshot_date").distinct()
    # One row per date: ordering the whole list is a calendar-sized sort.
    ordered = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.row_number().over(ordered).alias("pos"),
        (F.col("snapshot_date") == F.max("snapshot_date").over(Window.partitionBy())).alias("is_newest"),
    )


def car_days(listings: DataFrame) -> DataFrame:
    """One row per (vin, snapshot_date) with a non-null vin: the car's smallest advertised
    price and smallest dealer code that day, plus the date's position."""
    per_day = (
        listings.where(F.col("vin").isNotNull())
        .groupBy("vin", "snapshot_date")
        .agg(
            F.min("price_advertizedPrice").alias("price"),
            F.min("dealerCd").alias("dealerCd"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return per_day.join(F.broadcast(date_positions(listings)), "snapshot_date")


def listing_spans(days: DataFrame) -> DataFrame:
    """Maximal runs of adjacent snapshot dates on which each car is present."""
    w = Window.partitionBy("vin").orderBy("pos")
    islands = days.withColumn("island", F.col("pos") - F.row_number().over(w))
    return islands.groupBy("vin", "island").agg(
        F.min("snapshot_date").alias("span_start"),
        F.max("snapshot_date").alias("span_end"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
    ).drop("island")


def days_on_market(days: DataFrame) -> DataFrame:
    """First and last sighting, dates present, calendar span and whether still listed."""
    return days.groupBy("vin").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max(F.col("is_newest")).alias("still_listed"),
    ).select(
        "vin",
        "first_seen",
        "last_seen",
        "snapshots",
        (F.datediff("last_seen", "first_seen") + 1).cast("int").alias("calendar_days"),
        "still_listed",
    )


def _with_previous_day(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("vin").orderBy("pos")
    return days.select(
        "*",
        F.lag("pos").over(w).alias("prev_pos"),
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("previous_price"),
        F.lag("dealerCd").over(w).alias("previous_dealer"),
    ).where(F.col("prev_pos") == F.col("pos") - 1)


def price_changes(days: DataFrame) -> DataFrame:
    """Cars whose price differs between two adjacent snapshots (null vs a value counts)."""
    return (
        _with_previous_day(days)
        .where(~F.col("price").eqNullSafe(F.col("previous_price")))
        .select(
            "vin",
            "snapshot_date",
            "previous_date",
            "previous_price",
            "price",
            (F.col("price") - F.col("previous_price")).alias("change"),
        )
    )


def dealer_transfers(days: DataFrame) -> DataFrame:
    """Cars listed by one dealer and, on the next snapshot, by another."""
    return (
        _with_previous_day(days)
        .where(
            F.col("dealerCd").isNotNull()
            & F.col("previous_dealer").isNotNull()
            & (F.col("dealerCd") != F.col("previous_dealer"))
        )
        .select(
            "vin",
            "snapshot_date",
            "previous_date",
            F.col("previous_dealer").alias("from_dealerCd"),
            F.col("dealerCd").alias("to_dealerCd"),
        )
    )


def removed_listings(listings: DataFrame, latest, previous) -> DataFrame:
    """Cars present on the previous snapshot and gone from the latest one."""
    on_previous = (
        listings.where((F.col("snapshot_date") == F.lit(previous)) & F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.min("dealerCd").alias("dealerCd"), F.count(F.lit(1)).alias("rows_on_previous"))
    )
    on_latest = listings.where(F.col("snapshot_date") == F.lit(latest)).select("vin").distinct()
    return on_previous.join(on_latest, "vin", "left_anti")
