"""Snapshot bookkeeping: which dated folders exist, which are done, which got late files.

All results here have one row per snapshot date (or per landed file), so they stay
small however large the listings grow; the scans behind them read only the path and
landing-time columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.columns import folder_of, snapshot_date_from_path
from lotpulse.schemas import STAGE_ENRICHED, STAGE_LISTINGS


def dated_files(landed: DataFrame) -> DataFrame:
    """Landed rows reduced to ``(source_path, landed_at, snapshot_date)``; undated rows kept as null."""
    return landed.select(
        "source_path", "landed_at", snapshot_date_from_path("source_path").alias("snapshot_date")
    )


def list_snapshots(landed: DataFrame) -> DataFrame:
    """One row per valid snapshot date with its distinct files and its landed rows."""
    return (
        dated_files(landed)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.countDistinct("source_path").alias("files"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def snapshot_dates(landed: DataFrame) -> DataFrame:
    """The distinct valid snapshot dates of the landed listings."""
    dates = landed.select(snapshot_date_from_path("source_path").alias("snapshot_date"))
    return dates.where(F.col("snapshot_date").isNotNull()).distinct()


def invalid_paths(landed: DataFrame) -> DataFrame:
    """Landed files outside a valid dated folder, which every job ignores."""
    return (
        dated_files(landed)
        .where(F.col("snapshot_date").isNull())
        .groupBy("source_path")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at"))
        .select("source_path", folder_of("source_path").alias("folder"), "rows", "landed_at")
    )


def latest_snapshots(dates: DataFrame, n: int = 2, date_column: str = "snapshot_date") -> DataFrame:
    """The ``n`` newest dates, ``recency`` 1 for the newest; gaps between dates are allowed.

    The input holds one row per date, so the global ordering runs over a calendar-sized
    table, and Spark plans it as a top-k.
    """
    distinct = dates.select(F.col(date_column).alias("snapshot_date")).distinct()
    return (
        distinct.orderBy(F.desc("snapshot_date"))
        .limit(n)
        .withColumn("recency", F.row_number().over(Window.orderBy(F.desc("snapshot_date"))))
        .select(F.col("recency").cast("int").alias("recency"), "snapshot_date")
    )


def newest_dates(spark_df: DataFrame, n: int = 2, date_column: str = "snapshot_date") -> list:
    """The ``n`` newest distinct dates as Python values, newest first.

    Reports compare the newest snapshot with the one before; bringing these two dates
    back as literals lets every later scan prune to their partitions.
    """
    rows = latest_snapshots(spark_df, n, date_column).orderBy("recency").collect()
    return [r["snapshot_date"] for r in rows]


def rank_snapshots(landed: DataFrame) -> DataFrame:
    """Snapshot dates newest first, with the order by latest landing time beside it."""
    per_date = (
        dated_files(landed)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.max("landed_at").alias("latest_landed_at"))
    )
    # One row per date: the unpartitioned windows sort a calendar-sized table.
    by_date = Window.orderBy(F.desc("snapshot_date"))
    by_landing = Window.orderBy(F.desc("latest_landed_at"), F.desc("snapshot_date"))
    return per_date.select(
        "snapshot_date",
        "latest_landed_at",
        F.row_number().over(by_date).cast("int").alias("recency"),
        F.row_number().over(by_landing).cast("int").alias("landing_rank"),
    )


def pending_snapshots(
    landed: DataFrame, finished: DataFrame, stages: tuple[str, ...] = (STAGE_LISTINGS, STAGE_ENRICHED)
) -> DataFrame:
    """Per stage, the snapshot dates with landed listings but no finished-days entry."""
    dates = snapshot_dates(landed)
    stage_rows = dates.select(
        "snapshot_date", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage")
    )
    done = finished.select("stage", "snapshot_date").distinct()
    return stage_rows.join(done, ["stage", "snapshot_date"], "left_anti").select("stage", "snapshot_date")


def late_files(landed: DataFrame, finished: DataFrame) -> DataFrame:
    """Listing files that landed after their snapshot date's listings stage first finished."""
    first_done = (
        finished.where(F.col("stage") == STAGE_LISTINGS)
        .groupBy("snapshot_date")
        .agg(F.min("finished_at").alias("finished_at"))
    )
    files = (
        dated_files(landed)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("source_path", "snapshot_date")
        .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        files.join(first_done, "snapshot_date")
        .where(F.col("landed_at") > F.col("finished_at"))
        .select("source_path", "snapshot_date", "landed_at", "finished_at", "rows")
    )


def stamp_snapshot(df: DataFrame, day, column: str = "snapshot_date") -> DataFrame:
    """Label every row of a batch or report with the snapshot date it belongs to."""
    return df.withColumn(column, F.lit(day).cast("date"))


def union_batches(*batches: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; a column missing from a batch is null there."""
    out = batches[0]
    for more in batches[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def new_rows(current: DataFrame, previous: DataFrame, key: str = "vin") -> DataFrame:
    """Rows of ``current`` whose key occurs in no row of ``previous``; null matches null.

    Rows with a key take an anti join on the key. Rows without one never enter that
    join: however many there are, they only need to know whether ``previous`` had a
    keyless row too, an existence test against at most one row, so a large share of
    null keys cannot pile up in one shuffle partition. Duplicate rows of ``current`` stay.
    """
    keyed = current.where(F.col(key).isNotNull())
    prev_keys = previous.where(F.col(key).isNotNull()).select(F.col(key).alias("_prev_key")).distinct()
    fresh = keyed.join(prev_keys, keyed[key] == prev_keys["_prev_key"], "left_anti")
    # At most one row: whether the previous snapshot had any row without a key.
    prev_null = previous.where(F.col(key).isNull()).select(F.lit(True).alias("_prev_null")).limit(1)
    keyless = current.where(F.col(key).isNull()).join(F.broadcast(prev_null), how="left_anti")
    return fresh.unionByName(keyless)
