"""Dealer markup profiles from a recency-first sample.

Each dealer name is profiled from up to ``quota`` priced listing rows, taken from the
newest snapshot backwards and, within a snapshot, highest markup first. The sample is
a per-group limit: Spark applies it partially on every map partition before the
shuffle (``WindowGroupLimit``), so a dealer holding a large share of all rows sends at
most ``quota`` rows per partition across the network, never its whole history.

The early stop ignores snapshots older than the newest date at which every dealer name
seen so far already has a full sample. In set form, with ``a`` the newest sampled date
of a name and ``f`` the date of its ``quota``-th sampled row (null when the sample is
short), a date ``c`` has ``seen(c) = #{a >= c}`` names and ``short(c) = seen(c) - #{f >= c}``
short ones; the cutoff is the newest date where ``short`` is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.columns import exact_average
from lotpulse.operators.snapshots import stamp_snapshot
from lotpulse.schemas import DEALER_ATTRIBUTES
from lotpulse.session import ensure_checkpoint_dir

NAME = "dealerMarketingName"
QUOTA = 10
THRESHOLD = 500


def priced_named(df: DataFrame, key: str = NAME) -> DataFrame:
    """Rows with a known markup (zero and negative included) and a non-null dealer name."""
    return df.where(F.col("markup").isNotNull() & F.col(key).isNotNull())


def _in_snapshot_order() -> list[Column]:
    return [F.desc("markup"), F.asc_nulls_last("vin"), F.asc_nulls_last("dealerCd")]


def sample_order() -> list[Column]:
    """Newest snapshot first, then highest markup, then vin (nulls last), then dealer code."""
    return [F.desc("snapshot_date")] + _in_snapshot_order()


def top_markups(priced: DataFrame, key: str = NAME, n: int = QUOTA) -> DataFrame:
    """The ``n`` highest-markup rows per snapshot date and ``key``; ties never add rows."""
    w = Window.partitionBy("snapshot_date", key).orderBy(*_in_snapshot_order())
    return priced.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def recent_sample(priced: DataFrame, key: str = NAME, quota: int = QUOTA) -> DataFrame:
    """Each name's recency-first sample: rows ranked 1..``quota`` in :func:`sample_order`.

    The sample counts rows, not cars, so one car listed on many days can fill it.
    """
    w = Window.partitionBy(key).orderBy(*sample_order())
    return priced.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= quota)


def sample_bounds(sample: DataFrame, key: str = NAME, quota: int = QUOTA) -> DataFrame:
    """Per name: ``newest`` sampled date and ``full_at``, the date of its last row when full."""
    return sample.groupBy(key).agg(*_bound_columns(quota))


def _bound_columns(quota: int) -> list[Column]:
    return [
        F.max("snapshot_date").alias("newest"),
        F.min(F.when(F.col("rank") == quota, F.col("snapshot_date"))).alias("full_at"),
    ]


def _walk_events(dates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Names seen and names short on each of ``dates``, walking from newest to oldest."""
    seen = bounds.groupBy(F.col("newest").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("d_seen"))
    full = (
        bounds.where(F.col("full_at").isNotNull())
        .groupBy(F.col("full_at").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("d_full"))
    )
    # One row per snapshot date: the running sums walk a calendar-sized table.
    walk = Window.orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, 0)
    running = (
        dates.join(seen, "snapshot_date", "left")
        .join(full, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.sum(F.coalesce("d_seen", F.lit(0))).over(walk).cast("bigint").alias("names_seen"),
            F.sum(F.coalesce("d_full", F.lit(0))).over(walk).cast("bigint").alias("names_full"),
        )
    )
    return running.select(
        "snapshot_date", "names_seen", (F.col("names_seen") - F.col("names_full")).alias("names_short")
    )


def _event_dates(bounds: DataFrame) -> DataFrame:
    """The only dates where the count of short names can change."""
    return (
        bounds.select(F.col("newest").alias("snapshot_date"))
        .union(bounds.select(F.col("full_at").alias("snapshot_date")))
        .where(F.col("snapshot_date").isNotNull())
        .distinct()
    )


def sample_cutoff(priced: DataFrame, key: str = NAME, quota: int = QUOTA) -> DataFrame:
    """Per snapshot date with priced rows: names seen on or after it, names still short,
    and whether it is the cutoff (the newest date with no short name)."""
    bounds = sample_bounds(recent_sample(priced, key, quota), key, quota)
    per_date = _walk_events(priced.select("snapshot_date").distinct(), bounds)
    cutoff = F.max(F.when(F.col("names_short") == 0, F.col("snapshot_date"))).over(Window.partitionBy())
    return per_date.select(
        "snapshot_date",
        "names_seen",
        "names_short",
        F.coalesce(F.col("snapshot_date") == cutoff, F.lit(False)).alias("is_cutoff"),
    )


def cutoff_and_newest(bounds: DataFrame) -> tuple:
    """The cutoff date (None when no date has every name full) and the newest sampled date.

    Only event dates are walked: the newest date with no short name is always one of
    them, because between two event dates the counts do not change.
    """
    walked = _walk_events(_event_dates(bounds), bounds)
    row = walked.agg(
        F.max(F.when(F.col("names_short") == 0, F.col("snapshot_date"))).alias("cutoff"),
        F.max("snapshot_date").alias("newest"),
    ).first()
    return (row["cutoff"], row["newest"]) if row else (None, None)


def profile_sample(sample: DataFrame, key: str = NAME, attributes: tuple[str, ...] = (),
                   quota: int = QUOTA) -> DataFrame:
    """Row count and min, mean and max markup per name, plus the sample bounds; each
    attribute is its first non-null value in sample rank order."""
    firsts = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("rank"))).alias(c) for c in attributes
    ]
    return sample.groupBy(key).agg(
        *firsts,
        F.count(F.lit(1)).alias("number_of_cars_with_markup"),
        F.min("markup").alias("minimum_markup"),
        exact_average(F.sum("markup"), F.count(F.lit(1))).alias("average_markup"),
        F.max("markup").alias("maximum_markup"),
        *_bound_columns(quota),
    )


def dealer_markups(enriched: DataFrame, key: str = NAME, quota: int = QUOTA, early_stop: bool = True,
                   attributes: tuple[str, ...] = ("dealerCd",) + DEALER_ATTRIBUTES,
                   dimension: DataFrame | None = None) -> DataFrame:
    """Markup profile of every dealer name as of the newest snapshot.

    With ``early_stop`` names whose newest priced row is older than the cutoff are
    dropped; the figures of kept names do not change, since their sample lies entirely
    on or after the cutoff. The name-level profile is checkpointed, so the history is sampled
    once for both the cutoff and the report.

    With ``dimension`` (one row per dealer code, as in ``dealer_matches``), ``enriched``
    may be plain listings of days that pass the dealer check: the dealer attributes are
    joined onto the sample only, at most ``quota`` rows per name, rather than onto every
    listing.
    """
    sample = recent_sample(priced_named(enriched, key), key, quota)
    if dimension is not None:
        dims = dimension.select("dealerCd", *[F.col("dealer").getField(c).alias(c) for c in DEALER_ATTRIBUTES])
        sample = sample.drop(*DEALER_ATTRIBUTES).join(dims, "dealerCd", "left")
    return markups_of_sample(sample, key, quota, early_stop, attributes)


def markups_of_sample(sample: DataFrame, key: str = NAME, quota: int = QUOTA, early_stop: bool = True,
                      attributes: tuple[str, ...] = ("dealerCd",) + DEALER_ATTRIBUTES) -> DataFrame:
    """The report of :func:`dealer_markups` from a finished :func:`recent_sample`."""
    ensure_checkpoint_dir(sample.sparkSession)
    profile = profile_sample(sample, key, attributes, quota).checkpoint()
    cutoff, newest = cutoff_and_newest(profile.select(key, "newest", "full_at"))
    if early_stop and cutoff is not None:
        profile = profile.where(F.col("newest") >= F.lit(cutoff))
    return stamp_snapshot(profile, newest).select(
        "snapshot_date",
        key,
        *attributes,
        "number_of_cars_with_markup",
        "minimum_markup",
        "average_markup",
        "maximum_markup",
    )


def low_markup_names(profile: DataFrame, key: str = NAME, threshold: float = THRESHOLD) -> DataFrame:
    """Names whose sampled average markup is strictly below ``threshold``."""
    return profile.where(F.col("average_markup") < F.lit(threshold)).select(key, "average_markup")
