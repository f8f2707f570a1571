"""Reports as of every snapshot date, computed in one pass instead of one job per date.

Markup profile as of a date D: the sample of a name as of D is its ``quota`` best rows
dated on or before D, newest date first. Only a name's ``quota`` best rows of each
day can ever be sampled, so the history is first cut to those (a partial group limit
before the shuffle). With ``S`` the running count of a name's cut rows by date, a row
of date ``d_i`` and in-day rank ``r`` has rank ``S(D) - S(d_i) + r`` as of D; it is in
the sample exactly for the dates D from ``d_i`` up to (not including) the first later
own date where that rank would pass ``quota``. Since every own date adds at least one
row, that date lies within the next ``quota`` own dates. Each row is therefore expanded
only over the dates where it is sampled, and the expanded table has at most ``quota``
rows per name and date, which is the size of the answer, whatever the skew.

The early stop as of D is computed from the same expanded sample: per name and D,
``newest`` is its newest sampled date and ``full_at`` the date of its ``quota``-th row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.columns import exact_average
from lotpulse.operators.history import date_positions
from lotpulse.operators.markups import NAME, QUOTA, THRESHOLD, priced_named, top_markups
from lotpulse.schemas import DEALER_ATTRIBUTES, DEALER_COLUMNS

RESULT_COLUMNS = (
    "number_of_cars_with_markup",
    "minimum_markup",
    "average_markup",
    "maximum_markup",
)


def _positions(enriched: DataFrame) -> DataFrame:
    """Snapshot dates with their position and the position of the newest date."""
    pos = date_positions(enriched)
    return pos.select("snapshot_date", "pos", F.max("pos").over(Window.partitionBy()).alias("last_pos"))


def sample_as_of_every_date(enriched: DataFrame, key: str = NAME, quota: int = QUOTA,
                            positions: DataFrame | None = None) -> DataFrame:
    """Rows of every name's recency-first sample as of every snapshot date ``as_of_pos``.

    ``rank`` is a row's place within its own day, and ``dealerCd`` its dealer.
    """
    # One row per snapshot date.
    positions = F.broadcast(positions if positions is not None else _positions(enriched))
    cut = top_markups(priced_named(enriched, key), key, quota).join(positions, "snapshot_date")
    per_day = cut.groupBy(key, "snapshot_date", "pos", "last_pos").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy(key).orderBy("pos")
    per_day = per_day.withColumn("upto", F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    per_day = per_day.withColumn("ahead", F.collect_list(F.struct("pos", "upto")).over(own.rowsBetween(1, quota)))
    rows = cut.select(key, "snapshot_date", "rank", "dealerCd", "markup").join(
        per_day.select(key, "snapshot_date", "pos", "last_pos", "upto", "ahead"), [key, "snapshot_date"]
    )
    # Own date at which this row's rank as of that date would first pass the quota.
    leaves = F.get(
        F.filter("ahead", lambda x: x["upto"] - F.col("upto") + F.col("rank") > F.lit(quota)), 0
    ).getField("pos")
    last = F.coalesce(leaves - 1, F.col("last_pos"))
    return rows.select(
        key,
        "snapshot_date",
        "rank",
        "dealerCd",
        "markup",
        F.explode(F.sequence(F.col("pos"), last)).alias("as_of_pos"),
    )


def markup_history(enriched: DataFrame, key: str = NAME, quota: int = QUOTA, early_stop: bool = True,
                   dimension: DataFrame | None = None) -> DataFrame:
    """The dealer markup profile as of every snapshot date, one row per date and kept name.

    With ``dimension`` (one row per dealer code, as in ``dealer_matches``) the code and the
    dealer attributes come along, each the first known value in the order of the sample.
    """
    positions = _positions(enriched)
    sample = sample_as_of_every_date(enriched, key, quota, positions)
    attributes = ()
    if dimension is not None:
        dealers = dimension.select("dealerCd", *[F.col("dealer").getField(c).alias(c) for c in DEALER_ATTRIBUTES])
        sample = sample.join(dealers, "dealerCd", "left")
        attributes = DEALER_COLUMNS
    order = F.struct(-F.unix_date("snapshot_date"), "rank")
    profile = sample.groupBy("as_of_pos", key).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in attributes],
        F.count(F.lit(1)).alias("number_of_cars_with_markup"),
        F.min("markup").alias("minimum_markup"),
        exact_average(F.sum("markup"), F.count(F.lit(1))).alias("average_markup"),
        F.max("markup").alias("maximum_markup"),
        F.max("snapshot_date").alias("newest"),
        F.min("snapshot_date").alias("oldest"),
    )
    profile = profile.withColumn(
        "full_at", F.when(F.col("number_of_cars_with_markup") == quota, F.col("oldest"))
    )
    dated = F.broadcast(positions.select(F.col("pos").alias("as_of_pos"), F.col("snapshot_date").alias("as_of")))
    if early_stop:
        cutoffs = _cutoffs(profile)
        profile = profile.join(F.broadcast(cutoffs), "as_of_pos", "left").where(
            F.col("cutoff").isNull() | (F.col("newest") >= F.col("cutoff"))
        )
    return profile.join(dated, "as_of_pos").select(
        F.col("as_of").alias("snapshot_date"), key, *attributes, *RESULT_COLUMNS
    )


def _cutoffs(profile: DataFrame) -> DataFrame:
    """Per as-of date, the newest date at which no name seen so far is short.

    Only the dates where a name is first seen (walking back) or becomes full can be the
    cutoff; per as-of date there are at most two such events per name.
    """
    events = (
        profile.select("as_of_pos", F.col("newest").alias("d"), F.lit(1).alias("seen"), F.lit(0).alias("full"))
        .unionByName(
            profile.where(F.col("full_at").isNotNull()).select(
                "as_of_pos", F.col("full_at").alias("d"), F.lit(0).alias("seen"), F.lit(1).alias("full")
            )
        )
        .groupBy("as_of_pos", "d")
        .agg(F.sum("seen").alias("seen"), F.sum("full").alias("full"))
    )
    walk = Window.partitionBy("as_of_pos").orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, 0)
    short = F.sum("seen").over(walk) - F.sum("full").over(walk)
    return (
        events.select("as_of_pos", "d", short.alias("short"))
        .groupBy("as_of_pos")
        .agg(F.max(F.when(F.col("short") == 0, F.col("d"))).alias("cutoff"))
    )


def previous_positions(enriched: DataFrame) -> DataFrame:
    """Rows with the position of their snapshot date (``pos``); the previous date is ``pos - 1``."""
    return enriched.join(F.broadcast(date_positions(enriched).select("snapshot_date", "pos")), "snapshot_date")


def new_since_previous(current: DataFrame, previous: DataFrame, at: str = "pos", next_at: str = "next_pos") -> DataFrame:
    """Rows of ``current`` whose vin is absent from the ``previous`` rows meant for their
    date: ``current`` has the date key ``at``; ``previous`` has ``next_at`` (the date it
    precedes) and ``prev_vin``. Null matches null.

    Null vins are split off: per date they only need a flag saying whether the previous
    date had a null vin, a table with one row per date, so they never gather in one
    partition of the vin join.
    """
    keyed = current.where(F.col("vin").isNotNull())
    prev_keys = previous.select(next_at, "prev_vin").where(F.col("prev_vin").isNotNull()).distinct()
    fresh = keyed.join(
        prev_keys, (keyed[at] == prev_keys[next_at]) & (keyed["vin"] == prev_keys["prev_vin"]), "left_anti"
    )
    # One row per date whose previous date had a row without a vin.
    prev_null = previous.where(F.col("prev_vin").isNull()).select(F.col(next_at).alias(at)).distinct()
    keyless = current.where(F.col("vin").isNull()).join(F.broadcast(prev_null), at, "left_anti")
    return fresh.unionByName(keyless)


def new_listings_every_date(enriched: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For every date with an earlier one: its rows whose vin is absent from the previous
    date and whose markup is known and below ``threshold``."""
    rows = previous_positions(enriched)
    seen = rows.select((F.col("pos") + 1).alias("next_pos"), F.col("vin").alias("prev_vin"))
    fresh = new_since_previous(rows.where(F.col("pos") > 1), seen)
    return fresh.where(F.col("markup") < F.lit(threshold))


def new_at_low_markup_dealers_every_date(enriched: DataFrame, history: DataFrame, key: str = NAME,
                                         threshold: float = THRESHOLD) -> DataFrame:
    """For every date with an earlier one: rows of dealers that are low-markup as of that date
    whose vin is absent from the previous date's rows of those same dealers."""
    rows = previous_positions(enriched)
    low = (
        history.where(F.col("average_markup") < F.lit(threshold))
        .select("snapshot_date", key)
        .join(F.broadcast(date_positions(enriched).select("snapshot_date", "pos")), "snapshot_date")
        .select("pos", key)
    )
    current = rows.where(F.col("pos") > 1).join(low, ["pos", key], "left_semi")
    # The previous day's rows, narrowed to the dealers that are low-markup as of the next day.
    previous = rows.select((F.col("pos") + 1).alias("pos"), key, F.col("vin").alias("prev_vin")).join(
        low, ["pos", key], "left_semi"
    ).select(F.col("pos").alias("next_pos"), "prev_vin")
    return new_since_previous(current, previous)
