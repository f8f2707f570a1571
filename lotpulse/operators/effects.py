"""Dealers' markups apart from those of the models they happen to sell.

Every markup is taken as a dealer's part plus a model's part plus a rest, with rests that sum to
zero for each dealer and each model. Rows are first summed by dealer and model, so the work after
that depends on the catalogue and the number of dealers, not on the number of listings.

With the dealers' parts expressed through the models' (a dealer's mean markup less its mean model
part), one equation per model is left. Conjugate gradients solve them: each step averages the
current direction over every dealer's models and back over every model's dealers, two grouped
joins, and only a few sums come back to where the job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.operators.graphs import connected_components
from lotpulse.session import ensure_checkpoint_dir

#: Largest remaining imbalance, in units of the value: far below a cent even where few dealers connect the models.
TOLERANCE = 1e-7


def _model_parts(cells: DataFrame) -> DataFrame:
    """``model, part``: the models' parts, up to a shift of all models that are connected with each other."""
    means = cells.groupBy("dealer").agg((F.sum("total") / F.sum("n")).alias("average"))
    state = (
        cells.join(means, "dealer")
        .groupBy("model")
        .agg(F.sum("n").alias("rows"), F.sum(F.col("total") - F.col("n") * F.col("average")).alias("rest"))
        .select("model", "rows", F.lit(0.0).alias("part"), "rest", (F.col("rest") / F.col("rows")).alias("way"))
        .checkpoint()
    )
    enough = None
    while True:
        averages = cells.join(state.select("model", "way"), "model").groupBy("dealer").agg(
            (F.sum(F.col("n") * F.col("way")) / F.sum("n")).alias("average")
        )
        back = cells.join(averages, "dealer").groupBy("model").agg(F.sum(F.col("n") * F.col("average")).alias("back"))
        step = state.join(back, "model").withColumn("pull", F.col("rows") * F.col("way") - F.col("back")).checkpoint()
        left, downhill, along, mixed, pulls = step.agg(
            F.sum(F.col("rest") ** 2 / F.col("rows")),
            F.sum(F.col("rest") * F.col("way")),
            F.sum(F.col("way") * F.col("pull")),
            F.sum(F.col("rest") * F.col("pull") / F.col("rows")),
            F.sum(F.col("pull") ** 2 / F.col("rows")),
        ).first()
        enough = enough or max(TOLERANCE**2, 1e-24 * (left or 0.0))
        if not left or left <= enough or along <= 0:
            return state.select("model", "part")
        length = downhill / along
        after = max(left - 2 * length * mixed + length**2 * pulls, 0.0)
        rest = F.col("rest") - length * F.col("pull")
        state = step.select(
            "model", "rows", (F.col("part") + length * F.col("way")).alias("part"), rest.alias("rest"),
            (rest / F.col("rows") + after / left * F.col("way")).alias("way"),
        )


def separate_effects(rows: DataFrame, dealer: str, model: str, value: str) -> DataFrame:
    """One row per dealer: ``dealer, comparable_group, rows, average, adjusted``.

    ``adjusted`` is the dealer's part of ``value``. Dealers are comparable if they sell a common
    model, directly or through others; ``comparable_group`` is the smallest dealer of such a group,
    and the models' parts average zero over its rows. Rows with a null in any of the three columns
    take no part; repeated rows all count.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cells = (
        rows.select(F.col(dealer).alias("dealer"), F.col(model).alias("model"), F.col(value).alias("value"))
        .dropna()
        .groupBy("dealer", "model")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").cast("double").alias("total"))
        .checkpoint()
    )
    parts = _model_parts(cells).checkpoint()
    # Dealers sort before models, so the smallest node of a group is its smallest dealer.
    links = cells.select(F.concat(F.lit("d"), "dealer").alias("src"), F.concat(F.lit("m"), "model").alias("dst"))
    groups = connected_components(links.select(F.col("src").alias("node")), links)
    of_dealers = groups.where(F.startswith("node", F.lit("d"))).select(
        F.substr("node", F.lit(2)).alias("dealer"), F.substr("component", F.lit(2)).alias("comparable_group")
    )
    sums = cells.join(parts, "model").groupBy("dealer").agg(
        F.sum("n").alias("rows"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("part")).alias("parts")
    )
    dealers = sums.join(of_dealers, "dealer")
    shifts = dealers.groupBy("comparable_group").agg((F.sum("parts") / F.sum("rows")).alias("shift"))
    return dealers.join(shifts, "comparable_group").select(
        "dealer",
        "comparable_group",
        "rows",
        (F.col("total") / F.col("rows")).alias("average"),
        ((F.col("total") - F.col("parts")) / F.col("rows") + F.col("shift")).alias("adjusted"),
    )
