"""Places of rows in a global order, without bringing any group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.session import ensure_checkpoint_dir


def with_positions(rows: DataFrame, groups: list[str], order: list[str | Column]) -> DataFrame:
    """``rows`` with ``position``, counting from 0 within each group in the given order.

    Rows are range-sorted by group and order, so a large group spreads over many partitions;
    each partition then only needs to know how many rows of its groups come before it. Null is
    a group of its own. ``rows`` are read twice, so they should be stored or cheap to derive.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [*groups, *order]
    ranged = (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33))
        .checkpoint()
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_part", *groups)
        .agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
    )
    left, right = ranged.alias("row"), starts.alias("start")
    same = F.col("row._part") == F.col("start._part")
    for name in groups:
        same &= F.col(f"row.{name}").eqNullSafe(F.col(f"start.{name}"))
    position = (F.col("row._row") + F.col("start.before")).alias("position")
    return left.join(right, same).select(*[F.col(f"row.{name}") for name in rows.columns], position)
