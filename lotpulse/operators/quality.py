"""Identity checks on landed listing rows, run before they feed joins and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.columns import strip_white_space
from lotpulse.operators.listings import with_snapshot_date


def identity_rules() -> dict:
    """Each rule names a way a landed row breaks an identity the downstream jobs rely on."""
    return {
        "vin_null": F.col("vin").isNull(),
        "vin_space": F.col("vin") != strip_white_space("vin"),
        "dealer_null": F.col("dealerCd").isNull(),
        "name_null": F.col("dealerMarketingName").isNull(),
        "price_null": F.col("price").isNull(),
    }


def rule_violations(landed: DataFrame) -> DataFrame:
    """Every landed row in a dated folder once per rule it breaks, with the rule's name."""
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in identity_rules().items()]),
        lambda r: r.isNotNull(),
    )
    return with_snapshot_date(landed).select("*", F.explode(broken).alias("rule"))


def validate_listings(landed: DataFrame) -> DataFrame:
    """Offending row counts per snapshot date and rule."""
    return rule_violations(landed).groupBy("snapshot_date", "rule").agg(F.count(F.lit(1)).alias("rows"))
