"""From landed listing records to the flat daily listings table.

A landed record carries its file path; the folder names the snapshot date. The
same car appears in several overlapping search regions on one day, differing only
in ``distance``, so dropping ``distance`` and de-duplicating whole rows collapses
the overlap while keeping real differences (a car seen at two prices stays twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.functions.columns import markup, option_names, snapshot_date_from_path
from lotpulse.schemas import FLATTENED_STRUCTS, LISTING_COLUMNS, LISTING_SCALARS

# Equal rows agree in these, and they tell most different rows of a day apart.
GATHERED_BY = ("snapshot_date", "vin", "dealerCd", "stockNum")


def with_snapshot_date(landed: DataFrame, path_column: str = "source_path") -> DataFrame:
    """Add ``snapshot_date`` from the file's folder and drop rows outside dated folders."""
    return landed.withColumn("snapshot_date", snapshot_date_from_path(path_column)).where(
        F.col("snapshot_date").isNotNull()
    )


def flatten_listings(dated: DataFrame, *more: str) -> DataFrame:
    """Project a dated landed record onto the 53 columns of the listings table.

    ``distance``, ``media``, ``family`` and the colour-family lists are dropped, the nine
    structs become ``<struct>_<leaf>`` columns (a null struct gives null leaves),
    ``options`` becomes the joined option names and ``markup`` is derived. The columns
    ``more`` follow unchanged.
    """
    flat = [
        F.col(struct).getField(leaf).alias(f"{struct}_{leaf}")
        for struct, leaves in FLATTENED_STRUCTS
        for leaf in leaves
    ]
    return dated.select(
        "snapshot_date",
        *LISTING_SCALARS,
        option_names("options").alias("options"),
        "cab",
        "bed",
        *flat,
        markup(F.col("price.advertizedPrice"), F.col("price.totalMsrp")).alias("markup"),
        *more,
    ).select(*LISTING_COLUMNS, *more)


def dedupe_listings(flat: DataFrame) -> DataFrame:
    """One row per distinct whole row within a snapshot date.

    ``snapshot_date`` is part of the row, so identical records on different days stay
    apart. The aggregation combines map-side first, so overlapping regions are
    collapsed before the shuffle.
    """
    return flat.dropDuplicates()


def rows_to_add(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows of ``flat`` that ``stored``, rows of the listings table, lacks.

    The same as :func:`dedupe_listings` over both, less the stored rows. Of those only some keys and a
    digest of the whole row are moved. The rows come gathered by date, ready to be written.
    """
    rest = [c for c in LISTING_COLUMNS if c not in GATHERED_BY]
    row = F.struct(*rest)
    # Zero added, since -0.0 equals 0.0 but is written otherwise.
    plain = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) if flat.schema[c].dataType == T.DoubleType() else F.col(c) for c in rest])
    digest = F.unhex(F.md5(F.to_json(plain))).alias("digest")
    new = flat.select(*GATHERED_BY, digest, row.alias("row"))
    old = stored.select(*GATHERED_BY, digest, F.lit(None).cast(new.schema["row"].dataType).alias("row"))
    return (
        new.unionByName(old)
        .repartitionByRange(*GATHERED_BY)
        .groupBy(*GATHERED_BY, "digest")
        .agg(F.first("row", ignorenulls=True).alias("row"), F.bool_or(F.col("row").isNull()).alias("known"))
        .where(~F.col("known"))
        .select(*GATHERED_BY, "row.*")
        .select(*LISTING_COLUMNS)
    )


def normalize_listings(landed: DataFrame) -> DataFrame:
    """The daily listings table from landed records: date, flatten, markup, de-duplicate."""
    return dedupe_listings(flatten_listings(with_snapshot_date(landed)))
