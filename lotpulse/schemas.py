"""Declared schemas of the landed inputs and of the derived tables.

Nothing is inferred: listing files are read with the listing schema below, so a
digit-only field such as ``stockNum`` stays text in every file and money keeps
its exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MARKUP = T.DecimalType(13, 2)

# The nine price fields of a listing, in the order the inventory service sends them.
PRICE_FIELDS = (
    "advertizedPrice",
    "nonSpAdvertizedPrice",
    "totalMsrp",
    "sellingPrice",
    "dph",
    "dioTotalMsrp",
    "dioTotalDealerSellingPrice",
    "dealerCashApplied",
    "baseMsrp",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


def _text(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, T.StringType()) for n in names]


_BULLETED = _struct(*_text("code", "title", "bulletlist"))

# One listing record as the inventory service returns it (31 top-level fields).
LISTING_SCHEMA = _struct(
    *_text("vin", "stockNum", "brand", "marketingSeries"),
    ("year", T.IntegerType()),
    ("isTempVin", T.BooleanType()),
    *_text("dealerCd", "dealerCategory", "distributorCd", "holdStatus", "weightRating"),
    ("isPreSold", T.BooleanType()),
    *_text("dealerMarketingName", "dealerWebsite"),
    ("isSmartPath", T.BooleanType()),
    ("distance", T.DoubleType()),
    ("isUnlockPriceDealer", T.BooleanType()),
    ("transmission", _struct(*_text("transmissionType"))),
    ("price", _struct(*[(f, MONEY) for f in PRICE_FIELDS])),
    ("options", T.ArrayType(_struct(*_text("optionCd", "marketingName", "marketingLongName", "optionType",
                                          "packageInd")))),
    ("mpg", _struct(("city", T.DoubleType()), ("highway", T.DoubleType()), ("combined", T.DoubleType()))),
    ("model", _struct(*_text("modelCd", "marketingName", "marketingTitle"))),
    ("media", T.ArrayType(_struct(*_text("type", "href", "imageTag", "source")))),
    ("intColor", _struct(*_text("colorCd", "colorSwatch", "marketingName", "nvsName"),
                         ("colorFamilies", T.ArrayType(T.StringType())))),
    ("extColor", _struct(*_text("colorCd", "colorSwatch", "marketingName", "colorHexCd", "nvsName"),
                         ("colorFamilies", T.ArrayType(T.StringType())))),
    ("eta", _struct(*_text("currFromDate", "currToDate"))),
    ("engine", _struct(*_text("engineCd", "name"))),
    ("drivetrain", _BULLETED),
    ("family", T.ArrayType(T.StringType())),
    ("cab", _BULLETED),
    ("bed", _BULLETED),
)

# A landed record: the listing plus the file it came from and when that file landed.
LANDED_SCHEMA = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + LISTING_SCHEMA.fields
)

# Top-level scalars kept as they are by normalisation (distance is dropped).
LISTING_SCALARS = (
    "vin",
    "stockNum",
    "brand",
    "marketingSeries",
    "year",
    "isTempVin",
    "dealerCd",
    "dealerCategory",
    "distributorCd",
    "holdStatus",
    "weightRating",
    "isPreSold",
    "dealerMarketingName",
    "dealerWebsite",
    "isSmartPath",
    "isUnlockPriceDealer",
)

# Structs flattened into ``<struct>_<leaf>`` columns, with the leaves kept.
# The colour families lists are dropped; cab and bed stay structs.
FLATTENED_STRUCTS = (
    ("transmission", ("transmissionType",)),
    ("price", PRICE_FIELDS),
    ("mpg", ("city", "highway", "combined")),
    ("model", ("modelCd", "marketingName", "marketingTitle")),
    ("intColor", ("colorCd", "colorSwatch", "marketingName", "nvsName")),
    ("extColor", ("colorCd", "colorSwatch", "marketingName", "colorHexCd", "nvsName")),
    ("eta", ("currFromDate", "currToDate")),
    ("engine", ("engineCd", "name")),
    ("drivetrain", ("code", "title", "bulletlist")),
)

FLATTENED_COLUMNS = tuple(f"{s}_{leaf}" for s, leaves in FLATTENED_STRUCTS for leaf in leaves)

# Column order of the daily listings table.
LISTING_COLUMNS = (
    ("snapshot_date",) + LISTING_SCALARS + ("options", "cab", "bed") + FLATTENED_COLUMNS + ("markup",)
)

# The dealer dimension: the key and the seven attributes joined onto listings.
DEALER_ATTRIBUTES = (
    "dealerName",
    "phoneNumber",
    "webSite",
    "postalAddress",
    "cityName",
    "state",
    "zipCode",
)
DEALER_COLUMNS = ("dealerCd",) + DEALER_ATTRIBUTES
DEALER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DEALER_COLUMNS])

ENRICHED_COLUMNS = LISTING_COLUMNS + DEALER_ATTRIBUTES

# Stages recorded in the finished-days log.
STAGE_LISTINGS = "listings"
STAGE_ENRICHED = "enriched"
STAGE_REPORTS = "reports"
