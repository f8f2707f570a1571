"""The dealer dimension: document parsing, the insert-only refresh and the listing join.

Dealer documents are JSON text. Only the fields the dimension needs are read, so unknown
extra fields (opening hours, amenities) cost nothing and malformed bodies parse to null
instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.columns import first_channel, json_fields, key_from_file_name, whole_json_object
from lotpulse.schemas import DEALER_ATTRIBUTES, DEALER_COLUMNS, LISTING_COLUMNS

# Where only the first element of a list counts, the list is read as texts: whatever the
# others look like, they cannot spoil it.
_LOCATORS = "showDealerLocatorDataArea: struct<dealerLocator: array<string>>"
_DETAILS = "dealerLocatorDetail array<string>"
_PARTY = """dealerParty struct<specifiedOrganization: struct<
    companyName: struct<value: string>, primaryContact: array<string>>>"""
_ADDRESS = ("lineOne", "cityName", "stateOrProvinceCountrySubDivisionID", "postcode")
_CONTACT = f"""telephoneCommunication array<struct<channelCode: struct<value: string>, completeNumber: struct<value: string>>>,
    uricommunication array<struct<channelCode: struct<value: string>, uriid: struct<value: string>>>,
    postalAddress struct<{", ".join(f"{field}: struct<value: string>" for field in _ADDRESS)}>"""


def parse_documents(docs: DataFrame) -> DataFrame:
    """Classify dealer document files and extract one flat record from each.

    Only files named ``*.json`` count; a half-written ``*.json.partial`` or a ``README.txt``
    is skipped. ``dealerCd`` is the file name up to its first dot, so ``01021.retry.json``
    belongs to dealer ``01021``. ``valid`` is true when the body is JSON holding an
    organisation object in the first locator's first detail. Contact values come from the
    first primary contact; the first entry whose channel is exactly ``Phone`` or ``Website``
    wins. Anything missing is null and nothing is trimmed.
    """
    first = F.lit(0)
    locators = whole_json_object("body", _LOCATORS)["showDealerLocatorDataArea"]["dealerLocator"]
    details = json_fields(F.get(locators, first), _DETAILS)["dealerLocatorDetail"]
    party = json_fields(F.get(details, first), _PARTY)["dealerParty"]
    parsed = docs.where(F.col("file_name").endswith(".json")).select(
        "file_name",
        key_from_file_name(F.col("file_name")).alias("dealerCd"),
        party["specifiedOrganization"].alias("org"),
    ).withColumn("contact", json_fields(F.get("org.primaryContact", first), _CONTACT))
    address = [F.col(f"contact.postalAddress.{field}.value") for field in _ADDRESS]
    return parsed.select(
        "file_name",
        "dealerCd",
        F.col("org").isNotNull().alias("valid"),
        F.col("org.companyName.value").alias("dealerName"),
        first_channel(F.col("contact.telephoneCommunication"), "Phone", "completeNumber").alias("phoneNumber"),
        first_channel(F.col("contact.uricommunication"), "Website", "uriid").alias("webSite"),
        *[value.alias(name) for value, name in zip(address, DEALER_ATTRIBUTES[3:], strict=True)],
    )


def extract_dealers(docs: DataFrame) -> DataFrame:
    """One flat dealer record per usable document file (``file_name`` + dimension columns)."""
    return parse_documents(docs).where("valid").select("file_name", *DEALER_COLUMNS)


def unseen_dealers(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Document files whose dealer code is not in the stored dimension, usable or not."""
    known = directory.select("dealerCd").where(F.col("dealerCd").isNotNull()).distinct()
    return (
        parse_documents(docs)
        .select("file_name", "dealerCd", "valid")
        .join(known, "dealerCd", "left_anti")
        .select("file_name", "dealerCd", "valid")
    )


def invalid_documents(docs: DataFrame) -> DataFrame:
    """Document files named ``*.json`` that hold no usable organisation record."""
    return parse_documents(docs).where(~F.col("valid")).select("file_name", "dealerCd")


def new_dealers(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Dimension rows for codes the directory lacks, one per code with a valid document."""
    return first_records(extract_dealers(docs), directory)


def first_records(records: DataFrame, directory: DataFrame) -> DataFrame:
    """One of the parsed ``records`` for each code that the directory lacks.

    A code with several valid files (``<code>.json`` and ``<code>.retry.json``) takes the
    file with the smallest name.
    """
    known = directory.select("dealerCd").where(F.col("dealerCd").isNotNull()).distinct()
    return (
        records.join(known, "dealerCd", "left_anti")
        .groupBy("dealerCd")
        .agg(F.min_by(F.struct(*DEALER_ATTRIBUTES), F.col("file_name")).alias("d"))
        .select("dealerCd", *[F.col("d").getField(c).alias(c) for c in DEALER_ATTRIBUTES])
    )


def refresh_dealers(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """The insert-only dimension after a refresh: stored rows unchanged, new codes appended."""
    return directory.select(*DEALER_COLUMNS).unionByName(new_dealers(docs, directory))


def dealer_matches(dealers: DataFrame) -> DataFrame:
    """Per dealer code: how many dimension rows carry it, and the attributes of one of them.

    The attributes are only used where the code matches exactly one row.
    """
    return dealers.groupBy("dealerCd").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct(*DEALER_ATTRIBUTES)).alias("dealer"),
    )


def join_violations(listings: DataFrame, dealers: DataFrame) -> DataFrame:
    """Per snapshot date, the dealer codes whose listings would not match exactly one dealer.

    A null code never matches. ``listings`` counts the listing rows with that date and
    code, ``matches`` the dimension rows with that code.
    """
    per_code = listings.groupBy("snapshot_date", "dealerCd").agg(F.count(F.lit(1)).alias("listings"))
    counts = dealers.groupBy("dealerCd").agg(F.count(F.lit(1)).alias("matches"))
    return (
        per_code.join(counts, "dealerCd", "left")
        .select(
            "snapshot_date",
            "dealerCd",
            "listings",
            F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        )
        .where(F.col("matches") != 1)
    )


def code_pairs(rows: DataFrame) -> DataFrame:
    """The distinct (snapshot_date, dealerCd) pairs of dated rows.

    De-duplicating whole rows never changes which pairs occur, so the pairs can come
    straight from the landed rows: two columns instead of the full de-duplication.
    """
    return rows.select("snapshot_date", "dealerCd").distinct()


def failing_dates(pairs: DataFrame, dealers: DataFrame) -> DataFrame:
    """Snapshot dates on which some listing matches no dealer row or several."""
    counts = dealers.groupBy("dealerCd").agg(F.count(F.lit(1)).alias("matches"))
    return (
        pairs.join(counts, "dealerCd", "left")
        .where(F.coalesce(F.col("matches"), F.lit(0)) != 1)
        .select("snapshot_date")
        .distinct()
    )


def passing_dates(pairs: DataFrame, dealers: DataFrame) -> DataFrame:
    """Snapshot dates on which every listing matches exactly one dealer row."""
    dates = pairs.select("snapshot_date").distinct()
    # One row per failing calendar date: bounded by the length of the history.
    return dates.join(F.broadcast(failing_dates(pairs, dealers)), "snapshot_date", "left_anti")


def enrich_listings(listings: DataFrame, dealers: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Listings with their dealer's attributes, for the dates on which every row matches.

    A date passes when each of its rows has a non-null ``dealerCd`` equal to exactly one
    dimension row; a failing date gives no rows at all, so a partial day is never written.
    The dimension side is aggregated per code before the join; it is broadcast when its
    measured size is under the broadcast threshold and shuffled otherwise. ``pairs`` are
    the listings' (date, code) pairs when they can be had more cheaply than from
    ``listings`` (see :func:`code_pairs`).
    """
    if pairs is None:
        pairs = code_pairs(listings)
    joined = listings.join(dealer_matches(dealers), "dealerCd", "left")
    # One row per failing calendar date: bounded by the length of the history.
    failing = F.broadcast(failing_dates(pairs, dealers))
    return joined.join(failing, "snapshot_date", "left_anti").select(
        *LISTING_COLUMNS, *[F.col("dealer").getField(c).alias(c) for c in DEALER_ATTRIBUTES]
    )
