"""The dealer dimension: document parsing, insert-only refresh and the listing join check."""

import json

import pytest

from lotpulse.operators.dealers import (
    enrich_listings,
    extract_dealers,
    join_violations,
    refresh_dealers,
    unseen_dealers,
)
from lotpulse.operators.listings import normalize_listings
from lotpulse.schemas import DEALER_COLUMNS, DEALER_SCHEMA
from tests.frames import document, landed_frame, landed_row


ALDER = document(
    "Alder Motors",
    [("Fax", "555-0100"), ("Phone", "555-0101"), ("Phone", "555-0102")],
    [("website", "https://alder.example")],
    {"lineOne": "1 Main St", "cityName": "Alder", "stateOrProvinceCountrySubDivisionID": "ME", "postcode": "04000"},
)


def docs_frame(spark, files):
    return spark.createDataFrame(
        [(name, None, body) for name, body in files], "file_name string, modified_at timestamp, body string"
    )


def empty_directory(spark):
    return spark.createDataFrame([], DEALER_SCHEMA)


def test_first_phone_wins_and_channel_case_counts(spark):
    row = extract_dealers(docs_frame(spark, [("01001.json", ALDER)])).collect()
    assert [tuple(r[c] for c in DEALER_COLUMNS) for r in row] == [
        ("01001", "Alder Motors", "555-0101", None, "1 Main St", "Alder", "ME", "04000")
    ]


def test_unusable_documents_are_not_added(spark):
    files = [
        ("01001.json", ALDER),
        ("01002.json", '{"status": 404, "error": "Not Found"}'),
        ("01003.json", '{"showDealerLocatorDataArea": {"dealerLocator": []}}'),
        ("01004.json", ALDER[: len(ALDER) // 2]),
        ("01005.json.partial", ALDER),
        ("README.txt", "dealer documents land here"),
    ]
    docs = docs_frame(spark, files)
    dims = refresh_dealers(docs, empty_directory(spark))
    assert [r["dealerCd"] for r in dims.collect()] == ["01001"]
    flags = {r["file_name"]: r["valid"] for r in unseen_dealers(docs, empty_directory(spark)).collect()}
    assert flags == {"01001.json": True, "01002.json": False, "01003.json": False, "01004.json": False}


def test_refresh_is_insert_only_and_prefers_smallest_file(spark):
    stored = spark.createDataFrame(
        [("01001", "Old Name", None, None, None, None, None, None)], DEALER_SCHEMA
    )
    newer = document("Birch Cars", [("Phone", "555-0103")], [("Website", "https://birch.example")])
    retry = document("Birch Cars Retry", [], [])
    docs = docs_frame(spark, [("01001.json", ALDER), ("01002.retry.json", retry), ("01002.json", newer)])
    once = refresh_dealers(docs, stored)
    rows = {r["dealerCd"]: r for r in once.collect()}
    assert rows["01001"]["dealerName"] == "Old Name"
    assert rows["01002"]["dealerName"] == "Birch Cars"
    assert rows["01002"]["webSite"] == "https://birch.example"
    twice = refresh_dealers(docs, once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_join_check_refuses_days_with_missing_or_repeated_dealers(spark):
    day = "2023-06-03/2023-06-03-10001.json"
    other = "2023-06-04/2023-06-04-10001.json"
    landed = landed_frame(spark, [
        landed_row(day, vin="V1", dealerCd="01001"),
        landed_row(day, vin="V2", dealerCd="01002"),
        landed_row(other, vin="V3", dealerCd="01001"),
        landed_row(other, vin="V4", dealerCd="01003"),
        landed_row(other, vin="V5", dealerCd="01003"),
    ])
    listings = normalize_listings(landed)
    dims = spark.createDataFrame(
        [("01001", "A", None, None, None, None, None, None),
         ("01003", "C", None, None, None, None, None, None),
         ("01003", "C2", None, None, None, None, None, None)], DEALER_SCHEMA)
    violations = {(r["snapshot_date"].isoformat(), r["dealerCd"], r["listings"], r["matches"])
                  for r in join_violations(listings, dims).collect()}
    assert violations == {("2023-06-03", "01002", 1, 0), ("2023-06-04", "01003", 2, 2)}
    assert enrich_listings(listings, dims).count() == 0
    good = spark.createDataFrame(
        [("01001", "A", None, None, None, None, None, None),
         ("01002", "B", None, None, None, None, None, None)], DEALER_SCHEMA)
    enriched = enrich_listings(listings, good)
    assert {(r["vin"], r["dealerName"]) for r in enriched.collect()} == {("V1", "A"), ("V2", "B")}


@pytest.mark.parametrize("body", ["", "null", "[]", '{"showDealerLocatorDataArea": null}'])
def test_odd_bodies_are_invalid(spark, body):
    flags = unseen_dealers(docs_frame(spark, [("09999.json", body)]), empty_directory(spark)).collect()
    assert [r["valid"] for r in flags] == [False]
