"""Hand-worked cases in which rows or files could get lost."""

import json
import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from lotpulse.functions.columns import is_whole_json, whole_json_object
from lotpulse.operators.dealers import extract_dealers
from lotpulse.operators.pages import page_errors, unpack_pages
from lotpulse.plans.inventory import markup_by_region, option_popularity
from lotpulse.sources.tables import read_landed_listings

LANDED = """source_path string, vin string, price struct<advertizedPrice: decimal(12,2), totalMsrp: decimal(12,2)>,
    options array<struct<marketingName: string>>"""


def landed(spark, workdir):
    path = "2026-01-05/2026-01-05-{}.json"
    rows = [
        (path.format("10001"), "V1", (120, 100), [("Roof",)]),
        (path.format("10001"), None, (900, 100), [("Roof",), ("Hitch",)]),
        (path.format("20002"), None, (150, 100), None),
    ]
    spark.createDataFrame(
        [(p, v, tuple(map(float, price)), o) for p, v, price, o in rows],
        LANDED.replace("decimal(12,2)", "double"),
    ).select("source_path", "vin", F.col("price").cast("struct<advertizedPrice: decimal(12,2), totalMsrp: decimal(12,2)>"), "options").write.parquet(
        f"{workdir}/listing_snapshots.parquet"
    )


def test_a_region_without_any_vin_has_a_row(spark, workdir):
    landed(spark, workdir)
    rows = {r.region: (r.vins, r.priced_vins, r.average_markup) for r in markup_by_region(spark, workdir).collect()}
    assert rows == {"10001": (1, 1, 20.0), "20002": (0, 0, None)}


def test_an_option_of_cars_without_vin_has_a_row(spark, workdir):
    landed(spark, workdir)
    assert {(r.option_name, r.vins, r.share) for r in option_popularity(spark, workdir).collect()} == {
        ("Roof", 1, 1.0), ("Hitch", 0, 0.0),
    }


def test_only_a_single_whole_json_value_is_parsed(spark):
    # Deliberately broken bodies after the first three.
    bodies = ['{"a": 1}', ' {"a": [1]} \n', '{"a": 1, "b": {}, "a": 2}', '{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1}, {"a":2}']
    bodies += ['{"a":1}] x', '{"a":1}} x', "", "{", "{'a': 1}", '{"a": NaN}', None]
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = frame.select("i", whole_json_object("body", "a: string")["a"].alias("a"), is_whole_json("body").alias("whole")).collect()
    assert {r.i: r.a for r in found if r.a is not None} == {0: "1", 1: "[1]", 2: "2"}
    assert [r.i for r in sorted(found) if r.whole] == [0, 1, 2]


def reply(summary, pagination='{"totalPages": 1}'):
    return f'{{"data": {{"locateVehiclesByZip": {{"pagination": {pagination}, "vehicleSummary": {summary}}}}}}}'


def test_pages_with_repeated_keys_odd_listings_and_text_behind_them(spark):
    # Made-up replies.
    bodies = [
        reply('[{"vin": "A", "vin": "B", "price": {"totalMsrp": 10.50}}, 7, {"vin": "C", "year": {}, "options": [1, {}]}]'),
        reply("[]") + " }",
        reply("{}"),
        '{"data": null, "data": null}',
        "[]",
    ]
    rows = [(i, date(2026, 1, 5), "10001", "all", i, datetime(2026, 1, 5), 200, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(
        rows, "page_id long, snapshot_date date, region string, series string, page_no int, fetched_at timestamp, http_status int, body string"
    )
    assert {r.page_id: r.reason for r in page_errors(pages).collect()} == {1: "unparsable", 2: "shape", 3: "shape", 4: "shape"}
    assert [(r.position, r.vin, r.year, r.totalMsrp, r.option_count) for r in unpack_pages(pages).orderBy("position").collect()] == [
        (0, "B", None, Decimal("10.50"), None), (1, None, None, None, None), (2, "C", None, None, 2),
    ]


def test_a_dealer_document_with_repeated_keys_and_odd_neighbours(spark):
    # Made-up documents.
    party = """{"dealerLocatorDetail": [{"dealerParty": {"specifiedOrganization": {"companyName": {"value": "Old"},
        "companyName": {"value": "Lot"}, "primaryContact": [{"postalAddress": {"postcode": {"value": "01234"}}}, 5]}}}, "x"]}"""
    body = f'{{"showDealerLocatorDataArea": {{"dealerLocator": [{party}, 3]}}, "a": 1, "a": 2}}'
    docs = spark.createDataFrame([("00001.json", body), ("00002.json", body + "x")], "file_name string, body string")
    assert [(r.dealerCd, r.dealerName, r.zipCode, r.phoneNumber) for r in extract_dealers(docs).collect()] == [("00001", "Lot", "01234", None)]


def test_paths_with_spaces_and_plus_signs(spark, workdir):
    root = os.path.join(workdir, "raw +cars")
    os.makedirs(f"{root}/2026-01-05")
    for name in ("2026-01-05-10001 (1).json", "2026-01-05-10+02.json"):
        with open(f"{root}/2026-01-05/{name}", "w") as file:
            json.dump([{"vin": "V1"}], file)
    found = {r.source_path for r in read_landed_listings(spark, root).select("source_path").collect()}
    assert found == {"2026-01-05/2026-01-05-10001 (1).json", "2026-01-05/2026-01-05-10+02.json"}
