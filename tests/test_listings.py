"""Normalising landed listing records into the daily listings table."""

import json
import os
from decimal import Decimal

from lotpulse.operators.listings import normalize_listings
from lotpulse.schemas import LISTING_COLUMNS
from lotpulse.sources.tables import read_landed_listings

# Two overlapping search regions of one day, as the crawler lands them.
REGION_A = [
    {"vin": "V1", "dealerCd": "01001", "stockNum": "007", "distance": 12,
     "price": {"advertizedPrice": 42000, "totalMsrp": 40000},
     "options": [{"marketingName": "Mats"}, {"marketingName": None}, {"marketingName": "Rails"}]},
    {"vin": "V2", "dealerCd": "01001", "price": {"totalMsrp": 41000}, "options": []},
    {"vin": "V3", "dealerCd": "01002", "price": {"advertizedPrice": 39500, "totalMsrp": 40000}},
    {"vin": "V4", "dealerCd": "01002", "price": None, "cab": {"code": "C"},
     "options": [{"marketingName": ""}, {"marketingName": "Hitch"}, {"optionCd": "X"}]},
]
REGION_B = [
    {"vin": "V1", "dealerCd": "01001", "stockNum": "007", "distance": 480,
     "price": {"advertizedPrice": 42000, "totalMsrp": 40000},
     "options": [{"marketingName": "Mats"}, {"marketingName": "Rails"}]},
    {"vin": "V3", "dealerCd": "01002", "price": {"advertizedPrice": 39900, "totalMsrp": 40000}},
    {"vin": "V5", "dealerCd": "01003", "price": {"advertizedPrice": 0, "totalMsrp": 38000}},
]


def land(root, folder, name, records):
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    with open(os.path.join(root, folder, name), "w", encoding="utf-8") as f:
        json.dump(records, f, indent=2)


def test_overlapping_regions_collapse_and_differences_stay(spark, workdir):
    land(workdir, "2023-06-03", "2023-06-03-10001.json", REGION_A)
    land(workdir, "2023-06-03", "2023-06-03-20002.json", REGION_B)
    land(workdir, "2023-13-45", "2023-13-45-10001.json", REGION_A)
    land(workdir, "2023-06-03-old", "2023-06-03-10001.json", REGION_A)
    out = normalize_listings(read_landed_listings(spark, workdir))
    assert tuple(out.columns) == LISTING_COLUMNS
    rows = sorted(
        (r["vin"], r["markup"], r["options"], r["stockNum"], r["cab"]["code"] if r["cab"] else None)
        for r in out.collect()
    )
    assert rows == [
        ("V1", Decimal("2000.00"), "Mats, Rails", "007", None),
        ("V2", None, "", None, None),
        ("V3", Decimal("-500.00"), None, None, None),
        ("V3", Decimal("-100.00"), None, None, None),
        ("V4", None, ", Hitch", None, "C"),
        ("V5", Decimal("-38000.00"), None, None, None),
    ]
    assert {r["snapshot_date"].isoformat() for r in out.collect()} == {"2023-06-03"}


def test_landed_path_and_time_come_from_the_file(spark, workdir):
    land(workdir, "2023-06-03", "2023-06-03-10001.json", REGION_A)
    landed = read_landed_listings(spark, workdir)
    paths = {r["source_path"] for r in landed.select("source_path").collect()}
    assert paths == {"2023-06-03/2023-06-03-10001.json"}
    assert landed.where("landed_at IS NULL").count() == 0


def test_markup_type_is_exact(spark, workdir):
    land(workdir, "2023-06-03", "2023-06-03-10001.json", REGION_A)
    out = normalize_listings(read_landed_listings(spark, workdir))
    assert dict(out.dtypes)["markup"] == "decimal(13,2)"
    assert dict(out.dtypes)["price_totalMsrp"] == "decimal(12,2)"
