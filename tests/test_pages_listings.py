"""Listings rebuilt from response pages: exact round trip through the raw JSON landing."""

import json
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from lotpulse.operators.listings import normalize_listings
from lotpulse.plans import ingest, pages
from tests.helpers import data_dir, spark_rows


def test_raw_landing_round_trip_is_exact(spark, workdir):
    root = data_dir("sf0.001")
    direct = pages.pages_listings(spark, root)
    raw = os.path.join(workdir, "raw")
    pages.land_pages(spark, root, raw)
    pages.land_pages(spark, root, raw)
    back = normalize_listings(pages.read_landed_raw(spark, raw))
    assert spark_rows(back) == spark_rows(direct)
    assert sorted(os.listdir(raw))[0].startswith("snapshot_date=")


def test_page_listings_carry_the_unpacked_fields(spark):
    root = data_dir("sf0.01")
    unpacked = ingest.unpack_pages(spark, root).select(
        "snapshot_date", "vin", "dealerCd", "year", "advertizedPrice", "totalMsrp", "modelCd")
    rebuilt = pages.pages_listings(spark, root).select(
        "snapshot_date", "vin", "dealerCd", "year", F.col("price_advertizedPrice").alias("advertizedPrice"),
        F.col("price_totalMsrp").alias("totalMsrp"), F.col("model_modelCd").alias("modelCd"))
    assert spark_rows(rebuilt.distinct()) == spark_rows(unpacked.distinct())


PAGE = "page_id long, snapshot_date date, region string, series string, page_no int, fetched_at timestamp, http_status int, body string"


def page(number, of, vins, day=5, region="10001", fetched=0, status=200):
    """A made-up reply."""
    cars = [{"vin": v, "dealerCd": "00417", "price": {"advertizedPrice": 100.5, "totalMsrp": 100}, "unknown": "kept"} for v in vins]
    reply = {"data": {"locateVehiclesByZip": {"pagination": {"pageNo": number, "totalPages": of}, "vehicleSummary": cars}}}
    return (number * 100 + fetched, date(2026, 1, day), region, "all", number, datetime(2026, 1, day, 9, fetched), status, json.dumps(reply))


def test_only_complete_searches_replace_their_copy(spark, workdir):
    raw, active = os.path.join(workdir, "raw"), spark.createDataFrame([("10001",), ("20002",)], "region string")

    def land(*rows):
        found = pages.land_searches(spark.createDataFrame(rows, PAGE), active, raw).collect()
        stored = spark.read.schema("vin string, unknown string, snapshot_date date, region string").json(raw)
        assert {r.unknown for r in stored.collect()} == {"kept"}
        return (
            {(r.snapshot_date.day, r.region): (r.pages, r.missing, r.landed, r.records, r.vins) for r in found},
            sorted((r.snapshot_date.day, r.region, r.vin or "") for r in stored.collect()),
        )

    first = (page(1, 2, ["A", "B"]), page(2, 2, ["B", None]), page(1, 1, ["Z"], region="20002"))
    state = {(5, "10001"): (2, [], True, 4, 2), (5, "20002"): (1, [], True, 1, 1)}
    stored = [(5, "10001", ""), (5, "10001", "A"), (5, "10001", "B"), (5, "10001", "B"), (5, "20002", "Z")]
    assert land(*first) == (state, stored)
    assert land(*first) == (state, stored)
    # The first region lacks a page now, the second has no listings any more, and a day begins.
    later = (page(1, 3, ["X"]), page(3, 3, ["Y"]), page(1, 0, [], region="20002"), page(1, 1, ["old"], day=6), page(1, 1, ["new"], day=6, fetched=5))
    state, stored = land(*later)
    assert state == {
        (5, "10001"): (3, [2], False, 2, 2), (5, "20002"): (1, [], True, 0, 0),
        (6, "10001"): (1, [], True, 1, 1), (6, "20002"): (1, [1], False, 0, 0),
    }
    assert stored == [(5, "10001", ""), (5, "10001", "A"), (5, "10001", "B"), (5, "10001", "B"), (6, "10001", "new")]
