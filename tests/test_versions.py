"""Versions rebuild every day, and differences between pages and files are found."""

import json
from datetime import date, datetime

from lotpulse.plans import base, versions
from tests.frames import landed_frame, landed_row
from tests.helpers import data_dir, spark_rows


def test_every_day_can_be_rebuilt_from_the_stored_versions(spark, workdir):
    root = data_dir("sf0.001")
    stored = spark.read.parquet(versions.store_listing_versions(spark, root, f"{workdir}/versions"))
    listings = base.listings(spark, root).cache()
    days = sorted(r.snapshot_date for r in listings.select("snapshot_date").distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1]):
        assert spark_rows(versions.listings_of_day(stored, day)) == spark_rows(listings.where(listings.snapshot_date == day))
    listings.unpersist()


def test_lost_and_altered_listings_are_found(spark, workdir):
    day = date(2026, 3, 4)
    # Made-up replies of the inventory service.
    cars = [
        {"vin": "SAME", "dealerCd": "1", "distance": 5.5, "price": {"advertizedPrice": 40500.1, "totalMsrp": 40000}},
        {"vin": "ALTERED", "dealerCd": "1", "price": {"advertizedPrice": 41000, "totalMsrp": 40000}},
        {"vin": "LOST", "dealerCd": "2"},
    ]
    body = json.dumps({"data": {"locateVehiclesByZip": {"pagination": {"pageNo": 1, "totalPages": 1}, "vehicleSummary": cars}}})
    pages = [(1, day, "10001", "all", 1, datetime(2026, 3, 4, 9), 200, body), (2, day, "10002", "all", 1, datetime(2026, 3, 4, 9), 429, "{}")]
    columns = "page_id long, snapshot_date date, region string, series string, page_no int, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame(pages, columns).write.parquet(f"{workdir}/response_pages.parquet")
    path = "2026-03-04/2026-03-04-10001.json"
    rows = [
        landed_row(path, vin="SAME", dealerCd="1", distance=7.0, price={"advertizedPrice": 40500.1, "totalMsrp": 40000}),
        landed_row(path, vin="SAME", dealerCd="1", price={"advertizedPrice": 40500.1, "totalMsrp": 40000}),
        landed_row(path, vin="ALTERED", dealerCd="1", price={"advertizedPrice": 42000, "totalMsrp": 40000}),
        landed_row(path, vin=None, dealerCd="3"),
        landed_row("2026-03-05/2026-03-05-10001.json", vin="LATER"),
    ]
    landed_frame(spark, rows).write.parquet(f"{workdir}/listing_snapshots.parquet")
    got = {(r.side, r.altered, r.vin, r.markup and int(r.markup)) for r in versions.page_file_differences(spark, workdir).collect()}
    assert got == {("pages", True, "ALTERED", 1000), ("files", True, "ALTERED", 2000), ("pages", False, "LOST", None), ("files", False, None, None)}
