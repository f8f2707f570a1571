"""Snapshot folders, pending days, late files and crawl completeness."""

import json
from datetime import date, datetime

from lotpulse.operators import pages as pg
from lotpulse.operators import snapshots as sn
from tests.frames import landed_frame, landed_row


def test_only_valid_date_folders_are_snapshots(spark):
    landed = landed_frame(spark, [
        landed_row("2023-06-01/2023-06-01-1.json", vin="A"),
        landed_row("2023-13-45/2023-13-45-1.json", vin="B"),
        landed_row("2023-06-01-old/2023-06-01-1.json", vin="C"),
        landed_row("dealers/01001.json", vin="D"),
        landed_row("2023-02-30/x.json", vin="E"),
        landed_row("2023-6-1/x.json", vin="F"),
    ])
    assert [r["snapshot_date"] for r in sn.list_snapshots(landed).collect()] == [date(2023, 6, 1)]
    folders = sorted(r["folder"] for r in sn.invalid_paths(landed).collect())
    assert folders == sorted(["2023-02-30", "2023-13-45", "2023-6-1", "2023-06-01-old", "dealers"])


def finished_frame(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, stage string, finished_at timestamp")


def test_pending_days_and_a_second_run(spark):
    landed = landed_frame(spark, [landed_row(f"2023-06-0{d}/f.json", vin="A") for d in (1, 2, 3)])
    done = finished_frame(spark, [(date(2023, 6, 1), "listings", datetime(2023, 6, 1, 9)),
                                  (date(2023, 6, 3), "listings", datetime(2023, 6, 3, 9)),
                                  (date(2023, 6, 3), "listings", datetime(2023, 6, 4, 9))])
    pending = sn.pending_snapshots(landed, done, ("listings",)).collect()
    assert [r["snapshot_date"] for r in pending] == [date(2023, 6, 2)]
    rerun = finished_frame(spark, [(r["snapshot_date"], "listings", datetime(2023, 6, 5)) for r in pending])
    assert sn.pending_snapshots(landed, done.unionByName(rerun), ("listings",)).count() == 0


def test_late_files_compare_with_the_first_finish(spark):
    landed = landed_frame(spark, [
        landed_row("2023-06-01/a.json", vin="A", landed_at=datetime(2023, 6, 1, 8)),
        landed_row("2023-06-01/b.json", vin="B", landed_at=datetime(2023, 6, 2, 8)),
    ])
    done = finished_frame(spark, [(date(2023, 6, 1), "listings", datetime(2023, 6, 1, 9)),
                                  (date(2023, 6, 1), "listings", datetime(2023, 6, 3, 9))])
    assert [r["source_path"] for r in sn.late_files(landed, done).collect()] == ["2023-06-01/b.json"]


def page(page_id, region, page_no, total, status=200, body=None):
    if body is None:
        body = json.dumps({"data": {"locateVehiclesByZip": {
            "pagination": {"pageNo": page_no, "pageSize": 25, "totalPages": total, "totalRecords": total * 25},
            "vehicleSummary": [{"vin": f"{region}{page_no}", "price": {"advertizedPrice": 41000.5}}]}}})
    return (page_id, date(2023, 6, 1), region, "s", page_no, datetime(2023, 6, 1, 8), status, body)


PAGE_DDL = ("page_id bigint, snapshot_date date, region string, series string, page_no int, "
            "fetched_at timestamp, http_status int, body string")


def test_missing_pages(spark):
    pages = spark.createDataFrame([page(1, "a", 1, 3), page(2, "a", 3, 3), page(3, "b", 1, 0)], PAGE_DDL)
    regions = spark.createDataFrame([("a",), ("b",), ("c",)], "region string")
    missing = {(r["region"], r["page_no"]) for r in pg.missing_pages(pages, regions).collect()}
    assert missing == {("a", 2), ("c", 1)}


def test_unusable_pages_have_a_reason(spark):
    pages = spark.createDataFrame([
        page(1, "a", 1, 1),
        page(2, "a", 2, 1, status=429, body='{"errors": [{"message": "slow down"}], "data": null}'),
        page(3, "a", 3, 1, body='{"data": {"locateVehiclesByZip": {"pagination": {"pageNo": 3'),
        page(4, "a", 4, 1, body='{"data": null}'),
    ], PAGE_DDL)
    reasons = {r["page_id"]: r["reason"] for r in pg.page_errors(pages).collect()}
    assert reasons == {2: "status", 3: "unparsable", 4: "shape"}
    unpacked = pg.unpack_pages(pages).collect()
    assert [(r["vin"], str(r["advertizedPrice"]), r["position"]) for r in unpacked] == [("a1", "41000.50", 0)]
