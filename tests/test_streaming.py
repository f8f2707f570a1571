"""Streaming jobs: late files, any arrival order, and restarts without loss or doubling."""

import os
from datetime import date

from lotpulse.operators.listings import normalize_listings
from lotpulse.schemas import DEALER_SCHEMA
from lotpulse.streaming import jobs, microbatch
from lotpulse.streaming.microbatch import run_until_idle
from tests.frames import document, landed_frame, priced

# Made-up listing records for three snapshot days; the third wave is a late file for day 1.
WAVES = [
    [priced("2023-06-01/2023-06-01-1.json", "V1", "01", "A", 100),
     priced("2023-06-01/2023-06-01-2.json", "V1", "01", "A", 100),
     priced("2023-06-02/2023-06-02-1.json", "V2", "02", "B", 700)],
    [priced("2023-06-02/2023-06-02-2.json", "V1", "02", "B", 100),
     priced("scratch/x.json", "V9", "09", "Z", 1)],
    [priced("2023-06-01/2023-06-01-3.json", "V3", None, "C", -50),
     priced("2023-06-01/2023-06-01-3.json", "V2", "03", "C", 10)],
]


def land(spark, rows, folder, n):
    landed_frame(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, f"wave={n}"))


def test_ingest_and_first_seen_survive_restarts(spark, workdir):
    landing = os.path.join(workdir, "landing")
    ingest_out, seen_out = os.path.join(workdir, "ingest"), os.path.join(workdir, "seen")
    everything = []
    for n, rows in enumerate(WAVES):
        land(spark, rows, landing, n)
        everything += rows
        # Each wave is a fresh start of the query, resuming from its checkpoint.
        run_until_idle(jobs.start_listing_ingest(spark, landing, ingest_out))
        run_until_idle(jobs.start_first_seen(spark, landing, seen_out))
    # A restart with nothing new changes nothing.
    run_until_idle(jobs.start_listing_ingest(spark, landing, ingest_out))
    batch = normalize_listings(landed_frame(spark, everything))
    streamed = jobs.read_listings(spark, ingest_out)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    first = {r["vin"]: (r["first_seen"].isoformat(), r["dealerCd"]) for r in jobs.read_first_seen(spark, seen_out).collect()}
    assert first == {"V1": ("2023-06-01", "01"), "V2": ("2023-06-01", "03"), "V3": ("2023-06-01", None)}


def test_daily_counts_follow_late_files(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "counts")
    for n, rows in enumerate(WAVES):
        land(spark, rows, landing, n)
        run_until_idle(jobs.start_daily_counts(spark, landing, out))
    counts = {r["snapshot_date"].isoformat(): (r["raw_rows"], r["distinct_vins"], r["priced_rows"])
              for r in jobs.read_daily_counts(spark, out).collect()}
    assert counts == {"2023-06-01": (4, 3, 4), "2023-06-02": (2, 2, 2)}


def test_a_batch_reads_only_the_dates_it_touches(spark, workdir):
    schema = "vin string, snapshot_date date"
    rows = lambda *pairs: spark.createDataFrame([(v, date(2023, 6, d)) for v, d in pairs], schema)
    microbatch.store_batch(rows(("V1", 1), ("V2", 2)), workdir, 0)
    microbatch.store_batch(rows(("V3", 2)), workdir, 1)
    # A replayed batch replaces its earlier copy.
    microbatch.store_batch(rows(("V3", 2)), workdir, 1)
    found = microbatch.stored_rows(spark, workdir, rows().schema, [date(2023, 6, 2)])
    assert sorted(map(tuple, found.collect())) == [("V2", date(2023, 6, 2)), ("V3", date(2023, 6, 2))]
    assert all("snapshot_date=2023-06-02" in name for name in found.inputFiles())


def test_dealers_do_not_depend_on_the_order_of_their_documents(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "dealers")
    # Made-up dealers; the file that counts for 01 lands after its second copy.
    waves = [
        [("01.retry.json", document("Late Copy", [], [])), ("02.json", "{broken"), ("03.json", document("Known", [], []))],
        [("01.json", document("First Copy", [], [])), ("02.retry.json", document("Second", [], []))],
    ]
    directory = spark.createDataFrame([("03", "Stored", *[None] * (len(DEALER_SCHEMA) - 2))], DEALER_SCHEMA)
    for n, files in enumerate(waves):
        frame = spark.createDataFrame([(name, None, body) for name, body in files], jobs.DOCUMENT_SCHEMA)
        frame.write.parquet(os.path.join(landing, f"wave={n}"))
        run_until_idle(jobs.start_dealer_refresh(spark, landing, directory, out))
    names = {r["dealerCd"]: r["dealerName"] for r in jobs.read_dealers(spark, out).collect()}
    assert names == {"01": "First Copy", "02": "Second", "03": "Stored"}
    assert [tuple(r) for r in jobs.read_rejected_documents(spark, out).collect()] == [("02.json", "02")]


def test_a_batch_adds_only_rows_that_are_new(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "ingest")
    first = priced("2023-06-01/2023-06-01-1.json", "V1", "01", "A", 100)
    # The same car from another region, and at another price.
    again = priced("2023-06-01/2023-06-01-2.json", "V1", "01", "A", 100)
    other = priced("2023-06-01/2023-06-01-2.json", "V1", "01", "A", 200)
    land(spark, [first], landing, 0)
    run_until_idle(jobs.start_listing_ingest(spark, landing, out))
    before = set(jobs.read_listings(spark, out).inputFiles())
    land(spark, [again, other, other], landing, 1)
    run_until_idle(jobs.start_listing_ingest(spark, landing, out))
    assert before < set(jobs.read_listings(spark, out).inputFiles())
    assert sorted(r["markup"] for r in jobs.read_listings(spark, out).collect()) == [100, 200]


def test_a_late_file_with_an_unknown_dealer_withdraws_its_day(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "new")
    dealers = spark.createDataFrame([("01", "Known", *[None] * (len(DEALER_SCHEMA) - 2))], DEALER_SCHEMA)
    day = lambda d, vin, code: priced(f"2023-06-0{d}/2023-06-0{d}-{vin}.json", vin, code, "A", 100)
    waves = [
        [day(1, "V1", "01"), day(2, "V1", "01"), day(2, "V2", "01"), day(3, "V3", "01")],
        [day(2, "V4", "99")],
        [day(2, "V5", "01")],
    ]
    reports = []
    for n, rows in enumerate(waves):
        land(spark, rows, landing, n)
        run_until_idle(jobs.start_new_listings(spark, landing, dealers, out))
        reports.append(sorted((r["snapshot_date"].day, r["vin"]) for r in jobs.read_new_listings(spark, out).collect()))
    # Without the second day, the third is compared with the first.
    assert reports == [[(2, "V2"), (3, "V3")], [(3, "V3")], [(3, "V3")]]
    enriched = spark.read.parquet(os.path.join(out, "enriched"))
    assert {r["snapshot_date"].day for r in enriched.collect()} == {1, 3}
