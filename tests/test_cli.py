"""The command-line entry runs the daily job and stores report history and rejected rows."""

import os

from lotpulse import cli
from lotpulse.plans import backfill, ingest, pages, versions
from tests.helpers import data_dir, spark_rows


def test_daily_job_runs_once(spark, workdir):
    command = ["daily-tables", "--landed", data_dir("sf0.001"), "--out", os.path.join(workdir, "out")]
    first = cli.main(command)
    assert first["listings"] and first["reports"]
    again = cli.main(command)
    assert again["listings"] == [] and again["reports"] == []


def test_history_and_quarantine_are_stored_once(spark, workdir):
    root = data_dir("sf0.001")
    for command in ("history", "quarantine", "quarantine"):
        cli.main([command, "--landed", root, "--out", workdir])
    markups = backfill.backfill_dealer_markups(spark, root)
    stored = spark.read.parquet(f"{workdir}/history/dealer_markups").select(*markups.columns)
    assert spark_rows(stored) == spark_rows(markups)
    pages = spark.read.parquet(f"{workdir}/quarantine/pages")
    assert spark_rows(pages) == spark_rows(ingest.page_errors(spark, root))
    rejected = spark.read.parquet(f"{workdir}/quarantine/listings").groupBy("rule").count()
    counted = ingest.validate_listings(spark, root).groupBy("rule").sum("rows")
    assert spark_rows(rejected) == spark_rows(counted)


def test_pages_are_landed_and_versions_stored(spark, workdir):
    root = data_dir("sf0.001")
    landed = cli.main(["land-pages", "--landed", root, "--out", f"{workdir}/raw"])
    assert sum(landed.values()) == pages.land_response_pages(spark, root).count()
    stored = cli.main(["versions", "--landed", root, "--out", workdir])["stored"]
    assert spark.read.parquet(stored).count() == versions.listing_versions(spark, root).count()
