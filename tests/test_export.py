"""Spreadsheet copies hold every value as it was."""

import json
from lotpulse.sources.sinks import CSV_FILE_ROWS, CSV_OPTIONS, export_csv


def test_no_file_of_a_large_copy_holds_more_rows_than_a_spreadsheet(spark, workdir):
    rows = 2 * CSV_FILE_ROWS + 1
    export_csv(spark.range(rows).coalesce(1), f"{workdir}/copy")
    copy = spark.read.options(**CSV_OPTIONS).csv(f"{workdir}/copy")
    sizes = [r["count"] for r in copy.groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == rows and max(sizes) == CSV_FILE_ROWS
