"""Command-line entry for the scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files lotpulse.zip lotpulse/cli.py daily-tables --landed /data/landed --out /data/lotpulse
    spark-submit --py-files lotpulse.zip lotpulse/cli.py daily-files --listings /raw/cars --documents /raw/dealers \\
        --directory /data/lotpulse/dealers --out /data/lotpulse
    spark-submit --py-files lotpulse.zip lotpulse/cli.py history --landed /data/landed --out /data/lotpulse
    spark-submit --py-files lotpulse.zip lotpulse/cli.py quarantine --landed /data/landed --out /data/lotpulse
    spark-submit --py-files lotpulse.zip lotpulse/cli.py land-pages --landed /data/landed --out /data/raw
    spark-submit --py-files lotpulse.zip lotpulse/cli.py versions --landed /data/landed --out /data/lotpulse
    spark-submit --py-files lotpulse.zip lotpulse/cli.py export --landed /data/landed --to /exports/today

The session comes from ``spark-submit`` (master, memory, ``spark.checkpoint.dir``); the
settings the jobs rely on are added where the submitter left them unset.
"""

from __future__ import annotations

import argparse
import json
from datetime import date

from lotpulse.plans import backfill, daily, ingest, pages, versions
from lotpulse.session import build_session


def _day(text: str) -> date:
    return date.fromisoformat(text)


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="lotpulse")
    sub = parser.add_subparsers(dest="command", required=True)

    tables = sub.add_parser("daily-tables", help="daily job over a folder of landed tables")
    tables.add_argument("--landed", required=True)
    tables.add_argument("--out", required=True)
    tables.add_argument("--as-of", type=_day)

    files = sub.add_parser("daily-files", help="daily job over the crawler's raw files")
    files.add_argument("--listings", required=True)
    files.add_argument("--documents", required=True)
    files.add_argument("--directory", required=True)
    files.add_argument("--out", required=True)
    files.add_argument("--as-of", type=_day)

    history = sub.add_parser("history", help="store the reports as of every past snapshot date")
    history.add_argument("--landed", required=True)
    history.add_argument("--out", required=True)

    quarantine = sub.add_parser("quarantine", help="store unusable pages and listing rows with their reasons")
    quarantine.add_argument("--landed", required=True)
    quarantine.add_argument("--out", required=True)

    land = sub.add_parser("land-pages", help="store the listings of completely crawled searches by day and region")
    land.add_argument("--landed", required=True)
    land.add_argument("--out", required=True)

    kept = sub.add_parser("versions", help="store every listing once with the dates it was valid")
    kept.add_argument("--landed", required=True, help="folder of the landed tables or of the daily job")
    kept.add_argument("--out", required=True)

    export = sub.add_parser("export", help="CSV copies of the listings and reports")
    export.add_argument("--landed", required=True)
    export.add_argument("--to", required=True)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "daily-tables":
        result = daily.refresh_from_tables(spark, args.landed, args.out, args.as_of)
    elif args.command == "daily-files":
        result = daily.refresh_from_files(spark, args.listings, args.documents, args.directory, args.out, args.as_of)
    elif args.command == "history":
        result = {"stored": backfill.store_reports(spark, args.landed, f"{args.out}/history")}
    elif args.command == "quarantine":
        result = {"stored": ingest.quarantine(spark, args.landed, f"{args.out}/quarantine")}
    elif args.command == "land-pages":
        searches = pages.land_response_pages(spark, args.landed, args.out)
        result = {("complete" if r["landed"] else "incomplete"): r["count"] for r in searches.groupBy("landed").count().collect()}
    elif args.command == "versions":
        result = {"stored": versions.store_listing_versions(spark, args.landed, f"{args.out}/listing_versions")}
    else:
        result = {"exported": daily.export_to(spark, args.landed, args.to)}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
