"""Streaming versions of the daily work, driven by files as they land.

Each ``start_*`` function starts a Structured Streaming query over a landing folder and
returns it; each ``read_*`` function reads the result the query maintains. Results
after all input has landed equal the batch jobs over the same rows, whatever the
arrival order, including files that land after their date was first processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.columns import snapshot_date_from_path
from lotpulse.operators import pages as pg
from lotpulse.operators.backfill import new_since_previous
from lotpulse.operators.dealers import enrich_listings, first_records, join_violations, parse_documents
from lotpulse.operators.markups import NAME, THRESHOLD
from lotpulse.schemas import DEALER_COLUMNS, LISTING_COLUMNS
from lotpulse.sources.sinks import replace_partition, table_exists, write_partitions
from lotpulse.streaming import microbatch as mb

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class StreamLayout:
    """Folders a streaming job keeps below its output root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("landed")

    @property
    def checkpoint(self) -> str:
        return self.path("_progress")


# ------------------------------------------------------------------ listings


def start_listing_ingest(spark: SparkSession, landing: str, out_root: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily listings table up to date as listing files land."""
    layout = StreamLayout(out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = mb.dated_rows(batch)
        dates = mb.touched_values(dated, "snapshot_date")
        if dates:
            mb.add_listings(dated, layout.path("listings"), batch_id, dates)

    stream = mb.landed_listing_stream(spark, landing, max_files_per_trigger)
    return mb.start(stream, handle, layout.checkpoint)


def read_listings(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(StreamLayout(out_root).path("listings")).select(*LISTING_COLUMNS)


# ------------------------------------------------------------------ first sighting


def start_first_seen(spark: SparkSession, landing: str, out_root: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Track each car's first snapshot date and the dealer that listed it then.

    A streaming aggregation keeps one state row per car in the checkpointed state store;
    every micro-batch emits the cars whose first sighting changed, which are appended to
    a change log under the batch's own folder (replayed batches overwrite their folder).
    """
    layout = StreamLayout(out_root)
    stream = mb.landed_listing_stream(spark, landing, max_files_per_trigger)
    dated = stream.select(
        "vin", "dealerCd", snapshot_date_from_path("source_path").alias("snapshot_date")
    ).where(F.col("snapshot_date").isNotNull() & F.col("vin").isNotNull())
    firsts = dated.groupBy("vin").agg(
        F.min(F.struct("snapshot_date", F.col("dealerCd").isNull().alias("no_dealer"), "dealerCd")).alias("first")
    )

    def handle(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{layout.path('first_seen_changes')}/batch_id={batch_id}")

    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_first_seen(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest state of every car from the change log."""
    changes = spark.read.parquet(StreamLayout(out_root).path("first_seen_changes"))
    latest = changes.groupBy("vin").agg(F.max_by("first", "batch_id").alias("first"))
    return latest.select(
        "vin", F.col("first.snapshot_date").alias("first_seen"), F.col("first.dealerCd").alias("dealerCd")
    )


# ------------------------------------------------------------------ daily counts


def _rebuild_counts(counts_path: str):
    def recompute(spark: SparkSession, rows: DataFrame, dates: list) -> None:
        counts = rows.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.countDistinct("vin").alias("distinct_vins"),
            F.count(
                F.when(F.col("price.advertizedPrice").isNotNull() & F.col("price.totalMsrp").isNotNull(), True)
            ).alias("priced_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
        write_partitions(counts, counts_path)

    return recompute


def start_daily_counts(spark: SparkSession, landing: str, out_root: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-day landing counts, recomputed for every day a micro-batch touches."""
    layout = StreamLayout(out_root)
    handler = mb.dated_listing_batches(layout.bronze, _rebuild_counts(layout.path("daily_counts")))
    return mb.start(mb.landed_listing_stream(spark, landing, max_files_per_trigger), handler, layout.checkpoint)


def read_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    counts = spark.read.parquet(StreamLayout(out_root).path("daily_counts"))
    return counts.select("snapshot_date", "raw_rows", "distinct_vins", "priced_rows", "last_landed_at")


# ------------------------------------------------------------------ dealer dimension


def start_dealer_refresh(spark: SparkSession, landing: str, directory: DataFrame, out_root: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Extend the dealer dimension as document files land, in any order.

    The stored directory rows are never touched. Every document is parsed once, in the batch
    it lands with, and its flat record is kept in that batch's own folder (a replayed batch
    overwrites its folder). Readers take each code's valid file with the smallest name, even
    when another of its files arrived first.
    """
    layout = StreamLayout(out_root)
    directory.select(*DEALER_COLUMNS).write.mode("overwrite").parquet(layout.path("directory"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parse_documents(batch).write.mode("overwrite").parquet(f"{layout.path('documents')}/batch_id={batch_id}")

    stream = mb.file_stream(spark, landing, DOCUMENT_SCHEMA, max_files_per_trigger)
    return mb.start(stream, handle, layout.checkpoint)


def read_dealers(spark: SparkSession, out_root: str) -> DataFrame:
    """The dimension: the stored directory and one row for every other code with a valid document."""
    layout = StreamLayout(out_root)
    stored = spark.read.parquet(layout.path("directory"))
    if not table_exists(spark, layout.path("documents")):
        return stored
    records = spark.read.parquet(layout.path("documents")).where("valid")
    return stored.unionByName(first_records(records, stored))


def read_rejected_documents(spark: SparkSession, out_root: str) -> DataFrame:
    """``file_name, dealerCd`` of the landed documents that hold no usable dealer record."""
    path = StreamLayout(out_root).path("documents")
    if not table_exists(spark, path):
        return spark.createDataFrame([], "file_name string, dealerCd string")
    return spark.read.parquet(path).where("NOT valid").select("file_name", "dealerCd")


# ------------------------------------------------------------------ crawl completeness


def start_missing_pages(spark: SparkSession, landing: str, active_regions: DataFrame, out_root: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Expected pages still missing, recomputed for every snapshot date a batch touches."""
    layout = StreamLayout(out_root)
    target = layout.path("missing_pages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mb.store_batch(batch, layout.bronze, batch_id)
        dates = mb.touched_values(batch, "snapshot_date")
        if not dates:
            return
        pages = mb.stored_rows(batch.sparkSession, layout.bronze, batch.schema, dates)
        missing = pg.missing_pages(pages, active_regions)
        write_partitions(missing, target)
        # A date whose pages are now complete must lose its old rows too.
        remaining = set(mb.touched_values(missing, "snapshot_date"))
        for d in dates:
            if d not in remaining:
                replace_partition(missing.limit(0), target, d)

    stream = mb.file_stream(spark, landing, PAGE_SCHEMA, max_files_per_trigger)
    return mb.start(stream, handle, layout.checkpoint)


def read_missing_pages(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(StreamLayout(out_root).path("missing_pages")).select(*pg.PAGE_KEYS)


# ------------------------------------------------------------------ new listings


def start_new_listings(spark: SparkSession, landing: str, dealers: DataFrame, out_root: str,
                       threshold: float = THRESHOLD, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit the new low-markup cars of every snapshot date as its files land.

    Every micro-batch adds its new listings and their enriched rows (a date failing the
    dealer check is emptied, and stays so), then rebuilds the report of each touched date
    and of the date after it, since a late file for one date changes what is new on the
    next. The dealer dimension is fixed for the life of the query.
    """
    layout = StreamLayout(out_root)
    dealers.write.mode("overwrite").parquet(layout.path("dealers"))
    enriched_path, status_path = layout.path("enriched"), layout.path("enriched_status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        dated = mb.dated_rows(batch)
        dates = mb.touched_values(dated, "snapshot_date")
        if not dates:
            return
        added = mb.add_listings(dated, layout.path("listings"), batch_id, dates)
        dims = spark_.read.parquet(layout.path("dealers"))
        passed, failed = _checked_dates(spark_, status_path)
        failing = failed | set(mb.touched_values(join_violations(added, dims), "snapshot_date"))
        passing = [d for d in dates if d not in failing]
        if passing:
            # The new rows lie gathered by date already.
            mb.store_batch(enrich_listings(added.where(F.col("snapshot_date").isin(passing)), dims), enriched_path, batch_id)
        # Only a date that passed before and fails now holds enriched rows to remove.
        _empty_dates(spark_, enriched_path, sorted(failing & passed))
        status = spark_.createDataFrame([(d, d not in failing) for d in dates], "snapshot_date date, passed boolean")
        write_partitions(status, status_path)
        _rebuild_reports(spark_, dates, enriched_path, status_path, layout.path("new_without_markup"), threshold)

    return mb.start(mb.landed_listing_stream(spark, landing, max_files_per_trigger), handle, layout.checkpoint)


def _checked_dates(spark: SparkSession, status_path: str) -> tuple[set, set]:
    """The dates that have passed the dealer check so far, and those that have failed it."""
    found = {True: set(), False: set()}
    if table_exists(spark, status_path):
        for r in spark.read.parquet(status_path).select("snapshot_date", "passed").collect():
            found[r["passed"]].add(r["snapshot_date"])
    return found[True], found[False]


def _empty_dates(spark: SparkSession, path: str, dates: list) -> None:
    """Leave ``dates`` of a table that is stored by date and batch without rows."""
    if dates:
        table = spark.read.parquet(path)
        empty = table.limit(0).drop("snapshot_date", "batch_id")
        for r in table.where(F.col("snapshot_date").isin(dates)).select("snapshot_date", "batch_id").distinct().collect():
            folder = f"{path}/snapshot_date={r['snapshot_date'].isoformat()}/batch_id={r['batch_id']}"
            empty.write.mode("overwrite").parquet(folder)


def _rebuild_reports(spark: SparkSession, touched: list, enriched_path: str, status_path: str, report_path: str,
                     threshold: float) -> None:
    """Rewrite, in one job, the report of each touched date and of the passing date after it."""
    passed = sorted(_checked_dates(spark, status_path)[0])
    previous = dict(zip(passed[1:], passed))
    targets = set(touched)
    for d in touched:
        later = [x for x in passed if x > d]
        if later:
            targets.add(later[0])
    pairs = [(d, previous[d]) for d in sorted(targets) if d in previous]
    written: set = set()
    if pairs and table_exists(spark, enriched_path):
        enriched = spark.read.parquet(enriched_path)
        # One row per target date: the date and the passing date before it.
        pair_df = F.broadcast(spark.createDataFrame(pairs, "snapshot_date date, previous_date date"))
        current = enriched.join(pair_df, "snapshot_date")
        before = enriched.join(
            pair_df.select(F.col("previous_date").alias("snapshot_date"), F.col("snapshot_date").alias("next_date")),
            "snapshot_date",
        ).select("next_date", F.col("vin").alias("prev_vin"))
        report = (
            new_since_previous(current, before, at="snapshot_date", next_at="next_date")
            .where(F.col("markup") < F.lit(threshold))
            .select("snapshot_date", "vin", "dealerCd", NAME, "markup")
        )
        # The dates that have rows in the new report; the stored table cannot tell, since
        # a date whose new report is empty still holds its old rows there.
        report = report.cache()
        written = set(mb.touched_values(report, "snapshot_date"))
        write_partitions(report, report_path)
        report.unpersist()
    if table_exists(spark, report_path):
        # Only dates that hold report rows from an earlier batch need emptying.
        stale = set(mb.touched_values(spark.read.parquet(report_path), "snapshot_date")) & (targets - written)
        empty = spark.read.parquet(report_path).limit(0)
        for d in sorted(stale):
            replace_partition(empty, report_path, d)


NEW_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("vin", T.StringType()),
        T.StructField("dealerCd", T.StringType()),
        T.StructField(NAME, T.StringType()),
        T.StructField("markup", T.DecimalType(13, 2)),
    ]
)


def read_new_listings(spark: SparkSession, out_root: str) -> DataFrame:
    """The new-listing report rows of every date; empty until some date has passed enrichment."""
    path = StreamLayout(out_root).path("new_without_markup")
    if not table_exists(spark, path):
        return spark.createDataFrame([], NEW_LISTINGS_SCHEMA)
    return spark.read.parquet(path).select("snapshot_date", "vin", "dealerCd", NAME, "markup")
