"""Streaming ingestion of landed files with idempotent micro-batches.

Files land in a folder in any order, late ones included. A file-source stream picks
them up. A job whose results grow row by row, such as the daily listings, adds each batch's
new rows below the batch's own folders (:func:`add_listings`). For any other, every micro-batch

1. writes its rows under ``<bronze>/snapshot_date=<day>/batch_id=<n>/`` (overwriting those
   folders, so a batch replayed after a restart writes the same files again instead of
   adding duplicates), and
2. recomputes the derived rows of exactly the snapshot dates the batch touched, replacing
   those partitions. Only the folders of these dates are listed and read, so the cost of a
   batch does not grow with the history.

Progress lives in the stream's checkpoint folder, so a restarted query resumes after
the last committed batch. Because both steps are idempotent, a batch that ran partly
before a failure is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.columns import snapshot_date_from_path
from lotpulse.operators.listings import flatten_listings, rows_to_add
from lotpulse.schemas import LANDED_SCHEMA
from lotpulse.sources.sinks import table_exists


def landed_listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          file_format: str = "parquet") -> DataFrame:
    """A stream of landed listing rows from the files arriving in ``folder``.

    The schema is declared, so no file is ever inferred.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def file_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                file_format: str = "parquet") -> DataFrame:
    """A stream of rows from files arriving in ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def dated_rows(batch: DataFrame) -> DataFrame:
    """The rows of files inside a valid dated folder, with their ``snapshot_date``."""
    return batch.withColumn("snapshot_date", snapshot_date_from_path("source_path")).where(
        F.col("snapshot_date").isNotNull()
    )


def store_batch(batch: DataFrame, bronze: str, batch_id: int) -> None:
    """Write one micro-batch's dated rows below their dates, replacing a replayed copy."""
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "batch_id")
        .parquet(bronze)
    )


def touched_values(batch: DataFrame, column: str) -> list:
    """Distinct values of a key column in a micro-batch (dates or searches: calendar-sized)."""
    return [r[0] for r in batch.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def dated_listing_batches(bronze: str, recompute: Callable[[SparkSession, DataFrame, list], None]):
    """A ``foreachBatch`` function for landed listing rows.

    Rows outside a valid dated folder are dropped; the rest are stored by date, and
    ``recompute(spark, rows, dates)`` rebuilds what depends on the touched dates from all
    their stored ``rows``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = dated_rows(batch)
        store_batch(dated, bronze, batch_id)
        dates = touched_values(dated, "snapshot_date")
        if dates:
            recompute(spark, stored_rows(spark, bronze, dated.schema, dates), dates)

    return handle


def add_listings(dated: DataFrame, path: str, batch_id: int, dates: list) -> DataFrame:
    """Add a batch's new listings to the daily listings at ``path`` and return them.

    Rows that an earlier batch stored are left out. The others go below their dates into the
    batch's own folders, so a batch replayed after a restart writes the same rows again.
    """
    spark = dated.sparkSession
    flat = flatten_listings(dated)
    schema = T.StructType([*flat.schema, T.StructField("batch_id", T.LongType())])
    known = [d for d in dates if table_exists(spark, f"{path}/snapshot_date={d.isoformat()}")]
    stored = stored_rows(spark, path, schema, known) if known else spark.createDataFrame([], schema)
    store_batch(rows_to_add(flat, stored.where(F.col("batch_id") < batch_id)), path, batch_id)
    filled = [d for d in dates if table_exists(spark, f"{path}/snapshot_date={d.isoformat()}/batch_id={batch_id}")]
    if not filled:
        return spark.createDataFrame([], flat.schema)
    return stored_rows(spark, path, schema, filled).where(F.col("batch_id") == batch_id).drop("batch_id")


def stored_rows(spark: SparkSession, bronze: str, schema: T.StructType, dates: list) -> DataFrame:
    """Every stored landed row of ``dates``, which all have been stored before."""
    folders = [f"{bronze.rstrip('/')}/snapshot_date={d.isoformat()}" for d in dates]
    return spark.read.schema(schema).option("basePath", bronze).parquet(*folders).select(*schema.names)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
