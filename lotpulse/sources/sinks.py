"""Writers for the stored tables, reports, quarantine tables and spreadsheet copies.

Daily tables are partitioned by ``snapshot_date`` and written with dynamic partition
overwrite, so rewriting a day replaces exactly that day. Reports are written straight
into their date's folder, because a dynamic overwrite with an empty result would
leave an earlier copy in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINISHED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("stage", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("inputs", T.LongType()),
        T.StructField("inputs_until", T.TimestampType()),
    ]
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    # Spaces around a value are part of it.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


# A file of this many rows opens whole in a spreadsheet program. Values may hold line breaks, so
# one task has to read a file from end to end: its size must not follow that of the table.
CSV_FILE_ROWS = 250_000


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``.

    A write that was stopped before its commit leaves only hidden working folders, which
    make no table.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(not entry.getPath().getName().startswith(("_", ".")) for entry in fs.listStatus(hadoop_path))


def write_partitions(df: DataFrame, path: str, partition: str = "snapshot_date") -> None:
    """Replace the date partitions present in ``df`` and leave every other partition alone.

    Rows are first gathered by date, and large dates split over several tasks, so the number
    of files follows the size of the data, not the number of tasks times dates.
    """
    (
        df.hint("rebalance", partition)
        .sortWithinPartitions(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, date, partition: str = "snapshot_date") -> None:
    """Write ``df`` as the whole content of one date's folder, replacing an earlier copy."""
    rows = df.drop(partition) if partition in df.columns else df
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={date.isoformat()}")


def clear_partition(spark: SparkSession, path: str, date, partition: str = "snapshot_date") -> None:
    """Leave one date of a table without rows, if the table has that date."""
    if table_exists(spark, f"{path.rstrip('/')}/{partition}={date.isoformat()}"):
        replace_partition(spark.read.parquet(path).limit(0), path, date, partition)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an insert-only table."""
    df.write.mode("append").parquet(path)


def record_finished(spark: SparkSession, path: str, inputs: dict, stage: str) -> None:
    """Log that ``stage`` finished for the dates of ``inputs``; the log is append-only.

    ``inputs`` maps each date to what the stage had read for it: the number of inputs and the
    time of the newest in microseconds since 1970.
    """
    rows = [(d, stage, count, until) for d, (count, until) in inputs.items()]
    if not rows:
        return
    log = spark.createDataFrame(rows, "snapshot_date date, stage string, inputs long, until long")
    until = F.timestamp_micros("until").alias("inputs_until")
    append_rows(log.select("snapshot_date", "stage", F.current_timestamp().alias("finished_at"), "inputs", until), path)


def read_finished(spark: SparkSession, path: str) -> DataFrame:
    """The finished-stage log at ``path``, empty when nothing has finished yet."""
    if table_exists(spark, path):
        return spark.read.schema(FINISHED_SCHEMA).parquet(path)
    return spark.createDataFrame([], FINISHED_SCHEMA)


def spreadsheet_ready(df: DataFrame) -> DataFrame:
    """Nested columns (structs, arrays) as JSON text, since CSV holds only flat values."""
    flat = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            flat.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            flat.append(F.col(field.name))
    return df.select(*flat)


def export_csv(df: DataFrame, path: str) -> None:
    """Spreadsheet copy of a table: CSV with a header, quotes escaped by doubling, UTF-8.

    A large table becomes several files of at most ``CSV_FILE_ROWS`` rows.
    """
    spreadsheet_ready(df).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def write_raw_listings(raw: DataFrame, root: str) -> None:
    """Store raw listing records as JSON by snapshot date and region.

    Every day in ``raw`` replaces that day's earlier copy as a whole, regions that are gone
    included, so each day is written into its own folder.
    """
    days = sorted(r["snapshot_date"] for r in raw.select("snapshot_date").distinct().collect())
    for day in days:
        (
            raw.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("region")
            .json(f"{root.rstrip('/')}/snapshot_date={day.isoformat()}")
        )


def write_searches(records: DataFrame, searches: list[tuple], root: str) -> None:
    """Store raw records as JSON Lines by snapshot date and region.

    ``records`` has ``snapshot_date, region, record``, the last being JSON text. Every one of ``searches``
    replaces its earlier copy, also if it has no records now; all others stay as they are.
    """
    spark = records.sparkSession
    (
        records.hint("rebalance", "snapshot_date", "region")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "region")
        .text(root)
    )
    filled = {tuple(r) for r in records.select("snapshot_date", "region").distinct().collect()}
    for day, region in searches:
        folder = f"{root.rstrip('/')}/snapshot_date={day.isoformat()}/region={region}"
        if (day, region) not in filled and table_exists(spark, folder):
            spark.createDataFrame([], "record string").write.mode("overwrite").text(folder)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store rejected rows (with their reason) for inspection and re-fetching."""
    df.write.mode("overwrite").parquet(path)
