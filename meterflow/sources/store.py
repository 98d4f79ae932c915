"""The trip store: enriched trips as Parquet, one folder per pickup date.

Writes use Spark's rebalance hint on the date column: adaptive execution then
splits a heavy date into several files and merges light ones, so one busy day
(or a third of all rows on one date) does not end up in a single task, and
small stray dates do not produce a file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "pickup_date"
#: Where compacted dates lie within a store.
COMPACTIONS = "_compactions"
MAX_RECORDS_PER_FILE = 5_000_000


def _writer(df: DataFrame, by: str, dealt: bool = False):
    return (
        (df if dealt else df.hint("rebalance", by))
        .write.option("compression", "snappy")
        # Whatever the session's setting, overwriting replaces every date.
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(by)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store Spark reads it from."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def written_by_stream(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_spark_metadata")


def write_partitioned_by_date(df: DataFrame, path: str, by: str = DATE_COLUMN, dealt: bool = False) -> None:
    """Replace the dataset at `path` with `df`, one sub-folder per value of `by`
    (stray dates included), Snappy-compressed Parquet. Rows that are `dealt` out by
    `by` already are not shuffled again."""
    _writer(df, by, dealt).mode("overwrite").parquet(path)


def append_to_store(df: DataFrame, path: str, by: str = DATE_COLUMN) -> None:
    """Add `df` to the dataset; only the date folders that receive rows are written.

    Raises ValueError for a dataset that a stream writes: its readers see only the files
    in the stream's log, so rows added in another way would not show.
    """
    if written_by_stream(df.sparkSession, path):
        raise ValueError(f"{path} is written by a stream; rows can't be added to it in batch")
    _writer(df, by).mode("append").parquet(path)


def place_date_column(df: DataFrame, by: str = DATE_COLUMN, before: str = "pickup_year") -> DataFrame:
    """Put the partition column back where the enriched schema has it."""
    if by not in df.columns or before not in df.columns:
        return df
    cols = [c for c in df.columns if c != by]
    i = cols.index(before)
    return df.select(*cols[:i], by, *cols[i:])


def read_store(spark: SparkSession, path: str, by: str = DATE_COLUMN, merge_schema: bool = False) -> DataFrame:
    """The stored dataset, with the date restored as a date from the folder names.

    Where dates were compacted, their large files are read in place of the small ones.
    """
    if path_exists(spark, f"{path}/{COMPACTIONS}"):
        from meterflow.sources import compaction  # which needs this module first

        return compaction.read_files(spark, path, compaction.live_files(spark, path))
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    df = reader.parquet(path)
    df = df.withColumn(by, F.col(by).cast("date"))
    return place_date_column(df, by)


def scan_date_range(
    spark: SparkSession,
    path: str,
    start: str = "2024-03-01",
    end: str = "2024-03-07",
    by: str = DATE_COLUMN,
) -> DataFrame:
    """Stored rows with start <= date <= end (both inclusive).

    The predicate is on the partition column, so Spark prunes folders and reads
    only the date folders inside the range.
    """
    df = spark.read.parquet(path)
    df = df.where(F.col(by).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return place_date_column(df.withColumn(by, F.col(by).cast("date")), by)
