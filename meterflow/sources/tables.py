"""Trip sources and the payment code table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import PAYMENT_LABELS


# The trip record schema for CSV sources: zoneless times, so a wall clock is
# never moved by the session time zone, and no inference pass over the file.
TRIP_CSV_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def columns_by_name(df: DataFrame, schema: T.StructType) -> list[Column]:
    """The fields of `schema` taken from the columns of the same name, ignoring case.

    A text that doesn't fit its type and a field without a column are null.
    """
    found = {c.lower(): c for c in df.columns}
    return [
        (F.col(f"`{found[f.name.lower()]}`").try_cast(f.dataType) if f.name.lower() in found else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Trips with the file's own schema; filters and projections reach the scan."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Trips from CSV with a header line, typed by `schema` or by inference.

    With a schema, columns are found by the names in the header, in any order and case.
    Inference costs an extra pass over the file; pass a schema for large inputs.
    All files of a folder need the same header: Spark takes it from one of them, and reading
    another that differs fails instead of mixing up its columns. Read such files separately.
    """
    reader = spark.read.option("header", "true").option("enforceSchema", "false")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    text = reader.csv(path)
    return text.select(*columns_by_name(text, T.StructType.fromDDL(schema) if isinstance(schema, str) else schema))


def _is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def scan_auto_source(spark: SparkSession, parquet_path: str, csv_path: str, csv_schema=None) -> DataFrame:
    """Read trips from Parquet when that path exists, else from CSV with a header.

    The choice is made by path only; contents are not sniffed. The check goes
    through Spark's file system layer, so remote stores work as well as local
    folders. Raises FileNotFoundError naming both paths when neither exists.
    """
    try:
        return scan_parquet(spark, parquet_path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
    try:
        return scan_csv(spark, csv_path, csv_schema)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
    raise FileNotFoundError(
        f"No trip source found: neither Parquet {parquet_path!r} nor CSV {csv_path!r} exists."
    )


def payment_dimension(spark: SparkSession) -> DataFrame:
    """The payment code table as a literal relation (used when no table is given)."""
    return spark.createDataFrame(list(PAYMENT_LABELS), "payment_type bigint, payment_description string")
