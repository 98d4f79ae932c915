"""The delivered text feed: hourly CSV files landing from the meter hubs.

Every trip field arrives as text exactly as written. `scan_csv_feed` types it
into the trip schema without ever failing on a bad value, keeping the landing
columns (`feed_file`, `received_at`) so that late and re-sent files can be
traced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import TRIP_FIELDS
from meterflow.functions.parsing import parse_double, parse_long
from meterflow.functions.timecols import parse_wall_clock_text, session_is_utc
from meterflow.sources.tables import columns_by_name

# Type of each trip field, by lower-case name.
TRIP_FIELD_TYPES: dict[str, str] = {
    "vendorid": "long",
    "tpep_pickup_datetime": "time",
    "tpep_dropoff_datetime": "time",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "long",
    "dolocationid": "long",
    "payment_type": "long",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

LANDING_COLUMNS = ("feed_file", "received_at")

# The landed feed as text, with the fee column named as the feed writes it.
FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField("feed_file", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField("airport_fee" if f == "Airport_fee" else f, T.StringType()) for f in TRIP_FIELDS]
)


def typed_field(name: str, text, utc_session: bool = False) -> "F.Column":
    kind = TRIP_FIELD_TYPES[name.lower()]
    if kind == "time":
        return parse_wall_clock_text(text, utc_session)
    if kind == "long":
        return parse_long(text)
    if kind == "double":
        return parse_double(text)
    return text


def scan_csv_feed(feed: DataFrame) -> DataFrame:
    """Type the text feed: numbers and times parsed, bad values null, landing columns kept.

    Times in the form yyyy-MM-dd HH:mm:ss (or with a T) become the instant of
    that wall clock in UTC; other forms become null. The flag stays as written.
    Columns that are not trip fields pass through unchanged.
    """
    utc = session_is_utc(feed.sparkSession)
    cols = []
    for name in feed.columns:
        if name.lower() in TRIP_FIELD_TYPES:
            cols.append(typed_field(name, F.col(name), utc).alias(name))
        else:
            cols.append(F.col(name))
    return feed.select(*cols)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files as the text feed: every field as text, with the file path
    as `feed_file` and the file's modification time as `received_at`.

    Reading as text keeps the raw values so that bad lines can be quarantined
    with what was actually delivered. A file whose header differs from the others' fails
    instead of mixing up its columns.
    """
    text_schema = T.StructType([f for f in FEED_TEXT_SCHEMA.fields if f.name not in LANDING_COLUMNS])
    df = (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        *columns_by_name(df, text_schema),
    )
