"""Continuous loading of the landed trip feed.

Files are picked up as they land. Progress lives in a checkpoint folder, so a
stopped job restarts where it left off: the file sink commits each micro-batch
once through its metadata log, and the running aggregate keeps its state in the
checkpoint. No row is dropped for landing late; there is no watermark because
every late row must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import JobSettings
from meterflow.functions.rounding import exact_mean, exact_sum
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.enrich import enrich_trips
from meterflow.sources.feed import FEED_TEXT_SCHEMA, LANDING_COLUMNS, scan_csv_feed
from meterflow.sources.store import DATE_COLUMN, path_exists, read_store, written_by_stream
from meterflow.sources.tables import columns_by_name


def feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*",
    fmt: str = "parquet",
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """The landed feed as a stream of text rows.

    `folder` is a folder of files or a single one; a batch takes up to `max_files_per_trigger`.
    With ``fmt="parquet"`` the landed rows are Parquet files holding the feed
    columns; with ``fmt="csv"`` they are the delivered CSV files themselves,
    read as text with a header, and the landing columns come from each file's
    path and modification time.
    """
    # Spark streams from a single file only if the path is a pattern.
    folder = folder.rstrip("/")
    folder = f"{folder[:-1]}[{folder[-1]}]"
    reader = spark.readStream.option("pathGlobFilter", file_glob).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(FEED_TEXT_SCHEMA).parquet(folder)
    text_schema = T.StructType([f for f in FEED_TEXT_SCHEMA.fields if f.name not in LANDING_COLUMNS])
    # A stream needs its columns in the files' order: take it from the header of what has landed.
    # A file that lands with another header stops the stream; its columns would be mixed up.
    landed = spark.read.option("header", "true").option("pathGlobFilter", file_glob).csv(folder).columns
    in_order = T.StructType([T.StructField(c, T.StringType()) for c in landed])
    df = reader.option("header", "true").option("enforceSchema", "false").schema(in_order).csv(folder)
    return df.select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        *columns_by_name(df, text_schema),
    )


def _enriched(feed: DataFrame, payments: DataFrame, settings: JobSettings) -> DataFrame:
    return enrich_trips(clean_trips(scan_csv_feed(feed), settings.rules), payments, settings.bands)


def stream_feed_to_store(
    feed: DataFrame,
    payments: DataFrame,
    store_path: str,
    checkpoint_path: str,
    settings: JobSettings = JobSettings(),
    run_until_caught_up: bool = True,
):
    """Type, clean and enrich each landed row and append it to the date-partitioned
    store. With `run_until_caught_up` the query processes everything that has
    landed, stops, and the stored rows are returned; otherwise the running
    query is returned.

    Raises ValueError if the store holds rows that were written in batch: readers of a
    streamed store see only the files in the stream's log, so those rows would be hidden.
    """
    spark = feed.sparkSession
    if path_exists(spark, store_path) and not written_by_stream(spark, store_path):
        raise ValueError(f"{store_path} was written in batch; stream into a store of its own")
    writer = (
        _enriched(feed, payments, settings)
        # Rows of a date meet before they are written, so a batch makes few files for each.
        .repartition(DATE_COLUMN, "pickup_hour")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("compression", "snappy")
        .partitionBy(DATE_COLUMN)
        .outputMode("append")
    )
    if not run_until_caught_up:
        return writer.start(store_path)
    writer.trigger(availableNow=True).start(store_path).awaitTermination()
    return read_store(spark, store_path)


def hourly_demand_stream(feed: DataFrame, payments: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """Running trips, exact revenue and mean fare per (pickup date, pickup hour)."""
    return _enriched(feed, payments, settings).groupBy("pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("total_amount").alias("avg_fare"),
    )


def stream_hourly_demand(
    feed: DataFrame,
    payments: DataFrame,
    result_path: str,
    checkpoint_path: str,
    settings: JobSettings = JobSettings(),
    run_until_caught_up: bool = True,
):
    """Keep the running hourly demand table at `result_path`.

    The aggregate is emitted whole after each micro-batch (its size is bounded by
    dates x 24) and replaces the result folder, so replaying a batch after a
    restart rewrites the same table rather than adding to it.
    """

    def replace_result(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        hourly_demand_stream(feed, payments, settings)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(replace_result)
    )
    if not run_until_caught_up:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    spark = feed.sparkSession
    return spark.read.parquet(result_path).orderBy("pickup_date", "pickup_hour")


def silences(landed: DataFrame) -> DataFrame:
    """The runs of hours in which a hub's files failed to arrive: (hub, silent_from, resumed_at).

    `landed` has the time of the first row (`first_at`) per `hub` and `hour`, counted from 1970. A
    silence is over when the hub lands again; one that lasts until now has no `resumed_at`. Now is
    the latest hour in which any hub landed.
    """
    latest = landed.agg(F.max("hour")).first()[0]
    hours = Window.partitionBy("hub").orderBy("hour")
    following = landed.select("hub", "hour", F.lead("hour").over(hours).alias("next"), F.lead("first_at").over(hours).alias("resumed_at"))
    start = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(hours=(F.col("hour") + 1).cast("int"))
    return following.where(F.coalesce("next", F.lit(latest)) > F.col("hour") + 1).select("hub", start.alias("silent_from"), "resumed_at")


def feed_gap_alerts(feed: DataFrame, result_path: str, checkpoint_path: str, run_until_caught_up: bool = True):
    """Keep the table of silent hubs at `result_path` up to date while files land.

    A hub is the folder of its files. The state holds one row per hub and hour with a landing, so
    files may come in any order: a late one ends, splits or shortens a silence. A hub falls silent as
    soon as another one lands after a full hour without it. Each batch replaces the table as a whole,
    and after a stop the last batch is done again, so no alert is lost or repeated.
    """
    hour = F.unix_date(F.col("received_at").cast("date")) * 24 + F.hour("received_at")
    landed = feed.groupBy(F.regexp_extract("feed_file", "(?s)^(.*)/", 1).alias("hub"), hour.alias("hour")).agg(F.min("received_at").alias("first_at"))

    def replace_result(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        silences(batch).write.mode("overwrite").parquet(result_path)
        batch.unpersist()

    writer = landed.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(replace_result)
    if not run_until_caught_up:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return feed.sparkSession.read.parquet(result_path)
