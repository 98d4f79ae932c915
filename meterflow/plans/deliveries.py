"""Taking in the next month's delivery, and what became of each of its trips."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CLUSTER_FEATURES, JobSettings
from meterflow.functions.rounding import exact_mean, exact_sum
from meterflow.ml import segmentation as seg
from meterflow.operators.enrich import enrich_trips
from meterflow.plans import jobs
from meterflow.sources.store import path_exists
from meterflow.workspace import computed_once


def run_once(spark: SparkSession, folder: str, steps: dict[str, Callable[[], object]]) -> list[str]:
    """Run the steps that `folder` has no record of, in order, and record each when it is done.

    A step that stops halfway runs again as a whole next time, so it must be able to start over.
    Returns the names of the steps that ran.
    """
    ran = []
    for name, step in steps.items():
        record = f"{folder}/finished/{name}"
        if not path_exists(spark, f"{record}/_SUCCESS"):
            step()
            spark.range(1).coalesce(1).write.mode("overwrite").parquet(record)
            ran.append(name)
    return ran


def months_in_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Trips, trips that came from a feed, revenue and mean fare of each month in a merged store."""
    return (
        jobs.read_merged_store(spark, store_path)
        .groupBy("pickup_year", "pickup_month")
        .agg(
            F.count("*").alias("trip_count"),
            F.count("feed_file").alias("added_count"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("total_amount").alias("avg_fare"),
        )
        .orderBy("pickup_year", "pickup_month")
    )


def next_month_job(
    spark: SparkSession, store_path: str, feed_text: DataFrame, payments: DataFrame, out_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Take one delivery into the store: set bad rows aside, merge the others, renew the reports.

    `out_dir` belongs to this delivery. It gets the rejected rows with their reason (`quarantine`),
    the seven reports over the merged store, and a record of the finished steps. After a stop the job
    goes on with the first step that isn't finished; merging again adds no trip twice. Returns the
    months in the store.
    """

    def quarantine() -> None:
        jobs.quarantine_feed(feed_text, settings).write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    run_once(
        spark,
        out_dir,
        {
            "quarantine": quarantine,
            "merge": lambda: jobs.merge_feed_into_store(spark, store_path, feed_text, payments, settings),
            "reports": lambda: jobs.stored_dataset_reports(spark, store_path, out_dir, settings),
        },
    )
    return months_in_store(spark, store_path)


def feed_delivery_report(feed_text: DataFrame, merged: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """What became of the rows of each landed file: rejected, added to the store, or there already.

    Every delivered row has one outcome. `merged` is the store after the feed was merged into it;
    its rows name the file that they came from. Rows that are neither rejected nor in the store under
    their file's name repeat a trip that was stored before or came from another row.
    """
    outcomes = {"delivered": feed_text, "rejected": jobs.quarantine_feed(feed_text, settings), "added": merged.where(F.col("feed_file").isNotNull())}
    # Each part is counted per file before the counts meet, so a large file is no large group.
    counts = [
        rows.groupBy("feed_file").agg(F.count("*").alias("n")).select("feed_file", *[F.when(F.lit(o == name), F.col("n")).alias(o) for o in outcomes])
        for name, rows in outcomes.items()
    ]
    total = reduce(DataFrame.union, counts).groupBy("feed_file").agg(*[F.coalesce(F.sum(o), F.lit(0)).alias(f"{o}_count") for o in outcomes])
    rest = F.col("delivered_count") - F.col("rejected_count") - F.col("added_count")
    return total.withColumn("repeated_count", rest)


def segment_feed_trips(
    enriched: DataFrame, feed_text: DataFrame, payments: DataFrame, model_path: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Fit and save the segments of the stored trips, then assign the delivered trips to them.

    Delivered trips go through the same rules, but change neither the segments nor the scaling. One
    row per trip that passes: feed_file, pickup_datetime, features, scaled_features, cluster, centre.
    """
    fitted = jobs.segment_trips(enriched, settings.segmentation)
    if fitted.model is None:
        raise ValueError("no stored trip can be segmented, so there are no segments to assign trips to")
    seg.save_segments(enriched.sparkSession, fitted.model, fitted.scaling, model_path)
    return assign_feed_trips(feed_text, payments, model_path, settings)


def assign_feed_trips(feed_text: DataFrame, payments: DataFrame, model_path: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Delivered trips with their segment of a saved segmentation; nothing is fitted."""
    trips = enrich_trips(jobs.clean_feed(feed_text, settings), payments, settings.bands)
    needed = computed_once(trips.select("feed_file", "pickup_datetime", *CLUSTER_FEATURES))
    rows = seg.assemble_features(seg.clustering_rows(needed, settings.segmentation), keep=False)
    return seg.assign_saved_segments(rows.select("feed_file", "pickup_datetime", "features"), model_path)
