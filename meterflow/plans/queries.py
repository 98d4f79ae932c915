"""Ready-to-run queries: each takes a SparkSession and the folder holding the
`trips`, `trip_feed` and `payment_types` tables, and returns a DataFrame.

Queries that write (stores, quarantines, saved results) put their outputs
under the cluster's shared checkpoint folder (see `meterflow.workspace`), in a
folder per query and input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import REGRESSION_FEATURES
from meterflow.ml import drift
from meterflow.ml import fare_model as fm
from meterflow.ml import segmentation as seg
from meterflow.operators import cleaning as cl
from meterflow.operators import enrich as en
from meterflow.operators import reports as rep
from meterflow.operators import sketches, zones
from meterflow.operators.charts import rush_hour_speed as _rush_hour_speed
from meterflow.operators.charts import trip_type_share as _trip_type_share
from meterflow.operators.dedupe import dedupe_exact
from meterflow.plans import deliveries, jobs
from meterflow.sources.feed import scan_csv_feed as _scan_csv_feed
from meterflow.sources.results import read_result_csv, write_result_csv
from meterflow.sources import compaction
from meterflow.sources import store as trip_store
from meterflow.sources.store import read_store, scan_date_range as _scan_date_range
from meterflow.sources.tables import read_table, scan_auto_source as _scan_auto_source
from meterflow.streaming import feed_gap_alerts as _feed_gap_alerts
from meterflow.streaming import feed_stream
from meterflow.streaming import stream_feed_to_store as _stream_feed_to_store
from meterflow.streaming import stream_hourly_demand as _stream_hourly_demand
from meterflow.workspace import computed_once, job_dir, materialize



def _trips(spark, folder):
    return read_table(spark, folder, "trips")


def _payments(spark, folder):
    return read_table(spark, folder, "payment_types")


def _feed(spark, folder):
    return read_table(spark, folder, "trip_feed")


def _clean(spark, folder):
    return cl.clean_trips(_trips(spark, folder))


def _enriched(spark, folder):
    return jobs.enriched_from_tables(spark, folder)


def _enriched_by_date(spark, folder):
    return jobs.enriched_by_date(_clean(spark, folder), _payments(spark, folder))


def _fresh_dir(spark, name, folder):
    """A new folder for a run whose progress must not mix with other runs."""
    return f"{job_dir(spark, name, folder)}/run-{uuid.uuid4().hex[:12]}"


def _current_store(spark, folder):
    """The store of the enriched trips, written only if the trips or the payment labels have changed since."""
    sources = [f"{folder}/trips.parquet", f"{folder}/payment_types.parquet"]
    return jobs.current_store(spark, sources, lambda: _enriched_by_date(spark, folder), job_dir(spark, "current_store", folder))


def _stored(spark, folder, name):
    """Build and store the enriched trips for `name`, returning the store path."""
    path = f"{job_dir(spark, name, folder)}/{jobs.STORE}"
    trip_store.write_partitioned_by_date(_enriched_by_date(spark, folder), path, dealt=True)
    return path


# ------------------------------------------------------------------ cleaning


def drop_incomplete_trips(spark: SparkSession, folder: str) -> DataFrame:
    return cl.drop_incomplete(_trips(spark, folder))


def filter_trip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return cl.filter_ranges(_trips(spark, folder))


def filter_time_order(spark: SparkSession, folder: str) -> DataFrame:
    return cl.filter_time_order(_trips(spark, folder))


def parse_trip_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cl.parse_timestamps(_trips(spark, folder))


def fill_trip_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return cl.fill_defaults(_trips(spark, folder))


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    return cl.cleaning_report(_trips(spark, folder))


def trip_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return cl.validation_report(_trips(spark, folder))


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{job_dir(spark, 'quarantine_rejected_trips', folder)}/quarantine"
    return jobs.quarantine_trips(_trips(spark, folder), out)


def dedupe_exact_trips(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_exact(_trips(spark, folder))


# ------------------------------------------------------------------ enrichment


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return en.calendar_parts(_clean(spark, folder))


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    return en.trip_duration(_clean(spark, folder))


def fare_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    return en.fare_per_mile(_clean(spark, folder))


def average_speed(spark: SparkSession, folder: str) -> DataFrame:
    return en.average_speed(_clean(spark, folder))


def distance_band(spark: SparkSession, folder: str) -> DataFrame:
    return en.distance_band(_clean(spark, folder))


def daypart(spark: SparkSession, folder: str) -> DataFrame:
    return en.daypart(_clean(spark, folder))


def day_type(spark: SparkSession, folder: str) -> DataFrame:
    return en.day_type(_clean(spark, folder))


def payment_label_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return en.payment_label_lookup(_clean(spark, folder), _payments(spark, folder))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return en.trip_summary(_enriched(spark, folder))


def filter_plausible_speed(spark: SparkSession, folder: str) -> DataFrame:
    return en.filter_plausible_speed(_enriched(spark, folder))


def preview_trips(spark: SparkSession, folder: str) -> DataFrame:
    return rep.preview(_enriched(spark, folder), 10)


# ------------------------------------------------------------------ reports


def revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return rep.revenue_by_payment(_enriched(spark, folder))


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return rep.hourly_demand(_enriched(spark, folder))


def trip_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rep.trip_type_distribution(_enriched(spark, folder))


def revenue_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return rep.revenue_by_time_of_day(_enriched(spark, folder))


def busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    return rep.busiest_days(_enriched(spark, folder), 10)


def speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return rep.speed_by_hour(_enriched(spark, folder))


def weekday_vs_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return rep.weekday_vs_weekend(_enriched(spark, folder))


def hourly_demand_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return rep.hourly_demand_by_day_type(_enriched(spark, folder))


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_trip_summary(_enriched(spark, folder))


def zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    return rep.zone_demand(_enriched(spark, folder))


def tip_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return rep.tip_rate_by_payment(_enriched(spark, folder))


def zone_hourly_balance(spark: SparkSession, folder: str) -> DataFrame:
    return zones.zone_hourly_balance(_enriched(spark, folder))


def zone_importance(spark: SparkSession, folder: str) -> DataFrame:
    return zones.zone_importance(_enriched(spark, folder))


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    return zones.shared_ride_potential(_enriched(spark, folder))


def unusual_demand_hours(spark: SparkSession, folder: str) -> DataFrame:
    return zones.unusual_demand_hours(_enriched(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rep.approx_fare_quantiles(_enriched(spark, folder))


def trip_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return _trip_type_share(rep.trip_type_distribution(_enriched(spark, folder)))


def rush_hour_speed(spark: SparkSession, folder: str) -> DataFrame:
    return _rush_hour_speed(rep.speed_by_hour(_enriched(spark, folder)))


# Caller SQL used when the query runs without one: trips and revenue per pickup date.
DEFAULT_TRIPS_SQL = (
    "SELECT pickup_date, COUNT(*) AS trip_count, ROUND(SUM(total_amount), 2) AS revenue "
    "FROM taxi_trips GROUP BY pickup_date ORDER BY pickup_date"
)


def sql_over_trips(spark: SparkSession, folder: str, sql: str = DEFAULT_TRIPS_SQL) -> DataFrame:
    return rep.sql_over_trips(spark, _enriched(spark, folder), sql)


# ------------------------------------------------------------------ sources and sinks


def scan_auto_source(spark: SparkSession, folder: str) -> DataFrame:
    return _scan_auto_source(spark, f"{folder}/trips.parquet", f"{folder}/trips.csv")


def scan_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _scan_csv_feed(_feed(spark, folder))


def write_partitioned_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return read_store(spark, _stored(spark, folder, "write_partitioned_by_date"))


def scan_date_range(spark: SparkSession, folder: str, start: str = "2024-03-01", end: str = "2024-03-07") -> DataFrame:
    return _scan_date_range(spark, _current_store(spark, folder), start, end)


def date_range_daily_summary(spark: SparkSession, folder: str, start: str = "2024-03-01", end: str = "2024-03-07") -> DataFrame:
    return rep.date_range_daily_summary(_scan_date_range(spark, _current_store(spark, folder), start, end))


def result_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    name, schema = jobs.REPORT_RESULTS["revenue_by_payment"]
    path = f"{job_dir(spark, 'result_csv_round_trip', folder)}/{name}"
    write_result_csv(rep.revenue_by_payment(_enriched(spark, folder)), path)
    back = read_result_csv(spark, path, schema)
    return back.orderBy(F.desc("total_revenue"), F.asc_nulls_last("payment_description"))


def ingest_parquet_trips(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "ingest_parquet_trips", folder)
    return jobs.ingest(_trips(spark, folder), _payments(spark, folder), f"{out}/{jobs.STORE}",
                       f"{out}/{jobs.CLEANING_REPORT_RESULT[0]}")


def ingest_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "ingest_csv_feed", folder)
    return jobs.ingest_feed(_feed(spark, folder), _payments(spark, folder), f"{out}/feed_enriched",
                            f"{out}/{jobs.CLEANING_REPORT_RESULT[0]}")


def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{job_dir(spark, 'quarantine_feed_rows', folder)}/quarantine"
    jobs.quarantine_feed(_feed(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _store_for_merging(spark, folder, name):
    """A store of the enriched trips that `name` merges the feed into. It is written once for each
    state of the tables, so a second run finds the trips that the first one added."""
    sources = [f"{folder}/{table}.parquet" for table in ("trips", "payment_types", "trip_feed")]
    return jobs.current_store(spark, sources, lambda: _enriched_by_date(spark, folder), job_dir(spark, name, folder))


def merge_feed_into_store(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_for_merging(spark, folder, "merge_feed_into_store")
    return jobs.merge_feed_into_store(spark, store, _feed(spark, folder), _payments(spark, folder))


def next_month_job(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_for_merging(spark, folder, "next_month_job")
    return deliveries.next_month_job(spark, store, _feed(spark, folder), _payments(spark, folder), f"{store}-delivery")


def feed_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.feed_delivery_report(_feed(spark, folder), merge_feed_into_store(spark, folder))


def segment_feed_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{job_dir(spark, 'segment_feed_trips_job', folder)}/segments"
    return deliveries.segment_feed_trips(_enriched(spark, folder), _feed(spark, folder), _payments(spark, folder), out)


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    delivered = en.enrich_trips(jobs.clean_feed(_feed(spark, folder)), _payments(spark, folder))
    return drift.feature_drift(_enriched(spark, folder), delivered)


def trip_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "trip_etl_job", folder)
    return jobs.trip_etl_job(spark, f"{folder}/trips.parquet", f"{folder}/trips.csv", out,
                             payment_types=f"{folder}/payment_types.parquet")


def stored_day_sketches(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    store = _current_store(spark, folder)
    summaries = f"{store}-sketches"
    sketches.day_sketches(read_store(spark, store)).write.mode("overwrite").parquet(summaries)
    return sketches.rolling_summary(spark.read.parquet(summaries), days)


def chart_datasets_job(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "chart_datasets_job", folder)
    jobs.stored_dataset_reports(spark, _current_store(spark, folder), out)
    return jobs.chart_datasets(spark, out)


def stored_dataset_reports(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "stored_dataset_reports", folder)
    jobs.stored_dataset_reports(spark, _current_store(spark, folder), out)
    return jobs.saved_report_numbers(spark, out)


# ------------------------------------------------------------------ streaming


def stream_feed_to_store(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh_dir(spark, "stream_feed_to_store", folder)
    stream = feed_stream(spark, f"{folder}/trip_feed.parquet")
    return _stream_feed_to_store(stream, _payments(spark, folder), f"{run}/store", f"{run}/checkpoint")


def compact_store_job(spark: SparkSession, folder: str, target_rows: int = compaction.TARGET_ROWS) -> DataFrame:
    run = _fresh_dir(spark, "compact_store_job", folder)
    stream = feed_stream(spark, f"{folder}/trip_feed.parquet")
    _stream_feed_to_store(stream, _payments(spark, folder), f"{run}/store", f"{run}/checkpoint")
    return compaction.compact_store(spark, f"{run}/store", target_rows)


def feed_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh_dir(spark, "feed_gap_alerts", folder)
    return _feed_gap_alerts(feed_stream(spark, f"{folder}/trip_feed.parquet"), f"{run}/result", f"{run}/checkpoint")


def stream_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh_dir(spark, "stream_hourly_demand", folder)
    stream = feed_stream(spark, f"{folder}/trip_feed.parquet")
    return _stream_hourly_demand(stream, _payments(spark, folder), f"{run}/result", f"{run}/checkpoint")


# ------------------------------------------------------------------ segmentation


def _standardized(spark, folder):
    return seg.standardize_features(seg.assemble_features(seg.clustering_population(_enriched(spark, folder))))


def _sweep(spark, folder):
    """The k sweep over features that are written once, so the trips are read and enriched once."""
    features = materialize(seg.assemble_features(seg.clustering_population(_enriched(spark, folder))))
    return seg.kmeans_sweep(seg.standardize_features(features)).table


def clustering_population(spark: SparkSession, folder: str) -> DataFrame:
    return seg.clustering_population(_enriched(spark, folder))


def assemble_clustering_features(spark: SparkSession, folder: str) -> DataFrame:
    return seg.assemble_features(seg.clustering_population(_enriched(spark, folder)))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return _standardized(spark, folder)


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    return seg.silhouette(seg.band_assignment(_standardized(spark, folder)))


def within_cluster_sse(spark: SparkSession, folder: str) -> DataFrame:
    return seg.within_cluster_sse(seg.band_assignment(_standardized(spark, folder)))


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return _sweep(spark, folder)


def select_best_k(spark: SparkSession, folder: str) -> DataFrame:
    return seg.select_best_k(_sweep(spark, folder))


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.segment_trips(_enriched(spark, folder)).assigned


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.segment_trips(_enriched(spark, folder)).profile


def trip_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "trip_segmentation_job", folder)
    jobs.trip_segmentation_job(_enriched(spark, folder), out)
    return read_result_csv(spark, f"{out}/{jobs.CLUSTER_PROFILE_RESULT[0]}", jobs.CLUSTER_PROFILE_RESULT[1]).orderBy("cluster")


def cluster_profile_series(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "cluster_profile_series", folder)
    jobs.trip_segmentation_job(_enriched(spark, folder), out)
    return jobs.cluster_profile_chart(spark, out)


# ------------------------------------------------------------------ fare model


def regression_population(spark: SparkSession, folder: str) -> DataFrame:
    return fm.regression_population(_enriched(spark, folder))


def assemble_regression_features(spark: SparkSession, folder: str) -> DataFrame:
    return fm.assemble_regression_features(fm.regression_population(_enriched(spark, folder)))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.split_for_training(_enriched(spark, folder))


def fit_fare_forest(spark: SparkSession, folder: str) -> DataFrame:
    fitted = jobs.train_fare_model(_enriched(spark, folder))
    return fm.forest_description(fitted.model)


def predict_fare(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.train_fare_model(_enriched(spark, folder)).scored


def fare_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.train_fare_model(_enriched(spark, folder)).metrics


def fare_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.train_fare_model(_enriched(spark, folder)).importance


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    enriched = _enriched(spark, folder)
    fitted = jobs.train_fare_model(enriched)
    segmentation = jobs.segment_trips(enriched)
    return fm.model_summary(spark, segmentation.best, fitted.metrics)


def fare_model_job(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "fare_model_job", folder)
    return jobs.fare_model_job(_enriched(spark, folder), out)


def predict_feed_fares(spark: SparkSession, folder: str) -> DataFrame:
    fitted = jobs.train_fare_model(_enriched(spark, folder))
    feed = en.enrich_trips(jobs.clean_feed(_feed(spark, folder)), _payments(spark, folder))
    feed = computed_once(feed.select("feed_file", "pickup_datetime", *REGRESSION_FEATURES, "total_amount"))
    rows = seg.assemble_features(fm.regression_rows(feed), REGRESSION_FEATURES, keep=False)
    return fm.predict_fare(fitted.model, rows, keep=("feed_file", "pickup_datetime", "features", "total_amount"))
