"""End-to-end jobs built from the operators.

Jobs take explicit paths. Large intermediate results are never brought to the
driver: they are written as Parquet and read back, or checkpointed to the
cluster's shared checkpoint folder to fix a random draw and cut lineage.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import TRIP_FIELDS, ForestParams, JobSettings, SegmentationParams
from meterflow.functions.parsing import strip
from meterflow.functions.timecols import instant_to_wall_clock
from meterflow.ml import fare_model as fm
from meterflow.ml import segmentation as seg
from meterflow.operators import reports as rep
from meterflow.operators.charts import (
    cluster_profile_series,
    report_chart_series,
    rush_hour_speed,
    trip_type_share,
)
from meterflow.operators.cleaning import (
    clean_trips,
    first_failed_rule,
    parse_timestamps,
    quarantine_rejected,
    report_from_counts,
    rule_failures,
)
from meterflow.operators.dedupe import first_landed
from meterflow.operators.enrich import calendar_columns, enrich_trips
from meterflow.sources.feed import TRIP_FIELD_TYPES, scan_csv_feed
from meterflow.sources.results import read_result_csv, write_result_csv
from meterflow.sources.store import (
    DATE_COLUMN,
    append_to_store,
    path_exists,
    place_date_column,
    read_store,
    write_partitioned_by_date,
)
from meterflow.sources.tables import (
    TRIP_CSV_SCHEMA,
    payment_dimension,
    read_table,
    scan_auto_source,
)
from meterflow.workspace import in_small_parts, materialize, spread

log = logging.getLogger(__name__)

STORE = "trips_enriched"
#: Part of the name of a store that is kept between runs. Raise it when cleaning or enriching changes.
STORE_VERSION = 1

# Saved report results: folder name and the schema to read each back with.
REPORT_RESULTS: dict[str, tuple[str, str]] = {
    "revenue_by_payment": (
        "results_revenue_by_payment",
        "payment_description string, trip_count bigint, total_revenue double, avg_fare double, avg_distance double",
    ),
    "hourly_demand": (
        "results_hourly_demand",
        "pickup_hour int, trip_count bigint, avg_distance double, avg_fare double, avg_duration_min double",
    ),
    "trip_type_distribution": (
        "results_trip_type_distribution",
        "trip_type string, trip_count bigint, percentage double, avg_fare double, avg_distance double",
    ),
    "revenue_by_time_of_day": (
        "results_revenue_by_time_of_day",
        "time_of_day string, trip_count bigint, total_revenue double, avg_fare double, avg_duration double",
    ),
    "busiest_days": (
        "results_busiest_days",
        "pickup_date date, trip_count bigint, daily_revenue double, avg_fare double",
    ),
    "speed_by_hour": ("results_avg_speed_by_hour", "pickup_hour int, avg_speed double, trip_count bigint"),
    "weekday_vs_weekend": (
        "results_weekday_vs_weekend",
        "day_type string, trip_count bigint, avg_fare double, avg_distance double, avg_duration double",
    ),
}
CLUSTER_PROFILE_RESULT = (
    "results_cluster_profiles",
    "cluster int, size bigint, avg_distance_mi double, avg_duration_min double, avg_fare double, "
    "avg_fare_per_mi double, avg_speed_mph double, avg_passengers double",
)
ML_SUMMARY_RESULT = ("results_ml_summary", "model string, config string, performance string")
CLEANING_REPORT_RESULT = (
    "results_cleaning_report",
    "raw_count bigint, clean_count bigint, removed_count bigint, removed_pct double",
)


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


# ---------------------------------------------------------------- ingest


def enriched_from_tables(spark: SparkSession, folder: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Clean and enrich the `trips` table of `folder` with its `payment_types`."""
    raw = read_table(spark, folder, "trips")
    payments = read_table(spark, folder, "payment_types")
    return enrich_trips(clean_trips(raw, settings.rules), payments, settings.bands)


def enriched_by_date(clean: DataFrame, payments: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """Enriched trips, dealt out by pickup date before they are enriched: the derived columns, which
    make up more than half of a row, are not shuffled."""
    dated = clean.withColumn(DATE_COLUMN, calendar_columns()[DATE_COLUMN])
    return enrich_trips(dated.hint("rebalance", DATE_COLUMN), payments, settings.bands)


def ingest(raw: DataFrame, payments: DataFrame, store_path: str, report_path: str | None = None,
           settings: JobSettings = JobSettings()) -> DataFrame:
    """Clean and enrich `raw`, replace the date-partitioned store with it, report
    raw, kept and removed counts, and return the stored rows read back.

    The kept count is the stored dataset's row count, so the report costs no
    extra pass over the raw rows beyond counting them (footer-only for Parquet).
    """
    spark = raw.sparkSession
    enriched = enriched_by_date(clean_trips(raw, settings.rules), payments, settings)
    write_partitioned_by_date(enriched, store_path, dealt=True)
    stored = read_store(spark, store_path)
    report = report_from_counts(spark, raw.count(), stored.count())
    if report_path is not None:
        write_result_csv(report, report_path)
    log.info("cleaning: raw=%s kept=%s removed=%s (%s%%)", *report.first())
    return stored


# ---------------------------------------------------------------- reports


def seven_reports(enriched: DataFrame, settings: JobSettings = JobSettings()) -> dict[str, DataFrame]:
    lo, hi = settings.plausible_speed
    return {
        "revenue_by_payment": rep.revenue_by_payment(enriched),
        "hourly_demand": rep.hourly_demand(enriched),
        "trip_type_distribution": rep.trip_type_distribution(enriched),
        "revenue_by_time_of_day": rep.revenue_by_time_of_day(enriched),
        "busiest_days": rep.busiest_days(enriched, settings.busiest_days),
        "speed_by_hour": rep.speed_by_hour(enriched, lo, hi),
        "weekday_vs_weekend": rep.weekday_vs_weekend(enriched),
    }


def stored_dataset_reports(spark: SparkSession, store_path: str, out_dir: str,
                           settings: JobSettings = JobSettings()) -> dict[str, str]:
    """Run the seven reports over the stored dataset and save each as a CSV folder.

    The store is scanned once, reading only the nine columns the reports use,
    into a summary whose size is bounded by the calendar and the label sets;
    the seven results are derived from it. Returns the folder of each result.
    """
    stored = read_store(spark, store_path)
    lo, hi = settings.plausible_speed
    # One scan of the store builds a summary bounded by the calendar; it is
    # checkpointed and the seven reports are derived from it, written concurrently.
    summary = materialize(rep.report_summary(stored, lo, hi))
    results = rep.reports_from_summary(summary, settings.busiest_days)
    paths = {name: _join(out_dir, REPORT_RESULTS[name][0]) for name in results}
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        list(pool.map(lambda name: write_result_csv(results[name], paths[name]), results))
    return paths


def saved_report_numbers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The seven saved results as one long table: report, key, measure, value.

    `key` is a result's first column as text; each of its number columns gives a row."""
    parts = []
    for name in REPORT_RESULTS:
        saved = load_report(spark, out_dir, name)
        key, *measures = saved.columns
        numbers = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        parts.append(saved.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("key"), F.explode(F.array(*numbers)).alias("x")))
    return reduce(DataFrame.union, parts).select("report", "key", "x.*")


def current_store(spark: SparkSession, sources: list[str], build: Callable[[], DataFrame], folder: str,
                  settings: JobSettings = JobSettings()) -> str:
    """The path of the stored dataset for its source tables as they are now.

    `build` gives its rows, dealt out by date as `enriched_by_date` does.
    It is named after the path, size and time of every source file, the settings and the version
    of the rules, so it is written once and again only when one of them has changed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(sources)
    state = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    rules = hashlib.sha1(repr((settings, STORE_VERSION)).encode()).hexdigest()[:8]
    path = _join(folder, f"{STORE}-{state}-{rules}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_partitioned_by_date(build(), path, dealt=True)
    return path


def load_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    folder, schema = REPORT_RESULTS[name]
    return read_result_csv(spark, _join(out_dir, folder), schema)


def chart_datasets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Series for the seven report charts, read from the saved results in
    `out_dir`; fails with FileNotFoundError naming a missing result."""
    loaded = {name: load_report(spark, out_dir, name) for name in REPORT_RESULTS if name != "busiest_days"}
    return report_chart_series(
        loaded["revenue_by_payment"],
        loaded["hourly_demand"],
        trip_type_share(loaded["trip_type_distribution"]),
        loaded["revenue_by_time_of_day"],
        rush_hour_speed(loaded["speed_by_hour"]),
        loaded["weekday_vs_weekend"],
    )


def cluster_profile_chart(spark: SparkSession, out_dir: str) -> DataFrame:
    """Series for the segment chart from the saved cluster profile."""
    folder, schema = CLUSTER_PROFILE_RESULT
    return cluster_profile_series(read_result_csv(spark, _join(out_dir, folder), schema))


# ---------------------------------------------------------------- segmentation


@dataclass
class Segmentation:
    standardized: DataFrame
    sweep: DataFrame
    best: DataFrame
    best_k: int
    assigned: DataFrame
    profile: DataFrame
    model: seg.SegmentModel | None
    scaling: seg.Scaling


def segment_trips(enriched: DataFrame, params: SegmentationParams = SegmentationParams(),
                  k: int | None = None) -> Segmentation:
    """Population, features and scaling, then a k sweep, the best k and a refit.

    With an explicit `k` the sweep is still run (it is what scores the choice)
    but the segments are those of `k`. The sweep's own fit is used where it has one: fits
    are seeded, so another would be the same. Without trips there are no segments.
    """
    population = seg.clustering_population(enriched, params)
    # The features feed all fits and their scores: write them once, and take the scaling
    # statistics from what is written, so the trips are read once.
    features = materialize(spread(seg.assemble_features(population)))
    scaling = seg.feature_scaling(features)
    standardized = features.select("features", seg.scaled_features(scaling).alias("scaled_features"))
    sweep = seg.kmeans_sweep(standardized, params)
    best = seg.select_best_k(sweep.table, params.fallback_k)
    chosen = int(best.first()["best_k"]) if k is None else int(k)
    if sweep.models:
        model = sweep.models.get(chosen) or seg.fit_kmeans(standardized, chosen, params)
        assigned = seg.assign(model, standardized)
    else:
        model, assigned = None, standardized.withColumn("cluster", F.lit(None).cast("int"))
    return Segmentation(standardized, sweep.table, best, chosen, assigned, seg.cluster_profile(assigned), model, scaling)


def trip_segmentation_job(enriched: DataFrame, out_dir: str,
                          params: SegmentationParams = SegmentationParams()) -> Segmentation:
    """Segment trips, save the k sweep and the cluster profile as CSV folders."""
    result = segment_trips(enriched, params)
    write_result_csv(result.sweep, _join(out_dir, "results_kmeans_sweep"))
    write_result_csv(result.profile, _join(out_dir, CLUSTER_PROFILE_RESULT[0]))
    return result


# ---------------------------------------------------------------- fare model


@dataclass
class FareModel:
    split: DataFrame
    model: object
    scored: DataFrame
    metrics: DataFrame
    importance: DataFrame
    counts: DataFrame


def split_for_training(enriched: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Fare-model rows tagged train or test, written to the shared folder so
    the random draw is fixed: both parts read the same tagged rows, even if an
    executor is lost and its partitions are recomputed."""
    assembled = fm.assemble_regression_features(fm.regression_population(enriched, params))
    split = materialize(fm.train_test_split(spread(assembled), params))
    log.info("fare model: %s training rows, %s test rows", *fm.split_counts(split).select("train_count", "test_count").first())
    return split


def train_fare_model(enriched: DataFrame, params: ForestParams = ForestParams()) -> FareModel:
    """Population, features and a fixed seeded split; then fit, score and evaluate the forest."""
    split = split_for_training(enriched, params)
    counts = fm.split_counts(split)
    train = in_small_parts(split.where(F.col("split") == "train"), counts.first()["train_count"])
    model = fm.fit_fare_forest(train, params)
    scored = fm.predict_fare(model, split.where(F.col("split") == "test"))
    metrics = fm.regression_metrics(scored)
    return FareModel(split, model, scored, metrics, fm.feature_importance(model), counts)


def fare_model_job(enriched: DataFrame, out_dir: str, settings: JobSettings = JobSettings(),
                   segmentation: Segmentation | None = None) -> DataFrame:
    """Train and evaluate the forest; save importances and the two-row model summary.

    Returns one row: train_count, test_count, rmse, mae, r2.
    """
    if segmentation is None:
        with ThreadPoolExecutor(max_workers=2) as pool:
            seg_future = pool.submit(segment_trips, enriched, settings.segmentation)
            fitted = train_fare_model(enriched, settings.forest)
            segmentation = seg_future.result()
    else:
        fitted = train_fare_model(enriched, settings.forest)
    return write_fare_outputs(fitted, segmentation, out_dir)


def write_fare_outputs(fitted: FareModel, segmentation: Segmentation, out_dir: str) -> DataFrame:
    """Save the importances and the model summary; return counts and scores as one row."""
    spark = fitted.split.sparkSession
    metrics = materialize(fitted.metrics)
    write_result_csv(fitted.importance, _join(out_dir, "results_feature_importance"))
    write_result_csv(fm.model_summary(spark, segmentation.best, metrics), _join(out_dir, ML_SUMMARY_RESULT[0]))
    counts, scores = fitted.counts.first(), metrics.first()
    return spark.createDataFrame(
        [(counts["train_count"], counts["test_count"], scores["rmse"], scores["mae"], scores["r2"])],
        "train_count bigint, test_count bigint, rmse double, mae double, r2 double",
    )


# ---------------------------------------------------------------- end to end


def trip_etl_job(
    spark: SparkSession,
    trips_parquet: str,
    trips_csv: str,
    out_dir: str,
    payment_types: str | None = None,
    settings: JobSettings = JobSettings(),
    with_models: bool = True,
) -> DataFrame:
    """Load, clean, enrich and store trips by date, save the seven reports, segment
    trips and train the fare model, replacing every output. Returns the stored
    dataset read back."""
    raw = scan_auto_source(spark, trips_parquet, trips_csv, TRIP_CSV_SCHEMA)
    payments = spark.read.parquet(payment_types) if payment_types else payment_dimension(spark)
    store_path = _join(out_dir, STORE)
    stored = ingest(raw, payments, store_path, _join(out_dir, CLEANING_REPORT_RESULT[0]), settings)
    # The reports and the two models all read the stored dataset and are independent
    # Spark jobs; run them side by side and write the model summary once both are done.
    with ThreadPoolExecutor(max_workers=3) as pool:
        reports_future = pool.submit(stored_dataset_reports, spark, store_path, out_dir, settings)
        if with_models:
            seg_future = pool.submit(trip_segmentation_job, stored, out_dir, settings.segmentation)
            fare_future = pool.submit(train_fare_model, stored, settings.forest)
            segmentation, fitted = seg_future.result(), fare_future.result()
        reports_future.result()
    if with_models:
        write_fare_outputs(fitted, segmentation, out_dir)
    return stored


# ---------------------------------------------------------------- the text feed


def clean_feed(feed_text: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """Typed and cleaned feed rows; unreadable required fields count as missing."""
    return clean_trips(scan_csv_feed(feed_text), settings.rules)


def ingest_feed(feed_text: DataFrame, payments: DataFrame, store_path: str, report_path: str | None = None,
                settings: JobSettings = JobSettings()) -> DataFrame:
    """Type, clean and enrich the delivered feed and replace its own date-partitioned
    store with it; re-sent and repeated rows are kept. Returns the stored rows."""
    return ingest(scan_csv_feed(feed_text), payments, store_path, report_path, settings)


# Required fields whose unreadable text sends a feed row to quarantine as 'unreadable'.
FEED_REQUIRED_TEXT = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount", "passenger_count")


def quarantine_feed(feed_text: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """Feed rows the ingest drops, as delivered text, tagged with the reason:
    'unreadable' when a required field holds text that does not parse, otherwise
    the first cleaning rule the typed row fails. One pass, no join."""
    text_cols = feed_text.columns
    typed = scan_csv_feed(feed_text.withColumn("_raw", F.struct(*[F.col(c) for c in text_cols])))
    typed = parse_timestamps(typed, {"pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime"})
    unreadable = F.lit(False)
    for name in FEED_REQUIRED_TEXT:
        raw_text = F.col(f"_raw.{name}")
        unreadable = unreadable | (F.coalesce(strip(raw_text) != "", F.lit(False)) & F.col(name).isNull())
    reason = F.when(unreadable, F.lit("unreadable")).otherwise(first_failed_rule(rule_failures(typed, settings.rules)))
    tagged = typed.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
    return tagged.select(*[F.col(f"_raw.{c}").alias(c) for c in text_cols], "reject_reason")


def quarantine_trips(raw: DataFrame, out_path: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Write the rejected raw trips with their reason to `out_path` (replacing it)
    and return them read back."""
    quarantine_rejected(raw, settings.rules).write.mode("overwrite").parquet(out_path)
    return raw.sparkSession.read.parquet(out_path)


def _store_field(name: str) -> str:
    return next(f for f in TRIP_FIELDS if f.lower() == name.lower())


def merge_feed_into_store(
    spark: SparkSession,
    store_path: str,
    feed_text: DataFrame,
    payments: DataFrame,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Add the feed's trips to the store without duplicating trips.

    A cleaned feed row is added unless a row equal in all nineteen trip fields
    (names matched ignoring case, null equal to null, times by wall clock) is
    already stored or landed earlier. Copies inside the feed collapse to the
    first landed one by a partial aggregation; the rest are compared with the
    distinct trip keys of only the stored dates the feed touches, by an anti
    join on null-safe keys. New rows are appended, so only the date folders
    that receive rows are written, and a rerun adds nothing.
    """
    cleaned = clean_feed(feed_text, settings)
    renamed = cleaned.select(
        *[F.col(c).alias(_store_field(c)) if c.lower() in TRIP_FIELD_TYPES else F.col(c) for c in cleaned.columns]
    )
    wall = renamed.withColumns(
        {
            "tpep_pickup_datetime": instant_to_wall_clock("tpep_pickup_datetime"),
            "tpep_dropoff_datetime": instant_to_wall_clock("tpep_dropoff_datetime"),
        }
    )
    keys = list(TRIP_FIELDS)
    firsts = first_landed(wall.select("feed_file", "received_at", *keys, "pickup_datetime", "dropoff_datetime"), keys)
    # Materialise the candidates once: they are read to list their dates and again
    # to be compared and appended.
    candidates = materialize(enrich_trips(firsts, payments, settings.bands))

    # The distinct pickup dates of the feed are bounded by the calendar, not by the
    # data; naming them lets Spark prune the stored folders to just those dates.
    dates = [r[0] for r in candidates.select("pickup_date").distinct().collect()]
    stored = read_store(spark, store_path)
    stored_keys = stored.where(F.col("pickup_date").isin(dates)).select("pickup_date", *keys).distinct()
    cond = [candidates["pickup_date"] == stored_keys["pickup_date"]] + [
        candidates[k].eqNullSafe(stored_keys[k]) for k in keys
    ]
    new_rows = candidates.join(stored_keys, cond, "left_anti")
    append_to_store(new_rows, store_path)
    return read_merged_store(spark, store_path)


def read_merged_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store after merges: landing columns first, null for rows that came from
    the stored month.

    The schema is taken from the data files plus the two landing columns, so no
    pass over every file footer is needed; files written before any merge read
    the landing columns as null.
    """
    schema = spark.read.parquet(store_path).schema
    names = set(schema.fieldNames())
    for name, dtype in (("feed_file", T.StringType()), ("received_at", T.TimestampNTZType())):
        if name not in names:
            schema = schema.add(name, dtype)
    stored = spark.read.schema(schema).parquet(store_path)
    stored = stored.withColumn("pickup_date", F.col("pickup_date").cast("date"))
    rest = [c for c in stored.columns if c not in ("feed_file", "received_at")]
    return place_date_column(stored.select("feed_file", "received_at", *rest))
