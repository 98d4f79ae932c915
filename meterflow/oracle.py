"""DuckDB SQL stating what each deterministic query returns, used as a test of it.

Queries whose result depends on a random draw or a model fit (the k-means,
split and forest queries), on an approximation (fare quantiles) or on an
unspecified choice of rows (the preview) have no statement here; their tests
check laws and brute-force results instead.
"""

from __future__ import annotations

from meterflow.ml import population_sql as ml
from meterflow.ml.drift_sql import FEATURE_DRIFT_SQL
from meterflow.operators import cleaning_sql as cl
from meterflow.operators import enrich_sql as en
from meterflow.operators import reports_sql as rp
from meterflow.operators import zones_sql as zn
from meterflow.plans import jobs_sql as jb
from meterflow.sources import feed_sql as fd
from meterflow.streaming.feed_stream_sql import FEED_GAP_ALERTS_SQL


def oracle_queries() -> dict[str, str]:
    return {
        "drop_incomplete_trips": cl.DROP_INCOMPLETE_TRIPS_SQL,
        "filter_trip_ranges": cl.FILTER_TRIP_RANGES_SQL,
        "filter_time_order": cl.FILTER_TIME_ORDER_SQL,
        "parse_trip_timestamps": cl.PARSE_TRIP_TIMESTAMPS_SQL,
        "fill_trip_defaults": cl.FILL_TRIP_DEFAULTS_SQL,
        "clean_trips": cl.CLEAN_TRIPS_SQL,
        "cleaning_report": cl.CLEANING_REPORT_SQL,
        "trip_validation_report": cl.TRIP_VALIDATION_REPORT_SQL,
        "quarantine_rejected_trips": cl.QUARANTINE_REJECTED_TRIPS_SQL,
        "dedupe_exact_trips": cl.DEDUPE_EXACT_TRIPS_SQL,
        "scan_auto_source": "SELECT * FROM trips",
        "calendar_parts": en.CALENDAR_PARTS_SQL,
        "trip_duration": en.TRIP_DURATION_SQL,
        "fare_per_mile": en.FARE_PER_MILE_SQL,
        "average_speed": en.AVERAGE_SPEED_SQL,
        "distance_band": en.DISTANCE_BAND_SQL,
        "daypart": en.DAYPART_SQL,
        "day_type": en.DAY_TYPE_SQL,
        "payment_label_lookup": en.PAYMENT_LABEL_LOOKUP_SQL,
        "enrich_trips": en.ENRICH_TRIPS_SQL,
        "trip_summary": en.TRIP_SUMMARY_SQL,
        "filter_plausible_speed": en.FILTER_PLAUSIBLE_SPEED_SQL,
        "write_partitioned_by_date": jb.STORED_TRIPS_SQL,
        "ingest_parquet_trips": jb.STORED_TRIPS_SQL,
        "trip_etl_job": jb.STORED_TRIPS_SQL,
        "revenue_by_payment": rp.REVENUE_BY_PAYMENT_SQL,
        "result_csv_round_trip": rp.REVENUE_BY_PAYMENT_SQL,
        "hourly_demand": rp.HOURLY_DEMAND_SQL,
        "trip_type_distribution": rp.TRIP_TYPE_DISTRIBUTION_SQL,
        "revenue_by_time_of_day": rp.REVENUE_BY_TIME_OF_DAY_SQL,
        "busiest_days": rp.BUSIEST_DAYS_SQL,
        "speed_by_hour": rp.SPEED_BY_HOUR_SQL,
        "weekday_vs_weekend": rp.WEEKDAY_VS_WEEKEND_SQL,
        "hourly_demand_by_day_type": rp.HOURLY_DEMAND_BY_DAY_TYPE_SQL,
        "daily_trip_summary": rp.DAILY_TRIP_SUMMARY_SQL,
        "zone_demand": rp.ZONE_DEMAND_SQL,
        "trip_type_share": rp.TRIP_TYPE_SHARE_SQL,
        "rush_hour_speed": rp.RUSH_HOUR_SPEED_SQL,
        "scan_date_range": rp.SCAN_DATE_RANGE_SQL,
        "date_range_daily_summary": rp.DATE_RANGE_DAILY_SUMMARY_SQL,
        "clustering_population": ml.CLUSTERING_POPULATION_SQL,
        "assemble_clustering_features": ml.ASSEMBLE_CLUSTERING_FEATURES_SQL,
        "regression_population": ml.REGRESSION_POPULATION_SQL,
        "assemble_regression_features": ml.ASSEMBLE_REGRESSION_FEATURES_SQL,
        "scan_csv_feed": fd.SCAN_CSV_FEED_SQL,
        "ingest_csv_feed": fd.INGEST_CSV_FEED_SQL,
        "stream_feed_to_store": fd.STREAM_FEED_TO_STORE_SQL,
        "quarantine_feed_rows": fd.QUARANTINE_FEED_ROWS_SQL,
        "stream_hourly_demand": jb.STREAM_HOURLY_DEMAND_SQL,
        "merge_feed_into_store": jb.MERGE_FEED_INTO_STORE_SQL,
        "next_month_job": jb.NEXT_MONTH_SQL,
        "feed_delivery_report": jb.FEED_DELIVERY_REPORT_SQL,
        "zone_hourly_balance": zn.ZONE_HOURLY_BALANCE_SQL,
        "unusual_demand_hours": zn.UNUSUAL_DEMAND_HOURS_SQL,
        "shared_ride_potential": zn.SHARED_RIDE_POTENTIAL_SQL,
        "feature_drift_report": FEATURE_DRIFT_SQL,
        "feed_gap_alerts": FEED_GAP_ALERTS_SQL,
        "chart_datasets_job": jb.CHART_DATASETS_SQL,
    }
