"""DuckDB statements of what the composed jobs return."""

from meterflow.config import TRIP_FIELDS
from meterflow.operators.sql_parts import ENRICHED, exact_mean, exact_sum, r2
from meterflow.operators.reports_sql import (
    HOURLY_DEMAND_SQL,
    REVENUE_BY_PAYMENT_SQL,
    REVENUE_BY_TIME_OF_DAY_SQL,
    RUSH_HOUR_SPEED_SQL,
    TRIP_TYPE_SHARE_SQL,
    WEEKDAY_VS_WEEKEND_SQL,
)
from meterflow.sources.feed_sql import CLEAN_FEED_SQL, QUARANTINE_FEED_ROWS_SQL
from meterflow.operators.sql_parts import enriched_from

STORED_TRIPS_SQL = ENRICHED

_FEED_ENRICHED = enriched_from(CLEAN_FEED_SQL)

STREAM_HOURLY_DEMAND_SQL = (
    f"WITH e AS ({_FEED_ENRICHED}) SELECT pickup_date, pickup_hour, count(*) AS trip_count, "
    f"{exact_sum('total_amount')} AS total_revenue, {exact_mean('total_amount')} AS avg_fare FROM e "
    "GROUP BY pickup_date, pickup_hour ORDER BY pickup_date, pickup_hour"
)

_ENRICHED_TAIL = (
    "pickup_datetime, dropoff_datetime, pickup_date, pickup_year, pickup_month, pickup_day, pickup_hour, "
    "pickup_minute, pickup_weekday, trip_duration_min, fare_per_mile, avg_speed_mph, trip_type, time_of_day, "
    "day_type, payment_description"
)
_KEY = ", ".join("airport_fee" if f == "Airport_fee" else f for f in TRIP_FIELDS)
_SAME = " AND ".join(
    f"f1.{'airport_fee' if k == 'Airport_fee' else k} IS NOT DISTINCT FROM s.{k}" for k in TRIP_FIELDS
)

MERGE_FEED_INTO_STORE_SQL = (
    f"WITH s AS ({ENRICHED}), f0 AS ({_FEED_ENRICHED}), "
    f"f1 AS (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at, feed_file) AS landing FROM f0), "
    f"f AS (SELECT * FROM f1 WHERE landing = 1 AND NOT EXISTS (SELECT 1 FROM s WHERE {_SAME})) "
    f"SELECT CAST(NULL AS VARCHAR) AS feed_file, CAST(NULL AS TIMESTAMP) AS received_at, "
    f"{', '.join(TRIP_FIELDS)}, {_ENRICHED_TAIL} FROM s "
    f"UNION ALL SELECT feed_file, received_at, {_KEY}, {_ENRICHED_TAIL} FROM f"
)

FEED_DELIVERY_REPORT_SQL = (
    f"WITH d AS (SELECT feed_file, count(*) AS delivered_count FROM trip_feed GROUP BY feed_file), "
    f"r AS (SELECT feed_file, count(*) AS n FROM ({QUARANTINE_FEED_ROWS_SQL}) GROUP BY feed_file), "
    f"a AS (SELECT feed_file, count(*) AS n FROM ({MERGE_FEED_INTO_STORE_SQL}) WHERE feed_file IS NOT NULL GROUP BY feed_file) "
    "SELECT d.feed_file, delivered_count, coalesce(r.n, 0) AS rejected_count, coalesce(a.n, 0) AS added_count, "
    "delivered_count - coalesce(r.n, 0) - coalesce(a.n, 0) AS repeated_count FROM d LEFT JOIN r USING (feed_file) LEFT JOIN a USING (feed_file)"
)

NEXT_MONTH_SQL = (
    f"SELECT pickup_year, pickup_month, count(*) AS trip_count, count(feed_file) AS added_count, "
    f"{exact_sum('total_amount')} AS total_revenue, {exact_mean('total_amount')} AS avg_fare "
    f"FROM ({MERGE_FEED_INTO_STORE_SQL}) GROUP BY ALL ORDER BY ALL"
)


def _series(chart: int, source: str, key: str, measure: str, label: str) -> str:
    return (
        f"SELECT {chart} AS chart, CAST({key} AS VARCHAR) AS key, '{measure}' AS measure, "
        f"CAST({measure} AS DOUBLE) AS value, {label} AS label FROM ({source})"
    )


_NONE = "CAST(NULL AS VARCHAR)"

CHART_DATASETS_SQL = " UNION ALL ".join(
    [
        _series(1, REVENUE_BY_PAYMENT_SQL, "payment_description", "total_revenue",
                f"'$' || format('{{:,.0f}}', {r2('total_revenue', 0)})"),
        _series(2, HOURLY_DEMAND_SQL, "pickup_hour", "trip_count", _NONE),
        _series(2, HOURLY_DEMAND_SQL, "pickup_hour", "avg_fare", _NONE),
        _series(3, TRIP_TYPE_SHARE_SQL, "trip_type", "share", _NONE),
        _series(4, REVENUE_BY_TIME_OF_DAY_SQL, "time_of_day", "trip_count", _NONE),
        _series(4, REVENUE_BY_TIME_OF_DAY_SQL, "time_of_day", "total_revenue", _NONE),
        _series(5, RUSH_HOUR_SPEED_SQL, "pickup_hour", "avg_speed", "rush_period"),
        _series(6, REVENUE_BY_PAYMENT_SQL, "payment_description", "avg_fare",
                f"'$' || format('{{:.2f}}', {r2('avg_fare', 2)})"),
    ]
    + [
        _series(7, WEEKDAY_VS_WEEKEND_SQL, "day_type", m, f"format('{{:,.1f}}', {r2(m, 1)})")
        for m in ("trip_count", "avg_fare", "avg_distance", "avg_duration")
    ]
)
