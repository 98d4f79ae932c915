"""DuckDB statements of what the enrichment queries return."""

from meterflow.operators.sql_parts import (
    CALENDAR,
    CLEAN_SELECT,
    DAY_TYPE,
    DURATION,
    ENRICHED,
    FARE_PER_MILE,
    SPEED,
    TIME_OF_DAY,
    TRIP_TYPE,
)

CALENDAR_PARTS_SQL = f"WITH c AS ({CLEAN_SELECT}) SELECT c.*, {CALENDAR} FROM c"

TRIP_DURATION_SQL = f"WITH c AS ({CLEAN_SELECT}) SELECT c.*, {DURATION} FROM c"

FARE_PER_MILE_SQL = f"WITH c AS ({CLEAN_SELECT}) SELECT c.*, {FARE_PER_MILE} FROM c"

AVERAGE_SPEED_SQL = f"WITH c AS ({CLEAN_SELECT}), d AS (SELECT c.*, {DURATION} FROM c) SELECT d.*, {SPEED} FROM d"

DISTANCE_BAND_SQL = f"WITH c AS ({CLEAN_SELECT}) SELECT c.*, {TRIP_TYPE} FROM c"

DAYPART_SQL = (
    f"WITH c AS ({CLEAN_SELECT}), h AS (SELECT c.*, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour FROM c) "
    f"SELECT h.*, {TIME_OF_DAY} FROM h"
)

DAY_TYPE_SQL = (
    f"WITH c AS ({CLEAN_SELECT}), w AS (SELECT c.*, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_weekday "
    f"FROM c) SELECT w.*, {DAY_TYPE} FROM w"
)

PAYMENT_LABEL_LOOKUP_SQL = (
    f"WITH c AS ({CLEAN_SELECT}) SELECT c.*, p.payment_description FROM c "
    "LEFT JOIN (SELECT payment_type AS code, min(payment_description) AS payment_description "
    "FROM payment_types GROUP BY payment_type) p ON c.payment_type = p.code"
)

ENRICH_TRIPS_SQL = ENRICHED

TRIP_SUMMARY_SQL = (
    f"WITH e AS ({ENRICHED}) SELECT pickup_datetime, trip_distance, total_amount, trip_duration_min, fare_per_mile, "
    "avg_speed_mph, trip_type, time_of_day, day_type, payment_description FROM e"
)

FILTER_PLAUSIBLE_SPEED_SQL = f"WITH e AS ({ENRICHED}) SELECT * FROM e WHERE avg_speed_mph > 0 AND avg_speed_mph < 100"
