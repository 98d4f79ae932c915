"""Building blocks for DuckDB statements of what the trip queries return.

The statements serve as independent checks of the Spark plans: they spell out
each rule in plain SQL over the same tables (`trips`, `payment_types`,
`trip_feed`). Rounding is stated on the shortest decimal form of a double, and
sums and means exactly in whole cents, as the library defines them.
"""

from __future__ import annotations

TRIP_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)


def r2(expr: str, scale: int = 2) -> str:
    """Half-up rounding of the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {scale}) AS DOUBLE)"


def units(expr: str) -> str:
    return f"CAST(round(({expr}) * 100) AS BIGINT)"


def exact_sum(expr: str) -> str:
    return f"CAST(sum({units(expr)}) AS DOUBLE) / CAST(100 AS DOUBLE)"


def half_up(num: str, den: str, scale: int) -> str:
    """num / den for whole numbers, rounded half away from zero to `scale` decimals."""
    n = f"(({num}) * {10 ** scale})"
    return (
        f"CAST(sign({n}) * ((2 * abs({n}) + ({den})) // (2 * ({den}))) AS DOUBLE) / CAST({10 ** scale} AS DOUBLE)"
    )


def mean_of_units(total: str, n: str) -> str:
    """A mean in cents from a sum of cents over n values, rounded half up, in dollars."""
    return f"CAST(sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})) AS DOUBLE) / CAST(100 AS DOUBLE)"


def exact_mean(expr: str) -> str:
    return mean_of_units(f"sum({units(expr)})", f"count({expr})")


def missing(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}))"


def inside(col: str, lo: float, hi: float) -> str:
    return f"({col} > {lo} AND {col} <= {hi} AND NOT isnan({col}))"


KEPT = (
    "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND trip_distance IS NOT NULL AND total_amount IS NOT NULL "
    f"AND {inside('trip_distance', 0, 100)} AND {inside('total_amount', 0, 500)} "
    f"AND {inside('passenger_count', 0, 9)} AND tpep_pickup_datetime < tpep_dropoff_datetime"
)


def filled(col: str, value: str) -> str:
    return f"CASE WHEN {missing(col)} THEN {value} ELSE {col} END AS {col}"


FILLED_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    f"{filled('RatecodeID', '1.0')}, COALESCE(store_and_fwd_flag, 'N') AS store_and_fwd_flag, "
    "PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    f"improvement_surcharge, total_amount, {filled('congestion_surcharge', '0.0')}, {filled('Airport_fee', '0.0')}"
)

CLEAN_SELECT = (
    f"SELECT {FILLED_COLUMNS}, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime "
    f"FROM trips WHERE {KEPT}"
)

CALENDAR = (
    "CAST(pickup_datetime AS DATE) AS pickup_date, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, "
    "CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, CAST(day(pickup_datetime) AS INTEGER) AS pickup_day, "
    "CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(minute(pickup_datetime) AS INTEGER) AS pickup_minute, "
    "CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_weekday"
)
DURATION = r2(
    "CAST(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000 AS DOUBLE) / CAST(60 AS DOUBLE)"
) + " AS trip_duration_min"
FARE_PER_MILE = f"CASE WHEN trip_distance > 0.1 THEN {r2('total_amount / trip_distance')} ELSE 0.0 END AS fare_per_mile"
SPEED = (
    f"CASE WHEN trip_duration_min > 0 THEN {r2('trip_distance / (trip_duration_min / CAST(60 AS DOUBLE))')} "
    "ELSE 0.0 END AS avg_speed_mph"
)
TRIP_TYPE = (
    "CASE WHEN trip_distance <= 2 THEN 'Short' WHEN trip_distance <= 10 THEN 'Medium' ELSE 'Long' END AS trip_type"
)
TIME_OF_DAY = (
    "CASE WHEN pickup_hour >= 6 AND pickup_hour < 12 THEN 'Morning' "
    "WHEN pickup_hour >= 12 AND pickup_hour < 17 THEN 'Afternoon' "
    "WHEN pickup_hour >= 17 AND pickup_hour < 22 THEN 'Evening' ELSE 'Night' END AS time_of_day"
)
DAY_TYPE = "CASE WHEN pickup_weekday IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type"


def enriched_from(clean_sql: str) -> str:
    """The enrichment rules over a cleaned relation with pickup and drop-off times."""
    return (
        f"WITH c AS ({clean_sql}), "
        f"e1 AS (SELECT c.*, {CALENDAR}, {DURATION}, {FARE_PER_MILE} FROM c), "
        f"e2 AS (SELECT e1.*, {SPEED}, {TRIP_TYPE}, {TIME_OF_DAY}, {DAY_TYPE} FROM e1) "
        "SELECT e2.*, p.payment_description FROM e2 "
        "LEFT JOIN (SELECT payment_type AS code, min(payment_description) AS payment_description "
        "FROM payment_types GROUP BY payment_type) p ON e2.payment_type = p.code"
    )


ENRICHED = enriched_from(CLEAN_SELECT)
