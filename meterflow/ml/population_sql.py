"""DuckDB statements of the model populations and their feature arrays."""

from meterflow.operators.sql_parts import ENRICHED

_E = f"WITH e AS ({ENRICHED}) "

CLUSTERING_POPULATION_SQL = (
    _E + "SELECT trip_distance, trip_duration_min, total_amount, fare_per_mile, avg_speed_mph, passenger_count FROM e "
    "WHERE trip_distance > 0 AND trip_duration_min > 0 AND fare_per_mile > 0 AND avg_speed_mph BETWEEN 1 AND 80"
)

ASSEMBLE_CLUSTERING_FEATURES_SQL = (
    f"WITH p AS ({CLUSTERING_POPULATION_SQL}) SELECT *, [CAST(trip_distance AS DOUBLE), "
    "CAST(trip_duration_min AS DOUBLE), CAST(total_amount AS DOUBLE), CAST(fare_per_mile AS DOUBLE), "
    "CAST(avg_speed_mph AS DOUBLE), CAST(passenger_count AS DOUBLE)] AS features FROM p "
    "WHERE passenger_count IS NOT NULL AND NOT isnan(passenger_count)"
)

REGRESSION_POPULATION_SQL = (
    _E + "SELECT trip_distance, trip_duration_min, passenger_count, pickup_hour, pickup_weekday, payment_type, "
    "total_amount FROM e WHERE trip_distance > 0 AND trip_duration_min > 0 AND total_amount BETWEEN 2 AND 200"
)

ASSEMBLE_REGRESSION_FEATURES_SQL = (
    f"WITH p AS ({REGRESSION_POPULATION_SQL}) SELECT [CAST(trip_distance AS DOUBLE), "
    "CAST(trip_duration_min AS DOUBLE), CAST(passenger_count AS DOUBLE), CAST(pickup_hour AS DOUBLE), "
    "CAST(pickup_weekday AS DOUBLE), CAST(payment_type AS DOUBLE)] AS features, total_amount FROM p "
    "WHERE payment_type IS NOT NULL AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)"
)
