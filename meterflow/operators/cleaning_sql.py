"""DuckDB statements of what the cleaning queries return."""

from meterflow.operators.sql_parts import CLEAN_SELECT, FILLED_COLUMNS, KEPT, TRIP_COLUMNS, inside, missing

DROP_INCOMPLETE_TRIPS_SQL = (
    f"SELECT {TRIP_COLUMNS} FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    f"AND NOT {missing('trip_distance')} AND NOT {missing('total_amount')}"
)

FILTER_TRIP_RANGES_SQL = (
    f"SELECT {TRIP_COLUMNS} FROM trips WHERE {inside('trip_distance', 0, 100)} "
    f"AND {inside('total_amount', 0, 500)} AND {inside('passenger_count', 0, 9)}"
)

FILTER_TIME_ORDER_SQL = f"SELECT {TRIP_COLUMNS} FROM trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime"

PARSE_TRIP_TIMESTAMPS_SQL = (
    f"SELECT {TRIP_COLUMNS}, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime "
    "FROM trips"
)

FILL_TRIP_DEFAULTS_SQL = f"SELECT {FILLED_COLUMNS} FROM trips"

CLEAN_TRIPS_SQL = CLEAN_SELECT

CLEANING_REPORT_SQL = (
    "WITH k AS (SELECT count(*) AS raw_count, count(*) FILTER (WHERE " + KEPT + ") AS clean_count FROM trips) "
    "SELECT raw_count, clean_count, raw_count - clean_count AS removed_count, "
    "CASE WHEN raw_count > 0 THEN CAST((2 * (raw_count - clean_count) * 1000 + raw_count) // (2 * raw_count) AS DOUBLE) "
    "/ CAST(10 AS DOUBLE) END AS removed_pct FROM k"
)

# Failure condition of each cleaning rule, in reporting order.
RULE_FAILURES = (
    ("required_fields", "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR "
     f"{missing('trip_distance')} OR {missing('total_amount')}"),
    ("distance_range", f"NOT coalesce({inside('trip_distance', 0, 100)}, false)"),
    ("amount_range", f"NOT coalesce({inside('total_amount', 0, 500)}, false)"),
    ("passenger_range", f"NOT coalesce({inside('passenger_count', 0, 9)}, false)"),
    ("time_order", "NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)"),
)

TRIP_VALIDATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS failed_count FROM trips"
    for name, cond in RULE_FAILURES
)

FIRST_FAILED_RULE = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in RULE_FAILURES) + " END"

QUARANTINE_REJECTED_TRIPS_SQL = (
    f"SELECT * FROM (SELECT {TRIP_COLUMNS}, {FIRST_FAILED_RULE} AS reject_reason FROM trips) "
    "WHERE reject_reason IS NOT NULL"
)

DEDUPE_EXACT_TRIPS_SQL = f"SELECT DISTINCT {TRIP_COLUMNS} FROM trips"
