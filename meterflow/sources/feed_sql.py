"""DuckDB statements of what the feed queries return."""

from meterflow.operators.cleaning_sql import RULE_FAILURES
from meterflow.operators.sql_parts import KEPT, enriched_from, filled

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE = r"[+-]?[0-9]+"
WALL_CLOCK = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def _time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '{WALL_CLOCK}') "
        f"THEN try_strptime(replace(trim({c}), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
    )


def _double(c: str) -> str:
    return (
        f"CASE WHEN trim({c}) = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({c}), '{NUMBER}') THEN CAST(trim({c}) AS DOUBLE) END"
    )


def _long(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{WHOLE}') THEN TRY_CAST(trim({c}) AS BIGINT) END"


_KINDS = (
    ("VendorID", _long), ("tpep_pickup_datetime", _time), ("tpep_dropoff_datetime", _time),
    ("passenger_count", _double), ("trip_distance", _double), ("RatecodeID", _double),
    ("store_and_fwd_flag", None), ("PULocationID", _long), ("DOLocationID", _long), ("payment_type", _long),
    ("fare_amount", _double), ("extra", _double), ("mta_tax", _double), ("tip_amount", _double),
    ("tolls_amount", _double), ("improvement_surcharge", _double), ("total_amount", _double),
    ("congestion_surcharge", _double), ("airport_fee", _double),
)

TYPED_FIELDS = ", ".join(f"{fn(c)} AS {c}" if fn else c for c, fn in _KINDS)

SCAN_CSV_FEED_SQL = f"SELECT feed_file, received_at, {TYPED_FIELDS} FROM trip_feed"

FEED_COLUMNS = "feed_file, received_at, " + ", ".join(c for c, _ in _KINDS)

_FEED_FILLED = FEED_COLUMNS.replace(
    "RatecodeID,", filled("RatecodeID", "1.0") + ","
).replace(
    "store_and_fwd_flag,", "COALESCE(store_and_fwd_flag, 'N') AS store_and_fwd_flag,"
).replace(
    "congestion_surcharge,", filled("congestion_surcharge", "0.0") + ","
).replace(", airport_fee", ", " + filled("airport_fee", "0.0"))

CLEAN_FEED_SQL = (
    f"WITH t AS ({SCAN_CSV_FEED_SQL}) SELECT {_FEED_FILLED}, tpep_pickup_datetime AS pickup_datetime, "
    f"tpep_dropoff_datetime AS dropoff_datetime FROM t WHERE {KEPT}"
)

INGEST_CSV_FEED_SQL = enriched_from(CLEAN_FEED_SQL)

_REQUIRED_TEXT = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount", "passenger_count")
_UNREADABLE = " OR ".join(f"(coalesce(trim(r.{c}) <> '', false) AND t.{c} IS NULL)" for c in _REQUIRED_TEXT)
_FIRST_RULE = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in RULE_FAILURES) + " END"

QUARANTINE_FEED_ROWS_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, * FROM trip_feed), "
    f"t AS (SELECT rid, {TYPED_FIELDS} FROM r), "
    f"x AS (SELECT r.*, CASE WHEN {_UNREADABLE} THEN 'unreadable' ELSE "
    + _FIRST_RULE.replace("tpep_pickup_datetime", "t.tpep_pickup_datetime")
    .replace("tpep_dropoff_datetime", "t.tpep_dropoff_datetime")
    .replace("trip_distance", "t.trip_distance")
    .replace("total_amount", "t.total_amount")
    .replace("passenger_count", "t.passenger_count")
    + f" END AS reject_reason FROM r JOIN t USING (rid)) "
    f"SELECT {FEED_COLUMNS}, reject_reason FROM x WHERE reject_reason IS NOT NULL"
)

STREAM_FEED_TO_STORE_SQL = INGEST_CSV_FEED_SQL
