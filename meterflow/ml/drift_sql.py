"""DuckDB statement of how far the features of delivered trips moved from those of stored trips."""

from meterflow.operators.sql_parts import ENRICHED
from meterflow.sources.feed_sql import INGEST_CSV_FEED_SQL

_FEATURES = (
    "trip_distance", "trip_duration_min", "total_amount", "fare_per_mile", "avg_speed_mph",
    "passenger_count", "pickup_hour", "pickup_weekday", "payment_type",
)
_NAMES = ", ".join(f"'{f}'" for f in _FEATURES)
_VALUES = ", ".join(f"CAST({f} AS DOUBLE)" for f in _FEATURES)

FEATURE_DRIFT_SQL = (
    f"WITH v AS (SELECT unnest([{_NAMES}]) AS feature, unnest([{_VALUES}]) AS x, 1 AS s, 0 AS d FROM ({ENRICHED}) "
    f"UNION ALL SELECT unnest([{_NAMES}]), unnest([{_VALUES}]), 0, 1 FROM ({INGEST_CSV_FEED_SQL})), "
    "c AS (SELECT feature, x, sum(s) AS s, sum(d) AS d FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL), "
    "r AS (SELECT feature, sum(s) OVER w AS s, sum(d) OVER w AS d, sum(s) OVER (PARTITION BY feature) AS sn, "
    "sum(d) OVER (PARTITION BY feature) AS dn FROM c WINDOW w AS (PARTITION BY feature ORDER BY x)), "
    "g AS (SELECT feature, max(sn) AS sn, max(dn) AS dn, max(abs(s / nullif(sn, 0) - d / nullif(dn, 0))) AS drift FROM r GROUP BY 1) "
    "SELECT feature, CAST(coalesce(sn, 0) AS BIGINT) AS stored_count, CAST(coalesce(dn, 0) AS BIGINT) AS delivered_count, drift "
    f"FROM (SELECT unnest([{_NAMES}]) AS feature) LEFT JOIN g USING (feature)"
)
