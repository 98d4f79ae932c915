"""DuckDB statements of what the zone queries return."""

from meterflow.operators.sql_parts import ENRICHED

ZONE_HOURLY_BALANCE_SQL = (
    f"WITH e AS ({ENRICHED}), x AS ("
    "SELECT PULocationID AS zone_id, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS d, 0 AS a FROM e UNION ALL "
    "SELECT DOLocationID, date_trunc('hour', dropoff_datetime), 0, 1 FROM e), "
    "h AS (SELECT zone_id, hour_start, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM x GROUP BY ALL) "
    "SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY zone_id ORDER BY hour_start) AS BIGINT) AS balance FROM h"
)

UNUSUAL_DEMAND_HOURS_SQL = (
    f"WITH e AS (SELECT * FROM ({ENRICHED}) WHERE pickup_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'), "
    "h AS (SELECT zone_id, hour_start FROM (SELECT DISTINCT PULocationID AS zone_id FROM e), "
    "(SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:00:00Z', TIMESTAMPTZ '2024-03-31 23:00:00Z', INTERVAL 1 HOUR)) AS hour_start)), "
    "c AS (SELECT zone_id, hour_start, count(pickup_date) AS trip_count FROM h LEFT JOIN e ON zone_id = PULocationID "
    "AND hour_start = date_trunc('hour', pickup_datetime) GROUP BY ALL), "
    "g AS (SELECT *, dayofweek(hour_start) * 24 + hour(hour_start) AS slot FROM c), "
    "m AS (SELECT zone_id, slot, median(trip_count) AS usual_count FROM g GROUP BY ALL), "
    "s AS (SELECT zone_id, slot, greatest(median(abs(trip_count - usual_count)) * 1.4826, 1.0) AS spread FROM g JOIN m USING (zone_id, slot) GROUP BY ALL) "
    "SELECT zone_id, hour_start, trip_count, usual_count, (trip_count - usual_count) / spread AS score "
    "FROM g JOIN m USING (zone_id, slot) JOIN s USING (zone_id, slot) WHERE abs((trip_count - usual_count) / spread) > 3"
)

SHARED_RIDE_POTENTIAL_SQL = (
    f"WITH e AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM ({ENRICHED}))), "
    "s AS (SELECT DISTINCT a.id FROM e a JOIN e b ON a.id <> b.id AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID "
    "AND b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 5 MINUTE AND a.pickup_datetime + INTERVAL 5 MINUTE "
    "AND a.passenger_count + b.passenger_count <= 4 WHERE a.PULocationID NOT IN (264, 265) AND a.DOLocationID NOT IN (264, 265)) "
    "SELECT PULocationID AS zone_id, count(*) AS trip_count, count(s.id) AS shareable_count FROM e LEFT JOIN s USING (id) GROUP BY 1"
)
