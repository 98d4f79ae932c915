"""DuckDB statement of the hours in which a hub's files failed to arrive."""

FEED_GAP_ALERTS_SQL = (
    "WITH h AS (SELECT regexp_extract(feed_file, '^(.*)/', 1, 's') AS hub, date_trunc('hour', received_at) AS hour, min(received_at) AS first_at "
    "FROM trip_feed GROUP BY ALL), "
    "n AS (SELECT *, lead(hour) OVER w AS next, lead(first_at) OVER w AS resumed_at, max(hour) OVER () AS latest FROM h "
    "WINDOW w AS (PARTITION BY hub ORDER BY hour)) "
    "SELECT hub, hour + INTERVAL 1 HOUR AS silent_from, resumed_at FROM n WHERE coalesce(next, latest) > hour + INTERVAL 1 HOUR"
)
