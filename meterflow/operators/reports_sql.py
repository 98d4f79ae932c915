"""DuckDB statements of what the reports return."""

from meterflow.operators.sql_parts import ENRICHED, exact_mean, exact_sum, half_up

_E = f"WITH e AS ({ENRICHED}) "

REVENUE_BY_PAYMENT_SQL = (
    _E + f"SELECT payment_description, count(*) AS trip_count, {exact_sum('total_amount')} AS total_revenue, "
    f"{exact_mean('total_amount')} AS avg_fare, {exact_mean('trip_distance')} AS avg_distance FROM e "
    "GROUP BY payment_description ORDER BY total_revenue DESC, payment_description ASC NULLS LAST"
)

HOURLY_DEMAND_SQL = (
    _E + f"SELECT pickup_hour, count(*) AS trip_count, {exact_mean('trip_distance')} AS avg_distance, "
    f"{exact_mean('total_amount')} AS avg_fare, {exact_mean('trip_duration_min')} AS avg_duration_min FROM e "
    "GROUP BY pickup_hour ORDER BY pickup_hour"
)

TRIP_TYPE_DISTRIBUTION_SQL = (
    _E + f", g AS (SELECT trip_type, count(*) AS trip_count, {exact_mean('total_amount')} AS avg_fare, "
    f"{exact_mean('trip_distance')} AS avg_distance FROM e GROUP BY trip_type), "
    "t AS (SELECT sum(trip_count) AS total FROM g) "
    f"SELECT trip_type, trip_count, {half_up('trip_count * 100', 'total', 2)} AS percentage, avg_fare, avg_distance "
    "FROM g, t ORDER BY trip_count DESC, trip_type"
)

REVENUE_BY_TIME_OF_DAY_SQL = (
    _E + f"SELECT time_of_day, count(*) AS trip_count, {exact_sum('total_amount')} AS total_revenue, "
    f"{exact_mean('total_amount')} AS avg_fare, {exact_mean('trip_duration_min')} AS avg_duration FROM e "
    "GROUP BY time_of_day ORDER BY CASE time_of_day WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 "
    "WHEN 'Evening' THEN 3 WHEN 'Night' THEN 4 END"
)

BUSIEST_DAYS_SQL = (
    _E + f"SELECT pickup_date, count(*) AS trip_count, {exact_sum('total_amount')} AS daily_revenue, "
    f"{exact_mean('total_amount')} AS avg_fare FROM e GROUP BY pickup_date "
    "ORDER BY trip_count DESC, pickup_date LIMIT 10"
)

SPEED_BY_HOUR_SQL = (
    _E + f"SELECT pickup_hour, {exact_mean('avg_speed_mph')} AS avg_speed, count(*) AS trip_count FROM e "
    "WHERE avg_speed_mph > 0 AND avg_speed_mph < 100 GROUP BY pickup_hour ORDER BY pickup_hour"
)

WEEKDAY_VS_WEEKEND_SQL = (
    _E + f"SELECT day_type, count(*) AS trip_count, {exact_mean('total_amount')} AS avg_fare, "
    f"{exact_mean('trip_distance')} AS avg_distance, {exact_mean('trip_duration_min')} AS avg_duration FROM e "
    "GROUP BY day_type ORDER BY trip_count DESC, day_type"
)

HOURLY_DEMAND_BY_DAY_TYPE_SQL = (
    _E + ", d AS (SELECT day_type, count(DISTINCT pickup_date) AS days FROM e GROUP BY day_type), "
    f"h AS (SELECT day_type, pickup_hour, count(*) AS trip_count, {exact_mean('total_amount')} AS avg_fare "
    "FROM e GROUP BY day_type, pickup_hour) "
    f"SELECT h.day_type, h.pickup_hour, h.trip_count, h.avg_fare, d.days, {half_up('h.trip_count', 'd.days', 2)} "
    "AS trips_per_day FROM h JOIN d USING (day_type) ORDER BY h.day_type, h.pickup_hour"
)

DAILY_TRIP_SUMMARY_SQL = (
    _E + f"SELECT pickup_date, count(*) AS trip_count, {exact_sum('total_amount')} AS daily_revenue, "
    f"{exact_mean('total_amount')} AS avg_fare, {exact_mean('trip_distance')} AS avg_distance FROM e "
    "GROUP BY pickup_date ORDER BY pickup_date"
)

TRIP_TYPE_SHARE_SQL = (
    _E + ", g AS (SELECT trip_type, count(*) AS trip_count FROM e GROUP BY trip_type), "
    "t AS (SELECT sum(trip_count) AS total FROM g) "
    f"SELECT trip_type, trip_count, {half_up('trip_count * 100', 'total', 1)} AS share FROM g, t "
    "ORDER BY trip_count DESC, trip_type"
)

RUSH_HOUR_SPEED_SQL = (
    f"WITH s AS ({SPEED_BY_HOUR_SQL}) SELECT s.*, CASE WHEN pickup_hour >= 7 AND pickup_hour < 10 THEN 'Morning Rush' "
    "WHEN pickup_hour >= 16 AND pickup_hour < 19 THEN 'Evening Rush' END AS rush_period FROM s ORDER BY pickup_hour"
)

SCAN_DATE_RANGE_SQL = _E + "SELECT * FROM e WHERE pickup_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'"

DATE_RANGE_DAILY_SUMMARY_SQL = (
    _E + f"SELECT pickup_date, count(*) AS trip_count, {exact_sum('total_amount')} AS daily_revenue FROM e "
    "WHERE pickup_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07' GROUP BY pickup_date ORDER BY pickup_date"
)

ZONE_DEMAND_SQL = (
    _E + f"SELECT PULocationID, count(*) AS trip_count, {exact_sum('total_amount')} AS total_revenue, "
    f"{exact_mean('total_amount')} AS avg_fare, {exact_mean('trip_distance')} AS avg_distance FROM e "
    "GROUP BY PULocationID ORDER BY trip_count DESC, PULocationID"
)
