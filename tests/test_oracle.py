"""Each deterministic query equals its DuckDB statement over the same tables,
on the small folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

import pytest

from meterflow.oracle import oracle_queries
from meterflow.plans import queries
from tests.compare import diff, duck, duck_rows, spark_rows

ORACLES = oracle_queries()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, root, folder, name):
    path = f"{root}/{folder}"
    df = getattr(queries, name)(spark, path)
    cols, expected = duck_rows(duck(path), ORACLES[name])
    assert df.columns == cols
    got = spark_rows(df)
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


ZONE_SENSITIVE = ["enrich_trips", "calendar_parts", "trip_duration", "hourly_demand", "daily_trip_summary",
                  "hourly_demand_by_day_type", "scan_csv_feed", "quarantine_feed_rows", "stream_hourly_demand"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_zone(spark, root, name):
    path = f"{root}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(getattr(queries, name)(spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    _, expected = duck_rows(duck(path), ORACLES[name])
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
