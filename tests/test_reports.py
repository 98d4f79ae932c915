import datetime as dt

from meterflow.operators import cleaning as cl
from meterflow.operators import enrich as en
from meterflow.operators import reports as rep
from meterflow.operators.charts import rush_hour_speed, trip_type_share
from meterflow.plans import jobs
from tests.rows import payments_df, trip, trips_df


def test_busiest_days_breaks_ties_by_earlier_date(spark):
    rows = []
    for d in range(1, 12):
        start = dt.datetime(2024, 3, d, 9, 0)
        rows.append(trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9)))
    enriched = en.enrich_trips(cl.clean_trips(trips_df(spark, rows)), payments_df(spark))
    got = [r["pickup_date"].day for r in rep.busiest_days(enriched, 10).collect()]
    assert got == list(range(1, 11))


def test_shares_of_three_equal_groups(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, trip_count long")
    assert [r["percentage"] for r in rep.share_of_total(df).collect()] == [33.33, 33.33, 33.33]
    dist = df.withColumnRenamed("k", "trip_type")
    assert [r["share"] for r in trip_type_share(dist).collect()] == [33.3, 33.3, 33.3]


def test_rush_periods(spark):
    df = spark.createDataFrame([(h, 10.0, 1) for h in (6, 7, 9, 10, 16, 18, 19)], "pickup_hour int, avg_speed double, trip_count long")
    got = [r["rush_period"] for r in rush_hour_speed(df).collect()]
    assert got == [None, "Morning Rush", "Morning Rush", None, "Evening Rush", "Evening Rush", None]


def test_fare_quantiles_within_one_percent_rank_error(spark, small):
    enriched = jobs.enriched_from_tables(spark, small)
    got = {r["trip_type"]: r for r in rep.approx_fare_quantiles(enriched).collect()}
    fares = {}
    for r in enriched.select("trip_type", "total_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for band, values in fares.items():
        n = len(values)
        assert got[band]["trip_count"] == n
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            v = got[band][col]
            assert sum(x < v for x in values) <= -(-(q + 0.01) * n // 1)
            assert sum(x <= v for x in values) >= (q - 0.01) * n // 1


def test_reports_plan_has_no_python_and_prunes_columns(spark, small):
    enriched = jobs.enriched_from_tables(spark, small)
    plan = rep.revenue_by_payment(enriched)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "fare_amount" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_day_type_report_scans_trips_once(spark, small):
    plan = rep.hourly_demand_by_day_type(jobs.enriched_from_tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2  # the trips once, and the payment codes


def test_sql_over_trips_replaces_the_view(spark, small):
    enriched = jobs.enriched_from_tables(spark, small)
    first = rep.sql_over_trips(spark, enriched.limit(3), "SELECT count(*) FROM taxi_trips").first()[0]
    second = rep.sql_over_trips(spark, enriched, "SELECT count(*) FROM taxi_trips").first()[0]
    assert first == 3 and second == enriched.count()


def test_reports_from_one_summary_equal_direct_reports(spark, root):
    for folder in ("sf0.001", "odd"):
        enriched = jobs.enriched_from_tables(spark, f"{root}/{folder}")
        derived = rep.reports_from_summary(rep.report_summary(enriched))
        for name, direct in jobs.seven_reports(enriched).items():
            assert derived[name].columns == direct.columns, name
            assert derived[name].collect() == direct.collect(), (folder, name)


def test_sort_and_top_k_helpers(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1)], "k string, n long")
    assert [r["k"] for r in rep.sort_by(df, "n", True, "k").collect()] == ["a", "b", None, "c"]
    assert [r["k"] for r in rep.top_k(df, "n", 2, "k").collect()] == ["a", "b"]
    labels = spark.createDataFrame([("Night",), ("Morning",), ("Evening",)], "time_of_day string")
    got = [r[0] for r in rep.sort_by_category(labels, "time_of_day", ["Morning", "Afternoon", "Evening", "Night"]).collect()]
    assert got == ["Morning", "Evening", "Night"]


def test_segment_chart_series_labels(spark):
    from meterflow.operators.charts import cluster_profile_series

    profile = spark.createDataFrame(
        [(0, 10, 1.25, 12.35, 1234.56, 5.0, 20.04, 1.5)],
        "cluster int, size bigint, avg_distance_mi double, avg_duration_min double, avg_fare double, "
        "avg_fare_per_mi double, avg_speed_mph double, avg_passengers double",
    )
    got = {r["measure"]: (r["key"], r["value"], r["label"]) for r in cluster_profile_series(profile).collect()}
    assert got["avg_distance_mi"] == ("0", 1.25, "1.3")
    assert got["avg_duration_min"] == ("0", 12.35, "12.4")
    assert got["avg_fare"] == ("0", 1234.56, "1234.6")
    assert got["avg_speed_mph"][2] == "20.0" and len(got) == 6


def test_empty_input_gives_empty_reports(spark):
    from meterflow.ml import segmentation as seg

    enriched = en.enrich_trips(cl.clean_trips(trips_df(spark, [])), payments_df(spark))
    assert enriched.count() == 0
    for name, df in jobs.seven_reports(enriched).items():
        assert df.count() == 0, name
    assert all(df.count() == 0 for df in rep.reports_from_summary(rep.report_summary(enriched)).values())
    empty = spark.createDataFrame([], "features array<double>, scaled_features array<double>, cluster int")
    assert seg.within_cluster_sse(empty).first()["wssse"] == 0.0
    assert seg.select_best_k(spark.createDataFrame([], "k int, silhouette double, wssse double")).first()["best_k"] == 3


def test_preview_rows_come_from_the_enriched_trips(spark, small):
    from collections import Counter

    enriched = jobs.enriched_from_tables(spark, small)
    shown = Counter(tuple(r) for r in rep.preview(enriched, 10).collect())
    pool = Counter(tuple(r) for r in enriched.collect())
    assert sum(shown.values()) == 10
    assert all(pool[row] >= n for row, n in shown.items())
