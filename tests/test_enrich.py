import datetime as dt

from meterflow.operators import cleaning as cl
from meterflow.operators import enrich as en
from tests.rows import T0, payments_df, trip, trips_df


def _enriched(spark, rows):
    return en.enrich_trips(cl.clean_trips(trips_df(spark, rows)), payments_df(spark))


def test_weekdays_and_day_types(spark):
    days = [dt.datetime(2024, 1, d, 12, 0) for d in (5, 6, 7, 8)]
    rows = [trip(tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(minutes=5)) for d in days]
    got = [(r["pickup_weekday"], r["day_type"]) for r in _enriched(spark, rows).orderBy("pickup_day").collect()]
    assert got == [(6, "Weekday"), (7, "Weekend"), (1, "Weekend"), (2, "Weekday")]


def test_duration_and_speed_use_rounded_minutes(spark):
    rows = [
        trip(trip_distance=1.0, tpep_dropoff_datetime=T0 + dt.timedelta(seconds=100)),
        trip(tpep_pickup_datetime=T0 + dt.timedelta(microseconds=100000),
             tpep_dropoff_datetime=T0 + dt.timedelta(microseconds=900000)),
    ]
    got = [(r["trip_duration_min"], r["avg_speed_mph"]) for r in _enriched(spark, rows).orderBy("trip_distance").collect()]
    assert got == [(1.67, 35.93), (0.0, 0.0)]


def test_fare_per_mile_sentinel_and_rounding(spark):
    rows = [trip(total_amount=10.0, trip_distance=0.1), trip(total_amount=10.0, trip_distance=0.11),
            trip(total_amount=2.01, trip_distance=2.0)]
    got = sorted(r["fare_per_mile"] for r in _enriched(spark, rows).collect())
    assert got == [0.0, 1.01, 90.91]


def test_bands(spark):
    rows = [trip(trip_distance=d) for d in (2.0, 2.01, 10.0, 10.01)]
    got = [r["trip_type"] for r in _enriched(spark, rows).orderBy("trip_distance").collect()]
    assert got == ["Short", "Medium", "Medium", "Long"]
    hours = (5, 6, 11, 12, 16, 17, 21, 22)
    rows = [trip(tpep_pickup_datetime=T0.replace(hour=h), tpep_dropoff_datetime=T0.replace(hour=h, minute=30)) for h in hours]
    got = [r["time_of_day"] for r in _enriched(spark, rows).orderBy("pickup_hour").collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]


def test_payment_labels_keep_every_row(spark):
    rows = [trip(payment_type=5), trip(payment_type=0), trip(payment_type=None), trip(payment_type=5)]
    got = sorted((r["payment_type"] is None, r["payment_description"] or "") for r in _enriched(spark, rows).collect())
    assert got == [(False, ""), (False, "Unknown"), (False, "Unknown"), (True, "")]


def test_duplicate_codes_in_the_dimension_do_not_repeat_trips(spark):
    dim = payments_df(spark).unionByName(spark.createDataFrame([(1, "Card")], "payment_type bigint, payment_description string"))
    out = en.payment_label_lookup(cl.clean_trips(trips_df(spark, [trip()])), dim)
    assert out.count() == 1


def test_lookup_is_broadcast(spark, small):
    raw = spark.read.parquet(f"{small}/trips.parquet")
    plan = en.enrich_trips(cl.clean_trips(raw), spark.read.parquet(f"{small}/payment_types.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_summary_columns(spark):
    assert _enriched(spark, [trip()]).transform(en.trip_summary).columns == list(en.SUMMARY_COLUMNS)


def test_lookup_by_shuffle_equals_lookup_by_broadcast(spark, small):
    from meterflow.operators.joins import lookup_join

    clean = cl.clean_trips(spark.read.parquet(f"{small}/trips.parquet"))
    dim = spark.read.parquet(f"{small}/payment_types.parquet")
    broadcast = sorted(map(str, lookup_join(clean, dim, "payment_type").collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(map(str, lookup_join(clean, dim, "payment_type").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled == broadcast and len(shuffled) == clean.count()
