import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import cleaning as cl
from tests.rows import T0, trip, trips_df


def _kept(spark, rows, op):
    return op(trips_df(spark, rows)).count()


def test_required_fields_and_nan(spark):
    rows = [trip(), trip(tpep_dropoff_datetime=None), trip(trip_distance=None), trip(total_amount=None),
            trip(trip_distance=float("nan"))]
    assert _kept(spark, rows, cl.drop_incomplete) == 1


def test_range_edges(spark):
    distances = [trip(trip_distance=d) for d in (0.0, 0.01, 100.0, 100.01)]
    amounts = [trip(total_amount=a) for a in (0.0, 0.01, 500.0, 500.01)]
    passengers = [trip(passenger_count=p) for p in (None, 0.0, 1.0, 9.0, 10.0)]
    assert _kept(spark, distances, cl.filter_ranges) == 2
    assert _kept(spark, amounts, cl.filter_ranges) == 2
    assert _kept(spark, passengers, cl.filter_ranges) == 2


def test_time_order(spark):
    rows = [trip(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=s)) for s in (-1, 0, 1)]
    assert _kept(spark, rows, cl.filter_time_order) == 1


def test_fill_defaults_case_and_missing_columns(spark):
    df = trips_df(spark, [trip(RatecodeID=None, store_and_fwd_flag=None, congestion_surcharge=float("nan"),
                               Airport_fee=None), trip(store_and_fwd_flag=" y")])
    lower = df.withColumnRenamed("Airport_fee", "airport_fee").drop("congestion_surcharge")
    rows = cl.fill_defaults(lower).collect()
    assert (rows[0]["RatecodeID"], rows[0]["store_and_fwd_flag"], rows[0]["airport_fee"]) == (1.0, "N", 0.0)
    assert rows[1]["store_and_fwd_flag"] == " y"


def test_text_times_are_parsed_and_junk_dropped(spark):
    df = trips_df(spark, [trip(VendorID=1), trip(VendorID=2)]).withColumns(
        {
            "tpep_pickup_datetime": F.when(F.col("VendorID") == 1, F.lit("2024-03-05 15:00:00")).otherwise("not a time"),
            "tpep_dropoff_datetime": F.lit("2024-03-05T15:10:00"),
        }
    )
    rows = cl.clean_trips(df).collect()
    assert [r["VendorID"] for r in rows] == [1]
    assert rows[0]["pickup_datetime"] == dt.datetime(2024, 3, 5, 15, 0, 0)


def test_report_on_empty_input(spark):
    row = cl.cleaning_report(trips_df(spark, [])).first()
    assert (row["raw_count"], row["clean_count"], row["removed_count"], row["removed_pct"]) == (0, 0, 0, None)


def test_quarantine_and_clean_partition_the_rows(spark, small):
    raw = spark.read.parquet(f"{small}/trips.parquet")
    kept, rejected = cl.clean_trips(raw).count(), cl.quarantine_rejected(raw).count()
    assert kept + rejected == raw.count()
    report = {r["rule"]: r["failed_count"] for r in cl.validation_report(raw).collect()}
    assert list(report) == ["required_fields", "distance_range", "amount_range", "passenger_range", "time_order"]
    assert max(report.values()) <= rejected <= sum(report.values())


def test_repeated_rows_stay_repeated(spark):
    assert cl.clean_trips(trips_df(spark, [trip(), trip()])).count() == 2


def test_report_from_counts_equals_one_pass_report(spark, small):
    raw = spark.read.parquet(f"{small}/trips.parquet")
    direct = cl.cleaning_report(raw).first()
    derived = cl.report_from_counts(spark, raw.count(), cl.clean_trips(raw).count()).first()
    assert tuple(direct) == tuple(derived)
