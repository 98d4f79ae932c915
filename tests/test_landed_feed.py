"""Landed files in any shape, and stores that are written in two ways."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from meterflow.config import TRIP_FIELDS
from meterflow.functions.parsing import parse_double, parse_long
from meterflow.plans import queries as q
from meterflow.sources.feed import read_landed_csv
from meterflow.sources.store import append_to_store, read_store, write_partitioned_by_date
from meterflow.sources.tables import TRIP_CSV_SCHEMA, scan_csv
from meterflow.streaming import feed_stream, stream_feed_to_store


@pytest.fixture()
def folder_of_parts(spark, small, scratch):
    """The tables with the feed as a folder of part files."""
    for name in ("trips", "payment_types"):
        os.symlink(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{small}/trip_feed.parquet").repartition(3).write.parquet(f"{scratch}/trip_feed.parquet")
    return scratch


def test_streams_read_a_file_and_a_folder_of_files(spark, small, folder_of_parts):
    expected = q.ingest_csv_feed(spark, small).count()
    for tables in (small, folder_of_parts):
        assert q.stream_feed_to_store(spark, tables).count() == expected
        assert q.stream_hourly_demand(spark, tables).agg(F.sum("trip_count")).first()[0] == expected


def test_csv_columns_are_found_by_name(spark, scratch):
    names = [c.lower() if c == "Airport_fee" else c for c in reversed(TRIP_FIELDS)]
    values = {"trip_distance": "2.5", "total_amount": "19.75", "airport_fee": "1.75", "VendorID": "2"}
    with open(f"{scratch}/trips.csv", "w", newline="") as out:
        csv.writer(out).writerows([names, [values.get(n, "") for n in names]])
    row = scan_csv(spark, f"{scratch}/trips.csv", TRIP_CSV_SCHEMA).first()
    assert (row.trip_distance, row.total_amount, row.Airport_fee, row.VendorID, row.extra) == (2.5, 19.75, 1.75, 2, None)
    landed = read_landed_csv(spark, f"{scratch}/trips.csv").first()
    assert (landed.trip_distance, landed.total_amount, landed.airport_fee) == ("2.5", "19.75", "1.75")
    streamed = feed_stream(spark, scratch, "*.csv", "csv")
    assert streamed.columns == read_landed_csv(spark, f"{scratch}/trips.csv").columns


def test_numbers_may_have_any_white_space_around_them(spark):
    df = spark.createDataFrame([("\t2.5 \r\n",), (" 7\t",), ("2\t5",)], "s string")
    rows = df.select(parse_double("s").alias("d"), parse_long("s").alias("n")).collect()
    assert [tuple(r) for r in rows] == [(2.5, None), (7.0, 7), (None, None)]


def test_a_store_is_written_by_a_stream_or_in_batch(spark, small, scratch):
    batch = q.enrich_trips(spark, small)
    write_partitioned_by_date(batch, f"{scratch}/batch")
    before = read_store(spark, f"{scratch}/batch").count()
    payments = spark.read.parquet(f"{small}/payment_types.parquet")
    with pytest.raises(ValueError, match="in batch"):
        stream_feed_to_store(feed_stream(spark, f"{small}/trip_feed.parquet"), payments, f"{scratch}/batch", f"{scratch}/c1")
    assert read_store(spark, f"{scratch}/batch").count() == before
    stream_feed_to_store(feed_stream(spark, f"{small}/trip_feed.parquet"), payments, f"{scratch}/streamed", f"{scratch}/c2")
    with pytest.raises(ValueError, match="by a stream"):
        append_to_store(batch.limit(3), f"{scratch}/streamed")


def test_overwriting_replaces_every_date_in_any_session(spark, small, scratch):
    trips = q.enrich_trips(spark, small)
    first, second = (trips.where(F.col("pickup_date") == d).limit(1) for d in ("2024-03-05", "2024-03-06"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned_by_date(first, f"{scratch}/s")
        write_partitioned_by_date(second, f"{scratch}/s")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [str(r.pickup_date) for r in read_store(spark, f"{scratch}/s").collect()] == ["2024-03-06"]


def test_the_store_is_written_again_only_for_changed_trips(spark, small, scratch):
    trips = spark.read.parquet(f"{small}/trips.parquet")
    os.symlink(f"{small}/payment_types.parquet", f"{scratch}/payment_types.parquet")
    trips.write.parquet(f"{scratch}/trips.parquet")
    path = q._current_store(spark, scratch)
    assert q._current_store(spark, scratch) == path
    trips.limit(5).write.mode("append").parquet(f"{scratch}/trips.parquet")
    assert q._current_store(spark, scratch) != path


def test_the_store_is_written_again_for_changed_payment_labels(spark, small, scratch):
    os.symlink(f"{small}/trips.parquet", f"{scratch}/trips.parquet")
    labels = spark.read.parquet(f"{small}/payment_types.parquet")
    labels.write.parquet(f"{scratch}/payment_types.parquet")
    path = q._current_store(spark, scratch)
    labels.limit(0).write.mode("append").parquet(f"{scratch}/payment_types.parquet")
    assert q._current_store(spark, scratch) != path


def test_tip_share_counts_only_finite_tips_over_positive_fares(spark):
    from meterflow.operators.reports import tip_rate_by_payment

    nan = float("nan")
    rows = [("Cash", "Night", 10.0, 1.0), ("Cash", "Night", 10.0, 3.0), ("Cash", "Night", 0.0, 5.0), ("Cash", "Night", nan, 5.0),
            (None, "Night", 5.0, nan), (None, "Night", None, 1.0)]
    df = spark.createDataFrame(rows, "payment_description string, time_of_day string, fare_amount double, tip_amount double")
    found = {r.payment_description: (r.trip_count, r.avg_tip_share) for r in tip_rate_by_payment(df).collect()}
    assert found == {"Cash": (4, pytest.approx(0.2)), None: (2, None)}
