"""Small hand-built trip rows for boundary tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from meterflow.config import TRIP_FIELDS

RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, Airport_fee double"
)

T0 = dt.datetime(2024, 3, 5, 15, 0, 0)


def trip(**changes) -> tuple:
    """One valid trip, with the given fields changed."""
    base = {
        "VendorID": 2,
        "tpep_pickup_datetime": T0,
        "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 148,
        "DOLocationID": 236,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 18.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
    }
    base.update(changes)
    return tuple(base[f] for f in TRIP_FIELDS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def payments_df(spark):
    return spark.createDataFrame(
        [(1, "Credit Card"), (2, "Cash"), (3, "No Charge"), (4, "Dispute"), (5, "Unknown"), (6, "Voided Trip")],
        "payment_type bigint, payment_description string",
    )
