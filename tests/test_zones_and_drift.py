"""Importance of zones, shared rides, drift of features and silent hubs. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.ml.drift import feature_drift
from meterflow.operators.zones import shared_ride_potential, zone_importance
from meterflow.plans import queries as q
from meterflow.sources.tables import scan_csv
from meterflow.streaming import feed_gap_alerts, feed_stream


def dense_importance(pairs):
    zones = sorted({z for pair in pairs for z in pair})
    n, at = len(zones), {z: i for i, z in enumerate(zones)}
    flow = np.zeros((n, n))
    for start, end in pairs:
        flow[at[end], at[start]] += 1
    out = flow.sum(0)
    share = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(zones, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n)), strict=True))


def test_importance_equals_the_dense_solution(spark, small):
    pairs = [(r[0], r[1]) for r in q.enrich_trips(spark, small).select("PULocationID", "DOLocationID").collect()]
    expected = dense_importance(pairs)
    found = {r.zone_id: r.importance for r in q.zone_importance(spark, small).collect()}
    assert found.keys() == expected.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert max(abs(found[z] - expected[z]) for z in found) < 1e-9


def test_importance_with_zones_that_no_trip_leaves(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (3, 3), (4, 1)]
    trips = spark.createDataFrame(pairs, "PULocationID bigint, DOLocationID bigint")
    found = {r.zone_id: r.importance for r in zone_importance(trips).collect()}
    assert found == pytest.approx(dense_importance(pairs), abs=1e-8)
    assert zone_importance(trips.limit(0)).count() == 0


def test_shared_rides_across_midnight_and_at_the_same_moment(spark):
    night = dt.datetime(2024, 3, 5, 23, 58)
    rows = [
        (1, 2, night, 1.0), (1, 2, night + dt.timedelta(minutes=5), 3.0),  # exactly five minutes apart, over midnight
        (1, 2, night + dt.timedelta(hours=2), 2.0), (1, 2, night + dt.timedelta(hours=2, minutes=5, seconds=1), 2.0),
        (3, 2, night, 3.0), (3, 2, night, 2.0), (3, 2, night, 1.0),
        (4, 2, night, 1.0), (4, 2, night, 1.0),  # a repeat is the same trip
        (264, 2, night, 1.0), (264, 2, night, 2.0),
    ]
    trips = spark.createDataFrame(rows, "PULocationID bigint, DOLocationID bigint, pickup_datetime timestamp, passenger_count double")
    assert {tuple(r) for r in shared_ride_potential(trips).collect()} == {(1, 4, 2), (3, 3, 3), (4, 1, 0), (264, 2, 0)}


def test_drift_is_the_largest_distance_of_shares(spark):
    low, high = (spark.createDataFrame([(float(v), None) for v in vs], "a double, b double") for vs in (range(10), range(5, 25)))
    found = {r.feature: tuple(r)[1:] for r in feature_drift(low, high, ("a", "b")).collect()}
    assert found["a"] == (10, 20, pytest.approx(0.75)) and found["b"] == (0, 0, None)
    assert feature_drift(high, low, ("a",)).first().drift == pytest.approx(0.75)
    assert feature_drift(low, low.union(low), ("a",)).first().drift == 0


def test_alerts_do_not_depend_on_batches_and_survive_a_restart(spark, small, scratch):
    feed = spark.read.parquet(f"{small}/trip_feed.parquet")
    late = F.pmod(F.hash("received_at"), F.lit(2)) == 0
    landed = f"{scratch}/landed/"
    load = lambda: feed_gap_alerts(feed_stream(spark, landed, max_files_per_trigger=1), f"{scratch}/alerts", f"{scratch}/checkpoint")
    feed.where(~late).repartition(3).write.parquet(landed)
    load()
    feed.where(late).write.mode("append").parquet(landed)
    expected = sorted(map(str, q.feed_gap_alerts(spark, small).collect()))
    assert expected and sorted(map(str, load().collect())) == expected
    assert sorted(map(str, load().collect())) == expected


def test_csv_files_with_differing_headers_are_not_mixed_up(spark, scratch):
    rows = spark.createDataFrame([(4.0, 30.0)], "trip_distance double, total_amount double")
    rows.write.option("header", "true").csv(f"{scratch}/trips")
    schema = "total_amount double, trip_distance double"
    assert tuple(scan_csv(spark, f"{scratch}/trips", schema).first()) == (30.0, 4.0)
    assert scan_csv(spark, f"{scratch}/trips", schema).count() == 1
    rows.select("total_amount", "trip_distance").write.mode("append").option("header", "true").csv(f"{scratch}/trips")
    with pytest.raises(Exception, match="(?i)header"):
        scan_csv(spark, f"{scratch}/trips", schema).collect()
