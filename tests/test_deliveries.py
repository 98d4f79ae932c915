"""Work after the first month: compacting a streamed store and taking in the next delivery."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterflow.ml import segmentation as seg
from meterflow.operators.zones import running_sum, unusual_demand_hours
from meterflow.plans import deliveries, jobs
from meterflow.plans import queries as q
from meterflow.sources.compaction import compact_store
from meterflow.sources.store import read_store, write_partitioned_by_date
from meterflow.streaming import feed_stream, stream_feed_to_store
from tests.compare import spark_rows


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_before(monkeypatch):
    """Make the write of a folder with a given name fail, as if the job were stopped there."""
    write = DataFrameWriter.parquet

    def stop(name):
        def parquet(self, path, *args, **kwargs):
            if name is not None and path.endswith(name):
                raise Stopped(name)
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    return stop


def stored_rows(spark, path):
    return Counter(spark_rows(read_store(spark, path)))


def test_a_compacted_store_keeps_its_rows_and_its_stream_goes_on(spark, small, scratch, stop_before):
    feed = spark.read.parquet(f"{small}/trip_feed.parquet")
    payments = spark.read.parquet(f"{small}/payment_types.parquet")
    landed, store = f"{scratch}/landed", f"{scratch}/store"
    early = F.pmod(F.hash("feed_file"), F.lit(2)) == 0

    def load():
        return stream_feed_to_store(feed_stream(spark, landed, max_files_per_trigger=1), payments, store, f"{scratch}/checkpoint")

    feed.where(early).repartition(4).write.parquet(landed)
    load()
    before = stored_rows(spark, store)
    stop_before("/rows")
    with pytest.raises(Stopped):
        compact_store(spark, store, target_rows=20)
    assert stored_rows(spark, store) == before
    stop_before(None)

    report = compact_store(spark, store, target_rows=20).collect()
    assert stored_rows(spark, store) == before and sum(r.trip_count for r in report) == sum(before.values())
    assert all(1 <= r.files_after <= 2 * math.ceil(r.trip_count / 20) for r in report)
    assert any(r.files_after < r.files_before for r in report)
    again = compact_store(spark, store, target_rows=20).collect()
    assert stored_rows(spark, store) == before and [r.files_before for r in again] == [r.files_after for r in report]

    feed.where(~early).write.mode("append").parquet(landed)
    load()
    payments_of_all = q.ingest_csv_feed(spark, small)
    assert stored_rows(spark, store) == Counter(spark_rows(payments_of_all))
    compact_store(spark, store)
    assert stored_rows(spark, store) == Counter(spark_rows(payments_of_all))


@pytest.mark.parametrize("place", ["/quarantine", "/finished/merge", "/finished/reports"])
def test_a_stopped_delivery_goes_on_where_it_was(spark, small, scratch, stop_before, place):
    feed = spark.read.parquet(f"{small}/trip_feed.parquet")
    payments = spark.read.parquet(f"{small}/payment_types.parquet")
    store, out = f"{scratch}/store", f"{scratch}/april"
    write_partitioned_by_date(q.enrich_trips(spark, small), store)
    stop_before(place)
    with pytest.raises(Stopped):
        deliveries.next_month_job(spark, store, feed, payments, out)
    stop_before(None)
    expected = spark_rows(q.next_month_job(spark, small))
    for _ in range(2):
        assert spark_rows(deliveries.next_month_job(spark, store, feed, payments, out)) == expected
    assert Counter(spark_rows(spark.read.parquet(f"{out}/quarantine"))) == Counter(spark_rows(q.quarantine_feed_rows(spark, small)))
    reported = jobs.load_report(spark, out, "hourly_demand").agg(F.sum("trip_count")).first()[0]
    assert reported == sum(r[2] for r in expected)
    assert deliveries.run_once(spark, out, {"merge": lambda: pytest.fail("this step is finished")}) == []


def test_every_delivered_row_has_one_outcome(spark, root):
    report = q.feed_delivery_report(spark, f"{root}/odd").collect()
    assert all(min(r[1:]) >= 0 and r.delivered_count == r.rejected_count + r.added_count + r.repeated_count for r in report)
    assert sum(r.delivered_count for r in report) == spark.read.parquet(f"{root}/odd/trip_feed.parquet").count()


def test_delivered_trips_get_the_nearest_saved_segment(spark, small, scratch):
    feed = spark.read.parquet(f"{small}/trip_feed.parquet")
    payments = spark.read.parquet(f"{small}/payment_types.parquet")
    found = deliveries.segment_feed_trips(q.enrich_trips(spark, small), feed, payments, f"{scratch}/segments").collect()
    saved = {r.cluster: r for r in spark.read.parquet(f"{scratch}/segments").collect()}
    for r in found:
        scaled = [(x - m) / s for x, m, s in zip(r.features, saved[0].means, saved[0].deviations, strict=True)]
        assert r.scaled_features == pytest.approx(scaled) and r.centre == saved[r.cluster].centre
        assert math.dist(scaled, r.centre) <= min(math.dist(scaled, s.centre) for s in saved.values()) + 1e-9
    # A trip's segment does not depend on the other rows.
    some = feed.where(F.col("feed_file") == found[0].feed_file)
    alone = deliveries.assign_feed_trips(some, payments, f"{scratch}/segments").collect()
    assert Counter(map(str, alone)) == Counter(str(r) for r in found if r.feed_file == found[0].feed_file)


def test_a_sweep_without_trips_has_no_scores(spark, small):
    none = q.enrich_trips(spark, small).limit(0)
    result = jobs.segment_trips(none)
    assert [tuple(r) for r in result.sweep.collect()] == [(k, None, None) for k in (2, 3, 4, 5, 6)]
    assert result.best.first().best_k == 3 and result.profile.count() == 0 == result.assigned.count()
    assert seg.kmeans_sweep(result.standardized).models == {}


def test_running_sums_do_not_depend_on_the_blocks(spark):
    draw = random.Random(3)
    rows = [(key, at, draw.randint(-5, 5)) for key in (1, 2, None) for at in draw.sample(range(-50, 200), 60)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    expected = sorted((str(k), t, v, sum(w for j, u, w in rows if j == k and u <= t)) for k, t, v in rows)
    for block in (1, 7, 1000):
        assert sorted((str(k), *rest) for k, *rest in running_sum(df, "k", "t", "v", block).collect()) == expected


def test_planted_peaks_and_gaps_are_unusual(spark):
    hour = dt.datetime(2024, 3, 1)
    trips = []
    for i in range(31 * 24):
        at = hour + dt.timedelta(hours=i)
        count = {100: 30, 300: 0}.get(i, 8 + i % 2)
        trips += [(7, at, at.date())] * count
    df = spark.createDataFrame(trips, "PULocationID bigint, pickup_datetime timestamp, pickup_date date")
    found = {(r.hour_start - hour) // dt.timedelta(hours=1): r.trip_count for r in unusual_demand_hours(df).collect()}
    assert found == {100: 30, 300: 0}


def test_combined_day_sketches_are_as_exact_as_promised(spark, root):
    trips = defaultdict(list)
    for r in q.enrich_trips(spark, f"{root}/odd").select("pickup_date", "PULocationID", "DOLocationID", "total_amount").collect():
        trips[r[0]].append(r)
    found = q.stored_day_sketches(spark, f"{root}/odd").collect()
    assert {r.pickup_date for r in found} == set(trips)
    for r in found:
        week = [t for i in range(7) for t in trips.get(r.pickup_date - dt.timedelta(days=i), [])]
        routes, n = len({t[1:3] for t in week}), len(week)
        assert r.trip_count == n and abs(r.distinct_routes - routes) <= max(1, 0.05 * routes)
        for q_, v in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            assert sum(t[3] < v for t in week) <= math.ceil((q_ + 0.01) * n)
            assert sum(t[3] <= v for t in week) >= math.floor((q_ - 0.01) * n)
