import os
import shutil

from pyspark.sql import functions as F

from meterflow.plans import jobs
from meterflow.sources.store import write_partitioned_by_date
from meterflow.sources.tables import read_table
from meterflow.streaming import feed_stream, stream_feed_to_store, stream_hourly_demand


def test_quarantine_and_ingest_partition_the_feed(spark, small, scratch):
    feed = read_table(spark, small, "trip_feed")
    payments = read_table(spark, small, "payment_types")
    stored = jobs.ingest_feed(feed, payments, f"{scratch}/feed_store")
    quarantined = jobs.quarantine_feed(feed)
    assert stored.count() + quarantined.count() == feed.count()
    reasons = {r[0] for r in quarantined.select("reject_reason").distinct().collect()}
    assert reasons <= {"unreadable", "required_fields", "distance_range", "amount_range", "passenger_range", "time_order"}


def test_merge_adds_only_new_trips_and_rerun_adds_nothing(spark, small, scratch):
    path = f"{scratch}/store"
    payments = read_table(spark, small, "payment_types")
    enriched = jobs.enriched_from_tables(spark, small)
    write_partitioned_by_date(enriched, path)
    feed = read_table(spark, small, "trip_feed")
    n1 = jobs.merge_feed_into_store(spark, path, feed, payments).count()
    assert jobs.merge_feed_into_store(spark, path, feed, payments).count() == n1
    merged = jobs.read_merged_store(spark, path)
    keys = [c for c in merged.columns if c not in ("feed_file", "received_at")]
    added = merged.where(F.col("feed_file").isNotNull()).select(*keys)
    stored = merged.where(F.col("feed_file").isNull()).select(*keys)
    assert stored.count() == enriched.count()
    assert added.distinct().count() == added.count()
    assert added.intersect(stored).count() == 0


def test_stream_restart_loses_and_repeats_nothing(spark, small, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    feed = read_table(spark, small, "trip_feed")
    half = feed.where(F.col("received_at") < "2024-04-15")
    rest = feed.where(F.col("received_at") >= "2024-04-15")
    payments = read_table(spark, small, "payment_types")
    half.write.parquet(f"{scratch}/part1")
    rest.write.parquet(f"{scratch}/part2")
    for i, part in enumerate(("part1", "part2")):
        for name in os.listdir(f"{scratch}/{part}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{scratch}/{part}/{name}", f"{landing}/{i}-{name}")
        stream = feed_stream(spark, landing, "*.parquet")
        stored = stream_feed_to_store(stream, payments, f"{scratch}/store", f"{scratch}/ckpt")
        demand = stream_hourly_demand(feed_stream(spark, landing, "*.parquet"), payments, f"{scratch}/demand", f"{scratch}/ckpt2")
    batch = jobs.ingest_feed(feed, payments, f"{scratch}/batch_store")
    assert stored.count() == batch.count()
    cols = [c for c in batch.columns]
    assert stored.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert demand.agg(F.sum("trip_count")).first()[0] == batch.count()


def test_landed_csv_files_read_like_the_feed_table(spark, root, scratch):
    from meterflow.sources.feed import read_landed_csv, scan_csv_feed

    feed = read_table(spark, f"{root}/odd", "trip_feed")
    text_cols = [c for c in feed.columns if c not in ("feed_file", "received_at")]
    landing = f"{scratch}/landing_csv"
    # The writer must keep padding as delivered; Spark's CSV writer trims it by default.
    (feed.select(*text_cols).repartition(3).write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(landing))
    batch = scan_csv_feed(read_landed_csv(spark, landing)).drop("feed_file", "received_at")
    expected = scan_csv_feed(feed).drop("feed_file", "received_at")
    assert batch.count() == feed.count()
    assert batch.exceptAll(expected).count() == 0 and expected.exceptAll(batch).count() == 0
    stream = feed_stream(spark, landing, "*.csv", fmt="csv")
    stored = stream_feed_to_store(stream, read_table(spark, f"{root}/odd", "payment_types"),
                                  f"{scratch}/csv_store", f"{scratch}/csv_ckpt")
    assert stored.where(F.col("feed_file").endswith(".csv")).count() == stored.count() > 0
