import os

import pytest
from pyspark.sql import functions as F

from meterflow.plans import jobs
from meterflow.sources import results, store, tables


def test_auto_source_prefers_parquet_then_csv_then_fails(spark, small, scratch):
    parquet = f"{small}/trips.parquet"
    assert tables.scan_auto_source(spark, parquet, f"{scratch}/none.csv").count() == spark.read.parquet(parquet).count()
    csv = f"{scratch}/trips_csv"
    spark.read.parquet(parquet).limit(20).write.option("header", "true").csv(csv)
    df = tables.scan_auto_source(spark, f"{scratch}/missing.parquet", csv)
    assert df.count() == 20 and "trip_distance" in df.columns
    with pytest.raises(FileNotFoundError) as err:
        tables.scan_auto_source(spark, f"{scratch}/a.parquet", f"{scratch}/b.csv")
    assert "a.parquet" in str(err.value) and "b.csv" in str(err.value)


def test_store_round_trip_replaces_and_prunes(spark, small, scratch):
    enriched = jobs.enriched_from_tables(spark, small)
    path = f"{scratch}/store"
    store.write_partitioned_by_date(enriched, path)
    store.write_partitioned_by_date(enriched, path)
    back = store.read_store(spark, path)
    assert back.count() == enriched.count() and back.columns == enriched.columns
    dates = {r[0] for r in enriched.select("pickup_date").distinct().collect()}
    folders = {d.split("=")[1] for d in os.listdir(path) if d.startswith("pickup_date=")}
    assert folders == {str(d) for d in dates}
    files = [f for d in os.listdir(path) if d.startswith("pickup_date=") for f in os.listdir(f"{path}/{d}")]
    assert all(".snappy." in f for f in files if f.endswith(".parquet"))
    ranged = store.scan_date_range(spark, path, "2024-03-01", "2024-03-07")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert ranged.count() == enriched.where(F.col("pickup_date").between("2024-03-01", "2024-03-07")).count()


def test_result_csv_round_trip_and_missing(spark, small, scratch):
    from meterflow.operators.reports import revenue_by_payment

    res = revenue_by_payment(jobs.enriched_from_tables(spark, small))
    name, schema = jobs.REPORT_RESULTS["revenue_by_payment"]
    results.write_result_csv(res, f"{scratch}/{name}")
    back = results.read_result_csv(spark, f"{scratch}/{name}", schema)
    assert sorted(back.collect(), key=str) == sorted(res.collect(), key=str)
    with pytest.raises(FileNotFoundError):
        results.read_result_csv(spark, f"{scratch}/nothing", schema)
    with pytest.raises(FileNotFoundError):
        jobs.chart_datasets(spark, scratch)


def test_hot_date_is_split_across_files(spark, scratch):
    # Rows made up for the test: one date holds a third of them.
    df = spark.range(60000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("2024-03-15")).otherwise(
            F.date_format(F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 20).cast("int")), "yyyy-MM-dd")
        ).cast("date").alias("pickup_date"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        store.write_partitioned_by_date(df, f"{scratch}/hot")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    hot = [f for f in os.listdir(f"{scratch}/hot/pickup_date=2024-03-15") if f.endswith(".parquet")]
    assert len(hot) > 1
    assert spark.read.parquet(f"{scratch}/hot").count() == 60000


def test_job_reads_csv_times_as_wall_clock_in_any_zone(spark, small, scratch):
    from meterflow.plans.jobs import trip_etl_job

    csv = f"{scratch}/trips_csv"
    raw = spark.read.parquet(f"{small}/trips.parquet")
    raw.write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(csv)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stored = trip_etl_job(spark, f"{scratch}/none.parquet", csv, f"{scratch}/out",
                              payment_types=f"{small}/payment_types.parquet", with_models=False)
        got = sorted((r["pickup_date"], r["pickup_hour"]) for r in stored.select("pickup_date", "pickup_hour").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = sorted((r["pickup_date"], r["pickup_hour"]) for r in jobs.enriched_from_tables(spark, small).select("pickup_date", "pickup_hour").collect())
    assert got == expected
