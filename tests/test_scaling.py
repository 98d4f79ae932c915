"""Work that must not grow faster than the trips: shared k-means passes, small shuffles, small parts."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from meterflow.config import ForestParams, SegmentationParams
from meterflow.ml import fare_model as fm
from meterflow.ml import kmeans
from meterflow.ml import segmentation as seg
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.enrich import enrich_trips
from meterflow.operators.zones import shared_ride_potential
from meterflow.plans import deliveries, jobs
from meterflow.workspace import in_small_parts, spread
from tests.rows import payments_df, trip, trips_df


def _points(spark):
    """Random points around four centres (made up for the test)."""
    random = np.random.default_rng(5)
    rows = [([float(v) for v in random.normal(8 * (i % 4), 1 + i % 3, 6)],) for i in range(400)]
    return spark.createDataFrame(rows, "scaled_features array<double>").withColumn("features", F.col("scaled_features"))


def test_all_fits_share_their_passes(spark, monkeypatch):
    passes = []
    counted = kmeans._sums
    monkeypatch.setattr(kmeans, "_sums", lambda points, fits: passes.append(len(fits)) or counted(points, fits))
    seg.kmeans_sweep(_points(spark), SegmentationParams(ks=(2, 3, 4), max_iter=6))
    assert len(passes) <= 6 + 2 and max(passes) == 3


def test_large_fits_start_on_a_part_and_end_on_all_points(spark, monkeypatch):
    points = kmeans.pack_points(_points(spark), "scaled_features")
    plain = kmeans.scores(points, kmeans.fit(points, (4,), 42, 50, 1e-4))
    started_on = []
    start = kmeans.first_centres
    monkeypatch.setattr(kmeans, "FIRST_POINTS", 100)
    monkeypatch.setattr(kmeans, "first_centres", lambda some, *more: started_on.append(some.map(len).sum()) or start(some, *more))
    centres = kmeans.fit(points, (4,), 42, 50, 1e-4)
    assert 50 < started_on[0] < 200
    assert np.allclose(kmeans.scores(points, centres)[4], plain[4], rtol=1e-6)


def test_shared_scores_equal_those_of_each_assignment(spark):
    rows = _points(spark)
    sweep = seg.kmeans_sweep(rows, SegmentationParams(ks=(2, 4)))
    for r in sweep.table.collect():
        assigned = seg.assign(sweep.models[r["k"]], rows)
        assert np.isclose(r["silhouette"], seg.silhouette_value(assigned), rtol=1e-9)
        assert np.isclose(r["wssse"], seg.within_cluster_sse(assigned).first()["wssse"], rtol=1e-3)


def _exchanged(df) -> list[str]:
    """The rows that each shuffle of the plan moves, as the plan names their columns."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    return [plan[i + 1] for i, line in enumerate(plan[:-1]) if "Repartition" in line or "Rebalance" in line]


def test_shared_rides_shuffle_no_whole_trips(spark):
    enriched = enrich_trips(clean_trips(trips_df(spark, [trip(), trip(), trip(extra=1.0), trip(extra=None, mta_tax=0.0), trip(extra=0.0, mta_tax=None)])), payments_df(spark))
    rides = shared_ride_potential(enriched)
    assert [tuple(r) for r in rides.collect()] == [(148, 4, 4)]
    assert _exchanged(rides) and not any("payment_description" in line for line in _exchanged(rides))


def test_store_is_dealt_out_before_columns_are_added(spark):
    dealt = jobs.enriched_by_date(clean_trips(trips_df(spark, [trip()])), payments_df(spark))
    assert dealt.columns == enrich_trips(clean_trips(trips_df(spark, [trip()])), payments_df(spark)).columns
    assert _exchanged(dealt) and not any("avg_speed_mph" in line for line in _exchanged(dealt))


def test_parts_hold_few_rows(spark):
    rows = spark.range(0, 1000, 1, 2)
    assert in_small_parts(rows, 1000, most=100).rdd.getNumPartitions() == 10
    assert in_small_parts(rows, 1000, most=500).rdd.getNumPartitions() == 2
    assert in_small_parts(rows, 1_000_000).rdd.getNumPartitions() == 4


def test_spread_parts_grow_in_number_with_the_table(spark):
    assert spread(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == 8
    assert spread(spark.range(0, 1000, 1, 50)).rdd.getNumPartitions() == 200


def test_forest_keeps_places_between_levels_and_grows_the_same_trees(spark):
    rows = _points(spark).select("features", F.col("features")[0].alias("total_amount"))
    model = fm.fit_fare_forest(rows, ForestParams(num_trees=3, max_depth=4))
    assert model.getCacheNodeIds()
    plain = RandomForestRegressor(featuresCol=fm.VECTOR, labelCol=fm.LABEL, numTrees=3, maxDepth=4, seed=42)
    trees = plain.fit(rows.withColumn(fm.VECTOR, array_to_vector("features"))).trees
    assert [t.toDebugString.split("\n")[1:] for t in model.trees] == [t.toDebugString.split("\n")[1:] for t in trees]


def test_fare_features_are_computed_once_per_trip(spark):
    enriched = enrich_trips(clean_trips(trips_df(spark, [trip()])), payments_df(spark))
    assembled = fm.assemble_regression_features(fm.regression_population(enriched))
    assert assembled.count() == 1
    assert assembled._jdf.queryExecution().optimizedPlan().toString().count("round(") == 1  # the duration


def test_features_are_computed_once_per_trip(spark):
    enriched = enrich_trips(clean_trips(trips_df(spark, [trip()])), payments_df(spark))
    assembled = seg.assemble_features(seg.clustering_population(enriched))
    assert assembled.count() == 1
    assert assembled._jdf.queryExecution().optimizedPlan().toString().count("round(") == 3  # duration, fare per mile and speed


def test_delivered_trips_are_read_once_from_their_text(spark, scratch):
    feed = trips_df(spark, [trip()]).withColumnRenamed("Airport_fee", "airport_fee")
    text = feed.select(F.lit("a.csv").alias("feed_file"), F.col("tpep_pickup_datetime").alias("received_at"), *[F.col(c).cast("string") for c in feed.columns])
    seg.save_segments(spark, seg.SegmentModel([[0.0] * 6]), seg.Scaling([0.0] * 6, [1.0] * 6), f"{scratch}/segments")
    assigned = deliveries.assign_feed_trips(text, payments_df(spark), f"{scratch}/segments")
    assert [r["cluster"] for r in assigned.collect()] == [0]
    assert assigned._jdf.queryExecution().optimizedPlan().toString().count("round(") == 3  # duration, fare per mile and speed
