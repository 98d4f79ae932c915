import math
import random

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from meterflow.config import ForestParams, SegmentationParams
from meterflow.ml import fare_model as fm
from meterflow.ml import segmentation as seg
from meterflow.plans import jobs


def _blobs(spark, n_per=40):
    """Three tight, distant blobs in six dimensions (made up for the test)."""
    rnd = random.Random(7)
    rows = []
    for centre in (0.0, 50.0, 100.0):
        for _ in range(n_per):
            rows.append(tuple(centre + rnd.gauss(0, 0.5) for _ in range(6)))
    cols = ["trip_distance", "trip_duration_min", "total_amount", "fare_per_mile", "avg_speed_mph", "passenger_count"]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)), rows


def test_standardize_matches_numpy_and_zeroes_constant_features(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    got = [r["scaled_features"] for r in seg.standardize_features(df, dim=2).collect()]
    assert got == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_planted_clusters_are_recovered(spark):
    df, rows = _blobs(spark)
    standardized = seg.standardize_features(seg.assemble_features(df))
    sweep = seg.kmeans_sweep(standardized, SegmentationParams(ks=(2, 3, 4)))
    best = seg.select_best_k(sweep.table).first()
    assert best["best_k"] == 3
    assigned = seg.assign(sweep.models[3], standardized).collect()
    groups = {}
    for r in assigned:
        groups.setdefault(round(r["features"][0] / 50), set()).add(r["cluster"])
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 3


def _brute_silhouette(points, labels):
    pts = np.array(points)
    s = []
    for i, p in enumerate(pts):
        d = ((pts - p) ** 2).sum(axis=1)
        own = [j for j in range(len(pts)) if labels[j] == labels[i] and j != i]
        if not own:
            s.append(0.0)
            continue
        a = d[own].mean()
        b = min(d[[j for j in range(len(pts)) if labels[j] == c]].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_and_sse_match_brute_force(spark, small):
    standardized = seg.standardize_features(seg.assemble_features(seg.clustering_population(jobs.enriched_from_tables(spark, small))))
    assigned = seg.band_assignment(standardized)
    rows = assigned.collect()
    pts = [r["scaled_features"] for r in rows]
    labels = [r["cluster"] for r in rows]
    got = seg.silhouette(assigned).first()["silhouette"]
    assert math.isclose(got, _brute_silhouette(pts, labels), rel_tol=1e-9, abs_tol=1e-9)
    arr = np.array(pts)
    expected = sum(((arr[np.array(labels) == c] - arr[np.array(labels) == c].mean(axis=0)) ** 2).sum() for c in set(labels))
    assert math.isclose(seg.within_cluster_sse(assigned).first()["wssse"], expected, rel_tol=1e-9)


def test_single_cluster_has_no_silhouette(spark):
    df = spark.createDataFrame([([1.0, 2.0], [0.1, 0.2], 0), ([1.5, 2.5], [0.3, 0.1], 0)],
                               "features array<double>, scaled_features array<double>, cluster int")
    assert seg.silhouette(df).first()["silhouette"] is None


def test_select_best_k_ties_and_fallback(spark):
    sweep = spark.createDataFrame([(2, 0.5, 1.0), (3, 0.7, 1.0), (4, 0.7, 1.0)], "k int, silhouette double, wssse double")
    assert tuple(seg.select_best_k(sweep).first()) == (3, 0.7)
    none = spark.createDataFrame([(2, None, 1.0), (3, -1.0, 1.0)], "k int, silhouette double, wssse double")
    assert tuple(seg.select_best_k(none).first()) == (3, -1.0)


def test_profile_sizes_add_up(spark, small):
    result = jobs.segment_trips(jobs.enriched_from_tables(spark, small), SegmentationParams(ks=(2, 3)))
    prof = result.profile.collect()
    assert sum(r["size"] for r in prof) == result.standardized.count()
    assert [r["cluster"] for r in prof] == sorted(r["cluster"] for r in prof)


def test_split_is_complete_disjoint_and_near_weights(spark, small):
    split = jobs.split_for_training(jobs.enriched_from_tables(spark, small))
    n = split.count()
    test = split.where(F.col("split") == "test").count()
    assert split.where(F.col("split").isin("train", "test")).count() == n
    assert abs(test / n - 0.2) <= 3 * math.sqrt(0.16 / n)


def test_forest_beats_the_mean_and_metrics_match_mllib(spark):
    """Fare linear in distance plus noise (made up for the test)."""
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        d = rnd.uniform(0.5, 20)
        rows.append(([d, rnd.uniform(1, 60), float(rnd.randint(1, 4)), float(rnd.randint(0, 23)),
                      float(rnd.randint(1, 7)), float(rnd.randint(1, 2))], 5.5 + 3 * d + rnd.gauss(0, 0.5)))
    df = spark.createDataFrame(rows, "features array<double>, total_amount double")
    split = fm.train_test_split(df).checkpoint(eager=True)
    train = split.where("split = 'train'")
    model = fm.fit_fare_forest(train, ForestParams(num_trees=10, max_depth=6))
    scored = fm.predict_fare(model, split.where("split = 'test'")).cache()
    m = fm.regression_metrics(scored).first()
    ys = [r["total_amount"] for r in scored.collect()]
    assert m["rmse"] < float(np.std(ys)) and 0 <= m["mae"] <= m["rmse"] and 0 < m["r2"] <= 1
    vec = scored.withColumn("v", array_to_vector("features"))
    for metric in ("rmse", "mae", "r2"):
        ref = RegressionEvaluator(labelCol="total_amount", predictionCol="prediction", metricName=metric).evaluate(vec)
        assert math.isclose(m[metric], ref, rel_tol=1e-9)
    lo, hi = train.agg(F.min("total_amount"), F.max("total_amount")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    imp = fm.feature_importance(model).collect()
    assert [r["feature"] for r in imp][0] == "trip_distance"
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, abs_tol=1e-9)
    assert max(imp, key=lambda r: r["importance"])["feature"] == "trip_distance"


def test_hash_split_ignores_partitioning(spark, small):
    assembled = fm.assemble_regression_features(fm.regression_population(jobs.enriched_from_tables(spark, small)))
    a = fm.train_test_split(assembled.repartition(3), mode="hash").groupBy("split").count().collect()
    b = fm.train_test_split(assembled.repartition(7), mode="hash").groupBy("split").count().collect()
    assert sorted(a) == sorted(b)


def test_kmeans_fit_is_near_the_best_of_ten_runs(spark, small):
    from meterflow.config import SegmentationParams as P

    enriched = jobs.enriched_from_tables(spark, small)
    result = jobs.segment_trips(enriched, P(ks=(2, 3, 4)))
    rows = result.assigned.collect()
    x = np.array([r["scaled_features"] for r in rows])
    c = np.array([r["cluster"] for r in rows])
    labels = sorted(set(c))
    means = np.array([x[c == k].mean(axis=0) for k in labels])
    nearest = np.array(labels)[((x[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)]
    assert (nearest == c).mean() >= 0.99
    ours = float(((x - means[np.searchsorted(labels, c)]) ** 2).sum())
    others = []
    for seed in range(1, 11):
        model = seg.fit_kmeans(result.standardized, result.best_k, P(seed=seed))
        assigned = seg.assign(model, result.standardized)
        others.append(seg.within_cluster_sse(assigned).first()["wssse"])
    assert ours <= 1.1 * min(others)


def test_feed_fare_predictions_are_in_range_and_beat_the_mean(spark, small):
    from meterflow.plans import queries

    rows = queries.predict_feed_fares(spark, small).collect()
    preds = np.array([r["prediction"] for r in rows])
    labels = np.array([r["total_amount"] for r in rows])
    assert len(rows) > 0 and preds.min() >= 2 and preds.max() <= 200
    assert math.sqrt(((preds - labels) ** 2).mean()) < labels.std()


def test_standardize_matches_numpy_on_trips(spark, small):
    assembled = seg.assemble_features(seg.clustering_population(jobs.enriched_from_tables(spark, small)))
    rows = seg.standardize_features(assembled).collect()
    x = np.array([r["features"] for r in rows])
    z = np.array([r["scaled_features"] for r in rows])
    sd = x.std(axis=0, ddof=1)
    expected = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(z, expected, rtol=1e-9, atol=1e-9)


def test_sweep_scores_lie_in_their_bounds_and_summary_text(spark, small):
    standardized = seg.standardize_features(seg.assemble_features(seg.clustering_population(jobs.enriched_from_tables(spark, small))))
    n = standardized.count()
    sweep = seg.kmeans_sweep(standardized).table.collect()
    assert [r["k"] for r in sweep] == [2, 3, 4, 5, 6]
    for r in sweep:
        assert r["silhouette"] is None or -1 <= r["silhouette"] <= 1
        assert 0 <= r["wssse"] <= (n - 1) * 6
    best = spark.createDataFrame([(4, 0.53876)], "best_k int, silhouette double")
    metrics = spark.createDataFrame([(10, 11.788, 4.8816, 0.56398)], "test_count long, rmse double, mae double, r2 double")
    rows = fm.model_summary(spark, best, metrics).collect()
    assert [tuple(r) for r in rows] == [
        ("K-Means Clustering", "k=4", "Silhouette = 0.5388"),
        ("Random Forest Reg.", "Fare Prediction", "RMSE=$11.79, MAE=$4.88, R²=0.5640"),
    ]
