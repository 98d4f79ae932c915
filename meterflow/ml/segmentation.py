"""Trip segmentation: population, features, scaling, k-means, scores and profiles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CLUSTER_FEATURES, SegmentationParams
from meterflow.functions.rounding import exact_mean
from meterflow.ml import kmeans
from meterflow.workspace import computed_once

VECTOR = "scaled_vector"
SWEEP_SCHEMA = "k int, silhouette double, wssse double"
SEGMENT_SCHEMA = "cluster int, centre array<double>, means array<double>, deviations array<double>"

# Profile column for each clustering feature, in feature order.
PROFILE_NAMES = (
    "avg_distance_mi",
    "avg_duration_min",
    "avg_fare",
    "avg_fare_per_mi",
    "avg_speed_mph",
    "avg_passengers",
)


def clustering_population(enriched: DataFrame, params: SegmentationParams = SegmentationParams()) -> DataFrame:
    """The trips of `clustering_rows`, projected to the six features."""
    return clustering_rows(computed_once(enriched.select(*CLUSTER_FEATURES)), params)


def clustering_rows(enriched: DataFrame, params: SegmentationParams = SegmentationParams()) -> DataFrame:
    """Trips with positive distance, duration and fare per mile and a speed in
    [min_speed, max_speed] (both ends closed)."""
    return enriched.where(
        (F.col("trip_distance") > 0)
        & (F.col("trip_duration_min") > 0)
        & (F.col("fare_per_mile") > 0)
        & F.col("avg_speed_mph").between(params.min_speed, params.max_speed)
    )


def feature_array(columns) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(df: DataFrame, columns=CLUSTER_FEATURES, keep: bool = True) -> DataFrame:
    """Pack `columns` into `features` (array<double>, in that order), dropping rows
    where any of them is null or NaN. With ``keep`` the inputs stay beside it."""
    ok = F.lit(True)
    for c in columns:
        v = F.col(c).cast("double")
        ok = ok & v.isNotNull() & ~F.isnan(v)
    out = df.where(ok).withColumn("features", feature_array(columns))
    return out.select(*columns, "features") if keep else out


@dataclass(frozen=True)
class Scaling:
    """The mean and sample deviation of each feature; a deviation of None makes it constant."""

    means: list[float | None]
    deviations: list[float | None]


def feature_scaling(assembled: DataFrame, dim: int = len(CLUSTER_FEATURES)) -> Scaling:
    """One aggregate pass over `features`; 2 x `dim` numbers come back."""
    x = F.col("features")
    stats = assembled.agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(dim)], *[F.stddev_samp(x[i]).alias(f"s{i}") for i in range(dim)]
    ).first()
    deviations = [stats[f"s{i}"] for i in range(dim)]
    return Scaling([stats[f"m{i}"] for i in range(dim)], [s if s and s == s else None for s in deviations])


def scaled_features(scaling: Scaling) -> Column:
    """Each component of `features` less its mean, over its deviation; 0.0 for a constant one."""
    x = F.col("features")
    return F.array(
        *[
            F.lit(0.0) if m is None or s is None else (x[i] - F.lit(m)) / F.lit(s)
            for i, (m, s) in enumerate(zip(scaling.means, scaling.deviations, strict=True))
        ]
    )


def standardize_features(assembled: DataFrame, dim: int = len(CLUSTER_FEATURES)) -> DataFrame:
    """Add `scaled_features`, scaled by the means and sample deviations over all rows."""
    return assembled.select("features", scaled_features(feature_scaling(assembled, dim)).alias("scaled_features"))


def band_assignment(standardized: DataFrame, edges: tuple[float, float] = (2.0, 10.0)) -> DataFrame:
    """A fixed assignment by distance band (0 short, 1 medium, 2 long), read from
    the first unscaled feature; useful to score a known partition."""
    d = F.col("features")[0]
    cluster = F.when(d <= edges[0], 0).when(d <= edges[1], 1).otherwise(2)
    return standardized.withColumn("cluster", cluster.cast("int"))


def _with_vector(df: DataFrame) -> DataFrame:
    if VECTOR in df.columns:
        return df
    return df.withColumn(VECTOR, array_to_vector(F.col("scaled_features")))


def silhouette(assigned: DataFrame) -> DataFrame:
    """One row: mean silhouette of `cluster` on `scaled_features` with squared
    Euclidean distance; null when fewer than two clusters are present.

    MLlib computes it from per-cluster sums in O(n * k), without pairing rows.
    """
    spark = assigned.sparkSession
    value = silhouette_value(assigned)
    return spark.createDataFrame([(value,)], "silhouette double")


def silhouette_value(assigned: DataFrame) -> float | None:
    """Mean silhouette, or None when fewer than two clusters are present."""
    if assigned.select("cluster").distinct().limit(2).count() < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol=VECTOR, predictionCol="cluster", metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(_with_vector(assigned).select(VECTOR, F.col("cluster").cast("double").alias("cluster"))))


def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, y: acc + y)


def within_cluster_sse(assigned: DataFrame, dim: int = len(CLUSTER_FEATURES)) -> DataFrame:
    """One row: sum over rows of the squared distance from `scaled_features` to the
    mean `scaled_features` of the row's cluster (0.0 for no rows).

    The centres are a k-row aggregate joined back by broadcast on the cluster id.
    """
    x = F.col("scaled_features")
    centres = assigned.groupBy("cluster").agg(F.array(*[F.avg(x[i]) for i in range(dim)]).alias("centre"))
    joined = assigned.join(F.broadcast(centres), "cluster")
    return joined.agg(F.coalesce(F.sum(_squared_distance(x, F.col("centre"))), F.lit(0.0)).alias("wssse"))


@dataclass(frozen=True)
class SegmentModel:
    """The centres of a fit, in scaled features; a segment's number is its centre's place."""

    centres: list[list[float]]


def _segment_model(centres: np.ndarray) -> SegmentModel:
    return SegmentModel([[float(x) for x in c] for c in centres])


def fit_kmeans(standardized: DataFrame, k: int, params: SegmentationParams = SegmentationParams()) -> SegmentModel:
    points = kmeans.pack_points(standardized, "scaled_features")
    try:
        return _segment_model(kmeans.fit(points, (k,), params.seed, params.max_iter, params.tol)[k])
    finally:
        points.unpersist()


def _nearest(centres: list[tuple[int, list[float]]]) -> Column:
    """The cluster number and the centre nearest to `scaled_features`; equal distances go to the lower number."""
    x = F.col("scaled_features")
    near = []
    for number, centre in centres:
        distance = reduce(Column.__add__, [(x[i] - F.lit(c)) * (x[i] - F.lit(c)) for i, c in enumerate(centre)])
        near.append(F.struct(distance.alias("distance"), F.lit(number).alias("cluster"), F.array(*[F.lit(c) for c in centre]).alias("centre")))
    return F.array_min(F.array(*near))


def assign(model: SegmentModel, standardized: DataFrame) -> DataFrame:
    nearest = _nearest(list(enumerate(model.centres)))
    return standardized.select("features", "scaled_features", nearest["cluster"].cast("int").alias("cluster"))


@dataclass
class SweepResult:
    table: DataFrame
    models: dict[int, SegmentModel]


def kmeans_sweep(standardized: DataFrame, params: SegmentationParams = SegmentationParams()) -> SweepResult:
    """Fit k-means for each k and score each fit by silhouette and within-cluster
    error. All fits share their passes over the rows; a k whose fit leaves one
    cluster is recorded with a null silhouette and the sweep goes on. Without any
    rows nothing can be fitted: both scores are null and there are no models."""
    spark = standardized.sparkSession
    if standardized.isEmpty():
        unscored = spark.createDataFrame([(int(k), None, None) for k in params.ks], SWEEP_SCHEMA)
        return SweepResult(unscored.orderBy("k"), {})
    points = kmeans.pack_points(standardized, "scaled_features")
    try:
        fits = kmeans.fit(points, params.ks, params.seed, params.max_iter, params.tol)
        scores = kmeans.scores(points, fits)
    finally:
        points.unpersist()
    table = spark.createDataFrame([(int(k), *scores[k]) for k in params.ks], SWEEP_SCHEMA).orderBy("k")
    return SweepResult(table, {k: _segment_model(c) for k, c in fits.items()})


def select_best_k(sweep: DataFrame, fallback_k: int = 3) -> DataFrame:
    """One row (best_k, silhouette): the highest non-null silhouette, the smallest k
    on ties; (fallback_k, -1.0) when no silhouette exceeds -1."""
    spark = sweep.sparkSession
    scored = sweep.where(F.col("silhouette").isNotNull() & (F.col("silhouette") > -1.0)).select(
        F.col("k").cast("int").alias("best_k"), "silhouette", F.lit(0).alias("priority")
    )
    fallback = spark.createDataFrame([(fallback_k, -1.0, 1)], "best_k int, silhouette double, priority int")
    return (
        scored.unionByName(fallback)
        .orderBy("priority", F.desc("silhouette"), "best_k")
        .limit(1)
        .select("best_k", "silhouette")
    )


def save_segments(spark: SparkSession, model: SegmentModel, scaling: Scaling, path: str) -> None:
    """Save a fitted segmentation, one row per segment: its centre, and the scaling it was fitted with."""
    rows = [(i, c, scaling.means, scaling.deviations) for i, c in enumerate(model.centres)]
    spark.createDataFrame(rows, SEGMENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def assign_saved_segments(rows: DataFrame, path: str) -> DataFrame:
    """Add `scaled_features`, `cluster` and `centre` to rows with `features`, from a saved segmentation.

    Nothing is fitted: a row is scaled as the trips of the fit were and gets the nearest centre,
    whatever the other rows are. Equal distances go to the lower cluster number.
    """
    saved = sorted(rows.sparkSession.read.parquet(path).collect(), key=lambda r: r["cluster"])
    scaling = Scaling(saved[0]["means"], saved[0]["deviations"])
    scaled = rows.withColumn("scaled_features", scaled_features(scaling))
    nearest = scaled.withColumn("_near", _nearest([(r["cluster"], r["centre"]) for r in saved]))
    return nearest.select(*scaled.columns, F.col("_near.cluster").alias("cluster"), F.col("_near.centre").alias("centre"))


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Size and the exact means (2 decimals, half up) of the unscaled features per cluster."""
    x = F.col("features")
    return (
        assigned.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"), *[exact_mean(x[i]).alias(n) for i, n in enumerate(PROFILE_NAMES)])
        .orderBy("cluster")
    )
