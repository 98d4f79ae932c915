"""Fare prediction: a random-forest regression of the charged amount on six trip features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import REGRESSION_FEATURES, ForestParams
from meterflow.ml.segmentation import assemble_features
from meterflow.workspace import computed_once

LABEL = "total_amount"
VECTOR = "feature_vector"


def regression_rows(enriched: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Trips with positive distance and duration and an amount in [min, max] (closed)."""
    return enriched.where(
        (F.col("trip_distance") > 0)
        & (F.col("trip_duration_min") > 0)
        & F.col(LABEL).between(params.min_amount, params.max_amount)
    )


def regression_population(enriched: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """The fare-model rows projected to the six features and the label. A null
    payment code is kept here and dropped when the features are assembled."""
    return regression_rows(computed_once(enriched.select(*REGRESSION_FEATURES, LABEL)), params)


def assemble_regression_features(population: DataFrame) -> DataFrame:
    """`features` (the six values as doubles, unscaled, in order) beside the label;
    rows with a null or NaN feature are dropped."""
    return assemble_features(population, REGRESSION_FEATURES, keep=False).select("features", LABEL)


def train_test_split(assembled: DataFrame, params: ForestParams = ForestParams(), mode: str = "random") -> DataFrame:
    """Tag each row 'train' or 'test' with the given weights and seed.

    ``mode="random"`` draws each row independently; the draw depends on the
    input's partitioning, so callers that use both parts should checkpoint the
    tagged rows first (see `split_for_training`). ``mode="hash"`` derives the draw
    from a seeded hash of the row's values instead: the same on any partitioning,
    but identical rows always land on the same side.
    """
    total = params.train_weight + params.test_weight
    if mode == "hash":
        bucket = F.pmod(F.xxhash64(F.lit(params.split_seed), *[F.col(c) for c in assembled.columns]), F.lit(1_000_000))
        draw = bucket / 1_000_000.0
    else:
        draw = F.rand(params.split_seed)
    return assembled.withColumn(
        "split", F.when(draw < params.train_weight / total, F.lit("train")).otherwise(F.lit("test"))
    )


def split_counts(split: DataFrame) -> DataFrame:
    """One row with the train and test row counts, in one pass."""
    return split.agg(
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") == "test").alias("test_count"),
    )


def fit_fare_forest(train: DataFrame, params: ForestParams = ForestParams()) -> RandomForestRegressionModel:
    """Random forest regression of the amount on `features`.

    Each row's place in every tree is kept between levels, so no level starts again at the roots.
    """
    forest = RandomForestRegressor(
        featuresCol=VECTOR, labelCol=LABEL, numTrees=params.num_trees, maxDepth=params.max_depth, seed=params.seed, cacheNodeIds=True
    )
    return forest.fit(train.withColumn(VECTOR, array_to_vector("features")))


def _session() -> SparkSession:
    # The active session is per thread; jobs may run fits from worker threads.
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def forest_description(model: RandomForestRegressionModel) -> DataFrame:
    """One row per tree of a fitted forest: its index, depth and node count."""
    spark = _session()
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int")


def predict_fare(model: RandomForestRegressionModel, rows: DataFrame, keep=("features", LABEL)) -> DataFrame:
    """`keep` columns plus the forest's `prediction` for every row."""
    scored = model.transform(rows.withColumn(VECTOR, array_to_vector("features")))
    return scored.select(*keep, "prediction")


def regression_metrics(scored: DataFrame) -> DataFrame:
    """One row: test_count, rmse, mae and r2 of `prediction` against the label, in
    one pass. The label's spread comes from Spark's numerically stable variance."""
    err = F.col("prediction") - F.col(LABEL)
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_count"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "test_count",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def feature_importance(model: RandomForestRegressionModel, names=REGRESSION_FEATURES) -> DataFrame:
    """(feature, importance): the forest's normalised impurity importances, in feature order."""
    spark = _session()
    values = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(values[i])) for i, n in enumerate(names)], "feature string, importance double")


def model_summary(spark: SparkSession, best: DataFrame, metrics: DataFrame) -> DataFrame:
    """Two text rows: the chosen segmentation with its silhouette (4 decimals), and
    the fare model's RMSE and MAE (2 decimals) with its R squared (4 decimals)."""
    seg = best.select(
        F.lit("K-Means Clustering").alias("model"),
        F.concat(F.lit("k="), F.col("best_k").cast("string")).alias("config"),
        F.format_string("Silhouette = %.4f", F.col("silhouette")).alias("performance"),
        F.lit(1).alias("row"),
    )
    fare = metrics.select(
        F.lit("Random Forest Reg.").alias("model"),
        F.lit("Fare Prediction").alias("config"),
        F.format_string("RMSE=$%.2f, MAE=$%.2f, R²=%.4f", "rmse", "mae", "r2").alias("performance"),
        F.lit(2).alias("row"),
    )
    return seg.unionByName(fare).orderBy("row").drop("row")
