"""Whether fitted models still suit new trips: how far the distribution of each feature moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.config import CLUSTER_FEATURES, REGRESSION_FEATURES
from meterflow.workspace import materialize

MODEL_FEATURES = tuple(dict.fromkeys((*CLUSTER_FEATURES, *REGRESSION_FEATURES)))


def feature_drift(stored: DataFrame, delivered: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """(feature, stored_count, delivered_count, drift) for each of `features`.

    `drift` is the largest difference, over all numbers x, between the shares of stored and of
    delivered values up to x: 0 for equal distributions, 1 for values that don't overlap, null if a
    side has no values. Nulls and NaN don't count. Equal values are counted before they are sorted;
    the sorted values lie in ranges, and only the totals of the ranges are carried forward, so no task
    holds all values of a feature.
    """
    sides = {"stored": stored, "delivered": delivered}
    values = [
        rows.select(*[F.col(f).cast("double").alias(f) for f in features])
        .unpivot([], list(features), "feature", "value")
        .where("value is not null and not isnan(value)")
        .select("feature", "value", *[F.lit(int(name == side)).alias(name) for name in sides])
        for side, rows in sides.items()
    ]
    counts = values[0].union(values[1]).groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in sides])
    # The number of a range is stored with its rows, as another run might cut them elsewhere.
    ranges = materialize(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))
    all_of = Window.partitionBy("feature")
    earlier = all_of.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "feature",
        "range",
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(s).over(all_of).alias(f"{s}_count") for s in sides],
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: F.try_divide(F.col(f"{s}_before") + F.col(s), F.col(f"{s}_count")) for s in sides}
    apart = (
        ranges.select("feature", "range", *[F.sum(s).over(up_to).alias(s) for s in sides])
        .join(totals, ["feature", "range"])
        .groupBy("feature")
        .agg(*[F.max(f"{s}_count").alias(f"{s}_count") for s in sides], F.max(F.abs(share["stored"] - share["delivered"])).alias("drift"))
    )
    named = stored.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(apart, "feature", "left").select("feature", *[F.coalesce(f"{s}_count", F.lit(0)).alias(f"{s}_count") for s in sides], "drift")
