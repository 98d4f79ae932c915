"""Small summaries of each stored date that can be combined for any range of dates.

A summary holds the number of trips, a sketch of the distinct routes and one of the fares. It has
about the same size whatever the number of trips, and combined summaries are as exact as a summary
of all trips together would be: so a range of dates is answered without reading its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of the route sketch as a power of two: a standard error of 0.8%.
ROUTE_PRECISION = 14
#: Size of the fare sketch: ranks are off by less than half a percent of the trips.
FARE_PRECISION = 1000
FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}


def day_sketches(enriched: DataFrame) -> DataFrame:
    """One row per pickup date: trip_count, and the sketches `routes` and `fares`.

    A route is a pair of pickup and drop-off zone. Trips are summed up in each task first.
    """
    route = F.xxhash64("PULocationID", "DOLocationID")
    return enriched.groupBy("pickup_date").agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(route, F.lit(ROUTE_PRECISION)).alias("routes"),
        F.kll_sketch_agg_double("total_amount", F.lit(FARE_PRECISION)).alias("fares"),
    )


def rolling_summary(sketches: DataFrame, days: int = 7) -> DataFrame:
    """For each date of the sketches, the trips of the `days` calendar days that end with it:
    their exact number, about how many distinct routes they took, and fare quantiles."""
    reached = sketches.withColumn("until", F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days - 1))))
    ranges = reached.groupBy(F.col("until").alias("pickup_date")).agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        F.kll_merge_agg_double("fares").alias("fares"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(name) for name, q in FARE_QUANTILES.items()]
    stored = sketches.select("pickup_date")
    return ranges.join(stored, "pickup_date", "left_semi").select("pickup_date", "trip_count", "distinct_routes", *quantiles)
