"""Where taxis come from and go to: balance, unusual demand, importance and shared rides of each zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.workspace import discard, materialize

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168
#: Makes the median deviation of normally distributed values their standard deviation.
NORMAL_SPREAD = 1.4826


def _hour_of(instant: str) -> Column:
    """Whole hours since the epoch; they don't depend on the session's time zone."""
    return F.floor(F.unix_seconds(F.col(instant)) / SECONDS_PER_HOUR)


def running_sum(df: DataFrame, key: str, order: str, value: str, block: int) -> DataFrame:
    """Add `running`: the sum of `value` over the rows of the same `key` up to this one by `order`.

    `order` is a whole number, unique within a key. Rows are summed in blocks of `block` numbers
    each, and only the totals of the blocks are carried forward, so that the rows of one key are
    not sorted in one task.
    """
    parts = df.withColumn("_block", F.floor(F.col(order) / block))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(key, "_block").agg(F.sum(value).alias("_total"))
    carried = totals.select(F.col(key).alias("_key"), F.col("_block").alias("_of"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = parts.join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_of")))
    return joined.withColumn("running", F.col("_carried") + F.sum(value).over(within)).select(*df.columns, "running")


def zone_hourly_balance(enriched: DataFrame, block_hours: int = 24 * 28) -> DataFrame:
    """Departures, arrivals and the running balance of every zone and hour with a trip.

    `balance` is arrivals minus departures of the zone in this hour and all earlier ones. Trips are
    read once: each counts where and when it starts, and where and when it ends.
    """
    ends = F.array(
        F.struct(F.col("PULocationID").alias("zone_id"), _hour_of("pickup_datetime").alias("hour"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("DOLocationID").alias("zone_id"), _hour_of("dropoff_datetime").alias("hour"), F.lit(0).alias("out"), F.lit(1).alias("in")),
    )
    hours = (
        enriched.select(F.explode(ends).alias("end"))
        .groupBy("end.zone_id", "end.hour")
        .agg(F.sum("end.out").alias("departures"), F.sum("end.in").alias("arrivals"))
        .withColumn("change", F.col("arrivals") - F.col("departures"))
    )
    return running_sum(hours, "zone_id", "hour", "change", block_hours).select(
        "zone_id", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"), "departures", "arrivals", F.col("running").alias("balance")
    )


def unusual_demand_hours(enriched: DataFrame, first: str = "2024-03-01", last: str = "2024-03-31", least_score: float = 3.0) -> DataFrame:
    """Hours in which a zone had far more or far fewer pickups than at the same hour of other weeks.

    Every hour from `first` to `last` (dates, inclusive) counts for each zone with a pickup in that
    time, also those without trips. What is usual is the median of the zone's hours with the same
    weekday and time; the spread is their median deviation from it, scaled like a standard
    deviation, and at least 1. A few unusual weeks therefore don't hide each other.
    """
    days = [F.lit(d).cast("date") for d in (first, last)]
    start, end = F.unix_date(days[0]) * 24, F.unix_date(days[1]) * 24 + 23
    pickups = enriched.where(F.col("pickup_date").between(*days))
    counts = pickups.groupBy(F.col("PULocationID").alias("zone_id"), _hour_of("pickup_datetime").alias("hour")).agg(F.count("*").alias("found"))
    every = counts.select("zone_id").distinct().select("zone_id", F.explode(F.sequence(start.cast("bigint"), end.cast("bigint"))).alias("hour"))
    hours = every.join(counts, ["zone_id", "hour"], "left").withColumn("trip_count", F.coalesce("found", F.lit(0)))
    alike = Window.partitionBy("zone_id", F.pmod("hour", F.lit(HOURS_PER_WEEK)))
    usual = hours.withColumn("usual_count", F.median("trip_count").over(alike))
    apart = F.median(F.abs(F.col("trip_count") - F.col("usual_count"))).over(alike)
    spread = F.greatest(apart * NORMAL_SPREAD, F.lit(1.0))
    return (
        usual.withColumn("score", (F.col("trip_count") - F.col("usual_count")) / spread)
        .where(F.abs("score") > least_score)
        .select("zone_id", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"), "trip_count", "usual_count", "score")
    )


def zone_importance(enriched: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """How much traffic flows to each zone, directly and through other busy zones; sums to 1.

    Each zone passes its importance on along its trips; a zone that no trip leaves passes it on to
    all alike, as does a share of 1 - `damping` of every zone. Trips are read once, to count them per
    pair of zones; the steps after that work on these counts. They end when no further step could
    change the importances by more than `tolerance` in all.
    """
    flows = materialize(enriched.groupBy(F.col("PULocationID").alias("start"), F.col("DOLocationID").alias("end")).agg(F.count("*").alias("trips")))
    leaving = flows.groupBy(F.col("start").alias("zone_id")).agg(F.sum("trips").alias("all_trips"))
    shares = materialize(flows.join(leaving, F.col("start") == F.col("zone_id")).select("start", "end", (F.col("trips") / F.col("all_trips")).alias("share")))
    zones = flows.select(F.explode(F.array("start", "end")).alias("zone_id")).distinct().join(leaving, "zone_id", "left")
    count = zones.count()
    state = materialize(zones.select("zone_id", F.col("all_trips").isNull().alias("final"), F.lit(1 / max(count, 1)).alias("importance"), F.lit(1.0).alias("change")))
    while True:
        kept, change = state.agg(F.sum(F.when(F.col("final"), F.col("importance"))), F.sum("change")).first()
        if (change or 0.0) * damping / (1 - damping) <= tolerance:
            discard(flows, shares)
            return state.select("zone_id", "importance")
        arriving = state.join(shares, F.col("zone_id") == F.col("start")).groupBy(F.col("end").alias("zone_id")).agg(F.sum(F.col("importance") * F.col("share")).alias("flow"))
        new = (1 - damping) / count + damping * (F.coalesce("flow", F.lit(0.0)) + (kept or 0.0) / count)
        step = state.join(arriving, "zone_id", "left").select("zone_id", "final", new.alias("importance"), F.abs(new - F.col("importance")).alias("change"))
        before, state = state, materialize(step)
        discard(before)


def shared_ride_potential(enriched: DataFrame, seconds: int = 300, seats: int = 4, unknown: tuple[int, ...] = (264, 265)) -> DataFrame:
    """Trips of each pickup zone, and how many of them could have shared a taxi with another trip.

    Two trips can share one if they have the same route between known zones, start at most `seconds`
    apart and together have at most `seats` passengers. Exact repeats, told by two 64-bit hashes of all
    columns, are one trip, so that whole trips are not shuffled. Only the smallest
    party around each trip matters, so no pairs are made; a busy route is dealt out by days, each with
    the trips just before and after it.
    """
    route, day, apart = ["PULocationID", "DOLocationID"], 86_400_000_000, seconds * 1_000_000
    # Hashes skip nulls, so where they are is hashed too.
    values = [*enriched.columns, *[F.col(c).isNull() for c in enriched.columns]]
    marks = [F.xxhash64(F.lit(salt), *values).alias(f"mark{salt}") for salt in (1, 2)]
    same = [*route, "moment", "party"]
    trips = enriched.select(*route, F.unix_micros("pickup_datetime").alias("moment"), F.col("passenger_count").alias("party"), *marks)
    alike = trips.repartition(*same).distinct().groupBy(*same).agg(F.count("*").alias("trips"))
    known = ~F.col("PULocationID").isin(*unknown) & ~F.col("DOLocationID").isin(*unknown)
    days = F.array_distinct(F.transform(F.array(*[F.lit(s) for s in (-apart, 0, apart)]), lambda s: F.floor((F.col("moment") + s) / day)))
    near = alike.withColumn("day", F.explode(days)).repartition(*route, "day")
    now = Window.partitionBy(*route, "day", "moment")
    around = Window.partitionBy(*route, "day").orderBy("moment")
    least = F.min("party").over(now)
    # Of the trips that start at the same moment, a trip itself doesn't count.
    others = F.when(F.col("party") > least, least).when(F.col("trips") > 1, F.col("party")).otherwise(F.lead("party").over(now.orderBy("party")))
    smallest = F.least(others, F.min("party").over(around.rangeBetween(-apart, -1)), F.min("party").over(around.rangeBetween(1, apart)))
    shareable = F.when(known & (F.col("party") + F.col("other") <= seats), F.col("trips")).otherwise(0)
    return (
        near.withColumn("other", smallest)
        .where(F.col("day") == F.floor(F.col("moment") / day))
        .groupBy(F.col("PULocationID").alias("zone_id"))
        .agg(F.sum("trips").alias("trip_count"), F.sum(shareable).alias("shareable_count"))
    )
