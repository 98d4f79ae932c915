"""Reports over enriched trips: revenue, demand, distance bands, parts of the
day, busiest days, traffic speed and weekday/weekend comparisons.

Every report is a grouped aggregate over at most a few thousand keys, so Spark
runs a partial aggregate before the shuffle and moves only one row per key and
task. Sums and means of money, miles and minutes are exact (see
`meterflow.functions.rounding`), so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.config import DAYPARTS
from meterflow.functions.rounding import exact_mean, exact_sum, half_up_ratio
from meterflow.operators.enrich import filter_plausible_speed


def sort_by(df: DataFrame, column: str, descending: bool = False, tie_break: str | None = None) -> DataFrame:
    """Global sort by a measure (descending) or a key (ascending); ties by `tie_break`
    ascending with nulls last, so the order is repeatable."""
    first = F.desc(column) if descending else F.asc(column)
    return df.orderBy(first, F.asc_nulls_last(tie_break)) if tie_break else df.orderBy(first)


def sort_by_category(df: DataFrame, column: str, order) -> DataFrame:
    """Sort labels in the given order; a label not listed sorts first."""
    return df.orderBy(F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column)))


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """The k rows with the largest `measure`, ties to the smaller `tie_break`.

    An ordered limit plans as a top-k per task and a final merge of k rows each
    (TakeOrderedAndProject), never as a full sort.
    """
    return df.orderBy(F.desc(measure), F.asc_nulls_last(tie_break)).limit(k)


def _count():
    return F.count(F.lit(1)).alias("trip_count")


def revenue_by_payment(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per payment label, by revenue.

    Null labels (unknown or missing codes) form one group. Ties on revenue are
    broken by label, nulls last.
    """
    return (
        enriched.groupBy("payment_description")
        .agg(
            _count(),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("payment_description"))
    )


def hourly_demand(enriched: DataFrame) -> DataFrame:
    """Trips, mean distance, fare and duration per pickup hour; empty hours are absent."""
    return (
        enriched.groupBy("pickup_hour")
        .agg(
            _count(),
            exact_mean("trip_distance").alias("avg_distance"),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_duration_min").alias("avg_duration_min"),
        )
        .orderBy("pickup_hour")
    )


def share_of_total(df: DataFrame, count_col: str = "trip_count", name: str = "percentage", scale: int = 2) -> DataFrame:
    """Add each row's count as a percent of the column total, rounded half up.

    The window has no partition, so apply it only to already aggregated rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, half_up_ratio(F.col(count_col), total, factor=100, scale=scale))


def trip_type_distribution(enriched: DataFrame) -> DataFrame:
    """Trips, share of all trips, mean fare and distance per distance band."""
    grouped = enriched.groupBy("trip_type").agg(
        _count(),
        exact_mean("total_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
    )
    return (
        share_of_total(grouped)
        .select("trip_type", "trip_count", "percentage", "avg_fare", "avg_distance")
        .orderBy(F.desc("trip_count"), F.asc("trip_type"))
    )


def daypart_order(column: str = "time_of_day"):
    """Sort key putting parts of the day in clock order (an unknown label sorts first)."""
    return F.array_position(F.array(*[F.lit(p) for p in DAYPARTS]), F.col(column))


def revenue_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and duration per part of day, in day order."""
    return (
        enriched.groupBy("time_of_day")
        .agg(
            _count(),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_duration_min").alias("avg_duration"),
        )
        .orderBy(daypart_order())
    )


def daily_trip_summary(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance for every pickup date, stray dates included."""
    return (
        enriched.groupBy("pickup_date")
        .agg(
            _count(),
            exact_sum("total_amount").alias("daily_revenue"),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
        .orderBy("pickup_date")
    )


def busiest_days(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The `n` pickup dates with the most trips; ties go to the earlier date.

    Spark plans the ordered limit as a top-k (TakeOrderedAndProject) over the
    per-date aggregate, with no global sort.
    """
    return (
        enriched.groupBy("pickup_date")
        .agg(
            _count(),
            exact_sum("total_amount").alias("daily_revenue"),
            exact_mean("total_amount").alias("avg_fare"),
        )
        .orderBy(F.desc("trip_count"), F.asc("pickup_date"))
        .limit(n)
    )


def speed_by_hour(enriched: DataFrame, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Mean of per-trip speeds and trips per pickup hour, over trips with
    low < speed < high. This is the mean of speeds, not distance over time."""
    return (
        filter_plausible_speed(enriched, low, high)
        .groupBy("pickup_hour")
        .agg(exact_mean("avg_speed_mph").alias("avg_speed"), _count())
        .orderBy("pickup_hour")
    )


def weekday_vs_weekend(enriched: DataFrame) -> DataFrame:
    """Trips, mean fare, distance and duration for weekdays against weekends (totals, not rates)."""
    return (
        enriched.groupBy("day_type")
        .agg(
            _count(),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
            exact_mean("trip_duration_min").alias("avg_duration"),
        )
        .orderBy(F.desc("trip_count"), F.asc("day_type"))
    )


def hourly_demand_by_day_type(enriched: DataFrame) -> DataFrame:
    """Trips per pickup hour for weekdays and weekends, with trips per day and mean fare.

    `days` counts the distinct pickup dates of each day type at any hour. The
    trips are scanned and shuffled once: a per-(day type, hour) aggregate keeps
    the set of dates it saw (bounded by the calendar, not by the data), and a
    window over those at most 48 rows unions the sets per day type.
    """
    hourly = enriched.groupBy("day_type", "pickup_hour").agg(
        _count(),
        exact_mean("total_amount").alias("avg_fare"),
        F.collect_set("pickup_date").alias("dates"),
    )
    per_type = Window.partitionBy("day_type")
    days = F.size(F.array_distinct(F.flatten(F.collect_list("dates").over(per_type)))).cast("long")
    return (
        hourly.withColumn("days", days)
        .select(
            "day_type",
            "pickup_hour",
            "trip_count",
            "avg_fare",
            "days",
            half_up_ratio(F.col("trip_count"), F.col("days"), factor=1, scale=2).alias("trips_per_day"),
        )
        .orderBy("day_type", "pickup_hour")
    )


def zone_demand(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per pickup zone, busiest first.

    Pickup zones are skewed (one airport-side zone can hold a tenth of all trips);
    the partial aggregate collapses each zone inside every task before the
    shuffle, so the hot zone moves one row per task, not its trips.
    """
    return (
        enriched.groupBy("PULocationID")
        .agg(
            _count(),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("total_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
        .orderBy(F.desc("trip_count"), F.asc("PULocationID"))
    )


def approx_fare_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per distance band.

    `percentile_approx` keeps a mergeable quantile sketch per group, built
    partially before the shuffle; with the default accuracy the rank error is at
    most 1/accuracy of the group size.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.groupBy("trip_type")
        .agg(_count(), q.alias("q"))
        .select(
            "trip_type",
            "trip_count",
            F.col("q")[0].alias("fare_p50"),
            F.col("q")[1].alias("fare_p90"),
            F.col("q")[2].alias("fare_p99"),
        )
        .orderBy("trip_type")
    )


def date_range_daily_summary(stored_range: DataFrame) -> DataFrame:
    """Daily trips and revenue over rows already restricted to a date range."""
    return (
        stored_range.groupBy("pickup_date")
        .agg(_count(), exact_sum("total_amount").alias("daily_revenue"))
        .orderBy("pickup_date")
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to `n` rows for inspection; which rows is not specified."""
    return df.limit(n)


def sql_over_trips(spark: SparkSession, enriched: DataFrame, sql: str, name: str = "taxi_trips") -> DataFrame:
    """Register `enriched` as the temporary view `name` (replacing any view of that
    name) and run `sql` against it."""
    enriched.createOrReplaceTempView(name)
    return spark.sql(sql)


# ---------------------------------------------------------------- one-scan summary

SUMMARY_KEYS = ("payment_description", "pickup_date", "pickup_hour", "trip_type", "time_of_day", "day_type", "plausible")
SUMMARY_MEASURES = {"fare": "total_amount", "dist": "trip_distance", "dur": "trip_duration_min", "speed": "avg_speed_mph"}


def report_summary(enriched: DataFrame, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Counts and exact cent sums per (payment label, date, hour, band, part of day,
    day type, plausible speed): everything the seven reports need.

    Its size is bounded by the calendar and the label sets (dates x 24 x 7 x 3 x
    2), not by the number of trips, so one scan of the trips feeds all seven
    reports.
    """
    from meterflow.functions.rounding import to_units

    s = F.col("avg_speed_mph")
    with_flag = enriched.withColumn("plausible", (s > low) & (s < high))
    aggs = [F.count(F.lit(1)).alias("n")]
    for short, col in SUMMARY_MEASURES.items():
        aggs += [F.sum(to_units(col)).alias(f"{short}_units"), F.count(to_units(col)).alias(f"{short}_n")]
    return with_flag.groupBy(*SUMMARY_KEYS).agg(*aggs)


def _from_summary(summary: DataFrame, keys, measures: dict[str, tuple[str, str]], where=None) -> DataFrame:
    """Aggregate the summary to `keys`; measures map an output name to (kind, measure)."""
    from meterflow.functions.rounding import mean_from_units

    src = summary if where is None else summary.where(where)
    sums = [F.sum("n").alias("trip_count")]
    for short in SUMMARY_MEASURES:
        sums += [F.sum(f"{short}_units").alias(f"{short}_units"), F.sum(f"{short}_n").alias(f"{short}_n")]
    grouped = src.groupBy(*keys).agg(*sums)
    cols = [F.col(k) for k in keys] + [F.col("trip_count")]
    for name, (kind, short) in measures.items():
        if kind == "sum":
            cols.append((F.col(f"{short}_units") / 100.0).alias(name))
        else:
            cols.append(mean_from_units(F.col(f"{short}_units"), F.col(f"{short}_n")).alias(name))
    return grouped.select(*cols)


def reports_from_summary(summary: DataFrame, n_days: int = 10) -> dict[str, DataFrame]:
    """The seven reports, equal to running each over the trips, derived from `report_summary`."""
    a1 = _from_summary(summary, ["payment_description"], {
        "total_revenue": ("sum", "fare"), "avg_fare": ("mean", "fare"), "avg_distance": ("mean", "dist")})
    a2 = _from_summary(summary, ["pickup_hour"], {
        "avg_distance": ("mean", "dist"), "avg_fare": ("mean", "fare"), "avg_duration_min": ("mean", "dur")})
    a3 = _from_summary(summary, ["trip_type"], {"avg_fare": ("mean", "fare"), "avg_distance": ("mean", "dist")})
    a4 = _from_summary(summary, ["time_of_day"], {
        "total_revenue": ("sum", "fare"), "avg_fare": ("mean", "fare"), "avg_duration": ("mean", "dur")})
    a5 = _from_summary(summary, ["pickup_date"], {"daily_revenue": ("sum", "fare"), "avg_fare": ("mean", "fare")})
    a6 = _from_summary(summary, ["pickup_hour"], {"avg_speed": ("mean", "speed")}, where=F.col("plausible"))
    a7 = _from_summary(summary, ["day_type"], {
        "avg_fare": ("mean", "fare"), "avg_distance": ("mean", "dist"), "avg_duration": ("mean", "dur")})
    return {
        "revenue_by_payment": a1.orderBy(F.desc("total_revenue"), F.asc_nulls_last("payment_description")),
        "hourly_demand": a2.orderBy("pickup_hour"),
        "trip_type_distribution": share_of_total(a3)
        .select("trip_type", "trip_count", "percentage", "avg_fare", "avg_distance")
        .orderBy(F.desc("trip_count"), F.asc("trip_type")),
        "revenue_by_time_of_day": a4.orderBy(daypart_order()),
        "busiest_days": a5.orderBy(F.desc("trip_count"), F.asc("pickup_date")).limit(n_days),
        "speed_by_hour": a6.select("pickup_hour", "avg_speed", "trip_count").orderBy("pickup_hour"),
        "weekday_vs_weekend": a7.orderBy(F.desc("trip_count"), F.asc("day_type")),
    }


def tip_rate_by_payment(enriched: DataFrame) -> DataFrame:
    """Trips and the mean tip as a share of the fare, per payment type and part of day.

    Only trips with a finite tip and a finite fare above 0 have a share; each weighs the
    same. The mean is null where no trip has one.
    """
    fare, tip = F.col("fare_amount"), F.col("tip_amount")
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    share = F.when(finite(fare) & finite(tip) & (fare > 0), tip / fare)
    return enriched.groupBy("payment_description", "time_of_day").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg(share).alias("avg_tip_share")
    )
