"""Report series for charts: the data shaping charts need, as Spark plans.

Each chart takes a saved report result and turns it into long-form rows
(chart, key, measure, value, label) that any plotting tool can draw directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import RUSH_PERIODS
from meterflow.operators.reports import share_of_total

SERIES_SCHEMA = "chart int, key string, measure string, value double, label string"


def trip_type_share(distribution: DataFrame) -> DataFrame:
    """Share of trips per distance band to one decimal, in the input's order."""
    shared = share_of_total(distribution.select("trip_type", "trip_count"), name="share", scale=1)
    return shared.orderBy(F.desc("trip_count"), F.asc("trip_type"))


def rush_period_column(hour: str = "pickup_hour") -> Column:
    h = F.col(hour)
    expr = None
    for name, start, end in RUSH_PERIODS:
        cond = (h >= start) & (h < end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rush_hour_speed(speed_by_hour: DataFrame) -> DataFrame:
    """Hourly speeds tagged Morning Rush ([7, 10)) or Evening Rush ([16, 19)), null elsewhere."""
    return speed_by_hour.withColumn("rush_period", rush_period_column()).orderBy("pickup_hour")


def dollars_whole(c: Column) -> Column:
    """'$' and whole dollars (half up) with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(F.round(c, 0), 0))


def dollars_cents(c: Column) -> Column:
    """'$' and two decimals (half up), no separators."""
    return F.format_string("$%.2f", F.round(c, 2))


def one_decimal(c: Column, separators: bool = True) -> Column:
    """One decimal (half up), with or without thousands separators."""
    r = F.round(c, 1)
    return F.format_number(r, 1) if separators else F.format_string("%.1f", r)


def report_series(
    df: DataFrame,
    chart: int,
    key: str,
    measures: list[str],
    label=None,
) -> DataFrame:
    """Long-form rows (chart, key, measure, value, label) from a wide result.

    `label` is None, a function of the value column, or a column name whose text
    is the label. The key is cast to text; a null key stays null.
    """
    long = df.select(
        F.col(key).cast("string").alias("key"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(m).cast("double").alias("value"),
                        (
                            F.col(label).cast("string") if isinstance(label, str)
                            else label(F.col(m)) if label is not None
                            else F.lit(None).cast("string")
                        ).alias("label"),
                    )
                    for m in measures
                ]
            )
        ).alias("s"),
    )
    return long.select(F.lit(chart).alias("chart"), "key", "s.measure", "s.value", "s.label")


def report_chart_series(
    revenue_by_payment: DataFrame,
    hourly_demand: DataFrame,
    trip_type_share_df: DataFrame,
    revenue_by_time_of_day: DataFrame,
    rush_hour_speed_df: DataFrame,
    weekday_vs_weekend: DataFrame,
) -> DataFrame:
    """Series for the seven report charts, from the saved report results."""
    parts = [
        report_series(revenue_by_payment, 1, "payment_description", ["total_revenue"], dollars_whole),
        report_series(hourly_demand, 2, "pickup_hour", ["trip_count", "avg_fare"]),
        report_series(trip_type_share_df, 3, "trip_type", ["share"]),
        report_series(revenue_by_time_of_day, 4, "time_of_day", ["trip_count", "total_revenue"]),
        report_series(rush_hour_speed_df, 5, "pickup_hour", ["avg_speed"], "rush_period"),
        report_series(revenue_by_payment, 6, "payment_description", ["avg_fare"], dollars_cents),
        report_series(
            weekday_vs_weekend, 7, "day_type", ["trip_count", "avg_fare", "avg_distance", "avg_duration"], one_decimal
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_profile_series(profile: DataFrame) -> DataFrame:
    """Series for the segment chart: six measures per cluster, labelled to one decimal."""
    measures = ["avg_distance_mi", "avg_duration_min", "avg_fare", "avg_fare_per_mi", "avg_speed_mph", "avg_passengers"]
    return report_series(profile, 8, "cluster", measures, lambda c: one_decimal(c, separators=False))
