"""Derived trip features: calendar parts, duration, price and speed measures,
distance and time-of-day bands, and the payment label.

All derivations are built-in Spark expressions; the enrichment is a single
map-only stage plus a broadcast lookup, so it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import DAYPARTS, Bands
from meterflow.functions.rounding import round_half_up
from meterflow.functions.timecols import instant_date, instant_hour, instant_minute
from meterflow.operators.joins import lookup_join

SUMMARY_COLUMNS = (
    "pickup_datetime",
    "trip_distance",
    "total_amount",
    "trip_duration_min",
    "fare_per_mile",
    "avg_speed_mph",
    "trip_type",
    "time_of_day",
    "day_type",
    "payment_description",
)


def calendar_columns(ts: str = "pickup_datetime", prefix: str = "pickup") -> dict[str, Column]:
    """Date, year, month, day, hour, minute and weekday (1 = Sunday) of the UTC
    wall clock of instant column `ts`."""
    date = instant_date(ts)
    return {
        f"{prefix}_date": date,
        f"{prefix}_year": F.year(date),
        f"{prefix}_month": F.month(date),
        f"{prefix}_day": F.dayofmonth(date),
        f"{prefix}_hour": instant_hour(ts),
        f"{prefix}_minute": instant_minute(ts),
        f"{prefix}_weekday": F.dayofweek(date),
    }


def calendar_parts(df: DataFrame, ts: str = "pickup_datetime", prefix: str = "pickup") -> DataFrame:
    """Add the calendar parts of `ts`; they never depend on the session time zone."""
    return df.withColumns(calendar_columns(ts, prefix))


def duration_column(start: str = "pickup_datetime", end: str = "dropoff_datetime") -> Column:
    """Minutes between whole epoch seconds of the two instants, rounded half up to 2 decimals."""
    return round_half_up((F.unix_seconds(F.col(end)) - F.unix_seconds(F.col(start))) / 60.0, 2)


def trip_duration(df: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime") -> DataFrame:
    """Add `trip_duration_min`; each end is truncated to the second before subtracting."""
    return df.withColumn("trip_duration_min", duration_column(start, end))


def fare_per_mile_column(bands: Bands = Bands()) -> Column:
    d = F.col("trip_distance")
    return F.when(d > bands.fare_per_mile_min_distance, round_half_up(F.col("total_amount") / d, 2)).otherwise(0.0)


def fare_per_mile(df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add `fare_per_mile`: amount over distance (2 decimals) beyond a tenth of a
    mile, otherwise the 0.0 sentinel (never null)."""
    return df.withColumn("fare_per_mile", fare_per_mile_column(bands))


def speed_column() -> Column:
    dur = F.col("trip_duration_min")
    return F.when(dur > 0, round_half_up(F.col("trip_distance") / (dur / 60.0), 2)).otherwise(0.0)


def average_speed(df: DataFrame) -> DataFrame:
    """Add `avg_speed_mph` from the already rounded duration (added when absent);
    0.0 when the duration is not positive."""
    if "trip_duration_min" not in df.columns:
        df = trip_duration(df)
    return df.withColumn("avg_speed_mph", speed_column())


def distance_band_column(bands: Bands = Bands()) -> Column:
    d = F.col("trip_distance")
    return (
        F.when(d <= bands.short_max_miles, "Short")
        .when(d <= bands.medium_max_miles, "Medium")
        .otherwise("Long")
    )


def distance_band(df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add `trip_type`: Short up to 2 miles, Medium up to 10, otherwise Long (upper edges inclusive)."""
    return df.withColumn("trip_type", distance_band_column(bands))


def daypart_column(bands: Bands = Bands()) -> Column:
    h = F.col("pickup_hour")
    morning, afternoon, evening = DAYPARTS[0], DAYPARTS[1], DAYPARTS[2]
    return (
        F.when((h >= bands.morning_start) & (h < bands.afternoon_start), morning)
        .when((h >= bands.afternoon_start) & (h < bands.evening_start), afternoon)
        .when((h >= bands.evening_start) & (h < bands.night_start), evening)
        .otherwise(DAYPARTS[3])
    )


def daypart(df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add `time_of_day` from the pickup hour (added when absent)."""
    if "pickup_hour" not in df.columns:
        df = df.withColumn("pickup_hour", calendar_columns()["pickup_hour"])
    return df.withColumn("time_of_day", daypart_column(bands))


def day_type_column(bands: Bands = Bands()) -> Column:
    return F.when(F.col("pickup_weekday").isin(list(bands.weekend_days)), "Weekend").otherwise("Weekday")


def day_type(df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add `day_type`: Weekend on Sunday and Saturday, otherwise Weekday (no holidays)."""
    if "pickup_weekday" not in df.columns:
        df = df.withColumn("pickup_weekday", calendar_columns()["pickup_weekday"])
    return df.withColumn("day_type", day_type_column(bands))


def payment_label_lookup(df: DataFrame, payments: DataFrame, key: str = "payment_type") -> DataFrame:
    """Add `payment_description`; unknown and null codes keep their row with a null label."""
    return lookup_join(df, payments.select(key, "payment_description"), key)


def enrich_trips(clean: DataFrame, payments: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Clean trips plus calendar parts, duration, fare per mile, speed, the three
    bands and the payment label. The row count is unchanged."""
    df = clean.withColumns(calendar_columns())
    df = df.withColumns({"trip_duration_min": duration_column(), "fare_per_mile": fare_per_mile_column(bands)})
    df = df.withColumns(
        {
            "avg_speed_mph": speed_column(),
            "trip_type": distance_band_column(bands),
            "time_of_day": daypart_column(bands),
            "day_type": day_type_column(bands),
        }
    )
    return payment_label_lookup(df, payments)


def trip_summary(enriched: DataFrame) -> DataFrame:
    """The ten columns analysts look at first."""
    return enriched.select(*SUMMARY_COLUMNS)


def filter_plausible_speed(enriched: DataFrame, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Enriched trips with low < avg_speed_mph < high (both ends open)."""
    s = F.col("avg_speed_mph")
    return enriched.where((s > low) & (s < high))
