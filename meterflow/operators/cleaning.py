"""Validation and cleaning of raw trip records.

Each cleaning rule is one boolean Column that is true when a row fails it. The
same expressions drive the filter, the per-rule report and the quarantine tag,
so the three can never disagree, and each is a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import FILL_DEFAULTS, RULE_ORDER, CleaningRules
from meterflow.functions.timecols import session_is_utc, to_instant
from meterflow.functions.rounding import half_up_ratio

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_fractional(df, name) else c.isNull()


def _outside(df: DataFrame, name: str, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    c = F.col(name)
    inside = (c > lo) & (c <= hi)
    if _is_fractional(df, name):
        inside = inside & ~F.isnan(c)
    return ~F.coalesce(inside, F.lit(False))


def parse_timestamps(
    df: DataFrame, mapping: dict[str, str] | None = None
) -> DataFrame:
    """Add `pickup_datetime` and `dropoff_datetime` beside the raw meter times.

    Each is the instant showing the raw wall-clock time in UTC, whatever the
    session time zone. Zoneless timestamps, instants and text are accepted; text
    that is not a valid date-time gives null rather than an error.
    """
    mapping = mapping or {PICKUP: "tpep_pickup_datetime", DROPOFF: "tpep_dropoff_datetime"}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    utc = session_is_utc(df.sparkSession)
    return df.withColumns({out: to_instant(src, types[src], utc) for out, src in mapping.items()})


def _with_times(df: DataFrame, rules: CleaningRules) -> DataFrame:
    if PICKUP in df.columns and DROPOFF in df.columns:
        return df
    return parse_timestamps(df, {PICKUP: rules.pickup, DROPOFF: rules.dropoff})


def rule_failures(df: DataFrame, rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """For each cleaning rule, a never-null Column that is true when the row fails it.

    `df` must already carry the parsed `pickup_datetime` and `dropoff_datetime`;
    a raw time that is null or unreadable fails `required_fields`.
    """
    # A typed raw time converts to its instant without changing nulls or order, so
    # the rules read it directly; text times are judged after parsing.
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    typed = types.get(rules.pickup) == types.get(rules.dropoff) and types.get(rules.pickup) in ("timestamp", "timestamp_ntz")
    start, end = (rules.pickup, rules.dropoff) if typed else (PICKUP, DROPOFF)
    parsed = {rules.pickup: start, rules.dropoff: end}
    required = F.lit(False)
    for name in rules.required:
        required = required | (F.col(parsed[name]).isNull() if name in parsed else _missing(df, name))
    return {
        "required_fields": required,
        "distance_range": _outside(df, "trip_distance", rules.distance),
        "amount_range": _outside(df, "total_amount", rules.amount),
        "passenger_range": _outside(df, "passenger_count", rules.passengers),
        "time_order": ~F.coalesce(F.col(start) < F.col(end), F.lit(False)),
    }


def _any(conds) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def first_failed_rule(failures: dict[str, Column]) -> Column:
    """Name of the first failed rule in reporting order, null when none fails."""
    expr = None
    for name in RULE_ORDER:
        expr = F.when(failures[name], F.lit(name)) if expr is None else expr.when(failures[name], F.lit(name))
    return expr


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = CleaningRules().required) -> DataFrame:
    """Rows whose required fields are all present; NaN counts as missing."""
    return df.where(~_any(_missing(df, c) for c in required))


def filter_ranges(df: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows whose distance, amount and passenger count lie in the plausible ranges
    (lower bounds exclusive, upper inclusive); a null or NaN in any is dropped."""
    return df.where(
        ~(
            _outside(df, "trip_distance", rules.distance)
            | _outside(df, "total_amount", rules.amount)
            | _outside(df, "passenger_count", rules.passengers)
        )
    )


def filter_time_order(df: DataFrame, start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> DataFrame:
    """Rows whose start time is strictly before the end time (nulls dropped)."""
    return df.where(F.coalesce(F.col(start) < F.col(end), F.lit(False)))


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace null (and NaN) values of optional fields with defaults.

    Names match the DataFrame's columns without regard to case; defaults for
    absent columns are skipped. Values that are present are kept exactly.
    """
    defaults = FILL_DEFAULTS if defaults is None else defaults
    by_lower = {c.lower(): c for c in df.columns}
    updates = {}
    for key, value in defaults.items():
        name = by_lower.get(key.lower())
        if name is None:
            continue
        dtype = df.schema[name].dataType
        missing = _missing(df, name)
        updates[name] = F.when(missing, F.lit(value).cast(dtype)).otherwise(F.col(name))
    return df.withColumns(updates) if updates else df


def clean_trips(raw: DataFrame, rules: CleaningRules = CleaningRules(), defaults: dict | None = None) -> DataFrame:
    """Validated trips: all raw columns plus parsed times, with defaults filled.

    A row is kept when its required fields are present, distance, amount and
    passengers are in range and pickup is strictly before drop-off. Times are
    parsed first, so text times that cannot be read are dropped as missing.
    Nothing else changes: no trimming, no de-duplication, no date bound.
    """
    df = _with_times(raw, rules)
    failures = rule_failures(df, rules)
    return fill_defaults(df.where(~_any(failures.values())), defaults)


def cleaning_report(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """One row: raw, kept and removed counts and the percent removed (1 decimal,
    half up; null for empty input). A single pass over the raw rows."""
    df = _with_times(raw, rules)
    bad = _any(rule_failures(df, rules).values())
    counts = df.agg(F.count(F.lit(1)).alias("raw_count"), F.count_if(~bad).alias("clean_count"))
    return counts.select(
        "raw_count",
        "clean_count",
        (F.col("raw_count") - F.col("clean_count")).alias("removed_count"),
        half_up_ratio(F.col("raw_count") - F.col("clean_count"), "raw_count", factor=100, scale=1).alias("removed_pct"),
    )


def report_from_counts(spark, raw_count: int, clean_count: int) -> DataFrame:
    """The cleaning report for known raw and kept row counts (for example the
    counts of the raw files and of the stored result, which Parquet answers from
    file footers without reading rows)."""
    counts = spark.createDataFrame([(raw_count, clean_count)], "raw_count bigint, clean_count bigint")
    return counts.select(
        "raw_count",
        "clean_count",
        (F.col("raw_count") - F.col("clean_count")).alias("removed_count"),
        half_up_ratio(F.col("raw_count") - F.col("clean_count"), "raw_count", factor=100, scale=1).alias("removed_pct"),
    )


def validation_report(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Five rows (rule, failed_count): how many raw rows fail each rule; a row may
    fail several. One aggregate pass, then an unpivot of its single row."""
    df = _with_times(raw, rules)
    failures = rule_failures(df, rules)
    wide = df.agg(*[F.count_if(failures[name]).alias(name) for name in RULE_ORDER])
    return wide.unpivot([], list(RULE_ORDER), "rule", "failed_count")


def quarantine_rejected(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows that cleaning rejects, unchanged, tagged with the first rule they fail."""
    df = _with_times(raw, rules)
    failures = rule_failures(df, rules)
    tagged = df.withColumn("reject_reason", first_failed_rule(failures))
    return tagged.where(F.col("reject_reason").isNotNull()).select(*raw.columns, "reject_reason")
