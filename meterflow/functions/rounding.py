"""Exact decimal arithmetic on money-like doubles.

Summing doubles gives results that depend on partitioning and summation order.
Money, distances and rounded durations carry a fixed number of decimals, so we
scale them to whole units (cents for scale 2) held in a long, sum those exactly
and round quotients half up in integer arithmetic. The result is the same on one
core or a thousand executors, and it matches the decimal definition of a mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half up at `scale` decimals of the value's shortest decimal form.

    Spark's ``round`` on a double rounds the shortest decimal representation with
    HALF_UP, so 1.005 becomes 1.01 (not 1.0 as binary rounding would give).
    """
    return F.round(_col(c), scale)


def to_units(c: Column | str, scale: int = 2) -> Column:
    """The value as a whole number of 10^-scale units (cents for scale 2); null for null or NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), F.round(c * (10**scale)).cast("long"))


def _half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, exactly, for den > 0."""
    q = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -q).otherwise(q))


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact sum of a `scale`-decimal column, as a double."""
    return F.sum(to_units(c, scale)) / float(10**scale)


def mean_from_units(total_units: Column, n: Column, scale: int = 2, out_scale: int | None = None) -> Column:
    """Mean of values given as a sum of 10^-scale units over n values, rounded half up
    to `out_scale` decimals (default `scale`), as a double; null when n is 0."""
    out_scale = scale if out_scale is None else out_scale
    if out_scale >= scale:
        num, den = total_units * (10 ** (out_scale - scale)), n
    else:
        num, den = total_units, n * (10 ** (scale - out_scale))
    return _half_up_div(num, den) / float(10**out_scale)


def exact_mean(c: Column | str, scale: int = 2, out_scale: int | None = None) -> Column:
    """Aggregate: exact mean of a `scale`-decimal column, rounded half up to `out_scale`
    decimals (default `scale`). Nulls are ignored, as in ``avg``; null for no values."""
    units = to_units(c, scale)
    return mean_from_units(F.sum(units), F.count(units), scale, out_scale)


def half_up_ratio(num: Column | str, den: Column | str, factor: int = 1, scale: int = 2) -> Column:
    """num * factor / den rounded half up to `scale` decimals, exactly, for whole-number
    inputs such as counts; null when den is 0 or null."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return _half_up_div(num * (factor * 10**scale), den) / float(10**scale)
