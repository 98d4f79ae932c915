"""Lookup joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join `df` to a dimension keyed by `key`, adding its other columns.

    Every row of `df` is kept exactly once: the dimension is first reduced to one
    row per key (the smallest value of each attribute when a key repeats), and an
    unmatched or null key gives null attributes. The columns of `df` keep their
    order, attributes follow. Spark broadcasts a dimension of a few megabytes; for a
    larger one it splits keys that hold many rows while it runs.
    """
    attrs = [c for c in dim.columns if c != key]
    one_per_key = dim.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(a).alias(a) for a in attrs])
    joined = df.join(one_per_key, on=key, how="left")
    return joined.select(*[F.col(c) for c in df.columns], *[F.col(a) for a in attrs])
