"""Removing repeated trip records.

Both operators are hash aggregations with partial aggregation before the
shuffle, so a group of copies collapses inside each task first: even if one
record were repeated across a third of all rows, only one row per task would
cross the network for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once. Rows are equal when every column is equal, a null
    matching a null; rows differing in any column, even only in case or padding,
    are both kept."""
    return df.distinct()


def first_landed(feed: DataFrame, key_columns: list[str], order=("received_at", "feed_file")) -> DataFrame:
    """One row per distinct trip key: the copy that landed first by `order`.

    Columns other than the key and the order columns must be functions of the key
    (as the typed trip fields are), so the minimum over a struct ordered by
    `order` picks a whole, consistent row.
    """
    rest = [c for c in feed.columns if c not in key_columns and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("first")
    grouped = feed.groupBy(*key_columns).agg(first)
    return grouped.select(*key_columns, *[F.col(f"first.{c}").alias(c) for c in (*order, *rest)]).select(*feed.columns)
