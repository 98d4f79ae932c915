"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import stored


def _point_to_least(keyed: DataFrame) -> DataFrame:
    """For rows (node, other): every `other` and the least id next to `node`, itself included."""
    least = keyed.groupBy("node").agg(F.min("other").alias("low"))
    return keyed.join(least, "node").select("node", "other", F.least("node", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node, as (node, component), from edges (a, b).

    Large-star and small-star steps alternate until no edge changes; each round is written
    to the shared folder. Nodes are longs. Loops, repeated edges and edges with a null are
    ignored; a node without any other edge is not in the result. No step collects a
    node's neighbours in one place: minima are pre-aggregated and hot nodes are split.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "edges",
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component"))
        before = state
        both = now.union(now.select("other", "node"))
        large = _point_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _point_to_least(large.distinct())
        now = stored(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where("node <> other")
            .distinct(),
            "edges",
            now,
        )
