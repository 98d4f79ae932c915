"""Mix sources to target weights by Poisson replication.

A source whose target share of the corpus is r times its present share is to be repeated
r times on average. Each document draws its number of copies from a Poisson distribution
with that mean, by inverting it at a number hashed from the document: so every source meets
its target in expectation, the draw needs no other document, and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import stored

#: Target share of a source without given weights: its size to this power, over their sum.
SMOOTHING = 0.5


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """A count, and the chances that a Poisson variable is at most that count, one more, ...

    Counts before and after have a chance too small for a double to tell from 0 and 1.
    """
    width = 10 * np.sqrt(mean) + 20
    low = max(0, int(mean - width))
    counts = np.arange(low, int(mean + width) + 1)
    logs = counts * np.log(mean) - mean - np.array([lgamma(k + 1) for k in counts]) if mean > 0 else np.where(counts, -np.inf, 0)
    return low, np.minimum(np.cumsum(np.exp(logs)), 1.0).tolist()


def source_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = SMOOTHING) -> DataFrame:
    """The mean number of copies of each source: (source, rate, low, steps).

    Shares are of characters. `weights` has (source, weight), any scale; a source that it
    lacks or gives no positive weight gets rate 0. Without it large sources are damped: the
    weight is the source's size to the power `smoothing`. The mix is as large as the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    sizes = sizes.select("source", "size", F.when(F.col("size") > 0, F.greatest("weight", F.lit(0.0))).alias("weight"))
    sizes = stored(sizes, "source-sizes")
    total, weight = sizes.agg(F.sum("size"), F.sum("weight")).first()

    def steps(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rate = (part["weight"] / (weight or 1) * (total or 0) / part["size"].clip(lower=1)).fillna(0.0)
            lows = [poisson_steps(r) for r in rate]
            yield pd.DataFrame({"source": part["source"], "rate": rate, "low": [x[0] for x in lows], "steps": [x[1] for x in lows]})

    return stored(sizes.mapInPandas(steps, "source string, rate double, low int, steps array<double>"), "source-rates")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = SMOOTHING, seed: int = 0) -> DataFrame:
    """Every document as often as its source's rate tells, in an order shuffled globally.

    Adds `rate`, the mean number of copies, and `copy`, from 1 up; they replace columns of
    these names. A null source is a source of its own. Rows of one doc_id and text draw the
    same number of copies. Sources that hold no characters are left out.
    """
    docs = docs.drop("rate", "copy")
    # The table of rates has a row for each source; Spark broadcasts it if its files are small.
    rates = source_rates(docs, weights, smoothing).withColumnRenamed("source", "_source")
    draw = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    drawn = docs.withColumn("_draw", draw).join(rates, docs["source"].eqNullSafe(rates["_source"]))
    # The steps below the draw are those before it in order. A lambda over both sides of the
    # join would say the same, but the optimizer may move it to a side that lacks the draw.
    below = F.array_position(F.sort_array(F.array_append("steps", F.col("_draw"))), F.col("_draw")) - 1
    count = F.col("low") + below
    copies = drawn.withColumn("_count", count.cast("int")).where("_count > 0")
    order = F.xxhash64("doc_id", "copy", F.xxhash64("text"), F.lit(seed + 1))
    return (
        copies.select(*docs.columns, "rate", F.explode(F.sequence(F.lit(1), "_count")).alias("copy"))
        .withColumn("_order", order)
        .repartition("_order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )
