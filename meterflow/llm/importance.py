"""Draw the documents that are most like a target corpus, by importance resampling.

Features are runs of words, hashed into buckets. A bucket's gain is the logarithm of how much
more of the target's features than of the corpus's fall into it; a document's weight is the mean
gain of its features. Random noise of the Gumbel distribution is added to the weights, so taking
the best documents is drawing in proportion to their weights, without replacement.

To count the corpus, texts are cut at line breaks. Lines that occur many times, within a text
or across texts, are counted once and their features multiplied; runs of words that cross a line
break are counted on their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.texts import stored
from meterflow.llm.words import Words, byte_set, slices, words_of

MAX_RUN = 1
BUCKETS = 10_000
#: Words that a document has at least to be drawn.
LEAST_WORDS = 20
#: Percentage of these documents that is drawn.
DRAWN = 10
SEED = 2024

_BLANK = byte_set(range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80))
_LINE_END = byte_set(b"\n")


def _features(words: Words, length: int, starts: np.ndarray, buckets: int) -> np.ndarray:
    """The buckets of the runs of `length` words from `starts` on."""
    runs = words.joined(starts, length).dictionary_encode() if length > 1 else None
    names, ids = (words.distinct, words.ids[starts]) if runs is None else (runs.dictionary, runs.indices.to_numpy())
    codes = np.array([zlib.crc32(name) % buckets for name in names.cast(pa.large_binary()).to_pylist()], np.int64)
    return codes[ids] if len(ids) else np.zeros(0, np.int64)


def _bucket_counts(rows: DataFrame, longest: int, buckets: int, crossing: bool) -> DataFrame:
    """(bucket, n): the features in `text`, each row counted `times`. With `crossing`, only runs
    of words that cross a line break."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            words = words_of(part.column("text"), _BLANK, _LINE_END if crossing else None)
            times = part.column("times").to_numpy()
            for length in range(1, longest + 1):
                starts = np.arange(len(words.ids) - length + 1)
                starts = starts[words.row[starts] == words.row[starts + length - 1]]
                if crossing:
                    starts = starts[words.piece[starts] != words.piece[starts + length - 1]]
                found, at = np.unique(_features(words, length, starts, buckets), return_inverse=True)
                sums = np.zeros(len(found), np.int64)
                np.add.at(sums, at, times[words.row[starts]])
                total[found] += sums
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["bucket", "n"])

    return rows.select("text", F.col("times").cast("bigint")).mapInArrow(count, "bucket bigint, n bigint")


def feature_counts(docs: DataFrame, longest: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    counts = _bucket_counts(lines, longest, buckets, crossing=False)
    if longest > 1:
        counts = counts.union(_bucket_counts(docs.select("text", F.lit(1).alias("times")), longest, buckets, crossing=True))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # at most `buckets` rows
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths, rounded down."""
    size = len(corpus)
    whole, aim = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array(
        [math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * aim))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int = MAX_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of a document's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column("text"), _BLANK)
            number, total = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for length in range(1, longest + 1):
                starts = words.runs(length)
                np.add.at(number, words.row[starts], 1)
                np.add.at(total, words.row[starts], gains[_features(words, length, starts, len(gains))])
            count = np.bincount(words.row, minlength=part.num_rows)
            weight = total // np.maximum(number, 1)
            columns = [part.column("doc_id"), *(pa.array(c) for c in (count, number, weight))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(weigh, schema)


def ranked(rows: DataFrame, *order: F.Column) -> DataFrame:
    """`rows` with their `rank` in `order`, from 1. They are sorted in parts of about equal size;
    only the sizes of the parts come together in one task."""
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # the part in the upper bits, the row in the lower 33
    placed = stored(parts.withColumn("_place", place), "ranked")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")  # one row for each part
        .select(*rows.columns, (F.col("_before") + row + 1).alias("rank"))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = MAX_RUN,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    drawn: int = DRAWN,
    seed: int = SEED,
) -> DataFrame:
    """Weigh all documents by likeness to the texts of `target` and draw `drawn` percent of them.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z. Features are all runs
    of up to `longest` words of a text. Returns for each row doc_id, n_features, weight (0 without
    features), score (weight and noise, in thousandths) and `rank` among the drawn ones, null for
    the others. Only documents with `least_words` words can be drawn; ties go to the smaller id.
    The noise depends on `seed` and doc_id alone, so the same input gives the same draw. A null id
    draws like an empty one and comes first in ties; repeated rows are drawn each on their own.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = stored(with_weights(docs, gains, longest).withColumn("score", F.col("weight") + noise), "weights")
    fit = F.col("n_words") >= least_words
    size = drawn * scored.where(fit).count() // 100
    best = ranked(scored.where(fit), F.desc("score"), F.asc("doc_id"))
    last = F.when(F.col("rank") <= size, F.col("rank"))
    return (
        best.withColumn("rank", last)
        .union(scored.where(~fit).withColumn("rank", F.lit(None).cast("bigint")))
        .select("doc_id", "n_features", "weight", "score", "rank")
    )
