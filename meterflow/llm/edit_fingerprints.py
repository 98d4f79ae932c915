"""Document fingerprints that keep edit distance: a randomised edit embedding.

All texts take the same random walk: at each step the walker notes a value for the
character it stands on and, by a coin that depends on the step and the character, moves
on or stays. After an insertion or deletion the walks of two texts soon fall into step
again, so few edits mean few steps that differ (Chakraborty, Goldenberg and Koucky, 2016).
The noted values are summed into `BITS` places and only their signs are kept; the share
of equal bits then tells the share of equal steps. Samples of the bits form bands, which
near texts tend to share. `near_texts` searches a corpus for texts that agree in sampled
bits, and the whole fingerprints verify what these propose.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.texts import stored, utf8

BITS = 256
WORDS = BITS // 64
BANDS, BAND_BITS = 16, 12
#: Texts whose fingerprints differ in at most so many bits are near.
MOST_UNEQUAL = 8
#: Fingerprints with equal sampled bits that one task compares with the others at a time.
_TOGETHER = 1000
#: Steps after which the table of random values begins again.
PERIOD = 8192
#: A shorter text is walked through several times, so that each bit rests on many steps.
LEAST_CHARS = 1024
_RANDOM = np.random.default_rng(20160619)
_VALUES = _RANDOM.integers(-127, 128, (PERIOD, 256)).astype(np.int8)
_VALUES[:, 0] = 0  # the end of a text: nothing to note, and even, so no move
_BANDS = [_RANDOM.choice(BITS, BAND_BITS, replace=False) for _ in range(BANDS)]


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte from 1 to 255 for each character of UTF-8 texts, and the texts' offsets."""
    after = np.append(data[1:], [0, 0]).astype(np.uint8)
    follows = (data & 0xC0) == 0x80
    mixed = data ^ np.where(data >= 0xC0, after[: len(data)] * np.uint8(37), 0).astype(np.uint8)
    mixed ^= np.where(data >= 0xE0, after[1 : len(data) + 1] * np.uint8(101), 0).astype(np.uint8)
    sizes, full = np.zeros(len(offsets), np.int64), np.flatnonzero(np.diff(offsets))
    if len(full):
        sizes[full + 1] = np.add.reduceat(~follows, offsets[full], dtype=np.int64)
    return np.maximum(mixed[~follows], 1), np.cumsum(sizes)


def _lap(line: np.ndarray, at: np.ndarray, sums: np.ndarray, step: int) -> None:
    """Walk once from each place in `at` to the next zero, from a given step on.

    All walkers take a step together. Those that begin in the longest texts come first, so
    that the ones still under way are, but for a few, the first ones.
    """
    going = len(at)
    while going:
        here, now = at[:going], sums[:, :going]
        for _ in range(64):
            value = _VALUES[step % PERIOD].take(line.take(here))
            now[step % BITS] += value
            here += value & 1
            step += 1
        under_way = np.flatnonzero(line.take(here))
        going = int(under_way[-1]) + 1 if len(under_way) else 0


def walk(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The fingerprint of each text, as `WORDS` longs; that of an empty or null text is 0."""
    codes, offsets = _characters(*utf8(column))
    sizes = np.diff(offsets)
    line = np.insert(codes, offsets[1:], 0)  # a zero after each text
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    starts = offsets[order] + order
    sums = np.zeros((BITS, len(order)), np.int32)
    # A text of n characters takes part in LEAST_CHARS / n laps, but one at least.
    laps = np.maximum(-(-LEAST_CHARS // np.maximum(sizes[order], 1)), 1)
    for lap in range(laps.max(initial=0)):
        first = np.searchsorted(laps, lap, "right")
        _lap(line, starts[first:].copy(), sums[:, first:], lap * (BITS + 1))
    out = np.zeros((len(sizes), WORDS), np.int64)
    if len(order):
        out[order] = np.ascontiguousarray(np.packbits((sums > 0).T, axis=1, bitorder="little")).view(np.int64)
    return out


def _bit_lists(prints: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(prints) + 1, dtype=np.int32) * WORDS, pa.array(prints.ravel()))


def add_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """For each (column, name) of `texts`, replace the text column by its fingerprint `name`."""
    kept = [c for c in df.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # All columns walk at once: a step costs little more for more texts.
            every = walk(pa.chunked_array([batch.column(c) for c in texts]))
            found = [_bit_lists(x) for x in np.split(every, len(texts))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], names=[*kept, *texts.values()])

    schema = df.select(*kept, *[F.array(F.lit(0).cast("long")).alias(n) for n in texts.values()]).schema
    for field in schema.fields:
        field.nullable = True
    return df.mapInArrow(run, schema)


def as_text(bits: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(bits[i]), 16, "0") for i in range(WORDS)]))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of equal steps of two fingerprints, 0 to 1; 1 for equal ones."""
    unequal = sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(WORDS))
    return F.greatest(F.lit(0.0), F.cos(unequal * F.lit(np.pi / BITS)))


def shared_bands(a: Column, b: Column) -> Column:
    """In how many of the `BANDS` samples of `BAND_BITS` bits two fingerprints agree."""
    masks = np.zeros((BANDS, WORDS), np.uint64)
    for band, chosen in enumerate(_BANDS):
        for bit in chosen.tolist():
            masks[band, bit // 64] |= np.uint64(1 << bit % 64)
    same = []
    for mask in masks.view(np.int64).tolist():
        unequal = [a[i].bitwiseXOR(b[i]).bitwiseAND(F.lit(m)) for i, m in enumerate(mask)]
        same.append((sum(F.bit_count(x) for x in unequal) == 0).cast("int"))
    return sum(same[1:], same[0])


def _sampled_bits(bits: Column, most_unequal: int) -> Column:
    """Hashes of samples of the bits, of which near fingerprints share one at least.

    The bits are dealt into `most_unequal` + 2 parts. So many unequal bits leave two parts
    equal, whichever they are in; each two parts are a sample.
    """
    parts = np.array_split(np.random.default_rng(BITS).permutation(BITS), most_unequal + 2)
    samples = []
    for band, pair in enumerate(combinations(parts, 2)):
        chosen = np.isin(np.arange(BITS), np.concatenate(pair))
        masks = np.packbits(chosen, bitorder="little").view(np.int64).tolist()
        samples.append(F.xxhash64(F.lit(band), *[bits[i].bitwiseAND(F.lit(m)) for i, m in enumerate(masks)]))
    return F.array(*samples)


def near_texts(docs: DataFrame, most_unequal: int = MOST_UNEQUAL) -> DataFrame:
    """Links (doc_id, near_id, likeness) between documents with near fingerprints.

    Of documents with equal fingerprints the one with the least doc_id stands for all, and the
    others are linked to it. Among those that stand for themselves or others, every two whose
    fingerprints differ in at most `most_unequal` bits are linked, the greater id first; none
    is missed. Rows without a doc_id are left out, as no link could name them.
    """
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    prints = stored(add_fingerprints(named, {"text": "bits"}), "edit-fingerprints")
    least = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("near_id")), "distinct-fingerprints")
    keyed = least.select("near_id", "bits", F.explode(_sampled_bits(F.col("bits"), most_unequal)).alias("key"))
    # Where many agree in a sample, several tasks share them: each takes a part of one side.
    hot = keyed.groupBy("key").agg(F.ceil(F.count("*") / _TOGETHER).cast("int").alias("tasks")).where("tasks > 1")
    spread = keyed.join(F.broadcast(hot), "key", "left").withColumn("tasks", F.coalesce("tasks", F.lit(1)))
    one = spread.select("key", F.expr("pmod(xxhash64(bits), tasks)").cast("int").alias("task"), F.col("near_id").alias("doc_id"), F.col("bits").alias("own"))
    other = spread.select("key", F.explode(F.expr("sequence(0, tasks - 1)")).alias("task"), "near_id", "bits")
    unequal = sum(F.bit_count(F.col("own")[i].bitwiseXOR(F.col("bits")[i])) for i in range(WORDS))
    near = (
        one.join(other, ["key", "task"])
        .where((F.col("doc_id") > F.col("near_id")) & (unequal <= most_unequal))
        .select("doc_id", "near_id", likeness(F.col("own"), F.col("bits")).alias("likeness"))
    )
    same = prints.join(least, "bits").where("doc_id <> near_id").select("doc_id", "near_id", F.lit(1.0).alias("likeness"))
    return near.union(same).distinct()


def with_next_text(docs: DataFrame, ranges: int | None = None) -> tuple[DataFrame, Window]:
    """(doc_id, text, next_text) in order of doc_id, the first text following the last.

    Returns them with the window that has the same order, and the columns it needs. Ids
    are cut into ranges at ids that occur; the first document of a range is also put,
    marked by `own` = false, at the end of the range before. So no task sees all rows.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A null id comes first. Rows of one id are in the order of their texts.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    cuts = [i / ranges for i in range(ranges)]
    found = rows.agg(F.min("key"), F.percentile_approx("key", cuts, 20 * ranges)).first()
    bounds = np.unique([found[0] or 0, *(found[1] or [])]).astype(np.int64)

    @F.pandas_udf("struct<at: int, first: boolean>")
    def place(key: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(bounds, key.to_numpy(), "right") - 1
        return pd.DataFrame({"at": at.astype(np.int32), "first": bounds[at] == key})

    last = len(bounds) - 1
    here = F.struct(F.col("place.at").alias("part"), F.lit(True).alias("own"), F.lit(0).alias("turn"))
    before = F.struct(
        F.when(F.col("place.at") == 0, last).otherwise(F.col("place.at") - 1).alias("part"),
        F.lit(False).alias("own"),
        F.when(F.col("place.at") == 0, 1).otherwise(0).alias("turn"),
    )
    spread = rows.withColumn("place", place("key")).select(
        "doc_id", "text", "key", F.explode(F.when(F.col("place.first"), F.array(here, before)).otherwise(F.array(here))).alias("x")
    )
    order = Window.partitionBy("part").orderBy("turn", "key", "text", F.desc("own"))
    out = spread.select("doc_id", "text", "key", "x.*").select(
        "doc_id", "text", "part", "own", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text")
    )
    return out, Window.partitionBy("part").orderBy("place")


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last quarter taken from the next one.

    The edited text shows how far a fingerprint moves under a known edit: the last
    floor(n_chars / 4) characters give way to the first as many of the next document (all
    of it if it is shorter), by ascending doc_id. One row per row of `docs`, null texts as
    empty ones, with the likeness of the fingerprint to that of the edited text and to that
    of the next document, and the number of bands they share.
    """
    rows, order = with_next_text(docs)
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(length(text) div 4))"), F.left(F.coalesce("next_text", F.lit("")), cut))
    walked = add_fingerprints(
        rows.select(
            "doc_id", "part", "own", "place", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited")
        ).withColumn("edited_sha256", F.sha2("edited", 256)),
        {"text": "bits", "edited": "edited_bits"},
    )
    following = walked.withColumn("next_bits", F.lead("bits").over(order)).where("own")
    bits, changed, after = F.col("bits"), F.col("edited_bits"), F.col("next_bits")
    return following.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(bits).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"),
        likeness(bits, changed).alias("near_edited"),
        likeness(bits, after).alias("near_next"),
        shared_bands(bits, changed).alias("bands_edited"),
        shared_bands(bits, after).alias("bands_next"),
    )
