"""Link documents whose sets of word shingles overlap: an exact size-aware similarity join.

Small sets are light: each lists all subsets of the size that a partner has to share, and two
sets that list the same subset are compared. Large sets are heavy: their inverted lists are
scanned, one for each of their rarest shingles, for a set that shares enough of them has one of
the rarest in common. Where light ends is chosen by the estimated cost of both for these data.

Long lists are the work of groups of near copies. So each list first links its members to one of
them. Members that are then connected need no further comparison; of the others, every pair that
can still be similar enough is compared. The result is exact, but no list gives out all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.texts import stored
from meterflow.llm.words import byte_set, slices, words_of

SHINGLE_WORDS = 5
#: Least size of the intersection, as a percentage of the union.
SIMILARITY = 80

_BLANK = byte_set(b" ", range(0x09, 0x0E))
#: Counters for how frequent shingles are, whatever the size of the corpus. They decide which
#: lists are scanned, not what is found.
_COUNTERS = 1 << 20
_CHUNKS = 16
#: Sets of more shingles are always heavy.
_MOST_LIGHT = 12
#: Members of a list that are compared in one place.
_BLOCK = 1000
_BITS = 8  # words of 64 bits in a sketch


def least_shared(a, b, similarity: int):
    """How many shingles sets of `a` and `b` ones share at least if they are similar enough."""
    return (similarity * (a + b) + 99 + similarity) // (100 + similarity)


def _shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of `length` words, or of all words of a text with fewer."""
    words = words_of(column, _BLANK)
    names = words.distinct.cast(pa.large_binary()).to_pylist()
    codes = np.fromiter((xxhash.xxh3_64_intdigest(name) for name in names), np.uint64, len(names))[words.ids]
    sizes = np.bincount(words.row, minlength=len(column))
    firsts = np.cumsum(sizes) - sizes
    found = []
    for size in range(1, length + 1):
        short = firsts[sizes == size] if size < length else words.runs(length)
        code = np.full(len(short), size, np.uint64)
        for i in range(size):
            code = (code ^ codes[short + i]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        found.append((code, words.row[short]))
    return np.concatenate([code for code, _ in found]), np.concatenate([row for _, row in found])


def _frequencies(docs: DataFrame, length: int) -> np.ndarray:
    """How often shingles occur in the corpus, summed by the lower bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for part in slices(batches):
            code, _ = _shingles(part.column("text"), length)
            total += np.bincount((code % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
        yield chunks(enumerate(total.reshape(_CHUNKS, -1)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*batch.to_pydict().values(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int64)
        yield chunks(total.items())

    def chunks(items) -> pa.RecordBatch:
        rows = [(int(chunk), counts.tobytes()) for chunk, counts in items]
        return pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], names=["chunk", "counts"]
        )

    schema = "chunk int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(_CHUNKS, "chunk").mapInArrow(add, schema)
    out = np.zeros((_CHUNKS, _COUNTERS // _CHUNKS), np.int64)
    for chunk, counts in summed.collect():  # `_COUNTERS` numbers in all
        out[chunk] = np.frombuffer(counts, np.int64)
    return out.ravel()


def shingle_sets(docs: DataFrame, length: int, similarity: int) -> DataFrame:
    """For each document: doc_id; n_shingles; `name`, the same for equal sets only; `rare`, its
    rarest shingles, as many as needed to meet any partner (all of a small set); `scan`, about how
    many sets the lists of these hold; and `bits`, whether an odd number of its shingles falls
    into each of 512 classes."""
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = frequencies.value.mean()
        for part in slices(batches):
            code, row = _shingles(part.column("text"), length)
            often = frequencies.value[(code % np.uint64(_COUNTERS)).astype(np.int64)]
            order = np.lexsort((code, row << 32 | np.minimum(often, (1 << 32) - 1)))
            code, often, row = code[order], often[order], row[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
            code, often, row = code[new], often[new], row[new]
            sizes = np.bincount(row, minlength=part.num_rows)
            ends = np.cumsum(sizes)
            place = np.arange(len(code)) - np.repeat(ends - sizes, sizes)
            need = np.where(sizes <= _MOST_LIGHT, sizes, sizes + 1 - (similarity * sizes + 99) // 100)
            rare = place < need[row]
            raw = code.tobytes()
            names = [xxhash.xxh3_128_digest(raw[8 * (e - s) : 8 * e]) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
            odd = np.bincount(row * 64 * _BITS + (code >> np.uint64(55)).astype(np.int64), minlength=part.num_rows * 64 * _BITS) & 1
            bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
            scan = np.bincount(row[rare], np.maximum(often[rare] - usual, 1), minlength=part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array(names, pa.binary()),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(need)).astype(np.int32), code[rare].view(np.int64)),
                    pa.array(scan),
                    pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * _BITS, bits),
                ],
                names=["doc_id", "n_shingles", "name", "rare", "scan", "bits"],
            )

    schema = "doc_id bigint, n_shingles bigint, name binary, rare array<bigint>, scan bigint, bits array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _subset_sizes(n: int, limit: int, similarity: int) -> set[int]:
    """The sizes of the subsets that a set of `n` shingles may share with one smaller than `limit`."""
    partners = (m for m in range(1, limit) if 100 * min(n, m) >= similarity * max(n, m))
    return {least_shared(n, m, similarity) for m in partners}


def light_below(sets: DataFrame, similarity: int) -> int:
    """The size from which on sets are heavy: where the subsets of all smaller sets and the lists
    scanned for all others are fewest together."""
    small = sets.where(F.col("n") <= _MOST_LIGHT).groupBy("n").agg(F.count("*"), F.sum("scan")).collect()
    cost = {
        limit: sum(scan if n >= limit else count * sum(comb(n, k) for k in _subset_sizes(n, limit, similarity)) for n, count, scan in small)
        for limit in range(1, _MOST_LIGHT + 2)
    }
    return min(cost, key=cost.get)


def _keys(sets: DataFrame, limit: int, similarity: int) -> DataFrame:
    """(key, doc, n, place): the subsets of light sets, and the rarest shingles, with their place
    among those of the set, of heavy ones and of light ones that may have a heavy partner."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (xxhash.xxh3_64_intdigest(np.array(some).tobytes()) - (1 << 63), doc, n, 0)
                for doc, n, rare in zip(*batch.to_pydict().values(), strict=True)
                for size in _subset_sizes(n, limit, similarity)
                for some in combinations(rare, size)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "doc", "n", "place"])

    light = sets.where(F.col("n") < limit).select("doc", "n", "rare").mapInArrow(subsets, "key bigint, doc bigint, n bigint, place bigint")
    needed = F.col("n") + 1 - F.ceil(F.col("n") * similarity / 100)
    heavy = sets.where(100 * F.col("n") >= limit * similarity).select(
        "doc", "n", F.posexplode(F.slice("rare", F.lit(1), needed.cast("int"))).alias("place", "key")
    )
    return light.union(heavy.select("key", "doc", "n", F.col("place").cast("bigint")))


def _shared_lists(keys: DataFrame) -> DataFrame:
    """Keys of at least two sets, with the list's first set as `pivot`, the one `before` a row and
    the `block` of the list that the row is in. Each list has a random order of its own, so a set in
    many lists gets many partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, first, seen = np.zeros((5, 0), np.int64), -1, 0  # the last row, its list's pivot and length so far
        for batch in batches:
            rows = np.concatenate([left, np.stack([batch.column(c).to_numpy() for c in [*names, "doc"]])], axis=1)
            same = rows[0, 1:] == rows[0, :-1]
            rows[4, 1:][same] = rows[1, :-1][same]
            starts = np.flatnonzero(np.append(True, ~same))
            sizes = np.diff(np.append(starts, rows.shape[1]))
            pivot, at = np.repeat(rows[1, starts], sizes), np.arange(rows.shape[1]) - np.repeat(starts, sizes)
            if left.shape[1] and seen:  # its list began in an earlier batch
                pivot[: sizes[0]], at[: sizes[0]] = first, at[: sizes[0]] + seen - 1
            shared = np.append(same, False) | np.append(False, same) | (at > 0)
            shared[-1] = False  # whether the last row is alone shows in the next batch
            if shared.any():
                yield out(rows[:, shared], pivot[shared], at[shared])
            left, first, seen = rows[:, -1:], pivot[-1], at[-1] + 1
        if seen > 1:
            yield out(left, np.array([first]), np.array([seen - 1]))

    def out(rows: np.ndarray, pivot: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        columns = [*rows, pivot, at // _BLOCK]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*names, "before", "pivot", "block"])

    names = ["key", "doc", "n", "place"]
    schema = "key bigint, doc bigint, n bigint, place bigint, before bigint, pivot bigint, block bigint"
    return keys.repartition("key").sortWithinPartitions("key", F.xxhash64("key", "doc"), "doc").mapInArrow(run, schema)


def _shared_size(a: str, b: str, similarity: int) -> Column:
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    return F.floor((similarity * total + 99 + similarity) / (100 + similarity))


def _may_link(a: str, b: str, similarity: int) -> Column:
    """Whether two sets can be similar enough by their sizes and by their sketches: each class
    with an odd count in only one of them holds a shingle that they don't share."""
    sizes = [F.col(f"{x}.n") for x in (a, b)]
    apart = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(_BITS)), F.lit(0))
    return (100 * F.least(*sizes) >= similarity * F.greatest(*sizes)) & (apart <= sizes[0] + sizes[1] - 2 * _shared_size(a, b, similarity))


def _links(pairs: DataFrame, docs: DataFrame, length: int, similarity: int) -> DataFrame:
    """Of pairs (a, b, block), those whose sets are similar enough. Only the texts of documents in
    these pairs are read again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            code, row = _shingles(part.column("text"), length)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))).astype(np.int32)
            codes = code[np.argsort(row, kind="stable")].view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.ListArray.from_arrays(ends, codes)], names=["doc", "shingles"])

    some = stored(pairs.groupBy("a", "b").agg(F.min("block").alias("block")), "pairs")
    members = some.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    # These documents grow with the corpus: join them in the same way at every size.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(members.hint("merge"), "doc", "left_semi")
    sets = texts.mapInArrow(run, "doc bigint, shingles array<bigint>").select("doc", F.array_distinct("shingles").alias("shingles"))
    sets = stored(sets, "shingles")
    # A set with very many partners is sent once for each block of them, not all of them to it.
    first = some.select("a", "block").distinct().join(sets.toDF("a", "first"), "a")
    shared = F.size(F.array_intersect("first", "second"))
    links = (
        some.join(sets.toDF("b", "second"), "b")
        .join(first, ["a", "block"])
        .where(100 * shared >= similarity * (F.size("first") + F.size("second") - shared))
        .select("a", "b")
    )
    return stored(links, "links", some, sets)


def similar_documents(docs: DataFrame, length: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id it is linked to.

    Words are separated by ASCII white space, A-Z counts as a-z. A document's set holds its
    distinct runs of `length` words, or all its words as one run if there are fewer. Documents are
    linked if their sets share `similarity` percent of their union, and links carry on. A null text
    and one without words have an empty set and are linked with nothing. Equal sets are compared
    once, whatever their number. Documents with the same doc_id count as one; one with a null id has
    the component of the documents with its set, or null. Other columns are ignored.
    """
    found = stored(shingle_sets(docs, length, similarity), "shingle-sets")
    distinct = (
        found.where("n_shingles > 0 and doc_id is not null")
        .groupBy("name")
        .agg(F.min("doc_id").alias("doc"), F.any_value("n_shingles").alias("n"), *(F.any_value(c).alias(c) for c in ("rare", "bits", "scan")))
    )
    names = stored(found.select("doc_id", "n_shingles", "name"), "set-names")
    sets = stored(distinct, "distinct-sets", found)
    lists = stored(_shared_lists(_keys(sets, light_below(sets, similarity), similarity)), "shared-shingles")
    sets = stored(sets.select("name", "doc", "n", "bits"), "sketches", sets)
    sketches = sets.select("doc", "n", "bits").join(lists.select("doc").distinct(), "doc", "left_semi")

    # Each member of a list against its first one and the one before.
    near = lists.select("doc", F.explode(F.array("pivot", "before")).alias("pivot"), "block").where("doc <> pivot")
    near = near.groupBy("doc", "pivot").agg(F.min("block").alias("block"))
    one, other = sketches.select(F.struct("n", "bits").alias("x"), "doc"), sketches.select(F.struct("n", "bits").alias("y"), F.col("doc").alias("pivot"))
    tried = near.join(one, "doc").join(other, "pivot").where(_may_link("x", "y", similarity))
    links = _links(tried.select(F.col("pivot").alias("a"), F.col("doc").alias("b"), "block"), docs, length, similarity)

    # Of all others, every pair that is not connected yet and may be linked.
    group = connected_components(links).withColumnRenamed("node", "doc")
    apart = lists.join(sketches.select("doc", "bits"), "doc").join(group, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    apart = stored(apart.drop("pivot", "before"), "list-members", lists)
    open_lists = apart.groupBy("key").agg(F.max("block").alias("last"), F.min("component").alias("low"), F.max("component").alias("high"))
    left = apart.join(open_lists.where("low < high").select("key", "last"), "key")
    right = left.withColumn("with", F.explode(F.sequence(F.lit(0), "last")))
    shared = _shared_size("p", "q", similarity)
    rest = (
        left.alias("p")
        .join(right.alias("q"), F.expr("p.key = q.key and p.block = q.with and p.doc < q.doc and p.component <> q.component"))
        .where(F.least(F.expr("p.n - p.place"), F.expr("q.n - q.place")) >= shared)
        .where(_may_link("p", "q", similarity))
        .select(F.col("p.doc").alias("a"), F.col("q.doc").alias("b"), "q.block")
    )
    late = _links(rest, docs, length, similarity)
    links = stored(links.union(late), "links", links, late, apart)

    group = connected_components(links).withColumnRenamed("node", "doc")
    classes = sets.select("name", "doc").join(group, "doc", "left").select("name", F.coalesce("component", "doc").alias("component_id"))
    return names.join(classes, "name", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
