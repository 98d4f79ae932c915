"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints that differ in at most 2r bits meet at some 64-bit value that differs
from either in at most r bits. So every fingerprint gives out all values within r bits,
rows are shuffled on them, and only fingerprints that meet at a value are compared.
To keep the shuffle small, a row carries the fingerprint and the low bits of the value;
the task that gets these low bits completes them to whole values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.texts import stored, utf8

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Low bits of a value that rows are shuffled on.
KEY_BITS = 20
#: Rows that a task completes to whole values at a time.
_ROWS = 100_000
_HASHES = 1 << 20


def _shingle_hashes(text: bytes, words: int) -> bytes:
    """XXH64 of each run of `words` words, big-endian, one after the other."""
    tokens = text.lower().split()  # for bytes: A-Z, and white space of ASCII
    if not tokens:
        return b""
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(tokens) - words, 0)
    digest = xxhash.xxh64_digest
    return b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist(), strict=True)]
    )


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them; 0 for an empty run."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    ends = np.cumsum(sizes[full])
    starts = ends - sizes[full]
    # Eight counters fit in a word as bytes, so add up at most 255 hashes at once.
    pieces = -(-sizes[full] // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, cuts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        over = (2 * counts > sizes[full][:, None]).astype(np.uint64)
        out[full] |= (over << (8 * np.arange(8) + shift).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def simhashes(column: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text of a column."""
    data, offsets = utf8(column)
    raw, bounds = data.tobytes(), offsets.tolist()
    out, part, held = [], [], 0
    for i in range(len(column)):
        part.append(_shingle_hashes(raw[bounds[i] : bounds[i + 1]], words))
        held += len(part[-1]) // 8
        if held >= _HASHES or i == len(column) - 1:
            sizes = np.array([len(x) // 8 for x in part])
            out.append(_majority(np.frombuffer(b"".join(part), ">u8").astype(np.uint64), sizes))
            part, held = [], 0
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of each document: its SimHash over runs of `words` words, as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = simhashes(batch.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, bits bigint")


def _flips(bits: range, most: int) -> np.ndarray:
    """All masks that flip up to `most` of the given bits, those with fewer flips first."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(bits, n)], np.uint64)


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Pairs (node, least node reachable) that connect what the given pairs connect."""
    nodes, at = np.unique(pairs, return_inverse=True)
    a, b = at.reshape(pairs.shape).T
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            return np.stack([nodes[moved], nodes[label[moved]]], axis=1)
        label = new


def _meet(keys: np.ndarray, prints: np.ndarray, radius: int, max_distance: int) -> np.ndarray:
    """Verified pairs of fingerprints that share a value, given all rows of some keys.

    Of two that are an odd `max_distance` apart, one is closer to the value they share than
    `radius`. All that share the value are near enough to this one, so it comes first.
    """
    low = np.uint64((1 << KEY_BITS) - 1)
    spent = np.bitwise_count((prints & low) ^ keys)
    values, owners = [], []
    for used in range(radius + 1):
        rows = np.flatnonzero(spent == used)
        masks = _flips(range(KEY_BITS, 64), radius - used)
        values.append((((prints[rows] & ~low) | keys[rows])[:, None] ^ masks).ravel())
        owners.append(np.repeat(rows, len(masks)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    ordered = np.sort(value)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.zeros((0, 2), np.uint64)
    at = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
    hit = np.flatnonzero(shared[at] == value)
    group, member = at[hit], prints[owner[hit]]
    far = np.bitwise_count(shared[group] ^ member) > max_distance - radius
    order = np.lexsort((member, far, group))
    group, member = group[order], member[order]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    first = np.repeat(member[starts], np.diff(np.append(starts, len(group))))
    pairs = np.unique(np.stack([first, member], axis=1)[first != member], axis=0)
    return pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= max_distance]


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all distinct `bits` within `max_distance` of each other.

    No pair is missed, but not every pair is listed: fingerprints that meet at a value are
    linked to one of them, and each task gives out no more edges than it takes to
    connect what it has linked. An odd distance is searched with the next even one's values.
    """
    radius = (max_distance + 1) // 2
    near = F.array(*[F.lit(int(m)) for m in _flips(range(KEY_BITS), radius)])
    low = (1 << KEY_BITS) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, keys, prints = np.zeros((0, 2), np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)

        def settle(keys: np.ndarray, prints: np.ndarray, found: np.ndarray) -> np.ndarray:
            pairs = _meet(keys, prints, radius, max_distance)
            return _forest(np.concatenate([found, pairs])) if len(pairs) else found

        for batch in batches:
            keys = np.append(keys, batch.column("key").to_numpy().astype(np.uint64))
            prints = np.append(prints, batch.column("bits").to_numpy().view(np.uint64))
            if len(keys) >= _ROWS:
                whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
                if whole:
                    found = settle(keys[:whole], prints[:whole], found)
                    keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            found = settle(keys, prints, found)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, i].view(np.int64)) for i in (0, 1)], names=["a", "b"])

    return (
        prints.select("bits")
        .distinct()
        .select(F.explode(F.transform(near, lambda m: F.col("bits").bitwiseAND(low).bitwiseXOR(m).cast("int"))).alias("key"), "bits")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, `bits` and `component_id`, the least doc_id of its group.

    Documents whose fingerprints differ in at most `max_distance` bits are linked, and links
    carry on. A text without words (or null) has the fingerprint 0 and is linked like any
    other. A document with fewer than `words` words is hashed as a whole. Equal texts are one
    fingerprint, so a group of copies of any size costs no more than one text. Rows with a
    null doc_id count for no group's least id; a group of only such rows has a null id.
    """
    prints = stored(with_fingerprint(docs, words), "simhash")
    links = connected_components(linked_fingerprints(prints, max_distance))
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    group = first.join(links.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    least = group.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(group.join(least, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the least doc_id of each group of near duplicates, whole.

    Repeated rows of that document stay one row. Rows with a null doc_id, which no group can
    name, all stay.
    """
    kept = near_duplicates(docs, words, max_distance).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").select(*docs.columns)
    return named.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))
