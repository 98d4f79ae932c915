"""Find benchmark items in documents, allowing for edits.

An item that occurs with at most k edits contains, cut into k + 1 pieces, at least one
piece unchanged. An automaton finds exact pieces in one pass over each text; around each
hit, Myers' bit-parallel algorithm tells the edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Items shorter than this match only whole words, and are no reason to drop a document:
#: a short question or answer occurs in clean texts too.
LEAST_CHARS = 20
#: Characters of benchmark items that a task searches at a time.
BLOCK_CHARS = 1_000_000


def normalize(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of `item` to any part of `text`, and where that part ends.

    This is Myers' algorithm on Python's integers: each holds a whole column of the table.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    everywhere, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = everywhere, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        at = places.get(c, 0)
        flat = at | minus
        across = (((at & plus) + plus) ^ plus) | at
        up, down = minus | ~(across | plus) & everywhere, plus & across
        distance += bool(up & last) - bool(down & last)
        up = up << 1 & everywhere
        plus = (down << 1 | ~(flat | up)) & everywhere
        minus = up & flat
        if distance < best[0]:
            best = (distance, end)
    return best


def passage_before(item: str, text: str) -> str:
    """The part at the end of `text` that is closest to `item`, if no earlier part is as close."""
    _, size = closest(item[::-1], text[::-1])
    return text[len(text) - size :]


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on beyond the start or the end of this part of the text."""
    return not (text[max(start - 1, 0) : start + 1].isalnum() and start) and not (text[end - 1 : end + 1].isalnum() and end < len(text))


class Finder:
    """Searches texts for the items of one block."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int) -> None:
        self.items = items
        self.edits = [len(text) // chars_per_edit for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, ((_, text), edits) in enumerate(zip(items, self.edits, strict=True)):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> dict[int, tuple[int, str]]:
        """For each item found, by its place in the block: its distance and the passage."""
        found: dict[int, tuple[int, str]] = {}
        text, seen = normalize(text), set()
        for end, places in self.pieces.iter(text):
            for n, piece_end in places:
                item, edits = self.items[n][1], self.edits[n]
                start = end + 1 - piece_end
                if (n, start) in seen or n in found and not found[n][0]:
                    continue
                seen.add((n, start))
                if start >= 0 and text.startswith(item, start):
                    if len(item) >= LEAST_CHARS or _whole_words(text, start, start + len(item)):
                        found[n] = (0, item)
                    continue
                low = max(start - edits, 0)
                distance, stop = closest(item, text[low : start + len(item) + edits])
                if distance <= edits and distance < found.get(n, (edits + 1,))[0]:
                    found[n] = (distance, passage_before(item, text[low : low + stop]))
        return found


def _blocks(benchmark: DataFrame, chars_per_edit: int, least_chars: int = 1) -> Iterator[Callable[[], Finder]]:
    """A maker of a finder for each block of items; a block's size doesn't grow with the table."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS)
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    for block in range(count):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()
        items = [(i, text) for i, text in ((i, normalize(t)) for i, t in part) if len(text) >= least_chars]
        if items:
            shared = benchmark.sparkSession.sparkContext.broadcast(items)
            yield lambda shared=shared: Finder(shared.value, chars_per_edit)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """(doc_id, item_id, distance, passage) for each item in each document that contains it.

    Case and white space don't count. An item matches if some passage differs in at most one
    edit per `chars_per_edit` characters of the item. The benchmark is searched block by
    block. Null and empty texts contain nothing. Items under `LEAST_CHARS` match only exactly
    and as whole words.
    """
    schema = "doc_id bigint, item_id bigint, distance int, passage string"
    found = docs.sparkSession.createDataFrame([], schema)
    for make in _blocks(benchmark, chars_per_edit):

        def run(batches: Iterator[pa.RecordBatch], make: Callable[[], Finder] = make) -> Iterator[pa.RecordBatch]:
            finder = make()
            for batch in batches:
                rows = [
                    {"doc_id": doc, "item_id": finder.items[n][0], "distance": distance, "passage": passage}
                    for doc, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)
                    for n, (distance, passage) in finder.matches(text).items()
                ]
                types = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "distance": pa.int32(), "passage": pa.string()})
                yield pa.RecordBatch.from_pylist(rows, types)

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """The documents that contain no benchmark item of `LEAST_CHARS` or more, unchanged."""
    for make in _blocks(benchmark, chars_per_edit, LEAST_CHARS):

        def run(batches: Iterator[pa.RecordBatch], make: Callable[[], Finder] = make) -> Iterator[pa.RecordBatch]:
            finder = make()
            for batch in batches:
                yield batch.filter(pa.array([not finder.matches(t) for t in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
