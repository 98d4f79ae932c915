"""The words of a text column as arrays, so that whole batches are counted without a loop."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.texts import utf8

#: Bytes of text that are worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Words in reading order: number `i` is `distinct[ids[i]]`, from text `row[i]`.

    Words with the same `piece` have no cut between them; pieces of different texts differ.
    """

    distinct: pa.Array
    ids: np.ndarray
    row: np.ndarray
    piece: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """Where the runs of `length` words within one piece start."""
        last = len(self.ids) - length + 1
        return np.flatnonzero(self.piece[:last] == self.piece[length - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def joined(self, starts: np.ndarray, length: int) -> pa.Array:
        """The runs of `length` words from `starts` on, each joined by one space."""
        parts = [self.distinct.take(pa.array(self.ids[starts + i])) for i in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))


def byte_set(*parts: bytes | range) -> np.ndarray:
    """Which of the 256 byte values are in any of `parts`."""
    found = np.zeros(256, bool)
    for part in parts:
        found[list(part)] = True
    return found


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts whose `text` holds about `most` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def words_of(column: pa.Array, blank: np.ndarray, cut: np.ndarray | None = None) -> Words:
    """The words of all texts of a column, A-Z in lower case; a null has none.

    `blank` tells which bytes separate words and `cut` which of them also end a piece.
    """
    data, offsets = utf8(column)
    data = _LOWER[data]
    inside = ~blank[data]
    fresh = np.ones(len(data) + 1, bool)  # no word goes on here from the byte before
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    packed = data[inside]
    bounds = np.append((np.cumsum(inside) - 1)[starts], len(packed)).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(packed))
    words = text.dictionary_encode()
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = row if cut is None else row + np.cumsum(cut[data])[starts]
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), row, piece)
