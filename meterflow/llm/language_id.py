"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to `ORDER` bytes long, counted once and
then frozen. A byte's code length comes from the longest context in which it was seen;
each shorter step costs the escape probability of the context left behind (PPM, method
C). A document belongs to the language whose tree codes its whole text in fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import sampled_rows, utf8

ORDER = 4
#: Characters of text from which each language is learned: bounds the trees.
SAMPLE_CHARS = 4_000_000
UNDETERMINED = "und"
#: A text that even its best language codes no better than raw bytes is in none of them.
RAW_BITS = 8.0
_CHUNK = 1 << 19


@dataclass
class Grams:
    """Code lengths of the byte strings of one length, in an open-addressing table."""

    slots: np.ndarray
    keys: np.ndarray
    bits: np.ndarray  # [language, key]: cost of the last byte after the ones before it
    escape: np.ndarray  # [language, key]: cost of leaving the string as a context

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The row of each code; the last row stands for codes never seen."""
        mask = len(self.slots) - 1
        at = _spread(codes, mask)
        row = self.slots[at]
        open_ = np.flatnonzero(self.keys[row] != codes)
        open_ = open_[row[open_] != len(self.keys) - 1]
        while len(open_):
            at[open_] = (at[open_] + 1) & mask
            row[open_] = self.slots[at[open_]]
            open_ = open_[(self.keys[row[open_]] != codes[open_]) & (row[open_] != len(self.keys) - 1)]
        return row


def _spread(codes: np.ndarray, mask: int) -> np.ndarray:
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) & np.uint64(mask)).astype(np.int64)


def _table(keys: np.ndarray, bits: np.ndarray, escape: np.ndarray) -> Grams:
    size = 1 << max(4, int(len(keys) * 4).bit_length())
    slots = np.full(size, len(keys), np.int32)
    left, at = np.arange(len(keys)), _spread(keys, size - 1)
    while len(left):
        free = slots[at] == len(keys)
        slots[at[free]] = left[free]  # of several for one slot, the last stays
        lost = slots[at] != left
        left, at = left[lost], (at[lost] + 1) & (size - 1)
    pad = lambda x: np.concatenate([x, np.zeros((len(x), 1))], axis=1).astype(np.float32)
    return Grams(slots, np.append(keys, -1), pad(bits), pad(escape))


@dataclass
class LanguageModel:
    languages: list[str]
    grams: list[Grams]  # by length: 1 to ORDER + 1 bytes
    unseen: np.ndarray  # [language]: cost of a byte that no language has, in the empty context

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits [language, text] that each language needs for each whole text."""
        order, n = len(self.grams) - 1, len(offsets) - 1
        total = np.zeros((len(self.languages), n))
        padded = np.concatenate([np.zeros(8, np.uint8), data])
        codes_at = np.ndarray(len(data), "<u8", padded.data, 1, (1,)) if len(data) else np.zeros(0, np.uint64)
        for low in range(0, len(data), _CHUNK):
            high = min(low + _CHUNK, len(data))
            # Eight bytes end at each position; the last byte is the highest of them.
            codes = codes_at[low:high] >> np.uint64(8 * (7 - order))
            first, last = np.searchsorted(offsets, [low, high - 1], "right") - 1
            for start in offsets[first : last + 1]:
                for back in range(order):  # a context doesn't reach into the text before
                    if low <= start + back < high:
                        codes[start + back - low] &= ~np.uint64((1 << 8 * (order - back)) - 1)
            cost = self._costs((codes & np.uint64((1 << 8 * (order + 1)) - 1)).astype(np.int64))
            texts = np.arange(first, last + 1)
            texts = texts[offsets[texts] < offsets[texts + 1]]
            starts = np.maximum(offsets[texts] - low, 0)
            for i, x in enumerate(cost):
                total[i, texts] += np.add.reduceat(x, starts, dtype=np.float64)
        return total

    def _costs(self, codes: np.ndarray) -> np.ndarray:
        table = self.grams[-1]
        row = table.find(codes)
        cost = table.bits[:, row]
        left = np.flatnonzero(row == len(table.keys) - 1)
        for length in range(len(self.grams) - 1, 0, -1):
            if not len(left):
                return cost
            # The oldest byte is the lowest: a context is the code without its last byte.
            after = codes[left] & ((1 << 8 * length) - 1)
            context = self.grams[length - 1]
            cost[:, left] += context.escape[:, context.find(after)]
            codes[left] >>= 8
            row = context.find(codes[left])
            cost[:, left] += context.bits[:, row]
            left = left[row == len(context.keys) - 1]
        cost[:, left] += self.unseen[:, None]
        return cost


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest byte strings of each language in a batch."""
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(languages)):
            data, offsets = utf8(batch.column("text").filter(pa.array(languages == lang)))
            if not len(data):
                continue
            # ORDER zero bytes before each text stand for its beginning.
            shifted = np.zeros(len(data) + ORDER * (len(offsets) - 1) + 8, np.uint8)
            text = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
            place = np.arange(len(data)) + ORDER * text
            shifted[place + 8 - ORDER] = data
            codes = np.ndarray(len(shifted) - 7, "<u8", shifted.data, 0, (1,))[place + 1 - ORDER]
            codes, counts = np.unique(codes >> np.uint64(8 * (7 - ORDER)), return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(codes)), "gram": codes.astype(np.int64), "n": counts.astype(np.int64)}
            )


def _freeze(counts: pd.DataFrame) -> LanguageModel:
    """Turn the counts of the longest strings into code lengths for every length."""
    languages = sorted(counts["lang"].unique())
    lang = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    keys, at = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    seen = np.zeros((len(languages), len(keys)))
    seen[lang, at] = counts["n"].to_numpy()
    levels = [(keys, seen)]  # from the longest down, each the sum over its oldest byte
    for _ in range(ORDER):
        longer, seen = levels[-1]
        # Contexts are strings too: the one before a text's first byte ends no other string.
        keys = np.union1d(longer >> 8, longer & ((1 << 8 * (ORDER + 1 - len(levels))) - 1))
        at = np.searchsorted(keys, longer >> 8)
        levels.append((keys, np.stack([np.bincount(at, x, len(keys)) for x in seen])))
    levels.reverse()

    def spent(length: int, keys: np.ndarray, seen: np.ndarray, shorter: np.ndarray) -> tuple:
        """Costs of the strings of one length, and the escape costs of their contexts."""
        contexts, at = np.unique(keys & ((1 << 8 * (length - 1)) - 1), return_inverse=True)
        total = np.stack([np.bincount(at, x, len(contexts)) for x in seen])
        kinds = np.stack([np.bincount(at, x > 0, len(contexts)) for x in seen])
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            hit = -np.log2(seen / (total + kinds)[:, at])
        return np.where(seen > 0, hit, escape[:, at] + shorter), contexts, escape

    grams: list[Grams] = []
    bits = np.zeros((0, 0))
    parts = []
    for length, (keys, seen) in enumerate(levels, 1):
        shorter = np.full(seen.shape, RAW_BITS) if length == 1 else bits[:, np.searchsorted(levels[length - 2][0], keys >> 8)]
        bits, contexts, escape = spent(length, keys, seen, shorter)
        parts.append((keys, bits, contexts, escape))
    for length, (keys, bits, _, _) in enumerate(parts, 1):
        escape = np.zeros_like(bits)
        if length < len(parts):
            _, _, contexts, leave = parts[length]
            escape[:, np.searchsorted(keys, contexts)] = leave
        grams.append(_table(keys, bits, escape))
    return LanguageModel(languages, grams, (parts[0][3][:, 0] + RAW_BITS).astype(np.float32))


def train_language_model(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn one frozen context tree for each value of `lang` from (text, lang) rows.

    Rows with a null text or language teach nothing. Each language is learned from whole
    texts that hold about `sample_chars` characters, however many there are; this bounds
    the model, which every task gets. Raises ValueError when no row is left.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = (
        sampled_rows(rows, sample_chars, "lang")
        .mapInArrow(_tally, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if counts.empty:
        raise ValueError("no labelled text to learn languages from")
    return _freeze(counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to documents, from `text` alone.

    `score` is the probability of the language given the code lengths of all languages.
    A null text, or one without any letter, gives `und`, score 0 and null bits. Columns
    of these three names are replaced; every other column and row is kept as it is.
    """
    added = ("lang_pred", "score", "bits_per_byte")
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            bits, size = learned.code_lengths(data, offsets), np.diff(offsets)
            best = bits.argmin(axis=0)
            least = bits[best, np.arange(len(size))]
            score = 1 / np.exp2(np.minimum(least - bits, 0)).sum(axis=0)
            letters = np.array(batch.column("_letters").to_pylist(), bool)
            lang = np.where(letters, np.array(learned.languages, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array(lang, pa.string()), pa.array(np.where(letters, score, 0.0)),
                 pa.array(least / np.maximum(size, 1), mask=~letters)],
                names=[*names, *added],
            )

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "bits_per_byte": F.lit(0.0)}).schema
    for field in schema.fields:
        field.nullable = True
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_letters", letters).mapInArrow(judge, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents that are in one of the learned languages; the others go.

    Rejected are texts without a letter and texts that no language codes in fewer bits
    than their raw bytes take.
    """
    judged = identify_languages(docs, model)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < RAW_BITS)).select(*docs.columns)
