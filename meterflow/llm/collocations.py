"""Mine each language's collocations: phrases whose words stand together more than apart.

Every word sends the phrase of up to `MAX_WORDS` words that it begins, so shorter phrases
need no rows of their own: in sorted order the phrases that begin alike are neighbours, and
adding up their counts gives the count of each beginning. The phrases that are frequent
enough are then read twice more as sorted streams. In prefix order a phrase follows its own
beginnings and comes before its extensions to the right; in suffix order, read from the last
word, it follows its endings and comes before its extensions to the left. So one pass over
each stream, remembering only the phrases around the current one, finds all counts that a
phrase is scored with. No table of phrases is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.texts import stored
from meterflow.llm.words import byte_set, slices, words_of

MAX_WORDS = 4
#: Occurrences that a phrase has at least.
LEAST_COUNT = 30
#: A phrase is only part of a longer one that has at least this percentage of its count.
PART_OF_LONGER = 80
#: Phrases reported for each language.
TOP = 2000
#: The score of a phrase whose words never stand apart.
FULL_SCORE = 1_000_000

_CUT = byte_set(b".,;:!?", range(0x0A, 0x0E))
_BLANK = byte_set(b" \t") | _CUT
#: Stands between the language and the words of a key, and sorts before any byte of a word.
_SEP = "\x00"
#: Parts that the phrases of one first (or last) word are dealt to.
_SPLITS = 8
_ARROW = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def _escaped(words: pa.Array) -> pa.Array:
    """Words without the separator; `_unescaped` undoes it."""
    return pc.replace_substring(pc.replace_substring(words, "\x01", "\x01\x02"), _SEP, "\x01\x01")


def _unescaped(column: F.Column) -> F.Column:
    return F.replace(F.replace(column, F.lit("\x01\x01"), F.lit(_SEP)), F.lit("\x01\x02"), F.lit("\x01"))


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of rows of numbers given by column: one place of each distinct row, and its count."""
    order = np.lexsort(parts[::-1])
    new = np.ones(len(order), bool)
    new[1:] = False
    for part in parts:
        new[1:] |= np.diff(part[order]) != 0
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(order)))


def _phrase_counts(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """(key, count) of what a part of the documents holds: the language and, for all words
    together, two empty parts; for one word, the word and an empty part; and for the phrase that
    a word begins, its words, as many as follow without a cut up to `most`."""
    found = words_of(batch.column("text"), _BLANK, _CUT)
    if not len(found.ids):
        return
    langs = batch.column("lang").cast(pa.large_string()).dictionary_encode()
    names, words = _escaped(langs.dictionary), _escaped(found.distinct)
    lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[found.row]

    def rows(count: np.ndarray, *parts: pa.Array) -> pa.RecordBatch:
        key = pc.binary_join_element_wise(*parts, pa.scalar(_SEP, pa.large_string()), null_handling="skip")
        return pa.RecordBatch.from_arrays([key.cast(pa.string()), pa.array(count)], names=["key", "count"])

    empty = lambda n: pa.repeat(pa.scalar("", pa.large_string()), n)
    at, count = _counted([lang])
    yield rows(count, names.take(pa.array(lang[at])), empty(len(at)), empty(len(at)))
    at, count = _counted([lang, found.ids])
    yield rows(count, names.take(pa.array(lang[at])), words.take(pa.array(found.ids[at])), empty(len(at)))
    starts = found.runs(2)
    follow = [np.full(len(found.ids), -1) for _ in range(most)]
    for i in range(most):
        begin = found.runs(i + 1)
        follow[i][begin] = found.ids[begin + i]
    at, count = _counted([lang[starts], *(f[starts] for f in follow)])
    at = starts[at]
    following = [words.take(pa.array(f[at], mask=f[at] < 0)) for f in follow]
    yield rows(count, names.take(pa.array(lang[at])), *following)


def _frequent_beginnings(batches: Iterator[pa.RecordBatch], most: int, least: int) -> Iterator[pa.RecordBatch]:
    """From keys in order: each beginning with at least three parts whose counts add up to `least`."""
    open_runs: dict[int, tuple[str, int]] = {}

    def rows(keys: list[str] | pa.Array, counts: list[int] | np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(counts, pa.int64())], names=["key", "count"])

    for batch in batches:
        key, count = batch.column("key"), batch.column("count").to_numpy()
        parts = pc.split_pattern(key, _SEP)
        sizes = pc.list_value_length(parts).to_numpy()
        for depth in range(3, most + 2):
            deep = np.flatnonzero(sizes >= depth)
            if not len(deep):
                break
            heads = pc.binary_join(pc.list_slice(parts.take(pa.array(deep)), 0, depth), _SEP)
            runs = pc.run_end_encode(heads, run_end_type=pa.int64())
            ends = runs.run_ends.to_numpy()
            sums = np.add.reduceat(count[deep], np.append(0, ends[:-1]))
            head, before = open_runs.get(depth, (None, 0))
            if head == runs.values[0].as_py():
                sums[0] += before
            elif before >= least:
                yield rows([head], [before])
            open_runs[depth] = (runs.values[-1].as_py(), int(sums[-1]))
            full = np.flatnonzero(sums[:-1] >= least)
            if len(full):
                yield rows(runs.values.take(pa.array(full)), sums[full])
    for head, total in open_runs.values():
        if total >= least:
            yield rows([head], [total])


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, n): how often each phrase of up to `max_words` words occurs, if `least` times.

    A row without words counts all words of its language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield from _phrase_counts(part, max_words)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _frequent_beginnings(batches, max_words, least)

    schema = "key string, count bigint"
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(count, schema)
    # Phrases that share two words meet, so that not all phrases of a frequent word do.
    ordered = rows.repartition(F.substring_index("key", _SEP, 3)).sortWithinPartitions("key")
    parts = F.split("key", _SEP)
    words = F.filter(F.slice(parts, 2, max_words), lambda w: w != "")
    return ordered.mapInArrow(add, schema).select(
        _unescaped(parts[0]).alias("lang"), F.transform(words, _unescaped).alias("words"), F.col("count").alias("n")
    )


def _around(counts: DataFrame, path: F.Column, heads: str, longest: str) -> DataFrame:
    """Read phrases in the order of `path` and add two columns: `heads`, the counts of the shorter
    phrases that a phrase's path begins with, and `longest`, the greatest count of a phrase whose
    path is one word longer (null if there is none)."""
    out = counts.select("*", F.array("n").alias(heads), F.col("n").alias(longest)).schema
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in out.fields])

    def annotated(rows: Iterator[dict]) -> Iterator[dict]:
        around: list[dict] = []  # the phrases that the current one begins with
        for row in rows:
            place = [row["lang"], *row["path"]]
            while around and place[: len(around[-1]["place"])] != around[-1]["place"]:
                yield around.pop()
            if around and place == around[-1]["place"]:
                continue  # two parts of a word's phrases came to one task
            if around:
                around[-1][longest] = max(around[-1][longest] or 0, row["n"])
            around.append(row | {"place": place, heads: [r["n"] for r in around], longest: None})
        yield from reversed(around)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A single word goes to every part that its phrases are dealt to, and leaves from the first.
        rows = annotated(row for batch in batches for row in batch.to_pylist())
        left = ({name: row[name] for name in arrow.names} for row in rows if len(row["path"]) > 1 or row["part"] == 0)
        while some := list(islice(left, 10_000)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    second = F.when(F.size("path") > 1, F.array(F.pmod(F.xxhash64(F.get("path", F.lit(1))), F.lit(_SPLITS)).cast("int")))
    return (
        counts.withColumn("path", path)
        .withColumn("part", F.explode(F.coalesce(second, F.sequence(F.lit(0), F.lit(_SPLITS - 1)))))
        .repartition("lang", F.get("path", F.lit(0)), "part")
        .sortWithinPartitions("lang", "path", "part")
        .mapInArrow(read, out)
    )


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT, top: int = TOP, part_of_longer: int = PART_OF_LONGER
) -> DataFrame:
    """The best phrases of 2 to `max_words` words of each language, with their scores.

    Texts are cut into pieces at punctuation and line breaks and into words at blanks and tabs;
    A-Z counts as a-z. Phrases don't cross pieces and may overlap. A phrase is cut in two after
    each of its words: with its count a and the counts l and r of both parts, the score is
    2 * FULL_SCORE * a / (l + r), rounded down, and its lowest score counts. Phrases that mostly
    occur within one longer phrase are left out.

    Columns: lang, rank (from 1), phrase, a, l, r, n (all words of the language), score. Ties go
    to the greater a, then to the phrase that sorts first. A null or empty text has no words, a
    null lang counts as `und`, and rows that repeat count each time. Other columns are ignored.
    """
    counts = stored(phrase_counts(docs, max_words, least), "phrase-counts")
    phrases = counts.where("size(words) > 0")
    found = _around(_around(phrases, F.col("words"), "heads", "right"), F.reverse("words"), "tails", "left")
    score = f"""transform(sequence(1, size(words) - 1), k -> struct(
        (cast(n as decimal(20, 0)) * {2 * FULL_SCORE}) div cast(heads[k - 1] + tails[size(words) - k - 1] as decimal(20, 0)) as score,
        k, heads[k - 1] as l, tails[size(words) - k - 1] as r))"""
    whole = f"coalesce(100 * greatest(left, right) < {part_of_longer} * n, true)"
    scored = found.where("size(words) > 1").where(whole).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.array_min(F.expr(score)).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("size(words) = 0").select("lang", "n")
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
