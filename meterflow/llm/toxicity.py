"""Toxicity of documents and of their sentences, learned from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is. Each sentence
gets a chance from its runs of characters; a noisy-or combines them to the document's,
which is fitted to the labels. So the model learns to tell which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import sampled_rows, utf8

#: Documents of each label from which the model is fitted, and characters that they hold.
SAMPLE_DOCS, SAMPLE_CHARS = 2_000, 6_000_000
GRAM_BYTES = 5
WEIGHT_BITS = 18
ROUNDS, RATE, SHRINK = 120, 0.2, 2e-5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentence_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sentences start in the bytes of all texts, and each text's first sentence.

    A sentence ends with a full stop, a question or exclamation mark or a line's end.
    """
    after = np.flatnonzero(_ENDS[data]) + 1
    starts = np.union1d(after, offsets[:-1])
    starts = starts[starts < len(data)]
    return starts, np.searchsorted(starts, offsets)


def _features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of the run of bytes that ends at each byte; 0 if it starts in another sentence."""
    padded = np.concatenate([np.zeros(8, np.uint8), _LOWER[data]])
    codes = np.ndarray(len(data), "<u8", padded.data, 1, (1,)) >> np.uint64(8 * (8 - GRAM_BYTES))
    codes = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - WEIGHT_BITS)
    for back in range(GRAM_BYTES - 1):
        short = starts + back
        codes[short[short < len(data)]] = 0
    return codes.astype(np.int32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentences(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log-odds of each sentence."""
        out = np.zeros(len(starts))
        for low in range(0, len(starts), 1 << 14):
            own = starts[low : low + (1 << 14)]
            end = starts[low + len(own)] if low + len(own) < len(starts) else len(data)
            part = self.weights[_features(data[own[0] : end], own - own[0])]
            out[low : low + len(own)] = np.add.reduceat(part, own - own[0], dtype=np.float64)
        return out + self.bias


def _clean_chance(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The log of the chance that no sentence of a text is toxic."""
    total = np.concatenate([[0], np.cumsum(np.logaddexp(0, odds))])
    return -(total[first[1:]] - total[first[:-1]])


def labelled_texts(docs: DataFrame, labels: DataFrame, each: int = SAMPLE_DOCS) -> DataFrame:
    """(text, toxic) of about `each` documents of either label, 0 or 1.

    The labels are drawn first, by a hash of their doc_id. What is drawn doesn't grow with the
    table, so it can go to all tasks, and no text is shuffled.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    share = F.lit(0.0)
    for label, count in known.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == label, min(1.0, each / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id").select("text", "toxic")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit the model to the texts of `docs` by the column `toxic`, 0 or 1, of `labels`.

    It is fitted on about `sample_docs` documents for each label, or fewer if they hold more than
    `SAMPLE_CHARS` characters; this bounds what the driver gets. They stand for all of their
    label. Rows with a null text, doc_id or label teach nothing. Raises ValueError unless
    both labels occur.
    """
    counts = dict(labels.where("toxic in (0, 1)").groupBy(F.col("toxic").cast("int")).count().collect())
    rows = labelled_texts(docs, labels, sample_docs).where("text is not null")
    sample = sampled_rows(rows, SAMPLE_CHARS, "toxic").toArrow()
    toxic = sample.column("toxic").to_numpy() == 1
    if not toxic.any() or toxic.all():
        raise ValueError("both toxic and other labelled texts are needed")
    data, offsets = utf8(sample.column("text"))
    starts, first = sentence_starts(data, offsets)
    features = _features(data, starts)
    used = np.flatnonzero(features)
    features, owner = features[used], (np.searchsorted(starts, used, "right") - 1).astype(np.int32)
    stands_for = np.where(toxic, counts[1] / toxic.sum(), counts[0] / (~toxic).sum())
    stands_for /= stands_for.sum()
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    weights, bias = np.zeros(1 << WEIGHT_BITS), -6.0
    mean, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for turn in range(1, ROUNDS + 1):
        odds = np.bincount(owner, weights[features], len(starts)) + bias
        clean = _clean_chance(odds, first)
        # How the loss of a text changes with the log of its clean chance.
        pull = np.where(toxic, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0) * stands_for
        slope = pull[text] * np.exp(-np.logaddexp(0, -odds))
        gradient = np.append(np.bincount(features, slope[owner], len(weights)), slope.sum())
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        step = RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-6)
        bias -= step[-1]
        weights -= step[:-1]
        shrink = RATE * SHRINK / (np.sqrt(spread[:-1] / (1 - 0.99**turn)) + 1e-6)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
        weights[0] = 0
    return ToxicityModel(weights.astype(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, `predicted` and `toxic_sentences` to documents, from `text` alone.

    `score` is the chance that any sentence is toxic, `predicted` is 1 from 0.5 up, and
    `toxic_sentences` holds the sentences whose own chance is as high, in order. An empty or
    null text has no sentence and scores 0. Columns of these names are replaced; every
    other column and row is kept.
    """
    added = ("score", "predicted", "toxic_sentences")
    docs = docs.drop(*added)
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            starts, first = sentence_starts(data, offsets)
            odds = shared.value.sentences(data, starts) if len(starts) else np.zeros(0)
            score = -np.expm1(_clean_chance(odds, first))
            spans: list[list[str]] = [[] for _ in range(len(score))]
            ends = np.append(starts[1:], len(data))
            for i in np.flatnonzero(odds >= 0).tolist():
                owner = int(np.searchsorted(first, i, "right")) - 1
                spans[owner].append(data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace").strip())
            new = [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(spans, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], names=[*names, *added])

    like = {"score": F.lit(0.0), "predicted": F.lit(0), "toxic_sentences": F.array(F.lit(""))}
    schema = docs.withColumns(like).schema
    for field in schema.fields:
        field.nullable = True
    return docs.mapInArrow(run, schema)
