"""Toxicity scores from logistic regression on hashed word n-grams and skip-grams.

A text's features are the distinct hashes of its words, of their stems, of pairs
of adjacent words and of pairs with one word between. The FTRL-proximal updates give each
feature its own learning rate, and their L1 term leaves most weights at exactly
zero, so the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from fleetpulse.llm.tables import corpus_table
from fleetpulse.llm.textarrays import SPACE, char_classes, chunks, code_points, lower_case, mix, span_hashes, words

#: At most about this many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000
#: A feature counts if it occurs in as many of them.
LEAST_DOCUMENTS = 3
#: A longer word also counts by so many of its first letters, which its inflected forms share.
STEM_LETTERS = 4


class Weights(NamedTuple):
    """The non-zero weights by feature hash, in ascending order of the hashes, and the constant term."""

    keys: np.ndarray
    values: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the n-grams of each text (null: empty), repeated ones included, and the text each belongs to."""
    points, bounds = code_points(texts)
    kinds = char_classes()[points]
    # Punctuation ends a word, so that a word is the same before a comma.
    starts, ends, of_text = words(points, bounds, kinds < SPACE)
    points = lower_case()[points]
    own = span_hashes(points, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(of_text))
    inflected = ends - starts > STEM_LETTERS
    stems = mix(span_hashes(points, starts[inflected], starts[inflected] + STEM_LETTERS))
    hashes, texts_of = [own, stems], [text, text[inflected]]
    for step in (1, 2):
        same = text[step:] == text[:-step]
        hashes.append(mix(own[:-step] * np.uint64(2 * step + 1) + own[step:])[same])
        texts_of.append(text[step:][same])
    return (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32), np.concatenate(texts_of)


def _distinct(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in chunks(texts):
        keys, text = text_features(chunk)
        pairs = np.unique((text.astype(np.uint64) << np.uint64(32)) | keys)
        cuts = np.searchsorted(pairs >> np.uint64(32), np.arange(len(chunk) + 1))
        yield from np.split(pairs.astype(np.uint32), cuts[1:-1])


@F.arrow_udf(ArrayType(IntegerType()))
def distinct_features(texts: pa.Array) -> pa.Array:
    found = list(_distinct(texts))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *found]).view(np.int32)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, size: int, passes: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """FTRL-proximal logistic regression: weights of ``size`` binary features, and the constant term.

    ``rows`` lists the features of each example. ``alpha`` and ``beta`` set the
    learning rates, ``l1`` how much evidence a feature needs to get a weight.
    """
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size, 0.0, l1)
        return np.where(np.abs(z[at]) <= penalty, 0.0, (np.sign(z[at]) * penalty - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = [np.append(row, size) for row in rows]
    for _ in range(passes):
        for at, label in zip(rows, labels.tolist(), strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            before = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - before) / alpha * w
    found = weights(np.arange(size + 1))
    return found[:size], float(found[size])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id: their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Weights:
    """Learns from the labelled documents that aren't held out, about ``most`` of them.

    Rows without a label or text to learn from don't count; of several labels for
    one document the higher one does. Without any label every weight is 0.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    share = min(1.0, most / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "_toxic", distinct_features("text").alias("_features"))
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), F.size("_features"))
    found = ordered.select("_toxic", "_features").mapInArrow(_learned, "feature long, weight double").toArrow()
    keys, values = found["feature"].to_numpy(), found["weight"].to_numpy()
    known = keys >= 0
    return Weights(keys[known].astype(np.uint32), values[known], float(values[~known].sum()))


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The non-zero weights that the sampled rows give, in ascending order of feature, and last the constant term as feature -1."""
    rows, labels = [], []
    for batch in batches:
        lists = batch["_features"]
        flat = lists.flatten().to_numpy().view(np.uint32)
        rows += np.split(flat, np.cumsum(lists.value_lengths().to_numpy())[:-1])
        labels.append(batch["_toxic"].to_numpy())
    if not rows:
        return
    keys, counts = np.unique(np.concatenate(rows), return_counts=True)
    keys = keys[counts >= LEAST_DOCUMENTS]
    rows = [np.searchsorted(keys, row[np.isin(row, keys, assume_unique=True)]) for row in rows]
    values, bias = ftrl(rows, np.concatenate(labels).astype(float), len(keys))
    used = values != 0
    yield pa.RecordBatch.from_arrays([pa.array(np.append(keys[used].astype(np.int64), -1)), pa.array(np.append(values[used], bias))], ["feature", "weight"])


def toxicity(text: Column, weights: Weights) -> Column:
    """Score from 0 to 1 of every whole text; a null or empty text gets that of the constant term."""
    known = np.zeros(1 << 20, bool)
    known[weights.keys >> np.uint32(12)] = True
    held = SparkSession.active().sparkContext.broadcast((weights, np.packbits(known)))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        (keys, values, bias), bits = held.value
        seen = np.unpackbits(bits).view(bool)
        scores = [np.zeros(0)]
        for chunk in chunks(texts):
            features, text = text_features(chunk)
            near = np.flatnonzero(seen[features >> np.uint32(12)])
            features, text = features[near], text[near]
            at = np.searchsorted(keys, features)
            hit = at < len(keys)
            hit[hit] = keys[at[hit]] == features[hit]
            pairs = np.unique(text[hit].astype(np.int64) * (len(keys) + 1) + at[hit])
            sums = np.bincount(pairs // (len(keys) + 1), values[pairs % (len(keys) + 1)] if len(pairs) else None, len(chunk))
            scores.append(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))
        return pa.array(np.concatenate(scores))

    return scored(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of training, its score, and 1 if that is at least one half."""
    documents = corpus_table(spark, data_dir, "documents")
    weights = train(documents, corpus_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
