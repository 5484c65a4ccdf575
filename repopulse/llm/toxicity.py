"""Toxicity of documents: logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal online learning.  Every coordinate has its own
learning rate, and the L1 term leaves most weights at exactly zero, so the fitted model is
a few thousand numbers that travel to the executors with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.samples import bounded_sample
from repopulse.llm.storage import limit_text_batches
from repopulse.llm.words import ALPHANUMERIC, Words, distinct, find_words, phrases, text_slices

BITS = 20
#: Single words, word pairs, pairs with one word between them, and triples.
GRAMS = ((), (1,), (2,), (1, 2))
TRAINING_DOCUMENTS = 8_000
TOXIC_FROM = 0.7


class ToxicityModel(NamedTuple):
    """Non-zero weights of a fitted model and its intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float


def _gram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and row of every gram of a slice of texts."""
    index, row = [], []
    for steps in GRAMS:
        hashes, at = phrases(words, steps)
        index.append((hashes >> np.uint64(64 - BITS)).astype(np.int64))
        row.append(words.row[at])
    return np.concatenate(index), np.concatenate(row)


def document_features(texts: pa.Array) -> pa.Array:
    """The distinct feature numbers of each text."""
    values, sizes = [], []
    for part in text_slices(texts):
        index, row = _gram_features(find_words(part, ALPHANUMERIC))
        found = distinct((row << BITS) | index)
        values.append((found & ((1 << BITS) - 1)).astype(np.int32))
        sizes.append(np.bincount(found >> BITS, minlength=len(part)))
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *values]))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 3.0,
             beta: float = 1.0, l1: float = 20.0, l2: float = 0.0) -> ToxicityModel:
    """FTRL-proximal logistic regression on examples given as distinct feature numbers.

    Toxic examples are rare, so each counts as much as there are clean ones for it.
    """
    toxic = labels.sum()
    share = (len(labels) - toxic) / toxic if 0 < toxic < len(labels) else 1.0
    bias = 1 << BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(index: np.ndarray) -> np.ndarray:
        shrunk = z[index]
        slack = np.where(index == bias, 0.0, l1)
        return np.where(np.abs(shrunk) <= slack, 0.0,
                        -(shrunk - np.sign(shrunk) * slack) / ((beta + np.sqrt(n[index])) / alpha + l2))

    for _ in range(passes):
        for features, label in zip(examples, labels):
            index = np.append(features, bias)
            w = weights(index)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            gradient *= share if label else 1.0
            seen = n[index]
            z[index] += gradient - (np.sqrt(seen + gradient ** 2) - np.sqrt(seen)) / alpha * w
            n[index] = seen + gradient ** 2
    final = weights(np.arange(bias + 1))
    index = np.flatnonzero(final[:bias])
    return ToxicityModel(index, final[index], float(final[bias]))


def fit_toxicity(labelled: DataFrame, **settings) -> ToxicityModel:
    """Fit a model to a bounded frame of (doc_id, text, toxic).

    The features are computed wherever the texts lie; only they, and no text, meet in the
    one task that fits the model.  With no labelled row the model is neutral (score 0.5).
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        column = table["features"].combine_chunks()
        values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
        model = fit_ftrl(np.split(values, ends[:-1]), table["toxic"].to_numpy(), **settings)
        yield pa.RecordBatch.from_pydict({"index": pa.array([model.index], pa.list_(pa.int64())),
                                          "weight": pa.array([model.weight], pa.list_(pa.float64())),
                                          "intercept": [model.intercept]})

    limit_text_batches()
    features = F.arrow_udf(document_features, "array<int>")
    examples = labelled.select("doc_id", F.col("toxic").cast("double").alias("toxic"),
                               features("text").alias("features"))
    fitted = (examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "toxic")
              .select("toxic", "features")
              .mapInArrow(fit, "index array<bigint>, weight array<double>, intercept double").collect())
    if not fitted:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    index, weight, intercept = fitted[0]
    return ToxicityModel(np.array(index, np.int64), np.array(weight), intercept)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; each gram counts once however often it occurs.

    Null and empty texts get the score of the intercept alone.
    """

    limit_text_batches()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(1 << BITS, np.float32)
        weight[model.index] = model.weight
        for texts in batches:
            scores = [np.empty(0)]
            for part in text_slices(texts):
                index, row = _gram_features(find_words(part, ALPHANUMERIC))
                active = np.flatnonzero(weight[index])
                found = distinct((row[active] << BITS) | index[active])
                total = np.bincount(found >> BITS, weight[found & ((1 << BITS) - 1)], len(part)) + model.intercept
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.array(np.concatenate(scores))

    return score(text)


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, text, toxic) of about ``limit`` labelled documents.

    A document labelled more than once is toxic if any of its labels says so.  Only the
    sampled labels, at most about ``limit`` short rows, are broadcast to the documents.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", limit)), "doc_id").limit(2 * limit)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two of three folds of the labels.

    A third of the documents, by checksum of their id, is held out of training so that the
    scores can be judged on it; a document without an id is never trained on.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(labelled_documents(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
