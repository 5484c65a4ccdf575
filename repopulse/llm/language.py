"""Language of documents by error-correcting output codes.

Every language has a codeword of bits.  For each bit one binary classifier over byte
n-grams predicts whether a text's language has that bit set.  Decoding weighs every bit by
the loss of its classifier's margin and picks the codeword with the least total, so a few
wrong bits do not change the answer; a close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.samples import bounded_sample_of_each
from repopulse.llm.storage import limit_text_batches
from repopulse.llm.words import text_bytes, text_slices

BITS = 16
MAX_CODE_BITS = 31
#: Of each language, so that a rare one is learnt however large the table is.
TRAINING_DOCUMENTS = 12_000
#: Steepness of the loss in a classifier's mean margin per n-gram.
SHARPNESS = 6.0
AMBIGUOUS_BELOW = 0.75
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


class LanguageModel(NamedTuple):
    """Languages, their codewords as rows of +1 and -1, and one weight column per code bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of a slice, two pads before each text, and each text's first one."""
    data, offsets = text_bytes(texts)
    folded = _FOLD[data]
    padded = np.full(len(data) + 2 * len(texts), 32, np.uint32)
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))] = folded
    offsets = offsets + 2 * np.arange(len(offsets))
    grams = padded.copy()
    grams[1:] |= padded[:-1] << np.uint32(8)
    grams[2:] |= padded[:-2] << np.uint32(16)
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64), offsets


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of +1 and -1 for ``n`` classes: all distinct splits, or a far-apart choice of them."""
    if n < 2:
        return np.ones((n, 1))
    if 2 ** (n - 1) - 1 <= MAX_CODE_BITS:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    random = np.random.RandomState(seed)
    tries = [np.where(random.rand(n, MAX_CODE_BITS) < 0.5, 1.0, -1.0) for _ in range(50)]
    return max(tries, key=lambda c: -np.max(c @ c.T - np.eye(n) * 2 * MAX_CODE_BITS))


def fit_language(labelled: DataFrame) -> LanguageModel:
    """Fit a model to a bounded frame of (lang, text).

    Each language's n-grams are counted on the executors.  A bit's classifier weighs an
    n-gram by how much likelier it is in languages with the bit set than in the others.
    """

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                total += np.bincount(_trigrams(part)[0], minlength=1 << BITS)
        share = ((total + 0.5) / (total.sum() + 0.5 * len(total))).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"lang": [key[0].as_py()], "share": [share.tobytes()]})

    rows = sorted(labelled.select("lang", "text").groupBy("lang").applyInArrow(count, "lang string, share binary").collect())
    if not rows:
        return LanguageModel([], np.ones((0, 1)), np.zeros((1 << BITS, 1), np.float32))
    shares = np.stack([np.frombuffer(r.share, np.float32) for r in rows])
    codes = codewords(len(rows))
    on, off = (codes.T > 0).astype(np.float32), (codes.T < 0).astype(np.float32)
    weights = np.zeros((1 << BITS, codes.shape[1]), np.float32)
    if len(rows) > 1:
        weights = (np.log(on @ shares / on.sum(1, keepdims=True)) - np.log(off @ shares / off.sum(1, keepdims=True))).T
    return LanguageModel([r.lang for r in rows], codes, np.ascontiguousarray(weights, np.float32))


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword by logistic loss, and its share of the likelihood of all codewords."""
    loss = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * codes[None]).sum(2)
    likelihood = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / likelihood.sum(1)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct (lang, score, ambiguous) of a text; ``und`` with score 0 for null or a text without letters."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    limit_text_batches()

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(model.languages, pa.string())
        for texts in batches:
            margins = [np.empty((0, model.weights.shape[1]))]
            for part in text_slices(texts, 1 << 17):
                grams, offsets = _trigrams(part)
                total = np.add.reduceat(model.weights[grams], offsets[:-1], axis=0)
                margins.append(total / np.diff(offsets)[:, None])
            best, score = decode(np.concatenate(margins), model.codes)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score),
                                              pa.array(score < AMBIGUOUS_BELOW)], fields=list(kind))

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four of five folds of the labelled ones.

    A fifth of the documents, by checksum of their id, is held out of training so that the
    predictions can be judged on it; a document without an id is never trained on.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labelled = docs.where(fold != 0).where("lang is not null").select("doc_id", "lang", "text")
    model = fit_language(bounded_sample_of_each(labelled, "lang", "doc_id", TRAINING_DOCUMENTS))
    found = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                        language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
