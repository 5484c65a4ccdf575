"""Keyword candidates, text embedding as batch inference, and nearest keywords by cosine.

The encoder is supplied by the caller as a function from a pandas Series of texts to
a list of float vectors; it runs inside an Arrow-batched pandas UDF on the executors.
``hashing_encoder`` is a small deterministic stand-in (character n-gram feature
hashing) so the jobs run without a model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse import params
from repopulse.operators.documents import latest_documents
from repopulse.sources.tables import Tables

Encoder = Callable[[pd.Series], list]


def hashing_encoder(dim: int = 64, n: int = 3) -> Encoder:
    """Encode a text as L2-normalised counts of hashed character ``n``-grams.

    The text is padded with one space on each side; each window of ``n`` code points
    (the whole padded text when it is shorter) is hashed by a polynomial over its code
    points, modulo 2^32, which is stable across processes, and counted in bucket
    ``hash % dim``.  All windows of a text are hashed at once with NumPy.
    """
    def encode(texts: pd.Series) -> list:
        out = []
        for text in texts.fillna(""):
            cps = np.frombuffer(f" {text} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            m = max(len(cps) - n + 1, 1)
            h = np.zeros(m, dtype=np.uint64)
            for j in range(min(n, len(cps))):
                h = (h * np.uint64(_HASH_MULTIPLIER) + cps[j:j + m]) & np.uint64(0xFFFFFFFF)
            v = np.bincount((h % np.uint64(dim)).astype(np.int64), minlength=dim).astype(np.float32)
            norm = float(np.linalg.norm(v))
            out.append((v / norm if norm else v).tolist())
        return out
    return encode


# Multiplier of the n-gram polynomial hash (a prime near 10^6).
_HASH_MULTIPLIER = 1_000_003


#: Documents that are ranked together, on average; their distinct words and the words' vectors are held at once.
CHUNK_DOCUMENTS = 2_000


def distinct_words(content: str, stop_words=params.STOP_WORDS) -> Column:
    """Distinct lower-case words of two or more word characters in a text column, less stop words."""
    words = F.regexp_extract_all(F.lower(F.col(content)), F.lit(r"(?U)\w+"), 0)
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.array_except(F.filter(words, lambda w: F.length(w) >= 2), stops)


def candidate_words(docs: DataFrame, stop_words=params.STOP_WORDS) -> DataFrame:
    """One row per document and distinct word, with the document's columns other than ``content``."""
    return docs.select(*[c for c in docs.columns if c != "content"], F.explode(distinct_words("content", stop_words)).alias("word"))


def embed(df: DataFrame, text_col: str, encoder: Encoder, name: str = "embedding") -> DataFrame:
    """Add ``name`` = encoder(text) computed in Arrow batches on the executors."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(texts))
    return df.withColumn(name, run(F.col(text_col)))


def unit_vector(v: Column) -> Column:
    """``v`` scaled to length 1 (as doubles); NULL for a zero or NULL vector."""
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when(norm > 0, F.transform(v, lambda x: x.cast("double") / norm))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two vectors; NULL when either has zero length."""
    return dot(unit_vector(a), unit_vector(b))


def readme_documents(repo_files: DataFrame) -> DataFrame:
    return latest_documents(repo_files.where(F.col("path") == "README.md"))


def embedded_corpus(docs: DataFrame, encoder: Encoder, stop_words=params.STOP_WORDS):
    """(document vectors, candidate rows, word vectors) for the documents given."""
    cands = candidate_words(docs, stop_words)
    doc_vecs = embed(docs, "content", encoder).drop("content")
    word_vecs = embed(cands.select("word").distinct(), "word", encoder)
    return doc_vecs, cands, word_vecs


def _matrix(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows, zeros where NULL, and which of them are not NULL."""
    known = vectors.is_valid().to_numpy()
    flat = pc.list_flatten(vectors.drop_null()).to_numpy()
    rows = np.zeros((len(known), len(flat) // max(known.sum(), 1)))
    rows[known] = flat.reshape(known.sum(), -1) if len(flat) else 0
    return rows, known


def _ranked(docs: pa.Table, words: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of each document's words, given the unit vectors of the documents and of all their words."""
    words = words.sort_by("word")
    (doc_units, doc_known), (units, known) = _matrix(docs["unit"]), _matrix(words["unit"])
    lists = docs["words"].combine_chunks()
    places = pc.index_in(pc.list_flatten(lists), value_set=words["word"].combine_chunks()).to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    of_doc, of_word, similarity, missing, rank = [], [], [], [], []
    for doc, held in enumerate(np.split(places, ends[:-1])):
        valid = known[held] & doc_known[doc]
        cosines = np.zeros(len(held))
        if valid.any():
            # A running sum adds in order, so equal vectors tie exactly.
            cosines = np.cumsum(units[held] * doc_units[doc], axis=1)[:, -1]
        best = np.lexsort((held, -np.where(np.isnan(cosines), np.inf, cosines), ~valid))[:k]
        of_doc.append(np.full(len(best), doc))
        of_word.append(held[best])
        similarity.append(cosines[best])
        missing.append(~valid[best])
        rank.append(np.arange(1, len(best) + 1))
    chosen = docs.select(["full_name", "path"]).take(np.concatenate(of_doc))
    return (chosen.append_column("word", words["word"].take(np.concatenate(of_word)))
            .append_column("similarity", pa.array(np.concatenate(similarity), mask=np.concatenate(missing)))
            .append_column("rank", pa.array(np.concatenate(rank), pa.int32())))


def chunk_words(cands: DataFrame, word_vecs: DataFrame) -> DataFrame:
    """(word_chunk, word, unit) of the distinct words of each chunk, with their vectors scaled to length 1."""
    units = word_vecs.select("word", unit_vector(F.col("embedding")).alias("unit"))
    return cands.select(F.col("chunk").alias("word_chunk"), "word").distinct().join(units, "word")


def nearest_keywords(docs: DataFrame, encoder: Encoder, k: int = params.TOPK_KEYWORDS,
                     stop_words=params.STOP_WORDS) -> DataFrame:
    """Per document, the ``k`` candidate words nearest its vector by cosine, ranked from 1.

    Documents are dealt to chunks.  A word is encoded once, and its vector is sent once to each
    chunk that holds the word instead of once to each document.  Documents without a name or
    path are left out.
    """
    docs = docs.where(F.col("full_name").isNotNull() & F.col("path").isNotNull())
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(partitions, docs.count() // CHUNK_DOCUMENTS)
    # Adaptive execution keeps a number of partitions that is given, however few bytes they have.
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("full_name", "path"), F.lit(chunks))).repartition(partitions, "chunk")
    docs = docs.withColumn("words", distinct_words("content", stop_words))
    doc_vecs, cands, word_vecs = embedded_corpus(docs, encoder, stop_words)
    words = chunk_words(cands, word_vecs)
    documents = doc_vecs.select("chunk", "full_name", "path", "words", unit_vector(F.col("embedding")).alias("unit"))
    return documents.groupBy("chunk").cogroup(words.groupBy("word_chunk")).applyInArrow(
        lambda docs, words: _ranked(docs, words, k), "full_name string, path string, word string, similarity double, rank int")


def governance_documents(repo_files: DataFrame, keywords=params.GOVERNANCE_KEYWORDS) -> DataFrame:
    """Latest documents whose path names governance or whose text carries a governance token."""
    docs = latest_documents(repo_files)
    tokens = F.split(F.lower(F.col("content")), r"(?U)\s+")
    words = F.array(*[F.lit(w) for w in sorted(set(keywords))])
    return docs.where(F.lower(F.col("path")).contains("governance")
                      | F.exists(tokens, lambda t: F.array_contains(words, t)))


# ---------------------------------------------------------------- jobs over stored tables

def keyword_candidates(spark: SparkSession, base_dir: str, stop_words=params.STOP_WORDS) -> DataFrame:
    """Candidate keywords of every documentation file."""
    return candidate_words(latest_documents(Tables(spark, base_dir).repo_files), stop_words)


def text_embed(spark: SparkSession, base_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Vectors of every README and every distinct candidate word of the READMEs."""
    enc = encoder or hashing_encoder()
    doc_vecs, _, word_vecs = embedded_corpus(readme_documents(Tables(spark, base_dir).repo_files), enc)
    docs = doc_vecs.select(F.lit("document").alias("kind"), F.col("full_name").alias("key"), "embedding")
    words = word_vecs.select(F.lit("word").alias("kind"), F.col("word").alias("key"), "embedding")
    return docs.unionByName(words)


def keyword_topk(spark: SparkSession, base_dir: str, encoder: Encoder | None = None,
                 k: int = params.TOPK_KEYWORDS) -> DataFrame:
    """The ``k`` candidate words nearest each documentation file by cosine similarity."""
    return nearest_keywords(latest_documents(Tables(spark, base_dir).repo_files), encoder or hashing_encoder(), k)


def governance_keyword_extract(spark: SparkSession, base_dir: str, encoder: Encoder | None = None,
                               k: int = params.TOPK_KEYWORDS) -> DataFrame:
    """Top keywords of governance documents, ranked by how many documents they top."""
    top = nearest_keywords(governance_documents(Tables(spark, base_dir).repo_files), encoder or hashing_encoder(), k)
    counts = top.groupBy("word").agg(F.count(F.lit(1)).alias("documents"), F.avg("similarity").alias("similarity"))
    return counts.withColumn("known", F.col("word").isin(*params.GOVERNANCE_KEYWORDS))
