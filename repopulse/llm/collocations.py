"""Phrases of two to four words whose words belong together.

Words that are common enough get numbers, so that a phrase is a short number itself.  Each slice
of texts counts its phrases in counting quotient filters, one per bucket of permuted phrases;
filters of a bucket are merged across slices.  No phrase can be more common than its words, so
phrases with a rare word are never counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.quotient_filter import Counts, merged, packed, permute, restore, summed, unpacked
from repopulse.llm.storage import limit_text_batches, stored

LONGEST = 4
#: Occurrences that a phrase needs, how much of them may lie in one longer phrase, and phrases reported per language.
LEAST, INSIDE_PERCENT, TOP = 30, 80, 2_000
#: Text that is counted together, and phrases that a bucket is meant for.
SLICE_BYTES, BUCKET_PHRASES = 12 << 20, 2_000_000
#: Groups in which words are numbered.
NUMBERED = 256
_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def _coded(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, how often each occurs, and the texts as numbers of words from 1; 0 ends a piece."""
    words = "\n".join(texts).encode().lower().translate(_PIECES).replace(b"\n", b" \n ").split(b" ")
    first = np.fromiter(map({b"": -1, b"\n": 0}.setdefault, words, count(1)), np.int64, len(words))
    distinct, codes, counts = np.unique(np.append(first[first >= 0], 0), return_inverse=True, return_counts=True)
    return [words[i - 1] for i in distinct[1:].tolist()], counts[1:], codes[:-1]


def text_slices(texts: DataFrame) -> DataFrame:
    """(slice, lang, n_words, words, counts, codes) for slices of the texts of one language each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, numbers = defaultdict(list), 0, count(TaskContext.get().partitionId() << 32)

        def slices() -> Iterator[pa.RecordBatch]:
            for lang, held in waiting.items():
                words, counts, codes = _coded(held)
                yield pa.RecordBatch.from_pydict({
                    "slice": [next(numbers)], "lang": [lang], "n_words": [int(counts.sum())], "words": pa.array([words], pa.list_(pa.binary())).cast(
                        pa.list_(pa.string())), "counts": pa.array([counts], pa.list_(pa.int64())), "codes": [codes.astype("<i4").tobytes()]})

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                waiting[lang].append(text.as_py())
                size += len(waiting[lang][-1])
                if size >= SLICE_BYTES:
                    yield from slices()
                    waiting.clear()
                    size = 0
        yield from slices()

    return texts.mapInArrow(cut, "slice bigint, lang string, n_words bigint, words array<string>, counts array<bigint>, codes binary")


def numbered_words(slices: DataFrame, least: int) -> DataFrame:
    """(lang, word, f, id) of words with at least ``least`` occurrences in a language; ids are close to dense."""
    each = slices.select("lang", F.inline(F.arrays_zip("words", "counts")).alias("word", "n"))
    common = each.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBERED))
    place = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word"))
    return common.withColumn("group", group).withColumn("id", (place - 1) * NUMBERED + F.col("group") + 1).drop("group")


def phrase_counts(slices: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(ids, f) of every phrase of two to four numbered words with at least ``least`` occurrences."""
    highest, total = words.agg(F.max("id")).first()[0] or 1, slices.agg(F.sum("n_words")).first()[0] or 0
    bits = highest.bit_length()
    width, bucket_bits = 2 * bits, min(2 * bits, (total * (LONGEST - 1) // BUCKET_PHRASES).bit_length())

    def phrases(ids: np.ndarray) -> Counts:
        padded = np.concatenate([ids, np.zeros(LONGEST, ids.dtype)]).astype(np.uint64)
        nth = [padded[k:k + len(ids)] for k in range(LONGEST)]
        found, whole = [], nth[0] > 0
        for n in range(1, LONGEST):
            whole = whole & (nth[n] > 0)
            a, b, c, d = (nth[k][whole] if k <= n else np.uint64(0) for k in range(LONGEST))
            left = a << np.uint64(bits) | b
            found.append((left, np.broadcast_to(c << np.uint64(bits) | d, left.shape)))
        left, right = permute(*map(np.concatenate, zip(*found)), width)
        return summed(left, right, np.ones(len(left), np.int64), width)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, places, ids in zip(*(batch.column(c) for c in ("codes", "places", "ids"))):
                codes = np.frombuffer(codes.as_buffer(), "<i4")
                id_of = np.zeros(codes.max(initial=0) + 1, np.int64)
                id_of[places.values.to_numpy() + 1] = ids.values.to_numpy()
                found = phrases(id_of[codes])
                bucket = (found.left >> np.uint64(width - bucket_bits)).astype(np.int64)
                present, starts = np.unique(bucket, return_index=True)
                parts = [Counts(*(column[a:b] for column in found)) for a, b in zip(starts, [*starts[1:], len(bucket)])]
                yield pa.RecordBatch.from_pydict({"bucket": present, "filter": pa.array([packed(p, width, bucket_bits) for p in parts], pa.binary())})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = merged([], width), [], 0
        for batch in batches:
            for raw in batch.column("filter"):
                waiting.append(unpacked(raw.as_py(), key[0].as_py(), width, bucket_bits))
                size += len(waiting[-1].left)
                if size > len(total.left) + BUCKET_PHRASES // 2:
                    total, waiting, size = merged([total, *waiting], width), [], 0
        total = merged([total, *waiting], width)
        often = total.count >= least
        halves = restore(total.left[often], total.right[often], width)
        ids = np.stack([part for half in halves for part in (half >> np.uint64(bits), half & np.uint64((1 << bits) - 1))], axis=1).astype(np.int64)
        ends = pa.array(np.append(0, np.cumsum((ids > 0).sum(axis=1))), pa.int32())
        yield pa.RecordBatch.from_pydict({"ids": pa.ListArray.from_arrays(ends, pa.array(ids[ids > 0])), "f": total.count[often]})

    each = slices.select("slice", "lang", F.posexplode("words").alias("place", "word"))
    known = each.join(words, ["lang", "word"]).groupBy("slice").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    coded = slices.select("slice", "codes").join(known, "slice").select("codes", F.col("known.place").alias("places"), F.col("known.id").alias("ids"))
    return coded.mapInArrow(count_phrases, "bucket bigint, filter binary").groupBy("bucket").applyInArrow(merge, "ids array<bigint>, f bigint")


def scored_phrases(counts: DataFrame, words: DataFrame) -> DataFrame:
    """(ids, a, l, r, score) of all phrases, each cut in two where its parts are least bound to each other."""
    parts = counts.unionByName(words.select(F.array("id").alias("ids"), "f"))
    cuts = counts.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("first"), F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("rest"))
    for name, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(parts.select(F.col("ids").alias(part), F.col("f").alias(name)), part)
    score = F.expr("(2000000 * cast(a as decimal(30, 0))) div (l + r)")
    least = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return least.select("ids", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language.
    A phrase found mostly inside one longer phrase is left out.  Documents without a language
    count as ``und``, null texts as empty.
    """
    limit_text_batches()
    slices = stored(text_slices(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))), "slices")
    words = stored(numbered_words(slices, least), "words")
    counts = stored(phrase_counts(slices, words, least), "phrases")

    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))")
    longer = counts.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("longer"))
    mostly = F.col("longer").cast("decimal(30, 0)") * 100 >= F.col("a").cast("decimal(30, 0)") * INSIDE_PERCENT
    kept = scored_phrases(counts, words).join(longer, "ids", "left").where(F.col("longer").isNull() | ~mostly)

    spelled = kept.select("*", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids", "a", "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (spelled.withColumn("phrase", F.array_join("words.word", " ")).withColumn("rank", F.row_number().over(best).cast("bigint"))
              .where(F.col("rank") <= top))
    return ranked.join(slices.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases that belong together in the documents of each language."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
