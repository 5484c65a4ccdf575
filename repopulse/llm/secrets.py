"""Secrets in documents: known forms, and strings that look random.

Three patterns find assignments, access keys and hexadecimal strings.  Beyond them two
character Markov models, one of random strings and one of ordinary words and identifiers,
judge every long unbroken string, and each stretch of it, by its log-likelihood ratio.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.samples import bounded_sample
from repopulse.llm.storage import limit_text_batches
from repopulse.llm.words import runs, text_bytes, text_slices

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEYWORD = re.compile(rb"passw(?:or)?d|secret|token|api_?key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
ASSIGN_VALUE, ACCESS_LENGTH, HEX_LENGTH, RANDOM_LENGTH = 8, 16, 32, 20
TRAINING_DOCUMENTS = 4_000
#: Occurrences below which a symbol counts as seldom seen.
SELDOM = 10
#: A string or a stretch of it is random when the ratio is at least this many nats, and this many a character.
RANDOM_NATS, RANDOM_NATS_PER_CHARACTER = 12.0, 0.5

_SYMBOLS = (string.ascii_letters + string.digits + "+/_=-").encode()
_SYMBOL = np.full(256, len(_SYMBOLS), np.int64)
_SYMBOL[np.frombuffer(_SYMBOLS, np.uint8)] = np.arange(len(_SYMBOLS))
_UNBROKEN = _SYMBOL < len(_SYMBOLS)
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _pattern_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of the slice for every match of the three patterns."""
    raw, spans = data.tobytes(), []

    def rows_with(places: Iterator[int]) -> list[int]:
        return sorted({int(np.searchsorted(offsets, at, side="right")) - 1 for at in places})

    for row in rows_with(m.start() for m in KEYWORD.finditer(raw.translate(_FOLD))):
        start, end = int(offsets[row]), int(offsets[row + 1])
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(raw, start, end) if m.end() - m.start(1) >= ASSIGN_VALUE]
    for row in rows_with(m.start() for m in re.finditer(rb"AKIA", raw)):
        start, end = int(offsets[row]), int(offsets[row + 1])
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(raw, start, end) if m.end() - m.start() >= ACCESS_LENGTH]
    start, end = runs(_HEX[data], offsets)
    long = end - start >= HEX_LENGTH
    return spans + [(s, 2, e) for s, e in zip(start[long].tolist(), end[long].tolist())]


def pair_counts(strings: list[bytes]) -> np.ndarray:
    """How often each symbol follows each other one within the strings."""
    n, total = len(_SYMBOLS), np.zeros(len(_SYMBOLS) ** 2, np.int64)
    for text in strings:
        codes = _SYMBOL[np.frombuffer(text, np.uint8)]
        codes = codes[codes < n]
        total += np.bincount(codes[:-1] * n + codes[1:], minlength=n * n)
    return total.reshape(n, n)


def random_strings(count: int = 3_000, seed: int = 11) -> list[bytes]:
    """Labelled examples of secrets: random strings over the alphabets that keys are written in."""
    source = random.Random(seed)
    alphabets = ("0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
                 string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-")
    return ["".join(source.choices(alphabets[i % len(alphabets)], k=40)).encode() for i in range(count)]


def fit_ratio(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each symbol pair, random against ordinary, from a bounded frame of texts.

    Values that the patterns find are labelled random along with generated strings; every
    other unbroken string of the texts is labelled ordinary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secret, ordinary = np.zeros((2, len(_SYMBOLS), len(_SYMBOLS)), np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                data, offsets = text_bytes(part)
                inside, found = _UNBROKEN[data].copy(), []
                for start, _, end in _pattern_spans(data, offsets):
                    found.append(data[start:end][_UNBROKEN[data[start:end]]].tobytes()[-ASSIGN_VALUE:])
                    inside[start:end] = False
                start, end = runs(inside, offsets)
                secret += pair_counts(found)
                ordinary += pair_counts([data[s:e].tobytes() for s, e in zip(start.tolist(), end.tolist()) if e - s > 3])
        yield pa.RecordBatch.from_pydict({"secret": [secret.tobytes()], "ordinary": [ordinary.tobytes()]})

    parts = docs.select("text").repartition(8).mapInArrow(count, "secret binary, ordinary binary").collect()
    shape = (len(_SYMBOLS), len(_SYMBOLS))
    logs = []
    for column, more in (("secret", pair_counts(random_strings())), ("ordinary", np.zeros(shape, np.int64))):
        total = more + sum(np.frombuffer(p[column], np.int64).reshape(shape) for p in parts)
        # Where a symbol was seldom seen, what follows it is as common as it is overall.
        overall = (total.sum(0) + 0.5) / (total.sum() + 0.5 * len(total))
        logs.append(np.log((total + SELDOM * overall) / (total.sum(1, keepdims=True) + SELDOM)))
    return logs[0] - logs[1]


def _stretches(steps: list[float]) -> Iterator[tuple[int, int]]:
    """First and last character of every stretch that is random enough for each of its characters.

    A running sum of what the steps exceed the least ratio by starts anew once it is used up.
    A stretch ends where the sum was highest, and the search goes on from there.
    """
    at, start, total, best, end = 1, 0, 0.0, 0.0, 0
    while at < len(steps):
        total += steps[at] - RANDOM_NATS_PER_CHARACTER
        if total > best:
            best, end = total, at
        at += 1
        if total <= 0 or at == len(steps):
            if best > 0:
                yield start, end
                at = end + 1
            start, total, best = at - 1, 0.0, 0.0


def _random_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, ratio: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) of random strings among the bytes that are ``inside``.

    A string that is not random as a whole may hold keys behind a path or between identifiers.
    """
    start, end = runs(inside, offsets)
    long = end - start >= RANDOM_LENGTH
    start, end = start[long], end[long]
    if not len(start):
        return []
    size = end - start
    begins = np.cumsum(size) - size
    codes = _SYMBOL[data[np.repeat(start - begins, size) + np.arange(size.sum())]]
    steps = np.append(0.0, ratio[codes[:-1], codes[1:]])
    steps[begins] = 0
    nats = np.add.reduceat(steps, begins)
    hit = (nats >= RANDOM_NATS) & (nats >= RANDOM_NATS_PER_CHARACTER * size)
    spans = [(s, 3, e) for s, e in zip(start[hit].tolist(), end[hit].tolist())]
    for i in np.flatnonzero(~hit & (np.add.reduceat(steps.clip(0), begins) >= RANDOM_NATS)).tolist():
        own, first = steps[begins[i]:begins[i] + size[i]], int(start[i])
        spans += [(first + a, 3, first + b + 1) for a, b in _stretches(own.tolist())
                  if b + 1 - a >= RANDOM_LENGTH and own[a + 1:b + 1].sum() >= RANDOM_NATS]
    return spans


def secret_spans(text: Column | str, ratio: np.ndarray) -> Column:
    """Array of (kind, start, end) spans in characters, by start and then in the order of KINDS.

    What a pattern has found is not judged again; the rest of its string is.  Null and empty
    texts have none.
    """
    cell = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(part: pa.Array) -> pa.Array:
        data, offsets = text_bytes(part)
        spans = _pattern_spans(data, offsets)
        inside = _UNBROKEN[data]
        for start, _, end in spans:
            inside[start:end] = False
        spans += _random_spans(data, offsets, inside, ratio)
        rows: list[list[dict]] = [[] for _ in range(len(part))]
        if spans:
            spans.sort()
            character = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            for start, kind, end in spans:
                row = int(np.searchsorted(offsets, start, side="right")) - 1
                first = character[offsets[row]]
                rows[row].append({"kind": KINDS[kind], "start": int(character[start] - first), "end": int(character[end] - first)})
        return pa.array(rows, pa.list_(cell))

    limit_text_batches()

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def spans_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([find(part) for part in text_slices(texts)])

    return spans_of(text)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them stand."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    ratio = fit_ratio(bounded_sample(docs.select("doc_id", "text"), "doc_id", TRAINING_DOCUMENTS))
    found = docs.select("doc_id", secret_spans("text", ratio).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
