"""Packing of documents into training sequences by best-fit decreasing.

Documents become token ids where they lie and are cut into full windows and a rest.  Rests
are packed longest first, each into the open sequence with the least room that still holds
it, which a segment tree over remaining capacities finds.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.storage import limit_text_batches, stored
from repopulse.llm.words import EXACT, range_hashes, text_bytes, text_slices

WINDOW = 1024
END_OF_TEXT = 0
#: Pieces packed together; larger groups pad less, and one task holds one group.
GROUP_PIECES = 10_000
#: Words whose ids a Python worker keeps, about 50 bytes each.
KNOWN_WORDS = 1_500_000
#: Larger slices repeat more words.
SLICE_BYTES = 8 << 20


#: How byte-level BPE cuts a text into the parts that it encodes one by one.
PARTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where they are cut, and each text's first piece.

    Cuts are before every space that surely follows a visible character.

    Byte-level BPE never joins such a character to the space, so a text's ids are those of
    its pieces.  Characters that may be white space themselves are left uncut.
    """
    data, offsets = text_bytes(texts)
    last, second, third = (np.concatenate([np.zeros(k, np.uint8), data])[:len(data)] for k in (1, 2, 3))
    hidden = (last <= 32) | ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
    hidden |= (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    cut = np.append((data == 32) & ~hidden, True)
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    return data, cuts, np.searchsorted(cuts, offsets)


class WordTokens:
    """Token ids of texts, encoding each distinct word once.

    The vocabulary is a tokenizer JSON file of byte-level BPE, whose merges are in the order
    of their ids.
    """

    _between = "\0cut\0"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._special = {t["content"]: t["id"] for t in content["added_tokens"]}
        names = _byte_names()
        ranks = {bytes(map(names.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items()
                 if token not in self._special}
        self._cut_id = 1 + max([*ranks.values(), *self._special.values()])
        self._encoding = tiktoken.Encoding("words", pat_str=PARTS, mergeable_ranks=ranks,
                                           special_tokens=self._special | {self._between: self._cut_id})
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._spans, self._ids = np.empty(0, np.uint64), np.empty((0, 2), np.int64), np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode all words in one call, with a token of its own between them."""
        # A word that has the string of that token in it is encoded by itself.
        alone = {i: self._encoding.encode(word, allowed_special=set(self._special), disallowed_special=())
                 for i, word in enumerate(words) if self._between in word}
        ids = self._encoding.encode_to_numpy(self._between.join("" if i in alone else word for i, word in enumerate(words)), allowed_special="all")
        ends = np.append(np.flatnonzero(ids == self._cut_id), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        for i, own in alone.items():
            starts[i], ends[i] = len(ids), len(ids) + len(own)
            ids = np.append(ids, np.array(own, ids.dtype))
        spans = np.stack([starts + len(self._ids), ends - starts], axis=1)
        self._ids = np.concatenate([self._ids, ids])
        self._hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(self._hashes, kind="stable")
        self._hashes, self._spans = self._hashes[order], np.concatenate([self._spans, spans])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it."""
        if len(self._hashes) > KNOWN_WORDS:
            self._forget()
        data, cuts, first = _pieces(texts)
        hashes = range_hashes(data, cuts[:-1], cuts[1:], EXACT)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        words, which = ranked[new], np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        at = np.searchsorted(self._hashes, words)
        missing = np.flatnonzero(np.append(self._hashes, 0)[at] != words if len(self._hashes) else np.ones(len(words), bool))
        if len(missing):
            strings = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
            self._learn(words[missing], strings.take(pa.array(order[new][missing])).to_pylist())
        start, length = self._spans[np.searchsorted(self._hashes, words)][which].T
        ends = np.append(0, np.cumsum(length))
        at = np.repeat(start - ends[:-1], length) + np.arange(ends[-1])
        return self._ids[at], ends[first]


#: Python workers serve many tasks, and the words they know stay useful.
known_tokens = lru_cache(maxsize=1)(lambda path: WordTokens(path))


def token_windows(text: Column | str, tokenizer_file: str, window: int = WINDOW) -> Column:
    """Array of (start, length, ids) windows of a text's tokens and the end-of-text id.

    All windows but the last are full; ``ids`` holds little-endian 32-bit numbers.  A null
    or empty text is one window with the end-of-text id alone.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(part: pa.Array, tokens: WordTokens) -> pa.Array:
        ids, first = tokens.encode(part)
        sizes = np.diff(first) + 1
        count = -(-sizes // window)
        firsts = np.append(0, np.cumsum(count))
        start = window * (np.arange(firsts[-1]) - np.repeat(firsts[:-1], count))
        length = np.minimum(window, np.repeat(sizes, count) - start)
        raw = memoryview(ids.tobytes())
        pieces = [b"".join([raw[4 * i:4 * j], end]) for i, j in zip(first[:-1].tolist(), first[1:].tolist())]
        windows = [piece[c:c + 4 * window] for piece in pieces for c in range(0, len(piece), 4 * window)]
        cells = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(windows, pa.binary())],
                                           ["start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), cells)

    limit_text_batches()

    @F.arrow_udf("array<struct<start bigint, length bigint, ids binary>>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from repopulse.llm.packing import known_tokens

        tokens = known_tokens(tokenizer_file)
        for texts in batches:
            yield pa.concat_arrays([cut(part, tokens) for part in text_slices(texts, SLICE_BYTES)])

    return windows(text)


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not self._count[node]
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room


def best_fit(lengths: list[int], capacity: int = WINDOW) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, for lengths in descending order."""
    open_sequences, sequences, offsets, used = OpenSequences(capacity), [], [], 0
    for length in lengths:
        sequence, room = open_sequences.take(length) or (used, capacity)
        used += sequence == used
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            open_sequences.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to a fixed frame of (doc_id, start, length, ...) pieces.

    Pieces are dealt by a hash of all columns into groups of about ``group_pieces``, each packed by itself.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        sequences, offsets = best_fit(table["length"].to_pylist(), capacity)
        first = key[0].as_py() << 32
        return (table.drop_columns("group").append_column("sequence_id", pa.array([first + s for s in sequences], pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all documents with their place in training sequences of at most 1024 tokens."""
    windows = docs.select("doc_id", token_windows("text", tokenizer_file).alias("windows"))
    tokens = F.element_at("windows", -1)
    # Every document has a window.  A plain inline would first filter by their number, for which Spark encodes each text once more.
    pieces = windows.select("doc_id", (tokens["start"] + tokens["length"]).alias("doc_tokens"), F.inline_outer("windows"))
    return pack(stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces"))


def document_packing(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Training sequences of all documents; the tokenizer is by default the one in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
