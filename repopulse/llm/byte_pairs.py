"""Encoding and decoding with byte-level BPE vocabularies.

The merges of a vocabulary are compiled into a finite-state transducer that reads bytes and
emits tokens.  Two tokens can stand side by side exactly when no merge would have joined bytes
across their border first, and a sequence whose neighbours all fit is the encoding of its text.
So the reader follows every way in which the tokens may go on, and emits those that all of them
share, a few bytes after they end.  What it can be following at a time is a state; states are
worked out when a text first leads to them.
"""

from __future__ import annotations

import base64
import gc
import os
from array import array
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.storage import limit_text_batches

#: How a text is cut into the parts that are encoded one by one.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""
#: States and parts that a Python worker keeps, roughly a kilobyte and 200 bytes each.
KNOWN_STATES, KNOWN_PARTS = 200_000, 600_000
#: Characters that are cut into parts, and tokens that are decoded, at once.
PORTION, DECODED_TOKENS = 1_000_000, 100_000
_NEVER = 1 << 40
_END, _WAYS = -1, -2


class TokenTransducer:
    """Token ids of byte strings, given each token's rank, which is its id and its place among the merges."""

    def __init__(self, ranks: dict[bytes, int], known_states: int = KNOWN_STATES):
        self._ranks, self._known_states = ranks, known_states
        self._begun = {token[:k] for token in ranks for k in range(1, len(token))}
        self._edges: tuple[dict[int, list], dict[int, list]] = {}, {-1: []}
        self._forget()

    def _forget(self) -> None:
        self._fits: dict[int, bool] = {}
        self._states: dict[tuple, dict] = {}
        self._start = self._state((((-1,), b""),))

    def _state(self, ways: tuple) -> dict:
        """Steps from a state by byte.  Its ways are (tokens from the last emitted one on, begun token)."""
        state = self._states.get(ways)
        if state is None:
            state = self._states[ways] = {_WAYS: ways}
        return state

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes a token; more where merges never make it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self._ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= self._ranks[token]:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (-1) end of a token as it is merged, and the rank that ends it.

        Nothing for a token that merges never make.
        """
        known, rank = self._edges[side], self._ranks[token]
        if rank not in known:
            edge = [(token, _NEVER)]
            while len(token) > 1 and edge:
                halves, until = self._halves(token), self._ranks[token]
                token = halves[side]
                edge = [*edge, (token, until)] if len(halves) == 2 else []
            known[rank] = edge
        return known[rank]

    def _fit(self, last: int, token: bytes) -> bool:
        """Whether a token can follow the one with id ``last``: no merge across the border comes first."""
        rank_of, starts = self._ranks.get, self._edge(token, 0)
        for a, until in self._edges[-1][last]:
            for b, then in starts:
                merge = rank_of(a + b, _NEVER)
                if merge < until and merge <= then:
                    return False
        return bool(self._edge(token, -1))

    def _matters(self, last: int, begun: bytes) -> bool:
        """Whether any token that begins like this could merge with the one with id ``last``."""
        return any(a + begun in self._begun or any(self._ranks.get(a + begun[:k], _NEVER) < until for k in range(1, len(begun) + 1))
                   for a, until in self._edges[-1][last])

    def _step(self, state: dict, byte: int) -> tuple[tuple[int, ...], dict]:
        """Tokens emitted on reading a byte, and the next state."""
        ways, read = [], bytes((byte,))
        for tokens, begun in state[_WAYS]:
            begun += read
            if begun in self._begun:
                ways.append((tokens, begun))
            rank = self._ranks.get(begun)
            if rank is not None:
                pair = (tokens[-1] + 1) << 32 | rank
                fits = self._fits.get(pair)
                if fits is None:
                    fits = self._fits[pair] = self._fit(tokens[-1], begun)
                if fits:
                    ways.append(((*tokens, rank), b""))
        first, shared = ways[0][0], 1
        while shared < len(first) and all(tokens[shared:shared + 1] == first[shared:shared + 1] for tokens, _ in ways):
            shared += 1
        # An emitted token is remembered only where it decides what may follow.
        after = tuple([((-1 if tokens[shared:] or begun and not self._matters(tokens[shared - 1], begun) else tokens[shared - 1],
                         *tokens[shared:]), begun) for tokens, begun in ways])
        state[byte] = first[1:shared], self._state(after)
        return state[byte]

    def encode(self, part: bytes) -> list[int]:
        """Ids of one part of a text."""
        if part in self._ranks:
            return [self._ranks[part]]
        if len(self._states) > self._known_states:
            self._forget()
        state, out = self._start, []
        for byte in part:
            emitted, state = state.get(byte) or self._step(state, byte)
            if emitted:
                out += emitted
        for tokens, begun in state[_WAYS]:
            if not begun:
                out += tokens[1:]
        return out


class PartTokens(dict):
    """Ids, as the bytes of 32-bit numbers, of the parts of texts seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = TokenTransducer(ranks)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KNOWN_PARTS:
            self.clear()
        self[part] = ids = array("i", self._transducer.encode(part.encode())).tobytes()
        return ids


class TokenBytes(dict):
    """Bytes of each id; an id outside the vocabulary stands for a byte that no text has."""

    def __missing__(self, token: int) -> bytes:
        return b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _ranges(characters: list[int]) -> str:
    """Ordered characters as ranges of a pattern's set."""
    ends = [(a, b) for a, b in zip([-2, *characters], [*characters, -2]) if b - a != 1]
    return "".join(f"{chr(a)}-{chr(b)}" for (_, a), (b, _) in zip(ends, ends[1:]))


@lru_cache(maxsize=1)
def part_finder() -> Callable[[str], list[str]]:
    """What cuts a text into parts, with letters and numbers as the tiktoken library knows them.

    Newer Unicode versions, which ``regex`` may follow, count further characters among them.
    Sets without those are slow, so they are left to the texts that have such characters.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes((b,)): b for b in range(256)}
    usual, exact, newer = PARTS, PARTS, set()
    for name in ("L", "N"):
        library = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}+", mergeable_ranks=single, special_tokens={})
        more = {*regex.sub(rf"\P{{{name}}}", "", every)} - {*bytes(library.encode_ordinary(every)).decode()}
        usual = usual.replace(f"{{{name}}}", rf"\p{{{name}}}")
        exact = exact.replace(f"{{{name}}}", rf"[\p{{{name}}}--[{_ranges(sorted(map(ord, more)))}]]" if more else rf"\p{{{name}}}")
        newer |= more
    usual, exact = regex.compile(usual), regex.compile(exact, regex.V1)
    return lambda text: (usual if newer.isdisjoint(text) else exact).findall(text)


def _portions(text: str) -> Iterator[str]:
    """A long text cut before single spaces, where a part always begins."""
    start = 0
    while 0 < (cut := text.find(" ", start + PORTION)):
        while 0 < cut and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


#: Python workers serve many tasks, and the parts they know stay useful.
known_parts = lru_cache(maxsize=1)(lambda path: PartTokens(read_ranks(path)))
known_bytes = lru_cache(maxsize=1)(lambda path: TokenBytes({rank: token for token, rank in read_ranks(path).items()}))


def token_ids(text: Column | str, rank_file: str) -> Column:
    """Array of a text's token ids; a null or empty text has none.  No text stands for a special token."""
    limit_text_batches()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from repopulse.llm.byte_pairs import known_parts

        ids, parts = known_parts(rank_file), part_finder()
        for texts in batches:
            # States are very many small objects without cycles, which take long to search for some.
            gc.disable()
            try:
                found = [b"".join(b"".join(map(ids.__getitem__, parts(portion))) for portion in _portions(text.as_py() or "")) for text in texts]
            finally:
                gc.enable()
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return encode(text)


def decoded_text(ids: Column | str, rank_file: str) -> Column:
    """The text of an array of token ids, null for null.

    A character may be spread over several tokens; the decoder keeps its first bytes until the
    rest comes.  Bytes that are no character, ids outside the vocabulary among them, become U+FFFD.
    """

    def text_of(tokens: pa.Array, known: TokenBytes) -> str:
        decoder = getincrementaldecoder("utf-8")("replace")
        parts = [decoder.decode(b"".join(map(known.__getitem__, tokens.slice(at, DECODED_TOKENS).to_numpy().tolist())))
                 for at in range(0, len(tokens), DECODED_TOKENS)]
        return "".join(parts) + decoder.decode(b"", final=True)

    limit_text_batches()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from repopulse.llm.byte_pairs import known_bytes

        known = known_bytes(rank_file)
        for arrays in batches:
            yield pa.array([None if ids.values is None else text_of(ids.values, known) for ids in arrays], pa.string())

    return decode(ids)


def document_token_round_trip(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to.

    The vocabulary is by default the one for many languages in TOKENIZER_DIR.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    coded = docs.select("doc_id", token_ids("text", path).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(decoded_text("ids", path), 256).alias("decoded_sha256"))
