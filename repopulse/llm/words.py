"""Words of Arrow text columns as 64-bit hashes, computed on whole buffers with NumPy.

A word is a run of bytes of one class of the UTF-8 text (every byte of a non-ASCII
character belongs to words in both alphabets below).  Its hash is a polynomial in its
bytes modulo 2**64, so one running sum over a buffer gives the hash of every word in it,
and a word costs no Python object.  Such polynomials are the same for some pairs of words of
a thousand letters and more, whatever the base, so long words get a digest instead.  Texts are handled in slices of half a megabyte; memory
follows the slice, or the single longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_CHUNK = 1 << 16
_LONG_WORD = 500
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


#: What each byte adds to a hash where upper and lower case differ.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Alphabet:
    """Which bytes belong to words, and the value each contributes to a hash (A-Z as a-z)."""

    def __init__(self, separators: list[int]):
        folded = np.arange(256)
        folded[65:91] += 32
        self.word = np.ones(256, bool)
        self.word[separators] = False
        self.value = mix((folded + 1).astype(np.uint64) * np.uint64(_BASE))


_LETTERS_DIGITS = {*range(48, 58), *range(65, 91), *range(97, 123)}
#: Words are what ASCII white space separates.
SPACED = Alphabet([9, 10, 11, 12, 13, 32])
#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = Alphabet([b for b in range(128) if b not in _LETTERS_DIGITS])


class Words(NamedTuple):
    """All words of some texts, in order: hash, row of the text, byte range in ``data``."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # for each row, the index of its first word; one entry more than rows
    data: np.ndarray
    offsets: np.ndarray  # byte offsets of the rows in data


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the byte offset of each row; a null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text column, each of about ``limit`` bytes or a single row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield texts.slice(at, stop - at)
        at = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of True that stays within one row."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    before[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return start, end


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        steps = np.full(max(n, 2 * _CHUNK), base, np.uint64)
        steps[0] = 1
        known[base] = np.cumprod(steps, dtype=np.uint64)
    return known[base]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hash of each byte range; ranges must be in order and not overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        stop = max(at + 1, int(np.searchsorted(start, base + _CHUNK)))
        n = int(end[stop - 1] - base)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(value[data[base:base + n]] * _powers(_BASE, n)[:n], out=total[1:])
        s = start[at:stop] - base
        out[at:stop] = (total[end[at:stop] - base] - total[s]) * _powers(_INVERSE, n)[s]
        at = stop
    for i in np.flatnonzero(end - start >= _LONG_WORD).tolist():
        out[i] = int.from_bytes(blake2b(value[data[start[i]:end[i]]].tobytes(), digest_size=8).digest(), "little")
    return mix(out)


def find_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """The words of every text of a slice."""
    data, offsets = text_bytes(texts)
    start, end = runs(alphabet.word[data], offsets)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(range_hashes(data, start, end, alphabet.value), row, start, end, first, data, offsets)


def phrase_hashes(hashes: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Hashes of the words at i, i + steps[0], i + steps[1], ... for every i where all exist."""
    n = len(hashes) - (steps[-1] if steps else 0)
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n] * np.uint64(_BASE)
    for k, step in enumerate(steps, 1):
        out += hashes[step:step + n] * np.uint64((_BASE * (2 * k + 1) ** 7) % (1 << 64))
    out += np.uint64(sum((s + 1) * 257 ** k for k, s in enumerate(steps)))
    return mix(out)


def phrases(words: Words, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrase hashes that stay within one text, with the index of their first word."""
    found = phrase_hashes(words.hashes, steps)
    reach = steps[-1] if steps else 0
    at = np.flatnonzero(words.row[:len(found)] == words.row[reach:reach + len(found)])
    return found[at], at


def hash_words(text: str, alphabet: Alphabet) -> np.ndarray:
    """Word hashes of one text."""
    return find_words(pa.array([text]), alphabet).hashes
