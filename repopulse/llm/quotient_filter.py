"""Counting quotient filters over word-number phrases, without loss.

A phrase of up to four numbered words is two halves of ``width`` bits each, 62 at most.  The halves are
permuted, which scatters phrases evenly and can be undone.  The leading bits of the result name
the bucket, the next ones the quotient, and the rest is the remainder, of which nothing is cut
off.  Sorted filters of one bucket merge into one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from repopulse.llm.words import mix

ROUNDS = 4
_MANY = 255


def permute(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Scatter pairs of ``width``-bit halves so that each bit depends on all others."""
    mask = np.uint64((1 << width) - 1)
    for key in range(ROUNDS):
        left, right = right, left ^ (mix(right + np.uint64(key + 1)) & mask)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``permute``."""
    mask = np.uint64((1 << width) - 1)
    for key in reversed(range(ROUNDS)):
        left, right = right ^ (mix(left + np.uint64(key + 1)) & mask), left
    return left, right


class Counts(NamedTuple):
    """Permuted phrases, in order and without repeats, and how often each occurs."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray


def summed(left: np.ndarray, right: np.ndarray, count: np.ndarray, width: int) -> Counts:
    """Order phrases and add up the counts of equal ones."""
    more = max(0, 2 * width - 64)
    leading = left << np.uint64(width - more) | right >> np.uint64(more)
    order = np.argsort(leading)
    leading, ranked = leading[order], right[order]
    if ((leading[1:] == leading[:-1]) & (ranked[1:] != ranked[:-1])).any():
        # Phrases that differ only beyond the leading 64 bits are as good as unheard of.
        order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[:len(left)])
    return Counts(left[new], right[new], np.add.reduceat(count[order], new) if len(new) else count)


def merged(filters: list[Counts], width: int) -> Counts:
    return summed(*map(np.concatenate, zip(*filters)), width) if filters else Counts(*(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64)))


def _narrow(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _wide(raw: bytes, size: int, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :size] = np.frombuffer(raw, np.uint8).reshape(n, size)
    return out.reshape(-1).view("<u8")


def packed(counts: Counts, width: int, bucket_bits: int) -> bytes:
    """The filter of one bucket: its size, one bit per entry and quotient, remainders and counts.

    Counts of 255 and more stand behind the others in full.
    """
    n, rest = len(counts.left), width - bucket_bits
    size = -(-max(0, rest - n.bit_length()) // 8)
    quotients = max(0, rest - 8 * size)
    within = counts.left & np.uint64((1 << rest) - 1)
    held = np.zeros(n + (1 << quotients), bool)
    held[(within >> np.uint64(rest - quotients)).astype(np.int64) + np.arange(n)] = True
    many = counts.count[counts.count >= _MANY]
    return b"".join([np.array([n, size, len(many)], "<i4").tobytes(), np.packbits(held).tobytes(), _narrow(within, size),
                     _narrow(counts.right, -(-width // 8)), np.minimum(counts.count, _MANY).astype(np.uint8).tobytes(), many.astype("<i8").tobytes()])


def unpacked(raw: bytes, bucket: int, width: int, bucket_bits: int) -> Counts:
    """The counts that ``packed`` wrote for a bucket."""
    n, size, many = np.frombuffer(raw, "<i4", 3).tolist()
    rest = width - bucket_bits
    quotients, right_size = max(0, rest - 8 * size), -(-width // 8)
    ends = np.cumsum([12, -(-(n + (1 << quotients)) // 8), n * size, n * right_size, n, 8 * many]).tolist()
    bits, lows, rights, small, large = (raw[a:b] for a, b in zip(ends, ends[1:]))
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))) - np.arange(n)
    low_bits = rest - quotients
    left = quotient.astype(np.uint64) << np.uint64(low_bits) | _wide(lows, size, n) & np.uint64((1 << low_bits) - 1)
    count = np.frombuffer(small, np.uint8).astype(np.int64)
    count[count == _MANY] = np.frombuffer(large, "<i8")
    return Counts(left | np.uint64(bucket << rest), _wide(rights, right_size, n), count)
