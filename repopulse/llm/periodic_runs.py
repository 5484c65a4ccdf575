"""Stretches of a text that repeat themselves, and the text without the repetitions.

A run is a stretch of words with period ``p``, at least two periods long, that cannot be made
longer.  Each run holds a Lyndon root: a word sequence that is smaller than all its rotations and
is the longest such sequence at its start, under one of the two directions of the words' order.
Grouping the suffixes of a text by the Lyndon sequences they start with, as the first phase of a
suffix sorter does, gives those roots for all starts at once.  How far a root's period reaches to
both sides is then a matter of longest common extensions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.storage import limit_text_batches

#: Words that a run has at least.
LEAST_WORDS = 12


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon sequence that starts at each position.

    Positions are grouped by the sequence they are known to start with, first by one symbol.
    From the greatest group down, each position in front of a group's members takes over their
    sequence, as many times as it is followed by it, and moves to a group of its own kind just
    above its old one.
    """
    first, group = np.unique(symbols, return_inverse=True)
    group, length = group.tolist(), [1] * len(first)
    members: list[list[int]] = [[] for _ in first]
    below, above = list(range(-1, len(first) - 1)), list(range(1, len(first) + 1))
    for at, g in enumerate(group):
        members[g].append(at)
    # One more than the last position before each that is in a lower group, or on the way to it.
    lower = list(range(len(group) + 1))
    current, found = len(first) - 1, [0] * len(group)
    while current >= 0:
        here = [at for at in members[current] if group[at] == current]
        for at in here:
            lower[at + 1], found[at] = at, length[current]
        followed = Counter()
        for at in here:
            while lower[at] != at:
                lower[at] = at = lower[lower[at]]
            if at:
                followed[at - 1] += 1
        moved: dict[tuple[int, int], int] = {}
        for at, times in followed.most_common():
            old = group[at]
            new = moved.get((times, old))
            if new is None:
                new = moved[times, old] = len(length)
                length.append(length[old] + times * length[current])
                members.append([])
                below[above[old]] = new
                below.append(old)
                above.append(above[old])
                above[old] = new
            group[at] = new
            members[new].append(at)
        current = below[current]
    return np.array(found)


def _names(symbols: np.ndarray) -> list[np.ndarray]:
    """For each power of two up to the length, numbers that equal stretches of so many symbols share."""
    names = [symbols]
    while 2 ** len(names) <= len(symbols):
        half = 2 ** (len(names) - 1)
        pairs = names[-1][:-half] * np.int64(len(symbols)) + names[-1][half:]
        names.append(np.unique(pairs, return_inverse=True)[1])
    return names


def _extension(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from ``left`` and ``right`` on (step 1) or just before them (step -1)."""
    length = np.zeros_like(left)
    for power in reversed(range(len(names))):
        width = 1 << power
        offset = length if step > 0 else -length - width
        inside = np.flatnonzero((left + offset >= 0) & (right + offset + width <= len(names[0])))
        a, b = (side[inside] + offset[inside] for side in (left, right))
        length[inside] += width * (names[power][a] == names[power][b])
    return length


def _runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """(start, length, period) of every run, for symbols numbered from 0 to less than their count."""
    names, at, found = _names(symbols), np.arange(len(symbols)), []
    for ordered in (symbols, -symbols):
        period = lyndon_lengths(ordered)
        start = at - _extension(names, at, at + period, -1)
        length = at + period + _extension(names, at, at + period, 1) - start
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[run])
    return np.unique(np.concatenate(found), axis=0)


def _repeating_stretches(symbols: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches outside of which no run has a symbol.

    In a run of at least ``least`` symbols and two periods, every symbol belongs to ``least // 2``
    consecutive ones that stand in the run a second time, one period on or back.
    """
    n, size = len(symbols) - least // 2 + 1, least // 2
    if n < 2:
        return []
    grams = np.zeros(n, np.int64)
    for k in range(size):
        grams = grams * np.int64(0x5851F42D4C957F2D) + symbols[k:k + n]
    order = np.argsort(grams)
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(again):
        return []
    covered = np.zeros(len(symbols) + 2, np.int64)
    starts = np.union1d(order[again], order[again + 1])
    covered[starts + 1] += 1
    covered[starts + 1 + size] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, append=False)).reshape(-1, 2)
    return [(a, b) for a, b in edges.tolist() if b - a >= least]


def word_runs(words: list[bytes], least: int = LEAST_WORDS) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` words, by start and period."""
    if len(words) < least:
        return np.empty((0, 3), np.int64)
    symbols = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    found = [_runs(np.unique(symbols[a:b], return_inverse=True)[1], least) + [a, 0, 0] for a, b in _repeating_stretches(symbols, least)]
    return np.concatenate([np.empty((0, 3), np.int64), *found])


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are not repetitions, with single spaces between them."""
    if not len(runs):
        return b" ".join(words)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(repeats) == 0).tolist()))


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Struct of a text's ``runs``, an array of (start, length, period) in words, and the ``collapsed`` text.

    Words are what ASCII white space separates.  The collapsed text has the first period of each
    run only.  A null text is an empty one; neither has runs.
    """
    limit_text_batches()

    @F.arrow_udf("runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [], []
            for text in texts:
                words = (text.as_py() or b"").split()
                runs.append(word_runs(words, least))
                collapsed.append(_collapsed(words, runs[-1]))
            start, length, period = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
            cells = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, cells), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             ["runs", "collapsed"])

    return find(text.cast("binary"))


def run_summary(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs
    start, length, period and exponent_milli are null.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text"), least).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
