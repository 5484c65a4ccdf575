"""Periodic runs against all stretches by brute force; the texts are made up for the tests."""

import random
from hashlib import sha256

import pytest

from repopulse.llm import periodic_runs


def every_run(words, least):
    """All (start, length, period): the smallest period of a stretch that no neighbour extends."""
    runs = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(2 * period, least) and not any(
                    all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period)):
                runs.add((start, end - start, period))
            start = end - period + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_texts():
    chance = random.Random(3)
    for _ in range(400):
        words = chance.choices("a b c d".split()[:chance.randint(1, 4)], k=chance.randrange(60))
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(words) + 1)
            words[at:at] = words[at:at + chance.randrange(1, 9)] * chance.randrange(1, 5)
        yield " ".join(words)
    fibonacci = ["a", "b"]
    for _ in range(9):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    yield from (fibonacci[-1], "x " * 20_000, "a b c " * 4 + "c" + " a b c" * 4)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_brute_force(least):
    for text in made_texts():
        if len(text) < 5_000:
            assert list(map(tuple, periodic_runs.word_runs(text.encode().split(), least))) == every_run(text.split(), least), text


def test_lyndon_lengths_match_their_definition():
    chance = random.Random(4)
    for _ in range(300):
        symbols = chance.choices(range(chance.randint(1, 5)), k=chance.randint(1, 25))
        lyndon = lambda s: all(s < s[k:] for k in range(1, len(s)))
        expected = [max(n for n in range(1, len(symbols) - i + 1) if lyndon(symbols[i:i + n])) for i in range(len(symbols))]
        assert periodic_runs.lyndon_lengths(periodic_runs.np.array(symbols)).tolist() == expected


def test_summary_of_documents(spark):
    texts = [None, "", " \t", "one two", "a b " * 7 + "end", "A b " * 30, *made_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as runs", "2 as found")
    rows = {row.doc_id: row for row in periodic_runs.run_summary(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    digest = lambda text: sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words, 12) if len(words) < 5_000 else [(0, len(words), 1)]
        kept = [w for at, w in enumerate(words) if not any(s + p <= at < s + n for s, n, p in runs)]
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        exponent = None if period is None else 1000 * length // period
        assert rows[i][1:] == (len(runs), start, length, period, exponent, digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(" ".join(kept)))


def test_no_documents(spark):
    assert periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []
