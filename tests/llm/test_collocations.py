"""Collocations against plain counting; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from repopulse.llm import collocations
from repopulse.llm.quotient_filter import merged, packed, permute, restore, summed, unpacked


def by_counting(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates, rows = [p for p in f if len(p) > 1 and f[p] >= least], []
        longer = defaultdict(int)
        for p in candidates:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i:i + n]] = max(longer[p[i:i + n]], f[p])
        for p in candidates:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * longer[p] < 80 * f[p]:
                rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(collocations, "BUCKET_PHRASES", 3_000)
    chance = random.Random(2)
    words = ["new", "York", "city", "of", "the", "é", "É", "\0", "\x1c", "x.y", "the\tend", "a,", "b!", "c\r", "D\n", *map(str, range(40))]
    texts = [" ".join(chance.choices(words, weights=range(len(words), 0, -1), k=chance.randrange(200))) for _ in range(500)]
    docs = [(chance.choice(["en", "de", None, "und"]), text) for text in texts] + [("en", None), ("en", ""), ("xx", "one two"), ("en", "the " * 30_000)]
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "lang string, text string, ids int, word string").repartition(3)
    for least, top in ((5, 40), (30, 2_000)):
        assert sorted(map(tuple, collocations.collocations(table, least, top).collect())) == by_counting(docs, least, top)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_filters_keep_every_phrase_and_count():
    rng = np.random.default_rng(1)
    for width, bucket_bits in ((2, 0), (2, 2), (9, 3), (36, 8), (62, 10)):
        halves = [rng.integers(0, 2**min(width, 12), 5_000).astype(np.uint64) << np.uint64(max(0, width - 12)) for _ in range(2)]
        counts = rng.integers(1, 400, 5_000)
        scattered = permute(*halves, width)
        assert all((a == b).all() for a, b in zip(restore(*scattered, width), halves))
        whole, read = summed(*scattered, counts, width), []
        for part in (slice(0, 2_000), slice(2_000, None)):
            each = summed(*(side[part] for side in scattered), counts[part], width)
            bucket = each.left >> np.uint64(width - bucket_bits) if bucket_bits else np.zeros(len(each.left), np.uint64)
            for b in np.unique(bucket):
                raw = packed(type(each)(*(column[bucket == b] for column in each)), width, bucket_bits)
                read.append(unpacked(raw, int(b), width, bucket_bits))
        assert all((a == b).all() for a, b in zip(merged(read, width), whole))
