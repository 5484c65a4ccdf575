"""Related repositories against counting by hand; people and repositories are made up for the test."""

import random
from collections import Counter

from repopulse.operators.related import related_repositories
from tests.helpers import frame


def test_related_repositories_match_counting_with_one_person_everywhere(spark):
    chance = random.Random(1)
    names = [f"org/{chance.choice('aZé')}{i}" for i in range(150)]
    members = {(name, 0) for name in names[:120]} | {(chance.choice(names), chance.randrange(1, 80)) for _ in range(500)}
    rows = [{"full_name": name, "contributor_id": person, "commits": i} for i in (1, 2) for name, person in members]
    rows += [{"full_name": name, "commits": 5} for name in names] + [{"full_name": "org/alone", "contributor_id": 999, "commits": 1}]
    people = {name: {p for n, p in members if n == name} for name in names}
    expected = set()
    for name in names:
        shared = Counter({other: len(people[name] & people[other]) for other in names if other != name})
        best = sorted((-n, other.encode(), other) for other, n in shared.items() if n)[:5]
        expected |= {(name, other, position, -n) for position, (n, _, other) in enumerate(best, 1)}
    found = related_repositories(frame(spark, "contributor_commits", rows).repartition(4), block=16, spread=3).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_nobody_known(spark):
    assert related_repositories(frame(spark, "contributor_commits", [{"full_name": "org/a", "commits": 1}])).collect() == []
