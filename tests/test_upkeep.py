"""Missing evidence, abandoned packages and unusual stars, on small tables and against plain Python."""

import os

import numpy as np
from repopulse.operators.downloads import package_download_lookup
from repopulse.operators.gaps import missing_evidence
from repopulse.operators.stars import star_anomalies, star_excess
from repopulse.sources.tables import Tables
from tests.helpers import day, frame


def test_missing_evidence_and_its_reason(spark):
    # Made-up pages and answers.
    page = "<html><body><a>3 Open</a><a>{} Closed</a></body></html>"
    payload = lambda source, key, at, body, status=200: {"source": source, "key": key, "fetched_at": day(at), "body": body, "status": status}
    payloads = [payload("issues_page", "o/a", 1, page.format(4)), payload("pulls_page", "o/a", 1, page.format(4)),
                payload("pulls_page", "o/a", 2, page.format("no")), payload("issues_page", "o/b", 3, None, 404),
                payload("rubygems", "gem", 1, '{"total_downloads": 7}'), payload("rubygems", "Gem", 5, "{}"), payload("contributors", "o/b", 1, "x")]
    packages = [{"id": i, "platform": p, "name": n} for i, (p, n) in enumerate(
        [("Rubygems", "gem"), ("Rubygems", "Gem"), ("Rubygems", "Gem"), ("Pypi", "p"), ("NuGet", "n")])]
    found = missing_evidence(
        frame(spark, "repositories", [{"id": 1, "full_name": "o/a"}, {"id": 2, "full_name": "o/b"}]), frame(spark, "packages", packages),
        frame(spark, "payloads", payloads), frame(spark, "contributor_commits", [{"full_name": "o/a", "commits": 1}]),
        frame(spark, "scorecards", [{"date": "2024-01-01", "repo": ("github.com/o/b", "c")}]))
    found = [(r.source, r.key, r.reason, r.last_fetched_at and r.last_fetched_at.day) for r in found.collect()]
    assert sorted(found, key=str) == sorted([
        ("pulls_page", "o/a", "failed", 3), ("scorecard", "o/a", "never", None), ("issues_page", "o/b", "failed", 4),
        ("pulls_page", "o/b", "never", None), ("contributors", "o/b", "never", None), ("rubygems", "Gem", "failed", 6),
        ("nuget", "n", "never", None)], key=str)


def test_star_excess_is_that_of_a_least_squares_fit(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        counts = ["stargazers_count", "forks_count", "subscribers_count", "contributions_count"]
        rows = [r for r in Tables(spark, base).repositories.select("id", *counts).collect() if all(r[c] is not None and r[c] >= 0 for c in counts)]
        logs = np.log1p(np.array([[r[c] for c in counts] for r in rows], float))
        sides = np.column_stack([np.ones(len(logs)), logs[:, 1:]])
        fitted = sides @ np.linalg.lstsq(sides, logs[:, 0])[0]
        excess = (logs[:, 0] - fitted) / (logs[:, 0] - fitted).std()
        found = {r.id: r for r in star_anomalies(spark, base).collect()}
        assert set(found) == {r.id for r in rows}
        assert np.allclose([found[r.id].excess for r in rows], excess) and np.allclose([found[r.id].expected_stars for r in rows], np.expm1(fitted))


def test_stars_that_other_counts_explain_fully(spark):
    rows = [{"id": i, "stargazers_count": i, "forks_count": i, "subscribers_count": i, "contributions_count": 5} for i in range(4)]
    found = star_excess(frame(spark, "repositories", rows + [{"id": 9, "stargazers_count": 3}])).collect()
    assert [(r.id, round(r.expected_stars, 6), r.excess) for r in sorted(found)] == [(i, float(i), None) for i in range(4)]
    assert star_excess(frame(spark, "repositories", [])).collect() == []
