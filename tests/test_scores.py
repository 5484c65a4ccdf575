"""Worked examples of the component formulas, on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.functions.scoring import presence_flag, round2
from repopulse.operators import community as C
from repopulse.operators import pages, popularity, stats
from repopulse.plans import health
from tests.helpers import frame


def one(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


@pytest.mark.parametrize("recent,total,expected", [(10000, None, 86.10), (None, 1_000_000, 85.73),
                                                  (None, None, 85.76), (0, None, 77.08)])
def test_popularity_tiers(spark, recent, total, expected):
    df = one(spark, "contributions_count long, subscribers_count long, dependent_repos_count long, "
                    "stargazers_count long, dependents_count long, forks_count long, recent_downloads long, "
                    "total_downloads long", (100, 50, 1000, 5000, 200, 300, recent, total))
    assert popularity.score_popularity(df).first().popularity_score == pytest.approx(expected)


def test_popularity_missing_base_is_null(spark):
    df = one(spark, "contributions_count long, subscribers_count long, dependent_repos_count long, "
                    "stargazers_count long, dependents_count long, forks_count long, recent_downloads long, "
                    "total_downloads long", (None, 50, 1000, 5000, 200, 300, 10, None))
    assert popularity.score_popularity(df).first().popularity_score is None


def test_community_parts(spark):
    df = one(spark, "homepage int, has_contributing int, has_readme int, governance int, open_issues_count long, "
                    "closed_issues_count long, open_pr_count long, closed_pr_count long, weekly_commits double, "
                    "contrib_stats int, tweet_count long, retweet_count long, reply_count long, like_count long, "
                    "quote_count long, question_count long, view_count long, answer_count long, score long, "
                    "is_answered long",
             (1, 1, 1, 1, 1, 1, 1, 1, 1.0, 1, 4, 12, 1, 4, 0, 4, 36, 12, 0, 4),
             (0, 0, 0, 0, None, None, None, None, None, None, None, 0, 0, 0, 0, 0, 0, 0, 0, 0))
    rows = C.score_community(df).collect()
    assert rows[0].fundamental_score == 20
    assert rows[0].github_activity == 20
    assert rows[0].twitter_activity == pytest.approx(12.75)
    assert rows[0].stackoverflow_activity == pytest.approx(14.75)
    assert rows[0].community_score == pytest.approx(67.5)
    assert rows[1].github_activity == 0
    assert rows[1].twitter_activity is None and rows[1].community_score is None


def test_presence_flags(spark):
    df = one(spark, "h string", ("x",), (None,), ("",), (" ",), ("\t ",))
    assert [r[0] for r in df.select(presence_flag("h")).collect()] == [1, 0, 0, 0, 0]


def test_contributor_spread(spark):
    cases = {"a/one": [100], "a/two": [30, 20, 20, 20, 10], "a/three": [55, 45], "a/four": [25, 25, 25, 25],
             "a/zero": [0, 0]}
    rows = [{"full_name": k, "contributor_id": i, "login": f"u{i}", "commits": c} for k, v in cases.items()
            for i, c in enumerate(v)]
    rows.append(dict(rows[1]))  # an exact repeat collapses
    got = {r.full_name: r.contrib_stats for r in C.contributor_spread(frame(spark, "contributor_commits", rows)).collect()}
    assert got == {"a/one": 0, "a/two": 2, "a/three": 0, "a/four": 2, "a/zero": 0}


def test_zscores(spark):
    df = one(spark, "x double", (40.0,), (60.0,), (95.0,), (None,))
    got = [r.x_zscore for r in stats.with_zscores(df, ["x"]).collect()]
    assert got == [-1.10, -0.22, 1.32, None]
    const = one(spark, "x double", (3.0,), (3.0,))
    assert [r.x_zscore for r in stats.with_zscores(const, ["x"]).collect()] == [None, None]


def test_search_terms(spark):
    repos = frame(spark, "repositories", [{"id": 1, "full_name": "a/.net"}, {"id": 2, "full_name": "a/c++"},
                                          {"id": 3, "full_name": "a/http"}])
    got = [r.social_term for r in C.with_search_terms(repos).orderBy("id").collect()]
    assert got == ["net", "c+", "a/http"]


def test_governance_tokens(spark):
    df = one(spark, "readme string", ("Our COUNCIL meets",), ("see license.",), ("",), ("the maintainers.",))
    assert [r[0] for r in df.select(C.governance_col()).collect()] == [1, 0, 0, 0]


def test_page_extraction(spark):
    rows = [
        {"source": "issues_page", "key": "a/b", "status": 200, "fetched_at": None,
         "body": '<nav><a href="x">Issues <span>3</span></a><a class="s">\n 1,262 Open\n</a>'
                 '<a><svg/> 8,227 Closed</a></nav>'},
        {"source": "nuget", "key": "n1", "status": 200, "fetched_at": None,
         "body": '<ul><li><span class="download-info-content">4.1M</span> total</li></ul>'},
        {"source": "nuget", "key": "n2", "status": 200, "fetched_at": None,
         "body": '<ul><li><span class="download-info-content">1.5K</span> total</li></ul>'},
        {"source": "nuget", "key": "n3", "status": 500, "fetched_at": None,
         "body": '<ul><li><span class="download-info-content">912</span> total</li></ul>'},
        {"source": "haxelib", "key": "h1", "status": 200, "fetched_at": None,
         "body": "<table><tr><td>0.1.0</td><td>100</td></tr><tr><td>0.2.0</td>"},
    ]
    df = frame(spark, "payloads", rows)
    counts = pages.extract_issue_pr_counts(df).first()
    assert (counts.open_issues_count, counts.closed_issues_count) == (1262, 8227)
    got = {r.key: r.total_downloads for r in pages.extract_page_downloads(df).collect()}
    assert got == {"n1": 4_100_000, "n2": 1500, "n3": None, "h1": None}


def test_overall_total_rounds_half_to_even(spark):
    df = one(spark, "security double, license double, community double, popularity double, version double",
             (45.0, 95.0, 67.5, 86.1, 30.67), (None, None, None, 62.5, None), (None, None, 67.5, None, None),
             (None, None, None, None, None))
    assert [r.health_score for r in health.with_total(df).collect()] == [65, 12, 14, 0]


def test_band_edges(spark):
    df = one(spark, "total_zscore double", (-0.5,), (0.0,), (0.5,), (None,))
    assert [r[0] for r in df.select(health.band_col()).collect()] == ["low", "mid", "high", None]


def test_round2_matches_binary_rounding(spark):
    import numpy as np
    vals = [i / 1000 for i in range(0, 3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in vals]


def test_contributor_spread_matches_sequential_count(spark):
    # Random made-up commit counts per repository, with ties, zeros and a sole author.
    rng = np.random.default_rng(11)
    repos = {f"o/r{i}": [int(x) for x in rng.integers(0, 30, rng.integers(1, 12))] for i in range(40)}
    repos["o/sole"] = [17]
    repos["o/ex"] = [30, 20, 20, 20, 10]
    rows = [{"full_name": name, "contributor_id": j, "commits": c, "fetched_at": None}
            for name, counts in repos.items() for j, c in enumerate(counts)]
    got = {r.full_name: r.contrib_stats for r in C.contributor_spread(frame(spark, "contributor_commits", rows)).collect()}
    for name, counts in repos.items():
        total, running, kept = sum(counts), 0, 0
        for c in sorted(counts, reverse=True):
            running += c
            if 100 * running < 55 * total:
                kept += 1
        assert got[name] == kept, (name, counts)
    assert got["o/ex"] == 2 and got["o/sole"] == 0


@pytest.mark.parametrize("metric", ["contributions_count", "subscribers_count", "dependent_repos_count",
                                    "stargazers_count", "dependents_count", "forks_count", "recent_downloads"])
def test_popularity_rises_with_each_metric(spark, metric):
    schema = ("contributions_count long, subscribers_count long, dependent_repos_count long, stargazers_count long, "
              "dependents_count long, forks_count long, recent_downloads long, total_downloads long")
    base = {"contributions_count": 10, "subscribers_count": 10, "dependent_repos_count": 10, "stargazers_count": 10,
            "dependents_count": 10, "forks_count": 10, "recent_downloads": 10, "total_downloads": None}
    names = [f.split()[0] for f in schema.split(", ")]
    rows = [tuple({**base, metric: v}[n] for n in names) for v in (0, 10, 1000, 10**6)]
    scores = [r.popularity_score for r in popularity.score_popularity(spark.createDataFrame(rows, schema)).collect()]
    assert scores == sorted(scores) and scores[0] < scores[-1]
