"""Download totals, falling checks, file selection and name lookup on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from repopulse.operators import catalog, documents, downloads, maintainers, security
from repopulse.sources.tables import table_path
from tests.helpers import day, frame


def test_every_platform_has_its_download_source(spark):
    packages = [{"id": i, "name": name, "platform": platform, "package_uuid": uuid} for i, (name, platform, uuid) in enumerate([
        ("py", "Pypi", None), ("left", "NPM", None), ("pad", "NPM", None), ("gg", "Cran", None), ("Jl", "Julia", "u1"),
        ("ring", "Clojars", None), ("core", "Clojars", None), ("old", "Clojars", None), ("numba", "Conda", None),
        ("gem", "Rubygems", None), ("crate", "Cargo", None)])]
    end = dt.date(2024, 6, 30)
    daily = [("NPM", "left", end, 7), ("Cran", "gg", end, 5), ("Cran", "gg", dt.date(2023, 1, 1), 20), ("Julia", "u1", end, 3)]
    versions = [("Clojars", "ring/ring", "1", 10, 0), ("Clojars", "ring/ring", "1", 12, 1), ("Clojars", "ring/ring", "2", 5, 0),
                ("Clojars", "org/core", "1", 9, 0), ("Clojars", "core/core", "1", 1000, 0), ("Conda", "numba", "1", 4, 0)]
    payloads = [("npm", "left", '{"downloads": 99}'), ("npm", "pad", '{"downloads": 8}'), ("clojars", "old/old", '{"1": 2, "2": 3}'),
                ("rubygems", "gem", '{"total_downloads": 30}')]
    event = {"package": "py", "downloaded_at": dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)}
    facts = downloads.download_facts(
        frame(spark, "packages", packages), frame(spark, "download_events", [event | {"event_id": i} for i in (1, 1, 2)]),
        frame(spark, "daily_downloads", [dict(zip(("platform", "package", "day", "downloads"), r)) | {"fetched_at": day(0)} for r in daily]),
        frame(spark, "payloads", [dict(zip(("source", "key", "body"), r)) | {"status": 200, "fetched_at": day(0)} for r in payloads]),
        frame(spark, "package_groups", [{"project_id": 6, "group_name": "org"}, {"project_id": 5, "group_name": None}]),
        frame(spark, "version_downloads", [dict(zip(("platform", "package", "version", "downloads"), r)) | {"fetched_at": day(r[4])} for r in versions]))
    assert {r.package: (r.total_downloads, r.recent_downloads) for r in facts.collect()} == {
        "py": (None, 2), "left": (None, 7), "pad": (None, 8), "gg": (25, 5), "Jl": (None, 3), "ring": (17, None),
        "core": (9, None), "old": (5, None), "numba": (4, None), "gem": (30, None), "crate": (None, None)}


def test_only_falls_between_conclusive_scores_are_reported(spark):
    def report(date, *scores, commit="c"):
        return {"date": date, "repo": ("github.com/o/a", commit), "score": 5.0,
                "checks": [("Fuzzing", s, None, None, None) for s in scores]}

    rows = [report(f"2024-0{i + 1}-01", s) for i, s in enumerate([8, -1, 5, 5, 7])]
    rows += [report("2024-06-01", 0, 6), report("2024-06-01", 9, commit=None), report("not a date", 0)]
    got = [(str(r.report_date), r.commit, r.score, str(r.previous_date), r.previous_score)
           for r in security.falling_checks(frame(spark, "scorecards", rows)).collect()]
    assert sorted(got) == [("2024-03-01", "c", 5, "2024-01-01", 8), ("2024-06-01", "c", 6, "2024-06-01", 9)]


def test_one_person_with_most_commits_carries_a_repository(spark):
    commits = [("o/a", 1, 40), ("o/a", 1, 20), ("o/a", 2, 40), ("o/b", 1, 50), ("o/b", None, 50), ("o/c", 3, 0)]
    found = maintainers.sole_maintainers(frame(spark, "contributor_commits", [
        dict(zip(("full_name", "contributor_id", "commits"), c)) for c in commits]))
    assert [tuple(r) for r in found.collect()] == [("o/a", 1)]


def test_files_are_selected_by_a_literal_piece_of_their_path(spark):
    paths = ["README.md", "docs/api/README.md", "a.mdx", "README.MD", "readme.rst", "amd"]
    files = frame(spark, "repo_files", [{"full_name": "o/a", "path": p, "content": t, "fetched_at": day(n)}
                                        for p in paths for n, t in enumerate(("old", ""))])
    chosen = lambda **how: {r.path: r.content for r in documents.select_files(files, **how).collect()}
    assert chosen() == {"README.md": "", "docs/api/README.md": "", "a.mdx": ""}
    assert set(chosen(root_only=True)) == {"README.md", "a.mdx"}
    assert set(chosen(part="")) == set(paths)


def test_typed_names_are_looked_up(spark, tmp_path):
    repos = frame(spark, "repositories", [{"id": 1, "full_name": "o/PAndas"}, {"id": 2, "full_name": "x/pandas"}])
    repos.where(F.col("id").isNotNull()).write.parquet(table_path(str(tmp_path), "repositories"))
    found = catalog.project_lookup(spark, str(tmp_path), ["Pandas", "pandas", "pandas", "PANDAS", " pandas"])
    assert {r.name: r.repository_id for r in found.collect()} == {"Pandas": 2, "pandas": 2, "PANDAS": None, " pandas": None}
