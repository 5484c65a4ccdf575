"""Comparison of scoring runs."""

import pytest

from repopulse.plans.changes import TablesUntil, score_change_report, score_changes
from repopulse.plans.health import COMPONENTS

SCORES = "repository_id long, project_name string, health_score int, " + ", ".join(f"{c} double" for c in COMPONENTS)


def scores(spark, rows):
    return spark.createDataFrame([(i, f"o/{i}", total, *[parts.get(c) for c in COMPONENTS]) for i, total, parts in rows], SCORES)


def test_each_change_names_the_component_behind_it(spark):
    before = scores(spark, [(1, 20, {"security": 50.0, "community": 50.0}), (2, 20, {"license": 100.0}), (3, 10, {"version": 50.0}),
                            (5, 4, {"license": 20.0}), (6, 8, {"security": 20.0, "license": 20.0})])
    after = scores(spark, [(1, 24, {"security": 40.0, "community": 80.0}), (2, 10, {"license": 50.0}), (4, 6, {"popularity": 30.0}),
                           (5, 4, {"license": 20.0}), (6, 12, {"security": 30.0, "license": 30.0})])
    found = {r.repository_id: r for r in score_changes(before, after).collect()}
    assert {i: (r.status, r.change, r.moved_by, r.score_before, r.score_after) for i, r in found.items()} == {
        1: ("rose", 4.0, "community", 20, 24), 2: ("fell", -10.0, "license", 20, 10), 3: ("gone", -10.0, "version", 10, None),
        4: ("new", 6.0, "popularity", None, 6), 5: ("unchanged", 0.0, None, 4, 4), 6: ("rose", 4.0, "security", 8, 12)}
    assert (found[1].security_change, found[1].community_change, found[3].project_name) == (-2.0, 6.0, "o/3")
    assert score_changes(before.limit(0), after.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_covers_every_repository_once(spark, data_root, folder):
    base, moment = f"{data_root}/{folder}", "2024-03-31 23:59:59"
    rows = score_change_report(spark, base, before=moment).collect()
    ids = {r.id for r in TablesUntil(spark, base, "2024-06-30 23:59:59").repositories.select("id").collect()}
    earlier = {r.id for r in TablesUntil(spark, base, moment).repositories.select("id").collect()}
    assert len(rows) == len(ids) and {r.repository_id for r in rows} == ids
    assert {r.repository_id for r in rows if r.status == "new"} == ids - earlier
    assert {"rose", "fell"} <= {r.status for r in rows}
