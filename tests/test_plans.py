"""Plan properties: results independent of partitioning, and no slow paths in the flagship plan."""

import re

import pytest

from repopulse.operators import releases
from repopulse.plans import health
from tests.reference import canon_rows


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versioning_does_not_depend_on_partitions(spark, data_root, partitions, folder):
    base = f"{data_root}/{folder}"
    results = []
    for n in (3, 13):
        partitions(n)
        results.append(canon_rows(releases.versioning_score(spark, base).collect()))
    assert results[0] == results[1]
    assert len(results[0]) > 0


def test_track_gaps_do_not_depend_on_partitions(spark, sf001, partitions):
    results = []
    for n in (2, 11):
        partitions(n)
        results.append(canon_rows(releases.parallel_track_gaps(spark, sf001).collect()))
    assert results[0] == results[1]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_table_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan_text(health.score_table(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_score_table_does_not_depend_on_partitions(spark, odd_dir, partitions):
    results = []
    for n in (3, 13):
        partitions(n)
        rows = health.score_table(spark, odd_dir).select(
            "repository_id", "health_score", *health.COMPONENTS, *[f"{c}_json" for c in health.COMPONENTS]).collect()
        results.append(canon_rows(rows))
    assert results[0] == results[1]
    assert len(results[0]) > 0
