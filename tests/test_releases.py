import pytest

from repopulse.operators import releases as R
from tests.helpers import release_tables

CASES = {
    1: [("1.0.0", 0), ("1.0.1", 10), ("1.1.0", 40), ("2.0.0rc1", 90), ("2.0.0", 100)],
    2: [("1.0.0", 0)],
    3: [("1.0.0rc1", 0), ("1.0.0rc2", 20)],
    4: [("2.0.1", 0), ("1.0.1", 10), ("3.0.2", 20), ("2.0.3", 30), ("1.0.5", 40)],
    5: [("1.0", 0), ("1.1", 10), ("1.0", 20)],
    6: [("1.0", 0), ("1.1", 0)],
}
EXPECTED = {  # counts, mean gaps, (A11, A12, A13), score
    1: ((1, 1, 1), (60, 30, 10), (0.41, 0.26, 0.25), 30.67),
    2: ((0, 0, 0), (0, 0, 0), (0, 0, 0), 0.0),
    3: ((0, 0, 1), (None, None, 20), (0.11, 0.09, 0.06), 8.67),
    4: ((4, 0, 0), (5, None, 30), (0.56, 0.45, 0), 50.50),
    5: ((0, 2, 0), (None, 0, None), (0.29, 0, 0.34), 31.50),
    6: ((0, 1, 0), (None, None, None), (0.18, 0, None), 9.00),
}


@pytest.fixture(scope="module")
def table(spark):
    packages, releases = release_tables(spark, CASES, updated={6: 0})
    return {r["repository_id"]: r for r in R.versioning_table(packages, releases).collect()}


@pytest.mark.parametrize("rid", sorted(CASES))
def test_worked_examples(table, rid):
    counts, means, weighted, score = EXPECTED[rid]
    row = table[rid]
    assert (row.major_count, row.minor_count, row.patch_count) == counts
    assert (row.major_meantime, row.minor_meantime, row.patch_meantime) == pytest.approx(means) if None not in means \
        else [row.major_meantime, row.minor_meantime, row.patch_meantime] == [
            None if m is None else pytest.approx(m) for m in means]
    got = (row.weighted_count, row.weighted_meantime, row.weighted_freq)
    assert [None if g is None else round(g, 2) for g in got] == [None if w is None else w for w in weighted]
    assert row.versioning_score == pytest.approx(score)


def test_track_gaps(spark):
    packages, releases = release_tables(spark, {
        1: [("1.0.0", 0), ("1.0.1", 10), ("1.1.0", 30), ("1.1.1", 35), ("1.0.2", 50)],
    })
    classified = R.classify_releases(R.kept_releases(R.repository_releases(packages, releases)))
    par = R.detect_parallel(classified).withColumn("parallel", R.F.lit(True))
    rows = R.track_event_gaps(R.parallel_lags(classified, par)).orderBy("version_id").collect()
    minors = [r.gap_micros / 86400e6 for r in rows if r.event_type == "MINOR"]
    patches = [r.gap_micros / 86400e6 for r in rows if r.event_type == "PATCH"]
    assert minors == [30, 5]
    assert patches == [10, 15]


def test_version_parts(spark):
    df = spark.createDataFrame([("1",), ("1.0.0.1",), ("v1.2.3",), ("1.",), ("",)], "number string")
    got = [tuple(r) for r in df.select(*R.version_parts().values()).collect()]
    assert got == [("1", "0", "0"), ("1", "0", "0.1"), ("v1", "2", "3"), ("1", "", "0"), ("", "0", "0")]
