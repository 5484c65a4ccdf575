"""Storage round trips, merges, streaming restarts, batch resume and distributed ranking."""

import glob
import shutil
import tempfile

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from repopulse.functions.ranking import global_position, global_rank, previous_in_group
from repopulse.operators import keywords, security
from repopulse.sources.sinks import merge_latest, write_run_snapshot
from repopulse.sources.tables import read_table
from tests.helpers import day, frame


def test_run_snapshot_round_trip(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="snap-")
    repos = read_table(spark, odd_dir, "repositories")
    write_run_snapshot(repos, root, "r1")
    write_run_snapshot(repos, root, "r2")
    back = write_run_snapshot(repos, root, "r1")
    assert back.drop("run_id").exceptAll(repos).count() == 0 and repos.exceptAll(back.drop("run_id")).count() == 0
    assert spark.read.parquet(root).where("run_id = 'r2'").count() == repos.count()


def test_merge_is_idempotent_and_order_free(spark):
    rows = [("NPM", "a", day(1).date(), 5, day(2)), ("NPM", "a", day(1).date(), 7, day(3)),
            ("NPM", "a", day(1).date(), None, day(4)), ("Cran", "b", day(1).date(), 1, day(2)),
            ("Cran", "b", day(1).date(), 3, day(2)), ("Cran", "b", day(1).date(), None, day(2))]
    df = spark.createDataFrame(rows, "platform string, package string, day date, downloads long, fetched_at timestamp")
    keys, order = ["platform", "package", "day"], ["fetched_at", "downloads"]
    one = merge_latest(df, tempfile.mkdtemp(prefix="m1-"), keys, order)
    root = tempfile.mkdtemp(prefix="m2-")
    merge_latest(df.where("downloads IS NULL"), root, keys, order)
    merge_latest(df.where("downloads IS NOT NULL"), root, keys, order)
    two = merge_latest(df, root, keys, order)
    got = {(r.platform, r.downloads) for r in one.collect()}
    assert got == {("NPM", None), ("Cran", 3)}
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_partitioned_merge_rewrites_only_touched_partitions(spark):
    rows = [("NPM", "a", day(1).date(), 5, day(2)), ("NPM", "a", day(40).date(), 7, day(41)),
            ("NPM", "b", day(40).date(), 1, day(41))]
    schema = "platform string, package string, day date, downloads long, fetched_at timestamp"
    keys, order = ["platform", "package", "day"], ["fetched_at", "downloads"]
    month = F.date_format("day", "yyyy-MM")
    root = tempfile.mkdtemp(prefix="m3-")
    merge_latest(spark.createDataFrame(rows, schema), root, keys, order, partition=month)
    later = [("NPM", "a", day(40).date(), 9, day(42))]
    got = merge_latest(spark.createDataFrame(later, schema), root, keys, order, partition=month)
    assert sorted((r.package, r.day.isoformat(), r.downloads) for r in got.collect()) == [
        ("a", "2020-01-02", 5), ("a", "2020-02-10", 9), ("b", "2020-02-10", 1)]
    folders = sorted(p.replace(root, "") for p in glob.glob(f"{root}/part=*/version=*"))
    assert folders == ["/part=2020-01/version=1", "/part=2020-02/version=1", "/part=2020-02/version=2"]


def test_global_rank_matches_sort(spark):
    pdf = pd.DataFrame({"id": range(500), "v": np.random.default_rng(1).integers(0, 20, 500)})
    pdf.loc[::7, "v"] = None
    df = spark.createDataFrame(pdf.astype({"v": "float"}))
    df = df.withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "rank", partitions=5).toPandas()
    expected = pdf.sort_values(["v", "id"], ascending=[False, True], na_position="last")["id"].tolist()
    assert ranked.sort_values("rank")["id"].tolist() == expected
    assert set(ranked["rank"]) == set(range(1, 501))


def _check(name, score, reason="r"):
    return {"name": name, "score": score, "reason": reason, "details": [], "documentation": {"short": "d", "url": "u"}}


def test_security_latest_report_and_last_duplicate(spark):
    repos = frame(spark, "repositories", [{"id": 1, "full_name": "o/a"}, {"id": 2, "full_name": "o/b"}])
    reports = frame(spark, "scorecards", [
        {"date": "2024-01-01", "repo": {"name": "github.com/o/a", "commit": "c1"}, "score": 5.0,
         "checks": [_check("Maintained", 1)]},
        {"date": "2024-02-01", "repo": {"name": "github.com/o/a", "commit": "c2"}, "score": 4.5,
         "checks": [_check("Maintained", 2, "old"), _check("Fuzzing", 0), _check("Maintained", 3, "new")]},
        {"date": "2024-13-01", "repo": {"name": "github.com/o/b", "commit": "c3"}, "score": 9.0,
         "checks": [_check("Maintained", 9)]},
        {"date": "2024-03-01", "repo": {"name": "gitlab.com/o/b", "commit": "c4"}, "score": 9.0,
         "checks": [_check("Maintained", 9)]},
    ])
    ev = security.security_evidence(reports, repos, write_invalid=False).collect()
    assert len(ev) == 1 and ev[0].repository_id == 1
    assert ev[0].security_score == 45.0
    assert ev[0].checks["Maintained"]["score"] == 3 and ev[0].checks["Maintained"]["reason"] == "new"
    valid, invalid = security.split_reports(reports)
    assert [r.failed_rule for r in invalid.collect()] == ["date"]


def test_evidence_keeps_reports_only_ingestion_rejects(spark, odd_dir):
    # Made-up report: valid date and name, but no checks and an out-of-range score.
    repos = frame(spark, "repositories", [{"id": 1, "full_name": "o/a", "host_type": "GitHub", "forks_count": 0,
                                           "open_issues_count": 0, "stargazers_count": 0, "created_at": day(0)}])
    reports = frame(spark, "scorecards", [
        {"date": "2024-01-01", "repo": {"name": "github.com/o/a", "commit": "c1"}, "score": 12.0, "checks": []}])
    ev = security.security_evidence(reports, repos, write_invalid=False).collect()
    assert len(ev) == 1 and ev[0].security_score == 120.0 and ev[0].checks == {}
    _, invalid = security.split_reports(reports)
    assert [r.failed_rule for r in invalid.collect()] == ["checks"]
    out = tempfile.mkdtemp(prefix="security-evidence-")
    written = security.security_evidence_build(spark, odd_dir, quarantine_dir=f"{out}/q", out_dir=f"{out}/ev")
    assert written.count() == spark.read.parquet(f"{out}/ev").count() > 0


def test_keyword_topk_matches_brute_force(spark):
    # Invented README texts for the test.
    texts = {"o/a": "Steering council votes on the charter", "o/b": "fast parser for parser people parser"}
    files = frame(spark, "repo_files", [{"full_name": k, "path": "README.md", "content": v, "fetched_at": day(1)}
                                        for k, v in texts.items()])
    enc = keywords.hashing_encoder(dim=32)
    got = keywords.nearest_keywords(keywords.latest_documents(files), enc, k=3).toPandas()
    for name, text in texts.items():
        words = sorted({w for w in text.lower().split() if len(w) >= 2} - set(keywords.params.STOP_WORDS))
        dv = np.array(enc(pd.Series([text]))[0], dtype=np.float32).astype(float)
        wv = np.array(enc(pd.Series(words)), dtype=np.float32).astype(float)
        sims = wv @ dv / (np.linalg.norm(wv, axis=1) * np.linalg.norm(dv))
        best = [w for _, w in sorted(zip(-sims, words))][:3]
        assert got[got.full_name == name].sort_values("rank")["word"].tolist() == best


def test_word_vectors_are_sent_once_to_each_chunk(spark):
    cands = spark.createDataFrame([(doc % 2, doc, word) for doc in range(40) for word in ("fast", "parser")], "chunk long, doc long, word string")
    vectors = spark.createDataFrame([("fast", [3.0, 4.0]), ("parser", [0.0, 0.0])], "word string, embedding array<float>")
    got = keywords.chunk_words(cands, vectors).collect()
    assert sorted((r.word_chunk, r.word, r.unit) for r in got) == [
        (0, "fast", [0.6, 0.8]), (0, "parser", None), (1, "fast", [0.6, 0.8]), (1, "parser", None)]


def test_keywords_without_a_vector_rank_last_and_ties_go_by_word(spark):
    def encode(texts: pd.Series) -> list:
        return [[0.0, 0.0] if text == "aa" else [1.0, 2.0] for text in texts]

    docs = spark.createDataFrame([("o/a", "README.md", "cc aa bb"), ("o/b", "README.md", "aa"), ("o/c", "README.md", "")],
                                 "full_name string, path string, content string")
    got = {(r.full_name, r["rank"]): (r.word, r.similarity and round(r.similarity, 9)) for r in keywords.nearest_keywords(docs, encode).collect()}
    assert got == {("o/a", 1): ("bb", 1.0), ("o/a", 2): ("cc", 1.0), ("o/a", 3): ("aa", None), ("o/b", 1): ("aa", None)}


@pytest.mark.parametrize("stretch", [1, 10, 1000])
def test_previous_in_group_matches_lag(spark, stretch):
    # One hot group holds most rows, so it has many stretches; NULL order values sort last.
    rng = np.random.default_rng(7)
    n = 600
    pdf = pd.DataFrame({"id": range(n), "g": np.where(rng.random(n) < 0.7, 1, rng.integers(2, 9, n)),
                        "t": rng.integers(0, 50, n).astype(float), "v": rng.integers(0, 1000, n).astype(float)})
    pdf.loc[::11, "t"] = np.nan
    pdf.loc[::13, "v"] = np.nan
    df = spark.createDataFrame(pdf).select(
        "id", "g", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("t", "v")])
    got = previous_in_group(df, ["g"], ["t", "id"], ["v", "id"], part=F.floor(F.col("t") / stretch)).select("id", F.col("prev.id").alias("prev_id"),
                                                 F.col("prev.v").alias("prev_v"),
                                                 F.col("prev").isNull().alias("first")).toPandas()
    ordered = pdf.sort_values(["g", "t", "id"], na_position="last")
    ordered["prev_id"] = ordered.groupby("g")["id"].shift(1)
    ordered["prev_v"] = ordered.groupby("g")["v"].shift(1)
    merged = got.merge(ordered[["id", "prev_id", "prev_v"]], on="id", suffixes=("", "_want"))
    assert len(merged) == n
    assert (merged["first"] == merged["prev_id_want"].isna()).all()
    rest = merged[~merged["first"]]
    assert (rest["prev_id"] == rest["prev_id_want"]).all()
    assert ((rest["prev_v"] == rest["prev_v_want"]) | (rest["prev_v"].isna() & rest["prev_v_want"].isna())).all()


def test_global_position_is_bigint(spark):
    df = spark.range(10).withColumn("k", F.col("id") % 3)
    out = global_position(df, [F.col("k").asc(), F.col("id").desc()], "pos", partitions=4)
    assert dict(out.dtypes)["pos"] == "bigint"
    assert sorted(r.pos for r in out.collect()) == list(range(1, 11))


def test_cosine_of_unnormalised_and_zero_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0], [6.0, 8.0]), ([1.0, 0.0], [0.0, 2.0]), ([0.0, 0.0], [1.0, 1.0]),
                                ([1.0, 1.0], [-1.0, -1.0])], "a array<float>, b array<float>")
    got = [r.c for r in df.select(keywords.cosine(F.col("a"), F.col("b")).alias("c")).collect()]
    assert got[0] == pytest.approx(1.0) and got[1] == pytest.approx(0.0)
    assert got[2] is None and got[3] == pytest.approx(-1.0)


def test_snapshot_keeps_its_id_and_forgets_old_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    assert {r.run_id for r in write_run_snapshot(rows, str(tmp_path), "007").collect()} == {"007"}
    write_run_snapshot(rows, str(tmp_path), "008")
    assert write_run_snapshot(rows.limit(0), str(tmp_path), "007").count() == 0
    assert write_run_snapshot(rows, str(tmp_path), "008").count() == 2
