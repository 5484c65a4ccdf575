"""Explanations, pivoted checks, download sums and vectors, against values written by hand."""

import json

import pandas as pd

from repopulse.operators.downloads import repo_downloads
from repopulse.operators.explain import component_json_col, fill_missing_json, nan_json, unpack_json
from repopulse.operators.keywords import embedded_corpus
from repopulse.operators.security import pivot_reports, security_evidence, security_json_col
from tests.helpers import frame

SPEC = ("total", ("stars", "license"), ("total", "stars"))


def test_document_of_a_component_and_its_rows(spark):
    rows = [(1, 12.5, 0.5, 7, -1.25, "MIT"), (2, None, None, None, None, None)]
    scored = spark.createDataFrame(rows, "repository_id long, total double, total_zscore double, stars long, stars_zscore double, license string")
    scored = scored.withColumn("main_json", component_json_col(*SPEC, suffix="_zscore"))
    documents = {r.repository_id: r.main_json for r in scored.collect()}
    assert json.loads(documents[1]) == {
        "component_score": {"score": 12.5, "z-score": 0.5},
        "subcomponents_score": [{"column": "stars", "actual_value": 7, "z-score": -1.25}, {"column": "license", "actual_value": "MIT"}]}
    assert documents[2] == nan_json(*SPEC)
    found = {(r.repository_id, r.metric): (r.component, r.value_text, r.value, r.zscore) for r in unpack_json(scored, ["main"]).collect()}
    assert found == {(1, "score"): ("main", "12.5", 12.5, 0.5), (1, "stars"): ("main", "7", 7.0, -1.25), (1, "license"): ("main", "MIT", None, None),
                     **{(2, metric): ("main", None, None, None) for metric in ("score", "stars", "license")}}


def test_missing_documents_get_the_template(spark):
    rows = spark.createDataFrame([(1, "{}"), (2, None)], "repository_id long, main_json string")
    assert [r.main_json for r in fill_missing_json(rows, {"main_json": "none"}).orderBy("repository_id").collect()] == ["{}", "none"]


def check(name, score, reason):
    return {"name": name, "score": score, "reason": reason, "details": None, "documentation": {"short": f"about {name}", "url": None}}


def test_last_of_repeated_checks_counts(spark):
    # A made-up scanner report.
    report = {"date": "2024-01-02", "repo": {"name": "github.com/o/a", "commit": "c"}, "score": 6.5,
              "checks": [check("Maintained", 1, "old"), check("Maintained", 9, "new"), check("Other", 3, "x")]}
    reports = frame(spark, "scorecards", [report])
    pivoted = pivot_reports(reports, ["Maintained", "CI-Tests"]).first()
    assert (pivoted.full_name, pivoted.repository_url, pivoted.unknown_checks) == ("o/a", "https://github.com/o/a", ["Other"])
    assert {k: (v.score, v.reason) for k, v in pivoted.checks_map.items()} == {"Maintained": (9, "new")}
    evidence = security_evidence(reports, frame(spark, "repositories", [{"id": 1, "full_name": "o/a"}]), write_invalid=False)
    document = json.loads(evidence.select(security_json_col(["Maintained", "CI-Tests"]).alias("j")).first().j)
    assert document == {"component_score": {"score": 65.0}, "subcomponents_score": [
        {"column": "Maintained", "actual_value": 9, "reason": "new", "description": "about Maintained"}, {"column": "CI-Tests", "actual_value": "NaN"}]}


def test_downloads_stay_unknown_where_no_package_has_any(spark):
    packages = frame(spark, "packages", [{"id": i, "repository_id": r} for i, r in [(1, 1), (2, 1), (3, 2), (4, None)]])
    facts = spark.createDataFrame([(1, 5, None), (2, None, 3), (3, None, None), (4, 9, 9)], "project_id long, total_downloads long, recent_downloads long")
    assert {tuple(r) for r in repo_downloads(facts, packages).collect()} == {(1, 5, 3), (2, None, None)}


def test_documents_and_distinct_words_get_vectors(spark):
    def lengths(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: [float(len(text)), 1.0])

    docs = spark.createDataFrame([("o/a", "README.md", "The parser, the Parser x"), ("o/b", "README.md", "")], "full_name string, path string, content string")
    documents, _, words = embedded_corpus(docs, lengths)
    assert {r.full_name: r.embedding for r in documents.collect()} == {"o/a": [24.0, 1.0], "o/b": [0.0, 1.0]}
    assert {r.word: r.embedding for r in words.collect()} == {"parser": [6.0, 1.0]}
