"""Security scanner reports: validation, pivoting, catalog matching and the security score.

A report names its repository as ``host/org/name``; it belongs to a catalog
repository when the name is exactly ``github.com/`` + ``full_name``.  Checks are
keyed by name, never by position; when a name repeats inside one report the later
element wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.functions.ranking import previous_in_group
from repopulse.session import checkpoint_dir
from repopulse.sources.sinks import overwrite_table
from repopulse.sources.tables import Tables

GITHUB_PREFIX = "github.com/"


# Validation rules in the order they are checked.  The evidence for scoring needs only a
# date and a repository name; ingestion also requires checks and a score in range.
INGEST_RULES = ("date", "repo_name", "checks", "score")
EVIDENCE_RULES = ("date", "repo_name")


def validation_failure(rules=INGEST_RULES) -> Column:
    """Name of the first of ``rules`` a report breaks, or NULL for a valid report."""
    ok = {
        "date": F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date(F.col("date"), "yyyy-MM-dd").isNotNull(),
        "repo_name": F.col("repo.name").rlike(r"^[^/]+/[^/]+/[^/]+$"),
        "checks": F.size("checks") > 0,
        "score": F.col("score").isNull() | F.col("score").between(0, 10),
    }
    failure = None
    for rule in rules:
        broken = ~F.coalesce(ok[rule], F.lit(False))
        failure = F.when(broken, F.lit(rule)) if failure is None else failure.when(broken, F.lit(rule))
    return failure


def split_reports(scorecards: DataFrame, rules=INGEST_RULES) -> tuple[DataFrame, DataFrame]:
    """(valid reports, invalid reports with a ``failed_rule`` column)."""
    flagged = scorecards.withColumn("failed_rule", validation_failure(rules))
    return (flagged.where(F.col("failed_rule").isNull()).drop("failed_rule"),
            flagged.where(F.col("failed_rule").isNotNull()))


def write_quarantine(invalid: DataFrame, quarantine_dir: str | None = None) -> str:
    """Write invalid reports to a fresh folder under ``quarantine_dir`` (default: the checkpoint folder)."""
    root = quarantine_dir or f"{checkpoint_dir(invalid.sparkSession).rstrip('/')}/quarantine/scorecards"
    path = f"{root}/{uuid.uuid4().hex}"
    invalid.select(F.col("repo.name").alias("repo_name"), "date", F.col("repo.commit").alias("commit"), "score",
                   F.to_json("checks").alias("checks_json"), "failed_rule").write.mode("errorifexists").parquet(path)
    return path


def last_wins_checks(checks: str | Column = "checks") -> Column:
    """The named checks, without those that have a later element of the same name."""
    arr = F.col(checks) if isinstance(checks, str) else checks
    return F.filter(arr, lambda c, i: c["name"].isNotNull() & ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
                                                 lambda d: d["name"] == c["name"]))


def checks_map(checks: Column, names=None) -> Column:
    """map<name, struct(score, reason)> of the (optionally listed) checks, later duplicates winning."""
    kept = last_wins_checks(checks)
    if names is not None:
        listed = F.array(*[F.lit(n) for n in names])
        kept = F.filter(kept, lambda c: F.array_contains(listed, c["name"]))
    entries = F.transform(kept, lambda c: F.struct(c["name"].alias("key"), F.struct(
        c["score"].alias("score"), c["reason"].alias("reason")).alias("value")))
    return F.map_from_entries(entries)


def ingest_reports(scorecards: DataFrame) -> DataFrame:
    valid, _ = split_reports(scorecards)
    return valid.select(
        F.col("repo.name").alias("repo_name"), F.to_date("date").alias("report_date"),
        F.col("repo.commit").alias("commit"), "score", F.size("checks").cast("int").alias("check_count"),
        F.array_sort(F.array_distinct(F.transform("checks", lambda c: c["name"]))).alias("check_names"),
    ).dropDuplicates()


def falling_checks(scorecards: DataFrame) -> DataFrame:
    """Every check score below the same check's last earlier one in a valid report of its repository.

    Inconclusive scores (NULL or negative) are passed over.  Reports that agree in repository,
    date and commit are one, whose lowest conclusive score holds.
    """
    valid, _ = split_reports(scorecards)
    checks = valid.select(F.col("repo.name").alias("repo_name"), F.to_date("date").alias("report_date"),
                          F.col("repo.commit").alias("commit"), F.explode(last_wins_checks()).alias("c"))
    scores = (checks.where(F.col("c.score") >= 0)
              .groupBy("repo_name", F.col("c.name").alias("check_name"), "report_date", "commit")
              .agg(F.min("c.score").alias("score"))
              .withColumn("has_commit", F.col("commit").isNotNull()))
    compared = previous_in_group(scores, ["repo_name", "check_name"], ["report_date", "has_commit", "commit"],
                                 ["report_date", "score"], F.trunc("report_date", "month"))
    return compared.where(F.col("score") < F.col("prev.score")).select(
        "repo_name", "check_name", "report_date", "commit", "score",
        F.col("prev.report_date").alias("previous_date"), F.col("prev.score").alias("previous_score"))


def pivot_reports(scorecards: DataFrame, names=params.SCORECARD_CHECKS) -> DataFrame:
    listed = F.array(*[F.lit(n) for n in names])
    all_names = F.transform("checks", lambda c: c["name"])
    return scorecards.select(
        F.col("repo.name").alias("repo_name"), "date", F.col("repo.commit").alias("commit"),
        F.expr("substr(repo.name, instr(repo.name, '/') + 1)").alias("full_name"),
        F.concat(F.lit("https://"), F.col("repo.name")).alias("repository_url"), "score",
        checks_map(F.col("checks"), names).alias("checks_map"),
        F.array_sort(F.array_distinct(F.filter(all_names, lambda n: ~F.array_contains(listed, n))))
        .alias("unknown_checks"))


def matched_reports(scorecards: DataFrame, repos: DataFrame) -> DataFrame:
    r = repos.select(F.col("id").alias("repository_id"), "full_name",
                     F.concat(F.lit(GITHUB_PREFIX), F.col("full_name")).alias("_name"))
    return scorecards.join(r, scorecards["repo.name"] == r["_name"]).drop("_name")


def latest_reports(valid: DataFrame, repos: DataFrame) -> DataFrame:
    """Per matched repository, its report with the greatest date, then greatest commit."""
    m = matched_reports(valid, repos)
    pick = F.max_by(F.struct("date", F.col("repo.commit").alias("commit"), "score", "checks"),
                    F.struct(F.to_date("date").alias("d"), F.col("repo.commit").alias("c")))
    return m.groupBy("repository_id").agg(F.first("full_name").alias("full_name"), pick.alias("_r")).select(
        "repository_id", "full_name", "_r.*")


def security_evidence(scorecards: DataFrame, repos: DataFrame, quarantine_dir: str | None = None,
                      write_invalid: bool = True) -> DataFrame:
    valid, invalid = split_reports(scorecards, EVIDENCE_RULES)
    if write_invalid:
        write_quarantine(invalid, quarantine_dir)
    latest = latest_reports(valid, repos)
    return latest.select(
        "repository_id", "full_name", (F.col("score") * 10.0).alias("security_score"),
        F.to_date("date").alias("score_last_calculated"), checks_map(F.col("checks")).alias("checks"),
        F.col("checks").alias("check_list"))


def _name_is(name: str):
    return lambda c: c["name"] == name


def security_json_col(names=params.SCORECARD_CHECKS) -> Column:
    """JSON explanation: the score, then each listed check with value, reason and description."""
    items = []
    for n in names:
        # The last element of that name wins, as in ``last_wins_checks``.
        hit = F.try_element_at(F.filter(F.col("check_list"), _name_is(n)), F.lit(-1))
        items.append(F.when(hit.isNotNull(), F.to_json(F.struct(
            F.lit(n).alias("column"), hit["score"].alias("actual_value"), hit["reason"].alias("reason"),
            hit["documentation"]["short"].alias("description"))))
            .otherwise(F.to_json(F.struct(F.lit(n).alias("column"), F.lit("NaN").alias("actual_value")))))
    score = F.coalesce(F.col("security_score").cast("string"), F.lit('"NaN"'))
    return F.concat(F.lit('{"component_score": {"score": '), score, F.lit('}, "subcomponents_score": ['),
                    F.concat_ws(", ", *items), F.lit("]}"))


# ---------------------------------------------------------------- jobs over stored tables

def scorecard_report_ingest(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid scanner reports; invalid ones are written to a quarantine table with the failed rule."""
    sc = Tables(spark, base_dir).scorecards
    _, invalid = split_reports(sc)
    write_quarantine(invalid, quarantine_dir)
    return ingest_reports(sc)


def scorecard_pivot(spark: SparkSession, base_dir: str, names=params.SCORECARD_CHECKS) -> DataFrame:
    """One score and reason per listed check name for every report."""
    return pivot_reports(Tables(spark, base_dir).scorecards, names)


def scorecard_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports that belong to catalog repositories, with the repository id."""
    t = Tables(spark, base_dir)
    return matched_reports(t.scorecards, t.repositories).select(
        "repository_id", "full_name", "date", F.col("repo.commit").alias("commit"), "score")


def scorecard_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog repositories with no scanner report, to be scanned next."""
    t = Tables(spark, base_dir)
    matched = matched_reports(t.scorecards, t.repositories).select(F.col("repository_id").alias("id"))
    return t.repositories.join(matched, "id", "left_anti").select("id", "full_name")


def security_evidence_build(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Latest valid report per catalog repository (score x 10, date and checks), written and read back.

    Reports failing the date or name rule go to quarantine; the evidence is written as a
    new version of the table at ``out_dir`` (default: a fresh folder under the checkpoint
    folder).
    """
    t = Tables(spark, base_dir)
    evidence = security_evidence(t.scorecards, t.repositories, quarantine_dir).drop("check_list")
    root = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/security_evidence/{uuid.uuid4().hex}"
    return overwrite_table(evidence, root)


def security_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON explanation of the security score per repository."""
    t = Tables(spark, base_dir)
    ev = security_evidence(t.scorecards, t.repositories, write_invalid=False)
    return ev.select("repository_id", "security_score", security_json_col().alias("security_json"))


def security_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Security checks whose score fell from one report of a repository to the next."""
    return falling_checks(Tables(spark, base_dir).scorecards)
