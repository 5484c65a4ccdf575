"""Popularity evidence and the popularity component score.

score = R2(sum of weight * N(metric)), summed in the order contributions,
subscribers, dependent repositories, stars, dependents, forks, downloads.  The
weights depend on which download figure is known: recent downloads first, else
total downloads, else none.  Zero downloads count as known, and any missing base
count leaves the score missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.functions.scoring import log_scale, normalized, ratio, round2, s_shape
from repopulse.operators.downloads import download_facts, pypi_recent, repo_downloads
from repopulse.operators.stats import summary_stats
from repopulse.sources.tables import Tables

BASE_METRICS = ("contributions_count", "subscribers_count", "dependent_repos_count", "stargazers_count",
                "dependents_count", "forks_count")

# Metrics of the popularity component that get a population z-score.
POPULARITY_ZSCORE_COLUMNS = BASE_METRICS + ("total_downloads", "recent_downloads", "popularity_score")


def _weighted(weights, metrics):
    total = None
    for w, m in zip(weights, metrics):
        term = F.lit(float(w)) * normalized(m)
        total = term if total is None else total + term
    return total


def popularity_score_col(recent: str = "recent_downloads", total: str = "total_downloads"):
    with_recent = _weighted(params.POPULARITY_WEIGHTS_RECENT, BASE_METRICS + (recent,))
    with_total = _weighted(params.POPULARITY_WEIGHTS_TOTAL, BASE_METRICS + (total,))
    without = _weighted(params.POPULARITY_WEIGHTS_NONE, BASE_METRICS)
    return round2(F.when(F.col(recent).isNotNull(), with_recent)
                  .when(F.col(total).isNotNull(), with_total).otherwise(without))


def package_sums(packages: DataFrame) -> DataFrame:
    """Dependents summed over each repository's packages (a partial aggregate per repository)."""
    return (packages.where(F.col("repository_id").isNotNull())
            .groupBy("repository_id")
            .agg(F.sum("dependent_repos_count").alias("dependent_repos_count"),
                 F.sum("dependents_count").alias("dependents_count")))


def popularity_evidence(repos: DataFrame, packages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per repository with packages: counts, dependents and download figures."""
    r = repos.select(F.col("id").alias("repository_id"), "full_name", "contributions_count", "subscribers_count",
                     "stargazers_count", "forks_count")
    return (r.join(package_sums(packages), "repository_id")
            .join(downloads, "repository_id", "left")
            .select("repository_id", "full_name", *BASE_METRICS, "total_downloads", "recent_downloads"))


def score_popularity(evidence: DataFrame) -> DataFrame:
    return evidence.withColumn("popularity_score", popularity_score_col())


def pypi_popularity(repos: DataFrame, packages: DataFrame, events: DataFrame,
                    as_of_date: str = params.DEFAULT_AS_OF_DATE, days: int = params.RECENT_DOWNLOAD_DAYS):
    """Popularity with recent Pypi downloads as the only download figure."""
    recent = (pypi_recent(packages, events, as_of_date, days)
              .join(packages.select(F.col("id").alias("project_id"), "repository_id"), "project_id")
              .where(F.col("repository_id").isNotNull())
              .groupBy("repository_id").agg(F.sum("recent_downloads").alias("recent_downloads"))
              .withColumn("total_downloads", F.lit(None).cast("bigint")))
    return score_popularity(popularity_evidence(repos, packages, recent))


# ---------------------------------------------------------------- jobs over stored tables

def popularity_score(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    """0-100 popularity per repository from counts, dependents and recent Pypi downloads."""
    t = Tables(spark, base_dir)
    return pypi_popularity(t.repositories, t.packages, t.download_events, as_of_date).select(
        "repository_id", "dependent_repos_count", "dependents_count", "recent_downloads", "popularity_score")


def score_summary(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    """Max, min, median and mean of the popularity score over scored repositories."""
    t = Tables(spark, base_dir)
    return summary_stats(pypi_popularity(t.repositories, t.packages, t.download_events, as_of_date),
                         "popularity_score")


def normalize_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log, S-shaped and log-then-S normalisations of stars, and the fork-to-star ratio."""
    return Tables(spark, base_dir).repositories.select(
        "id", log_scale("stargazers_count").alias("log_stars"), s_shape("stargazers_count").alias("s_stars"),
        normalized("stargazers_count").alias("n_stars"), ratio("forks_count", "stargazers_count").alias("fork_ratio"))


def popularity_evidence_build(spark: SparkSession, base_dir: str,
                              as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    """Popularity evidence per repository with downloads gathered from every platform."""
    t = Tables(spark, base_dir)
    facts = download_facts(t.packages, t.download_events, t.daily_downloads, t.payloads, t.package_groups,
                           t.version_downloads, as_of_date)
    return popularity_evidence(t.repositories, t.packages, repo_downloads(facts, t.packages))
