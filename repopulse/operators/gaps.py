"""Evidence that the next collection run has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.pages import extract_api_downloads, extract_issue_pr_counts, extract_page_downloads
from repopulse.operators.security import matched_reports
from repopulse.sources.tables import Tables

#: Evidence that every repository needs; the first two are pages.
REPOSITORY_SOURCES = ("issues_page", "pulls_page", "contributors", "scorecard")
#: Registries that are asked for each of their packages; the source of an answer is the name in lower case.
ASKED_REGISTRIES = ("NuGet", "Haxelib", "Hackage", "Sublime", "Rubygems", "CocoaPods", "Packagist", "Emacs")


def needed_evidence(repos: DataFrame, packages: DataFrame) -> DataFrame:
    """Distinct (source, key) pairs that the catalog needs."""
    sources = F.explode(F.array(*map(F.lit, REPOSITORY_SOURCES)))
    asked = packages.where(F.col("platform").isin(*ASKED_REGISTRIES))
    return repos.select(sources.alias("source"), F.col("full_name").alias("key")).union(
        asked.select(F.lower("platform"), "name")).distinct()


def usable_evidence(repos: DataFrame, payloads: DataFrame, commits: DataFrame, scorecards: DataFrame) -> DataFrame:
    """(source, key) pairs whose latest fetch gave all that is read from it."""
    counts = extract_issue_pr_counts(payloads)
    pages = [counts.where(f"open_{kind}_count IS NOT NULL AND closed_{kind}_count IS NOT NULL").select(F.lit(source), "full_name")
             for source, kind in (("issues_page", "issues"), ("pulls_page", "pr"))]
    registries = [found.where("total_downloads IS NOT NULL").select("source", "key")
                  for found in (extract_page_downloads(payloads), extract_api_downloads(payloads))]
    collected = [commits.select(F.lit("contributors"), "full_name").distinct(),
                 matched_reports(scorecards, repos).select(F.lit("scorecard"), "full_name").distinct()]
    first, *others = [part.toDF("source", "key") for part in (*pages, *registries, *collected)]
    for part in others:
        first = first.union(part)
    return first


def missing_evidence(repos: DataFrame, packages: DataFrame, payloads: DataFrame, commits: DataFrame, scorecards: DataFrame) -> DataFrame:
    """(source, key, reason, last_fetched_at) of needed evidence that isn't usable.

    ``reason`` is never where nothing was fetched, and failed where the latest answer could not be used,
    even if an earlier one could.
    """
    fetched = (payloads.where(~F.col("source").isin(*REPOSITORY_SOURCES[2:])).groupBy("source", "key")
               .agg(F.max("fetched_at").alias("last_fetched_at"), F.lit("failed").alias("failed")))
    missing = needed_evidence(repos, packages).join(usable_evidence(repos, payloads, commits, scorecards), ["source", "key"], "left_anti")
    return missing.join(fetched, ["source", "key"], "left").select(
        "source", "key", F.coalesce("failed", F.lit("never")).alias("reason"), "last_fetched_at")


def evidence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan of the next collection run: evidence never fetched, or fetched without a usable answer."""
    t = Tables(spark, base_dir)
    return missing_evidence(t.repositories, t.packages, t.payloads, t.contributor_commits, t.scorecards)
