"""Download evidence: per-package totals and recent counts from every registry source.

Sources by platform:

* Pypi       recent = distinct download events in the window (event log)
* NPM, Cran  recent (and Cran total) from daily counts, latest fetch per day
* Julia      recent from daily counts keyed by package uuid, trailing the last day seen
* Clojars, Conda  total from per-version counts, latest fetch per version; for Clojars the
  registry's own count map stands in where a package has none
* NuGet, Haxelib, Hackage, Sublime       total from registry pages
* Rubygems, CocoaPods, Packagist, Emacs  total from registry JSON; NPM recent as fallback

All sources are reduced to one fact table keyed by platform and package name (for Clojars
``group/name``), which meets the packages in one join; the per-repository rollup is a grouped sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.operators.pages import extract_api_downloads, extract_page_downloads, extract_version_totals
from repopulse.sources.tables import Tables

# Platform spelling of each registry payload source.
PAYLOAD_PLATFORMS = {
    "nuget": "NuGet", "haxelib": "Haxelib", "hackage": "Hackage", "sublime": "Sublime",
    "rubygems": "Rubygems", "cocoapods": "CocoaPods", "packagist": "Packagist", "emacs": "Emacs",
    "npm": "NPM", "clojars": "Clojars",
}


def _utc(date_text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(date_text).replace(tzinfo=dt.timezone.utc)


def event_counts(events: DataFrame, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                 days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Distinct download events per package name whose UTC date is in [as_of - days, as_of].

    The time bounds are plain timestamp comparisons so that Parquet row groups outside
    the window are skipped.  ``count(DISTINCT)`` is planned as a shuffle on
    (package, event_id) followed by a partial count per package, so a package holding
    a large share of all events is spread over many tasks.
    """
    end = _utc(as_of_date)
    lo, hi = end - dt.timedelta(days=days), end + dt.timedelta(days=1)
    return (events.where((F.col("downloaded_at") >= F.lit(lo)) & (F.col("downloaded_at") < F.lit(hi)))
            .groupBy("package").agg(F.count_distinct("event_id").alias("recent_downloads")))


def pypi_recent(packages: DataFrame, events: DataFrame, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    pypi = packages.where(F.col("platform") == "Pypi").select(F.col("id").alias("project_id"),
                                                              F.col("name").alias("package"))
    return pypi.join(event_counts(events, as_of_date, days), "package", "left").select(
        "project_id", "package", F.coalesce("recent_downloads", F.lit(0)).cast("bigint").alias("recent_downloads"))


def latest_daily(daily: DataFrame) -> DataFrame:
    """One row per (platform, package, day): the latest fetch, ties to the greatest count."""
    return (daily.groupBy("platform", "package", "day")
            .agg(F.max(F.struct("fetched_at", "downloads")).alias("_d"))
            .select("platform", "package", "day", F.col("_d.downloads").alias("downloads"),
                    F.col("_d.fetched_at").alias("fetched_at")))


def range_totals(daily: DataFrame, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                 days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    end = F.to_date(F.lit(as_of_date))
    start = F.date_sub(end, days)
    d = latest_daily(daily.where(F.col("platform").isin("NPM", "Cran")))
    recent = F.coalesce(F.sum(F.when((F.col("day") > start) & (F.col("day") <= end), F.col("downloads"))), F.lit(0))
    total = F.coalesce(F.sum(F.when(F.col("day") <= end, F.col("downloads"))), F.lit(0))
    return d.groupBy("platform", "package").agg(
        recent.cast("bigint").alias("recent_downloads"),
        F.when(F.col("platform") == "Cran", total).cast("bigint").alias("total_downloads"))


def trailing_requests(daily: DataFrame, packages: DataFrame, days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Julia downloads in the ``days`` before the latest day seen, per package.

    The latest day is a scalar subquery over all Julia rows (mapped or not), evaluated
    once and inlined, not a join.
    """
    d = latest_daily(daily.where(F.col("platform") == "Julia"))
    last_day = d.select(F.max("day")).scalar()
    per_uuid = d.groupBy(F.col("package").alias("package_uuid")).agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.date_sub(last_day, days), F.col("downloads"))),
                   F.lit(0)).cast("bigint").alias("recent_downloads"))
    pk = packages.where(F.col("package_uuid").isNotNull()).select(F.col("id").alias("project_id"), "package_uuid")
    return pk.join(per_uuid, "package_uuid").select("project_id", "package_uuid", "recent_downloads")


def uuid_repo_map(packages: DataFrame) -> DataFrame:
    """Julia package uuid -> repository path written in the repository URL."""
    url = F.col("repository_url")
    tail = F.substring_index(url, ".com/", -1)
    repo = F.when(url.contains(".com/"), F.substring_index(tail, ".git", 1))
    return packages.where((F.col("platform") == "Julia") & F.col("package_uuid").isNotNull()).select(
        "package_uuid", F.col("id").alias("project_id"), repo.alias("repo"))


def version_totals(versions: DataFrame) -> DataFrame:
    """All-time downloads per package over the latest count of each version; NULL where no count is known."""
    latest = (versions.groupBy("platform", "package", "version")
              .agg(F.max(F.struct("fetched_at", "downloads")).alias("_v")))
    return latest.groupBy("platform", "package").agg(F.sum("_v.downloads").alias("total_downloads"))


def registry_names(packages: DataFrame, groups: DataFrame) -> DataFrame:
    """(project_id, platform, package, key): the name under which a registry counts each package.

    Clojars counts ``group/name``; a package without a known group is its own group.
    """
    group = groups.groupBy("project_id").agg(F.max("group_name").alias("group_name"))
    named = packages.select(F.col("id").alias("project_id"), "platform", F.col("name").alias("package"))
    qualified = F.concat(F.coalesce("group_name", "package"), F.lit("/"), F.col("package"))
    return named.join(group, "project_id", "left").select(
        "project_id", "platform", "package",
        F.when(F.col("platform") == "Clojars", qualified).otherwise(F.col("package")).alias("key"))


def download_facts(packages: DataFrame, events: DataFrame, daily: DataFrame, payloads: DataFrame,
                   groups: DataFrame, versions: DataFrame,
                   as_of_date: str = params.DEFAULT_AS_OF_DATE,
                   days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """(project_id, total_downloads, recent_downloads) for every package, by its platform's source."""
    pages = extract_page_downloads(payloads).select(
        "source", F.col("key").alias("package"), "total_downloads", F.lit(None).cast("bigint").alias("recent_downloads"))
    api = extract_api_downloads(payloads).select(
        "source", F.col("key").alias("package"), "total_downloads", "recent_downloads")
    clojars = extract_version_totals(payloads).select(
        F.lit("clojars").alias("source"), F.col("key").alias("package"), "total_downloads",
        F.lit(None).cast("bigint").alias("recent_downloads"))
    mapping = F.create_map(*[x for kv in PAYLOAD_PLATFORMS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    payload_facts = pages.unionByName(api).unionByName(clojars).select(
        mapping[F.col("source")].alias("platform"), "package", "total_downloads", "recent_downloads")
    counted = range_totals(daily, as_of_date, days).unionByName(version_totals(versions), allowMissingColumns=True)
    # Daily and per-version counts hold; a registry's answer stands in where a package has none.
    by_source = lambda c: F.coalesce(F.max(F.when(F.col("counted"), F.col(c))), F.max(F.when(~F.col("counted"), F.col(c)))).alias(c)
    facts = (counted.withColumn("counted", F.lit(True)).unionByName(payload_facts.withColumn("counted", F.lit(False)))
             .groupBy("platform", F.col("package").alias("key")).agg(by_source("total_downloads"), by_source("recent_downloads")))
    by_name = registry_names(packages, groups).join(facts, ["platform", "key"], "left")
    pypi = pypi_recent(packages, events, as_of_date, days).select(
        "project_id", F.col("recent_downloads").alias("pypi_recent"))
    julia = trailing_requests(daily, packages, days).select(
        "project_id", F.col("recent_downloads").alias("julia_recent"))
    return (by_name.join(pypi, "project_id", "left").join(julia, "project_id", "left")
            .select("project_id", "platform", "package", "total_downloads",
                    F.coalesce("pypi_recent", "julia_recent", "recent_downloads").alias("recent_downloads")))


def repo_downloads(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Per repository: sums over its packages; a repository with no values stays NULL."""
    pk = packages.where(F.col("repository_id").isNotNull()).select(F.col("id").alias("project_id"), "repository_id")
    return facts.join(pk, "project_id").groupBy("repository_id").agg(
        F.sum("total_downloads").alias("total_downloads"), F.sum("recent_downloads").alias("recent_downloads"))


# ---------------------------------------------------------------- jobs over stored tables

def download_log_count(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                       days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Recent distinct download events of every Pypi package."""
    t = Tables(spark, base_dir)
    return pypi_recent(t.packages, t.download_events, as_of_date, days)


def download_range_totals(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                          days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Recent and all-time NPM and Cran downloads from daily counts."""
    return range_totals(Tables(spark, base_dir).daily_downloads, as_of_date, days)


def download_trailing_requests(spark: SparkSession, base_dir: str,
                               days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Recent Julia downloads per package, trailing the latest day seen."""
    t = Tables(spark, base_dir)
    return trailing_requests(t.daily_downloads, t.packages, days)


def julia_uuid_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Julia package uuid to repository path."""
    return uuid_repo_map(Tables(spark, base_dir).packages)


def package_download_lookup(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                            days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Total and recent downloads of every package from its platform's source."""
    t = Tables(spark, base_dir)
    return download_facts(t.packages, t.download_events, t.daily_downloads, t.payloads, t.package_groups,
                          t.version_downloads, as_of_date, days)


def repo_download_rollup(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                         days: int = params.RECENT_DOWNLOAD_DAYS) -> DataFrame:
    """Total and recent downloads summed over each repository's packages."""
    t = Tables(spark, base_dir)
    facts = download_facts(t.packages, t.download_events, t.daily_downloads, t.payloads, t.package_groups,
                          t.version_downloads, as_of_date, days)
    return repo_downloads(facts, t.packages)
