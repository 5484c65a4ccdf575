"""People on whom repositories depend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.operators.popularity import package_sums
from repopulse.sources.tables import Tables


def sole_maintainers(commits: DataFrame, percent: int = params.SOLE_MAINTAINER_PERCENT) -> DataFrame:
    """(full_name, contributor_id) of repositories where one person has ``percent`` of all commits.

    More than half of the commits can only be the largest contributor's, so one grouped
    maximum finds that person.  Anonymous commits count towards the total alone.
    """
    per_person = commits.distinct().groupBy("full_name", "contributor_id").agg(F.sum("commits").alias("commits"))
    known = F.when(F.col("contributor_id").isNotNull(), F.struct("commits", "contributor_id"))
    top = per_person.groupBy("full_name").agg(F.max(known).alias("top"), F.sum("commits").alias("total"))
    return (top.where((F.col("total") > 0) & (100 * F.col("top.commits") >= percent * F.col("total")))
            .select("full_name", "top.contributor_id"))


def exposure(commits: DataFrame, repos: DataFrame, packages: DataFrame) -> DataFrame:
    """Per sole maintainer: their repositories, and what depends on the packages of those."""
    held = (repos.select("id", "full_name").join(sole_maintainers(commits), "full_name")
            .groupBy("contributor_id", F.col("id").alias("repository_id")).agg(F.count("*").alias("repositories")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return held.join(package_sums(packages), "repository_id", "left").groupBy("contributor_id").agg(
        F.sum("repositories").alias("sole_repositories"), total("dependents_count").alias("dependents"),
        total("dependent_repos_count").alias("dependent_repos"))


def maintainer_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who alone carry repositories, with how much elsewhere depends on their work."""
    t = Tables(spark, base_dir)
    return exposure(t.contributor_commits, t.repositories, t.packages)
