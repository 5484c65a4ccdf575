"""Catalog selection, ranking and name lookup of repositories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.functions.ranking import global_rank
from repopulse.sources.tables import Tables


def active_repositories(packages: DataFrame, repos: DataFrame, as_of: str = params.DEFAULT_AS_OF,
                        active_days: int = params.ACTIVE_PUSH_DAYS) -> DataFrame:
    """Repositories with at least one package, pushed within ``active_days`` up to ``as_of``, ranked.

    The package join only tests existence, so it is a semi join: one row per repository
    however many packages it has, with no fan-out to deduplicate afterwards.
    """
    end = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    start = end - dt.timedelta(days=active_days)
    pushed = repos.where((F.col("pushed_at") > F.lit(start)) & (F.col("pushed_at") <= F.lit(end)))
    with_pk = pushed.join(packages.select(F.col("repository_id").alias("id")), "id", "left_semi")
    df = with_pk.select(F.col("id").alias("repository_id"), "full_name", "host_type", "pushed_at",
                        "stargazers_count", "contributions_count",
                        (F.col("stargazers_count") + F.col("contributions_count")).alias("star_contrib"))
    return global_rank(df, [F.col("star_contrib").desc_nulls_last(), F.col("repository_id").asc()], "rank")


def short_name_col():
    last = F.substring_index(F.col("full_name"), "/", -1)
    return F.concat(F.upper(F.substring(last, 1, 1)), F.lower(F.expr("substr(substring_index(full_name, '/', -1), 2)")))


def directory(repos: DataFrame) -> DataFrame:
    df = repos.select("id", "full_name", short_name_col().alias("short_name"))
    return global_rank(df, [F.col("short_name").asc(), F.col("id").asc()], "position")


def resolve_names(repos: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve ``names`` (column ``name``) to the greatest repository id whose display name
    or its lower-case form equals the name exactly; NULL when nothing matches."""
    short = repos.select("id", short_name_col().alias("s"))
    forms = short.select("id", F.explode(F.array_distinct(F.array("s", F.lower("s")))).alias("name"))
    best = forms.groupBy("name").agg(F.max("id").alias("repository_id"))
    return names.select("name").distinct().join(best, "name", "left")


def project_lookup(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """Repositories that user-typed ``names`` stand for."""
    typed = spark.createDataFrame([(name,) for name in names], "name string")
    return resolve_names(Tables(spark, base_dir).repositories, typed)


def active_repo_catalog(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """Recently pushed repositories with packages, ranked by stars plus contributions."""
    t = Tables(spark, base_dir)
    return active_repositories(t.packages, t.repositories, as_of)


def project_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories by display name, with their sorted position."""
    return directory(Tables(spark, base_dir).repositories)
