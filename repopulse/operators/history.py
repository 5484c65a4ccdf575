"""Month-by-month activity of repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.scoring import match_key
from repopulse.operators.community import with_search_terms
from repopulse.sources.tables import Tables

ACTIVITY_COUNTS = ("releases", "downloads", "posts", "questions")


def utc_month(at: str) -> Column:
    """First day of a timestamp's UTC month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def monthly_counts(records: DataFrame, key: str | Column, at: str, record_id: str, name: str) -> DataFrame:
    """(key, month, ``name``): distinct records per key and month.

    Records are counted before they meet repositories, so a popular key travels as one row a month.
    """
    key = F.col(key) if isinstance(key, str) else key
    return (records.where(F.col(at).isNotNull()).groupBy(key.alias("key"), utc_month(at).alias("month"))
            .agg(F.count_distinct(record_id).alias(name)).where(F.col(name) > 0))


def activity_by_month(repos: DataFrame, packages: DataFrame, releases: DataFrame, events: DataFrame,
                      tweets: DataFrame, questions: DataFrame) -> DataFrame:
    """Releases, downloads, posts and questions of every repository and month that has any of them."""
    ids = repos.select("id").distinct()
    owned = packages.withColumnsRenamed({"id": "project_id", "repository_id": "id"}).join(ids, "id", "left_semi")
    terms = with_search_terms(repos)
    parts = [
        (owned.select("id", F.col("project_id").alias("key")),
         monthly_counts(releases, "project_id", "published_at", "version_id", "releases")),
        (owned.where(F.col("platform") == "Pypi").select("id", F.col("name").alias("key")),
         monthly_counts(events, "package", "downloaded_at", "event_id", "downloads")),
        (terms.select("id", match_key("social_term").alias("key")),
         monthly_counts(tweets, match_key("term"), "created_at", "tweet_id", "posts")),
        (terms.select("id", match_key("qa_term").alias("key")),
         monthly_counts(questions, match_key("term"), "created_at", "question_id", "questions")),
    ]
    joined = [keys.distinct().join(counts, "key").drop("key") for keys, counts in parts]
    together = joined[0]
    for part in joined[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy("id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ACTIVITY_COUNTS])


def monthly_activity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether repositories grow or fade: their releases, downloads, posts and questions by month."""
    t = Tables(spark, base_dir)
    return activity_by_month(t.repositories, t.packages, t.releases, t.download_events, t.tweets, t.questions)
