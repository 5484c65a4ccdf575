"""Declared schemas of the landed evidence tables and a reader for them.

Tables are read with their declared schema rather than an inferred one, so a
drifting producer fails loudly instead of silently changing scores, and the
Parquet reader can prune columns and push filters for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CHECK = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("details", T.ArrayType(T.StringType())),
    T.StructField("documentation", T.StructType([
        T.StructField("short", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
])

SCHEMAS: dict[str, T.StructType] = {
    "repositories": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("host_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("homepage", T.StringType()),
        T.StructField("has_readme", T.StringType()),
        T.StructField("has_contributing", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("subscribers_count", T.LongType()),
        T.StructField("contributions_count", T.LongType()),
        T.StructField("open_issues_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("pushed_at", T.TimestampType()),
        T.StructField("commit_weeks", T.ArrayType(T.LongType())),
    ]),
    "packages": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("repository_id", T.LongType()),
        T.StructField("repository_url", T.StringType()),
        T.StructField("package_uuid", T.StringType()),
        T.StructField("licenses", T.StringType()),
        T.StructField("dependents_count", T.LongType()),
        T.StructField("dependent_repos_count", T.LongType()),
        T.StructField("versions_count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "releases": T.StructType([
        T.StructField("version_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("runtime_dependencies_count", T.LongType()),
    ]),
    "download_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("package", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("downloaded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("installer", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("file_type", T.StringType()),
    ]),
    "daily_downloads": T.StructType([
        T.StructField("platform", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "contributor_commits": T.StructType([
        T.StructField("full_name", T.StringType()),
        T.StructField("contributor_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("commits", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "tweets": T.StructType([
        T.StructField("tweet_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("quote_count", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "questions": T.StructType([
        T.StructField("question_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_activity_at", T.TimestampType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("is_answered", T.BooleanType()),
    ]),
    "scorecards": T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("repo", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("commit", T.StringType()),
        ])),
        T.StructField("score", T.DoubleType()),
        T.StructField("checks", T.ArrayType(_CHECK)),
    ]),
    "license_scores": T.StructType([
        T.StructField("license", T.StringType()),
        T.StructField("permissiveness_score", T.DoubleType()),
        T.StructField("legal_risk", T.StringType()),
        T.StructField("copyleft", T.BooleanType()),
        T.StructField("revised_at", T.TimestampType()),
    ]),
    "repo_files": T.StructType([
        T.StructField("full_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "package_groups": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
    ]),
    "version_downloads": T.StructType([
        T.StructField("platform", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "payloads": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
}

SCORECARD_CHECK = _CHECK


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read evidence table ``name`` stored as Parquet under ``base_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).releases`` reads ``releases``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
