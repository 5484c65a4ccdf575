"""Selection of documentation files fetched from repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.tables import Tables


def latest_documents(repo_files: DataFrame) -> DataFrame:
    """One row per (full_name, path): latest fetch, then longest, then greatest content."""
    return (repo_files.groupBy("full_name", "path")
            .agg(F.max(F.struct("fetched_at", F.length("content").alias("len"), "content")).alias("_d"))
            .select("full_name", "path", F.col("_d.content").alias("content")))


def select_files(repo_files: DataFrame, part: str = ".md", root_only: bool = False) -> DataFrame:
    """Latest content of the files whose path contains ``part`` as it is written, at the root or at any depth."""
    chosen = repo_files.where(F.col("path").contains(part))
    return latest_documents(chosen.where(~F.col("path").contains("/")) if root_only else chosen)


def repo_file_select(spark: SparkSession, base_dir: str, part: str = ".md", root_only: bool = False) -> DataFrame:
    """Documentation files of all repositories, chosen by a piece of their path."""
    return select_files(Tables(spark, base_dir).repo_files, part, root_only)
