"""License lookup and the license component score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.tables import Tables


def current_licenses(license_scores: DataFrame) -> DataFrame:
    """One row per license: the row with the latest ``revised_at`` holds, NULL score included."""
    return (license_scores.groupBy("license")
            .agg(F.max_by(F.struct("permissiveness_score", "copyleft", "legal_risk"), "revised_at").alias("_l"))
            .select("license", F.col("_l.permissiveness_score").alias("license_score"),
                    F.col("_l.copyleft").alias("copyleft"), F.col("_l.legal_risk").alias("legal_risk")))


def package_licenses(packages: DataFrame, license_scores: DataFrame) -> DataFrame:
    """Exact, case-sensitive lookup of each package's declared license."""
    lookup = current_licenses(license_scores)
    return (packages.select(F.col("id").alias("project_id"), "repository_id", F.col("licenses").alias("license"),
                            "updated_at")
            .join(lookup, "license", "left"))


def repository_licenses(packages: DataFrame, license_scores: DataFrame) -> DataFrame:
    """License of each repository: that of its most recently updated package (ties: greatest id)."""
    pk = package_licenses(packages, license_scores).where(F.col("repository_id").isNotNull())
    pick = F.max_by(F.struct("project_id", "license", "license_score", "copyleft", "legal_risk"),
                    F.struct("updated_at", "project_id"))
    return pk.groupBy("repository_id").agg(pick.alias("_p")).select("repository_id", "_p.*")


def license_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permissiveness score and copyleft flag of every package's license."""
    t = Tables(spark, base_dir)
    return package_licenses(t.packages, t.license_scores).select(
        "project_id", "repository_id", "license", "license_score", "copyleft")
