"""Population statistics: z-scores and summaries over whole tables.

The mean and population standard deviation of a column are computed by one global
aggregate and inlined into the row expression as scalar subqueries, so no window
without a partition key and no join is needed; Spark merges the subqueries over the
same table into a single aggregate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.scoring import round2
from repopulse.sources.tables import Tables

ZSCORE_SUFFIX = "_zscore"


def with_zscores(df: DataFrame, columns, suffix: str = ZSCORE_SUFFIX) -> DataFrame:
    """Add ``R2((x - mean) / stddev_pop)`` for each column, over the non-NULL values of ``df``.

    A NULL value gives NULL, and a column whose standard deviation is 0 (or that has no
    values) gives NULL for every row.
    """
    cols = list(columns)
    if not cols:
        return df
    exprs = {}
    for c in cols:
        x = F.col(c).cast("double")
        mean = df.select(F.avg(x)).scalar()
        sd = df.select(F.stddev_pop(x)).scalar()
        exprs[c + suffix] = F.when(sd != 0, round2((x - mean) / sd))
    return df.withColumns(exprs)


def summary_stats(df: DataFrame, column: str) -> DataFrame:
    """Max, min, exact median, mean and count of a column's non-NULL values (one row)."""
    x = F.col(column)
    return df.where(x.isNotNull()).agg(
        F.max(x).cast("double").alias("max_score"), F.min(x).cast("double").alias("min_score"),
        F.median(x).cast("double").alias("median_score"), F.avg(x).alias("mean_score"),
        F.count(F.lit(1)).alias("scored"))


REPOSITORY_COUNT_COLUMNS = {
    "stargazers_count": "stargazers_zscore",
    "forks_count": "forks_zscore",
    "subscribers_count": "subscribers_zscore",
    "contributions_count": "contributions_zscore",
}


def population_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of repository counts against all repositories."""
    repos = Tables(spark, base_dir).repositories
    z = with_zscores(repos.select("id", *REPOSITORY_COUNT_COLUMNS), REPOSITORY_COUNT_COLUMNS)
    return z.select("id", *[F.col(c + ZSCORE_SUFFIX).alias(a) for c, a in REPOSITORY_COUNT_COLUMNS.items()])
