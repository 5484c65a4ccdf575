"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spread(key: str) -> Column:
    """A number from 0 to 1 that depends on ``key`` alone."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows (all of them when there are fewer), picked by a hash of ``key``.

    The choice does not depend on partitioning, and no task sees more than its own rows.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(_spread(key) < limit / total)


def bounded_sample_of_each(rows: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows of each non-null ``group``, and all rows of a smaller one."""
    totals = rows.groupBy(group).agg(F.count("*").alias("rows_of_group"))
    picked = (F.col("rows_of_group") <= limit) | (_spread(key) < limit / F.col("rows_of_group"))
    return rows.join(F.broadcast(totals), group).where(picked).select(*rows.columns)
