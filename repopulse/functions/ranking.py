"""Ordered operations over whole tables without a single-partition or single-group task.

The global rank range-partitions rows on a total order and sorts within partitions.  The sorted rows are checkpointed once, so every
later pass sees the same partitions, and the only table that crosses partitions has one
row per partition (a size fixed by the partition count, which is what makes its
broadcast safe).  The previous row of a group is found stretch by stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import cut_lineage


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_sorted(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with their partition id and an id increasing within it."""
    n = _partition_count(df, partitions)
    return cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                       .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based bigint position by ``order`` (which must be a total order, e.g. end on a key).

    ``row_number()`` over an unpartitioned window would pull the whole table into one
    task.  Instead each row's position is its partition's offset (a running sum over
    one count per partition) plus its index inside the partition.
    """
    sorted_rows = _range_sorted(df, order, partitions)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    ranked = sorted_rows.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1).drop(
        "_pid", "_mid", "_offset", "_first")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``global_position`` as an int column, for tables known to hold fewer than 2^31 rows."""
    return global_position(df, order, name, partitions).withColumn(name, F.col(name).cast("int"))


def previous_in_group(df: DataFrame, group: list[str], order: list[str], carry: list[str], part: Column,
                      name: str = "prev") -> DataFrame:
    """Add ``name``: a struct of the ``carry`` columns of the row before each row in its group.

    Rows are ordered by the ``order`` columns, ascending with NULL last, which must be a
    total order within a group; the struct is NULL for a group's first row only.  ``part``
    cuts a group into consecutive stretches of that order, such as months.  Each stretch is a
    window of its own and its first row takes the last row of the stretch before, so a large
    group is spread over as many tasks as it has stretches.  Group keys compare NULL-safely.
    """
    key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))])
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    rows = df.withColumns({"_part": part, "_order": key})
    lasts = rows.groupBy(*group, "_part").agg(F.max_by(payload, "_order").alias("_last"), F.min("_order").alias("_order"))
    earlier = lasts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_part").alias("_p"),
                           F.lag("_last").over(Window.partitionBy(*group).orderBy("_order")).alias("_edge"))
    within = rows.withColumn("_before", F.lag(payload).over(Window.partitionBy(*group, "_part").orderBy("_order")))
    same = F.col("_part").eqNullSafe(F.col("_p"))
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return within.join(earlier, same).select(*df.columns, F.coalesce("_before", "_edge").alias(name))
