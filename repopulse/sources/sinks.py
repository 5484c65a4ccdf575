"""Writers of run outputs: run snapshots, merged daily counts and the serving score table.

Tables that are upserted or overwritten are kept as numbered versions under one folder
(``version=<n>``); a write reads the newest version and writes the next one, so a
reader never sees a half-written table and a failed write leaves the previous
version intact.  Readers take the greatest version.

Merged tables are versioned per partition instead (``part=<p>/version=<n>``): a merge
reads the newest version of only the partitions its input touches and writes the next
version of those, so it rewrites what it changes, not the whole table.  Readers take
the greatest version of every partition.  One writer per table at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_run_snapshot(df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write ``df`` under ``root/run_id=<run_id>``, replacing only that run, and read it back.

    A run without rows replaces what it wrote before too, and its id stays text.
    """
    path = f"{root.rstrip('/')}/run_id={run_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).withColumn("run_id", F.lit(run_id))


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """(rows of the newest version without the version column, its number); (None, 0) if empty."""
    all_versions = _versions(spark, root)
    if all_versions is None:
        return None, 0
    newest = all_versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None, 0
    return all_versions.where(F.col("version") == newest).drop("version"), int(newest)


def _write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={version}")


PART = "part"


def _partitioned_versions(spark: SparkSession, root: str, schema: T.StructType) -> tuple[DataFrame | None, dict]:
    """(all stored rows, {partition: newest version}); (None, {}) for a new table.

    The mapping has one entry per partition (for example per month), so it is small
    enough for the driver whatever the table's size.
    """
    full = T.StructType([*schema.fields, T.StructField(PART, T.StringType()), T.StructField("version", T.IntegerType())])
    try:
        stored = spark.read.schema(full).option("basePath", root).parquet(root)
        newest = {r[PART]: int(r["v"]) for r in stored.groupBy(PART).agg(F.max("version").alias("v")).collect()}
    except AnalysisException:
        return None, {}
    return (stored, newest) if newest else (None, {})


def _newest_rows(stored: DataFrame, newest: dict, parts=None) -> DataFrame:
    wanted = [(p, v) for p, v in sorted(newest.items()) if parts is None or p in parts]
    if not wanted:
        return stored.where(F.lit(False))
    cond = None
    for p, v in wanted:
        term = (F.col(PART) == p) & (F.col("version") == v)
        cond = term if cond is None else cond | term
    return stored.where(cond)


def merged_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """Current rows of a table written by ``merge_latest`` (newest version of every partition)."""
    stored, newest = _partitioned_versions(spark, root, schema)
    if stored is None:
        return None
    return _newest_rows(stored, newest).drop(PART, "version")


def merge_latest(incoming: DataFrame, root: str, keys: list[str], order: list[str],
                 partition: Column | None = None) -> DataFrame:
    """Upsert ``incoming`` into the table at ``root``: per key the row greatest by ``order`` wins.

    ``partition`` (computed from the keys, for example the month of a day) splits the table
    so that a merge rewrites only the partitions its input touches; by default the table is
    one partition.  Merging the same rows again, or the same rows in another split, gives
    the same table.
    """
    spark = incoming.sparkSession
    part = F.lit("all") if partition is None else partition.cast("string")
    stored, newest = _partitioned_versions(spark, root, incoming.schema)
    # The partitions one merge touches are few (for example the months of its days).
    touched = [r[0] for r in incoming.select(part).distinct().collect()]
    if not touched:
        return merged_table(spark, root, incoming.schema)
    rows = incoming
    if stored is not None:
        rows = _newest_rows(stored, newest, set(touched)).drop(PART, "version").unionByName(incoming)
    values = [c for c in incoming.columns if c not in keys]
    merged = rows.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in values if c not in order])).alias("_m"))
    merged = merged.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in values])
    next_version = F.create_map(*[x for p in touched for x in (F.lit(p), F.lit(newest.get(p, 0) + 1))])
    out = merged.withColumn(PART, part).withColumn("version", next_version[F.col(PART)])
    # Ranges of (partition, keys) give few files per partition while a large partition is still split.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out.repartitionByRange(n, PART, *keys).write.mode("append").partitionBy(PART, "version").parquet(root)
    return merged_table(spark, root, incoming.schema)


def upsert_by_key(incoming: DataFrame, root: str, key: str) -> DataFrame:
    """Replace rows of ``root`` whose ``key`` appears in ``incoming``; keep the others."""
    spark = incoming.sparkSession
    current, version = latest_version(spark, root)
    rows = incoming if current is None else current.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    _write_version(rows, root, version + 1)
    return latest_version(spark, root)[0]


def overwrite_table(incoming: DataFrame, root: str) -> DataFrame:
    spark = incoming.sparkSession
    _, version = latest_version(spark, root)
    _write_version(incoming, root, version + 1)
    return latest_version(spark, root)[0]
