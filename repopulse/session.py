"""Spark session defaults for the scoring jobs and a lineage-cutting helper."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "repopulse", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    The session time zone is UTC (all evidence timestamps are UTC), adaptive query
    execution re-plans joins and coalesces partitions at run time, and skew-join
    splitting is on, since one package or search term may carry a large share of rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Components are materialised from several driver threads; the folder is chosen once.
_CHECKPOINT_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at shared storage.  Only when it is unset
    (a local session, as in tests) is a fresh local folder created and registered.
    """
    with _CHECKPOINT_LOCK:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
            current = tempfile.mkdtemp(prefix="repopulse-ckpt-")
            spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
