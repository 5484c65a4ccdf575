"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from repopulse.session import checkpoint_dir


#: Texts that travel to a Python worker at once.
BATCH_TEXTS = 250


def limit_text_batches() -> None:
    """Have the session send texts to Python in batches that are small beside a worker's memory.

    Spark's default of 10,000 rows a batch is meant for short rows; documents are thousands
    of bytes each, and what is computed from them is held along with them.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = SparkSession.active().conf
    if not 0 < int(conf.get(key)) <= BATCH_TEXTS:
        conf.set(key, BATCH_TEXTS)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps read only the columns they use, row numbers stay fixed, and a lost executor
    costs no recomputation of what came before.  The files stay until the folder is emptied,
    since the returned frame reads them lazily.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned in this run and that nothing reads any more."""
    spark = table.sparkSession
    for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
