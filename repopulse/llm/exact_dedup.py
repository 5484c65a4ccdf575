"""Exact duplicates by most-significant-byte radix partitioning.

All texts start in one group.  Each round splits every group by the next bytes of its texts;
a group of one text is settled at once, and a group whose texts have ended holds equal texts.
Rounds read longer and longer pieces, so few are needed however long the texts are, and most
texts differ within the first piece.  Bytes are compared as they are, never through a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.storage import remove, stored
from repopulse.session import cut_lineage

FIRST_PIECE = 64
GROWTH = 8


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def equal_bodies(rows: DataFrame, first_piece: int = FIRST_PIECE) -> DataFrame:
    """(row_id, group_id) of all rows of (row_id, body) whose body some other row has too.

    ``row_id`` must be unique and fixed; ``group_id`` is the smallest row_id of the group.
    A group is counted before rows travel and met again by a plain join, which adaptive
    execution splits where one group holds many of the rows.
    """
    body = F.col("body").cast("binary")
    still_open, ended = None, None
    at, width = 0, first_piece
    while True:
        pieces = rows.select("row_id", F.substring(body, at + 1, width).alias("piece"))
        pieces = (pieces.withColumn("group_id", F.lit(0).cast("bigint")) if still_open is None
                  else pieces.join(still_open, "row_id"))
        groups = (pieces.groupBy("group_id", "piece").agg(F.count("*").alias("n"), F.min("row_id").alias("next_id"))
                  .where("n > 1").drop("n"))
        split = cut_lineage(pieces.join(groups, ["group_id", "piece"])
                            .select("row_id", F.col("next_id").alias("group_id"),
                                    (F.length("piece") == width).alias("goes_on")))
        done = split.where(~F.col("goes_on")).drop("goes_on")
        ended = done if ended is None else ended.unionByName(done)
        still_open = split.where("goes_on").drop("goes_on")
        if still_open.isEmpty():
            return ended
        at, width = at + width, width * GROWTH


def exact_duplicates(rows: DataFrame) -> DataFrame:
    """Standing among equal texts of a frame of (row_id, doc_id, text).

    Returns row_id, doc_id, keep_id (doc_id of the document that stays), group_size, kept and
    text_sha256.  Texts are equal when they agree after removing ASCII white space; null
    counts as empty.  Of equal texts the one with the most characters stays, then the
    smallest doc_id, a null doc_id last; of fully repeated rows one stays.
    """
    bodies = stored(rows.select("row_id", "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("characters"),
                                without_spaces(F.col("text")).alias("body")).withColumn("text_sha256", F.sha2("body", 256)), "bodies")
    members = equal_bodies(bodies.select("row_id", "body"))
    placed = stored(bodies.drop("body").join(members, "row_id", "left")
                    .withColumn("group_id", F.coalesce("group_id", "row_id")), "groups")
    remove(bodies)
    best = F.min(F.struct(-F.col("characters"), F.col("doc_id").isNull(), "doc_id", "row_id")).alias("best")
    winners = (placed.groupBy("group_id").agg(best, F.count("*").alias("group_size"))
               .select("group_id", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row_id").alias("keep_row")))
    return placed.join(winners, "group_id").select(
        "row_id", "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns, that stay of each group of equal texts."""
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row_id")), "documents")
    dropped = exact_duplicates(rows.select("row_id", "doc.doc_id", "doc.text")).where("not kept").select("row_id")
    return rows.join(dropped, "row_id", "left_anti").select("doc.*")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which of them stay."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return exact_duplicates(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")).drop("row_id")
