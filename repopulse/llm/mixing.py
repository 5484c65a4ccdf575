"""Mixing sources to target weights by capped water-filling.

Every source has a weight and may be repeated a limited number of times.  Sources that would
need more are held at that limit and their excess goes to the others by weight, until none
is above.  Each source is then taken as whole repetitions of all its documents plus one
partial repetition, which runs through the documents in a seeded order and cuts the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.ranking import global_position
from repopulse.llm.storage import stored
from repopulse.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def word_count(text: str = "text"):
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a fixed frame of (source_size, weight, ...), one row per source.

    The targets add up to the total size.  Each round the level of a unit of weight rises by
    what the sources at their limit leave over; only three sums reach the driver.
    """
    limit, weight = F.col("source_size") * max_epochs, F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, open_weight = 0.0, None
    while True:
        full = weight * F.lit(level) >= limit if open_weight is not None else F.lit(False)
        held, left = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(~full, weight).otherwise(0))).first()
        if not left or left == open_weight:
            return sources.withColumn("target", F.least(limit.cast("double"), weight * F.lit(level)))
        level, open_weight = (total - held) / left, left


def mix_sources(docs: DataFrame, carry: list[str], weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Every document as struct ``doc`` of the ``carry`` columns, with how much of it the mix takes.

    Adds size (words), source_size, target and taken (words, repetitions counted).  Sources
    take their weights in turn by code point, a null source last.  No document is taken more
    than ``max_epochs`` times; an empty one is taken 0 words.  Fully repeated rows are
    separate documents.  The same rows and seed give the same mix however they are partitioned.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = stored(docs.select(F.struct(*carry).alias("doc"), source.alias("key"), "doc_id", word_count().alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id", "text").alias("order")), "sizes")
    totals = rows.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    placed = global_position(totals, [F.col("key") == "", F.col("key")])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    sources = water_fill(cut_lineage(placed.withColumn("weight", weight)), max_epochs)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    sources = sources.select("key", "source_size", "target", whole.alias("whole"),
                             F.round(F.col("target") - whole * F.col("source_size")).cast("bigint").alias("partial"),
                             F.ceil(F.sqrt("n")).alias("slots"))

    # The running size of a source is taken in slots, so neither a window over a slot's
    # documents nor one over a source's slots holds more than about the root of its rows.
    slotted = rows.join(sources, "key").withColumn("slot", F.pmod(F.col("order"), F.col("slots")))
    sums = slotted.groupBy("key", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("key", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    inside = (Window.partitionBy("key", "slot").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("slot_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("partial") - before))
    return slotted.join(starts, ["key", "slot"]).select(
        "doc", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).alias("taken"))


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix_sources`` as often as the mix takes them, a partial repetition cut after its last word."""
    size, taken = F.col("size"), F.col("taken")
    copies = mixed.where(taken > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(taken / size))))
    left = (taken - (F.col("copy") - 1) * size).cast("int")
    words = F.split(F.regexp_replace("doc.text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    text = F.when(left < size, F.array_join(F.slice(words, F.lit(1), left), " ")).otherwise(F.col("doc.text"))
    return copies.withColumn("doc", F.col("doc").withField("text", text)).select("doc.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs, ["doc_id"]).select("doc.doc_id", "size", "source_size", "target", "taken")
