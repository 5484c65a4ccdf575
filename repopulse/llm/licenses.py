"""Licence notices in documents by diagonal voting.

Every three-word phrase of a document is looked up among those of the licence templates by a
Spark join.  A hit votes for a diagonal: the word of the document where the whole template
would start.  Votes that agree on one diagonal are a literal copy; neighbouring diagonals
together are a copy with words added or left out.

Short notices count when most of their phrases are found.  Of a whole licence text a passage
is enough.  Licences quote each other, so where several fit the same words the best one counts.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.storage import limit_text_batches
from repopulse.llm.words import ALPHANUMERIC, find_words, phrases, text_slices

GRAM = 3
#: Phrases that settle a label wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_GNU_HEADER = ("{0} is free software you can redistribute it and or modify it under the terms of the gnu {1} public license "
               "as published by the free software foundation either version {2} of the license or at your option any later version")
_GNU = {"gpl-1": ("general", "1"), "gpl-2": ("general", "2"), "gpl-3": ("general", "3"), "lgpl-2": ("library general", "2"),
        "lgpl-2.1": ("lesser general", "2 1"), "lgpl-3": ("lesser general", "3"), "agpl-3": ("affero general", "3")}
_CREATIVE_COMMONS = {"cc-by": "", "cc-by-sa": " sharealike", "cc-by-nd": " noderivatives", "cc-by-nc": " noncommercial",
                     "cc-by-nc-sa": " noncommercial sharealike", "cc-by-nc-nd": " noncommercial noderivatives"}
#: Headers and openings of well-known licences, recognised with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    **{_GNU_HEADER.format("this program", *of): label for label, of in _GNU.items()},
    **{f"licensed under the gnu {kind} public license version {version}": label for label, (kind, version) in _GNU.items()},
    **{f"under the terms of the gnu {kind} public license version {version}": label for label, (kind, version) in _GNU.items()},
    **{f"licensed under a creative commons attribution{more}": label for label, more in _CREATIVE_COMMONS.items()},
}
#: One file for each licence text, named by its label; what follows an underscore tells versions apart.
TEXTS = Path(__file__).parent / "license_texts"
#: Share of a notice's phrases that must be found, and how far apart its diagonals may lie.
NOTICE_SHARE = 0.75
DIAGONAL_GAP = 4
#: Phrases of a licence text that make a passage, how many of them must at least stand in one run
#: on a diagonal, and how many words apart phrases of a run may begin.
PASSAGE, PASSAGE_RUN, RUN_GAP = 30, 5, 5
#: Words of a text that are kept, and whose matches are judged, together.
BLOCK_WORDS = 1_024


def _phrases(texts: pa.Array) -> pa.Array:
    """Number of words of every text, hash of each phrase, and the words themselves.

    Words are in lower case with a space after each; ``ends`` tells where each of them ends.
    They come in blocks, so that a phrase can be read without touching the rest of a long text.
    """
    out = []
    for part in text_slices(texts):
        words = find_words(pc.ascii_lower(part), ALPHANUMERIC)
        hashes, at = phrases(words, tuple(range(1, GRAM)))
        spaced = np.insert(words.data, words.end, ord(" "))[np.insert(ALPHANUMERIC.word[words.data], words.end, True)]
        edges, n_words = np.append(0, np.cumsum(words.end - words.start + 1)), np.diff(words.first)
        first = pa.array(words.first, pa.int32())
        blocks = [[spaced[edges[i]:edges[min(i + BLOCK_WORDS + GRAM - 1, end)]].tobytes() for i in range(start, end, BLOCK_WORDS)]
                  for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
        out.append(pa.StructArray.from_arrays(
            [pa.array(n_words), pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), pa.array(hashes.view(np.int64))),
             pa.ListArray.from_arrays(first, pa.array(edges[1:] - np.repeat(edges[words.first[:-1]], n_words), pa.int32())),
             pa.array(blocks, pa.list_(pa.binary()))], ["n_words", "grams", "ends", "words"]))
    return pa.concat_arrays(out)


def license_texts() -> dict[str, str]:
    """Label of every whole licence text."""
    return {path.read_text("utf-8"): path.stem.partition("_")[0] for path in sorted(TEXTS.glob("*.txt"))}


def templates(spark: SparkSession, kinds: dict[str, dict[str, str]]) -> DataFrame:
    """(template, kind, label, gram, gram_words, place, grams) for every phrase of every template."""
    rows, template = [], 0
    for kind, texts in kinds.items():
        for text, label in texts.items():
            template += 1
            found = _phrases(pa.array([text]))[0].as_py()
            edges, grams = [0, *found["ends"]], len(found["grams"])
            for i, gram in enumerate(found["grams"]):
                block = i // BLOCK_WORDS
                start, end = (edges[word] - edges[block * BLOCK_WORDS] for word in (i, i + GRAM))
                rows.append((template, kind, label, gram, found["words"][block][start:end], i, grams))
    return spark.createDataFrame(rows, "template int, kind string, label string, gram bigint, gram_words binary, place int, grams int")


def license_notices(docs: DataFrame, phrases_: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of the literal phrases, first_word and last_word are the least
    and greatest of them.  ``labels`` adds those of notices and licence texts; ``score`` is the
    found share of the best match.  A null, empty or short text has no match.
    """
    spark = docs.sparkSession
    # Each document also holds one phrase of its own, so that it has a row without any match.
    mark = F.lit(-1).cast("bigint")
    known = templates(spark, {"phrase": phrases_, "notice": notices, "text": license_texts()})
    known = known.unionByName(spark.createDataFrame([(-1,)], "gram bigint"), allowMissingColumns=True)
    limit_text_batches()
    in_phrases = F.arrow_udf(_phrases, "n_words bigint, grams array<bigint>, ends array<int>, words array<binary>")
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), in_phrases("text").alias("found"))
    hits = found.select("*", F.posexplode(F.concat("found.grams", F.array(mark))).alias("at", "gram"))
    block = F.floor(F.col("at") / BLOCK_WORDS).cast("int")
    edge = lambda word: F.coalesce(F.get("found.ends", word - 1), F.lit(0))
    same = F.substring(F.get("found.words", block), edge(F.col("at")) - edge(block * BLOCK_WORDS) + 1,
                       edge(F.col("at") + GRAM) - edge(F.col("at"))) == F.col("gram_words")
    hits = (hits.join(F.broadcast(known), "gram").where(F.col("gram_words").isNull() | same)
            .select("row_id", "doc_id", F.col("found.n_words").alias("n_words"), "template", "kind", "label", "grams", "at",
                    (F.col("at") - F.col("place")).cast("bigint").alias("diagonal")))

    row = ["row_id", "doc_id", "n_words"]
    match = [*row, "template", "kind", "label", "grams"]
    within = Window.partitionBy(*row, "template", "diagonal").orderBy("at")
    hits = hits.withColumn("breaks", (F.col("at") - F.lag("at").over(within) > RUN_GAP).cast("int")).withColumn("run", F.sum("breaks").over(within))
    votes = hits.groupBy(*match, "diagonal", F.coalesce("run", F.lit(0)).alias("run")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    # Phrases that are common in legal language meet a long text all over it, but seldom in a run.
    votes = votes.where(F.col("kind").isNull() | (F.col("kind") != "text") | (F.col("votes") >= PASSAGE_RUN))
    along = Window.partitionBy(*row, "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP, F.lit(True))
    spans = votes.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(along))
    literal = (F.col("votes") == F.col("grams")) & (F.col("kind") == "phrase")
    spans = (spans.groupBy(*match, "span")
             .agg(F.sum("votes").alias("votes"), F.count(F.when(literal, 1)).alias("places"),
                  F.min(F.when(literal, F.col("diagonal"))).alias("first_word"),
                  F.max(F.when(literal, F.col("diagonal"))).alias("last_word"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    accepted = F.when(F.col("kind") == "notice", share >= NOTICE_SHARE).when(F.col("kind") == "text", F.col("votes") >= PASSAGE)
    total = F.sum(F.when(accepted, F.col("votes"))).over(Window.partitionBy(*row, "template"))
    spans = spans.withColumn("share", share).withColumn("total", total)
    fit = F.struct("votes", "total", (F.col("share") == 1).alias("whole"))
    match = F.when(accepted, F.struct("label", "first", "last", "share", fit.alias("fit")))

    # Matches meet in the stretches of text that they touch; each is judged where its middle stands,
    # which every match that covers more than half of it covers too.
    stretch = lambda word: F.floor(word / F.lit(BLOCK_WORDS))
    middle = lambda one: stretch(F.floor((one["first"] + one["last"]) / 2))
    touched = F.when(accepted, F.sequence(stretch(F.col("first")), stretch(F.col("last")))).otherwise(F.array(F.lit(0).cast("bigint")))
    spans = spans.select("*", match.alias("match"), F.explode(touched).alias("stretch"))
    own = F.col("match").isNull() | (middle(F.col("match")) == F.col("stretch"))
    around = spans.groupBy(*row, "stretch").agg(
        F.sum(F.when(own, F.col("places"))).alias("places"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
        F.collect_set(F.when(F.col("places") > 0, F.col("label"))).alias("base"), F.collect_list("match").alias("found"))

    def outdone(one: Column) -> Column:
        """Whether another licence fits better where most of this match stands."""
        common = lambda other: F.least(one["last"], other["last"]) - F.greatest(one["first"], other["first"]) + 1
        return F.exists("found", lambda other: (other["label"] != one["label"]) & (other["fit"] > one["fit"])
                        & (common(other) * 2 > one["last"] - one["first"] + 1))

    best = around.withColumn("best", F.filter("found", lambda one: (middle(one) == F.col("stretch")) & ~outdone(one)))
    found = best.groupBy(*row).agg(
        F.coalesce(F.sum("places"), F.lit(0)).alias("n_base"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("base")))).alias("base"),
        F.array_distinct(F.flatten(F.collect_list("best.label"))).alias("fitting"), F.max(F.array_max("best.share")).alias("share"))
    labels = F.array_sort(F.array_union("base", "fitting"))
    score = F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0)))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
                        F.array_join(labels, ",").alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))
