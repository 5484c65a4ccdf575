"""Repositories that the same people work on."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.ranking import global_position
from repopulse.sources.tables import Tables

#: Repositories of a block; two blocks are counted against each other in one matrix of this many rows and columns.
BLOCK = 1_024
#: Blocks of one contributor that meet another of the contributor's blocks in one task.
SPREAD = 64
RELATED = 5


def _met_blocks(members: DataFrame, block: int, spread: int) -> DataFrame:
    """(a, b, at_a, at_b): where in blocks a and b a contributor's repositories are, for every two blocks of theirs.

    A contributor to very many repositories has many blocks, so their rows are spread over
    several keys of the join.
    """
    places = members.groupBy("contributor_id", F.floor(F.col("number") / block).alias("block")).agg(
        F.collect_list((F.col("number") % block).cast("int")).alias("at"))
    sizes = members.groupBy("contributor_id").agg(F.count("*").alias("n"), F.count_distinct(F.floor(F.col("number") / block)).alias("blocks"))
    parts = F.ceil(F.col("blocks") / spread)
    places = places.join(sizes.where("n > 1").select("contributor_id", parts.alias("parts")), "contributor_id")
    left = places.select("contributor_id", F.pmod("block", "parts").alias("part"), F.col("block").alias("a"), F.col("at").alias("at_a"))
    right = places.select("contributor_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                          F.col("block").alias("b"), F.col("at").alias("at_b"))
    return left.join(right, ["contributor_id", "part"]).select("a", "b", "at_a", "at_b")


def most_shared(members: DataFrame, k: int, block: int = BLOCK, spread: int = SPREAD) -> DataFrame:
    """(number, related, position, shared) for (contributor_id, number) rows without repeats.

    Per repository number, the ``k`` others with the most contributors in common, smaller
    numbers first among equals.  All blocks that a block meets come to one task in order, and
    only the best ``k`` so far are kept: pairs of repositories are counted, but never written.
    """

    def best_of_block(rows: Iterator[tuple]) -> np.ndarray:
        """(row, related, shared) of one block's rows, given (b, at_a, at_b) in the order of b."""
        best, least = np.empty((0, 3), np.int64), np.zeros(block, np.int64)
        for b, met in groupby(rows, key=lambda row: row[0]):
            counts = np.zeros((block, block), np.int32)
            for _, same, at_a, at_b in met:
                counts[np.ix_(at_a, at_b)] += 1
            if same:
                np.fill_diagonal(counts, 0)
            # Later blocks have greater numbers, so an equal count comes too late.
            row, column = np.nonzero(counts > least[:, None])
            if len(row):
                best = np.concatenate([best, np.stack([row, column + b * block, counts[row, column]], axis=1)])
                best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
                position = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
                best, position = best[position < k], position[position < k]
                last = best[position == k - 1]
                least[last[:, 0]] = last[:, 2]
        return best

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((a, b, a == b, at_a.values.to_numpy(), at_b.values.to_numpy()) for batch in batches for a, b, at_a, at_b in zip(
            batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("at_a"), batch.column("at_b")))
        for a, met in groupby(rows, key=lambda row: row[0]):
            best = best_of_block(row[1:] for row in met)
            position = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) + 1
            yield pa.RecordBatch.from_pydict({"number": best[:, 0] + a * block, "related": best[:, 1],
                                              "position": position.astype(np.int32), "shared": best[:, 2]})

    met = _met_blocks(members, block, spread)
    return met.repartition("a").sortWithinPartitions("a", "b").mapInArrow(count, "number bigint, related bigint, position int, shared bigint")


def related_repositories(commits: DataFrame, k: int = RELATED, block: int = BLOCK, spread: int = SPREAD) -> DataFrame:
    """Per repository, the ``k`` others that share the most contributors with it; equal ones by name.

    Anonymous contributors count for nothing, repeated entries once.  A repository that shares
    nobody has no row.
    """
    members = commits.where(F.col("contributor_id").isNotNull() & F.col("full_name").isNotNull()).select("full_name", "contributor_id").distinct()
    # Numbers follow the names, so that they break ties as the names do.
    names = global_position(members.select("full_name").distinct(), [F.col("full_name")], "number")
    found = most_shared(members.join(names, "full_name").select("contributor_id", "number"), k, block, spread)
    return (found.join(names, "number").join(names.select(F.col("number").alias("related"), F.col("full_name").alias("related_name")), "related")
            .select("full_name", "related_name", "position", F.col("shared").alias("shared_contributors")))


def related_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five related projects for everyone who is choosing between packages."""
    return related_repositories(Tables(spark, base_dir).contributor_commits)
