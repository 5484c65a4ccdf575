"""Near-duplicate embeddings with an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells.  Every vector lies in
one cell and visits the cells nearest to it, in the order of a multi-sequence traversal,
until so close a neighbour could hardly lie in any other.  Vectors that meet in a cell are
compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.llm.samples import bounded_sample
from repopulse.llm.storage import stored

MIN_COSINE = 0.98
CODEWORDS = 8
TRAINING_VECTORS = 5_000
TARGET_RECALL = 0.999
#: At most about this many vectors of a cell, on either side, are compared in one step.
BLOCK = 2_048


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Centres of ``points`` by Lloyd's algorithm."""
    centres = points[np.random.RandomState(seed).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = ((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)).argmin(1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(0)
    return centres


class MultiIndex:
    """Codebooks of both halves, and how far from its own cell a vector looks for neighbours."""

    def __init__(self, unit: np.ndarray, min_cosine: float, recall: float = TARGET_RECALL):
        self.half = unit.shape[1] // 2
        self.books = [fit_codebook(unit[:, :self.half], CODEWORDS), fit_codebook(unit[:, self.half:], CODEWORDS)]
        # Neighbours just inside the cosine bound show how far the cells of such pairs lie apart.
        noise = np.random.RandomState(5).normal(size=unit.shape)
        noise -= (noise * unit).sum(1, keepdims=True) * unit
        noise *= np.sqrt(1 - min_cosine ** 2) / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        gaps, cells = self.gaps(unit), self.cells(min_cosine * unit + noise)
        row = np.arange(len(unit))
        self.reach = float(np.quantile(gaps[0][row, cells[0]] + gaps[1][row, cells[1]], recall)) + 1e-9

    def _distances(self, unit: np.ndarray) -> list[np.ndarray]:
        return [((h ** 2).sum(1)[:, None] - 2 * h @ b.T + (b ** 2).sum(1)).clip(0)
                for h, b in zip((unit[:, :self.half], unit[:, self.half:]), self.books)]

    def cells(self, unit: np.ndarray) -> list[np.ndarray]:
        return [d.argmin(1) for d in self._distances(unit)]

    def gaps(self, unit: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each vector's halves to the border of every codeword's region."""
        out = []
        for distance, book in zip(self._distances(unit), self.books):
            nearest = distance.argmin(1)
            apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(2))[nearest]
            out.append(((distance - distance.min(1, keepdims=True)) / np.maximum(2 * apart, 1e-12)) ** 2)
            out[-1][np.arange(len(unit)), nearest] = 0
        return out

    def visits(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells in the order of their summed gaps, up to the reach; the vector's own comes first."""
        orders, n = (first.argsort(kind="stable"), second.argsort(kind="stable")), len(second)
        queue, found = [(0.0, 0, 0)], []
        while queue:
            gap, i, j = heapq.heappop(queue)
            if gap > self.reach:
                break
            found.append(int(orders[0][i] * n + orders[1][j]))
            if j + 1 < n:
                heapq.heappush(queue, (first[orders[0][i]] + second[orders[1][j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(queue, (first[orders[0][i + 1]] + second[orders[1][0]], i + 1, 0))
        return found


def _linked_groups(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a boolean matrix, the smallest row that True entries connect them to."""
    none = near.shape[0]
    rows = np.where(near.any(1), np.arange(none), none)
    while True:
        columns = np.where(near, rows[:, None], none).min(0)
        after = np.minimum(rows, np.where(near, columns[None, :], none).min(1))
        if (after == rows).all():
            return rows, columns
        rows = after


def near_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(a, b, links) for a fixed frame of distinct (id, label, embedding, copies) vectors.

    Summed over an ``a``, links is the number of other vectors near it; the (a, b) pairs
    connect what is near, without listing every pair of a dense group.
    """
    sample = bounded_sample(vectors, "id", TRAINING_VECTORS).select("embedding").toArrow()["embedding"].combine_chunks()
    spark = vectors.sparkSession
    if not len(sample):
        return spark.createDataFrame([], "a bigint, b bigint, links bigint")
    index = MultiIndex(_unit(sample), min_cosine)

    @F.arrow_udf("array<int>")
    def visited(embeddings: pa.Array) -> pa.Array:
        return pa.array([index.visits(*gaps) for gaps in zip(*index.gaps(_unit(embeddings)))], pa.list_(pa.int32()))

    placed = stored(vectors.withColumn("cells", visited("embedding")), "cells")
    visits = placed.select("id", "label", "embedding", "copies", F.posexplode("cells").alias("nth", "cell"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = visits.groupBy("label", "cell").agg(blocks(F.count("*")).alias("visitor_blocks"),
                                                blocks(F.count(F.when(F.col("nth") == 0, 1))).alias("member_blocks")).where("member_blocks > 0")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "label", "cell", "embedding", "copies"]
    met = visits.join(sizes, ["label", "cell"])
    visitors = met.select(*columns, F.lit(False).alias("member"), own("visitor_blocks").alias("visitor"), every("member_blocks").alias("met"))
    members = met.where("nth = 0").select(*columns, F.lit(True).alias("member"), every("visitor_blocks").alias("visitor"), own("member_blocks").alias("met"))

    def compare(table: pa.Table) -> pa.Table:
        inside = table["member"].combine_chunks()
        sides = [table.filter(pa.compute.invert(inside)), table.filter(inside)]
        ids = [side["id"].to_numpy() for side in sides]
        if not len(ids[0]) or not len(ids[1]):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        x, y = (_unit(side["embedding"].combine_chunks()) for side in sides)
        near = (x @ y.T >= min_cosine) & (ids[0][:, None] != ids[1][None])
        links = near @ sides[1]["copies"].to_numpy()
        rows, columns = _linked_groups(near)
        on, under = rows < len(x), columns < len(x)
        return pa.table({"a": np.concatenate([ids[0][on], ids[1][under]]), "b": np.concatenate([ids[0][rows[on]], ids[0][columns[under]]]),
                         "links": np.concatenate([links[on], np.zeros(under.sum(), np.int64)])})

    return visitors.union(members).groupBy("label", "cell", "visitor", "met").applyInArrow(compare, "a bigint, b bigint, links bigint")


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per (vec_id, embedding, label) vector: vec_id, n_links, component_id, kept.

    Only vectors of equal, non-null labels are compared.  A null or zero vector and one with
    null or non-finite components have no link and are a component of their own.  Equal
    vectors are compared once and all counted.  Vectors must share one length.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("row_id"),
                                 usable.alias("usable")), "vectors")
    distinct = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("row_id").alias("id"), F.count("*").alias("copies"), F.min("vec_id").alias("first")), "distinct")
    links = stored(near_links(distinct.drop("first"), min_cosine), "links")
    component = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    placed = (distinct.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
              .join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = placed.join(smallest, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where("usable").join(answers, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of equal labels."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
