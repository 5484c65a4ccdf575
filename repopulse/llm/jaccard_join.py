"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

A document is its set of five-word shingles.  Shingles are ordered by how many sets hold
them; two similar sets must share one of the few rarest shingles of each, so only those are
indexed.  Relations between sets then save most comparisons:

* equal sets are one set;
* a shingle that no other set has can link nothing, and a set with too many of them is
  dropped before the index is built;
* every set of an index list is first compared with the head of the list, and sets that a
  head is similar to form its group.  Distances add up, so the members of two groups can only
  be similar where the heads are not too far apart: a set's candidates come from those of its
  head, and only groups that pass are compared set by set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.llm.storage import limit_text_batches, stored
from repopulse.llm.words import SPACED, distinct, find_words, mix, phrase_hashes, phrases, text_slices

SHINGLE = 5
#: Least similarity as a fraction: 100 * common >= 75 * all.
COMMON, ALL = 75, 100
#: Shingles that meet in one task, on average; about 20 bytes each.
BUCKET_SHINGLES = 1_000_000
#: Shingles that a task gathers before it deals them to their buckets.
DEALT_SHINGLES = 100_000
#: At most about this many sets, and shingles, on either side are compared in one step.
BLOCK_SETS, BLOCK_SHINGLES = 1_024, 1_000_000
#: Shingles that are counted together when blocks are compared.
COUNTED_SHINGLES = 2_048
_POSTING = np.dtype([("shingle", "<u8"), ("set", "<i8"), ("size", "<i4"), ("sets", "<i4")])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; all words as one where there are fewer than five."""
    for part in text_slices(texts):
        words = find_words(part, SPACED)
        hashes, at = phrases(words, tuple(range(1, SHINGLE)))
        first = np.searchsorted(at, words.first).tolist()
        for row, (start, end) in enumerate(zip(first[:-1], first[1:])):
            if start == end and words.first[row] < words.first[row + 1]:
                few = words.hashes[words.first[row]:words.first[row + 1]]
                yield phrase_hashes(few, tuple(range(1, len(few))))
            else:
                yield distinct(hashes[start:end])


def _set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _set_numbers(texts: pa.Array) -> pa.Array:
    found = [(len(s), _set_id(s)) for s in shingle_sets(texts)]
    return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64())],
                                      ["size", "set_id"])


def _dealt(postings: np.ndarray, key: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket of ``key`` with its postings as bytes."""
    bucket = ((key.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    postings, ends = postings[order], [*starts[1:].tolist(), len(order)]
    raw = [postings[a:b].tobytes() for a, b in zip(starts.tolist(), ends)]
    return pa.RecordBatch.from_pydict({"bucket": pa.array(present.astype(np.int64)),
                                       "postings": pa.array(raw, pa.binary())})


def _gathered(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    return np.frombuffer(b"".join(p for batch in batches for p in batch.column("postings").to_pylist()), _POSTING)


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, with the end appended."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
    return np.append(np.flatnonzero(new), len(new))


def linkable_sets(texts: DataFrame, buckets: int) -> DataFrame:
    """(set_id, size, unshared, shingles) of every set that has enough shingles in common with others.

    ``shingles`` lists those that other sets hold too, rarest first; ``unshared`` counts the
    rest, which come before them in the order of rarity.
    """
    kind = "bucket bigint, postings binary"

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, count = set(), [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                set_id = _set_id(shingles)
                if len(shingles) and set_id not in seen:
                    seen.add(set_id)
                    rows = np.zeros(len(shingles), _POSTING)
                    rows["shingle"], rows["set"], rows["size"] = shingles, set_id, len(shingles)
                    waiting.append(rows)
                    count += len(rows)
                if count >= DEALT_SHINGLES:
                    postings = np.concatenate(waiting)
                    yield _dealt(postings, postings["shingle"], buckets)
                    waiting, count = [], 0
        if waiting:
            postings = np.concatenate(waiting)
            yield _dealt(postings, postings["shingle"], buckets)

    def count_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = _gathered(batches)
        postings = postings[np.argsort(postings["shingle"], kind="stable")]
        starts = _run_starts(postings["shingle"])
        postings = postings[np.repeat(np.diff(starts) > 1, np.diff(starts))]
        postings = postings[np.lexsort((postings["set"], postings["shingle"]))]
        postings = postings[_run_starts(postings["shingle"], postings["set"])[:-1]]
        sets = np.diff(_run_starts(postings["shingle"]))
        postings["sets"] = np.repeat(sets, sets)
        postings = postings[postings["sets"] > 1]
        if len(postings):
            yield _dealt(postings, postings["set"], buckets)

    def by_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = _gathered(batches)
        postings = postings[np.lexsort((postings["shingle"], postings["sets"], postings["set"]))]
        starts = _run_starts(postings["set"])
        first, shared = postings[starts[:-1]] if len(postings) else postings, np.diff(starts)
        size = first["size"].astype(np.int64)
        enough = shared * ALL >= size * COMMON
        kept = postings["shingle"][np.repeat(enough, shared)].view(np.int64)
        offsets = np.append(0, np.cumsum(shared[enough])).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"set_id": first["set"][enough], "size": size[enough], "unshared": (size - shared)[enough],
                                          "shingles": pa.ListArray.from_arrays(offsets, kept)})

    counted = texts.mapInArrow(by_shingle, kind).groupBy("bucket").applyInArrow(count_sets, kind)
    return counted.groupBy("bucket").applyInArrow(by_set, "set_id bigint, size bigint, unshared bigint, shingles array<bigint>")


def _verified(pairs: DataFrame, sets: DataFrame, steps: Column | int = 1) -> DataFrame:
    """The (a, b) pairs of sets at most ``steps`` times as far apart as similar sets may be."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"of_{name}"))
    common, least = F.size(F.array_intersect("of_a", "of_b")), ALL - F.lit(steps) * (ALL - COMMON)
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
            .where(F.col("common") * ALL >= (F.col("size_a") + F.col("size_b") - F.col("common")) * least).select(*pairs.columns))


def _common_shingles(shingles: pa.ListArray, rows: slice, columns: slice) -> np.ndarray:
    """How many shingles each list of ``rows`` shares with each of ``columns``."""
    row = np.repeat(np.arange(len(shingles)), shingles.value_lengths().to_numpy())
    known, code = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.float32(0)
    for low in range(0, max(len(known), 1), COUNTED_SHINGLES):
        first, last = np.searchsorted(code, [low, low + COUNTED_SHINGLES])
        held = np.zeros((len(shingles), min(COUNTED_SHINGLES, len(known) - low)), np.float32)
        held[row[first:last], code[first:last] - low] = 1
        common = common + held[rows] @ held[columns].T
    return common.astype(np.int64)


def _block_count() -> Column:
    """To how many blocks a group's sets are dealt, so that two blocks can be compared in one step."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), blocks).cast("int")


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _within(members: DataFrame) -> DataFrame:
    """Every two of a group's ``blocks``, and every block with itself, as ``_compared`` takes them."""
    block, other = F.col("block"), F.col("other")
    return members.withColumn("block", _block("blocks")).withColumn("other", _each("blocks")).select(
        "group", F.least(block, other).alias("block"), F.greatest(block, other).alias("guest_block"),
        (block == other).alias("alone"), (block > other).alias("guest"), "set_id", "copies")


def _across(members: DataFrame, guests: DataFrame) -> DataFrame:
    """Every block of a group with every block of its guests, as ``_compared`` takes them.

    The guests of a group come from all groups that may be similar to it.  They are dealt to blocks
    together, so a group is sent once for about ``BLOCK_SETS`` guests and not once for each group.
    """
    count = lambda rows, name: rows.groupBy("group").agg(_block_count().alias(name))
    hosts = count(members, "blocks").join(count(guests, "others"), "group")
    met = lambda rows, block, guest_block, guest: rows.join(hosts, "group").select(
        "group", block.alias("block"), guest_block.alias("guest_block"), F.lit(False).alias("alone"), F.lit(guest).alias("guest"),
        "set_id", "copies")
    return met(members, _block("blocks"), _each("others"), False).union(met(guests, _each("blocks"), _block("others"), True))


def _compared(met: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, links): set ``a`` is similar to ``links`` documents in, or among the guests of, group ``b``.

    Sets with equal (group, block, guest_block) meet: guests with the others, or all with each
    other where the block is ``alone``.  A row may cover a part of the group; there is none without links.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("guest").combine_chunks()
        ids, size, copies = (table[c].to_numpy() for c in ("set_id", "size", "copies"))
        split, alone = len(ids) - int(table["guest"].to_numpy().sum()), table["alone"][0].as_py()
        rows, columns = slice(split), slice(0 if alone else split, None)
        common = _common_shingles(table["shingles"].combine_chunks(), rows, columns)
        near = common * ALL >= (size[rows, None] + size[None, columns] - common) * COMMON
        near &= ids[rows, None] != ids[None, columns]
        links = near @ copies[columns]
        if not alone:
            links = np.append(links, copies[rows] @ near)
        found = np.flatnonzero(links)
        return pa.table({"a": ids[found], "b": np.full(len(found), table["group"][0].as_py()), "links": links[found]})

    return (met.join(sets.select("set_id", "size", "shingles"), "set_id").groupBy("group", "block", "guest_block")
            .applyInArrow(compare, "a bigint, b bigint, links bigint"))


def similar_sets(sets: DataFrame, copies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(set_id, first, component) of every set of a fixed frame from ``linkable_sets``, and (set_id, links).

    ``copies`` has the number of documents of each set_id and the ``first`` of them; ``links``
    counts the documents of all other sets that a set is similar to.
    """
    indexed = (F.col("size") - F.ceil(F.col("size") * COMMON / ALL) + 1 - F.col("unshared")).cast("int")
    entries = sets.select("set_id", "size", "unshared", F.posexplode(F.slice("shingles", F.lit(1), indexed)).alias("nth", "shingle"))
    entries = entries.select("shingle", "set_id", "size", (F.col("size") - F.col("unshared") - F.col("nth")).alias("rest"))
    sizes_allow = lambda a, b: (a * ALL >= b * COMMON) & (b * ALL >= a * COMMON)

    heads = entries.groupBy("shingle").agg(F.min(F.struct("set_id", "size")).alias("head"), F.count("*").alias("n")).where("n > 1")
    with_head = entries.join(heads, "shingle").where(F.col("set_id") != F.col("head.set_id"))
    pairs = with_head.where(sizes_allow(F.col("size"), F.col("head.size"))).select(
        F.col("set_id").alias("a"), F.col("head.set_id").alias("b")).distinct()

    # A set belongs to the first head that it is similar to, or is a group of its own.
    first = _verified(pairs, sets).groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("head"))
    placed = stored(sets.select("set_id", "size").join(first, "set_id", "left").join(copies, "set_id")
                    .select("set_id", "size", "copies", "first", F.coalesce("head", "set_id").alias("group")), "placed")
    groups = placed.groupBy("group").agg(F.count("*").alias("n"), F.min("set_id").alias("low"), F.max("set_id").alias("high"),
                                         _block_count().alias("blocks"))

    # Two similar sets meet in the list of the first shingle that both have, and so do their groups.
    lists = entries.join(placed.select("set_id", "group"), "set_id").groupBy("shingle", "group").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("rest").alias("rest"),
        F.max((F.col("set_id") != F.col("group")).cast("int")).alias("led"))
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    possible = ((x("high") * ALL >= y("low") * COMMON) & (y("high") * ALL >= x("low") * COMMON)
                & (F.least(x("rest"), y("rest")) * (ALL + COMMON) >= (x("low") + y("low")) * COMMON))
    pairs = lists.alias("x").join(lists.alias("y"), (x("shingle") == y("shingle")) & (x("group") < y("group")) & possible)
    pairs = pairs.groupBy(x("group").alias("a"), y("group").alias("b")).agg(F.max(1 + x("led") + y("led")).alias("steps"))
    close = stored(_verified(pairs, sets, F.col("steps")), "close")
    n = lambda name: groups.select(F.col("group").alias(name), F.struct("n", "group").alias(f"n_{name}"))
    visits = close.where("steps > 1").join(n("a"), "a").join(n("b"), "b").select(
        F.greatest("n_a", "n_b")["group"].alias("host"), F.least("n_a", "n_b")["group"].alias("group"))
    guests = visits.join(placed, "group").drop("group").withColumnRenamed("host", "group")
    across = stored(_compared(_across(placed, guests), sets), "across")
    # Where only the heads can be similar, they have been compared already.
    single = close.where("steps = 1").select("a", "b")

    # Groups are linked where any of their sets are.  That joins all that is linked, as every set is similar to its
    # group's head: a head that belongs to another group itself is similar to sets of both.
    linked = across.join(placed.select(F.col("set_id").alias("a"), "group"), "a").select("group", "b")
    components = connected_components(single.union(linked).toDF("a", "b")).withColumnRenamed("node", "group")
    components = placed.join(components, "group", "left").select("set_id", "first", F.coalesce("component", "group").alias("component"))

    # The two sets of a head with one other have been compared already, too.
    couple = (F.col("n") == 2) & (F.col("low") == F.col("group"))
    within = _compared(_within(placed.join(groups.where((F.col("n") > 1) & ~couple).select("group", "blocks"), "group")), sets)
    known = single.union(groups.where(couple).select("low", "high"))
    known = known.union(known.select("b", "a")).join(placed.select(F.col("set_id").alias("b"), "copies"), "b").select("a", "b", "copies")
    counts = known.union(across).union(within).groupBy(F.col("a").alias("set_id")).agg(F.sum("copies").alias("links"))
    return components, counts


def _linked(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """doc_id, text_hash, n_shingles and set_id of every document, (set_id, copies, first), and what ``similar_sets`` returns."""
    limit_text_batches()
    numbers = F.arrow_udf(_set_numbers, "size bigint, set_id bigint")
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), numbers("text").alias("found"))
                  .select("doc_id", "text_hash", F.col("found.size").alias("n_shingles"), "found.set_id"), "sets")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    sets = stored(linkable_sets(docs.select("text"), 1 + total // BUCKET_SHINGLES), "linkable")
    copies = rows.where("n_shingles > 0").groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    return rows, copies, *similar_sets(sets, copies)


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id, n_links and group of every document.

    n_links is the number of other documents that are similar to this one, equal ones among
    them.  component_id is the smallest doc_id that links lead to.  Documents without words,
    null texts among them, are linked with nothing and have no group.
    """
    rows, copies, components, counts = _linked(docs)
    smallest = components.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = components.drop("first").join(smallest, "component").join(counts, "set_id", "left")
    of_set = copies.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("smallest", "first").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "set_id").alias("group"))
    worded = rows.where("n_shingles > 0").join(of_set, "set_id").select(
        "doc_id", "text_hash", "n_shingles", "component_id", "n_links", "group")
    none = F.lit(None).cast("bigint")
    return worded.union(rows.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", "doc_id", F.lit(0).cast("bigint"), none))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns, of which the one with the smallest doc_id of each group stays.

    Documents without a group all stay.  Rows that agree in doc_id and text stay or go together.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    rows, _, components, _ = _linked(docs)
    grouped = stored(rows.where("n_shingles > 0").join(components, "set_id", "left")
                     .select(F.coalesce("component", "set_id").alias("group"), order.alias("row")), "groups")
    first = grouped.groupBy("group").agg(F.min("row").alias("first"))
    dropped = grouped.join(first, "group").where("row <> first").select(F.col("row.doc_id").alias("gone"), F.col("row.text_hash").alias("gone_text"))
    return docs.join(dropped, (F.xxhash64(docs["text"]) == dropped["gone_text"]) & docs["doc_id"].eqNullSafe(dropped["gone"]), "left_anti")


def document_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return similar_documents(docs).select("doc_id", "n_shingles", "component_id", "n_links")
