import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import jaccard_join
from repopulse.llm.components import connected_components
from repopulse.llm.embedding_dedup import near_duplicates
from repopulse.llm.exact_dedup import document_duplicates, without_copies
from repopulse.llm.jaccard_join import document_similarity, without_near_copies

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_id string"


def save(spark, tmp_path, rows):
    """A documents table of (doc_id, text) rows, with a column whose name the operators use themselves."""
    docs = spark.createDataFrame([(i, t, None, None, None, "own") for i, t in rows], DOCS)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(x, y):
    return 100 * len(x & y) >= 75 * len(x | y) if x and y else False


ODD = [(1, "a b c"), (2, "abc"), (3, "a  b\tc"), (4, None), (5, ""), (6, " \n"), (7, "a b c d"), (7, "a b c d"),
       (None, "ab"), (8, "x" * 200_000), (9, "x" * 199_999 + "y"), (10, "x" * 200_000), (11, "é"), (12, "e")]


def test_equal_texts_share_a_keeper(spark, tmp_path):
    base = save(spark, tmp_path, ODD)
    rows = document_duplicates(spark, base).collect()
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows)
    assert found == sorted([(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True),
                            (7, 7, 2, True), (7, 7, 2, False), (0, 0, 1, True), (8, 8, 2, True), (10, 8, 2, False), (9, 9, 1, True),
                            (11, 11, 1, True), (12, 12, 1, True)])
    kept = without_copies(spark.read.parquet(f"{base}/documents.parquet"))
    assert kept.columns[-1] == "row_id" and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 6, 7, 8, 9, 11, 12]


def test_tables_without_rows(spark, tmp_path):
    base = save(spark, tmp_path, [])
    assert document_duplicates(spark, base).count() == 0
    assert document_similarity(spark, base).count() == 0


def test_similar_documents_match_all_pairs(spark, tmp_path):
    random = np.random.RandomState(1)
    words = [f"w{i}" for i in range(60)]
    common = " ".join(random.choice(words, 30))
    rows, text = list(ODD), []
    for i in range(104, 264):
        if i % 8 == 0:
            text = list(random.choice(words, random.randint(3, 120)))
        changed = list(text)
        for _ in range(random.randint(0, 4)):
            changed[random.randint(len(changed))] = str(random.choice(words)).upper()
        rows.append((i, (common + " " if i % 3 == 0 else "") + " ".join(changed)))
    rows = [(i, t) for i, t in rows if i is not None]
    sets = {}
    for i, t in rows:
        sets[i] = shingles(t)
    expected = components(sets, [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    base = save(spark, tmp_path, rows)
    found = document_similarity(spark, base).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), c) for i, c in expected.items()}
    assert len(set(expected.values())) < len(expected) - 20
    kept = without_near_copies(spark.read.parquet(f"{base}/documents.parquet").where("doc_id <> 7"))
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) - {7}


@pytest.mark.parametrize("block", [4, 1_024])
def test_every_similar_document_is_counted(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    random = np.random.RandomState(4)
    rows = [(1, None), (2, ""), (3, "a b"), (4, "A  b")]
    for i in range(10, 250):
        if i % 30 == 10:
            text = [f"w{n}" for n in random.randint(0, 500, 90)]
        changed = list(text)
        for at in random.randint(0, 90, random.randint(0, 4)):
            changed[at] = "new"
        rows.append((i, " ".join(changed)))
    sets = {i: shingles(t) for i, t in rows}
    expected = {i: sum(similar(sets[i], sets[j]) for j in sets if i != j) for i in sets}
    found = document_similarity(spark, save(spark, tmp_path, rows)).collect()
    assert {r.doc_id: r.n_links for r in found} == expected
    group = components(sets, [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    assert {r.doc_id: r.component_id for r in found} == group
    sizes = {c: list(group.values()).count(c) for c in group.values()}
    assert any(0 < expected[i] < sizes[group[i]] - 1 for i in sets)


def test_large_group_is_sent_once_for_guests_of_many_groups(spark):
    members = spark.createDataFrame([(i, 9, 1, 0) for i in range(200)], "set_id long, size long, copies long, group long")
    guests = members.where("set_id < 100").withColumn("set_id", F.col("set_id") + 1000)
    met = jaccard_join._across(members, guests).collect()
    assert sorted((r.set_id, r.guest) for r in met) == [(i, False) for i in range(200)] + [(i, True) for i in range(1000, 1100)]
    assert len({(r.group, r.block, r.guest_block) for r in met}) == 1


def test_group_around_one_head_is_not_searched_for_components(spark, tmp_path, monkeypatch):
    searched = []
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: searched.append(links.where("a <> b").count()) or connected_components(links))
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], "new", *words[i + 1:]])) for i in range(60)]
    found = document_similarity(spark, save(spark, tmp_path, rows)).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 59)} and len(found) == 60
    assert searched == [0]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 129), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components(found, links)
    assert len(found) == 41 + 30 + 2
    assert {(found[a] == found[b]) == (expected[a] == expected[b]) for a, b in combinations(found, 2)} == {True}


def test_large_star_takes_one_round(spark, monkeypatch):
    from repopulse.llm import components as module

    steps, cut_lineage = [], module.cut_lineage
    monkeypatch.setattr(module, "cut_lineage", lambda df: steps.append(df) or cut_lineage(df))
    links = spark.range(1, 501).selectExpr("0L as a", "id as b")
    found = connected_components(links).collect()
    assert len(found) == 501 and len({r.component for r in found}) == 1
    assert len(steps) == 3


@pytest.mark.parametrize("copies", [1, 5])
def test_near_vectors_match_all_pairs(spark, copies):
    random = np.random.RandomState(2)
    rows, vectors = [], []
    for i in range(120):
        vector = random.normal(size=16) if i % 6 == 0 else vector + random.normal(size=16) * 0.08
        vectors += [(10 * i + k, np.float32(vector).astype(float), i % 2) for k in range(copies)]
    rows = [(i, v.tolist(), label) for i, v, label in vectors]
    odd = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [None] + [1.0] * 15, 0), (9004, [float("nan")] * 16, 0),
           (9005, [float("inf")] * 16, 0), (9006, rows[0][1], None)]
    found = near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    unit = {i: v / np.linalg.norm(v) for i, v, _ in vectors}
    label = {i: x for i, _, x in vectors}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    counts = {i: 0 for i in unit}
    for pair in links:
        for i in pair:
            counts[i] += 1
    expected = components(unit, links)
    by_id = {r.vec_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    assert all((by_id[i].n_links, by_id[i].component_id, by_id[i].kept) == (0, i, True) for i, _, _ in odd)
    right = sum((by_id[i].n_links, by_id[i].component_id) == (counts[i], expected[i]) for i in unit)
    assert links and right >= 0.98 * len(unit)


def test_near_copies_go_from_documents_with_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, 1, "a"), (2, text + " end", 2, "b"), (3, "other words", 3, "c")],
                                 "doc_id long, text string, gone long, gone_text string")
    assert sorted(r.doc_id for r in without_near_copies(docs).collect()) == [1, 3]
