"""The corpus pipeline on a small made-up corpus with copies, near copies, and empty and missing texts."""

import numpy as np
import pytest

import corpus_pipeline

DOCS, LABELS = "doc_id long, text string, lang string, source string, kept boolean", "doc_id long, toxic int"


def corpus():
    """Documents by id: 0-59 calm, 60-89 insulting (an invented word), 100 and 101 copies of 0 and 1, 102 nearly a copy of 2."""
    random = np.random.RandomState(1)
    texts = {i: " ".join(f"w{n}" for n in random.randint(0, 400, 80)) for i in range(90)}
    for i in range(60, 90):
        texts[i] = " ".join(f"{word} blorgface" if at % 4 == 0 else word for at, word in enumerate(texts[i].split()))
    return texts | {100: texts[0].replace(" ", "\n"), 101: texts[1], 102: texts[2] + " end", 103: None, 104: ""}


def save(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_drops_what_it_should(spark, tmp_path):
    texts = corpus()
    base = save(spark, tmp_path, [(i, t, None, "ab"[i % 2], None) for i, t in texts.items()], [(i, int(i >= 60)) for i in range(90)])
    docs, left = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), name)
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "kept"}
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(set(left[name])) == len(left[name])
    assert set(range(60)) <= set(left["toxicity"]) and not set(range(60, 90)) & set(left["toxicity"])
    once = set(left["exact_dedup"])
    assert set(left["toxicity"]) - once == {100, 101, 104} and 103 in once
    assert len({2, 102} & set(left["near_dedup"])) == 1 and once - set(left["near_dedup"]) <= {2, 102}


@pytest.mark.parametrize("rows", [0, 1])
def test_pipeline_of_hardly_any_documents(spark, tmp_path, rows):
    base = save(spark, tmp_path, [(7, "one short text", None, None, None)][:rows], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).collect()} == {7} if rows else corpus_pipeline.run(spark, base).count() == 0
