"""The stages of the corpus pipeline on small made-up documents, with odd rows and odd column names."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import WORDS

SCHEMA = "doc_id long, text string, `a.b` string, _row int, n_lines int, _frequent string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=120)) for _ in range(60)]
    item = " ".join(rng.choices(WORDS, k=40))
    texts[5] = texts[4] + " end"
    texts[6] = texts[6] + " " + item
    texts = ["Shared line of all\n" + t if i < 20 else t for i, t in enumerate(texts)]
    rows = [(i, t, "x", i, 7, "f") for i, t in enumerate(texts + [None, "", "too short"])]
    rows += [rows[30], (None, texts[31] + " more", "x", 0, 0, "f")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_work_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == [c.split()[0].strip("`") for c in SCHEMA.split(", ")]
        left[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in left.items()}
    assert sorted(i for i in ids["quality_rules"] if i is not None) == sorted([*range(60), 30])
    assert len(ids["line_dedup"]) == len(ids["quality_rules"])
    assert not any("Shared line" in r.text for r in left["line_dedup"])
    assert all(r.n_lines == 7 or r.doc_id is None for r in left["line_dedup"])
    assert sorted(i for i in ids["near_copies"] if i is not None) == [i for i in range(60) if i != 5]
    assert None not in ids["near_copies"]
    assert set(ids["near_copies"]) - set(ids["decontamination"]) == {6}
    packed = corpus_pipeline.packing(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(ids["decontamination"])
