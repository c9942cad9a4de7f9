import os

import pytest

import corpus_pipeline
from tests.llm.helpers import text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_every_stage_takes_effect(spark, scratch):
    good = [(i, text(80 + i % 60, i), "en", f"s{i % 4}", i) for i in range(300)]
    bad = [(1000 + i, text(80, 900 + i).replace(" ", "### "), "en", "s1", i) for i in range(60)]
    copies = [(2000 + i, good[5][1], "en", "s0", i) for i in range(20)]
    leaks = [(3000 + i, text(40, 700 + i) + " " + text(30, 9999), None, None, i) for i in range(5)]
    rows = good + bad + copies + leaks + [(4000, None, None, None, None), (4001, "", None, "s2", 0)] + good[:3]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, 1, 0) for i, *_ in good[:150]] + [(i, 0, 0) for i, *_ in bad[:40]]
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, text(30, 9999))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, ids = documents, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert docs.columns == documents.columns
            ids.append([r["doc_id"] for r in docs.select("doc_id").collect()])
    clean = {i for i, *_ in good}
    assert set(ids[0]) >= clean | {i for i, *_ in copies + leaks} and not set(ids[0]) & {i for i, *_ in bad}
    assert len(ids[1]) == len(set(ids[1])) and set(ids[1]) >= clean and not set(ids[1]) & {i for i, *_ in copies}
    assert set(ids[2]) == set(ids[1]) - {i for i, *_ in leaks}
    assert set(ids[3]) <= set(ids[2]) and max(map(ids[3].count, set(ids[3]))) > 1
    packed = [doc for r in docs.collect() for doc, part in zip(r["doc_ids"], r["parts"]) if part is not None]
    assert sorted(packed, key=str) == sorted(ids[3], key=str)
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
