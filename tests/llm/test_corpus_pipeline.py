"""The corpus pipeline end to end on a small folder of tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "token_ids", "n_tokens"} <= set(result.columns)
    assert 0.6 * documents.count() < result.count() < documents.count()
    assert result.select("doc_id").distinct().count() == result.count()


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [
        (7, text("a")), (7, text("a")),  # a row that repeats
        (None, text("b")), (None, text("b")),
        (None, text("c")), (9, text("c")), (8, f"{text('c')} end"),
        (9, text("d")),  # shares its id with a copy of another text
        (1, None), (1, None), (2, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(7, text("a")), (None, text("b")), (8, f"{text('c')} end"), (9, text("d")), (1, None), (1, None), (2, "")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))
