"""Every pipeline stage keeps clean documents and the columns of its input."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < result.count() < docs.count()
    assert result.where("n_tokens = 0 or token_ids is null").count() == 0


def test_odd_documents(spark, data_root, odd_documents):
    folder = os.path.join(data_root, "sf0.01")
    docs = odd_documents.selectExpr("*", "'x' as lang", "0L as n_chars")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        assert after.count() == {"quality": 5, "near_duplicates": 8}.get(name, docs.count()), name
        assert stage(spark, docs.where("false"), folder).count() == 0
    good = {row.text for row in corpus_pipeline.keep_good_documents(spark, docs, folder).collect()}
    assert "one two" in good and all(text.strip() and not text.startswith("same words") for text in good)
    encoded = corpus_pipeline.encode_documents(spark, docs, folder)
    assert {*docs.columns, "token_ids", "n_tokens"} == {*encoded.columns, "text"}
    tokens = {row.doc_id: row.n_tokens for row in encoded.collect()}
    assert len(tokens) == docs.count() - 1 and tokens[0] == tokens[1] == 0 < tokens[4]
    assert corpus_pipeline.encode_documents(spark, docs.where("false"), folder).count() == 0
