"""Measures against a plain count, and verdicts on held-out documents."""

from __future__ import annotations

import os
import re
from collections import Counter

from emberline.llm import jobs, quality

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + d for k, window in enumerate(windows) if often[window] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_and_verdicts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    good, bad = [], []
    for row in rows:
        want = plain_measures(texts[row.doc_id])
        assert tuple(row[name] for name in NAMES) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        if not row.base_failed and row.doc_id in labels:
            (good if labels[row.doc_id] else bad).append(row.kept)
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_held_out_documents(spark, data_root):
    """Documents whose labels the model has not seen are judged as well."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = quality.judge_quality(documents, labels.where("doc_id % 2 = 0")).where("not base_failed")
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "kept").collect()
    right = [row.kept == bool(row.quality) for row in rows]
    assert sum(right) >= 0.98 * len(right)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(None, None), (9, 1)], "doc_id bigint, quality int")
    rows = quality.judge_quality(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and not any(row.kept for row in rows)
    assert quality.judge_quality(no_documents, labels.where("false")).count() == 0
