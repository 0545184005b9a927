"""Copies of test items are found whole and edited; other texts are left alone."""

from __future__ import annotations

import random

import numpy as np

from emberline.llm import decontaminate


def plain_alignment(item: list[int], passage: list[int]) -> int:
    score = np.zeros((len(item) + 1, len(passage) + 1), int)
    for a, x in enumerate(item, 1):
        for b, y in enumerate(passage, 1):
            score[a, b] = max(0, score[a - 1, b - 1] + (2 if x == y else -1), score[a - 1, b] - 1, score[a, b - 1] - 1)
    return int(score.max())


def test_alignment():
    rng = random.Random(2)
    for _ in range(100):
        item, passage = ([rng.randint(0, 3) for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert decontaminate.align(np.array(item), np.array(passage))[0] == plain_alignment(item, passage)


def test_copies(spark, odd_documents, no_documents):
    rng = random.Random(5)
    vocabulary = [f"word{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(vocabulary, k=30))) for k in range(20)] + [(98, "a b"), (99, None)]
    documents, want = [], set()
    for doc_id in range(60):
        text = rng.choices(vocabulary, k=300)
        if doc_id % 3 == 0:
            item = doc_id % 20
            copy = items[item][1].split()
            for _ in range(doc_id % 2 * 4):
                copy[rng.randrange(len(copy))] = "changed"
            text[100:100] = [", ".join(copy).upper()]
            want.add((doc_id, item))
        documents.append((doc_id, " ".join(text)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    found = decontaminate.find_benchmark_passages(frame, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == want
    exact = next(row for row in found if row.doc_id == 0)
    assert exact.similarity == 1 and exact.passages == [items[0][1]]
    marked = decontaminate.mark_benchmark_passages(odd_documents, benchmark)
    assert marked.count() == odd_documents.count() and marked.where("size(leaks) > 0").count() == 0
    assert decontaminate.find_benchmark_passages(no_documents, benchmark).count() == 0
    assert decontaminate.find_benchmark_passages(frame, benchmark.where("false")).count() == 0


def test_partial_copies(spark):
    """A long passage is found however long its item is; a short one tells nothing."""
    rng = random.Random(7)
    other = [f"other{k}" for k in range(300)]
    items = {size: [f"item{size}x{k}" for k in range(size)] for size in (59, 200, 2000)}
    documents, want = [], {}
    for size, words in items.items():
        for length in (8, 30):
            start = rng.randrange(size - length)
            passage = words[start:start + length]
            documents.append((size * 100 + length, " ".join([*rng.choices(other, k=90), *passage, *rng.choices(other, k=90)])))
            if length == 30:
                want[size * 100 + length, size] = " ".join(passage)
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(documents, "doc_id bigint, text string"),
        spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id bigint, text string"))
    assert {(row.doc_id, row.item_id): row.passages for row in found.collect()} == {k: [v] for k, v in want.items()}


def test_more_copied_text_hides_nothing(spark):
    """Passages of one item with other words between them are all found, also where they follow closely."""
    item = [f"item{k}" for k in range(200)]
    other = [f"other{k}" for k in range(300)]
    documents, want = [], {}
    for gap in (0, 1, 5, 25, 60):
        for copies in (1, 2, 3):
            parts = [item[50 * k:50 * k + 30] for k in range(copies)]
            words = other[:40]
            for part in parts:
                words = words + part + other[40:40 + gap]
            documents.append((100 * gap + copies, " ".join(words + other[-40:])))
            want[100 * gap + copies] = {word for part in parts for word in part}
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(documents, "doc_id bigint, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")).collect()
    assert {row.doc_id: {w for w in " ".join(row.passages).split() if w in item} for row in found} == want
    far = [row.passages for row in found if row.doc_id in (2502, 6003)]
    assert all(passage.split() == item[50 * k:50 * k + 30] for passages in far for k, passage in enumerate(passages))


def test_scripts_without_spaces(spark):
    items = [(1, "水在标准大气压下的沸点是多少度"), (2, "日本で一番高い山は何ですか"), (3, "เมืองหลวงของประเทศไทยคืออะไร")]
    documents = [(k, f"前文 abc{text}。後文") for k, text in items] + [(4, "今天天气很好我们去公园散步")]
    found = decontaminate.find_benchmark_passages(spark.createDataFrame(documents, "doc_id bigint, text string"),
                                                  spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((row.doc_id, row.item_id, row.similarity) for row in found.collect()) == [(k, k, 1) for k in (1, 2, 3)]


def test_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", 60)
    items = [(k, f"alpha{k} beta{k} gamma{k} delta{k} end{k}") for k in range(9)]
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(items, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(k, k) for k in range(9)]
