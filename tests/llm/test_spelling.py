"""Spelling variants against a plain edit distance over all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from emberline.llm import spelling


def plain_counts(rows: list[tuple]) -> dict[str, int]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            value = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if value % 199 == 0:
                word = word[:value % len(word)] + word[value % len(word) + 1:]
            counts[word] += len(word) >= 6
    return {word: count for word, count in counts.items() if count >= 5}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        close = [other for other in counts if one_edit(word, other)]
        near[word] = len(close)
        best = min(close, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None))
    return rows


@pytest.fixture
def rows() -> list[tuple]:
    """Made-up words over few letters, so that many lie one edit apart, with very uneven counts."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abÀé") for _ in range(rng.choice([5, 6, 6, 7, 8]))) for _ in range(400)}
    words |= {"harvest", "harvests", "harvestss", "Xarvest", "arvest", "hàrvest", "x" * 3000, "x" * 2999}
    weights = [rng.paretovariate(0.7) for _ in words]
    texts = [" ".join(rng.choices(sorted(words), weights, k=300)) for _ in range(60)]
    texts += ["mountain " * 200 + "mountaine " * 30 + "mountainne " * 6]
    texts += ["Harvest1harvest, HARVEST\nharvest " * 40, ("x" * 3000 + " ") * 6, ("x" * 2999 + "-") * 40, None, ""]
    return [(None if k == 7 else k, text) for k, text in enumerate(texts)] + [(3, texts[3])]


@pytest.mark.parametrize("most", [spelling.LIST_WORDS, 7])
def test_groups(spark, monkeypatch, rows, most):
    monkeypatch.setattr(spelling, "LIST_WORDS", most)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(row) for row in spelling.group_spellings(documents).collect()]
    want = plain_groups(plain_counts(rows))
    assert any(row[1] and row[2] != row[1] for row in want)
    assert len(found) == len(want) and set(found) == want


def test_odd_rows(odd_documents, no_documents):
    assert all(row.n >= 5 for row in spelling.group_spellings(odd_documents.withColumn("word", odd_documents.kept)).collect())
    assert spelling.group_spellings(no_documents).count() == 0
