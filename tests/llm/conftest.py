"""Rows that every corpus operator must cope with."""

from __future__ import annotations

import pytest

# Made up for the tests: odd and repeated texts, none of them real.
ODD_TEXTS = [None, "", " \t\n", "a", "one two", "one two three four", "One two THREE four", "x" * 5000,
             "é ü 中文 👍", "same words here again " * 40, "same words here again " * 40, "\x00 null byte"]


@pytest.fixture
def odd_documents(spark):
    """Documents with a NULL id, repeated rows and columns whose names operators use themselves."""
    rows = [(None if k == 3 else k, text, "kept", k) for k, text in enumerate(ODD_TEXTS)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, shard int")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.where("false")
