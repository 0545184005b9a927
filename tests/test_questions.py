"""Every mart question against its independently written DuckDB statement."""

from __future__ import annotations

import pytest

from oracle import assert_same
from emberline.operators import questions as q
from emberline.operators.marts import mart_from_raw
from emberline.operators.question_sql import QUESTION_SQL
from emberline.sources.catalog import RawTables


@pytest.fixture(scope="module")
def mart(spark, sf001):
    m = mart_from_raw(RawTables(spark, sf001)).cache()
    m.count()
    yield m
    m.unpersist()


@pytest.mark.parametrize("name", sorted(QUESTION_SQL))
def test_question(mart, duck001, name):
    fn = q.compare_top_two if name == "compare_countries" else getattr(q, name)
    assert_same(fn(mart), duck001, QUESTION_SQL[name])
