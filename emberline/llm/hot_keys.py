"""Joins that stay even where single keys hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000


def join_hot_keys(rows: DataFrame, values: DataFrame, key: str, count: str, total: int | Column) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key``.

    ``count`` is a column of ``values`` with the number of ``rows`` that have the
    key, and ``total`` at least the number of all. Fewer than ``MOST_HOT`` keys can
    have more than ``total / MOST_HOT`` rows each: only their values are broadcast,
    and their rows stay where they are. All others meet in a shuffle.
    """
    kept = [name for name in values.columns if name not in (key, count)]
    hot = values.where(F.col(count) > total / MOST_HOT).select(key, F.struct(*kept).alias("hot_values"))
    marked = rows.join(F.broadcast(hot), key, "left")
    few = marked.where("hot_values is null").drop("hot_values").join(values.select(key, *kept), key)
    return few.unionByName(marked.where("hot_values is not null").select(
        *rows.columns, *(F.col(f"hot_values.{name}").alias(name) for name in kept)))
