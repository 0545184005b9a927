"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.hot_keys import join_hot_keys
from emberline.session import checkpoint_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Give every node that occurs in ``links`` the least node that it can reach.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to the least of its neighbourhood, then its smaller ones are.
    The links become stars around the least nodes in a few rounds. Minima are
    combined before each shuffle, and the links of a node with very many never meet
    in one task.
    Returns ``node`` and ``component``; links of a node to itself count as none.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u > v").distinct().checkpoint())
    before, now = None, summary(edges)
    while now != before:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"), F.count("*").alias("n"))
        large = join_hot_keys(both.where("v > u"), least, "u", "n", 2 * now[0]).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = join_hot_keys(large, least, "u", "n", 2 * now[0])
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v")))
                 .where("u > v").distinct().checkpoint())
        before, now = now, summary(edges)
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def summary(edges: DataFrame) -> tuple:
    """The number of links and a sum of their hashes, which tell whether anything changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
