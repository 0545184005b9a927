"""Spread records over weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for the key, and the best draw wins. A new shard can
only win keys for itself, so the records of all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import checkpoint_root


def draw(key: Column, shard: Column, weight: Column) -> Column:
    """A shard's draw for a key: the least wins, in proportion to the weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that gets ``key``; shards of weight zero get none."""
    shards = F.array(*(F.struct(F.lit(number).alias("shard"), F.lit(float(weight)).alias("weight"))
                       for number, weight in enumerate(weights) if weight > 0))
    draws = F.transform(shards, lambda s: F.struct(
        draw(key, s["shard"], s["weight"]).alias("draw"), s["shard"].alias("shard")))
    return F.array_min(draws)["shard"]


def assign_shards(records: DataFrame, key: str, weights: list[float],
                  extra_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every record.

    ``slot`` numbers the records of a shard from 0 without gaps. ``grown_shard``
    is the shard once another of ``extra_weight`` joins: the same or the new one.
    Records with equal keys share a shard, those with a NULL key too. Numbering
    works within each input partition and shard, so no shard has to pass through
    one task; carry only narrow columns. Existing columns of these names are
    replaced.
    """
    checkpoint_root(records.sparkSession)
    grown = len(weights)
    placed = (records.drop("shard", "slot", "grown_shard", "_part")
              .withColumn("shard", rendezvous_shard(F.col(key), weights))
              .withColumn("grown_shard", F.when(
                  draw(F.col(key), F.lit(grown), F.lit(extra_weight))
                  < draw(F.col(key), F.col("shard"), F.element_at(
                      F.array(*map(F.lit, map(float, weights))), F.col("shard") + 1)), grown)
                  .otherwise(F.col("shard")))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").count()
               .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("shard", "_part").orderBy(F.col(key))
    return (placed.withColumn("_row", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("_offset") + F.col("_row"))
            .drop("_part", "_offset", "_row"))
