"""Publishing DataFrames as Parquet tables.

A published table is read back from storage and returned, so downstream
work starts from the written files (this also cuts the lineage).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.dedupe import latest_per_key
from emberline.session import checkpoint_root


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` over the table at ``path`` and return the table as read back.

    Partitions that ``df`` lacks go too, whatever the session's overwrite mode.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(df: DataFrame, path: str) -> bool:
    """Whether a table was written to ``path`` before."""
    try:
        df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def merge_by_month(rows: DataFrame, path: str, key: list[str], version: str, time: str) -> DataFrame:
    """Merge ``rows`` into the table at ``path`` and return the whole table.

    The row with the greatest ``version`` wins for each ``key``; ``time`` belongs to
    the key and says which month a row is kept in. Only months that get a new or
    newer row are written again, so merging the same rows once more writes nothing.
    """
    checkpoint_root(rows.sparkSession)
    latest = latest_per_key(rows, key, [version]).withColumn("month", F.date_format(time, "yyyy-MM"))
    if not table_exists(latest, path):
        return replace_partitions(latest, path, ["month"]).select(rows.columns)
    stored = rows.sparkSession.read.schema(latest.schema).parquet(path)
    known = stored.select(*key, F.col(version).alias("_known"))
    fresh = latest.join(known, key, "left").where(
        F.col("_known").isNull() | (F.col(version) > F.col("_known"))).select(latest.columns).checkpoint()
    months = [row.month for row in fresh.select("month").distinct().collect()]
    if months:
        touched = stored.where(F.col("month").isin(months)).unionByName(fresh)
        stored = replace_partitions(latest_per_key(touched, key, [version]).checkpoint(), path, ["month"])
    return stored.select(rows.columns)
