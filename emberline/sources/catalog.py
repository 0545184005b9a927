"""Access to the raw input tables of one folder.

Each raw table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "countries",
    "country_aliases",
    "national_totals",
    "indicator_observations",
    "country_emissions",
    "source_emissions",
    "source_ownership",
    "source_confidence",
    "weather_slices",
    "sensor_readings",
    "landing_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazily opened raw tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
