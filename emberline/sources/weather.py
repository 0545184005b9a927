"""Gridded monthly weather: flattening, subsetting and area-weighted means.

A weather slice is one row per file and month holding a latitude axis, a
longitude axis and one [latitude][longitude] grid per variable. Flattening
uses two ``posexplode`` generators, one per axis, and indexes the grids with
``get``, so each slice turns into its cells inside one task without any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import nan_to_null

# Grid variable names and the column each one fills.
GRID_VARIABLES = {"t2m": "temperature_2m", "tp": "total_precipitation"}
CELL_COLUMNS = ["id", "country", "file_name", "time", "latitude", "longitude",
                "temperature_2m", "total_precipitation"]


def grid_cells(slices: DataFrame) -> DataFrame:
    """One row per (file, month, latitude index, longitude index).

    Repeated identical slices count once. ``country`` is the file-name text
    before the first '_'. NaN becomes NULL; an absent grid gives NULL. ``id``
    is a 64-bit hash of (file_name, time, latitude, longitude): stable across
    runs and needing no global numbering.
    """
    once = slices.dropDuplicates(["file_name", "time"])
    lat = once.select(
        "file_name", "time", "longitude", *GRID_VARIABLES,
        F.posexplode("latitude").alias("i", "latitude"),
    )
    cells = lat.select(
        "file_name", "time", "i", "latitude", *GRID_VARIABLES,
        F.posexplode("longitude").alias("j", "longitude"),
    )
    values = [
        nan_to_null(F.get(F.get(F.col(src), F.col("i")), F.col("j"))).alias(dst)
        for src, dst in GRID_VARIABLES.items()
    ]
    out = cells.select(
        F.substring_index("file_name", "_", 1).alias("country"),
        "file_name",
        F.to_date("time").alias("time"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        *values,
    )
    key = F.xxhash64("file_name", "time", "latitude", "longitude")
    return out.withColumn("id", key).select(*CELL_COLUMNS)


def grid_subset(cells: DataFrame, area: tuple[float, float, float, float] = (61, -8, 50, 2),
                years: list[int] | None = None, months: list[int] | None = None,
                variables: list[str] | None = None) -> DataFrame:
    """Cells inside [north, west, south, east] (inclusive) for the listed years and months.

    Variables not requested are NULL; other columns are unchanged.
    """
    north, west, south, east = area
    years = years if years is not None else list(range(2020, 2024))
    months = months if months is not None else list(range(1, 13))
    variables = variables if variables is not None else list(GRID_VARIABLES.values())
    rows = cells.filter(
        F.col("latitude").between(south, north) & F.col("longitude").between(west, east)
        & F.year("time").isin(years) & F.month("time").isin(months)
    )
    return rows.select(*[
        F.col(c) if c not in GRID_VARIABLES.values() or c in variables
        else F.lit(None).cast("double").alias(c)
        for c in CELL_COLUMNS
    ])


def _weighted(value: str):
    w = F.cos(F.radians("latitude"))
    has = F.col(value).isNotNull()
    return F.try_divide(F.sum(F.when(has, F.col(value) * w)), F.sum(F.when(has, w)))


def codes_to_iso3(lookup: DataFrame) -> DataFrame:
    """iso2 code to iso3 code; NULL when the iso2 code maps to several codes."""
    return lookup.groupBy(F.col("iso2_code").alias("_iso2")).agg(
        F.count_distinct("iso3_code").alias("_n"), F.max("iso3_code").alias("_iso3")
    ).select("_iso2", F.when(F.col("_n") == 1, F.col("_iso3")).alias("iso3"))


def weather_by_country(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """cos(latitude)-weighted monthly means per country code; files of a code pool."""
    per = cells.groupBy("country", F.trunc("time", "month").alias("month")).agg(
        _weighted("temperature_2m").alias("temperature_2m"),
        _weighted("total_precipitation").alias("total_precipitation"),
        F.count(F.lit(1)).alias("cells"),
    )
    codes = codes_to_iso3(lookup)
    joined = per.join(codes, F.upper(per.country) == codes._iso2, "left")
    return joined.select("country", "iso3", "month", "temperature_2m", "total_precipitation", "cells")


def annual_temperature(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """(iso3, year, temperature_k): weighted annual mean per country with one iso3."""
    per = cells.groupBy("country", F.year("time").alias("emission_year")).agg(
        _weighted("temperature_2m").alias("temperature_k")
    )
    codes = codes_to_iso3(lookup).filter(F.col("iso3").isNotNull())
    return per.join(codes, F.upper(per.country) == codes._iso2).select(
        "iso3", "emission_year", "temperature_k"
    )
