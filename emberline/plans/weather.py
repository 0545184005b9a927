"""Jobs over gridded weather and observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import models, nearest, questions
from emberline.operators.dedupe import current_facility_rows
from emberline.operators.marts import mart_from_raw
from emberline.operators.quality import check_not_null, check_unique
from emberline.session import workspace
from emberline.sources import indicators, weather
from emberline.sources.catalog import RawTables
from emberline.sources.sinks import replace_table


def weather_grid_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weather cell table (replaced on rerun) and check its keys."""
    cells = weather.grid_cells(RawTables(spark, folder).weather_slices)
    written = replace_table(cells, workspace(spark, "raw", "era5_monthly_data"))
    dup = check_unique(written, ["id"]).limit(1).collect()
    nulls = [r for r in check_not_null(written, ["id", "country", "time", "latitude", "longitude"])
             .collect() if r["violations"]]
    if dup or nulls:
        raise AssertionError(f"weather cells fail their checks: {dup} {nulls}")
    return written


def grid_subset(spark: SparkSession, folder: str) -> DataFrame:
    return weather.grid_subset(weather.grid_cells(RawTables(spark, folder).weather_slices))


def weather_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return weather.weather_by_country(weather.grid_cells(t.weather_slices),
                                      indicators.country_lookup(t.countries))


def weather_adjusted_emissions(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    temps = weather.annual_temperature(weather.grid_cells(t.weather_slices),
                                       indicators.country_lookup(t.countries))
    return models.weather_adjusted_emissions(mart_from_raw(t), temps)


def facility_weather_response(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    rows = current_facility_rows(t.source_emissions, ["emissions_quantity", "lat", "lon"])
    return nearest.facility_weather_response(rows, weather.grid_cells(t.weather_slices))


def validate_against_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return questions.validate_against_observations(mart_from_raw(t), t.sensor_readings)


def emissions_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.emissions_regression(mart_from_raw(RawTables(spark, folder)))


def climate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return models.climate_profiles(mart_from_raw(RawTables(spark, folder)))
