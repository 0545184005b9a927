"""Weather, sensor and data-audit jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.operators.observation_sql import OBSERVATION_SQL, WEATHER_CELLS_SQL
from emberline.plans import quality, weather
from emberline.sources.weather import grid_cells, grid_subset
from oracle import assert_same


def by_country(spark, folder):
    months = weather.weather_by_country(spark, folder)
    return months.withColumn("month", F.col("month").cast("timestamp_ntz"))


JOBS = {
    "quality_report": quality.quality_report,
    "facility_weather_response": weather.facility_weather_response,
    "weather_by_country": by_country,
    "validate_against_observations": weather.validate_against_observations,
}


@pytest.mark.parametrize("name", sorted(OBSERVATION_SQL))
def test_job(spark, sf001, duck001, name):
    assert assert_same(JOBS[name](spark, sf001), duck001, OBSERVATION_SQL[name]) > 0


def test_cells_of_an_area(spark, sf001, duck001):
    north, west, south, east = duck001.execute(
        f"SELECT median(lat), min(lon), min(lat), median(lon) FROM ({WEATHER_CELLS_SQL})").fetchone()
    found = grid_subset(grid_cells(spark.read.parquet(f"{sf001}/weather_slices.parquet")),
                        (north, west, south, east), years=[2021], months=[1, 2], variables=["temperature_2m"])
    found = found.select("file_name", F.month("time").alias("month"), F.col("latitude").alias("lat"),
                         F.col("longitude").alias("lon"), F.col("temperature_2m").alias("t"),
                         F.col("total_precipitation").alias("p"))
    assert assert_same(found, duck001, f"""
        SELECT file_name, month(time) AS month, lat, lon, t, CAST(NULL AS DOUBLE) AS p FROM ({WEATHER_CELLS_SQL})
        WHERE lat BETWEEN {south} AND {north} AND lon BETWEEN {west} AND {east}
          AND year(time) = 2021 AND month(time) <= 2""") > 0
