"""Match places to their nearest weather cell, and compare emissions with its temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import newest_first, ols_slope, safe_corr
from emberline.operators.inventory import on_earth

EARTH_KM = 6371.0
# Sides of the areas that cells are searched by, from large to small.
AREA_DEGREES = (25.0, 5.0, 1.0, 0.2)
SEARCH_TASKS = 96
SLACK_KM = 1e-3


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def areas_of(cells: DataFrame, level: int) -> DataFrame:
    """The areas that hold cells: centre, and the distances to the innermost and outermost cell."""
    degrees = AREA_DEGREES[level]
    lat, lon = ((F.floor(F.col(name) / degrees) + 0.5) * degrees for name in ("latitude", "longitude"))
    away = great_circle_km(F.col("centre_lat"), F.col("centre_lon"), F.col("latitude"), F.col("longitude"))
    return cells.withColumns({"centre_lat": F.least(lat, F.lit(90.0)), "centre_lon": lon}).groupBy(
        *(f"area_{i}" for i in range(max(level - 1, 0), level + 1)), "centre_lat", "centre_lon",
    ).agg(F.min(away).alias("inner"), F.max(away).alias("outer"))


def cells_to_compare(places: DataFrame, cells: DataFrame) -> DataFrame:
    """Each distinct ``lat``, ``lon`` with the few cells among which its nearest is.

    Cells are kept by area, and areas by larger areas. No cell of an area is nearer
    than the centre's distance less that of its outermost cell, and none is needed if
    another area has a cell that is surely nearer. The few areas left are searched in
    the same way by their own smaller areas, so that a place meets a few cells only,
    however many there are. There are at most 128 of the largest areas, whatever the
    data, so their list is broadcast.
    """
    cells = cells.select("latitude", "longitude", *(
        (F.floor(F.col("latitude") / degrees) * 10_000 + F.floor(F.col("longitude") / degrees)).alias(f"area_{level}")
        for level, degrees in enumerate(AREA_DEGREES)))
    areas = areas_of(cells, 0).agg(F.collect_list(F.struct(
        "area_0", "centre_lat", "centre_lon", "inner", "outer")).alias("areas")).withColumn("all", F.lit(1))

    def with_distance(area: Column) -> Column:
        away = great_circle_km(F.col("lat"), F.col("lon"), area["centre_lat"], area["centre_lon"])
        return F.struct(area["area_0"].alias("area"), (away - area["outer"]).alias("least"),
                        (away + area["inner"]).alias("most"))

    # Each place takes much work for its few bytes, so places are spread by number.
    near = places.select("lat", "lon").distinct().repartition(SEARCH_TASKS, "lat", "lon").withColumn("all", F.lit(1)).join(
        F.broadcast(areas), "all").select("lat", "lon", F.transform("areas", with_distance).alias("areas"))
    near = near.withColumn("surely", F.array_min(F.transform("areas", lambda area: area["most"])) + SLACK_KM)
    candidates = near.select("lat", "lon", F.explode(
        F.filter("areas", lambda area: area["least"] <= F.col("surely"))["area"]).alias("area_0"))

    away = great_circle_km(F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon"))
    for level in range(1, len(AREA_DEGREES)):
        parts = candidates.join(areas_of(cells, level), f"area_{level - 1}").select(
            "lat", "lon", f"area_{level}", (away - F.col("outer")).alias("least"), (away + F.col("inner")).alias("most"))
        surely = F.min("most").over(Window.partitionBy("lat", "lon")) + SLACK_KM
        candidates = parts.withColumn("surely", surely).where("least <= surely").select("lat", "lon", f"area_{level}")

    return candidates.join(cells, f"area_{len(AREA_DEGREES) - 1}").select("lat", "lon", "latitude", "longitude")


def nearest_cells(places: DataFrame, cells: DataFrame) -> DataFrame:
    """The cell nearest to each distinct ``lat``, ``lon``, however far it is.

    Ties go to the lower latitude, then to the lower longitude. Returns
    ``cell_latitude``, ``cell_longitude`` and ``distance_km`` for each place.
    """
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    best = cells_to_compare(places, cells).groupBy("lat", "lon").agg(
        F.min(F.struct(F.round(distance, 6).alias("rounded"), "latitude", "longitude", distance.alias("km"))).alias("best"))
    return best.select("lat", "lon", F.col("best.latitude").alias("cell_latitude"),
                       F.col("best.longitude").alias("cell_longitude"), F.col("best.km").alias("distance_km"))


def facility_weather_response(facility_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """How each facility's monthly emissions move with the temperature of its nearest cell.

    A facility stands where its latest valid position says; one without any is left
    out. ``n_pairs`` counts the months with both values; ``slope`` and ``correlation``
    are over these, NULL where a value they divide by doesn't vary.
    """
    monthly = cells.where(F.col("temperature_2m").isNotNull() & on_earth("latitude", "longitude")).groupBy(
        F.col("latitude").alias("cell_latitude"), F.col("longitude").alias("cell_longitude"),
        F.trunc("time", "month").alias("month")).agg(F.avg("temperature_2m").alias("temperature"))
    grid = monthly.select(F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude")).distinct()
    located = facility_rows.where(on_earth()).groupBy("source_id").agg(
        F.min(F.struct(newest_first("start_time").alias("age"), "gas", "lat", "lon")).alias("at")
    ).select("source_id", "at.lat", "at.lon")
    placed = located.join(nearest_cells(located, grid), ["lat", "lon"]).drop("lat", "lon")
    rows = facility_rows.select("source_id", "gas", "emissions_quantity", F.trunc("start_time", "month").alias("month"))
    pairs = rows.join(placed, "source_id").join(monthly, ["cell_latitude", "cell_longitude", "month"], "left")
    return pairs.groupBy("source_id", "gas", "cell_latitude", "cell_longitude", "distance_km").agg(
        F.count_if(F.col("emissions_quantity").isNotNull() & F.col("temperature").isNotNull()).alias("n_pairs"),
        ols_slope("emissions_quantity", "temperature").alias("slope"),
        safe_corr("emissions_quantity", "temperature").alias("correlation"))
