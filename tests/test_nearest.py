"""Places are compared with few cells, and the nearest one is among them."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberline.operators.nearest import cells_to_compare, great_circle_km, nearest_cells


def test_dense_cells(spark):
    """900 cells within five degrees, and one across the date line; most places lie between the cells."""
    cells = spark.range(900).select((10 + F.floor(F.col("id") / 30) * 0.16).alias("latitude"),
                                    (20 + F.col("id") % 30 * 0.16).alias("longitude")).union(
        spark.createDataFrame([(-40.0, -179.9)], "latitude double, longitude double"))
    places = spark.range(300).select((10 + F.col("id") * 0.37 % 5).alias("lat"), (20 + F.col("id") * 0.73 % 5).alias("lon")).union(
        spark.createDataFrame([(-40.0, 179.5), (90.0, 0.0), (-90.0, 180.0), (12.0, -160.0)], "lat double, lon double")).distinct()
    assert cells_to_compare(places, cells).count() < 20 * places.count()
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    want = places.crossJoin(cells).groupBy("lat", "lon").agg(
        F.min(F.struct(F.round(km, 6), "latitude", "longitude")).alias("cell")).select("lat", "lon", "cell.latitude", "cell.longitude")
    found = nearest_cells(places, cells).select("lat", "lon", "cell_latitude", "cell_longitude")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
