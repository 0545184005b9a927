"""Weather grids, approximate aggregates against exact ones, and data tests."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from emberline.operators import facilities, quality
from emberline.operators.dedupe import current_facility_rows
from emberline.sources.catalog import RawTables
from emberline.sources.weather import grid_cells


def test_grid_without_precipitation(spark):
    t2m = [[280.0, 281.0, float("nan")], [282.0, 283.0, 284.0]]
    rows = [("xa_era5_monthly.nc", datetime(2020, m, 1), [50.0, 51.0], [0.0, 1.0, 2.0], t2m, None)
            for m in (1, 2)]
    rows.append(rows[0])
    slices = spark.createDataFrame(
        rows, "file_name string, time timestamp_ntz, latitude array<double>, "
              "longitude array<double>, t2m array<array<double>>, tp array<array<double>>")
    cells = grid_cells(slices)
    assert cells.count() == 12
    assert cells.filter(F.col("total_precipitation").isNotNull()).count() == 0
    assert cells.filter(F.col("temperature_2m").isNull()).count() == 2
    assert cells.select("id").distinct().count() == 12
    assert {r["country"] for r in cells.collect()} == {"xa"}


def test_approx_distinct_within_bounds(spark, sf001):
    se = RawTables(spark, sf001).source_emissions
    est = facilities.approx_distinct_facilities(se)
    exact = se.filter(F.col("iso3_country").isNotNull()).groupBy(
        "iso3_country", F.year("start_time").cast("int").alias("emission_year")
    ).agg(F.count_distinct("source_id").alias("exact"))
    rows = est.join(exact, ["iso3_country", "emission_year"]).collect()
    assert rows
    within5 = 0
    for r in rows:
        if r["exact"] < 100:
            assert r["facilities"] == r["exact"]
        assert abs(r["facilities"] - r["exact"]) <= 0.1 * r["exact"]
        within5 += abs(r["facilities"] - r["exact"]) <= 0.05 * r["exact"]
    assert within5 >= 0.95 * len(rows)


def test_approx_quantiles_rank_error(spark, sf001):
    cur = current_facility_rows(RawTables(spark, sf001).source_emissions).filter(
        F.col("emissions_quantity").isNotNull())
    est = {(r["sector"], r["gas"]): r for r in facilities.approx_facility_quantiles(cur).collect()}
    values = {}
    for r in cur.select("sector", "gas", "emissions_quantity").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in values.items():
        vals.sort()
        m = len(vals)
        assert est[key]["n_rows"] == m
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.floor(q * m - 0.01 * m))
            hi = min(m, math.ceil(q * m + 0.01 * m))
            assert est[key][col] in vals[lo - 1:hi]


def test_unique_and_not_null_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "k bigint, v string")
    assert [tuple(r) for r in quality.check_unique(df, ["k", "v"]).collect()] == [(1, "a", 2)]
    nn = {r["column_name"]: r["violations"] for r in quality.check_not_null(df, ["k", "v"]).collect()}
    assert nn == {"k": 1, "v": 1}
