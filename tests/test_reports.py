"""History and inventory reports against their DuckDB statements, and their own laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.operators.report_sql import REPORT_SQL
from emberline.plans import reports, sectors
from oracle import assert_same, duck

JOBS = {
    "emissions_as_known": lambda *of: reports.emissions_as_known(*of).withColumn(
        "as_of", F.col("as_of").cast("timestamp_ntz")),
    "emissions_lineage": reports.emissions_lineage,
    "complete_facility_series": reports.complete_facility_series,
    "greenhouse_gas_report": reports.greenhouse_gas_report,
    "gridded_inventory": reports.gridded_inventory,
    "emissions_drivers": reports.emissions_drivers,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(JOBS[name](spark, folder), duck(folder), REPORT_SQL[name]) > 0


def test_overcount_matches_the_built_table(spark, sf001):
    """Against the fact table itself, built for the countries with the fewest rows."""
    found = reports.fact_table_overcount(spark, sf001).checkpoint()
    total = found.where("measure = 'total_emissions_mtco2'")
    assert total.agg(F.sum("fact_rows")).first()[0] == 167_886_399
    assert found.where("overcount < 1 - 1e-9 or abs(overcount - round(overcount)) > 1e-6 * overcount").count() == 0
    small = total.where("fact_rows between 2 and 500").select("country_name", "emission_year").limit(40).collect()
    chosen = F.struct("country_name", "emission_year").isin([F.struct(F.lit(c), F.lit(y)) for c, y in small])
    measures = [row.measure for row in found.select("measure").distinct().collect()]
    fact = sectors.fct_emissions_by_country_plan(sectors.RawTables(spark, sf001)).where(chosen)
    want = fact.groupBy("country_name", "emission_year").agg(
        F.count("*").alias("n"), *(F.sum(name).alias(name) for name in measures)).collect()
    got = {(row.country_name, row.emission_year, row.measure): row for row in found.where(chosen).collect()}
    assert len(want) == len(small) > 0
    for row in want:
        for name in measures:
            one = got.get((row.country_name, row.emission_year, name))
            assert (one is None) == (row[name] is None)
            assert one is None or (one.fact_rows == row.n and one.fact_sum == pytest.approx(row[name]))
