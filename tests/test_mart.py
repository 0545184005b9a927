"""The staged national inputs, deduplication and the country-year mart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from emberline.operators import mart_sql as S
from emberline.plans import national, sectors

CASES = [
    ("national_totals_load", national.national_totals_load, S.NATIONAL_TOTALS_LONG_SQL),
    ("stg_gcp_emissions", national.stg_gcp_emissions, S.STG_GCP_EMISSIONS_SQL),
    ("country_lookup", national.country_lookup, S.COUNTRY_LOOKUP_SQL),
    ("wb_emissions_load", national.wb_emissions_load, S.WB_EMISSIONS_LOAD_SQL),
    ("wb_context_load", national.wb_context_load, S.WB_CONTEXT_LOAD_SQL),
    ("stg_wb_context", national.stg_wb_context, S.STG_WB_CONTEXT_SQL),
    ("stg_wb_emissions", national.stg_wb_emissions, S.STG_WB_EMISSIONS_SQL),
    ("dedupe_country_emissions", sectors.dedupe_country_emissions, S.CURRENT_COUNTRY_EMISSIONS_SQL),
    ("current_facilities", sectors.current_facilities, S.CURRENT_FACILITY_ROWS_SQL),
    ("country_year_mart", sectors.country_year_mart, S.COUNTRY_YEAR_MART_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql) > 0


def test_mart_grain_and_totals(spark, sf001):
    mart = sectors.country_year_mart(spark, sf001)
    assert mart.groupBy("country_name", "emission_year").count().filter("count > 1").count() == 0
    staged = national.stg_gcp_emissions(spark, sf001)
    got = mart.agg(F.sum("total_emissions_mtco2")).first()[0]
    want = staged.agg(F.sum("emissions_mtco2")).first()[0]
    assert got == pytest.approx(want, rel=1e-9)


def test_mart_rerun_is_stable(spark, sf001):
    first = sectors.country_year_mart(spark, sf001).count()
    again = sectors.country_year_mart(spark, sf001).count()
    assert first == again


def test_odd_tables_keep_grain(spark, data_root):
    import os

    mart = sectors.country_year_mart(spark, os.path.join(data_root, "odd"))
    assert mart.groupBy("country_name", "emission_year").count().filter("count > 1").count() == 0
