"""Inventory, facility and data-test jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from emberline.operators.facility_sql import FACILITY_SQL
from emberline.plans import facilities, quality, sectors

def monthly(spark, folder):
    months = facilities.monthly_national_emissions(spark, folder)
    return months.withColumn("month", F.col("month").cast("timestamp_ntz"))


JOBS = {
    "owner_emissions": facilities.owner_emissions,
    "facility_confidence_mix": facilities.facility_confidence_mix,
    "corrected_facility_sums": facilities.corrected_facility_sums,
    "facility_restatements": facilities.facility_restatements,
    "monthly_national_emissions": monthly,
    "non_co2_reconciliation": quality.non_co2_reconciliation,
    "stg_ct_buildings": sectors.stg_ct_buildings,
    "stg_ct_waste": sectors.stg_ct_waste,
    "unique_key_check": quality.unique_key_check,
    "not_null_check": quality.not_null_check,
    "gas_breakdown": quality.gas_breakdown,
    "co2e_totals": quality.co2e_totals,
    "facility_coverage": facilities.facility_coverage,
    "top_facilities_per_country": facilities.top_facilities_per_country,
}


@pytest.mark.parametrize("name", sorted(FACILITY_SQL))
def test_job(spark, sf001, duck001, name):
    assert_same(JOBS[name](spark, sf001), duck001, FACILITY_SQL[name])
