"""The hand-computed staging case: fan-out, double counting and name counting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import hand_case, hand_staged
from emberline.operators import questions, staging
from emberline.operators.marts import country_year_mart, fct_emissions_by_country


def _by(df, col):
    return {r[col]: r.asDict() for r in df.collect()}


def test_agriculture(spark):
    ce, _, so = hand_case(spark)
    rows = _by(staging.stg_ct_agriculture(ce, so), "subsector")
    assert len(rows) == 2
    assert (rows["rice"]["facility_count"], rows["rice"]["owner_count"]) == (2, 2)
    assert rows["rice"]["avg_ownership_share"] == pytest.approx(75.0)
    assert rows["cattle"]["facility_count"] is None and rows["cattle"]["avg_ownership_share"] is None


def test_power_counts_facility_rows_once_per_owner(spark):
    ce, se, so = hand_case(spark)
    rows = _by(staging.stg_ct_power(ce, se, so), "subsector")
    assert set(rows) == {"electricity", "heat"}
    e = rows["electricity"]
    assert (e["facility_count"], e["owner_count"], e["entity_types"]) == (2, 2, 2)
    assert e["sources_emission_tonnes"] == pytest.approx(330.0)
    assert rows["heat"]["facility_count"] is None and rows["heat"]["owner_count"] is None


def test_transportation_counts_names_as_operators(spark):
    ce, se, so = hand_case(spark)
    (row,) = staging.stg_ct_transportation(ce, se, so).collect()
    assert (row["facility_count"], row["operator_count"]) == (2, 1)
    assert row["sources_emission_tonnes"] == pytest.approx(25.0)


def test_waste_sums_capacity(spark):
    ce, se, _ = hand_case(spark)
    (row,) = staging.stg_ct_waste(ce, se).collect()
    assert row["facility_count"] == 2 and row["sources_emission_tonnes"] == pytest.approx(700.0)


def test_buildings_keeps_rows(spark):
    ce, _, _ = hand_case(spark)
    assert staging.stg_ct_buildings(ce).count() == 1


def test_wide_fact_fans_out(spark):
    ce, se, so = hand_case(spark)
    staged = hand_staged(spark)
    fct = fct_emissions_by_country(
        staged, staging.stg_ct_agriculture(ce, so), staging.stg_ct_power(ce, se, so),
        staging.stg_ct_transportation(ce, se, so), staging.stg_ct_waste(ce, se),
        staging.stg_ct_buildings(ce))
    assert fct.count() == 6
    assert fct.agg(F.sum("total_emissions_mtco2")).first()[0] == pytest.approx(47.0)
    assert fct.filter(F.col("iso3").isNull()).count() == 2


def test_mart_has_one_row_per_country_year(spark):
    ce, se, so = hand_case(spark)
    mart = country_year_mart(hand_staged(spark), ce, se, so)
    rows = {(r["country_name"], r["emission_year"]): r for r in mart.collect()}
    assert len(rows) == 3
    assert sum(r["total_emissions_mtco2"] for r in rows.values()) == pytest.approx(17.0)
    a = rows[("Arcadia", 2020)]
    assert a["agriculture_emission_tonnes"] == pytest.approx(1_500_000.0)
    assert a["power_emission_tonnes"] == pytest.approx(5_000_000.0)
    assert a["power_facility_count"] == 2 and a["power_owner_count"] == 2
    assert a["transportation_operator_count"] == 1
    dom = questions.dominant_sector(mart).filter("country_name = 'Arcadia'").first()
    assert dom["dominant_sector"] == "power" and dom["dominant_share"] == pytest.approx(0.5)
    rec = questions.sector_reconciliation(mart).filter("country_name = 'Arcadia'").first()
    assert rec["sector_sum_mt"] == pytest.approx(9.0) and rec["status"] == "within"
