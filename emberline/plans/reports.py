"""Jobs for reports on the inventory: history, sources, gaps, subtotals, maps and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import history, inventory, marts
from emberline.operators.dedupe import current_facility_rows, dedupe_country_emissions
from emberline.plans import national, sectors
from emberline.sources.catalog import RawTables
from emberline.sources.indicators import country_lookup


def emissions_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return history.emissions_as_known(RawTables(spark, folder).source_emissions)


def emissions_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return history.emissions_lineage(RawTables(spark, folder).country_emissions)


def complete_facility_series(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    rows = current_facility_rows(t.source_emissions, [
        "iso3_country", "sector", "subsector", "emissions_quantity", "activity", "emissions_factor",
        "emissions_factor_units"])
    return history.complete_facility_series(rows, t.source_confidence)


def greenhouse_gas_report(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return inventory.greenhouse_gas_report(dedupe_country_emissions(t.country_emissions),
                                           country_lookup(t.countries, with_ordinal=True))


def gridded_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    facilities = current_facility_rows(t.source_emissions, ["iso3_country", "sector", "emissions_quantity", "lat", "lon"])
    return inventory.gridded_inventory(dedupe_country_emissions(t.country_emissions), facilities)


def emissions_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.emissions_drivers(national.stg_wb_emissions(spark, folder), national.stg_wb_context(spark, folder))


def fact_table_overcount(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    staged = marts.StagedInputs.from_raw(t.national_totals, t.indicator_observations, t.countries)
    country, inventory_tonnes = F.col("iso3_country").alias("iso3"), F.col("country_emission_tonnes").alias("tonnes")
    own, tonnes = F.col("iso3"), F.col("emission_tonnes").alias("tonnes")
    return inventory.fact_table_overcount(marts.national_base(staged), {
        "agriculture": sectors.stg_ct_agriculture(spark, folder).select(own, "emission_year", tonnes),
        "power": sectors.stg_ct_power(spark, folder).select(country, "emission_year", inventory_tonnes),
        "transportation": sectors.stg_ct_transportation(spark, folder).select(country, "emission_year", inventory_tonnes),
        "waste": sectors.stg_ct_waste(spark, folder).select(country, "emission_year", inventory_tonnes),
        "buildings": sectors.stg_ct_buildings(spark, folder).select(own, "emission_year", tonnes)})
