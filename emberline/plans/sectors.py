"""Jobs for the sector inventories, facility tables and the two marts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import marts, staging
from emberline.operators.dedupe import current_facility_rows
from emberline.operators import dedupe
from emberline.operators.conform import resolve_country_names
from emberline.session import checkpoint_root, workspace
from emberline.sources.catalog import RawTables
from emberline.sources.indicators import country_lookup
from emberline.sources.sinks import replace_partitions, replace_table


def stg_ct_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_ct_buildings(RawTables(spark, folder).country_emissions)


def stg_ct_agriculture(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return staging.stg_ct_agriculture(t.country_emissions, t.source_ownership)


def stg_ct_power(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return staging.stg_ct_power(t.country_emissions, t.source_emissions, t.source_ownership)


def stg_ct_transportation(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return staging.stg_ct_transportation(t.country_emissions, t.source_emissions,
                                         t.source_ownership)


def stg_ct_waste(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return staging.stg_ct_waste(t.country_emissions, t.source_emissions)


def dedupe_country_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_country_emissions(RawTables(spark, folder).country_emissions)


def fct_emissions_by_country_plan(t: RawTables, gases: list[str] | None = None) -> DataFrame:
    staged = marts.StagedInputs.from_raw(t.national_totals, t.indicator_observations, t.countries)
    ce, se, so = t.country_emissions, t.source_emissions, t.source_ownership
    return marts.fct_emissions_by_country(
        staged,
        staging.stg_ct_agriculture(ce, so),
        staging.stg_ct_power(ce, se, so),
        staging.stg_ct_transportation(ce, se, so),
        staging.stg_ct_waste(ce, se),
        staging.stg_ct_buildings(ce),
        gases=gases,
    )


def fct_emissions_by_country(spark: SparkSession, folder: str,
                             gases: list[str] | None = None) -> DataFrame:
    """The faithful wide fact table, rebuilt in full as a table on each run."""
    df = fct_emissions_by_country_plan(RawTables(spark, folder), gases)
    return replace_table(df, workspace(spark, "mart", "fct_emissions_by_country"))


def fct_emissions_by_country_co2(spark: SparkSession, folder: str) -> DataFrame:
    """The wide fact table for the one gas that its national totals measure."""
    df = fct_emissions_by_country_plan(RawTables(spark, folder), ["co2"])
    return replace_table(df, workspace(spark, "mart", "fct_emissions_by_country_co2"))


def totals_by_year(rows: DataFrame, total: str) -> dict[int, tuple[int, int, float]]:
    """Per year: rows, countries and their summed emissions; at most a few hundred years."""
    found = rows.groupBy("emission_year").agg(
        F.count("*").alias("n"), F.count_distinct("country_name").alias("countries"), F.sum(total).alias("total"))
    return {row.emission_year: (row.n, row.countries, row.total or 0.0) for row in found.collect()}


def check_mart(mart: dict[int, tuple[int, int, float]], national: dict[int, tuple[int, int, float]]) -> None:
    """Assert one row per country and year, and that national totals are preserved."""
    for year, (n, countries, total) in national.items():
        got = mart.get(year, (0, 0, 0.0))
        if got[0] != got[1]:
            raise AssertionError(f"country_year_mart repeats a country in {year}")
        if got[0] != n or abs(got[2] - total) > 1e-6 * max(1.0, abs(total)):
            raise AssertionError(f"country_year_mart has {got} for {year}, not {(n, countries, total)}")


def country_year_mart(spark: SparkSession, folder: str, gas: str = "co2") -> DataFrame:
    """One row per country and year; written partitioned by year, replacing rewritten years."""
    t = RawTables(spark, folder)
    staged = _staged_once(t)
    mart = marts.country_year_mart(staged, t.country_emissions, t.source_emissions,
                                   t.source_ownership, gas)
    path = workspace(spark, "mart", "country_year_mart")
    return _publish_mart(mart, path, staged.gcp)


def _staged_once(t: RawTables) -> marts.StagedInputs:
    """Staged inputs with the wide national sheet read once and for all."""
    checkpoint_root(t.spark)
    staged = marts.StagedInputs.from_raw(t.national_totals, t.indicator_observations, t.countries)
    return replace(staged, gcp=staged.gcp.checkpoint())


def _publish_mart(mart: DataFrame, path: str, staged_gcp: DataFrame) -> DataFrame:
    """Write the mart's years, check them, and return them without older ones on disk."""
    national = totals_by_year(staged_gcp, "emissions_mtco2")
    written = replace_partitions(mart, path, ["emission_year"]).select(*marts.MART_COLUMNS)
    written = written.where(F.col("emission_year").isin(list(national)))
    check_mart(totals_by_year(written, "total_emissions_mtco2"), national)
    return written


def country_year_mart_resolved(spark: SparkSession, folder: str, gas: str = "co2") -> DataFrame:
    """The country-year mart with countries matched by resolved code instead of by name."""
    t = RawTables(spark, folder)
    staged = _staged_once(t)
    codes = resolve_country_names(staged.gcp.select("country_name"), country_lookup(t.countries),
                                  t.country_aliases)
    mart = marts.country_year_mart(staged, t.country_emissions, t.source_emissions,
                                   t.source_ownership, gas, codes)
    return _publish_mart(mart, workspace(spark, "mart", "country_year_mart_resolved"), staged.gcp)


def current_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return current_facility_rows(RawTables(spark, folder).source_emissions)
