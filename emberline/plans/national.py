"""Jobs for national totals, country metadata and indicator panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.session import workspace
from emberline.sources import indicators
from emberline.sources.catalog import RawTables
from emberline.sources.national_totals import national_totals_long, stage_gcp_emissions
from emberline.sources.sinks import replace_table


def national_totals_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reshape the wide national sheet and replace the raw national totals table."""
    t = RawTables(spark, folder)
    return replace_table(national_totals_long(t.national_totals),
                         workspace(spark, "raw", "gcp_emissions"))


def stg_gcp_emissions(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return stage_gcp_emissions(national_totals_long(t.national_totals))


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.country_lookup(RawTables(spark, folder).countries)


def wb_emissions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Emission indicators per country and year; replaces the raw wb_emissions table."""
    t = RawTables(spark, folder)
    return replace_table(indicators.wb_emissions(t.indicator_observations, t.countries),
                         workspace(spark, "raw", "wb_emissions"))


def wb_context_load(spark: SparkSession, folder: str) -> DataFrame:
    """Economic context per country and year; replaces the raw wb_context table."""
    t = RawTables(spark, folder)
    return replace_table(indicators.wb_context(t.indicator_observations, t.countries),
                         workspace(spark, "raw", "wb_context"))


def stg_wb_context(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return indicators.stage_wb_context(indicators.wb_context(t.indicator_observations, t.countries))


def stg_wb_emissions(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return indicators.stage_wb_emissions(
        indicators.wb_emissions(t.indicator_observations, t.countries)
    )
