"""Jobs for the analytical questions: each builds the mart and asks one question.

The mart is built as one lazy plan from the raw tables of the folder, so
Catalyst prunes the columns and inputs a question does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import questions as q
from emberline.operators.marts import mart_from_raw
from emberline.session import checkpoint_root
from emberline.sources.catalog import RawTables


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return mart_from_raw(RawTables(spark, folder))


def top_emitters(spark: SparkSession, folder: str) -> DataFrame:
    return q.top_emitters(_mart(spark, folder))


def per_capita_rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    return q.per_capita_rank_shift(_mart(spark, folder))


def renewables_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return q.renewables_by_income(_mart(spark, folder))


def region_averages(spark: SparkSession, folder: str) -> DataFrame:
    return q.region_averages(_mart(spark, folder))


def many_plants_low_renewables(spark: SparkSession, folder: str) -> DataFrame:
    return q.many_plants_low_renewables(_mart(spark, folder))


def null_or_zero_totals(spark: SparkSession, folder: str) -> DataFrame:
    return q.null_or_zero_totals(_mart(spark, folder))


def emission_trend(spark: SparkSession, folder: str) -> DataFrame:
    return q.emission_trend(_mart(spark, folder))


def renewable_gap(spark: SparkSession, folder: str) -> DataFrame:
    return q.renewable_gap(_mart(spark, folder))


def steepest_per_capita_rise(spark: SparkSession, folder: str) -> DataFrame:
    return q.steepest_per_capita_rise(_mart(spark, folder))


def power_vs_renewables(spark: SparkSession, folder: str) -> DataFrame:
    return q.power_vs_renewables(_mart(spark, folder))


def decoupling_years(spark: SparkSession, folder: str) -> DataFrame:
    return q.decoupling_years(_mart(spark, folder))


def per_capita_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return q.per_capita_by_income(_mart(spark, folder))


def regional_renewable_outlier(spark: SparkSession, folder: str) -> DataFrame:
    return q.regional_renewable_outlier(_mart(spark, folder))


def transport_vs_power(spark: SparkSession, folder: str) -> DataFrame:
    return q.transport_vs_power(_mart(spark, folder))


def agriculture_share_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return q.agriculture_share_by_income(_mart(spark, folder))


def carbon_intensity_rank(spark: SparkSession, folder: str) -> DataFrame:
    return q.carbon_intensity_rank(_mart(spark, folder))


def low_footprint_high_population(spark: SparkSession, folder: str) -> DataFrame:
    return q.low_footprint_high_population(_mart(spark, folder))


def owners_vs_renewables(spark: SparkSession, folder: str) -> DataFrame:
    return q.owners_vs_renewables(_mart(spark, folder))


def sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    return q.sector_mix(_mart(spark, folder))


def dominant_sector(spark: SparkSession, folder: str) -> DataFrame:
    return q.dominant_sector(_mart(spark, folder))


def waste_per_facility(spark: SparkSession, folder: str) -> DataFrame:
    return q.waste_per_facility(_mart(spark, folder))


def gdp_emissions_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return q.gdp_emissions_correlation(_mart(spark, folder))


def renewables_significance(spark: SparkSession, folder: str) -> DataFrame:
    return q.renewables_significance(_mart(spark, folder))


def peer_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return q.peer_zscores(_mart(spark, folder))


def sector_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return q.sector_reconciliation(_mart(spark, folder))


def yearly_change_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return q.yearly_change_anomalies(_mart(spark, folder))


def emissions_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return q.emissions_forecast(_mart(spark, folder))


def dashboard_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return q.dashboard_feeds(_mart(spark, folder))


def compare_countries(spark: SparkSession, folder: str, a: str | None = None,
                      b: str | None = None) -> DataFrame:
    """Two countries side by side; by default the first two of top_emitters."""
    mart = _mart(spark, folder)
    if a is None:
        checkpoint_root(spark)
        return q.compare_top_two(mart.select(
            "country_name", "iso3", "emission_year", "region_name", "total_emissions_mtco2").checkpoint())
    return q.compare_countries(mart, a, b)
