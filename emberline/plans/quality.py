"""Jobs for data tests, quality reports and conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import conform, quality
from emberline.operators.dedupe import FACILITY_KEY, dedupe_country_emissions
from emberline.session import workspace
from emberline.sources import indicators
from emberline.sources.catalog import RawTables
from emberline.sources.national_totals import national_totals_long
from emberline.sources.sinks import replace_table


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(RawTables(spark, folder).source_emissions, FACILITY_KEY)


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(
        RawTables(spark, folder).country_emissions,
        ["iso3_country", "start_time", "gas", "emissions_quantity"],
    )


def quality_report(spark: SparkSession, folder: str, max_null_rate: float = 0.05) -> DataFrame:
    t = RawTables(spark, folder)
    profiles = [
        quality.measure_profile(t.country_emissions, "country_emissions", ["emissions_quantity"]),
        quality.measure_profile(t.source_emissions, "source_emissions",
                                ["emissions_quantity", "capacity", "activity", "emissions_factor"]),
        quality.measure_profile(t.source_ownership, "source_ownership", ["overall_share_percent"]),
        quality.measure_profile(t.sensor_readings, "sensor_readings", ["value"]),
    ]
    return quality.quality_report(profiles, max_null_rate)


def enforce_schema_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write conforming and rejected facility rows to separate tables."""
    checked = quality.schema_rule_reason(RawTables(spark, folder).source_emissions)
    conforming, rejected = (
        replace_table(checked.filter(F.col("status") == status), workspace(spark, "quality", f"facility_rows_{status}"))
        for status in ("conforming", "rejected")
    )
    return conforming.unionByName(rejected).select("source_id", "gas", "start_time", "modified_date", "status", "reason")


def co2e_totals(spark: SparkSession, folder: str) -> DataFrame:
    return conform.co2e_totals(dedupe_country_emissions(RawTables(spark, folder).country_emissions))


def gas_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return conform.gas_breakdown(dedupe_country_emissions(RawTables(spark, folder).country_emissions))


def resolve_country_names(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    names = national_totals_long(t.national_totals).select("country").withColumnRenamed(
        "country", "country_name"
    )
    return conform.resolve_country_names(names, indicators.country_lookup(t.countries),
                                         t.country_aliases)


def non_co2_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    reported = indicators.stage_wb_emissions(indicators.wb_emissions(t.indicator_observations, t.countries))
    return conform.non_co2_reconciliation(dedupe_country_emissions(t.country_emissions), reported)
