"""Country metadata and indicator observations from an indicator API.

Observations arrive long (one row per country, indicator and year). The
loaders turn them into one row per (country, year) with one column per
indicator, using conditional aggregation with a fixed column list, so no
distinct-value pass is needed and the aggregation combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import nan_to_null

# Indicator codes and the column each one fills, for the emission set.
EMISSION_INDICATORS = {
    "EN.GHG.CO2.MT.CE.AR5": "co2_kt",
    "EN.GHG.CO2.PC.CE.AR5": "co2_per_capita",
    "EN.GHG.CH4.MT.CE.AR5": "methane_kt",
    "EN.GHG.N2O.MT.CE.AR5": "nitrous_oxide_kt",
}
# Indicator codes and the column each one fills, for the economic context set.
CONTEXT_INDICATORS = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "SP.POP.TOTL": "population",
    "EG.USE.PCAP.KG.OE": "energy_use_pc",
    "EG.ELC.RNEW.ZS": "renewable_pct",
}
FIRST_YEAR, LAST_YEAR = 1990, 2025

LOOKUP_COLUMNS = ["country", "iso2_code", "iso3_code", "region", "income_level"]


def country_lookup(countries: DataFrame, with_ordinal: bool = False) -> DataFrame:
    """One row per exact country name; the record with the greatest ordinal wins.

    Absent codes, regions and income levels become '' (never NULL).
    Aggregate entities such as World are kept.
    """
    latest = countries.groupBy("name").agg(
        F.max_by(
            F.struct(
                F.col("ordinal"),
                F.col("iso2code"),
                F.col("id"),
                F.col("region.value").alias("region"),
                F.col("incomelevel.value").alias("income_level"),
            ),
            F.col("ordinal"),
        ).alias("r")
    )
    cols = [
        F.col("name").alias("country"),
        F.coalesce(F.col("r.iso2code"), F.lit("")).alias("iso2_code"),
        F.coalesce(F.col("r.id"), F.lit("")).alias("iso3_code"),
        F.coalesce(F.col("r.region"), F.lit("")).alias("region"),
        F.coalesce(F.col("r.income_level"), F.lit("")).alias("income_level"),
    ]
    if with_ordinal:
        cols.append(F.col("r.ordinal").alias("ordinal"))
    return latest.select(*cols)


def indicator_panel(observations: DataFrame, lookup: DataFrame,
                    indicators: dict[str, str], first_year: int = FIRST_YEAR,
                    last_year: int = LAST_YEAR) -> DataFrame:
    """One row per (country, year) with at least one non-null indicator value.

    Each value is the largest non-null observation of that country, code and
    year (repeats collapse); NaN counts as missing. Codes, region and income
    level come from the lookup by exact country name.
    """
    year = F.col("date").try_cast("double").try_cast("int")
    obs = (
        observations.filter(F.col("indicator").isin(list(indicators)))
        .select("country", "indicator", year.alias("year"), nan_to_null("value").alias("value"))
        .filter(F.col("year").between(first_year, last_year))
    )
    wide = obs.groupBy("country", "year").agg(
        *[
            F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(name)
            for code, name in indicators.items()
        ]
    )
    names = list(indicators.values())
    any_value = F.lit(False)
    for n in names:
        any_value = any_value | F.col(n).isNotNull()
    wide = wide.filter(any_value)
    joined = wide.join(lookup, "country", "left")
    return joined.select(
        "country", "iso2_code", "iso3_code", "region", "income_level",
        F.col("year").cast("int").alias("year"),
        *[F.col(n).cast("double").alias(n) for n in names],
    )


def wb_emissions(observations: DataFrame, countries: DataFrame) -> DataFrame:
    return indicator_panel(observations, country_lookup(countries), EMISSION_INDICATORS)


def wb_context(observations: DataFrame, countries: DataFrame) -> DataFrame:
    return indicator_panel(observations, country_lookup(countries), CONTEXT_INDICATORS)


def _has_keys(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("country").isNotNull() & F.col("year").isNotNull() & F.col("iso3_code").isNotNull()
    )


def stage_wb_context(context: DataFrame) -> DataFrame:
    """Staged context: rows with a country, year and iso3 code ('' passes)."""
    return _has_keys(context).select(
        F.col("country").alias("country_name"),
        F.col("iso3_code").alias("iso3"),
        F.col("region").alias("region_name"),
        "income_level",
        F.col("year").alias("observation_year"),
        "gdp_usd", "population", "energy_use_pc", "renewable_pct",
    )


def stage_wb_emissions(emissions: DataFrame) -> DataFrame:
    """Staged emission indicators; the kt-named columns hold megatonnes CO2e."""
    return _has_keys(emissions).select(
        F.col("country").alias("country_name"),
        F.col("iso2_code").alias("iso2"),
        F.col("iso3_code").alias("iso3"),
        F.col("region").alias("region_name"),
        "income_level",
        F.col("year").alias("observation_year"),
        "co2_kt", "co2_per_capita", "methane_kt", "nitrous_oxide_kt",
    )
