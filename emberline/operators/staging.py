"""Staging models of the sector inventories.

Each model keeps one row per country inventory row (no deduplication) and
attaches facility statistics of the same country, subsector, gas and year.

Facility statistics are computed on pre-aggregated facility rows: monthly
rows are first summed per facility, group and name, then joined to a
per-facility owner-row count. A facility with n ownership rows contributes
n times its emissions, as the ownership join of the original model implies,
but the large facility table is shrunk before any join and the owner table
is joined once per facility instead of once per monthly row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import nan_to_null, year_of

GROUP = ["iso3_country", "subsector", "emission_year", "gas"]


def _country_rows(country_emissions: DataFrame, sector: str) -> DataFrame:
    return (
        country_emissions.filter(F.col("sector") == sector)
        .withColumn("emissions_quantity", nan_to_null("emissions_quantity"))
        .filter(F.col("iso3_country").isNotNull() & F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time"))
    )


def _facility_rows(source_emissions: DataFrame, sector: str) -> DataFrame:
    return (
        source_emissions.filter(F.col("sector") == sector)
        .withColumn("emissions_quantity", nan_to_null("emissions_quantity"))
        .withColumn("capacity", nan_to_null("capacity"))
        .withColumn("emission_year", year_of("start_time"))
    )


def _owner_rows(source_ownership: DataFrame, sector: str) -> DataFrame:
    return source_ownership.filter(F.col("sector") == sector)


def stg_ct_buildings(country_emissions: DataFrame) -> DataFrame:
    rows = _country_rows(country_emissions, "buildings")
    return rows.select(
        F.col("iso3_country").alias("iso3"), "sector", "subsector", "emission_year", "gas",
        F.col("emissions_quantity").alias("emission_tonnes"),
    )


def agriculture_ownership_stats(source_ownership: DataFrame) -> DataFrame:
    """Per (country, source subsector): distinct names, distinct parents, mean share."""
    own = _owner_rows(source_ownership, "agriculture").filter(F.col("iso3_country").isNotNull())
    return own.groupBy("iso3_country", "source_subsector").agg(
        F.count_distinct("source_name").alias("facility_count"),
        F.count_distinct("parent_name").alias("owner_count"),
        F.avg("overall_share_percent").alias("avg_ownership_share"),
    )


def stg_ct_agriculture(country_emissions: DataFrame, source_ownership: DataFrame) -> DataFrame:
    """Agriculture rows with ownership context; the stats have no year or gas."""
    rows = _country_rows(country_emissions, "agriculture")
    stats = agriculture_ownership_stats(source_ownership)
    joined = rows.join(
        stats,
        (rows.iso3_country == stats.iso3_country) & (rows.subsector == stats.source_subsector),
        "left",
    )
    return joined.select(
        rows.iso3_country.alias("iso3"), "sector", "subsector", "emission_year", "gas",
        F.col("emissions_quantity").alias("emission_tonnes"),
        "facility_count", "owner_count", "avg_ownership_share",
    )


def _owner_row_counts(owners: DataFrame) -> DataFrame:
    return owners.groupBy("source_id").agg(F.count(F.lit(1)).alias("_owner_rows"))


def power_facility_stats(source_emissions: DataFrame, source_ownership: DataFrame) -> DataFrame:
    """Per (country, subsector, year, gas): facilities, owners, entity types, tonnes.

    Tonnes count a facility row once per ownership row of its facility.
    """
    fac = _facility_rows(source_emissions, "power").groupBy("source_id", *GROUP).agg(
        F.sum("emissions_quantity").alias("_tonnes")
    )
    owners = _owner_rows(source_ownership, "power")
    weighted = fac.join(_owner_row_counts(owners), "source_id", "left")
    base = weighted.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.sum(F.col("_tonnes") * F.coalesce(F.col("_owner_rows"), F.lit(1))).alias(
            "sources_emission_tonnes"
        ),
    )
    owned = (
        fac.select("source_id", *GROUP)
        .join(owners.select("source_id", "parent_name", "parent_entity_type"), "source_id")
        .groupBy(*GROUP)
        .agg(
            F.count_distinct("parent_name").alias("owner_count"),
            F.count_distinct("parent_entity_type").alias("entity_types"),
        )
    )
    return base.join(owned, GROUP, "left").select(
        *GROUP, "facility_count",
        F.coalesce("owner_count", F.lit(0)).alias("owner_count"),
        F.coalesce("entity_types", F.lit(0)).alias("entity_types"),
        "sources_emission_tonnes",
    )


def _attach(rows: DataFrame, stats: DataFrame, stat_cols: list[str]) -> DataFrame:
    joined = rows.join(stats, GROUP, "left")
    return joined.select(
        "iso3_country", "sector", "subsector", "emission_year", "gas",
        F.col("emissions_quantity").alias("country_emission_tonnes"), *stat_cols,
    )


def stg_ct_power(country_emissions: DataFrame, source_emissions: DataFrame,
                 source_ownership: DataFrame) -> DataFrame:
    rows = _country_rows(country_emissions, "power")
    stats = power_facility_stats(source_emissions, source_ownership)
    return _attach(rows, stats, ["facility_count", "owner_count", "entity_types",
                                 "sources_emission_tonnes"])


def transport_facility_stats(source_emissions: DataFrame, source_ownership: DataFrame) -> DataFrame:
    """Per group: facilities, distinct facility names (operators), weighted tonnes."""
    fac = (
        _facility_rows(source_emissions, "transportation")
        .filter(F.col("iso3_country").isNotNull())
        .groupBy("source_id", "source_name", *GROUP)
        .agg(F.sum("emissions_quantity").alias("_tonnes"))
    )
    owners = _owner_rows(source_ownership, "transportation")
    weighted = fac.join(_owner_row_counts(owners), "source_id", "left")
    return weighted.groupBy(*GROUP).agg(
        F.count_distinct("source_id").alias("facility_count"),
        F.count_distinct("source_name").alias("operator_count"),
        F.sum(F.col("_tonnes") * F.coalesce(F.col("_owner_rows"), F.lit(1))).alias(
            "sources_emission_tonnes"
        ),
    )


def stg_ct_transportation(country_emissions: DataFrame, source_emissions: DataFrame,
                          source_ownership: DataFrame) -> DataFrame:
    rows = _country_rows(country_emissions, "transportation")
    stats = transport_facility_stats(source_emissions, source_ownership)
    return _attach(rows, stats, ["facility_count", "operator_count", "sources_emission_tonnes"])


def waste_facility_stats(source_emissions: DataFrame) -> DataFrame:
    """Per group: facilities and the sum of capacity, under the tonnes name."""
    fac = _facility_rows(source_emissions, "waste").filter(F.col("iso3_country").isNotNull())
    return fac.groupBy(*GROUP).agg(
        F.count_distinct("source_id").alias("facility_count"),
        F.sum("capacity").alias("sources_emission_tonnes"),
    )


def stg_ct_waste(country_emissions: DataFrame, source_emissions: DataFrame) -> DataFrame:
    rows = _country_rows(country_emissions, "waste")
    stats = waste_facility_stats(source_emissions)
    return _attach(rows, stats, ["facility_count", "sources_emission_tonnes"])
