"""Conformance: unit conversion, gas breakdown, name resolution, star schema."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import year_of
from emberline.functions.names import normalized_name

# Factors from each quantity unit to tonnes.
UNIT_TO_TONNES = {"t": 1.0, "kt": 1000.0, "Mt": 1000000.0}
# 100-year global warming potentials of the gases that are converted.
GAS_WEIGHTS_100YR = {"co2": 1.0, "ch4": 28.0, "n2o": 265.0}


def _literal_map(d: dict[str, float]):
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in d.items()))


def tonnes_factor(unit_factors: dict[str, float] = UNIT_TO_TONNES):
    """Factor from a row's unit to tonnes; NULL where the unit has none."""
    return F.try_element_at(_literal_map(unit_factors), F.col("emissions_quantity_units"))


def co2e_rows(country_rows: DataFrame, unit_factors: dict[str, float] = UNIT_TO_TONNES,
              gas_weights: dict[str, float] = GAS_WEIGHTS_100YR) -> DataFrame:
    """The rows that can be converted, with ``co2e``, their tonnes of CO2-equivalent.

    Only gases with a weight are used, so rows already in CO2-equivalent are
    not counted twice; rows whose unit has no factor are left out. The factor
    tables are literal maps inside the expression, so no join is needed.
    """
    weight = F.try_element_at(_literal_map(gas_weights), F.col("gas"))
    rows = country_rows.withColumn("co2e", F.col("emissions_quantity") * tonnes_factor(unit_factors) * weight)
    return rows.where("co2e is not null")


def co2e_totals(country_rows: DataFrame, unit_factors: dict[str, float] = UNIT_TO_TONNES,
                gas_weights: dict[str, float] = GAS_WEIGHTS_100YR) -> DataFrame:
    """Tonnes of CO2-equivalent per (country, sector, year)."""
    rows = co2e_rows(country_rows, unit_factors, gas_weights)
    return rows.groupBy("iso3_country", "sector", year_of("start_time").alias("emission_year")).agg(
        F.sum("co2e").alias("co2e_tonnes"),
        F.count_distinct("gas").alias("gases"),
    )


def non_co2_reconciliation(country_rows: DataFrame, reported: DataFrame) -> DataFrame:
    """Inventory against reported methane and nitrous oxide, in megatonnes of CO2-equivalent.

    One row per country, year and gas with a value on either side.
    """
    weights = {gas: GAS_WEIGHTS_100YR[gas] for gas in ("ch4", "n2o")}
    mt = (F.col("emissions_quantity") * F.element_at(_literal_map(weights), F.col("gas"))
          * F.element_at(_literal_map(UNIT_TO_TONNES), F.col("emissions_quantity_units")) / 1e6)
    rows = country_rows.filter(
        F.col("gas").isin(list(weights)) & F.col("emissions_quantity").isNotNull()
        & F.col("emissions_quantity_units").isin(list(UNIT_TO_TONNES))
    )
    key = ["iso3", "emission_year", "gas"]
    inventory = rows.groupBy(F.col("iso3_country").alias("iso3"), year_of("start_time").alias("emission_year"),
                             "gas").agg(
        F.sum(mt).alias("inventory_mtco2e"),
        F.sum(F.when(F.col("sector") == "agriculture", mt).otherwise(0.0)).alias("_agriculture"))
    national = (
        reported.filter(F.coalesce("region_name", F.lit("")) != "Aggregates")
        .groupBy("iso3", F.col("observation_year").alias("emission_year"))
        .agg(F.max("methane_kt").alias("ch4"), F.max("nitrous_oxide_kt").alias("n2o"))
        .unpivot(["iso3", "emission_year"], ["ch4", "n2o"], "gas", "reported_mtco2e")
        .filter(F.col("reported_mtco2e").isNotNull())
    )
    return inventory.join(national, key, "full").select(
        *key, "inventory_mtco2e", "reported_mtco2e",
        F.try_divide("inventory_mtco2e", "reported_mtco2e").alias("coverage"),
        F.try_divide("_agriculture", "inventory_mtco2e").alias("agriculture_share"))


def gas_breakdown(country_rows: DataFrame) -> DataFrame:
    """Rows, missing quantities, tonnes and units per (sector, gas)."""
    units = F.array_sort(F.collect_set("emissions_quantity_units"))
    return country_rows.groupBy("sector", "gas").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("emissions_quantity").isNull()).alias("n_null"),
        F.sum("emissions_quantity").alias("emission_tonnes"),
        units.alias("_units"),
    ).select(
        "sector", "gas", "n_rows", "n_null", "emission_tonnes",
        F.when(F.size("_units") > 0, F.array_join("_units", ",")).alias("units"),
    )


def resolve_country_names(names: DataFrame, lookup: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map names to iso3 codes through exact, alias and normalised matches.

    ``names`` has one column ``country_name``. The first step that finds a
    code decides; more than one distinct code there makes the name ambiguous.
    All inputs are vocabularies (one row per name or alias), and each match
    step is an equi-join on a key.
    """
    names = names.select("country_name").distinct()
    keyed = names.withColumn("_key", normalized_name("country_name"))
    exact = names.join(lookup, names.country_name == lookup.country).groupBy("country_name").agg(
        F.collect_set("iso3_code").alias("exact")
    )
    alias_keys = aliases.select(normalized_name("alias").alias("_key"), "iso3")
    by_alias = keyed.join(alias_keys, "_key").groupBy("country_name").agg(
        F.collect_set("iso3").alias("alias")
    )
    lookup_keys = lookup.select(normalized_name("country").alias("_key"), "iso3_code")
    by_norm = keyed.join(lookup_keys, "_key").groupBy("country_name").agg(
        F.collect_set("iso3_code").alias("normalized")
    )
    steps = names.join(exact, "country_name", "left").join(by_alias, "country_name", "left").join(
        by_norm, "country_name", "left"
    )
    step_name = (
        F.when(F.size(F.coalesce("exact", F.array())) > 0, "exact")
        .when(F.size(F.coalesce("alias", F.array())) > 0, "alias")
        .when(F.size(F.coalesce("normalized", F.array())) > 0, "normalized")
    )
    codes = (
        F.when(F.size(F.coalesce("exact", F.array())) > 0, F.col("exact"))
        .when(F.size(F.coalesce("alias", F.array())) > 0, F.col("alias"))
        .otherwise(F.col("normalized"))
    )
    decided = steps.select("country_name", step_name.alias("_step"), codes.alias("_codes"))
    return decided.select(
        "country_name",
        F.when(F.size("_codes") == 1, F.col("_codes")[0]).alias("iso3"),
        F.when(F.col("_step").isNull(), "unmatched")
        .when(F.size("_codes") > 1, "ambiguous")
        .otherwise(F.col("_step")).alias("match"),
    )


def stable_id(*cols: str):
    """A 64-bit id of a tuple of values; NULL parts are kept apart from values."""
    return F.xxhash64(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])))


def star_schema(facility_rows: DataFrame, lookup_with_ordinal: DataFrame):
    """Emission-event fact plus location and source dimensions.

    Returns (fact, dim_locations, dim_sources). Ids are hashes of the natural
    keys, so they are stable across reruns and need no global numbering.
    """
    facts = facility_rows.filter(F.col("emissions_quantity").isNotNull())
    by_code = lookup_with_ordinal.groupBy("iso3_code").agg(
        F.max_by(F.struct(F.col("country").alias("country_name"), "region", "income_level"),
                 "ordinal").alias("m")
    )
    codes = facts.select("iso3_country").filter(F.col("iso3_country").isNotNull()).distinct()
    dim_locations = codes.join(by_code, codes.iso3_country == by_code.iso3_code, "left").select(
        stable_id("iso3_country").alias("location_id"), "iso3_country",
        "m.country_name", "m.region", "m.income_level",
    )
    dim_sources = facts.select("sector", "subsector", "source_type").distinct().select(
        stable_id("sector", "subsector", "source_type").alias("source_dim_id"),
        "sector", "subsector", "source_type",
    )
    fact = facts.select(
        "source_id", "gas", F.col("start_time").alias("event_time"),
        F.col("emissions_quantity").alias("value"),
        F.when(F.col("iso3_country").isNotNull(), stable_id("iso3_country")).alias("location_id"),
        stable_id("sector", "subsector", "source_type").alias("source_dim_id"),
    )
    return fact, dim_locations, dim_sources
