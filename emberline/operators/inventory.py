"""Reports over the national inventory: subtotals, maps, drivers, and repeats in the wide fact table."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import year_of
from emberline.operators.conform import co2e_rows, tonnes_factor

CELL_DEGREES = 0.25


def greenhouse_gas_report(country_rows: DataFrame, lookup_with_ordinal: DataFrame) -> DataFrame:
    """CO2-equivalent tonnes per year with subtotals, all from one pass over the inventory.

    Places are the world, each region and each country with its region; sectors and
    gases count together and one by one. A NULL in ``region``, ``iso3_country``,
    ``sector`` or ``gas`` means all of them. A country without a known region has ''.
    ``countries`` is the number of countries with a row.
    """
    regions = lookup_with_ordinal.groupBy(F.col("iso3_code").alias("iso3_country")).agg(
        F.max_by("region", "ordinal").alias("region"))
    # Few rows remain before the grouping sets multiply them.
    rows = co2e_rows(country_rows).groupBy(
        "iso3_country", "sector", "gas", year_of("start_time").alias("emission_year")).agg(F.sum("co2e").alias("co2e"))
    rows = rows.join(regions, "iso3_country", "left").select(
        "emission_year", F.coalesce("region", F.lit("")).alias("region"), "iso3_country", "sector", "gas", "co2e",
        F.col("iso3_country").alias("member"))
    places = ([], ["region"], ["region", "iso3_country"])
    sets = [["emission_year", *place, *sector, *gas] for place, sector, gas in product(places, ([], ["sector"]), ([], ["gas"]))]
    keys = ["emission_year", "region", "iso3_country", "sector", "gas"]
    return rows.groupingSets([[F.col(name) for name in names] for names in sets], *keys).agg(
        F.sum("co2e").alias("co2e_tonnes"), F.count_distinct("member").alias("countries")).select(
        *keys, "co2e_tonnes", "countries")


def on_earth(lat: str = "lat", lon: str = "lon"):
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def gridded_inventory(country_rows: DataFrame, facility_rows: DataFrame) -> DataFrame:
    """Inventory tonnes per country, sector, gas and year, spread over cells of a quarter degree.

    Each sum follows the emissions of the facilities in its cells; without any it
    keeps one row that has no cell. The rows of a sum add up to it.
    """
    key = ["iso3_country", "sector", "gas", "emission_year"]
    sums = country_rows.where(F.col("emissions_quantity").isNotNull() & tonnes_factor().isNotNull()).groupBy(
        "iso3_country", "sector", "gas", year_of("start_time").alias("emission_year")).agg(
        F.sum(F.col("emissions_quantity") * tonnes_factor()).alias("inventory"))

    def corner(name: str):
        return (F.floor(F.col(name) / CELL_DEGREES) * CELL_DEGREES).cast("double")

    cells = facility_rows.where((F.col("emissions_quantity") > 0) & on_earth()).groupBy(
        "iso3_country", "sector", "gas", year_of("start_time").alias("emission_year"), corner("lat").alias("cell_lat"),
        F.when(F.col("lon") == 180, -180.0).otherwise(corner("lon")).alias("cell_lon"),
    ).agg(F.sum("emissions_quantity").alias("weight"))
    spread = sums.join(cells, key, "left")
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy(*key))
    return spread.select(*key, "cell_lat", "cell_lon",
                         (F.col("inventory") * F.coalesce(share, F.lit(1.0))).alias("tonnes"))


def emissions_drivers(emissions: DataFrame, context: DataFrame) -> DataFrame:
    """Each yearly change in a country's CO2, divided among four factors that multiply to it.

    These are population, wealth (GDP per head), energy use per GDP, and carbon per
    unit of energy. Effects are weighted by the logarithmic mean of both years'
    emissions, so they add up to the change. Only neighbouring years with all values
    above zero count.
    """
    values = ["co2_kt", "population", "gdp_usd", "energy_use_pc"]
    rows = emissions.select("country_name", "observation_year", "co2_kt").join(
        context.select("country_name", "observation_year", *values[1:]), ["country_name", "observation_year"])
    rows = rows.where(reduce(lambda a, b: a & b, (F.col(name) > 0 for name in values)))
    energy = F.col("energy_use_pc") * F.col("population")
    factors = {"population": F.col("population"), "wealth": F.col("gdp_usd") / F.col("population"),
               "energy": energy / F.col("gdp_usd"), "carbon": F.col("co2_kt") / energy}
    rows = rows.select("country_name", F.col("observation_year").alias("emission_year"), "co2_kt",
                       *(factor.alias(name) for name, factor in factors.items()))
    years = Window.partitionBy("country_name").orderBy("emission_year")
    pairs = rows.withColumn("before", F.lag(F.struct("emission_year", "co2_kt", *factors)).over(years)).where(
        "before.emission_year = emission_year - 1")
    change = F.col("co2_kt") - F.col("before.co2_kt")
    weight = F.when(change == 0, F.col("co2_kt")).otherwise(change / F.log(F.col("co2_kt") / F.col("before.co2_kt")))
    return pairs.select("country_name", "emission_year", change.alias("change_mt"), *(
        (weight * F.log(F.col(name) / F.col(f"before.{name}"))).alias(f"{name}_effect") for name in factors))


def fact_table_overcount(base: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """How often the wide fact table repeats each country-year's emissions, without building its rows.

    ``base`` holds the national rows that the fact table starts from, ``staged`` per
    sector the rows (``iso3``, ``emission_year``, ``tonnes``) that it joins to them.
    Each join repeats a row once per match, so counts multiply: a sector's sum is
    repeated by the counts of all others. Returns per country, year and measure the
    table's rows, the sum over them, the sum with every staged row counted once, and
    their ratio.
    """
    groups = base.groupBy("country_name", "emission_year", "iso3").agg(
        F.count("*").alias("base_rows"), F.max("total_emissions_mtco2").alias("national"),
        F.sum("total_emissions_mtco2").alias("national_sum"))
    for sector, rows in staged.items():
        counts = rows.groupBy("iso3", "emission_year").agg(
            F.count("*").alias(f"{sector}_rows"), F.sum("tonnes").alias(f"{sector}_sum"))
        groups = groups.join(counts, ["iso3", "emission_year"], "left")
    repeats = {sector: F.coalesce(f"{sector}_rows", F.lit(1)) for sector in staged}

    def product_without(sector: str | None):
        return reduce(mul, (count for name, count in repeats.items() if name != sector), F.lit(1).cast("bigint"))

    def measure(name: str, fact_sum, true_sum):
        return F.struct(F.lit(name).alias("measure"), fact_sum.alias("fact_sum"), true_sum.alias("true_sum"))

    measures = [measure("total_emissions_mtco2", F.col("national_sum") * product_without(None),
                        F.lit(None).cast("double"))]
    measures += [measure(f"{sector}_emission_tonnes",
                         F.col(f"{sector}_sum") * F.col("base_rows") * product_without(sector),
                         F.col(f"{sector}_sum")) for sector in staged]
    rows = groups.select("country_name", "emission_year", "national",
                         (F.col("base_rows") * product_without(None)).alias("fact_rows"), F.inline(F.array(*measures)))
    sums = rows.groupBy("country_name", "emission_year", "measure").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("fact_sum").alias("fact_sum"),
        F.coalesce(F.sum("true_sum"), F.when(F.col("measure") == "total_emissions_mtco2", F.max("national"))).alias("true_sum"))
    return sums.where("fact_sum is not null").withColumn("overcount", F.try_divide("fact_sum", "true_sum"))
