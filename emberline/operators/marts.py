"""Country-by-year marts.

``fct_emissions_by_country`` rebuilds the wide fact table faithfully: the
staged sector models are joined on country and year only, so a country-year
repeats once per combination of sector rows. ``country_year_mart`` gives the
same 22 columns at exactly one row per country and year: every sector input
is aggregated to (iso3, year) before it is joined, which both fixes the
grain and keeps each join at most one-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import year_of
from emberline.operators.dedupe import current_facility_rows, dedupe_country_emissions
from emberline.sources.indicators import (
    country_lookup,
    indicator_panel,
    stage_wb_context,
    stage_wb_emissions,
    CONTEXT_INDICATORS,
    EMISSION_INDICATORS,
)
from emberline.sources.national_totals import national_totals_long, stage_gcp_emissions

SECTORS = ["agriculture", "power", "transportation", "waste", "buildings"]

MART_COLUMNS = [
    "country_name", "iso3", "emission_year", "region_name", "income_level", "population",
    "gdp_usd", "renewable_pct", "total_emissions_mtco2", "wb_co2_kt", "co2_per_capita",
    "agriculture_emission_tonnes", "agriculture_facility_count", "power_emission_tonnes",
    "power_facility_count", "power_owner_count", "transportation_emission_tonnes",
    "transportation_facility_count", "transportation_operator_count", "waste_emission_tonnes",
    "waste_facility_count", "buildings_emission_tonnes",
]


@dataclass
class StagedInputs:
    """The three national-level staged inputs of both marts."""

    gcp: DataFrame
    context: DataFrame
    emissions: DataFrame

    @classmethod
    def from_raw(cls, national_totals: DataFrame, observations: DataFrame,
                 countries: DataFrame) -> "StagedInputs":
        lookup = country_lookup(countries)
        return cls(
            gcp=stage_gcp_emissions(national_totals_long(national_totals)),
            context=stage_wb_context(indicator_panel(observations, lookup, CONTEXT_INDICATORS)),
            emissions=stage_wb_emissions(indicator_panel(observations, lookup, EMISSION_INDICATORS)),
        )


def national_base(staged: StagedInputs, one_indicator_row: bool = False) -> DataFrame:
    """National totals with the indicators of their country and year, which can repeat a row."""
    g, c = staged.gcp.alias("g"), staged.context.alias("c")
    base = g.join(
        c,
        (F.col("g.country_name") == F.col("c.country_name"))
        & (F.col("g.emission_year") == F.col("c.observation_year")),
        "left",
    ).select(
        F.col("g.country_name").alias("country_name"),
        F.col("c.iso3").alias("iso3"),
        F.col("g.emission_year").alias("emission_year"),
        "c.region_name", "c.income_level", "c.population", "c.gdp_usd", "c.renewable_pct",
        F.col("g.emissions_mtco2").alias("total_emissions_mtco2"),
    )
    em = staged.emissions
    if one_indicator_row:
        # Two names sharing an iso3 code would otherwise repeat a country-year;
        # keep one indicator row per (iso3, year), chosen by name.
        em = em.groupBy("iso3", "observation_year").agg(
            F.max_by(F.struct("co2_kt", "co2_per_capita"), F.col("country_name")).alias("v")
        ).select("iso3", "observation_year", "v.co2_kt", "v.co2_per_capita")
    e = em.alias("e")
    return base.alias("b").join(
        e,
        (F.col("b.iso3") == F.col("e.iso3")) & (F.col("b.emission_year") == F.col("e.observation_year")),
        "left",
    ).select("b.*", F.col("e.co2_kt").alias("wb_co2_kt"), "e.co2_per_capita")


def _by_code(panel: DataFrame, values: list[str]) -> DataFrame:
    """Per (iso3, year) the rows of all names with that code, in order of name."""
    row = F.struct("country_name", *values)
    return panel.groupBy("iso3", F.col("observation_year").alias("emission_year")).agg(
        F.array_sort(F.collect_list(row)).alias("_rows"))


def _resolved_base(staged: StagedInputs, codes: DataFrame) -> DataFrame:
    """National rows with the indicators of their resolved code; an equal name comes first."""
    context = ["region_name", "income_level", "population", "gdp_usd", "renewable_pct"]
    emissions = ["co2_kt", "co2_per_capita"]
    out = staged.gcp.join(codes.select("country_name", "iso3"), "country_name", "left")
    for panel, values in ((staged.context, context), (staged.emissions, emissions)):
        out = out.join(_by_code(panel, values), ["iso3", "emission_year"], "left")
        same = F.filter("_rows", lambda row: row["country_name"] == F.col("country_name"))
        chosen = F.coalesce(F.get(same, F.lit(0)), F.get("_rows", F.lit(0)))
        out = out.withColumn("_row", chosen).select(
            *(c for c in out.columns if c != "_rows"), *(F.col(f"_row.{v}").alias(v) for v in values))
    return out.withColumnsRenamed({"emissions_mtco2": "total_emissions_mtco2", "co2_kt": "wb_co2_kt"})


def fct_emissions_by_country(staged: StagedInputs, agriculture: DataFrame, power: DataFrame,
                             transportation: DataFrame, waste: DataFrame, buildings: DataFrame,
                             gases: list[str] | None = None,
                             fanout_partitions: int | None = None) -> DataFrame:
    """The wide fact table with the original row fan-out.

    ``gases`` restricts the five sector inputs to those gas values; ``None``
    keeps all of them. Each sector join is a left join on (iso3, year).

    The national rows are few, but every sector join multiplies them, so the
    output is several orders of magnitude larger than any input. After the
    first and the third sector join the partial rows are spread round-robin over
    ``fanout_partitions`` tasks (default: four per core), so one country-year
    with many sector rows is multiplied out by many tasks, not by one. Joins of
    one stage hold all that a row is multiplied into until it is done; the second
    spread keeps that to two joins' worth. The
    sector sides are small aggregates that adaptive execution broadcasts
    when their measured size is below the broadcast threshold.
    """
    spark = staged.gcp.sparkSession
    parts = fanout_partitions or 4 * spark.sparkContext.defaultParallelism
    def restrict(df: DataFrame) -> DataFrame:
        return df.filter(F.col("gas").isin(gases)) if gases is not None else df

    out = national_base(staged)
    sector_inputs = [
        ("agriculture", restrict(agriculture).select(
            F.col("iso3").alias("_k"), F.col("emission_year").alias("_y"),
            F.col("emission_tonnes").alias("agriculture_emission_tonnes"),
            F.col("facility_count").alias("agriculture_facility_count"))),
        ("power", restrict(power).select(
            F.col("iso3_country").alias("_k"), F.col("emission_year").alias("_y"),
            F.col("country_emission_tonnes").alias("power_emission_tonnes"),
            F.col("facility_count").alias("power_facility_count"),
            F.col("owner_count").alias("power_owner_count"))),
        ("transportation", restrict(transportation).select(
            F.col("iso3_country").alias("_k"), F.col("emission_year").alias("_y"),
            F.col("country_emission_tonnes").alias("transportation_emission_tonnes"),
            F.col("facility_count").alias("transportation_facility_count"),
            F.col("operator_count").alias("transportation_operator_count"))),
        ("waste", restrict(waste).select(
            F.col("iso3_country").alias("_k"), F.col("emission_year").alias("_y"),
            F.col("country_emission_tonnes").alias("waste_emission_tonnes"),
            F.col("facility_count").alias("waste_facility_count"))),
        ("buildings", restrict(buildings).select(
            F.col("iso3").alias("_k"), F.col("emission_year").alias("_y"),
            F.col("emission_tonnes").alias("buildings_emission_tonnes"))),
    ]
    for i, (_, side) in enumerate(sector_inputs):
        out = out.join(
            side, (out.iso3 == side._k) & (out.emission_year == side._y), "left"
        ).drop("_k", "_y")
        if i in (0, 2):
            out = out.repartition(parts)
    return out.select(*MART_COLUMNS)


def sector_tonnes(country_rows: DataFrame, gas: str) -> DataFrame:
    """Per (iso3, year): summed tonnes of each sector for one gas, NULL without rows."""
    rows = country_rows.filter(
        (F.col("gas") == gas) & F.col("emissions_quantity").isNotNull()
    ).withColumn("emission_year", year_of("start_time"))
    return rows.groupBy(F.col("iso3_country").alias("iso3"), "emission_year").agg(
        *[
            F.sum(F.when(F.col("sector") == s, F.col("emissions_quantity"))).alias(
                f"{s}_emission_tonnes"
            )
            for s in SECTORS
        ]
    )


def facility_counts(facility_rows: DataFrame, source_ownership: DataFrame, gas: str) -> DataFrame:
    """Per (iso3, year): facility counts per sector, power owners, transport operators.

    Facility rows are first reduced to distinct (country, year, sector,
    facility, name), which shrinks monthly rows before the counting shuffle.
    """
    fac = (
        facility_rows.filter(
            (F.col("gas") == gas) & F.col("emissions_quantity").isNotNull()
            & F.col("iso3_country").isNotNull()
        )
        .select(F.col("iso3_country").alias("iso3"), year_of("start_time").alias("emission_year"),
                "sector", "source_id", "source_name")
        .distinct()
    )
    per_sector = fac.groupBy("iso3", "emission_year", "sector").agg(
        F.count_distinct("source_id").alias("_facilities"),
        F.count_distinct("source_name").alias("_names"),
    )
    counts = per_sector.groupBy("iso3", "emission_year").agg(
        *[
            F.max(F.when(F.col("sector") == s, F.col("_facilities"))).alias(f"{s}_facility_count")
            for s in ["agriculture", "power", "transportation", "waste"]
        ],
        F.max(F.when(F.col("sector") == "transportation", F.col("_names"))).alias(
            "transportation_operator_count"
        ),
    )
    power = fac.filter(F.col("sector") == "power").select("iso3", "emission_year", "source_id").distinct()
    owners = (
        power.join(source_ownership.select("source_id", "parent_name"), "source_id")
        .groupBy("iso3", "emission_year")
        .agg(F.count_distinct("parent_name").alias("_owners"))
    )
    return counts.join(owners, ["iso3", "emission_year"], "left").withColumn(
        "power_owner_count",
        F.when(F.col("power_facility_count").isNotNull(), F.coalesce("_owners", F.lit(0))),
    ).drop("_owners")


def country_year_mart(staged: StagedInputs, country_emissions: DataFrame,
                      source_emissions: DataFrame, source_ownership: DataFrame,
                      gas: str = "co2", codes: DataFrame | None = None) -> DataFrame:
    """The 22 fact columns at one row per country and year, for one gas.

    ``codes`` (country_name, iso3) matches countries by resolved code; without
    it they match by equal name.

    Sector tonnes come from current inventory rows; facility counts from
    current facility rows. Both are aggregated to (iso3, year) first, so the
    joins to the national rows are at most one-to-one.
    """
    base = national_base(staged, one_indicator_row=True) if codes is None else _resolved_base(staged, codes)
    tonnes = sector_tonnes(dedupe_country_emissions(country_emissions), gas)
    facility_rows = current_facility_rows(
        source_emissions, ["iso3_country", "sector", "source_name", "emissions_quantity"])
    counts = facility_counts(facility_rows, source_ownership, gas)
    out = base.join(tonnes, ["iso3", "emission_year"], "left").join(
        counts, ["iso3", "emission_year"], "left"
    )
    return out.select(*MART_COLUMNS)


def mart_from_raw(tables, gas: str = "co2") -> DataFrame:
    """country_year_mart over the raw tables of a ``RawTables`` catalog."""
    staged = StagedInputs.from_raw(tables.national_totals, tables.indicator_observations,
                                   tables.countries)
    return country_year_mart(staged, tables.country_emissions, tables.source_emissions,
                             tables.source_ownership, gas)


def matched_countries(mart: DataFrame) -> DataFrame:
    """Mart rows of matched countries: region present and not an aggregate."""
    return mart.filter(
        F.col("region_name").isNotNull() & ~F.col("region_name").isin("", "Aggregates")
    )
