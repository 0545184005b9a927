"""Small hand-built input tables for the tests (all names and values are invented)."""

from __future__ import annotations

from datetime import datetime

COUNTRY_EMISSIONS = (
    "iso3_country string, sector string, subsector string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, gas string, emissions_quantity double, "
    "emissions_quantity_units string, temporal_granularity string, created_date timestamp_ntz, "
    "modified_date timestamp_ntz, _source_file string"
)
SOURCE_EMISSIONS = (
    "source_id bigint, source_name string, source_type string, iso3_country string, sector string, "
    "subsector string, gas string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "temporal_granularity string, emissions_quantity double, emissions_factor double, "
    "emissions_factor_units string, capacity double, capacity_units string, capacity_factor double, "
    "activity double, activity_units string, lat double, lon double, created_date timestamp_ntz, "
    "modified_date timestamp_ntz, _source_file string"
)
SOURCE_OWNERSHIP = (
    "source_id bigint, source_name string, iso3_country string, sector string, "
    "source_subsector string, parent_name string, parent_entity_type string, "
    "overall_share_percent double, percentage_of_operation double, source_operator string, "
    "source_operator_id string, _source_file string"
)

Y2020 = datetime(2020, 1, 1)
MODIFIED = datetime(2024, 6, 1)


def country_row(sector, subsector, quantity, iso3="ARC", gas="co2", start=Y2020, modified=MODIFIED,
                units="t"):
    return (iso3, sector, subsector, start, datetime(start.year + 1, 1, 1), gas, quantity, units,
            "annual", MODIFIED, modified, "country.csv")


def source_row(source_id, sector, subsector, quantity, month=1, name=None, capacity=None,
               iso3="ARC", gas="co2", modified=MODIFIED, lat=1.0, lon=1.0):
    start = datetime(2020, month, 1)
    end = datetime(2020, month + 1, 1) if month < 12 else datetime(2021, 1, 1)
    return (source_id, name or f"Site {source_id}", "plant", iso3, sector, subsector, gas, start, end,
            "month", quantity, None, None, capacity, "t", None, None, None, lat, lon, MODIFIED,
            modified, "sources.csv")


def owner_row(source_id, sector, subsector, parent, share, entity_type="private", name=None,
              iso3="ARC"):
    return (source_id, name, iso3, sector, subsector, parent, entity_type, share, None, None, None,
            "ownership.csv")


def hand_case(spark):
    """The hand-computed staging case: returns the raw sector tables."""
    ce = spark.createDataFrame([
        country_row("agriculture", "rice", 1_000_000.0),
        country_row("agriculture", "cattle", 500_000.0),
        country_row("power", "electricity", 4_000_000.0),
        country_row("power", "heat", 1_000_000.0),
        country_row("power", "storage", None),
        country_row("power", "electricity", 7.0, iso3=None),
        country_row("transportation", "aviation", 2_000_000.0),
        country_row("waste", "landfill", 300_000.0),
        country_row("buildings", "residential", 200_000.0),
    ], COUNTRY_EMISSIONS)
    se = spark.createDataFrame([
        source_row(1, "power", "electricity", 100.0, month=1),
        source_row(1, "power", "electricity", 50.0, month=2),
        source_row(2, "power", "electricity", 30.0, month=1),
        source_row(10, "transportation", "aviation", 20.0, name="Field"),
        source_row(11, "transportation", "aviation", 5.0, name="Field"),
        source_row(20, "waste", "landfill", 1.0, capacity=700.0),
        source_row(21, "waste", "landfill", 1.0, capacity=None),
    ], SOURCE_EMISSIONS)
    so = spark.createDataFrame([
        owner_row(901, "agriculture", "rice", "P1", 100.0, name="Farm 1"),
        owner_row(902, "agriculture", "rice", "P1", 50.0, name="Farm 2"),
        owner_row(902, "agriculture", "rice", "P2", None, name="Farm 2"),
        owner_row(1, "power", "electricity", "P1", 60.0, entity_type="state"),
        owner_row(1, "power", "electricity", "P2", 40.0, entity_type="private"),
    ], SOURCE_OWNERSHIP)
    return ce, se, so


def hand_staged(spark):
    from emberline.operators.marts import StagedInputs

    gcp = spark.createDataFrame(
        [(2020, "Arcadia", 10.0), (1980, "Arcadia", 2.0), (2020, "Borealia", 5.0)],
        "emission_year int, country_name string, emissions_mtco2 double")
    ctx = spark.createDataFrame(
        [("Arcadia", "ARC", "North", "High income", 2020, 1e9, 1e6, 1.0, 20.0),
         ("Borealia, Rep.", "BOR", "North", "Low income", 2020, 1e8, 1e5, 1.0, 50.0)],
        "country_name string, iso3 string, region_name string, income_level string, "
        "observation_year int, gdp_usd double, population double, energy_use_pc double, "
        "renewable_pct double")
    em = spark.createDataFrame(
        [("Arcadia", "AR", "ARC", "North", "High income", 2020, 9.0, 9.0, 1.0, 1.0),
         ("Borealia, Rep.", "BO", "BOR", "North", "Low income", 2020, 4.0, 40.0, 1.0, 1.0)],
        "country_name string, iso2 string, iso3 string, region_name string, income_level string, "
        "observation_year int, co2_kt double, co2_per_capita double, methane_kt double, "
        "nitrous_oxide_kt double")
    return StagedInputs(gcp=gcp, context=ctx, emissions=em)
