"""Jobs over facility rows, ownership and confidence ratings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import nan_to_null
from emberline.operators import conform, facilities
from emberline.operators.dedupe import FACILITY_KEY, current_facility_rows, dedupe_country_emissions
from emberline.session import checkpoint_root, persistent_state, workspace
from emberline.sources import indicators
from emberline.sources.catalog import RawTables
from emberline.sources.sinks import merge_by_month, replace_table


MEASURE = ["sector", "iso3_country", "emissions_quantity"]


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current facility rows with their keys, the measure columns and ``columns``."""
    return current_facility_rows(RawTables(spark, folder).source_emissions, [*MEASURE, *columns])


def facility_emissions_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge facility rows into the persistent current-facility table at ``target``.

    Every run merges new rows and corrections, writes the months again that they
    belong to, and returns the whole table. Without ``target`` each input folder
    has a table of its own, which later applications continue.
    """
    rows = RawTables(spark, folder).source_emissions.withColumn(
        "emissions_quantity", nan_to_null("emissions_quantity"))
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return merge_by_month(rows, target or persistent_state(spark, "facility_emissions", name),
                          FACILITY_KEY, "modified_date", "start_time")


def facility_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return facilities.facility_coverage(_current(spark, folder),
                                        dedupe_country_emissions(t.country_emissions))


def top_facilities_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return facilities.top_facilities_per_country(_current(spark, folder, "source_name", "subsector"))


def owner_emissions(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return facilities.owner_emissions(_current(spark, folder), t.source_ownership)


def facility_confidence_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return facilities.facility_confidence_mix(_current(spark, folder),
                                              t.source_confidence)


def approx_facility_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return facilities.approx_facility_quantiles(_current(spark, folder))


def approx_distinct_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return facilities.approx_distinct_facilities(RawTables(spark, folder).source_emissions)


def emissions_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the location and source dimensions and the year-partitioned fact."""
    t = RawTables(spark, folder)
    lookup = indicators.country_lookup(t.countries, with_ordinal=True)
    checkpoint_root(spark)
    current = _current(spark, folder, "subsector", "source_type").checkpoint()
    fact, locations, sources = conform.star_schema(current, lookup)
    locations = replace_table(locations, workspace(spark, "star", "dim_locations"))
    sources = replace_table(sources, workspace(spark, "star", "dim_sources"))
    for dim, key in ((locations, "location_id"), (sources, "source_dim_id")):
        clash = dim.groupBy(key).count().filter("count > 1").limit(1).collect()
        if clash:
            raise AssertionError(f"{key} is not distinct: {clash[0]}")
    fact = fact.withColumn("event_year", F.year("event_time"))
    written = replace_table(fact, workspace(spark, "star", "emissions_events"), ["event_year"])
    return written.select("source_id", "gas", "event_time", "value", "location_id", "source_dim_id")


def corrected_facility_sums(spark: SparkSession, folder: str) -> DataFrame:
    inventory = dedupe_country_emissions(RawTables(spark, folder).country_emissions)
    return facilities.corrected_facility_sums(inventory, _current(spark, folder, "subsector"))


def facility_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return facilities.facility_restatements(RawTables(spark, folder).source_emissions)


def monthly_national_emissions(spark: SparkSession, folder: str) -> DataFrame:
    inventory = dedupe_country_emissions(RawTables(spark, folder).country_emissions)
    return facilities.monthly_national_emissions(inventory, _current(spark, folder))
