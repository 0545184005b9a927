"""Facility-level analytics over current facility rows.

Facility tables are the largest inputs (monthly rows per facility and gas),
and one country can hold a large share of them. Every operator here first
aggregates facility rows to the grain it reports (facility-year, or
facility and group) with map-side combining, so hot countries and hot
owners are reduced before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import nan_to_null, year_of

KEY = ["iso3_country", "sector", "gas", "emission_year"]


def facility_coverage(facility_rows: DataFrame, country_rows: DataFrame) -> DataFrame:
    """Facility sums against inventory sums per (country, sector, gas, year), full outer."""
    fac = (
        facility_rows.filter(F.col("iso3_country").isNotNull() & F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time"))
        .groupBy(*KEY)
        .agg(
            F.count_distinct("source_id").alias("facilities"),
            F.sum("emissions_quantity").alias("facility_tonnes"),
        )
    )
    inv = (
        country_rows.filter(F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time"))
        .groupBy(*KEY)
        .agg(F.sum("emissions_quantity").alias("country_tonnes"))
    )
    both = fac.join(inv, KEY, "full")
    return both.select(
        *KEY, "facilities", "facility_tonnes", "country_tonnes",
        F.try_divide(F.col("facility_tonnes"), F.col("country_tonnes")).alias("coverage"),
    )


def top_facilities_per_country(facility_rows: DataFrame, gas: str = "co2", n: int = 5) -> DataFrame:
    """The n largest facilities per (country, year) by annual tonnes of one gas.

    Name, sector and subsector come from the facility's latest row in the
    year. The per-group limit is planned as a window group limit, which keeps
    only the top n per group on each partition before the shuffle.
    """
    rows = facility_rows.filter(
        (F.col("gas") == gas) & F.col("iso3_country").isNotNull()
        & F.col("emissions_quantity").isNotNull()
    ).withColumn("emission_year", year_of("start_time"))
    annual = rows.groupBy("iso3_country", "emission_year", "source_id").agg(
        F.sum("emissions_quantity").alias("annual_tonnes"),
        F.max_by(
            F.struct("source_name", "sector", "subsector"), F.struct("start_time", "modified_date")
        ).alias("_latest"),
    )
    w = Window.partitionBy("iso3_country", "emission_year").orderBy(
        F.col("annual_tonnes").desc(), F.col("source_id").asc()
    )
    ranked = annual.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select(
        "iso3_country", "emission_year", "position", "source_id",
        "_latest.source_name", "_latest.sector", "_latest.subsector", "annual_tonnes",
    )


def owner_emissions(facility_rows: DataFrame, source_ownership: DataFrame) -> DataFrame:
    """Facility tonnes attributed to parent owners by share, per owner, sector, gas and year."""
    owners = (
        source_ownership.filter(
            F.col("parent_name").isNotNull() & F.col("overall_share_percent").isNotNull()
        )
        .distinct()
        .select("source_id", F.lower(F.trim("parent_name")).alias("owner"), "overall_share_percent")
    )
    fac = (
        facility_rows.filter(F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time"))
        .groupBy("source_id", "sector", "gas", "emission_year")
        .agg(F.sum("emissions_quantity").alias("_tonnes"))
    )
    joined = fac.join(owners, "source_id")
    return joined.groupBy("owner", "sector", "gas", "emission_year").agg(
        F.count_distinct("source_id").alias("facilities"),
        F.sum(F.col("_tonnes") * F.col("overall_share_percent") / 100.0).alias("attributed_tonnes"),
    )


def facility_confidence_mix(facility_rows: DataFrame, source_confidence: DataFrame,
                            gas: str = "co2e_100yr") -> DataFrame:
    """Facility tonnes per confidence rating of the emission quantity, per sector and year."""
    fac = (
        facility_rows.filter((F.col("gas") == gas) & F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time"))
        .groupBy("source_id", "sector", "emission_year")
        .agg(F.sum("emissions_quantity").alias("_tonnes"))
    )
    ratings = source_confidence.select(
        "source_id", year_of("start_time").alias("emission_year"),
        F.col("emissions_quantity").alias("_rating"),
    ).groupBy("source_id", "emission_year").agg(F.max("_rating").alias("_rating"))
    rated = fac.join(ratings, ["source_id", "emission_year"], "left").withColumn(
        "rating", F.coalesce(F.col("_rating"), F.lit("unrated"))
    )
    per = rated.groupBy("sector", "emission_year", "rating").agg(
        F.count_distinct("source_id").alias("facilities"),
        F.sum("_tonnes").alias("tonnes"),
    )
    total = F.sum("tonnes").over(Window.partitionBy("sector", "emission_year"))
    return per.withColumn("share", F.try_divide(F.col("tonnes"), total))


def approx_facility_quantiles(facility_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of monthly facility emissions per (sector, gas).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the memory per group is bounded by ``accuracy`` whatever the group size;
    its rank error is at most 1/accuracy of the group size.
    """
    rows = facility_rows.filter(F.col("emissions_quantity").isNotNull())
    return rows.groupBy("sector", "gas").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("emissions_quantity", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("sector", "gas", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def approx_distinct_facilities(source_emissions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct facilities per (country, year) from HLL sketches.

    ``hll_sketch_agg`` builds a mergeable sketch per group (so partial sketches
    combine map-side and a hot country costs one sketch, not a shuffle of its
    rows). Small groups stay in the sketch's exact coupon mode; with
    lg_config_k = 14 the relative standard error of large groups is below 1%.
    """
    rows = source_emissions.filter(F.col("iso3_country").isNotNull())
    return rows.groupBy("iso3_country", year_of("start_time").alias("emission_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source_id", lg_config_k)).alias("facilities"),
    )


def corrected_facility_sums(country_rows: DataFrame, facility_rows: DataFrame) -> DataFrame:
    """Inventory totals beside facility sums that count each facility once.

    Covers power, transportation and waste per country, subsector, gas and year.
    Owners and capacities play no part.
    """
    key = ["iso3_country", "sector", "subsector", "emission_year", "gas"]
    inventory = (
        country_rows.filter(F.col("sector").isin("power", "transportation", "waste")
                            & F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time")).groupBy(*key)
        .agg(F.sum("emissions_quantity").alias("country_emission_tonnes"))
    )
    sums = facility_rows.withColumn("emission_year", year_of("start_time")).groupBy(*key).agg(
        F.count_distinct("source_id").alias("facility_count"),
        F.sum("emissions_quantity").alias("sources_emission_tonnes"))
    return inventory.join(sums, key, "left")


def facility_restatements(source_emissions: DataFrame) -> DataFrame:
    """Totals as first reported and as they stand now, with how many values were restated."""
    quantity = nan_to_null("emissions_quantity")
    versions = source_emissions.groupBy("source_id", "gas", "start_time").agg(
        F.count_distinct("modified_date").alias("_versions"),
        F.min(F.struct("modified_date", quantity.alias("q"))).alias("_first"),
        F.max(F.struct("modified_date", quantity.alias("q"), "iso3_country", "sector")).alias("_now"))
    return versions.filter(F.col("_now.iso3_country").isNotNull()).groupBy(
        F.col("_now.iso3_country").alias("iso3_country"), F.col("_now.sector").alias("sector"), "gas",
        year_of("start_time").alias("emission_year"),
    ).agg(
        F.count(F.lit(1)).alias("reported_values"),
        F.count_if(F.col("_versions") > 1).alias("restated_values"),
        F.sum("_first.q").alias("first_tonnes"), F.sum("_now.q").alias("current_tonnes"))


def monthly_national_emissions(country_rows: DataFrame, facility_rows: DataFrame) -> DataFrame:
    """Annual inventory tonnes spread over the months as the facilities' emissions are.

    Twelve rows for each country, sector, gas and year whose facilities report
    more than nothing; their shares add up to 1.
    """
    annual = (
        country_rows.filter(F.col("emissions_quantity").isNotNull())
        .withColumn("emission_year", year_of("start_time")).groupBy(*KEY)
        .agg(F.sum("emissions_quantity").alias("annual_tonnes"))
    )
    months = F.array(*(
        F.coalesce(F.sum(F.when(F.month("start_time") == month, F.col("emissions_quantity"))), F.lit(0.0))
        for month in range(1, 13)))
    profile = (
        facility_rows.filter(F.col("iso3_country").isNotNull() & (F.col("emissions_quantity") >= 0))
        .withColumn("emission_year", year_of("start_time")).groupBy(*KEY)
        .agg(F.sum("emissions_quantity").alias("_year"), months.alias("_months"))
        .filter(F.col("_year") > 0)
    )
    spread = annual.join(profile, KEY).select(
        *KEY, "annual_tonnes", "_year", F.posexplode("_months").alias("_at", "_tonnes"))
    share = F.col("_tonnes") / F.col("_year")
    return spread.select(
        "iso3_country", "sector", "gas", F.make_date("emission_year", F.col("_at") + 1, F.lit(1)).alias("month"),
        "annual_tonnes", share.alias("month_share"), (F.col("annual_tonnes") * share).alias("monthly_tonnes"))
