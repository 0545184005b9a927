"""What published emissions rest on: earlier versions, source files, and estimates for gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import is_missing_number, nan_to_null, newest_first, year_of
from emberline.operators.dedupe import COUNTRY_KEY, FACILITY_KEY, latest_per_key

# Sums of rises and falls are exact in this type, so a total that returns to zero is zero.
EXACT = "decimal(38,12)"


def emissions_as_known(source_emissions: DataFrame) -> DataFrame:
    """Facility emissions per country, sector, gas and year as they were known at each month's end.

    A value (facility, gas, month) counts with its latest version up to the day
    ``as_of``; versions without a country are left out. No value is joined with all
    the days on which it was valid: each new version adds itself to its group and
    takes the version before it out of that one's group, in the month it appeared.
    Running totals over these changes, carried on to the next change, give every
    month between the table's first and last modification.
    """
    group = ["iso3_country", "sector", "gas", "emission_year"]
    last = source_emissions.agg(F.trunc(F.max("modified_date"), "month").alias("month")).first().month
    versions = source_emissions.select(
        *FACILITY_KEY, "modified_date", "iso3_country", "sector", year_of("start_time").alias("emission_year"),
        nan_to_null("emissions_quantity").cast(EXACT).alias("quantity"),
        F.trunc("modified_date", "month").alias("month"))
    monthly = latest_per_key(versions, [*FACILITY_KEY, "month"], ["modified_date"])
    before = F.lag(F.struct(*group, "quantity")).over(Window.partitionBy(*FACILITY_KEY).orderBy("month"))
    changes = monthly.withColumn("before", before).select("month", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.struct(*group, "quantity").alias("version")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("version")))).alias("change")
    ).select("month", "change.sign", "change.version.*").where("iso3_country is not null")
    steps = changes.groupBy(*group, "month").agg(
        F.sum("sign").alias("values"), F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign"))).alias("present"),
        F.sum(F.col("quantity") * F.col("sign")).cast(EXACT).alias("tonnes"))
    so_far = Window.partitionBy(*group).orderBy("month")
    following = F.lead("month").over(so_far)
    known = steps.select(
        *group, "month", F.coalesce(F.add_months(following, -1), F.lit(last)).alias("until"),
        *(F.sum(name).over(so_far).alias(name) for name in ("values", "present", "tonnes")))
    months = F.explode(F.expr("sequence(month, until, interval 1 month)"))
    return known.where(F.col("values") > 0).withColumn("month", months).select(
        F.last_day("month").alias("as_of"), *group, F.col("values").alias("known_values"),
        F.when(F.col("present") > 0, F.col("tonnes").cast("double")).alias("tonnes"))


def emissions_lineage(country_emissions: DataFrame) -> DataFrame:
    """What became of each inventory row, counted per source file.

    ``fate`` is 'counted' for the row behind a published value ('no_quantity' if
    that is missing), 'repeated' for its copies, 'superseded' for earlier versions
    and 'no_country'. Of equal rows the one from the alphabetically first file
    counts. The tonnes of counted rows add up to the published totals.
    """
    rows = country_emissions.select(
        *COUNTRY_KEY, "modified_date", "_source_file", nan_to_null("emissions_quantity").alias("quantity"))
    version = F.struct("modified_date", "quantity")
    counted = rows.groupBy(*rows.columns).count().select("*", version.alias("version"))
    key = Window.partitionBy(*COUNTRY_KEY)
    kept = counted.withColumn("current", F.max("version").over(key))
    same = F.col("version").eqNullSafe(F.col("current"))
    first = F.min(F.when(same, F.col("_source_file"))).over(key)
    kept = kept.withColumn("first_file", first)
    chosen = F.when(F.col("quantity").isNull(), "no_quantity").otherwise("counted")
    one, copies = F.lit(1).cast("bigint"), F.col("count")

    def fate(name, n):
        return F.struct(name.alias("fate"), n.alias("n"))

    fates = (
        F.when(F.col("iso3_country").isNull(), F.array(fate(F.lit("no_country"), copies)))
        .when(~same, F.array(fate(F.lit("superseded"), copies)))
        .when(F.col("_source_file") == F.col("first_file"), F.array(
            fate(chosen, one), fate(F.lit("repeated"), copies - 1)))
        .otherwise(F.array(fate(F.lit("repeated"), copies))))
    return kept.select("*", F.inline(fates)).where("n > 0").groupBy(
        "iso3_country", "sector", "gas", year_of("start_time").alias("emission_year"),
        F.col("_source_file").alias("source_file"), "fate",
    ).agg(F.sum("n").alias("n_rows"), F.sum(F.col("quantity") * F.col("n")).alias("tonnes"),
          F.max("modified_date").alias("last_modified"))


def complete_facility_series(facility_rows: DataFrame, source_confidence: DataFrame) -> DataFrame:
    """Facility rows with missing quantities estimated from activity and emission factor.

    ``origin`` is 'reported', 'estimated' or 'missing'. Estimated rows carry the
    confidence ratings of their inputs from the period that holds the month: the
    latest to start, then the alphabetically first gas. Ratings are kept by the years
    that their period touches, so finding the overlap is a join on facility and year.
    """
    estimated = (F.col("emissions_quantity").isNull() & ~is_missing_number("activity")
                 & ~is_missing_number("emissions_factor") & (F.col("emissions_factor_units") == "t/activity"))
    rows = facility_rows.withColumn(
        "origin", F.when(F.col("emissions_quantity").isNotNull(), "reported")
        .when(F.coalesce(estimated, F.lit(False)), "estimated").otherwise("missing"))
    rows = rows.withColumn("year", F.when(F.col("origin") == "estimated", F.year("start_time")))
    touched = F.expr("sequence(year(start_time), year(end_time - interval 1 microsecond))")
    periods = source_confidence.where("start_time < end_time").select(
        "source_id", F.explode(touched).alias("year"), F.struct(
            newest_first("start_time").alias("age"), "gas", "activity", "emissions_factor", "start_time", "end_time").alias("period"),
    ).groupBy("source_id", "year").agg(F.collect_set("period").alias("periods"))
    holding = F.filter("periods", lambda p: (p["start_time"] <= F.col("start_time")) & (F.col("start_time") < p["end_time"]))
    rated = rows.join(periods, ["source_id", "year"], "left").withColumn("rating", F.array_min(holding))
    return rated.select(
        *FACILITY_KEY, "iso3_country", "sector", "subsector",
        F.when(F.col("origin") == "estimated", F.col("activity") * F.col("emissions_factor"))
        .otherwise(F.col("emissions_quantity")).alias("tonnes"), "origin",
        F.col("rating.activity").alias("activity_rating"), F.col("rating.emissions_factor").alias("factor_rating"))
