"""Analytical questions over the country-year mart.

Every function takes the mart (one row per country and year) and returns a
DataFrame. Most start from the matched countries (``matched_countries``):
rows whose region is known and not an aggregate entity.

The mart is bounded by countries x years (a few thousand rows even when the
facility tables are huge), so windows partitioned by year or by country, and
the few windows over the whole question result, stay small. The heavy work
is in building the mart, which is a set of map-side-combined aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import ols_intercept, ols_slope, safe_corr, tonnes_share
from emberline.operators.marts import SECTORS, matched_countries

TOTAL = "total_emissions_mtco2"


def _all_rows():
    """A window over the whole (small) question result."""
    return Window.partitionBy()


def top_emitters(mart: DataFrame, n: int = 10) -> DataFrame:
    """The n largest totals of the latest year with a total (matched countries)."""
    b = matched_countries(mart).filter(F.col(TOTAL).isNotNull())
    order = [F.col("emission_year").desc(), F.col(TOTAL).desc(), F.col("country_name").asc()]
    top = b.orderBy(*order).limit(n).withColumn("latest", F.max("emission_year").over(_all_rows()))
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).filter(
        F.col("emission_year") == F.col("latest")
    ).select("position", "country_name", "iso3", "emission_year", TOTAL)


def per_capita_rank_shift(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(
        F.col("co2_per_capita").isNotNull() & F.col(TOTAL).isNotNull()
    )
    by_year = Window.partitionBy("emission_year")
    out = b.select(
        "country_name", "emission_year", "co2_per_capita", TOTAL,
        F.rank().over(by_year.orderBy(F.col("co2_per_capita").desc())).alias("per_capita_rank"),
        F.rank().over(by_year.orderBy(F.col(TOTAL).desc())).alias("total_rank"),
    )
    return out.withColumn("rank_shift", F.col("total_rank") - F.col("per_capita_rank"))


def renewables_by_income(mart: DataFrame, level: str = "Low income") -> DataFrame:
    b = matched_countries(mart).filter(F.col("income_level") == level)
    w = Window.partitionBy("emission_year").orderBy(
        F.col("renewable_pct").desc_nulls_last(), F.col("country_name").asc()
    )
    return b.select(
        "emission_year", F.row_number().over(w).alias("position"), "country_name", "renewable_pct"
    )


def region_averages(mart: DataFrame) -> DataFrame:
    return matched_countries(mart).groupBy("region_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("gdp_usd").alias("avg_gdp_usd"),
        F.avg("population").alias("avg_population"),
    )


def many_plants_low_renewables(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(
        F.col("power_facility_count").isNotNull() & F.col("renewable_pct").isNotNull()
    )
    by_year = Window.partitionBy("emission_year")
    ranked = b.select(
        "emission_year", "country_name", "power_facility_count", "renewable_pct",
        F.rank().over(by_year.orderBy(F.col("power_facility_count").desc())).alias("facility_rank"),
        F.rank().over(by_year.orderBy(F.col("renewable_pct").asc())).alias("renewable_rank"),
    ).withColumn("score", F.col("facility_rank") + F.col("renewable_rank"))
    pick = by_year.orderBy(F.col("score").asc(), F.col("country_name").asc())
    return ranked.withColumn("_n", F.row_number().over(pick)).filter("_n = 1").drop("_n")


def null_or_zero_totals(mart: DataFrame) -> DataFrame:
    flagged = mart.filter(F.col(TOTAL).isNull() | (F.col(TOTAL) == 0))
    return flagged.select(
        "country_name", "emission_year", "iso3", TOTAL,
        F.when(F.col(TOTAL).isNull(), "null").otherwise("zero").alias("flag"),
    )


def emission_trend(mart: DataFrame, tolerance: float = 0.01) -> DataFrame:
    b = matched_countries(mart).filter(F.col(TOTAL).isNotNull())
    per = b.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_years"),
        ols_slope(TOTAL, "emission_year").alias("slope"),
        F.avg(TOTAL).alias("mean_total"),
    ).filter(F.col("n_years") >= 2)
    rel = F.try_divide(F.col("slope"), F.col("mean_total"))
    return per.withColumn("relative_slope", rel).withColumn(
        "trend",
        F.when(F.col("relative_slope") > tolerance, "up")
        .when(F.col("relative_slope") < -tolerance, "down")
        .when(F.col("relative_slope").isNotNull(), "flat"),
    )


def renewable_gap(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart)
    per_year = b.groupBy("emission_year").agg(
        F.avg(F.when(F.col("income_level") == "High income", F.col("renewable_pct"))).alias("high_mean"),
        F.avg(F.when(F.col("income_level") == "Low income", F.col("renewable_pct"))).alias("low_mean"),
    ).withColumn("gap", F.col("high_mean") - F.col("low_mean"))
    return per_year.withColumn("gap_slope", ols_slope("gap", "emission_year", _all_rows()))


def _yearly_changes(mart: DataFrame, value: str) -> DataFrame:
    """Change of ``value`` against the same country's row exactly one year earlier."""
    rows = matched_countries(mart).filter(F.col(value).isNotNull())
    w = Window.partitionBy("country_name").orderBy("emission_year")
    with_prev = rows.select(
        "country_name", "emission_year", value,
        F.lag("emission_year").over(w).alias("_prev_year"),
        F.lag(value).over(w).alias("_prev"),
    )
    return with_prev.filter(F.col("_prev_year") == F.col("emission_year") - 1).withColumn(
        "change", F.col(value) - F.col("_prev")
    ).drop("_prev_year", "_prev")


def steepest_per_capita_rise(mart: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("change").desc(), F.col("country_name").asc(), F.col("emission_year").asc()]
    top = _yearly_changes(mart, "co2_per_capita").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "country_name", "emission_year", "co2_per_capita", "change",
    )


def power_vs_renewables(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(
        F.col("renewable_pct").isNotNull() & F.col("power_emission_tonnes").isNotNull()
    )
    return b.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n"),
        ols_slope("power_emission_tonnes", "renewable_pct").alias("slope"),
        safe_corr("renewable_pct", "power_emission_tonnes").alias("correlation"),
    ).filter(F.col("n") >= 2)


def decoupling_years(mart: DataFrame) -> DataFrame:
    rows = matched_countries(mart).filter(F.col("gdp_usd").isNotNull() & F.col(TOTAL).isNotNull())
    w = Window.partitionBy("country_name").orderBy("emission_year")
    prev = rows.select(
        "country_name", "emission_year",
        (F.col("gdp_usd") - F.lag("gdp_usd").over(w)).alias("gdp_change"),
        (F.col(TOTAL) - F.lag(TOTAL).over(w)).alias("emissions_change"),
        F.lag("emission_year").over(w).alias("_prev_year"),
    )
    return prev.filter(
        (F.col("_prev_year") == F.col("emission_year") - 1)
        & (F.col("gdp_change") > 0) & (F.col("emissions_change") <= 0)
    ).drop("_prev_year")


def per_capita_by_income(mart: DataFrame) -> DataFrame:
    return matched_countries(mart).groupBy("income_level").agg(
        F.count("co2_per_capita").alias("n_values"),
        F.avg("co2_per_capita").alias("avg_co2_per_capita"),
    )


def regional_renewable_outlier(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(F.col("renewable_pct").isNotNull())
    group = Window.partitionBy("region_name", "emission_year")
    dev = b.select(
        "region_name", "emission_year", "country_name", "renewable_pct",
        F.avg("renewable_pct").over(group).alias("region_mean"),
    ).withColumn("deviation", F.col("renewable_pct") - F.col("region_mean"))
    pick = group.orderBy(F.abs("deviation").desc(), F.col("country_name").asc())
    return dev.withColumn("_n", F.row_number().over(pick)).filter("_n = 1").drop("_n")


def transport_vs_power(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(F.col(TOTAL).isNotNull())
    per = b.groupBy("region_name").agg(
        F.sum(F.col(TOTAL) * 1_000_000.0).alias("_denominator"),
        F.sum("transportation_emission_tonnes").alias("_transport"),
        F.sum("power_emission_tonnes").alias("_power"),
    )
    t = F.try_divide(F.col("_transport"), F.col("_denominator"))
    p = F.try_divide(F.col("_power"), F.col("_denominator"))
    return per.select(
        "region_name", t.alias("transportation_share"), p.alias("power_share"),
    ).withColumn(
        "larger",
        F.when(F.col("transportation_share") > F.col("power_share"), "transportation")
        .when(F.col("transportation_share") < F.col("power_share"), "power")
        .when(F.col("transportation_share") == F.col("power_share"), "tie"),
    )


def agriculture_share_by_income(mart: DataFrame, cut: float = 0.25) -> DataFrame:
    b = matched_countries(mart).withColumn(
        "_share", tonnes_share("agriculture_emission_tonnes", TOTAL)
    )
    per = b.groupBy("income_level").agg(
        F.count("_share").alias("n_shares"),
        F.avg("_share").alias("mean_share"),
        F.count_if(F.col("_share") > cut).alias("_above"),
    ).filter(F.col("n_shares") > 0)
    return per.select(
        "income_level", "n_shares", "mean_share",
        (F.col("_above") / F.col("n_shares")).alias("frac_above"),
    )


def carbon_intensity_rank(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(F.col(TOTAL).isNotNull() & (F.col("gdp_usd") > 0))
    intensity = F.col(TOTAL) * 1_000_000.0 / F.col("gdp_usd")
    rows = b.select("country_name", "emission_year", intensity.alias("intensity"))
    w = Window.partitionBy("emission_year").orderBy(F.col("intensity").desc())
    return rows.withColumn("intensity_rank", F.rank().over(w))


def low_footprint_high_population(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart)
    cuts = b.groupBy("emission_year").agg(
        F.percentile("co2_per_capita", 0.5).alias("median_per_capita"),
        F.percentile("population", 0.75).alias("population_q3"),
    )
    rows = b.join(cuts, "emission_year")
    return rows.filter(
        (F.col("co2_per_capita") < F.col("median_per_capita"))
        & (F.col("population") > F.col("population_q3"))
    ).select("country_name", "emission_year", "co2_per_capita", "population",
             "median_per_capita", "population_q3")


def owners_vs_renewables(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart)
    both = F.col("power_owner_count").isNotNull() & F.col("renewable_pct").isNotNull()
    return b.agg(
        F.count_if(both).alias("n"),
        safe_corr(F.col("power_owner_count").cast("double"), "renewable_pct").alias("correlation"),
    )


def sector_mix(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart)
    long = b.select(
        "country_name", "emission_year", TOTAL,
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("sector"), F.col(f"{s}_emission_tonnes").alias("emission_tonnes"))
            for s in SECTORS
        ])).alias("s"),
    ).select("country_name", "emission_year", TOTAL, "s.sector", "s.emission_tonnes")
    return long.filter(F.col("emission_tonnes").isNotNull()).select(
        "country_name", "emission_year", "sector", "emission_tonnes",
        tonnes_share("emission_tonnes", TOTAL).alias("share"),
    )


def dominant_sector(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart)
    alphabetical = sorted(SECTORS)
    tonnes = {s: F.col(f"{s}_emission_tonnes") for s in alphabetical}
    top = F.greatest(*tonnes.values())
    name = F.coalesce(*[F.when(tonnes[s] == F.col("_top"), F.lit(s)) for s in alphabetical])
    rows = b.withColumn("_top", top).filter(F.col("_top").isNotNull())
    return rows.select(
        "country_name", "emission_year", "income_level", "region_name",
        name.alias("dominant_sector"),
        F.col("_top").alias("dominant_tonnes"),
        tonnes_share("_top", TOTAL).alias("dominant_share"),
    )


def waste_per_facility(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(
        (F.col("waste_facility_count") > 0) & F.col("waste_emission_tonnes").isNotNull()
    )
    return b.select(
        "country_name", "emission_year", "waste_facility_count", "waste_emission_tonnes",
        (F.col("waste_emission_tonnes") / F.col("waste_facility_count")).alias("tonnes_per_facility"),
        safe_corr(F.col("waste_facility_count").cast("double"), "waste_emission_tonnes",
                  _all_rows()).alias("correlation"),
    )


def gdp_emissions_correlation(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(F.col("gdp_usd").isNotNull() & F.col(TOTAL).isNotNull())
    return b.groupBy("emission_year").agg(
        F.count(F.lit(1)).alias("n"),
        safe_corr("gdp_usd", TOTAL).alias("correlation"),
    )


def renewables_significance(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(
        F.col("renewable_pct").isNotNull() & F.col("co2_per_capita").isNotNull()
    )
    per = b.groupBy("emission_year").agg(
        F.count(F.lit(1)).alias("n"),
        safe_corr("renewable_pct", "co2_per_capita").alias("r"),
    )
    t = F.when(
        F.col("r").isNotNull() & (F.col("n") >= 3) & (F.abs("r") != 1),
        F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))),
    )
    return per.withColumn("t", t)


def peer_zscores(mart: DataFrame) -> DataFrame:
    b = matched_countries(mart).filter(F.col("co2_per_capita").isNotNull())
    peers = Window.partitionBy("income_level", "emission_year")
    rows = b.select(
        "country_name", "emission_year", "income_level", "co2_per_capita",
        F.avg("co2_per_capita").over(peers).alias("peer_mean"),
        F.stddev_samp("co2_per_capita").over(peers).alias("peer_sd"),
    )
    return rows.withColumn(
        "z", F.try_divide(F.col("co2_per_capita") - F.col("peer_mean"), F.col("peer_sd"))
    )


def compare_countries(mart: DataFrame, a: str, b: str | None) -> DataFrame:
    """Totals of countries a and b side by side, one row per year either has."""
    rows = mart.filter(F.col("country_name").isin([x for x in (a, b) if x is not None])
                       & F.col(TOTAL).isNotNull())
    per = rows.groupBy("emission_year").agg(
        F.max(F.when(F.col("country_name") == a, F.col(TOTAL))).alias("total_a"),
        F.max(F.when(F.col("country_name") == F.lit(b), F.col(TOTAL))).alias("total_b"),
    )
    return per.select(
        "emission_year",
        F.lit(a).cast("string").alias("country_a"), "total_a",
        F.lit(b).cast("string").alias("country_b"), "total_b",
        (F.col("total_a") - F.col("total_b")).alias("difference"),
    )


def compare_top_two(mart: DataFrame) -> DataFrame:
    """The two largest emitters of ``top_emitters`` side by side, one row per year either has.

    ``mart`` is read twice and should be a stored table.
    """
    top = top_emitters(mart, 2).select("country_name", "position")
    rows = mart.filter(F.col(TOTAL).isNotNull()).join(F.broadcast(top), "country_name")

    def of(position: int, value: str):
        return F.max(F.when(F.col("position") == position, F.col(value)))

    named = rows.withColumns({"country_a": of(1, "country_name").over(_all_rows()),
                              "country_b": of(2, "country_name").over(_all_rows())})
    totals = named.groupBy("emission_year", "country_a", "country_b").agg(
        of(1, TOTAL).alias("total_a"), of(2, TOTAL).alias("total_b"))
    return totals.select("emission_year", "country_a", "total_a", "country_b", "total_b",
                         (F.col("total_a") - F.col("total_b")).alias("difference"))


def sector_reconciliation(mart: DataFrame, tolerance: float = 0.2) -> DataFrame:
    b = matched_countries(mart).filter(F.col(TOTAL).isNotNull())
    cols = [F.col(f"{s}_emission_tonnes") for s in SECTORS]
    missing = sum((F.when(c.isNull(), 1).otherwise(0) for c in cols), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    any_present = F.greatest(*cols).isNotNull()
    rows = b.select(
        "country_name", "emission_year", TOTAL,
        F.when(any_present, total / 1_000_000.0).alias("sector_sum_mt"),
        missing.cast("int").alias("missing_sectors"),
    )
    rows = rows.withColumn("ratio", F.try_divide(F.col("sector_sum_mt"), F.col(TOTAL)))
    return rows.withColumn(
        "status",
        F.when(F.abs(F.col("ratio") - 1) > tolerance, "outside")
        .when(F.col("ratio").isNotNull(), "within"),
    )


def yearly_change_anomalies(mart: DataFrame, p: float = 0.05) -> DataFrame:
    changes = _yearly_changes(mart, "co2_per_capita")
    with_cuts = changes.select(
        "country_name", "emission_year", "change",
        F.percentile("change", p).over(_all_rows()).alias("low_cut"),
        F.percentile("change", 1 - p).over(_all_rows()).alias("high_cut"),
    )
    direction = (
        F.when(F.col("change") < F.col("low_cut"), "low")
        .when(F.col("change") > F.col("high_cut"), "high")
    )
    return with_cuts.withColumn("direction", direction).filter(
        F.col("direction").isNotNull()
    ).select("country_name", "emission_year", "change", "direction", "low_cut", "high_cut")


def emissions_forecast(mart: DataFrame, horizon: int = 5) -> DataFrame:
    b = matched_countries(mart).filter(F.col(TOTAL).isNotNull())
    fit = b.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("_n"),
        ols_slope(TOTAL, "emission_year").alias("slope"),
        ols_intercept(TOTAL, "emission_year").alias("_intercept"),
        F.max("emission_year").alias("_last"),
    ).filter(F.col("_n") >= 2)
    years = F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon))
    out = fit.select("country_name", "slope", "_intercept", years.alias("forecast_year"))
    return out.select(
        "country_name", F.col("forecast_year").cast("int").alias("forecast_year"),
        (F.col("_intercept") + F.col("slope") * F.col("forecast_year")).alias("forecast_mtco2"),
        "slope",
    )


def dashboard_feeds(mart: DataFrame) -> DataFrame:
    base = mart.filter(
        F.col("income_level").isNotNull() & ~F.col("income_level").isin("", "Aggregates")
    )
    both = F.col(TOTAL).isNotNull() & F.col("population").isNotNull()
    per = base.groupBy("income_level", "emission_year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum(TOTAL).alias(TOTAL),
        F.sum(F.when(both, F.col("population"))).alias("population"),
        F.sum(F.when(both, F.col(TOTAL) * 1_000_000.0)).alias("_tonnes"),
    )
    return per.select(
        "income_level", "emission_year", "countries", TOTAL, "population",
        F.try_divide(F.col("_tonnes"), F.col("population")).alias("t_per_capita"),
    )


def validate_against_observations(mart: DataFrame, readings: DataFrame) -> DataFrame:
    """Per (metric, year): correlation of observed yearly means with national totals."""
    from emberline.operators.dedupe import first_arrivals

    obs = first_arrivals(readings).filter(F.col("value").isNotNull() & (F.col("value") >= 0))
    means = obs.groupBy(
        F.col("station_iso3").alias("iso3"), "metric", F.year("ts").alias("emission_year")
    ).agg(F.avg("value").alias("obs_mean"))
    rows = mart.filter(
        F.col(TOTAL).isNotNull() & ~F.coalesce(F.col("region_name"), F.lit("")).isin("Aggregates")
    ).join(means, ["iso3", "emission_year"])
    return rows.groupBy("metric", F.col("emission_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        safe_corr("obs_mean", TOTAL).alias("correlation"),
    )
