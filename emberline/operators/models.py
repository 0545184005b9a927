"""Statistical models over the country-year mart.

* ``emissions_regression`` - ordinary least squares from one distributed
  aggregation of sample covariances (a 4 x 4 system), solved on the driver.
* ``climate_profiles`` - MLlib k-means on standardised country features.
* ``weather_adjusted_emissions`` - per-country simple regression of totals
  on annual mean temperature.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import ols_intercept, ols_slope, tonnes_share
from emberline.operators.marts import SECTORS, matched_countries

TOTAL = "total_emissions_mtco2"
PREDICTORS = ["population", "gdp_usd", "renewable_pct"]


def emissions_regression(mart: DataFrame, predictors: list[str] = PREDICTORS,
                         target: str = TOTAL) -> DataFrame:
    """OLS with intercept of the national total on the predictors.

    One aggregation computes the means and all pairwise sample covariances
    (Spark's covariance aggregates merge partial moments stably); the small
    normal-equation system is then solved exactly. No rows when n <= 4 or the
    predictors are collinear.
    """
    spark = mart.sparkSession
    rows = matched_countries(mart).select(target, *predictors).dropna()
    names = [target] + predictors
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}__{b}"))
    stats = rows.agg(*aggs).first()
    schema = "term string, coefficient double, standardized double, r2 double, n bigint"
    n = stats["n"]
    if n is None or n <= len(predictors) + 1:
        return spark.createDataFrame([], schema)
    k = len(predictors)

    def cov(a, b):
        key = f"c_{a}__{b}" if f"c_{a}__{b}" in stats.asDict() else f"c_{b}__{a}"
        return stats[key]

    sxx = np.array([[cov(a, b) for b in predictors] for a in predictors], dtype=float)
    sxy = np.array([cov(a, target) for a in predictors], dtype=float)
    syy = cov(target, target)
    sd = np.sqrt(np.diag(sxx))
    if not np.all(np.isfinite(sxx)) or np.any(sd == 0) or syy is None or syy <= 0:
        return spark.createDataFrame([], schema)
    corr = sxx / np.outer(sd, sd)
    if np.linalg.matrix_rank(corr, tol=1e-10) < k:
        return spark.createDataFrame([], schema)
    beta = np.linalg.solve(sxx, sxy)
    means = np.array([stats[f"m_{c}"] for c in predictors], dtype=float)
    intercept = stats[f"m_{target}"] - float(beta @ means)
    r2 = float(beta @ sxy / syy)
    sd_y = float(np.sqrt(syy))
    out = [("intercept", float(intercept), None, r2, int(n))]
    out += [(p, float(b), float(b * s / sd_y), r2, int(n)) for p, b, s in zip(predictors, beta, sd)]
    return spark.createDataFrame(out, schema)


def profile_features(mart: DataFrame) -> DataFrame:
    """Latest qualifying row per country with its eight clustering features."""
    b = matched_countries(mart).filter(
        F.col("co2_per_capita").isNotNull() & F.col("renewable_pct").isNotNull()
        & F.col("gdp_usd").isNotNull() & (F.col(TOTAL) > 0)
    )
    latest = b.groupBy("country_name").agg(
        F.max_by(F.struct(*[c for c in b.columns if c != "country_name"]), "emission_year").alias("r")
    ).select("country_name", "r.*")
    shares = [
        F.coalesce(tonnes_share(f"{s}_emission_tonnes", TOTAL), F.lit(0.0)).alias(f"{s}_share")
        for s in SECTORS
    ]
    return latest.select(
        "country_name", "emission_year", "income_level",
        "co2_per_capita", "renewable_pct", "gdp_usd", *shares,
    )


FEATURES = ["co2_per_capita", "renewable_pct", "gdp_usd"] + [f"{s}_share" for s in SECTORS]


def climate_profiles(mart: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """k-means clusters of standardised country profiles.

    Features are standardised to mean 0 and sample sd 1 (MLlib's scaler maps
    a constant feature to 0). k-means runs with zero tolerance so the result
    is a fixed point of Lloyd's iteration; if a cluster comes out empty the
    fit is repeated with the next seed.
    """
    rows = profile_features(mart)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(rows)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    scaled = scaled.persist()
    n = scaled.count()
    k_eff = min(k, scaled.select("features").distinct().count()) if n else k
    result = None
    for attempt in count():
        model = KMeans(k=max(k_eff, 1), seed=seed + attempt, maxIter=max_iter, tol=0.0,
                       featuresCol="features", predictionCol="cluster").fit(scaled)
        result = model.transform(scaled)
        sizes = result.groupBy("cluster").count().collect()
        if not n or len(sizes) == k_eff:
            break
    return result.select("country_name", "emission_year", "income_level",
                         F.col("cluster").cast("int").alias("cluster"))


def weather_adjusted_emissions(mart: DataFrame, temperature: DataFrame,
                               min_years: int = 3) -> DataFrame:
    """Per-country least squares of totals on annual mean temperature, with residuals.

    Descriptive only: the fit says how totals co-vary with temperature.
    """
    rows = mart.filter(
        F.col(TOTAL).isNotNull() & ~F.coalesce(F.col("region_name"), F.lit("")).isin("Aggregates")
    ).join(temperature, ["iso3", "emission_year"])
    per = Window.partitionBy("country_name")
    fit = rows.select(
        "country_name", "emission_year", "temperature_k", TOTAL,
        F.count(F.lit(1)).over(per).alias("_n"),
        F.var_pop("temperature_k").over(per).alias("_var"),
        ols_slope(TOTAL, "temperature_k", per).alias("slope"),
        ols_intercept(TOTAL, "temperature_k", per).alias("_intercept"),
    ).filter((F.col("_n") >= min_years) & (F.col("_var") > 0))
    fitted = F.col("_intercept") + F.col("slope") * F.col("temperature_k")
    return fit.select(
        "country_name", "emission_year", "temperature_k", TOTAL, "slope",
        fitted.alias("fitted"), (F.col(TOTAL) - fitted).alias("residual"),
    )
