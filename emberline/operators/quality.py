"""Data tests and quality reports.

Each check is one aggregation pass over its table: counts of violations are
``count_if`` expressions evaluated together, so a table is scanned once no
matter how many columns are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from emberline.functions.columns import is_missing_number, nan_to_null

VALID_GASES = ["co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr"]


def check_unique(rows: DataFrame, key: list[str]) -> DataFrame:
    """Key values without a NULL part that occur more than once, with their count."""
    complete = rows
    for k in key:
        complete = complete.filter(F.col(k).isNotNull())
    return complete.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_not_null(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per required column: rows where it is NULL (or NaN for a float)."""
    types = dict((f.name, f.dataType) for f in rows.schema.fields)

    def missing(c: str):
        if isinstance(types[c], (DoubleType, FloatType)):
            return is_missing_number(c)
        return F.col(c).isNull()

    counts = rows.agg(*[F.count_if(missing(c)).alias(c) for c in columns])
    return counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns
        ])).alias("v")
    ).select("v.column_name", "v.violations")


def measure_profile(rows: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Row count, NULL-or-NaN count and negative count of each measure column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count_if(is_missing_number(c)).alias(f"{c}__null"),
            F.count_if(nan_to_null(c) < 0).alias(f"{c}__neg"),
        ]
    one = rows.agg(*aggs)
    return one.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("_rows").alias("n_rows"), F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__neg").alias("negative_count"),
            )
            for c in columns
        ])).alias("p")
    ).select("p.*")


def quality_report(profiles: list[DataFrame], max_null_rate: float = 0.05) -> DataFrame:
    """Null rates and negative counts against a threshold, one row per checked column."""
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    rate = F.try_divide(F.col("null_count"), F.col("n_rows"))
    return out.withColumn("null_rate", rate).withColumn(
        "passed", (F.col("null_rate") <= max_null_rate) & (F.col("negative_count") == 0)
    )


def schema_rule_reason(rows: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason``: the first failed rule of each facility row."""
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(F.col("iso3_country").isNull(), "null_country")
        .when(~(F.col("iso3_country").rlike("^[A-Z]{3}$") & (F.length("iso3_country") == 3)),
              "bad_country")
        .when(~F.col("gas").isin(VALID_GASES) | F.col("gas").isNull(), "bad_gas")
        .when(~(F.col("end_time") > F.col("start_time")) | F.col("end_time").isNull()
              | F.col("start_time").isNull(), "bad_period")
        .when(is_missing_number("emissions_quantity"), "missing_quantity")
        .when(F.col("emissions_quantity") < 0, "negative_quantity")
        .when(is_missing_number("lat") | is_missing_number("lon") | (lat < -90) | (lat > 90)
              | (lon < -180) | (lon > 180), "bad_location")
    )
    return rows.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "conforming").otherwise("rejected")
    )


def compare_copies(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct row of either side with its copies: ``landed``, ``stored``, ``missing`` and ``surplus``.

    One shuffle answers both directions of a multiset difference. NULL equals NULL.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = landed.withColumns({"landed": one, "stored": none}).unionByName(
        stored.withColumns({"landed": none, "stored": one}))
    counts = both.groupBy(*landed.columns).agg(F.sum("landed").alias("landed"), F.sum("stored").alias("stored"))
    return counts.withColumns({"missing": F.greatest(F.col("landed") - F.col("stored"), none),
                               "surplus": F.greatest(F.col("stored") - F.col("landed"), none)})


def each_copy(counts: DataFrame, count: str) -> DataFrame:
    """The compared rows, each as often as its ``count`` says."""
    rows = counts.drop("landed", "stored", "missing", "surplus").columns
    return counts.where(F.col(count) > 0).select(*rows, F.explode(F.sequence(F.lit(1), count)).alias("copy")).drop("copy")
