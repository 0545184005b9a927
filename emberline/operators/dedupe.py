"""Latest-version selection for inventory and facility rows.

Both inventories receive corrections: the same key again with a newer
``modified_date``. The current row per key is chosen with one hash-shuffled
aggregation, ``max`` over a struct that starts with the ordering fields and
carries the remaining columns as tie-breakers. The aggregation combines
map-side, so a hot key is reduced before the shuffle, and the result is
deterministic because the full row takes part in the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import nan_to_null

COUNTRY_KEY = ["iso3_country", "sector", "subsector", "gas", "start_time"]
FACILITY_KEY = ["source_id", "gas", "start_time"]


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by the other columns.

    NULL sorts lowest inside the comparison. Column order of the input is kept.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    best = rows.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    )
    return best.select(
        *[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in rows.columns]
    )


def dedupe_country_emissions(country_emissions: DataFrame) -> DataFrame:
    """Current inventory rows: one per (country, sector, subsector, gas, start).

    NaN quantities become NULL and rows without a country are dropped. The
    survivor has the greatest ``modified_date``, then the greatest quantity
    (NULL lowest); fully identical rows collapse.
    """
    rows = country_emissions.withColumn(
        "emissions_quantity", nan_to_null("emissions_quantity")
    ).filter(F.col("iso3_country").isNotNull())
    return latest_per_key(rows, COUNTRY_KEY, ["modified_date", "emissions_quantity"])


def current_facility_rows(source_emissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current facility rows: one per (source_id, gas, start_time).

    The row with the greatest ``modified_date`` wins; rows equal in key and
    date are copies and collapse. NaN quantities are stored as NULL. Applying
    the same rows again gives the same result, so this is also the merge rule
    of the persistent facility table. ``columns`` limits what is read and
    returned beside the key and the date.
    """
    rows = source_emissions
    if columns is not None:
        rows = rows.select(*dict.fromkeys([*FACILITY_KEY, "modified_date", *columns]))
    if "emissions_quantity" in rows.columns:
        rows = rows.withColumn("emissions_quantity", nan_to_null("emissions_quantity"))
    return latest_per_key(rows, FACILITY_KEY, ["modified_date"])


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: its earliest arrival by ``ingested_at``."""
    rest = [c for c in readings.columns if c not in ("reading_id", "ingested_at")]
    first = readings.groupBy("reading_id").agg(
        F.min(F.struct("ingested_at", *rest)).alias("_first")
    )
    return first.select(
        *[F.col(c) if c == "reading_id" else F.col(f"_first.{c}").alias(c) for c in readings.columns]
    )
