"""The wide national CO2 sheet: one row per year, one column per country.

``national_totals_long`` turns the sheet into one row per (year, country)
with a value in megatonnes. The heading row is joined back by column position, so the whole reshaping
is one distributed plan: explode each row's cells, filter, join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import finite_decimal

NATIONAL_TOTALS_COLUMNS = "year int, country string, emissions_mtco2 double"


def national_totals_long(sheet: DataFrame, line_col: str = "line",
                         year_col: str = "c000", heading_line: int = 0) -> DataFrame:
    """Reshape a header-less wide sheet into (year, country, emissions_mtco2).

    The row whose ``line`` equals ``heading_line`` holds the column headings;
    every other column than ``line`` and the year column is one country.
    A row survives when both its year text and its value text are finite
    decimal numbers: missing tokens, words, footers, NaN and infinities drop
    out, zeros and negatives stay.
    """
    value_cols = [c for c in sheet.columns if c not in (line_col, year_col)]
    cells = sheet.select(
        line_col, year_col,
        F.posexplode(F.array(*[F.col(c) for c in value_cols])).alias("column_pos", "value_text"),
    )
    headings = cells.filter(F.col(line_col) == heading_line).select(
        "column_pos", F.col("value_text").alias("country")
    )
    values = (
        cells.filter(F.col(line_col) != heading_line)
        .select(
            "column_pos",
            finite_decimal(year_col).alias("year_value"),
            finite_decimal("value_text").alias("emissions_mtco2"),
        )
        .filter(F.col("year_value").isNotNull() & F.col("emissions_mtco2").isNotNull())
    )
    return values.join(headings, "column_pos").select(
        F.col("year_value").cast("int").alias("year"),
        "country",
        "emissions_mtco2",
    )


def stage_gcp_emissions(totals: DataFrame) -> DataFrame:
    """Staged national totals: rename, and keep rows with all three present."""
    return totals.filter(
        F.col("country").isNotNull() & F.col("year").isNotNull()
        & F.col("emissions_mtco2").isNotNull()
    ).select(
        F.col("year").alias("emission_year"),
        F.col("country").alias("country_name"),
        "emissions_mtco2",
    )
