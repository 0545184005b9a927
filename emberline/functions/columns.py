"""Column expressions shared by the loaders, operators and questions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a finite decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text of a whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing_number(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def finite_decimal(text: str | Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL."""
    t = col_of(text)
    value = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value
    )


def year_of(ts: str | Column) -> Column:
    """Calendar year of a timestamp, as int."""
    return F.year(col_of(ts)).cast("int")


def newest_first(name: str) -> Column:
    """Microseconds from a timestamp to a far date, so that the latest one is the least."""
    return F.expr(f"timestampdiff(MICROSECOND, {name}, TIMESTAMP_NTZ '9999-12-31 00:00:00')")


def _over(agg: Column, window) -> Column:
    return agg.over(window) if window is not None else agg


def safe_corr(x: str | Column, y: str | Column, window=None) -> Column:
    """Pearson r from centred sums; NULL when either variance is zero or n < 2.

    Spark's ``corr`` raises on constant input under ANSI mode; the centred sums
    ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` only see rows where both sides
    are non-null, and ``try_divide`` turns a zero denominator into NULL.
    """
    x, y = col_of(x), col_of(y)
    sxy = _over(F.regr_sxy(y, x), window)
    sxx = _over(F.regr_sxx(y, x), window)
    syy = _over(F.regr_syy(y, x), window)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def ols_slope(y: str | Column, x: str | Column, window=None) -> Column:
    """Least-squares slope of y on x over rows where both are non-null."""
    x, y = col_of(x), col_of(y)
    return F.try_divide(_over(F.regr_sxy(y, x), window), _over(F.regr_sxx(y, x), window))


def ols_intercept(y: str | Column, x: str | Column, window=None) -> Column:
    x, y = col_of(x), col_of(y)
    return (_over(F.regr_avgy(y, x), window)
            - ols_slope(y, x, window) * _over(F.regr_avgx(y, x), window))


def tonnes_share(tonnes: str | Column, total_mt: str | Column) -> Column:
    """Sector tonnes over a national total given in megatonnes."""
    return F.try_divide(col_of(tonnes), col_of(total_mt) * F.lit(1_000_000.0))


def clean_text(c: str | Column) -> Column:
    """Each tab or newline becomes one space."""
    return F.translate(col_of(c), "\t\n", "  ")


def sanitize_header(c: str | Column) -> Column:
    """Trim, lower-case, and turn each space, '-' and '*' into '_'."""
    trimmed = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.translate(F.lower(trimmed), " -*", "___")
