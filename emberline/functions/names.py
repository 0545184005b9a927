"""Country-name normalisation for fuzzy matching."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalize_name_text(x: str | None) -> str | None:
    """Trim, lower-case, drop accents, '&' to 'and', collapse white space."""
    if x is None:
        return None
    s = x.strip().lower()
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    s = s.replace("&", "and")
    return _SPACES.sub(" ", s)


@F.pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalized_name(c: str | Column) -> Column:
    """Matching key of a country name (Arrow-batched; applied to distinct names)."""
    return _normalize_names(F.col(c) if isinstance(c, str) else c)
