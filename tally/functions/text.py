"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TRAILING_SPACE = r"\s+$"


def rstrip_ws(col: Column | str) -> Column:
    """Remove trailing white space (spaces, tabs, line ends); leading space and case are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, TRAILING_SPACE, "")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def rstrip_all(df: DataFrame) -> DataFrame:
    """Remove trailing white space from every text column of ``df``."""
    cols = string_columns(df)
    return df.withColumns({c: rstrip_ws(c) for c in cols}) if cols else df


def truncate_strings(df: DataFrame, cols: Iterable[str], n: int = 255) -> DataFrame:
    """Keep the first ``n`` characters (not bytes) of the named text columns that exist in ``df``."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.substring(F.col(c), 1, n) for c in present}) if present else df


def parse_flag(col: Column | str) -> Column:
    """True exactly when the upper-cased text equals TRUE; null and anything else give false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c).eqNullSafe(F.lit("TRUE"))


def parse_flags(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_flag(c) for c in cols})
