"""Row filters.  Each is a plain predicate, so Catalyst pushes it into the scan
(``PushedFilters``) when the column comes straight from Parquet."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.dates import as_date, as_timestamp

COMPARISONS = {
    "=": operator.eq,
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "!=": operator.ne,
    "<>": operator.ne,
}


def compare(col: str | Column, op: str, value) -> Column:
    if op not in COMPARISONS:
        raise ValueError(f"unsupported comparison {op!r}")
    c = F.col(col) if isinstance(col, str) else col
    return COMPARISONS[op](c, F.lit(value))


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Rows where ``col op value`` is true; a null comparison never matches."""
    return df.filter(compare(col, op, value))


def filter_like(df: DataFrame, col: str, pattern: str, negate: bool = False) -> DataFrame:
    """SQL LIKE match (case-sensitive); ``negate`` keeps the non-matching rows. Null never appears."""
    cond = F.col(col).like(pattern)
    return df.filter(~cond if negate else cond)


def filter_in(df: DataFrame, col: str, values: Iterable | DataFrame) -> DataFrame:
    """Rows whose ``col`` equals one of ``values``.

    A Python list becomes an ``IN`` predicate pushed to the scan; a one-column
    DataFrame of values becomes a left-semi join, which scales to any list size.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias("__value")).distinct()
        return df.join(keys, F.col(col) == F.col("__value"), "left_semi")
    return df.filter(F.col(col).isin(list(values)))


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (only those present in ``df``)."""
    present = [c for c in cols if c in df.columns]
    return df.dropna(subset=present) if present else df


def filter_date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col <= end``; a missing bound does not limit.

    Dates compare as dates; datetimes compare as instants.
    """
    lit = as_timestamp if isinstance(start or end, dt.datetime) else as_date
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= lit(end))
    return df.filter(cond)


def filter_time_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col <= end`` on a timestamp; a date bound means its midnight UTC."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= as_timestamp(start))
    if end is not None:
        cond = cond & (F.col(col) <= as_timestamp(end))
    return df.filter(cond)


def filter_recent(df: DataFrame, col: str, as_of, days: int = 30) -> DataFrame:
    """Rows with ``col >= as_of - days``; no upper bound, so later dates stay."""
    return df.filter(F.col(col) >= F.date_sub(as_date(as_of), days))
