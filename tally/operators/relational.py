"""Distinct rows, bag union, top-n and previews."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct projection onto ``cols``, or whole-row deduplication when ``cols`` is None.

    Runs as a partial aggregate before the shuffle, so repeated rows collapse
    inside each task first.
    """
    return df.dropDuplicates() if cols is None else df.select(*cols).distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates and nulls are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def top_n(df: DataFrame, n: int, order: Iterable[Column]) -> DataFrame:
    """The first ``n`` rows under ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``n`` and only those rows reach the final merge.
    """
    return df.orderBy(*order).limit(n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows for a quick look (a row appears at most as often as in the table)."""
    return df.limit(n)
