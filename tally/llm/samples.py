"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import text_function

_SCALE = 1 << 40


def sample_by_hash(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, chosen by a hash of ``key``.

    All rows stay where there are no more than asked for.  Which rows are chosen
    depends on their keys alone, not on files or partitions.
    """
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(_SCALE)) < int(_SCALE * rows / total))


def sample_each(df: DataFrame, key: str, group: str, rows: int, totals: dict[str, int]) -> DataFrame:
    """About ``rows`` rows of each group, chosen as by ``sample_by_hash``; ``totals`` are the groups' sizes."""
    limits = F.create_map(*(F.lit(v) for g, n in totals.items() for v in (g, min(_SCALE, int(_SCALE * rows / n)))))
    return df.where(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(_SCALE)) < limits[F.col(group)])


def fit_in_task(sample: DataFrame, key: str, fit: Callable[[pa.StructArray], dict]) -> dict | None:
    """The model that ``fit`` makes of a bounded sample, ordered by ``key``; None without rows.

    One task holds the sample and fits, so Spark's driver only ever holds the model, and a
    lost executor costs one more attempt.
    """
    rows = F.sort_array(F.collect_list(F.struct(key, *(c for c in sample.columns if c != key))))

    def start():
        return lambda batch: pa.array([pickle.dumps(fit(r.values)) if len(r.values) else None for r in batch], pa.binary())

    (model,) = sample.agg(rows.alias("rows")).select(text_function(start, "binary")("rows")).first()
    return None if model is None else pickle.loads(model)
