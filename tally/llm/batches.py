"""Running per-text Python code over Arrow batches, in bounded memory.

A text column function built here gets the column's Arrow batches and returns
one value per row, so the other columns of the table never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Rows per Arrow batch: a batch of this many texts of 100 KB stays under 60 MB.
ROWS_PER_BATCH = 512


def small_batches(spark: SparkSession) -> SparkSession:
    """Send texts to Python a few hundred rows at a time, as single texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def text_function(start: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function from ``start``, which runs once per task and returns the batch function.

    It is marked as not deterministic, only so that Spark computes it once where
    several later expressions read its result.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield work(batch)

    return F.arrow_udf(run, returns).asNondeterministic()


def utf8(batch: pa.Array) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null is empty."""
    return [b or b"" for b in batch.cast(pa.binary()).to_pylist()]
