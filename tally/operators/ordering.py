"""Global order without ordering everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sinks.staging import saved

#: Fewer rows than this, a few MB, are not worth a task of their own.
ROWS_PER_RANGE = 10_000


def _most_ranges(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranges_for(df: DataFrame) -> int:
    """The number of ranges into which to cut as many rows as ``df`` has: fewer than usual where they are few."""
    return min(_most_ranges(df), df.count() // ROWS_PER_RANGE + 1)


def range_buckets(df: DataFrame, order: Sequence[str | Column], name: str = "bucket", buckets: int | None = None) -> DataFrame:
    """Cut the rows into balanced ranges of ``order``, numbered in that order in column ``name``.

    Spark samples the bounds of the ranges anew each time it plans them, so the
    tagged rows are written once and every use reads the same buckets.
    """
    n = buckets or _most_ranges(df)
    return saved(df.repartitionByRange(n, *order).withColumn(name, F.spark_partition_id()), "ranges")


def global_row_number(
    df: DataFrame, order: Sequence[str], name: str = "row_number", buckets: int | None = None, ranges: str | None = None
) -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` (which must be unique per row).

    Rows that are in balanced ranges of ``order`` already name the column with their range in ``ranges``.

    Each range bucket's row count comes from an aggregate, counts of earlier
    buckets are summed over the (few) bucket rows, and only one bucket's rows are
    numbered inside a task.
    """
    d = df.withColumnRenamed(ranges, "__bucket") if ranges else range_buckets(df, order, "__bucket", buckets)
    counts = d.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__bucket").orderBy(*order)
    return (
        d.join(before, "__bucket")
        .withColumn(name, (F.col("__before") + F.row_number().over(within)).cast("long"))
        .drop("__bucket", "__before")
    )
