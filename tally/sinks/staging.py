"""Intermediate tables in the folder that all executors share.

Writing a table cuts its lineage: a lost executor costs only the tasks it was running,
every later use sees the same rows, and joins are chosen by the table's true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, "staging", name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
