"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))
