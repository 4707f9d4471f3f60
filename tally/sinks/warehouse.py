"""Warehouse tables and views in the session catalog.

A ``Warehouse`` is one catalog database whose files live under a given
location (by default inside the cluster's shared checkpoint folder).  Tables
are Parquet; writes replace or append whole tables, or replace only the
partitions present in the new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tally.session import work_path


@dataclass
class Warehouse:
    spark: SparkSession
    database: str
    location: str

    @classmethod
    def default(cls, spark: SparkSession, database: str) -> "Warehouse":
        """A database under the shared folder, in a location of this Spark application.

        Each application writes its own folders, so replacing a table only
        ever replaces files this application wrote; pass an explicit
        location to keep a warehouse across applications.  Where a lasting
        metastore has a database of this name elsewhere, the new one also
        bears the application's id.
        """
        app = spark.sparkContext.applicationId
        location = work_path(spark, "warehouse", app, database)
        if spark.catalog.databaseExists(database):
            if not spark.catalog.getDatabase(database).locationUri.endswith(f"/{app}/{database}"):
                database = f"{database}_{app}".replace("-", "_").lower()
        wh = cls(spark, database, location)
        wh.ensure()
        return wh

    def ensure(self) -> "Warehouse":
        """Create the database when absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        return self

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] | None = None,
        sort_within: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as ``table`` (created when absent) and return the table as stored.

        ``partition_by`` lays the table out in one folder per value.  Rows are
        range-partitioned on the folder columns followed by ``sort_within``,
        so each task writes a contiguous run of folders (few files) and a
        folder holding a third of all rows is still split across tasks; each
        task sorts its rows so Parquet row-group statistics can skip data on
        the ``sort_within`` columns.
        """
        self.ensure()
        df = clustered(df, partition_by or [], sort_within or [])
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.database}.{table}")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.table(table)

    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: Sequence[str], sort_within: Sequence[str] = ()
    ) -> DataFrame:
        """Replace only the partitions that ``df`` holds rows for; other partitions stay.

        Creates the table on first use.  Uses dynamic partition overwrite, set
        on the session of ``df`` itself (a stream's micro-batch runs in its own
        session), so a rerun with the same rows leaves the same table.
        """
        self.ensure()
        if not self.exists(table):
            return self.write(df, table, mode="overwrite", partition_by=partition_by, sort_within=sort_within)
        cols = self.table(table).columns
        conf = df.sparkSession.conf
        previous = conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            clustered(df, partition_by, sort_within).select(*cols).write.insertInto(
                f"{self.database}.{table}", overwrite=True
            )
        finally:
            conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.table(table)

    def clear_partitions(self, table: str, column: str, values: Sequence[str]) -> None:
        """Overwrite the partitions of these values with no rows."""
        fields = (f for f in self.table(table).schema if f.name != column)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        for value in values:
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION (`{column}` = '{value}') SELECT {nothing} WHERE false")

    def view(self, name: str, select_sql: str) -> DataFrame:
        """Define (or redefine) a catalog view from SQL over this warehouse's tables."""
        self.ensure()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {select_sql}")
        return self.table(name)


def clustered(df: DataFrame, partition_by: Sequence[str], sort_within: Sequence[str]) -> DataFrame:
    """Range-partition on the folder and clustering columns, then sort each task's rows by them."""
    keys = [*partition_by, *sort_within]
    if not keys:
        return df
    if partition_by:
        df = df.repartitionByRange(*keys)
    return df.sortWithinPartitions(*keys)


def materialize(df: DataFrame, name: str, kind: str = "view", warehouse: Warehouse | None = None) -> DataFrame:
    """Save a model so later models read it by name.

    ``view`` registers a session view (nothing is computed); ``table`` writes
    the rows into ``warehouse`` and returns the stored table.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if warehouse is None:
            raise ValueError("a table needs a warehouse")
        return warehouse.write(df, name)
    raise ValueError(f"unknown kind {kind!r}")
