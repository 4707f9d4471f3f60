"""Rows that a stream carries from one micro-batch to the next, kept in a warehouse table.

The table is cut into buckets by key, and a micro-batch rewrites only those that it touches.
Each bucket has two folders.  A batch reads the newest version that an earlier batch wrote and
puts its own in the other folder, so a batch that runs again after a failure finds the same
rows as the first time, and replaces what it may have left behind.

Unlike Spark's own keyed state, the rows are an ordinary table: they are joined and aggregated
like any other, no matter how many of a batch's messages belong to one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.sinks.staging import saved
from tally.sinks.warehouse import Warehouse


class StreamState:
    """The state of one stream; table and checkpoint belong together, and start and end together.

    ``key`` are the columns that decide a row's bucket; several rows may share a key.
    """

    def __init__(self, warehouse: Warehouse, table: str, schema: str, key: Sequence[str], buckets: int = 16) -> None:
        self.warehouse, self.table, self.key, self.buckets = warehouse, table, list(key), buckets
        self.schema = StructType.fromDDL(schema)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(self.buckets)).cast("int")

    def _newest(self, batch_id: int | None) -> dict[int, int]:
        """The folder of each bucket that holds its newest version from before a batch."""
        if not self.warehouse.exists(self.table):
            return {}
        versions = self.warehouse.table(self.table)
        if batch_id is not None:
            versions = versions.where(F.col("version") < batch_id)
        found = versions.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
        return {r.bucket: r.folder for r in found.collect()}

    def read(self, batch_id: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows as the last batch left them, or as a given batch found them; all buckets or some."""
        newest = {b: f for b, f in self._newest(batch_id).items() if buckets is None or b in buckets}
        if not newest:
            return self.warehouse.spark.createDataFrame([], self.schema)
        folders = {f: [b for b in newest if newest[b] == f] for f in (0, 1)}
        current = " OR ".join(f"(folder = {f} AND bucket IN ({', '.join(map(str, b))}))" for f, b in folders.items() if b)
        return self.warehouse.table(self.table).where(current).select(*self.schema.names)

    def touched(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """The rows, as the batch found them, of all buckets that hold a key of ``changes``."""
        buckets = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        return self.read(batch_id, buckets)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` belong to; each has to be there in full."""
        newest = self._newest(batch_id)
        other = F.lit(0)
        for bucket, folder in newest.items():
            other = F.when(F.col("bucket") == bucket, 1 - folder).otherwise(other)
        rows = saved(rows.select(*self.schema.names), "stream_state").withColumn("bucket", self._bucket())
        rows = rows.withColumn("folder", other).withColumn("version", F.lit(batch_id).cast("long"))
        self.warehouse.replace_partitions(
            rows.select(*self.schema.names, "version", "bucket", "folder"), self.table, ["bucket", "folder"], self.key
        )
