"""SQL dump files: ``CREATE TABLE t (`` with one column per line, then one
``INSERT INTO t VALUES (...);`` per row.

A statement ends at a semicolon outside of quotes, and may span lines.  Spark reads a large
dump once, in blocks, as pieces that end at semicolons.  A piece with an odd number of quotes
begins or ends a text that holds semicolons; whether any other piece lies in such a text
depends on how many of these came before it in the file.  They are counted within each block
while it is read, and the counts added up across the blocks of the file.  Within a block, a
task goes through the pieces in the order of the file and only keeps counts, so its memory
does not grow with the block.  Values are read with the CSV parser using ``'`` as quote and
escape, so quoted commas, semicolons, line breaks and doubled quotes survive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.sinks.staging import saved

CREATE = r"(?is)^\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?[`\"]?([\w.]+)[`\"]?\s*\((.*)\)\s*$"
INSERT = r"(?is)^\s*INSERT\s+INTO\s+[`\"]?([\w.]+)[`\"]?(?:\s*\([^)]*\))?\s+VALUES\s*\((.*)\)\s*$"


def _before(counts: DataFrame, count: str, name: str) -> DataFrame:
    """Add each block's sum of ``count`` over the earlier blocks of its file."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum(count).over(earlier), F.lit(0)))


def _earlier(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """For rows in the order in which a task reads them: ``total`` of the block's values before each, and the ``last``."""
    block, total, last = None, 0, 0
    for blocks, values in batches:
        blocks, values = blocks.to_numpy(), values.to_numpy().astype(np.int64)
        if len(blocks):
            first = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            sums, previous = np.cumsum(values) - values, np.append(0, values[:-1])
            start = sums[first]
            previous[first] = 0
            if blocks[0] == block:
                start[0], previous[0] = -total, last
            sums -= np.repeat(start, np.diff(np.append(first, len(blocks))))
            block, total, last = blocks[-1], sums[-1] + values[-1], values[-1]
        else:
            sums = previous = values
        yield pa.StructArray.from_arrays([pa.array(sums), pa.array(previous)], ["total", "last"])


def _earlier_in_block(value: F.Column) -> F.Column:
    # Not deterministic, as it depends on the order of rows: Spark must not filter or move them first.
    earlier = F.arrow_udf(_earlier, "struct<total: bigint, last: bigint>").asNondeterministic()
    return earlier(F.xxhash64("file", "block"), value.cast("bigint"))


def _with_command(dump: DataFrame) -> DataFrame:
    """Add each statement's first word in capitals, by which a stored dump's other parts are skipped."""
    return dump.withColumn("command", F.upper(F.regexp_extract("value", r"^\s*(\w+)", 1)))


def statements(spark: SparkSession, path: str) -> DataFrame:
    """The statements of a dump, without their semicolons, in column ``value``, and their first word in ``command``.

    The text of a dump is read once and written to the shared folder, cut at its semicolons.
    """
    pieces = spark.read.option("lineSep", ";").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"),
        ((F.length("value") - F.length(F.replace("value", F.lit("'"), F.lit("")))) % 2).alias("odd"),
    )
    pieces = saved(_with_command(pieces.withColumn("so_far", _earlier_in_block(F.col("odd")).total)), "dump")
    counts = pieces.groupBy("file", "block").agg(F.sum("odd").alias("odd_inside"))
    blocks = saved(_before(counts, "odd_inside", "odd_before"), "dump_blocks")
    pieces = pieces.join(F.broadcast(blocks), ["file", "block"])
    before = F.col("odd_before") + F.col("so_far")
    whole = (F.col("odd") == 0) & (before % 2 == 0)
    # Only these blocks have cut statements; a dump without any is not read for them.
    cut = pieces.where("odd_inside > 0 OR odd_before % 2 = 1").where(~whole)
    # The pieces of a statement come after the same number of pairs of odd ones.
    cut = cut.groupBy("file", F.floor(before / 2)).agg(
        F.array_sort(F.collect_list(F.struct("block", "piece", "value"))).alias("pieces"), F.sum("odd").alias("odd")
    )
    # Where the file ends within a text, a last semicolon belongs to that text.
    last = F.when(F.col("odd") % 2 == 1, ";").otherwise("")
    joined = saved(_with_command(cut.select(F.concat(F.array_join("pieces.value", ";"), last).alias("value"))), "dump_joined")
    return pieces.where(whole).select("value", "command").union(joined).filter(~F.col("value").rlike(r"^\s*$"))


def spark_type(declared) -> F.Column:
    """Declared SQL type to our type: integer types → bigint, TIMESTAMP → timestamp, all else string."""
    t = F.upper(declared)
    return (
        F.when(t.rlike(r"^(BIG|SMALL|TINY)?INT(EGER)?\b|^SERIAL|^BIGSERIAL"), F.lit("bigint"))
        .when(t.startswith("TIMESTAMP"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def sql_dump_columns(dump: DataFrame) -> DataFrame:
    """Columns of each CREATE TABLE among ``statements``: table, position (1-based), column, declared type, our type."""
    creates = dump.filter((F.col("command") == "CREATE") & F.col("value").rlike(CREATE))
    lines = creates.select(
        F.regexp_extract("value", CREATE, 1).alias("table"),
        F.posexplode(F.split(F.regexp_extract("value", CREATE, 2), r"\n")).alias("line_no", "line"),
    )
    cols = lines.select(
        "table", "line_no", F.regexp_replace("line", r"^\s+|\s*,?\s*$", "").alias("line")
    ).filter((F.col("line") != "") & ~F.upper("line").rlike(r"^(PRIMARY|UNIQUE|CONSTRAINT|FOREIGN|CHECK)\b"))
    cols = cols.select(
        "table", "line_no",
        F.regexp_extract("line", r"^[`\"]?(\w+)[`\"]?", 1).alias("column"),
        F.trim(F.regexp_replace("line", r"^[`\"]?\w+[`\"]?\s*", "")).alias("declared_type"),
    )
    pos = F.row_number().over(Window.partitionBy("table").orderBy("line_no"))
    return cols.select("table", pos.alias("position"), "column", "declared_type", spark_type(F.col("declared_type")).alias("type"))


def sql_dump_rows(dump: DataFrame, table: str, columns: DataFrame | None = None) -> DataFrame:
    """Typed rows of ``table``'s INSERT statements among ``statements``, columns in declared order.

    ``columns`` is the result of ``sql_dump_columns`` where it is stored already.
    ``NULL`` and ``''`` give null; an integer that does not parse gives null;
    non-integer, non-timestamp columns keep their text.
    """
    listed = columns or sql_dump_columns(dump)
    columns = listed.filter(F.col("table") == table).orderBy("position").select("column", "type").collect()
    if not columns:
        raise ValueError(f"the dump has no CREATE TABLE {table}")
    text_schema = StructType([StructField(c.column, StringType()) for c in columns])
    inserts = dump.filter((F.col("command") == "INSERT") & (F.regexp_extract("value", INSERT, 1) == table))
    opts = {"quote": "'", "escape": "'", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
            "nullValue": "NULL", "emptyValue": "", "multiLine": "true"}
    parsed = inserts.select(F.from_csv(F.regexp_extract("value", INSERT, 2), text_schema.simpleString(), opts).alias("r"))
    out = []
    for c in columns:
        v = F.nullif(F.col(f"r.{c.column}"), F.lit(""))
        if c.type == "bigint":
            v = v.try_cast("bigint")
        elif c.type == "timestamp":
            v = F.try_to_timestamp(v)
        out.append(v.alias(c.column))
    return parsed.select(*out)
