"""Copy the order database's five tables into the warehouse.

Per table, in order: cut the listed text columns to their first 255
characters, keep one copy of rows equal in every column, drop rows without an
id, then replace the warehouse table.  Cutting comes first, so rows that
differ only past character 255 become one.  The copy is a pure function of
the source, so running it twice leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.functions.text import truncate_strings
from tally.operators.filters import filter_not_null
from tally.operators.relational import distinct_rows
from tally.sinks.warehouse import Warehouse
from tally.sources.jdbc import Database
from tally.tables import read_table

ORDER_TABLES = ["paper_orders", "sales_regions", "sales_reps", "web_events", "accounts"]

# Text columns cut to 255 characters when copied, per table.
TEXT_LIMITS = {
    "sales_regions": ["name"],
    "sales_reps": ["name"],
    "web_events": ["channel"],
    "accounts": ["name", "website", "primary_poc"],
    "paper_orders": [],
}
MAX_TEXT = 255


# What the source tables guarantee about their ids.  Where ids are unique, rows already
# differ, so deduplication is the identity and is skipped; where rows with equal ids are
# copies of one row, deduplicating on the id is exact and lets Catalyst shuffle only the
# columns a reader needs.  Other tables get a full-row distinct.
UNIQUE_IDS = {"sales_regions", "sales_reps", "accounts", "web_events"}
COPIES_BY_ID = {"paper_orders"}


def replicate_table(df: DataFrame, table: str) -> DataFrame:
    """The warehouse form of one source table (truncate, deduplicate, drop null ids)."""
    out = truncate_strings(df, TEXT_LIMITS.get(table, []), MAX_TEXT)
    if table in UNIQUE_IDS:
        return filter_not_null(out, ["id"])
    if table in COPIES_BY_ID:
        return filter_not_null(out, ["id"]).dropDuplicates(["id"])
    out = distinct_rows(out)
    return filter_not_null(out, ["id"])


def replicated(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A source table as the replication writes it, computed lazily from the source."""
    return replicate_table(read_table(spark, folder, table), table)


def replicate_order_tables(read: Callable[[str], DataFrame], warehouse: Warehouse, tables=ORDER_TABLES) -> DataFrame:
    """Replace each warehouse table with its cleaned source, as ``read`` gives it by name; return rows written per table."""
    counts = []
    for table in tables:
        written = warehouse.write(replicate_table(read(table), table), table, mode="overwrite")
        counts.append((table, written.count()))
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count bigint")


def replicate_from_database(database: Database, warehouse: Warehouse, slices: int = 64) -> DataFrame:
    """Copy the tables out of their database, each read in ``slices`` by id."""
    return replicate_order_tables(lambda table: database.table(table, "id", slices), warehouse)


def replicate_order_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return replicate_order_tables(lambda table: read_table(spark, folder, table), Warehouse.default(spark, "orders_wh"))


REPLICATE_ORDER_TABLES_SQL = r"""
SELECT 'paper_orders' AS table_name, COUNT(*) AS row_count FROM (SELECT DISTINCT * FROM paper_orders) WHERE id IS NOT NULL
UNION ALL SELECT 'sales_regions', COUNT(*) FROM (SELECT DISTINCT id, left(name, 255) FROM sales_regions) t(id, name) WHERE id IS NOT NULL
UNION ALL SELECT 'sales_reps', COUNT(*) FROM (SELECT DISTINCT id, left(name, 255), region_id FROM sales_reps) t(id, name, region_id) WHERE id IS NOT NULL
UNION ALL SELECT 'web_events', COUNT(*) FROM (SELECT DISTINCT id, account_id, occurred_at, left(channel, 255) FROM web_events) t(id, a, o, c) WHERE id IS NOT NULL
UNION ALL SELECT 'accounts', COUNT(*) FROM (SELECT DISTINCT id, left(name, 255), left(website, 255), lat, long, left(primary_poc, 255), sales_rep_id FROM accounts) t(id, n, w, la, lo, p, s) WHERE id IS NOT NULL
"""
