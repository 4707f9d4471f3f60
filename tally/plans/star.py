"""The store-sales star: date, store and product dimensions, a sales fact and two reporting views.

The daily load takes the last 30 days of sales (no upper bound), joined to
stores and products.  Dimensions keep one row per key; rows that older facts
still use are kept when a later load no longer sees them.  Facts are
partitioned by sale date and each load replaces exactly the dates it covers,
so rerunning a load leaves the same tables and a later load keeps older days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.dates import as_date, date_parts
from tally.operators.filters import filter_recent
from tally.sinks.staging import saved
from tally.sinks.warehouse import Warehouse
from tally.tables import read_table

STORE_DIM = ["store_id", "store_name", "region", "city", "state"]
PRODUCT_DIM = ["product_id", "product_name", "category", "subcategory", "price"]
FACT = ["date_key", "store_id", "product_id", "quantity", "revenue", "discount"]

SALES_BY_REGION_VIEW = """
SELECT s.region, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, SUM(f.revenue) AS total_revenue
FROM {db}.fact_sales f JOIN {db}.store_dim s ON f.store_id = s.store_id
GROUP BY s.region
"""
TOP_PRODUCTS_VIEW = """
SELECT p.product_name, p.category, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, SUM(f.revenue) AS total_revenue
FROM {db}.fact_sales f JOIN {db}.product_dim p ON f.product_id = p.product_id
GROUP BY p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, p.product_name, p.category
"""


def wide_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales joined to their store and product (inner); repeats kept."""
    return sales.join(stores.select(*STORE_DIM), "store_id").join(products.select(*PRODUCT_DIM), "product_id")


def recent_sales(sales: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Sales on or after ``as_of - days``; a plain date predicate, so Parquet skips older row groups."""
    return filter_recent(sales, "date", as_of, days)


def date_dimension(wide: DataFrame) -> DataFrame:
    parts = date_parts("date_key")
    return wide.select(F.col("date").alias("date_key")).distinct().select(
        "date_key", *[parts[k].alias(k) for k in ("year", "month", "day", "month_start")]
    ).withColumns({k: F.col(k).cast("int") for k in ("year", "month", "day")})


def store_dimension(wide: DataFrame) -> DataFrame:
    return wide.select(*STORE_DIM).dropDuplicates(["store_id"])


def product_dimension(wide: DataFrame) -> DataFrame:
    return wide.select(*PRODUCT_DIM).dropDuplicates(["product_id"])


def sales_fact(wide: DataFrame) -> DataFrame:
    """One fact row per wide row, keyed to the dimensions."""
    return wide.select(F.col("date").alias("date_key"), "store_id", "product_id", "quantity", "revenue", "discount")


def _sums(fact: DataFrame, key: str) -> DataFrame:
    """Facts summed per key, so that few rows meet the dimension."""
    return fact.groupBy(key).agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))


def sales_by_region(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    return (
        _sums(fact, "store_id").join(store_dim.select("store_id", "region"), "store_id")
        .groupBy("region")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"), F.sum("revenue").alias("total_revenue"))
    )


def top_products(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    return (
        _sums(fact, "product_id").join(product_dim.select("product_id", "product_name", "category"), "product_id")
        .groupBy("product_name", "category")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"), F.sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last())
    )


def _merge_dimension(wh: Warehouse, name: str, fresh: DataFrame, key: str) -> DataFrame:
    """New rows win; stored rows whose key the new load lacks stay, so older facts keep their dimension rows."""
    if wh.exists(name):
        kept = wh.table(name).join(fresh.select(key), key, "left_anti")
        merged = fresh.unionByName(kept)
        # write a new version first: a table cannot be overwritten while it is being read
        staged = wh.write(merged, f"{name}__next")
        out = wh.write(staged, name)
        wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name(name + '__next')}")
        return out
    return wh.write(fresh, name)


def load_star_schema(sales: DataFrame, stores: DataFrame, products: DataFrame, wh: Warehouse, as_of) -> DataFrame:
    """Load the last 30 days before ``as_of`` into the star and (re)define its views; return this load's facts."""
    wide = saved(wide_sales(recent_sales(sales, as_of), stores, products), "recent_sales")
    _merge_dimension(wh, "date_dim", date_dimension(wide).drop("month_start"), "date_key")
    _merge_dimension(wh, "store_dim", store_dimension(wide), "store_id")
    _merge_dimension(wh, "product_dim", product_dimension(wide), "product_id")
    facts = wh.replace_partitions(sales_fact(wide), "fact_sales", ["date_key"], ["store_id", "product_id"])
    covered = facts.filter(F.col("date_key") >= F.date_sub(as_date(as_of), 30)).select("date_key").distinct()
    stale = covered.join(wide.select(F.col("date").alias("date_key")), "date_key", "left_anti")
    wh.clear_partitions("fact_sales", "date_key", [str(r.date_key) for r in stale.collect()])
    facts = wh.table("fact_sales")
    db = f"`{wh.database}`"
    wh.view("sales_by_region", SALES_BY_REGION_VIEW.format(db=db))
    wh.view("top_products", TOP_PRODUCTS_VIEW.format(db=db))
    return facts.filter(F.col("date_key") >= F.date_sub(as_date(as_of), 30)).select(*FACT)


def _latest_sale_date(sales: DataFrame) -> dt.date:
    return sales.agg(F.max("date")).first()[0]


def _extracts(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "retail_sales"),
        read_table(spark, folder, "stores"),
        read_table(spark, folder, "products"),
    )


def load_star_schema_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily star load; ``as_of`` defaults to the latest sale date in the data."""
    sales, stores, products = _extracts(spark, folder)
    as_of = as_of or _latest_sale_date(sales)
    return load_star_schema(sales, stores, products, Warehouse.default(spark, "sales_star"), as_of)


def recent_sales_job(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    sales = read_table(spark, folder, "retail_sales")
    return recent_sales(sales, as_of or _latest_sale_date(sales), days)


def build_date_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over all sale dates; store and product dimensions are written alongside."""
    sales, stores, products = _extracts(spark, folder)
    wh = Warehouse.default(spark, "sales_star_full")
    wh.write(stores.select(*STORE_DIM).dropDuplicates(["store_id"]), "store_dim")
    wh.write(products.select(*PRODUCT_DIM).dropDuplicates(["product_id"]), "product_dim")
    return wh.write(date_dimension(sales), "date_dim")


def build_sales_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    sales, stores, products = _extracts(spark, folder)
    return sales_fact(wide_sales(sales, stores, products))


def sales_by_region_view_job(spark: SparkSession, folder: str) -> DataFrame:
    sales, stores, _ = _extracts(spark, folder)
    return sales_by_region(sales.withColumnRenamed("date", "date_key"), stores)


def top_products_view_job(spark: SparkSession, folder: str) -> DataFrame:
    sales, _, products = _extracts(spark, folder)
    return top_products(sales.withColumnRenamed("date", "date_key"), products)


# ---------------------------------------------------------------- oracle SQL (DuckDB)

RECENT_SALES_SQL = """
SELECT * FROM retail_sales WHERE date >= (SELECT MAX(date) FROM retail_sales) - INTERVAL 30 DAY
"""

LOAD_STAR_SCHEMA_SQL = """
SELECT s.date AS date_key, s.store_id, s.product_id, s.quantity, s.revenue, s.discount
FROM retail_sales s JOIN stores st ON s.store_id = st.store_id JOIN products p ON s.product_id = p.product_id
WHERE s.date >= (SELECT MAX(date) FROM retail_sales) - INTERVAL 30 DAY
"""

BUILD_DATE_DIMENSION_SQL = """
SELECT DISTINCT date AS date_key, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(date_trunc('month', date) AS DATE) AS month_start
FROM retail_sales
"""

BUILD_SALES_FACT_SQL = """
SELECT s.date AS date_key, s.store_id, s.product_id, s.quantity, s.revenue, s.discount
FROM retail_sales s JOIN stores st ON s.store_id = st.store_id JOIN products p ON s.product_id = p.product_id
"""

SALES_BY_REGION_VIEW_SQL = """
SELECT st.region, CAST(SUM(s.quantity) AS BIGINT) AS total_quantity, SUM(s.revenue) AS total_revenue
FROM retail_sales s JOIN stores st ON s.store_id = st.store_id GROUP BY st.region
"""

TOP_PRODUCTS_VIEW_SQL = """
SELECT p.product_name, p.category, CAST(SUM(s.quantity) AS BIGINT) AS total_quantity, SUM(s.revenue) AS total_revenue
FROM retail_sales s JOIN products p ON s.product_id = p.product_id GROUP BY p.product_name, p.category
"""
