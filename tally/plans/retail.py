"""Store-chain reports: best sellers per region, revenue trend, store performance.

Inputs are the three store extracts: ``retail_sales`` (the fact, no row key,
repeats kept), ``stores`` and ``products``.  Text in the extracts may carry
trailing white space, which is removed on read so that ``"North "`` and
``"North"`` are one region.  Every aggregate runs as a partial (map-side) plus
final hash aggregate, so a hot product or store costs one row per task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import rstrip_all
from tally.tables import read_table

SALES_COLUMNS = ["date", "product_id", "store_id", "quantity", "revenue", "discount"]


def clean_extracts(sales: DataFrame, stores: DataFrame, products: DataFrame):
    """The three extracts with trailing white space removed from all text."""
    return rstrip_all(sales), rstrip_all(stores), rstrip_all(products)


def join_sales_dims(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales joined to stores and products on their shared key names (inner).

    The fact stays on the streamed side; Spark broadcasts a dimension only when
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    otherwise shuffles both sides, with AQE splitting skewed partitions.
    """
    return sales.join(stores, "store_id").join(products, "product_id")


def top_products_by_region(sales: DataFrame, stores: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by quantity in each store region.

    Ranks by total quantity descending (nulls last), ties by product id; the
    filter on the rank lets Spark keep only the top ``n`` per region in each
    task before the window's shuffle (``WindowGroupLimit``).
    """
    sales, stores, products = clean_extracts(sales, stores, products)
    per_pair = sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    per_product = (
        join_sales_dims(per_pair, stores.select("store_id", "region"), products.select("product_id", "product_name"))
        .groupBy("region", "product_id", "product_name")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
    )
    order = Window.partitionBy("region").orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("region", "product_id", "product_name", "total_quantity", F.col("rank").cast("int").alias("rank"))
    )


def revenue_trend(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue by calendar year, month and product category, ordered by those keys."""
    sales, stores, products = clean_extracts(sales, stores, products)
    per_month = sales.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "store_id", "product_id"
    ).agg(F.sum("revenue").alias("revenue"))
    return (
        join_sales_dims(per_month, stores.select("store_id"), products.select("product_id", "category"))
        .groupBy("year", "month", "category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy("year", "month", F.col("category").asc_nulls_last())
    )


def store_performance(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each store's totals, marked High when its revenue is above its region's mean store revenue.

    The region mean is an aggregate over the per-store rows (one row per
    region) joined back on the region, so no task has to hold all stores of
    a large region; Spark broadcasts the means table when its measured size
    allows.
    """
    sales, stores, products = clean_extracts(sales, stores, products)
    per_pair = sales.groupBy("store_id", "product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("n")
    )
    per_store = (
        join_sales_dims(per_pair, stores.select("store_id", "store_name", "region"), products.select("product_id"))
        .groupBy("store_id", "store_name", "region")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.sum("n").cast("long").alias("total_transactions"),
        )
    )
    means = per_store.groupBy(F.col("region").alias("__region")).agg(F.avg("total_revenue").alias("avg_revenue"))
    return (
        per_store.join(means, per_store["region"].eqNullSafe(F.col("__region")), "left")
        .withColumn(
            "performance",
            F.when(F.col("total_revenue") > F.col("avg_revenue"), F.lit("High")).otherwise(F.lit("Low")),
        )
        .select(
            "store_id", "store_name", "region", "total_revenue", "total_quantity",
            "total_transactions", "avg_revenue", "performance",
        )
    )


def _extracts(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "retail_sales"),
        read_table(spark, folder, "stores"),
        read_table(spark, folder, "products"),
    )


def top_products_by_region_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_products_by_region(*_extracts(spark, folder), n=n)


def revenue_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_trend(*_extracts(spark, folder))


def store_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_performance(*_extracts(spark, folder))


# Oracle SQL over the raw tables, for tests: same results computed by another engine.
TOP_PRODUCTS_BY_REGION_SQL = r"""
WITH st AS (SELECT store_id, regexp_replace(region, '\s+$', '') AS region FROM stores),
     p AS (SELECT product_id, regexp_replace(product_name, '\s+$', '') AS product_name FROM products),
     agg AS (
        SELECT st.region, s.product_id, p.product_name, SUM(s.quantity) AS total_quantity
        FROM retail_sales s JOIN st ON s.store_id = st.store_id JOIN p ON s.product_id = p.product_id
        GROUP BY st.region, s.product_id, p.product_name),
     r AS (
        SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_quantity DESC NULLS LAST, product_id) AS rank
        FROM agg)
SELECT region, product_id, product_name, CAST(total_quantity AS BIGINT) AS total_quantity, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
"""

REVENUE_TREND_SQL = r"""
SELECT CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
       regexp_replace(p.category, '\s+$', '') AS category, SUM(s.revenue) AS total_revenue
FROM retail_sales s JOIN stores st ON s.store_id = st.store_id JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
"""

STORE_PERFORMANCE_SQL = r"""
WITH per_store AS (
    SELECT s.store_id, regexp_replace(st.store_name, '\s+$', '') AS store_name,
           regexp_replace(st.region, '\s+$', '') AS region,
           SUM(s.revenue) AS total_revenue, CAST(SUM(s.quantity) AS BIGINT) AS total_quantity,
           COUNT(*) AS total_transactions
    FROM retail_sales s JOIN stores st ON s.store_id = st.store_id JOIN products p ON s.product_id = p.product_id
    GROUP BY 1, 2, 3),
 w AS (SELECT *, AVG(total_revenue) OVER (PARTITION BY region) AS avg_revenue FROM per_store)
SELECT store_id, store_name, region, total_revenue, total_quantity, total_transactions, avg_revenue,
       CASE WHEN total_revenue > avg_revenue THEN 'High' ELSE 'Low' END AS performance
FROM w
"""


REPORTS = {
    "top_products_by_region": top_products_by_region,
    "revenue_trend": revenue_trend,
    "store_performance": store_performance,
}


def retail_sales_reports(sales: DataFrame, stores: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Compute the three store reports, write each as a Parquet folder under ``out_dir`` (replacing it) and count rows."""
    spark = sales.sparkSession
    counts = []
    for name, report in REPORTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        report(sales, stores, products).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def retail_sales_reports_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from tally.session import work_path

    return retail_sales_reports(*_extracts(spark, folder), out_dir or work_path(spark, "reports", "retail", fresh=True))


RETAIL_SALES_REPORTS_SQL = f"""
SELECT 'top_products_by_region' AS report_name, COUNT(*) AS row_count FROM ({TOP_PRODUCTS_BY_REGION_SQL})
UNION ALL SELECT 'revenue_trend', COUNT(*) FROM ({REVENUE_TREND_SQL})
UNION ALL SELECT 'store_performance', COUNT(*) FROM ({STORE_PERFORMANCE_SQL})
"""
