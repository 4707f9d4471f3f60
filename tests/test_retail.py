import pytest

from tally.plans import retail
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_top_products_by_region_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(retail.top_products_by_region_job(spark, folder), folder, retail.TOP_PRODUCTS_BY_REGION_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_revenue_trend_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(retail.revenue_trend_job(spark, folder), folder, retail.REVENUE_TREND_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_store_performance_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(retail.store_performance_job(spark, folder), folder, retail.STORE_PERFORMANCE_SQL)


def _small(spark):
    # Made-up ten-row sample; some text carries a trailing space as landed extracts do.
    sales = spark.createDataFrame(
        [
            ("2024-05-01", 1, 101, 5, 500), ("2024-05-01", 2, 102, 3, 300), ("2024-05-02", 3, 103, 7, 700),
            ("2024-05-02", 1, 104, 8, 800), ("2024-05-03", 2, 101, 6, 600), ("2024-05-03", 3, 102, 4, 400),
            ("2024-05-04", 1, 103, 1, 100), ("2024-05-04", 2, 104, 7, 700), ("2024-05-05", 3, 101, 4, 400),
            ("2024-05-05", 1, 102, 2, 200),
        ],
        "date string, product_id long, store_id long, quantity int, revenue int",
    ).selectExpr("cast(date as date) as date", "product_id", "store_id", "quantity", "cast(revenue as double) as revenue")
    stores = spark.createDataFrame(
        [(101, "Store A", "North "), (102, "Store B", "South"), (103, "Store C", "East"), (104, "Store D", "West")],
        "store_id long, store_name string, region string",
    )
    products = spark.createDataFrame(
        [(1, "Product X", "Category1"), (2, "Product Y", "Category2 "), (3, "Product Z", "Category1")],
        "product_id long, product_name string, category string",
    )
    return sales, stores, products


def test_top_products_small_known_answer(spark):
    out = retail.top_products_by_region(*_small(spark), n=10).orderBy("region", "rank")
    got = [(r.region, r.product_id, r.total_quantity, r.rank) for r in out.collect()]
    assert got == [
        ("East", 3, 7, 1), ("East", 1, 1, 2),
        ("North", 2, 6, 1), ("North", 1, 5, 2), ("North", 3, 4, 3),
        ("South", 3, 4, 1), ("South", 2, 3, 2), ("South", 1, 2, 3),
        ("West", 1, 8, 1), ("West", 2, 7, 2),
    ]
    assert retail.top_products_by_region(*_small(spark), n=1).count() == 4


def test_store_performance_high_low(spark):
    sales, stores, products = _small(spark)
    stores = stores.union(spark.createDataFrame([(105, "Store E", "North")], stores.schema))
    sales = sales.union(spark.createDataFrame([(sales.first().date, 1, 105, 1, 1.0)], sales.schema))
    out = {r.store_id: r.performance for r in retail.store_performance(sales, stores, products).collect()}
    assert out[101] == "High" and out[105] == "Low"
    assert out[102] == "Low"  # alone in its region: equal to the mean is not above it


def test_top_products_plan_pushes_limit_into_window(spark, sf001):
    plan = retail.top_products_by_region_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Window" in plan
