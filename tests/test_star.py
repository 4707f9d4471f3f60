import datetime as dt

import pytest

from tally.plans import orders, retail, star
from tally.sinks.warehouse import Warehouse
from tests.oracle import assert_matches_sql

CASES = [
    (star.recent_sales_job, star.RECENT_SALES_SQL),
    (star.load_star_schema_job, star.LOAD_STAR_SCHEMA_SQL),
    (star.build_date_dimension_job, star.BUILD_DATE_DIMENSION_SQL),
    (star.build_sales_fact_job, star.BUILD_SALES_FACT_SQL),
    (star.sales_by_region_view_job, star.SALES_BY_REGION_VIEW_SQL),
    (star.top_products_view_job, star.TOP_PRODUCTS_VIEW_SQL),
    (retail.retail_sales_reports_job, retail.RETAIL_SALES_REPORTS_SQL),
    (orders.order_kpi_reports_job, orders.ORDER_KPI_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_star_query_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_incremental_loads_keep_older_days(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/retail_sales.parquet")
    stores = spark.read.parquet(f"{sf001}/stores.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    wh = Warehouse(spark, "star_incr", f"{spark.conf.get('spark.checkpoint.dir')}/star_incr").ensure()
    first = star.load_star_schema(sales, stores, products, wh, dt.date(2024, 6, 30)).count()
    again = star.load_star_schema(sales, stores, products, wh, dt.date(2024, 6, 30)).count()
    assert first == again
    total_before = wh.table("fact_sales").count()
    star.load_star_schema(sales, stores, products, wh, dt.date(2024, 9, 30))
    facts = wh.table("fact_sales")
    # days before the second window stay; the overlap is replaced, not doubled
    assert facts.filter("date_key < DATE'2024-08-31'").count() == \
        sales.join(stores, "store_id").join(products, "product_id").filter(
            "date >= DATE'2024-05-31' AND date < DATE'2024-08-31'").count()
    assert facts.count() >= total_before
    assert spark.table("star_incr.sales_by_region").count() > 0
    assert spark.table("star_incr.top_products").count() > 0
    for dim, key in [("date_dim", "date_key"), ("store_dim", "store_id"), ("product_dim", "product_id")]:
        t = wh.table(dim)
        assert t.count() == t.select(key).distinct().count()


def test_recent_sales_pushes_filter(spark, sf001):
    plan = star.recent_sales_job(spark, sf001, as_of=dt.date(2024, 6, 30))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-05-31)]" in plan


def test_covered_day_without_sales_loses_its_facts(spark, sf001):
    sales, stores, products = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("retail_sales", "stores", "products"))
    wh = Warehouse.default(spark, "star_cleared")
    before = star.load_star_schema(sales, stores, products, wh, dt.date(2024, 6, 30))
    gone = before.filter("date_key = DATE'2024-06-15'").count()
    total = before.count()
    after = star.load_star_schema(sales.filter("date != DATE'2024-06-15'"), stores, products, wh, dt.date(2024, 6, 30))
    assert gone > 0 and after.count() == total - gone
