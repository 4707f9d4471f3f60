import datetime as dt
from decimal import Decimal

import pytest

from tally.plans import orders as o
from tally.plans import replication
from tests.oracle import assert_matches_sql

CASES = [
    (o.revenue_by_product_type_job, o.REVENUE_BY_PRODUCT_TYPE_SQL),
    (o.top_customers_job, o.TOP_CUSTOMERS_SQL),
    (o.monthly_sales_job, o.MONTHLY_SALES_SQL),
    (o.orders_by_region_job, o.ORDERS_BY_REGION_SQL),
    (o.web_events_conversion_job, o.WEB_EVENTS_CONVERSION_SQL),
    (o.avg_order_value_by_sales_rep_job, o.AVG_ORDER_VALUE_BY_SALES_REP_SQL),
    (o.yoy_sales_growth_job, o.YOY_SALES_GROWTH_SQL),
    (o.large_order_totals_job, o.LARGE_ORDER_TOTALS_SQL),
    (o.seasonal_spend_job, o.SEASONAL_SPEND_SQL),
    (o.sales_by_account_job, o.SALES_BY_ACCOUNT_SQL),
    (o.smallest_order_by_account_job, o.SMALLEST_ORDER_BY_ACCOUNT_SQL),
    (o.quantity_totals_job, o.QUANTITY_TOTALS_SQL),
    (o.quantity_profile_job, o.QUANTITY_PROFILE_SQL),
    (o.earliest_order_job, o.EARLIEST_ORDER_SQL),
    (o.count_orders_between_job, o.COUNT_ORDERS_BETWEEN_SQL),
    (o.account_monthly_gloss_job, o.ACCOUNT_MONTHLY_GLOSS_SQL),
    (o.first_orders_job, o.FIRST_ORDERS_SQL),
    (o.standard_unit_price_job, o.STANDARD_UNIT_PRICE_SQL),
    (o.filter_orders_by_amount_job, o.FILTER_ORDERS_BY_AMOUNT_SQL),
    (o.price_orders_job, o.PRICE_ORDERS_SQL),
    (o.round_order_amounts_job, o.ROUND_ORDER_AMOUNTS_SQL),
    (o.order_unit_prices_job, o.ORDER_UNIT_PRICES_SQL),
    (o.orders_with_accounts_job, o.ORDERS_WITH_ACCOUNTS_SQL),
    (o.top_accounts_by_amount_job, o.TOP_ACCOUNTS_BY_AMOUNT_SQL),
    (o.account_directory_job, o.ACCOUNT_DIRECTORY_SQL),
    (o.busy_sales_reps_job, o.BUSY_SALES_REPS_SQL),
    (o.reps_by_region_job, o.REPS_BY_REGION_SQL),
    (o.events_by_rep_channel_job, o.EVENTS_BY_REP_CHANNEL_SQL),
    (o.events_by_account_channel_job, o.EVENTS_BY_ACCOUNT_CHANNEL_SQL),
    (o.account_name_patterns_job, o.ACCOUNT_NAME_PATTERNS_SQL),
    (o.accounts_by_name_job, o.ACCOUNTS_BY_NAME_SQL),
    (o.accounts_with_contact_job, o.ACCOUNTS_WITH_CONTACT_SQL),
    (o.distinct_accounts_job, o.DISTINCT_ACCOUNTS_SQL),
    (o.purge_streamed_orders_job, o.PURGE_STREAMED_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_order_query_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sorted_orders_keeps_order(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(o.sorted_orders_job(spark, folder), folder, o.SORTED_ORDERS_SQL, ordered=True)


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "id long, account_id long, occurred_at timestamp, standard_qty int, gloss_qty int, poster_qty int, total int, "
        "standard_amt_usd double, gloss_amt_usd double, poster_amt_usd double, total_amt_usd double",
    )


def test_large_order_threshold_is_strict(spark):
    t = dt.datetime(2016, 1, 1)
    df = _orders(spark, [(1, 7, t, 1, 1, 1, 3, 1.0, 1.0, 1.0, 1000.00), (2, 7, t, 1, 1, 1, 3, 1.0, 1.0, 1.0, 1000.01)])
    (row,) = o.large_order_totals(df).collect()
    assert (row.account_id, row.total_amt_usd, row.order_count) == (7, 1000.01, 1)


def test_count_between_is_inclusive_at_midnight(spark):
    rows = [
        (1, 1, dt.datetime(2016, 12, 1), 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        (2, 1, dt.datetime(2017, 1, 1), 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        (3, 1, dt.datetime(2017, 1, 1, 0, 0, 1), 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert o.count_orders_between(_orders(spark, rows)).first().total_orders == 2


def test_yoy_growth_across_missing_year(spark):
    rows = [
        (1, 1, dt.datetime(2014, 5, 1), 0, 0, 0, 0, 0.0, 0.0, 0.0, 100.0),
        (2, 1, dt.datetime(2016, 5, 1), 0, 0, 0, 0, 0.0, 0.0, 0.0, 150.0),
    ]
    got = [(r.year, r.prev_year_sales, r.yoy_growth) for r in o.yoy_sales_growth(_orders(spark, rows)).collect()]
    assert got == [(2014, None, None), (2016, 100.0, 50.0)]


def test_round_amounts_half_away_from_zero(spark):
    df = _orders(spark, [(1, 1, None, 1, 1, None, 2, None, None, None, None)])
    prices = (Decimal("2.675"), Decimal("0.125"), Decimal("1"))
    (r,) = o.round_order_amounts(df, prices).collect()
    assert r.standard_amt_usd == Decimal("2.68") and r.gloss_amt_usd == Decimal("0.13")
    assert r.poster_amt_usd is None and r.total_amt_usd is None


def test_standard_unit_price_zero_quantity(spark):
    df = _orders(spark, [(1, 1, None, 0, 0, 0, 0, 5.0, 0.0, 0.0, 5.0), (2, 1, None, 2, 0, 0, 2, 5.0, 0.0, 0.0, 5.0)])
    got = {r.id: r.unit_price for r in o.standard_unit_price(df).collect()}
    assert got == {1: None, 2: 2.5}


def test_replicate_cuts_before_dedup(spark, monkeypatch):
    # A table without id guarantees gets the full-row distinct, after cutting text.
    monkeypatch.setitem(replication.TEXT_LIMITS, "regions_extract", ["name"])
    long_a, long_b = "x" * 255 + "a", "x" * 255 + "b"
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, long_a), (2, long_b)], "id long, name string"
    )
    got = sorted((r.id, r.name) for r in replication.replicate_table(df, "regions_extract").collect())
    assert got == [(1, "a"), (1, "b"), (2, "x" * 255)]


def test_replicated_orders_read_only_needed_columns(spark, sf001):
    plan = o.monthly_sales_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet [id" in plan and "standard_qty" not in plan


def test_top_n_plan_is_take_ordered(spark, sf001):
    plan = o.first_orders_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = o.accounts_with_contact_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(primary_poc)]" in plan
