"""Physical-plan properties: JVM-only plans, pruned scans, pushed filters, partial aggregation."""

import re

import pytest

from tally.plans import crm, messages, orders, quality, retail, star
from tally.sources.topics import read_topic

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas|PythonUDF")

JVM_ONLY = [
    retail.top_products_by_region_job, retail.revenue_trend_job, retail.store_performance_job,
    star.build_sales_fact_job, star.top_products_view_job, star.sales_by_region_view_job,
    orders.top_customers_job, orders.orders_by_region_job, orders.avg_order_value_by_sales_rep_job,
    orders.yoy_sales_growth_job, orders.round_order_amounts_job, orders.order_unit_prices_job,
    orders.events_by_rep_channel_job, crm.monthly_revenue_job, crm.above_average_months_job,
    crm.top_leads_job, quality.check_unique_job, messages.payment_minute_report_job,
    messages.payment_arrival_runs_job, messages.running_product_revenue_job, messages.high_value_users_job,
    messages.sensor_readings_alerts_job, messages.temperature_alerts_job, messages.clickstream_event_counts_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_on_executors(spark, sf001, job):
    assert not PYTHON_NODES.search(_plan(job(spark, sf001)))


def test_avro_jobs_send_only_needed_columns_to_python(spark, sf001):
    plan = _plan(messages.decode_orders(read_topic(spark, sf001, "order_topic"))[0])
    assert "MapInArrow" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "topic_messages" in line][0]
    assert "key#" not in scan


def test_aggregates_are_partial_then_final(spark, sf001):
    plan = _plan(orders.orders_by_region_job(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(crm.weighted_revenue_by_region_job(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "lead_name" not in scan and "weighted_revenue" in scan


def test_region_top_n_keeps_only_top_rows_per_task(spark, sf001):
    plan = _plan(retail.top_products_by_region_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_time_range_filter_reaches_the_scan(spark, sf001):
    plan = _formatted(orders.count_orders_between_job(spark, sf001))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(occurred_at" in pushed and "LessThanOrEqual(occurred_at" in pushed


def test_amount_filter_reaches_the_scan(spark, sf001):
    plan = _formatted(orders.filter_orders_by_amount_job(spark, sf001))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(gloss_amt_usd,1000.0)" in pushed
