"""Paper-order analytics over the order database's snowflake.

Tables: ``paper_orders`` (the fact; about 1% of rows were extracted twice, and
one account places a large share of orders), ``accounts``, ``sales_reps``,
``sales_regions`` and ``web_events``.

Two input conventions occur:

* *distinct orders*: ``paper_orders`` with exact repeated rows counted once;
* *warehouse copies*: the tables as the replication writes them (text cut to
  255 characters, repeated rows once, null ids dropped) - used by the seven
  order KPIs.

Joins go fact first, then dimensions, and are left to Spark's size-checked choice
(broadcast under ``autoBroadcastJoinThreshold``, else a sort-merge join whose hot
keys AQE splits).  Group-bys aggregate map-side
first, so a hot account adds one partial row per task, not its orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.numbers import round_amounts
from tally.operators.filters import filter_compare, filter_in, filter_like, filter_time_range
from tally.operators.sequences import as_of_join
from tally.operators.relational import distinct_rows, preview, top_n
from tally.plans.replication import replicated
from tally.session import work_path
from tally.sinks.files import export_csv
from tally.tables import read_table

ORDER_COLUMNS = [
    "id", "account_id", "occurred_at", "standard_qty", "gloss_qty", "poster_qty", "total",
    "standard_amt_usd", "gloss_amt_usd", "poster_amt_usd", "total_amt_usd",
]
ACCOUNT_COLUMNS = ["id", "name", "website", "lat", "long", "primary_poc", "sales_rep_id"]


def distinct_orders(orders: DataFrame, *filtered: str) -> DataFrame:
    """Orders with exact repeated rows counted once.

    Rows with equal ids are copies of one order (ids are never null), so one
    row per id is kept.  Deduplicating on the id becomes an aggregate whose
    other columns Catalyst prunes to those the query reads, so only those
    columns are shuffled.  Columns a query filters or semi-joins on are added
    to the key (copies share them, so the result is the same); predicates on
    them then pass below the aggregate into the scan.
    """
    return orders.dropDuplicates(["id", *filtered])


def _orders(spark: SparkSession, folder: str, *filtered: str) -> DataFrame:
    return distinct_orders(read_table(spark, folder, "paper_orders"), *filtered)


# ---------------------------------------------------------------- the seven KPIs


def revenue_by_product_type(orders: DataFrame) -> DataFrame:
    """Total revenue of each paper type over all orders."""
    return orders.agg(
        F.sum("standard_amt_usd").alias("total_standard"),
        F.sum("gloss_amt_usd").alias("total_gloss"),
        F.sum("poster_amt_usd").alias("total_poster"),
    )


def per_account(orders: DataFrame, **aggs) -> DataFrame:
    """Orders aggregated per account before any join (partial aggregation in each task first).

    Joining these per-account rows to accounts, reps and regions moves one
    row per account through the join instead of every order, and a hot
    account no longer makes one join partition huge.
    """
    return orders.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def top_customers(orders: DataFrame, accounts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` accounts with the highest total order amount, with their names."""
    sums = per_account(orders, amount=F.sum("total_amt_usd"))
    per_name = (
        sums.join(accounts.select(F.col("id").alias("account_id"), "name"), "account_id")
        .groupBy("account_id", "name")
        .agg(F.sum("amount").alias("total_revenue"))
    )
    return top_n(per_name, n, [F.col("total_revenue").desc_nulls_last(), F.col("account_id").asc()])


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Order revenue by month of the year (1-12), all years together, ordered by month."""
    return (
        orders.groupBy(F.month("occurred_at").alias("month"))
        .agg(F.sum("total_amt_usd").alias("monthly_revenue"))
        .orderBy("month")
    )


def orders_by_region(orders: DataFrame, accounts: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Number of orders per sales region, through account and sales rep."""
    counts = per_account(orders, n=F.count(F.lit(1)))
    return (
        counts.join(accounts.select(F.col("id").alias("account_id"), "sales_rep_id"), "account_id")
        .join(reps.select(F.col("id").alias("sales_rep_id"), "region_id"), "sales_rep_id")
        .join(regions.select(F.col("id").alias("region_id"), "name"), "region_id")
        .groupBy("name")
        .agg(F.sum("n").cast("long").alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("name").asc())
    )


def web_events_conversion(events: DataFrame, target: str = "direct") -> DataFrame:
    """Per channel: events, events whose channel equals ``target``, and their ratio."""
    return (
        events.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("channel") == F.lit(target)).alias("direct_conversions"),
        )
        .withColumn("conversion_rate", F.try_divide(F.col("direct_conversions"), F.col("total_events")).cast("double"))
    )


def avg_order_value_by_sales_rep(orders: DataFrame, accounts: DataFrame, reps: DataFrame) -> DataFrame:
    """Mean order value and order count per sales rep name (reps sharing a name merge)."""
    sums = per_account(orders, amount=F.sum("total_amt_usd"), priced=F.count("total_amt_usd"), n=F.count(F.lit(1)))
    return (
        sums.join(accounts.select(F.col("id").alias("account_id"), "sales_rep_id"), "account_id")
        .join(reps.select(F.col("id").alias("sales_rep_id"), F.col("name").alias("sales_rep")), "sales_rep_id")
        .groupBy("sales_rep")
        .agg(
            F.try_divide(F.sum("amount"), F.sum("priced").cast("double")).alias("avg_order_value"),
            F.sum("n").cast("long").alias("total_orders"),
        )
        .orderBy(F.col("avg_order_value").desc_nulls_last(), F.col("sales_rep").asc())
    )


def yoy_sales_growth(orders: DataFrame) -> DataFrame:
    """Revenue per year with the previous row's total and percentage growth.

    The ``lag`` window has no partition key, but it runs over one row per year
    after the aggregate, so its single task sees only a few rows.
    """
    yearly = orders.groupBy(F.year("occurred_at").alias("year")).agg(F.sum("total_amt_usd").alias("total_sales"))
    prev = F.lag("total_sales").over(Window.orderBy("year"))
    return (
        yearly.withColumn("prev_year_sales", prev)
        .withColumn(
            "yoy_growth",
            F.try_divide(F.col("total_sales") - F.col("prev_year_sales"), F.nullif(F.col("prev_year_sales"), F.lit(0.0)))
            * F.lit(100.0),
        )
        .orderBy("year")
    )


def _kpi_inputs(spark: SparkSession, folder: str):
    return {t: replicated(spark, folder, t) for t in ["paper_orders", "accounts", "sales_reps", "sales_regions", "web_events"]}


def revenue_by_product_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_product_type(replicated(spark, folder, "paper_orders"))


def top_customers_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return top_customers(replicated(spark, folder, "paper_orders"), replicated(spark, folder, "accounts"), n)


def monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales(replicated(spark, folder, "paper_orders"))


def orders_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _kpi_inputs(spark, folder)
    return orders_by_region(t["paper_orders"], t["accounts"], t["sales_reps"], t["sales_regions"])


def web_events_conversion_job(spark: SparkSession, folder: str, target: str = "direct") -> DataFrame:
    return web_events_conversion(replicated(spark, folder, "web_events"), target)


def avg_order_value_by_sales_rep_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _kpi_inputs(spark, folder)
    return avg_order_value_by_sales_rep(t["paper_orders"], t["accounts"], t["sales_reps"])


def yoy_sales_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return yoy_sales_growth(replicated(spark, folder, "paper_orders"))


# ---------------------------------------------------------------- order practice queries


def large_order_totals(orders: DataFrame, threshold: float = 1000) -> DataFrame:
    """Per account: total and count of its orders strictly above ``threshold``."""
    return (
        orders.filter(F.col("total_amt_usd") > F.lit(threshold))
        .groupBy("account_id")
        .agg(F.sum("total_amt_usd").alias("total_amt_usd"), F.count(F.lit(1)).alias("order_count"))
    )


def seasonal_spend(orders: DataFrame, start=dt.date(2014, 1, 1), end=dt.date(2017, 1, 1)) -> DataFrame:
    """Spend by month of year for orders with ``start <= occurred_at <= end``; biggest month first."""
    return (
        filter_time_range(orders, "occurred_at", start, end)
        .groupBy(F.month("occurred_at").alias("ord_month"))
        .agg(F.sum("total_amt_usd").alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("ord_month").asc())
    )


def sales_by_account(orders: DataFrame) -> DataFrame:
    """Total order amount per account, largest first."""
    return (
        orders.groupBy("account_id")
        .agg(F.sum("total_amt_usd").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("account_id").asc_nulls_last())
    )


def smallest_order_by_account(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Smallest order amount per account name (namesakes merge), ascending."""
    smallest = per_account(orders, smallest=F.min("total_amt_usd"))
    return (
        smallest.join(accounts.select(F.col("id").alias("account_id"), "name"), "account_id")
        .groupBy("name")
        .agg(F.min("smallest").alias("smallest_order"))
        .orderBy(F.col("smallest_order").asc_nulls_last(), F.col("name").asc())
    )


def quantity_totals(orders: DataFrame, by=("account_id",)) -> DataFrame:
    """Standard, gloss and poster quantities summed per account, or over all orders when ``by`` is empty."""
    sums = [
        F.sum("standard_qty").cast("long").alias("standard_total"),
        F.sum("gloss_qty").cast("long").alias("gloss_total"),
        F.sum("poster_qty").cast("long").alias("poster_total"),
    ]
    if by:
        return orders.groupBy(*by).agg(*sums).orderBy(*[F.col(c).asc_nulls_last() for c in by])
    return orders.agg(*sums).select(F.lit(None).cast("long").alias("account_id"), "*")


def quantity_profile(orders: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of each paper quantity."""
    names = {"standard": "standard_qty", "gloss": "gloss_qty", "poster": "poster_qty"}
    aggs = (
        [F.avg(c).alias(f"avg_{k}") for k, c in names.items()]
        + [F.min(c).alias(f"min_{k}") for k, c in names.items()]
        + [F.max(c).alias(f"max_{k}") for k, c in names.items()]
    )
    return orders.agg(*aggs)


def earliest_order(orders: DataFrame) -> DataFrame:
    return orders.agg(F.min("occurred_at").alias("earliest_order"))


def count_orders_between(orders: DataFrame, start=dt.date(2016, 12, 1), end=dt.date(2017, 1, 1)) -> DataFrame:
    """Orders with ``start <= occurred_at <= end``; a date bound means its midnight UTC."""
    return filter_time_range(orders, "occurred_at", start, end).agg(F.count(F.lit(1)).alias("total_orders"))


def account_monthly_gloss(orders: DataFrame, accounts: DataFrame, name: str | DataFrame) -> DataFrame:
    """One account's gloss spend per month, beside its best month's spend.

    ``name`` is an account name (namesakes together) or a one-column DataFrame
    holding it.  The peak is a window over the handful of monthly rows.
    """
    chosen = filter_in(accounts, "name", [name] if isinstance(name, str) else name)
    monthly = (
        orders.select("account_id", "occurred_at", "gloss_amt_usd")
        .join(chosen.select(F.col("id").alias("account_id")), "account_id")
        .groupBy(F.date_trunc("month", "occurred_at").alias("ord_date"))
        .agg(F.sum("gloss_amt_usd").alias("tot_spent"))
    )
    return monthly.withColumn("max_spent", F.max("tot_spent").over(Window.partitionBy())).orderBy("ord_date")


def first_orders(orders: DataFrame, n: int = 1000) -> DataFrame:
    return top_n(
        orders.select("id", "account_id", "occurred_at", "total_amt_usd"),
        n,
        [F.col("occurred_at").asc_nulls_last(), F.col("id").asc()],
    )


def sorted_orders(orders: DataFrame) -> DataFrame:
    """All orders by account ascending, largest amount first within each; a range-partitioned global sort."""
    return orders.select("id", "account_id", "occurred_at", "total_amt_usd").orderBy(
        F.col("account_id").asc_nulls_last(), F.col("total_amt_usd").desc_nulls_last(), F.col("id").asc_nulls_last()
    )


def standard_unit_price(orders: DataFrame) -> DataFrame:
    """standard_amt_usd / standard_qty; null for a zero or missing quantity."""
    return orders.select(
        "id", "account_id",
        F.try_divide(F.col("standard_amt_usd"), F.nullif(F.col("standard_qty"), F.lit(0)).cast("double")).alias("unit_price"),
    )


def filter_orders_by_amount(orders: DataFrame, column: str = "gloss_amt_usd", op: str = ">=", value=1000) -> DataFrame:
    allowed = {"standard_qty", "gloss_qty", "poster_qty", "total",
               "standard_amt_usd", "gloss_amt_usd", "poster_amt_usd", "total_amt_usd"}
    if column not in allowed:
        raise ValueError(f"{column} is not an amount or quantity column")
    if op not in ("=", "<", "<=", ">", ">="):
        raise ValueError(f"unsupported comparison {op!r}")
    return filter_compare(orders, column, op, value)


def price_orders(orders: DataFrame, prices=(0.5, 0.75, 1.0)) -> DataFrame:
    """Each order's total quantity and amounts recomputed at fixed unit prices, unrounded."""
    p_std, p_gloss, p_poster = (float(p) for p in prices)
    std = F.col("standard_qty") * F.lit(p_std)
    gloss = F.col("gloss_qty") * F.lit(p_gloss)
    poster = F.col("poster_qty") * F.lit(p_poster)
    return orders.select(
        "id",
        (F.col("standard_qty") + F.col("gloss_qty") + F.col("poster_qty")).alias("total"),
        std.alias("standard_amt_usd"),
        gloss.alias("gloss_amt_usd"),
        poster.alias("poster_amt_usd"),
        (std + gloss + poster).alias("total_amt_usd"),
    )


# Unit prices per sheet of standard, gloss and poster paper (USD).
UNIT_PRICES = (Decimal("4.99"), Decimal("7.49"), Decimal("8.12"))


def round_order_amounts(orders: DataFrame, prices=UNIT_PRICES) -> DataFrame:
    """Amounts at decimal unit prices, each rounded to cents (halves away from zero), then their rounded sum.

    Decimal arithmetic is exact, so no float drift enters the cents.
    """
    names = ["standard_amt_usd", "gloss_amt_usd", "poster_amt_usd"]
    out = round_amounts(orders.select("id", "standard_qty", "gloss_qty", "poster_qty"),
                        ["standard_qty", "gloss_qty", "poster_qty"], prices, names)
    return out.select("id", *names, "total_amt_usd")


def order_unit_prices(regions: DataFrame, reps: DataFrame, accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Average unit price of each order, total_amt_usd / (total + 0.01), with its account and region."""
    return (
        orders.select(F.col("id").alias("order_id"), "account_id", "total", "total_amt_usd")
        .join(accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account"), "sales_rep_id"), "account_id")
        .join(reps.select(F.col("id").alias("sales_rep_id"), "region_id"), "sales_rep_id")
        .join(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region")), "region_id")
        .select(
            "order_id", "region", "account",
            (F.col("total_amt_usd") / (F.col("total") + F.lit(0.01))).alias("unit_price"),
        )
    )


def orders_with_accounts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order with all columns of its account (the account id is the order's account_id)."""
    acc = accounts.select(F.col("id").alias("__account"), *[c for c in ACCOUNT_COLUMNS if c != "id"])
    return orders.join(acc, orders["account_id"] == acc["__account"]).select(
        *ORDER_COLUMNS, *[c for c in ACCOUNT_COLUMNS if c != "id"]
    )


def top_accounts_by_amount(orders: DataFrame, accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest summed order amount (read as a number), with name and order count."""
    sums = per_account(orders, amount=F.sum(F.col("total_amt_usd").cast("double")), n=F.count(F.lit(1)))
    per_name = (
        sums.join(accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name")), "account_id")
        .groupBy("account_id", "account_name")
        .agg(F.sum("amount").alias("total_amt_usd"), F.sum("n").cast("long").alias("order_count"))
    )
    return top_n(per_name, n, [F.col("total_amt_usd").desc_nulls_last(), F.col("account_id").asc()])


def purge_streamed_rows(orders: DataFrame, first_id: int = 300000) -> DataFrame:
    """The orders table without rows appended by the order stream (ids from ``first_id``); null ids go too."""
    return orders.filter(F.col("id") < F.lit(first_id))


# ---------------------------------------------------------------- accounts, reps and web events


def account_directory(regions: DataFrame, reps: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account"), "sales_rep_id")
        .join(reps.select(F.col("id").alias("sales_rep_id"), F.col("name").alias("sales_rep"), "region_id"), "sales_rep_id")
        .join(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region")), "region_id")
        .select("account_id", "region", "sales_rep", "account")
    )


def busy_sales_reps(accounts: DataFrame, reps: DataFrame, over: int = 5) -> DataFrame:
    """Reps with more than ``over`` accounts, fewest first."""
    return (
        accounts.select("sales_rep_id")
        .join(reps.select(F.col("id").alias("sales_rep_id"), "name"), "sales_rep_id")
        .groupBy(F.col("sales_rep_id").alias("id"), "name")
        .agg(F.count(F.lit(1)).alias("num_accounts"))
        .filter(F.col("num_accounts") > F.lit(over))
        .orderBy("num_accounts", "id")
    )


def reps_by_region(regions: DataFrame, reps: DataFrame) -> DataFrame:
    return (
        regions.select(F.col("id").alias("region_id"), "name")
        .join(reps.select("region_id"), "region_id")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("total_sales_reps"))
        .orderBy("total_sales_reps", "name")
    )


def events_by_rep_channel(accounts: DataFrame, events: DataFrame, reps: DataFrame) -> DataFrame:
    per_channel = events.filter(F.col("account_id").isNotNull()).groupBy("account_id", "channel").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_channel.join(accounts.select(F.col("id").alias("account_id"), "sales_rep_id"), "account_id")
        .join(reps.select(F.col("id").alias("sales_rep_id"), "name"), "sales_rep_id")
        .groupBy("name", "channel")
        .agg(F.sum("n").cast("long").alias("num_events"))
        .orderBy(F.col("num_events").desc(), "name", F.col("channel").asc_nulls_last())
    )


def order_channel_attribution(orders: DataFrame, events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Orders and revenue credited to each web channel: the one that last brought the order's account to the site.

    An order goes to the latest event of its account that isn't later than the order.
    Orders without such an event stand under a null channel.  ``total_events`` counts all
    events of a channel.
    """
    visits = events.select(
        "id", "account_id", "occurred_at", F.lower(F.trim("channel")).alias("channel")
    ).where("channel IS NOT NULL")
    spent = orders.select("id", "account_id", "occurred_at", "total_amt_usd")
    credited = as_of_join(spent, visits, "account_id", "occurred_at", "id", ["channel"], "visit", ranges)
    totals = credited.groupBy("visit.channel").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amt_usd").alias("revenue"))
    counts = visits.groupBy(F.col("channel").alias("name")).agg(F.count(F.lit(1)).alias("total_events"))
    return totals.join(counts, F.col("channel") == F.col("name"), "full").select(
        F.coalesce("channel", "name").alias("channel"),
        F.coalesce("total_events", F.lit(0)).alias("total_events"), F.coalesce("orders", F.lit(0)).alias("orders"), "revenue",
    )


def order_account_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and number of orders per account and calendar month; orders without account are a group of their own."""
    month = F.trunc("occurred_at", "month").alias("month")
    return orders.groupBy("account_id", month).agg(F.sum("total_amt_usd").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def account_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many of the accounts that first ordered in a month ordered in each later one, and for how much.

    One row per cohort and month with orders of it; ``months_since`` is 0 in the cohort's own
    month.  Orders without account or time are left out.
    """
    month = F.trunc("occurred_at", "month").alias("month")
    monthly = orders.where("account_id IS NOT NULL AND occurred_at IS NOT NULL").groupBy("account_id", month)
    # The windows go over an account's months and a cohort's months, never over orders.
    first = F.min("month").over(Window.partitionBy("account_id")).alias("cohort")
    active = monthly.agg(F.sum("total_amt_usd").alias("revenue")).select("month", "revenue", first)
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cohorts = active.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_accounts"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_accounts"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "active_accounts",
        (F.col("active_accounts") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def events_by_account_channel(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("account_id", "channel")
        .agg(F.count("id").alias("total_events"))
        .orderBy(F.col("account_id").asc_nulls_last(), F.col("total_events").desc(), F.col("channel").asc_nulls_last())
    )


def account_name_patterns(accounts: DataFrame, pattern: str = "C%", negate: bool = False) -> DataFrame:
    return filter_like(accounts, "name", pattern, negate)


def accounts_by_name(accounts: DataFrame, names) -> DataFrame:
    return filter_in(accounts, "name", names)


def accounts_with_contact(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("primary_poc").isNotNull())


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    return distinct_rows(accounts, ["id", "name"])


# ---------------------------------------------------------------- jobs over a data folder


def large_order_totals_job(spark: SparkSession, folder: str, threshold: float = 1000, out: str | None = None) -> DataFrame:
    """Per-account totals of large orders, exported as header CSV (to ``out`` or a fresh shared folder)."""
    out = out or work_path(spark, "exports", "large_order_totals", fresh=True)
    return export_csv(large_order_totals(_orders(spark, folder, "total_amt_usd"), threshold), out)


def seasonal_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_spend(_orders(spark, folder, "occurred_at"))


def sales_by_account_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_account(_orders(spark, folder))


def smallest_order_by_account_job(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of an order don't change a minimum.
    return smallest_order_by_account(read_table(spark, folder, "accounts"), read_table(spark, folder, "paper_orders"))


def quantity_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_totals(_orders(spark, folder))


def quantity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_profile(_orders(spark, folder))


def earliest_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return earliest_order(read_table(spark, folder, "paper_orders"))


def count_orders_between_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_orders_between(_orders(spark, folder, "occurred_at"))


def account_monthly_gloss_job(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Gloss spend by month for one account name; by default the name of the account with the smallest id."""
    accounts = read_table(spark, folder, "accounts")
    chosen = name if name is not None else accounts.orderBy("id").limit(1).select("name")
    own = filter_in(accounts, "name", [chosen] if isinstance(chosen, str) else chosen).select(F.col("id").alias("account_id"))
    orders = read_table(spark, folder, "paper_orders").join(own, "account_id", "left_semi")
    return account_monthly_gloss(distinct_orders(orders), accounts, chosen)


def first_orders_job(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return first_orders(_orders(spark, folder), n)


def sorted_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_orders(_orders(spark, folder))


def standard_unit_price_job(spark: SparkSession, folder: str) -> DataFrame:
    return standard_unit_price(_orders(spark, folder))


def filter_orders_by_amount_job(spark: SparkSession, folder: str, column="gloss_amt_usd", op=">=", value=1000) -> DataFrame:
    return filter_orders_by_amount(_orders(spark, folder, column), column, op, value)


def price_orders_job(spark: SparkSession, folder: str, prices=(0.5, 0.75, 1.0)) -> DataFrame:
    return price_orders(_orders(spark, folder), prices)


def round_order_amounts_job(spark: SparkSession, folder: str, prices=UNIT_PRICES) -> DataFrame:
    return round_order_amounts(_orders(spark, folder), prices)


def order_unit_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_unit_prices(
        read_table(spark, folder, "sales_regions"), read_table(spark, folder, "sales_reps"),
        read_table(spark, folder, "accounts"), _orders(spark, folder),
    )


def orders_with_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders_with_accounts(_orders(spark, folder), read_table(spark, folder, "accounts"))


def account_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_directory(
        read_table(spark, folder, "sales_regions"), read_table(spark, folder, "sales_reps"), read_table(spark, folder, "accounts")
    )


def busy_sales_reps_job(spark: SparkSession, folder: str, over: int = 5) -> DataFrame:
    return busy_sales_reps(read_table(spark, folder, "accounts"), read_table(spark, folder, "sales_reps"), over)


def reps_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return reps_by_region(read_table(spark, folder, "sales_regions"), read_table(spark, folder, "sales_reps"))


def events_by_rep_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return events_by_rep_channel(
        read_table(spark, folder, "accounts"), read_table(spark, folder, "web_events"), read_table(spark, folder, "sales_reps")
    )


def order_channel_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_channel_attribution(_orders(spark, folder), read_table(spark, folder, "web_events"))


def order_account_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_account_monthly_revenue(_orders(spark, folder))


def account_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_cohort_retention(_orders(spark, folder))


def events_by_account_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return events_by_account_channel(read_table(spark, folder, "web_events"))


def account_name_patterns_job(spark: SparkSession, folder: str, pattern: str = "C%", negate: bool = False) -> DataFrame:
    return account_name_patterns(read_table(spark, folder, "accounts"), pattern, negate)


def accounts_by_name_job(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Accounts whose name is in ``names``; by default the names of the five accounts with the smallest ids."""
    accounts = read_table(spark, folder, "accounts")
    if names is None:
        names = accounts.orderBy("id").limit(5).select("name")
    return accounts_by_name(accounts, names)


def accounts_with_contact_job(spark: SparkSession, folder: str) -> DataFrame:
    return accounts_with_contact(read_table(spark, folder, "accounts"))


def distinct_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_accounts(read_table(spark, folder, "accounts"))


def top_accounts_by_amount_job(spark: SparkSession, folder: str, n: int = 10, out: str | None = None) -> DataFrame:
    """The top accounts by order amount, exported as header CSV (to ``out`` or a fresh shared folder)."""
    out = out or work_path(spark, "exports", "top_accounts_by_amount", fresh=True)
    return export_csv(top_accounts_by_amount(_orders(spark, folder), read_table(spark, folder, "accounts"), n), out)


def purge_streamed_orders(spark: SparkSession, table: str, warehouse, first_id: int = 300000) -> DataFrame:
    """Rewrite warehouse table ``table`` without streamed rows.

    The kept rows are first written as a new snapshot table, then the table is
    replaced from that snapshot: Spark cannot overwrite a table it is reading.
    A rerun removes nothing more.
    """
    snapshot = f"{table}__kept"
    warehouse.write(purge_streamed_rows(warehouse.table(table), first_id), snapshot)
    out = warehouse.write(warehouse.table(snapshot), table)
    warehouse.spark.sql(f"DROP TABLE IF EXISTS {warehouse.name(snapshot)}")
    return out


def purge_streamed_orders_job(spark: SparkSession, folder: str, first_id: int = 300000) -> DataFrame:
    """Load the orders into a fresh warehouse table, then purge the streamed rows from it."""
    from tally.sinks.warehouse import Warehouse

    wh = Warehouse.default(spark, "purge_wh")
    wh.write(read_table(spark, folder, "paper_orders"), "orders")
    return purge_streamed_orders(spark, "orders", wh, first_id)


def preview_rows_job(spark: SparkSession, folder: str, table: str = "paper_orders", n: int = 10) -> DataFrame:
    return preview(read_table(spark, folder, table), n)


# ---------------------------------------------------------------- oracle SQL (DuckDB, raw tables)

_REPL_ORDERS = "(SELECT DISTINCT * FROM paper_orders WHERE id IS NOT NULL)"
_REPL_ACCOUNTS = (
    "(SELECT DISTINCT id, left(name, 255) AS name, left(website, 255) AS website, lat, long, "
    "left(primary_poc, 255) AS primary_poc, sales_rep_id FROM accounts WHERE id IS NOT NULL)"
)
_REPL_REPS = "(SELECT DISTINCT id, left(name, 255) AS name, region_id FROM sales_reps WHERE id IS NOT NULL)"
_REPL_REGIONS = "(SELECT DISTINCT id, left(name, 255) AS name FROM sales_regions WHERE id IS NOT NULL)"
_REPL_EVENTS = (
    "(SELECT DISTINCT id, account_id, occurred_at, left(channel, 255) AS channel FROM web_events WHERE id IS NOT NULL)"
)
_ORDERS = "(SELECT DISTINCT * FROM paper_orders)"

REVENUE_BY_PRODUCT_TYPE_SQL = f"""
SELECT SUM(standard_amt_usd) AS total_standard, SUM(gloss_amt_usd) AS total_gloss, SUM(poster_amt_usd) AS total_poster
FROM {_REPL_ORDERS}
"""

TOP_CUSTOMERS_SQL = f"""
SELECT o.account_id, a.name, SUM(o.total_amt_usd) AS total_revenue
FROM {_REPL_ORDERS} o JOIN {_REPL_ACCOUNTS} a ON o.account_id = a.id
GROUP BY o.account_id, a.name ORDER BY total_revenue DESC NULLS LAST, o.account_id LIMIT 5
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(month(occurred_at) AS INTEGER) AS month, SUM(total_amt_usd) AS monthly_revenue
FROM {_REPL_ORDERS} GROUP BY 1 ORDER BY 1
"""

ORDERS_BY_REGION_SQL = f"""
SELECT r.name, COUNT(*) AS order_count
FROM {_REPL_ORDERS} o JOIN {_REPL_ACCOUNTS} a ON o.account_id = a.id
JOIN {_REPL_REPS} s ON a.sales_rep_id = s.id JOIN {_REPL_REGIONS} r ON s.region_id = r.id
GROUP BY r.name
"""

WEB_EVENTS_CONVERSION_SQL = f"""
SELECT channel, COUNT(*) AS total_events, COUNT(*) FILTER (WHERE channel = 'direct') AS direct_conversions,
       CAST(COUNT(*) FILTER (WHERE channel = 'direct') AS DOUBLE) / COUNT(*) AS conversion_rate
FROM {_REPL_EVENTS} GROUP BY channel
"""

AVG_ORDER_VALUE_BY_SALES_REP_SQL = f"""
SELECT s.name AS sales_rep, AVG(o.total_amt_usd) AS avg_order_value, COUNT(*) AS total_orders
FROM {_REPL_ORDERS} o JOIN {_REPL_ACCOUNTS} a ON o.account_id = a.id JOIN {_REPL_REPS} s ON a.sales_rep_id = s.id
GROUP BY s.name
"""

YOY_SALES_GROWTH_SQL = f"""
WITH y AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, SUM(total_amt_usd) AS total_sales FROM {_REPL_ORDERS} GROUP BY 1),
     l AS (SELECT *, lag(total_sales) OVER (ORDER BY year) AS prev_year_sales FROM y)
SELECT year, total_sales, prev_year_sales,
       CASE WHEN prev_year_sales IS NULL OR prev_year_sales = 0 THEN NULL
            ELSE (total_sales - prev_year_sales) / prev_year_sales * 100 END AS yoy_growth
FROM l
"""

LARGE_ORDER_TOTALS_SQL = f"""
SELECT account_id, SUM(total_amt_usd) AS total_amt_usd, COUNT(*) AS order_count
FROM {_ORDERS} WHERE total_amt_usd > 1000 GROUP BY account_id
"""

SEASONAL_SPEND_SQL = f"""
SELECT CAST(month(occurred_at) AS INTEGER) AS ord_month, SUM(total_amt_usd) AS total_spent
FROM {_ORDERS} WHERE occurred_at BETWEEN TIMESTAMPTZ '2014-01-01 00:00:00+00' AND TIMESTAMPTZ '2017-01-01 00:00:00+00'
GROUP BY 1
"""

SALES_BY_ACCOUNT_SQL = f"""
SELECT account_id, SUM(total_amt_usd) AS total_sales FROM {_ORDERS} GROUP BY account_id
"""

SMALLEST_ORDER_BY_ACCOUNT_SQL = f"""
SELECT a.name, MIN(o.total_amt_usd) AS smallest_order
FROM accounts a JOIN {_ORDERS} o ON a.id = o.account_id GROUP BY a.name
"""

QUANTITY_TOTALS_SQL = f"""
SELECT account_id, CAST(SUM(standard_qty) AS BIGINT) AS standard_total, CAST(SUM(gloss_qty) AS BIGINT) AS gloss_total,
       CAST(SUM(poster_qty) AS BIGINT) AS poster_total
FROM {_ORDERS} GROUP BY account_id
"""

QUANTITY_PROFILE_SQL = f"""
SELECT AVG(standard_qty) AS avg_standard, AVG(gloss_qty) AS avg_gloss, AVG(poster_qty) AS avg_poster,
       MIN(standard_qty) AS min_standard, MIN(gloss_qty) AS min_gloss, MIN(poster_qty) AS min_poster,
       MAX(standard_qty) AS max_standard, MAX(gloss_qty) AS max_gloss, MAX(poster_qty) AS max_poster
FROM {_ORDERS}
"""

EARLIEST_ORDER_SQL = "SELECT MIN(occurred_at) AS earliest_order FROM paper_orders"

COUNT_ORDERS_BETWEEN_SQL = f"""
SELECT COUNT(*) AS total_orders FROM {_ORDERS}
WHERE occurred_at BETWEEN TIMESTAMPTZ '2016-12-01 00:00:00+00' AND TIMESTAMPTZ '2017-01-01 00:00:00+00'
"""

ACCOUNT_MONTHLY_GLOSS_SQL = f"""
WITH chosen AS (SELECT id FROM accounts WHERE name = (SELECT name FROM accounts ORDER BY id LIMIT 1)),
     m AS (SELECT date_trunc('month', o.occurred_at) AS ord_date, SUM(o.gloss_amt_usd) AS tot_spent
           FROM {_ORDERS} o JOIN chosen c ON o.account_id = c.id GROUP BY 1)
SELECT ord_date, tot_spent, MAX(tot_spent) OVER () AS max_spent FROM m
"""

FIRST_ORDERS_SQL = f"""
SELECT id, account_id, occurred_at, total_amt_usd FROM {_ORDERS} ORDER BY occurred_at NULLS LAST, id LIMIT 1000
"""

SORTED_ORDERS_SQL = f"""
SELECT id, account_id, occurred_at, total_amt_usd FROM {_ORDERS}
ORDER BY account_id NULLS LAST, total_amt_usd DESC NULLS LAST, id NULLS LAST
"""

STANDARD_UNIT_PRICE_SQL = f"""
SELECT id, account_id, CASE WHEN standard_qty = 0 THEN NULL ELSE standard_amt_usd / standard_qty END AS unit_price
FROM {_ORDERS}
"""

FILTER_ORDERS_BY_AMOUNT_SQL = f"SELECT * FROM {_ORDERS} WHERE gloss_amt_usd >= 1000"

PRICE_ORDERS_SQL = f"""
SELECT id, standard_qty + gloss_qty + poster_qty AS total, CAST(standard_qty * 0.5 AS DOUBLE) AS standard_amt_usd,
       CAST(gloss_qty * 0.75 AS DOUBLE) AS gloss_amt_usd, CAST(poster_qty * 1.0 AS DOUBLE) AS poster_amt_usd,
       CAST(standard_qty * 0.5 + gloss_qty * 0.75 + poster_qty * 1.0 AS DOUBLE) AS total_amt_usd
FROM {_ORDERS}
"""

ROUND_ORDER_AMOUNTS_SQL = f"""
WITH a AS (
  SELECT id, round(CAST(standard_qty AS DECIMAL(18,4)) * 4.99, 2) AS s, round(CAST(gloss_qty AS DECIMAL(18,4)) * 7.49, 2) AS g,
         round(CAST(poster_qty AS DECIMAL(18,4)) * 8.12, 2) AS p
  FROM {_ORDERS})
SELECT id, CAST(s AS DECIMAL(18,2)) AS standard_amt_usd, CAST(g AS DECIMAL(18,2)) AS gloss_amt_usd,
       CAST(p AS DECIMAL(18,2)) AS poster_amt_usd, CAST(round(s + g + p, 2) AS DECIMAL(18,2)) AS total_amt_usd
FROM a
"""

ORDER_UNIT_PRICES_SQL = f"""
SELECT o.id AS order_id, r.name AS region, a.name AS account, o.total_amt_usd / (o.total + 0.01) AS unit_price
FROM sales_regions r JOIN sales_reps s ON r.id = s.region_id JOIN accounts a ON s.id = a.sales_rep_id
JOIN {_ORDERS} o ON a.id = o.account_id
"""

ORDERS_WITH_ACCOUNTS_SQL = f"""
SELECT o.*, a.name, a.website, a.lat, a.long, a.primary_poc, a.sales_rep_id
FROM {_ORDERS} o JOIN accounts a ON o.account_id = a.id
"""

TOP_ACCOUNTS_BY_AMOUNT_SQL = f"""
SELECT o.account_id, a.name AS account_name, SUM(CAST(o.total_amt_usd AS DOUBLE)) AS total_amt_usd, COUNT(*) AS order_count
FROM {_ORDERS} o JOIN accounts a ON o.account_id = a.id
GROUP BY o.account_id, a.name ORDER BY total_amt_usd DESC NULLS LAST, o.account_id LIMIT 10
"""

PURGE_STREAMED_ORDERS_SQL = "SELECT * FROM paper_orders WHERE id < 300000"

ACCOUNT_DIRECTORY_SQL = """
SELECT a.id AS account_id, r.name AS region, s.name AS sales_rep, a.name AS account
FROM sales_regions r JOIN sales_reps s ON s.region_id = r.id JOIN accounts a ON a.sales_rep_id = s.id
"""

BUSY_SALES_REPS_SQL = """
SELECT s.id, s.name, COUNT(*) AS num_accounts FROM accounts a JOIN sales_reps s ON a.sales_rep_id = s.id
GROUP BY s.id, s.name HAVING COUNT(*) > 5
"""

REPS_BY_REGION_SQL = """
SELECT r.name, COUNT(*) AS total_sales_reps FROM sales_regions r JOIN sales_reps s ON r.id = s.region_id GROUP BY r.name
"""

EVENTS_BY_REP_CHANNEL_SQL = """
SELECT s.name, w.channel, COUNT(*) AS num_events
FROM web_events w JOIN accounts a ON w.account_id = a.id JOIN sales_reps s ON a.sales_rep_id = s.id
GROUP BY s.name, w.channel
"""

EVENTS_BY_ACCOUNT_CHANNEL_SQL = """
SELECT account_id, channel, COUNT(id) AS total_events FROM web_events GROUP BY account_id, channel
"""

ACCOUNT_NAME_PATTERNS_SQL = "SELECT * FROM accounts WHERE name LIKE 'C%'"

ACCOUNTS_BY_NAME_SQL = "SELECT * FROM accounts WHERE name IN (SELECT name FROM accounts ORDER BY id LIMIT 5)"

ACCOUNTS_WITH_CONTACT_SQL = "SELECT * FROM accounts WHERE primary_poc IS NOT NULL"

DISTINCT_ACCOUNTS_SQL = "SELECT DISTINCT id, name FROM accounts"


def order_kpi_reports(spark: SparkSession, folder: str, warehouse, out_dir: str) -> DataFrame:
    """Replicate the order tables, compute the seven KPIs over the warehouse copies and write each as JSON records.

    Nulls are written out.  Returns one row per KPI with its row count.
    """
    from tally.functions.json import to_json_records
    from tally.plans.replication import replicate_order_tables

    replicate_order_tables(lambda table: read_table(spark, folder, table), warehouse)
    t = {name: warehouse.table(name) for name in ["paper_orders", "accounts", "sales_reps", "sales_regions", "web_events"]}
    kpis = {
        "revenue_by_product_type": revenue_by_product_type(t["paper_orders"]),
        "top_customers": top_customers(t["paper_orders"], t["accounts"], 5),
        "monthly_sales": monthly_sales(t["paper_orders"]),
        "orders_by_region": orders_by_region(t["paper_orders"], t["accounts"], t["sales_reps"], t["sales_regions"]),
        "web_events_conversion": web_events_conversion(t["web_events"], "direct"),
        "avg_order_value_by_sales_rep": avg_order_value_by_sales_rep(t["paper_orders"], t["accounts"], t["sales_reps"]),
        "yoy_sales_growth": yoy_sales_growth(t["paper_orders"]),
    }
    counts = []
    for name, df in kpis.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.select(to_json_records(df).alias("record")).write.mode("overwrite").text(path)
        counts.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(counts, "kpi_name string, row_count bigint")


def order_kpi_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    from tally.sinks.warehouse import Warehouse

    return order_kpi_reports(
        spark, folder, Warehouse.default(spark, "orders_wh"), work_path(spark, "reports", "order_kpis", fresh=True)
    )


ORDER_KPI_REPORTS_SQL = f"""
SELECT 'revenue_by_product_type' AS kpi_name, COUNT(*) AS row_count FROM ({REVENUE_BY_PRODUCT_TYPE_SQL})
UNION ALL SELECT 'top_customers', COUNT(*) FROM ({TOP_CUSTOMERS_SQL})
UNION ALL SELECT 'monthly_sales', COUNT(*) FROM ({MONTHLY_SALES_SQL})
UNION ALL SELECT 'orders_by_region', COUNT(*) FROM ({ORDERS_BY_REGION_SQL})
UNION ALL SELECT 'web_events_conversion', COUNT(*) FROM ({WEB_EVENTS_CONVERSION_SQL})
UNION ALL SELECT 'avg_order_value_by_sales_rep', COUNT(*) FROM ({AVG_ORDER_VALUE_BY_SALES_REP_SQL})
UNION ALL SELECT 'yoy_sales_growth', COUNT(*) FROM ({YOY_SALES_GROWTH_SQL})
"""

ORDER_CHANNEL_ATTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT ON (id) id, account_id, occurred_at, total_amt_usd FROM paper_orders),
e AS (SELECT id, account_id, occurred_at, lower(trim(channel)) AS channel FROM web_events WHERE channel IS NOT NULL),
latest AS (SELECT account_id, occurred_at, max_by(channel, id) AS channel FROM e GROUP BY ALL),
credited AS (SELECT o.*, l.channel FROM o ASOF LEFT JOIN latest l ON o.account_id = l.account_id AND o.occurred_at >= l.occurred_at),
t AS (SELECT channel, COUNT(*) AS orders, SUM(total_amt_usd) AS revenue FROM credited GROUP BY 1),
c AS (SELECT channel, COUNT(*) AS total_events FROM e GROUP BY 1)
SELECT coalesce(t.channel, c.channel) AS channel, coalesce(total_events, 0) AS total_events, coalesce(orders, 0) AS orders, revenue
FROM t FULL JOIN c ON t.channel = c.channel
"""

ACCOUNT_COHORT_RETENTION_SQL = """
WITH o AS (SELECT account_id, date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS month, total_amt_usd
           FROM (SELECT DISTINCT ON (id) * FROM paper_orders) WHERE account_id IS NOT NULL AND occurred_at IS NOT NULL),
c AS (SELECT account_id, min(month) AS cohort FROM o GROUP BY account_id),
s AS (SELECT cohort, COUNT(*) AS accounts FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, accounts AS cohort_size,
       COUNT(DISTINCT account_id) AS active_accounts, COUNT(DISTINCT account_id) / accounts AS retention, SUM(total_amt_usd) AS revenue
FROM o JOIN c USING (account_id) JOIN s USING (cohort) GROUP BY cohort, month, accounts
"""

ORDER_ACCOUNT_MONTHLY_REVENUE_SQL = """
SELECT account_id, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS month, SUM(total_amt_usd) AS revenue, COUNT(*) AS orders
FROM (SELECT DISTINCT ON (id) * FROM paper_orders) GROUP BY 1, 2
"""
