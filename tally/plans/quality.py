"""Customer data-quality models and checks.

``cleaned_customer`` is the model every check reads: raw users with an email,
renamed, with the UTC sign-up date instead of the creation instant.  A check
returns its violating rows; a report runs all checks and marks each pass or
fail.  A check run's results document (one JSON object per run, with a
``results`` array) turns into one row per data test.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tally.functions.dates import as_date, as_timestamp
from tally.operators.checks import CheckResult, check_expression, check_not_null, check_summary, check_unique, summarize_checks
from tally.session import work_path
from tally.sinks.files import write_json
from tally.sinks.warehouse import Warehouse, materialize
from tally.tables import read_table

CHECK_RESULTS_SCHEMA = StructType(
    [
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("unique_id", StringType()),
                        StructField("status", StringType()),
                        StructField("message", StringType()),
                        StructField("execution_time", DoubleType()),
                    ]
                )
            ),
        )
    ]
)


def clean_customers(users: DataFrame) -> DataFrame:
    """Customers with an email: customer_id, name, email, signup_date (UTC date of created_at)."""
    return users.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("customer_id"), "name", "email", F.to_date("created_at").alias("signup_date")
    )


def _as_of(as_of) -> "F.Column":
    return F.current_date() if as_of is None else as_date(as_of)


def check_no_future_signup(customers: DataFrame, as_of=None) -> DataFrame:
    """Customers whose sign-up date lies after ``as_of`` (today by default)."""
    return customers.filter(F.col("signup_date") > _as_of(as_of)).select("customer_id", "email", "signup_date")


def customer_checks(customers: DataFrame, as_of=None) -> list[CheckResult]:
    """The six checks over the cleaned customer model."""
    future = F.col("signup_date") <= _as_of(as_of)
    return [
        CheckResult("not_null_customer_id", check_not_null(customers, "customer_id")),
        CheckResult("unique_customer_id", check_unique(customers, "customer_id")),
        CheckResult("not_null_email", check_not_null(customers, "email")),
        CheckResult("unique_email", check_unique(customers, "email")),
        CheckResult("signup_date_not_future", check_expression(customers, future)),
        CheckResult("no_future_signup", check_no_future_signup(customers, as_of)),
    ]


def customer_quality_checks(users: DataFrame, warehouse: Warehouse, as_of=None, report_path: str | None = None) -> DataFrame:
    """Materialize ``cleaned_customer``, run its six checks over the stored table and report them."""
    model = materialize(clean_customers(users), "cleaned_customer", "table", warehouse)
    report = summarize_checks(customer_checks(model, as_of))
    if report_path is not None:
        write_json(report, report_path)
        return model.sparkSession.read.schema(report.schema).json(report_path)
    return report


#: References between the order tables: test, checked table, its column, and the table whose ids it names.
ORDER_REFERENCES = (
    ("rep_region", "sales_reps", "region_id", "sales_regions"),
    ("account_rep", "accounts", "sales_rep_id", "sales_reps"),
    ("order_account", "paper_orders", "account_id", "accounts"),
    ("event_account", "web_events", "account_id", "accounts"),
)
#: Rules for single orders, in SQL; null where a value that they name is missing.
ORDER_RULES = (
    ("order_quantity", "total = standard_qty + gloss_qty + poster_qty"),
    ("order_amount", "abs(total_amt_usd - (standard_amt_usd + gloss_amt_usd + poster_amt_usd)) < 0.005"),
    ("order_not_future", "occurred_at <= as_of"),
)


def order_integrity_checks(tables: dict[str, DataFrame], warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Check references between the order tables, sums of orders, and orders later than ``as_of``.

    Rows that break a rule are kept in the warehouse table ``failed_<test>``, the returned
    report in ``order_integrity``: failures, and rows that could not be checked because a
    value is missing.  Orders that occur twice count once.
    """
    tables = tables | {"paper_orders": tables["paper_orders"].dropDuplicates(["id"])}
    judged = {}
    for test, table, column, target in ORDER_REFERENCES:
        known = tables[target].select(F.col("id").alias("__known"))
        rows = tables[table].join(known, F.col(column) == F.col("__known"), "left")
        judged[test] = rows.withColumn("__kept", F.when(F.col(column).isNotNull(), F.col("__known").isNotNull())).drop("__known")
    orders = tables["paper_orders"].withColumn("as_of", as_timestamp(as_of))
    for test, rule in ORDER_RULES:
        judged[test] = orders.withColumn("__kept", F.expr(rule)).drop("as_of")
    counts = []
    for test, rows in judged.items():
        warehouse.write(rows.where("NOT __kept").drop("__kept"), f"failed_{test}")
        failures, unchecked = F.count_if(~F.col("__kept")), F.count_if(F.col("__kept").isNull())
        counts.append(rows.agg(failures.alias("failures"), unchecked.alias("unchecked")).select(F.lit(test).alias("test"), "*"))
    report = reduce(DataFrame.union, counts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    return warehouse.write(report, "order_integrity")


def check_report(documents: DataFrame) -> DataFrame:
    """One row per data test in run-results documents.

    Keeps results whose unique_id starts with ``test.`` (case matters); the
    test name is the part after the last dot; the status is kept as given.
    """
    results = documents.select(F.explode("results").alias("r")).select("r.*")
    return results.filter(F.col("unique_id").startswith("test.")).select(
        "unique_id",
        F.substring_index("unique_id", ".", -1).alias("test"),
        "status",
        "message",
        F.col("execution_time").cast("double").alias("execution_time"),
    )


def read_check_results(spark: SparkSession, path: str) -> DataFrame:
    """Run-results documents (one JSON object per file) with the declared schema; no inference."""
    return spark.read.schema(CHECK_RESULTS_SCHEMA).option("multiLine", True).json(path)


# ---------------------------------------------------------------- jobs over a data folder


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_customers(read_table(spark, folder, "app_users"))


def clean_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned customer model, stored as warehouse table ``quality.cleaned_customer``."""
    return materialize(_customers(spark, folder), "cleaned_customer", "table", Warehouse.default(spark, "quality"))


def check_not_null_job(spark: SparkSession, folder: str, table: str = "app_users", column: str = "email") -> DataFrame:
    return check_not_null(read_table(spark, folder, table), column)


def check_unique_job(spark: SparkSession, folder: str, table: str = "app_users", column: str = "email") -> DataFrame:
    return check_unique(read_table(spark, folder, table), column)


def check_expression_job(spark: SparkSession, folder: str, expression: str = "signup_date <= as_of", as_of=None) -> DataFrame:
    """Rows of the cleaned customer model where ``expression`` is false; ``as_of`` is the date sign-ups are checked against."""
    model = _customers(spark, folder).withColumn("as_of", _as_of(as_of))
    return check_expression(model, expression).drop("as_of")


def check_no_future_signup_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return check_no_future_signup(_customers(spark, folder), as_of)


def customer_quality_checks_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    wh = Warehouse.default(spark, "quality")
    report = work_path(spark, "reports", "customer_quality_checks", fresh=True)
    return customer_quality_checks(read_table(spark, folder, "app_users"), wh, as_of, report)


def order_integrity_checks_job(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Integrity report of the order tables; orders after ``as_of`` (default: now) are from the future."""
    names = ("sales_regions", "sales_reps", "accounts", "paper_orders", "web_events")
    now = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return order_integrity_checks({n: read_table(spark, folder, n) for n in names}, Warehouse.default(spark, "quality"), now)


def check_summary_of(report: DataFrame) -> DataFrame:
    return check_summary(report)


# ---------------------------------------------------------------- oracle SQL (DuckDB)

_CLEANED = (
    "(SELECT id AS customer_id, name, email, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS signup_date "
    "FROM app_users WHERE email IS NOT NULL)"
)

CLEAN_CUSTOMERS_SQL = f"SELECT * FROM {_CLEANED}"

CHECK_NOT_NULL_SQL = "SELECT * FROM app_users WHERE email IS NULL"

CHECK_UNIQUE_SQL = """
SELECT email AS value, COUNT(*) AS n_records FROM app_users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

CHECK_EXPRESSION_SQL = f"SELECT * FROM {_CLEANED} WHERE NOT (signup_date <= current_date)"

CHECK_NO_FUTURE_SIGNUP_SQL = f"SELECT customer_id, email, signup_date FROM {_CLEANED} WHERE signup_date > current_date"

CUSTOMER_QUALITY_CHECKS_SQL = f"""
WITH c AS {_CLEANED},
r AS (
  SELECT 'not_null_customer_id' AS test, (SELECT COUNT(*) FROM c WHERE customer_id IS NULL) AS failures
  UNION ALL SELECT 'unique_customer_id', (SELECT COUNT(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL
                                           GROUP BY customer_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'not_null_email', (SELECT COUNT(*) FROM c WHERE email IS NULL)
  UNION ALL SELECT 'unique_email', (SELECT COUNT(*) FROM (SELECT email FROM c WHERE email IS NOT NULL
                                     GROUP BY email HAVING COUNT(*) > 1))
  UNION ALL SELECT 'signup_date_not_future', (SELECT COUNT(*) FROM c WHERE signup_date > current_date)
  UNION ALL SELECT 'no_future_signup', (SELECT COUNT(*) FROM c WHERE signup_date > current_date))
SELECT test, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""

ORDER_INTEGRITY_CHECKS_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM paper_orders),
r AS (
  SELECT 'rep_region' AS test, region_id IN (SELECT id FROM sales_regions) AS kept FROM sales_reps
  UNION ALL SELECT 'account_rep', sales_rep_id IN (SELECT id FROM sales_reps) FROM accounts
  UNION ALL SELECT 'order_account', account_id IN (SELECT id FROM accounts) FROM o
  UNION ALL SELECT 'event_account', account_id IN (SELECT id FROM accounts) FROM web_events
  UNION ALL SELECT 'order_quantity', total = standard_qty + gloss_qty + poster_qty FROM o
  UNION ALL SELECT 'order_amount', abs(total_amt_usd - (standard_amt_usd + gloss_amt_usd + poster_amt_usd)) < 0.005 FROM o
  UNION ALL SELECT 'order_not_future', occurred_at <= now() FROM o)
SELECT test, COUNT(*) FILTER (WHERE NOT kept) AS failures, COUNT(*) FILTER (WHERE kept IS NULL) AS unchecked,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM r GROUP BY test
"""
