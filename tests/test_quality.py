import datetime as dt

import pytest

from tally.operators.checks import check_expression, check_not_null, check_summary, check_unique
from tally.plans import quality as q
from tests.oracle import assert_matches_sql

CASES = [
    (q.clean_customers_job, q.CLEAN_CUSTOMERS_SQL),
    (q.check_not_null_job, q.CHECK_NOT_NULL_SQL),
    (q.check_unique_job, q.CHECK_UNIQUE_SQL),
    (q.check_expression_job, q.CHECK_EXPRESSION_SQL),
    (q.check_no_future_signup_job, q.CHECK_NO_FUTURE_SIGNUP_SQL),
    (q.customer_quality_checks_job, q.CUSTOMER_QUALITY_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quality_query_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_checks_on_planted_faults(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "A"), (3, "a"), (4, None), (5, "")], "id long, email string")
    assert [r.email for r in check_not_null(df, "id").collect()] == ["b"]
    assert [r.id for r in check_not_null(df, "email").collect()] == [4]
    assert [(r.value, r.n_records) for r in check_unique(df, "email").collect()] == [("a", 2)]
    assert check_unique(df, "id").count() == 0
    # a null result passes
    assert sorted(r.id for r in check_expression(df, "id < 3").collect()) == [3, 4, 5]


def test_check_report_and_summary(spark, scratch):
    # Made-up run-results document for the test.
    doc = (
        '{"results": [{"unique_id": "test.shop.not_null_email.abc", "status": "pass", "message": null, '
        '"execution_time": 0.02}, {"unique_id": "test.shop.unique_email", "status": "fail", "message": "2 rows", '
        '"execution_time": 0.03}, {"unique_id": "test.shop.odd", "status": "error", "execution_time": 0.01}, '
        '{"unique_id": "model.shop.cleaned", "status": "success", "execution_time": 0.5}]}'
    )
    path = f"{scratch}/run_results.json"
    with open(path, "w") as fh:
        fh.write(doc)
    report = q.check_report(q.read_check_results(spark, path))
    rows = sorted((r.test, r.status, r.message) for r in report.collect())
    assert rows == [("abc", "pass", None), ("odd", "error", None), ("unique_email", "fail", "2 rows")]
    s = check_summary(report).first()
    assert (s.total, s.passed, s.failed) == (3, 1, 1)


def test_no_future_signup_fixed_date(spark):
    users = spark.createDataFrame(
        [(1, "a", "a@x", dt.datetime(2024, 1, 31, 23, 59)), (2, "b", "b@x", dt.datetime(2024, 2, 1)),
         (3, "c", None, dt.datetime(2030, 1, 1)), (4, "d", "d@x", None)],
        "id long, name string, email string, created_at timestamp",
    )
    out = q.check_no_future_signup(q.clean_customers(users), dt.date(2024, 1, 31))
    assert [r.customer_id for r in out.collect()] == [2]
