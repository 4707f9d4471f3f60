import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tally.plans import crm
from tally.sinks.warehouse import Warehouse
from tests.oracle import assert_matches_sql

CASES = [
    (crm.weighted_revenue_by_region_job, crm.WEIGHTED_REVENUE_BY_REGION_SQL),
    (crm.weighted_revenue_by_segment_job, crm.WEIGHTED_REVENUE_BY_SEGMENT_SQL),
    (crm.weighted_revenue_by_stage_job, crm.WEIGHTED_REVENUE_BY_STAGE_SQL),
    (crm.forecast_by_region_job, crm.FORECAST_BY_REGION_SQL),
    (crm.stage_distribution_job, crm.STAGE_DISTRIBUTION_SQL),
    (crm.revenue_by_salesperson_job, crm.REVENUE_BY_SALESPERSON_SQL),
    (crm.lead_count_by_region_job, crm.LEAD_COUNT_BY_REGION_SQL),
    (crm.monthly_revenue_job, crm.MONTHLY_REVENUE_SQL),
    (crm.top_salespeople_job, crm.TOP_SALESPEOPLE_SQL),
    (crm.top_leads_job, crm.TOP_LEADS_SQL),
    (crm.above_average_months_job, crm.ABOVE_AVERAGE_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_crm_query_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_matches_sql(job(spark, folder), folder, sql)


AS_OF = dt.datetime(2024, 6, 1, 12, 0, 0)


def _landed(spark, rows):
    cols = crm.OPPORTUNITY_COLUMNS
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).withColumns(
        {c: F.col(c).cast("double") for c in ("forecasted_monthly_revenue", "weighted_revenue")}
    )


def test_typing_rules(spark):
    raw = _landed(spark, [
        ("7/4/2016", "Ann", "L1", "S", "East", "07/14/2016", "10", "1 - Lead", "2", "TRUE", "true", "True"),
        ("12/31/2015", "Bo", None, None, None, None, None, "2 - Qualify", None, " TRUE", None, "no"),
    ])
    got = {r.salesperson: r for r in crm.type_opportunities(raw, AS_OF).collect()}
    assert got["Ann"].date == dt.date(2016, 7, 4) and got["Ann"].target_close == dt.date(2016, 7, 14)
    assert got["Ann"].closed_opportunity and got["Ann"].active_opportunity
    assert got["Ann"].latest_status_entry == AS_OF
    # no trimming: " TRUE" is not TRUE; null flags are false
    assert got["Bo"].closed_opportunity is False and got["Bo"].active_opportunity is False
    assert got["Bo"].latest_status_entry is None and got["Bo"].target_close is None


def test_ingest_loads_partitioned_table(spark, sf0001):
    wh = Warehouse.default(spark, "crm_test")
    raw = spark.read.parquet(f"{sf0001}/opportunities.parquet")
    report = crm.ingest_opportunities(raw, wh, "opps", AS_OF)
    assert report.rows == raw.count() and report.columns == 12
    assert report.schema.fieldNames() == crm.OPPORTUNITY_COLUMNS
    desc = spark.sql("DESCRIBE TABLE EXTENDED crm_test.opps").collect()
    assert any(r.col_name == "date" for r in desc[desc.index(next(r for r in desc if r.col_name.startswith("# Partition"))):])
    # filtering the partition column prunes folders
    plan = wh.table("opps").filter("date = DATE'2016-07-04'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    # rerun replaces rather than appends
    assert crm.ingest_opportunities(raw, wh, "opps", AS_OF).rows == report.rows


def test_ingest_matches_sql_with_fixed_clock(spark, sf001):
    out = crm.ingest_opportunities(spark.read.parquet(f"{sf001}/opportunities.parquet"),
                                   Warehouse.default(spark, "crm_test"), "opps2", AS_OF).table
    sql = f"""SELECT t.*, CASE WHEN upper(o.l) = 'TRUE' THEN TIMESTAMP '{AS_OF}' END AS latest_status_entry
              FROM ({crm.TYPED_OPPORTUNITY_MEASURES_SQL}) t
              POSITIONAL JOIN (SELECT latest_status_entry AS l FROM opportunities) o"""
    assert_matches_sql(out, sf001, sql)


def test_ingest_rejects_bad_dates_and_empty(spark):
    wh = Warehouse.default(spark, "crm_test")
    bad = _landed(spark, [("2016-07-04", "A", None, None, None, None, "1", "1 - Lead", "1", None, None, None)])
    with pytest.raises(crm.LoadError):
        crm.ingest_opportunities(bad, wh, "bad_load", AS_OF)
    assert not wh.exists("bad_load")
    with pytest.raises(crm.LoadError):
        crm.ingest_opportunities(bad.limit(0), wh, "bad_load", AS_OF)


def test_date_range_is_inclusive(spark):
    raw = _landed(spark, [
        ("1/1/2016", "A", "x", None, "R", None, "1", "1 - Lead", "1", None, None, None),
        ("1/31/2016", "A", None, None, "R", None, "2", "1 - Lead", "1", None, None, None),
        ("2/1/2016", "A", "y", None, "R", None, "4", "1 - Lead", "1", None, None, None),
    ])
    opps = crm.type_opportunities(raw, AS_OF)
    (r,) = crm.revenue_by_salesperson(opps, dt.date(2016, 1, 1), dt.date(2016, 1, 31)).collect()
    assert (r.num_leads, r.total_revenue) == (1, 3.0)
    (r,) = crm.lead_count_by_region(opps, start=dt.date(2016, 1, 31)).collect()
    assert (r.num_leads, r.total_revenue) == (2, 6.0)


def test_above_average_keeps_equal(spark):
    raw = _landed(spark, [
        ("1/1/2016", "A", None, None, None, None, "10", "1", "1", None, None, None),
        ("2/1/2016", "A", None, None, None, None, "20", "1", "1", None, None, None),
        ("3/1/2016", "A", None, None, None, None, "30", "1", "1", None, None, None),
    ])
    got = [(r.month, r.monthly_revenue) for r in crm.above_average_months(crm.type_opportunities(raw, AS_OF)).collect()]
    assert got == [(2, 20.0), (3, 30.0)]


def _upload(folder, *lines, header=",".join(crm.UPLOAD_HEADER)):
    with open(f"{folder}/upload.csv", "w", newline="") as file:
        file.write("\n".join([header, *lines]) + "\n")
    return f"{folder}/upload.csv"


def test_uploaded_csv_keeps_text(spark, scratch):
    # A made-up upload with a comma, quotes, a line break, a backslash and outer spaces in its texts.
    path = _upload(scratch, '7/4/2016," Ann ","Say ""hi"", twice\nor \\ more",S,"",1/2/2017,10.5,1 - Lead,2,TRUE,,')
    (row,) = crm.read_uploaded_csv(spark, path).collect()
    assert (row.salesperson, row.lead_name, row.region) == (" Ann ", 'Say "hi", twice\nor \\ more', None)
    assert (row.forecasted_monthly_revenue, row.weighted_revenue, row.active_opportunity) == (10.5, 2.0, None)


def test_upload_reports_cover_the_dates_asked_for(spark, scratch):
    path = _upload(
        scratch, "7/4/2016,Ann,L1,S,East,,10,1 - Lead,2,TRUE,,", "7/5/2016,Bo,,S,East,,5,1 - Lead,2,,,", "8/1/2016,Cy,L3,S,West,,1,1 - Lead,2,,,"
    )
    found = crm.report_upload(spark, path, Warehouse.default(spark, "crm_uploads"), f"{scratch}/reports", AS_OF, end=dt.date(2016, 7, 31))
    assert {tuple(r) for r in found.collect()} == {
        ("revenue_by_salesperson", 2, 15.0), ("lead_count_by_region", 1, 15.0), ("top_leads", 2, 15.0), ("monthly_revenue", 1, 15.0)
    }
    leads = [r.value for r in spark.read.text(f"{scratch}/reports/top_leads").collect()]
    assert '{"lead_name":null,"salesperson":"Bo","forecasted_monthly_revenue":5.0}' in leads
    report = spark.table("crm_uploads.uploaded_opportunities_load_report").first()
    assert (report.row_count, report.column_count, report.loaded_at) == (3, 12, AS_OF)


@pytest.mark.parametrize("line", ["2016-07-04,A,,,,,1,1,1,,,", "7/4/2016,A,,,,,much,1,1,,,", "7/4/2016,A"])
def test_failed_upload_writes_nothing(spark, scratch, line):
    wh = Warehouse.default(spark, "crm_failed_uploads")
    with pytest.raises(Exception):
        crm.report_upload(spark, _upload(scratch, line), wh, f"{scratch}/reports", AS_OF)
    assert not wh.exists("uploaded_opportunities") and not os.path.exists(f"{scratch}/reports")


def test_upload_with_another_header_is_refused(spark, scratch):
    header = ",".join(reversed(crm.UPLOAD_HEADER))
    with pytest.raises(Exception, match="(?i)header"):
        crm.read_uploaded_csv(spark, _upload(scratch, "7/4/2016,A,,,,,1,1,1,,,", header=header)).collect()
