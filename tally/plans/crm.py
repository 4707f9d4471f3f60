"""CRM opportunity pipeline: typing the landed CSV, the partitioned load and the reports.

The landed ``opportunities`` table holds the CSV as text: dates are
month/day/year without padding, flags are ``TRUE`` or other text.  Typing
follows the load's rules; every report reads the typed rows (repeats kept).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructField, StructType, TimestampType

from tally.functions.dates import bad_us_date, flag_to_timestamp, parse_us_date
from tally.functions.text import parse_flag
from tally.operators.filters import filter_date_range
from tally.operators.relational import top_n
from tally.session import work_path
from tally.sinks.files import write_json, write_snapshot
from tally.sinks.staging import saved
from tally.sinks.tables import TableStore
from tally.sinks.warehouse import Warehouse, materialize
from tally.tables import read_table

OPPORTUNITY_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("salesperson", StringType()),
        StructField("lead_name", StringType()),
        StructField("segment", StringType()),
        StructField("region", StringType()),
        StructField("target_close", DateType()),
        StructField("forecasted_monthly_revenue", DoubleType()),
        StructField("opportunity_stage", StringType()),
        StructField("weighted_revenue", DoubleType()),
        StructField("closed_opportunity", BooleanType()),
        StructField("active_opportunity", BooleanType()),
        StructField("latest_status_entry", TimestampType()),
    ]
)
OPPORTUNITY_COLUMNS = OPPORTUNITY_SCHEMA.fieldNames()


class LoadError(ValueError):
    """The landed file cannot be loaded; nothing was written."""


@dataclass
class LoadReport:
    rows: int
    columns: int
    schema: StructType
    table: DataFrame


def type_opportunities(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The landed text columns typed; columns outside the table schema are dropped."""
    typed = raw.withColumns(
        {
            "date": parse_us_date("date"),
            "target_close": parse_us_date("target_close"),
            "forecasted_monthly_revenue": F.col("forecasted_monthly_revenue").cast("double"),
            "weighted_revenue": F.col("weighted_revenue").cast("double"),
            "closed_opportunity": parse_flag("closed_opportunity"),
            "active_opportunity": parse_flag("active_opportunity"),
            "latest_status_entry": flag_to_timestamp("latest_status_entry", as_of),
        }
    )
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OPPORTUNITY_SCHEMA.fields])


def validate_landed(raw: DataFrame) -> int:
    """Fail on an empty file or on any present but unreadable date, before anything is written.

    One pass over the two date columns only (the scan reads nothing else);
    returns the number of rows.
    """
    stats = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_us_date("date") | bad_us_date("target_close")).alias("bad"),
    ).first()
    if stats.rows == 0:
        raise LoadError("the landed file has no rows")
    if stats.bad:
        raise LoadError(f"{stats.bad} rows carry a date that is not month/day/year")
    return stats.rows


def ingest_opportunities(raw: DataFrame, warehouse: Warehouse, table: str, as_of: dt.datetime) -> LoadReport:
    """Type, validate and load the opportunities into a day-partitioned table, replacing it.

    Rows are shuffled by day so each task writes whole day folders, and sorted
    by region then salesperson inside each folder so Parquet statistics prune
    on those columns.  The report is also kept, in the table ``<table>_load_report``.
    """
    rows = validate_landed(raw)
    typed = type_opportunities(raw, as_of)
    stored = warehouse.write(typed, table, mode="overwrite", partition_by=["date"], sort_within=["region", "salesperson"])
    stored = stored.select(*OPPORTUNITY_COLUMNS)
    report = LoadReport(rows=rows, columns=len(stored.columns), schema=stored.schema, table=stored)
    summary = [(table, report.rows, report.columns, report.schema.simpleString(), as_of)]
    kinds = "table_name string, row_count bigint, column_count int, table_schema string, loaded_at timestamp"
    warehouse.write(warehouse.spark.createDataFrame(summary, kinds), f"{table}_load_report")
    return report


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def typed_opportunities(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    return type_opportunities(read_table(spark, folder, "opportunities"), as_of or _now())


# ---------------------------------------------------------------- reports


def _weighted_by(opps: DataFrame, key: str) -> DataFrame:
    return opps.groupBy(key).agg(
        F.sum("weighted_revenue").alias("total_revenue"),
        F.avg("weighted_revenue").alias("average_revenue"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )


def weighted_revenue_by_region(opps: DataFrame) -> DataFrame:
    return _weighted_by(opps, "region").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last())


def weighted_revenue_by_segment(opps: DataFrame) -> DataFrame:
    return _weighted_by(opps, "segment")


def weighted_revenue_by_stage(opps: DataFrame) -> DataFrame:
    return (
        opps.groupBy(F.col("opportunity_stage").alias("stage"))
        .agg(F.sum("weighted_revenue").alias("total_revenue"), F.count(F.lit(1)).alias("number_of_opportunities"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("stage").asc_nulls_last())
    )


def forecast_by_region(opps: DataFrame) -> DataFrame:
    return (
        opps.groupBy("region")
        .agg(F.sum("forecasted_monthly_revenue").alias("total_forecasted_revenue"))
        .orderBy(F.col("total_forecasted_revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def stage_distribution(opps: DataFrame) -> DataFrame:
    return (
        opps.groupBy(F.col("opportunity_stage").alias("stage"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("stage").asc_nulls_last())
    )


def revenue_by_salesperson(opps: DataFrame, start=None, end=None) -> DataFrame:
    """Per salesperson in the date range: named leads (non-null lead_name) and forecast revenue."""
    return (
        filter_date_range(opps, "date", start, end)
        .groupBy(F.col("salesperson").alias("sales_person"))
        .agg(F.count("lead_name").alias("num_leads"), F.sum("forecasted_monthly_revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("sales_person").asc_nulls_last())
    )


def lead_count_by_region(opps: DataFrame, start=None, end=None) -> DataFrame:
    """Per region in the date range: all opportunities (null lead names included) and forecast revenue."""
    return (
        filter_date_range(opps, "date", start, end)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("num_leads"), F.sum("forecasted_monthly_revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def monthly_revenue(opps: DataFrame, start=None, end=None) -> DataFrame:
    """Forecast revenue and count per first day of month, newest month first."""
    return (
        filter_date_range(opps, "date", start, end)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.sum("forecasted_monthly_revenue").alias("total_revenue"), F.count(F.lit(1)).alias("num_opportunities"))
        .orderBy(F.col("month").desc_nulls_last())
    )


def top_salespeople(opps: DataFrame, n: int = 5) -> DataFrame:
    per_person = opps.groupBy("salesperson").agg(F.sum("weighted_revenue").alias("total_revenue"))
    return top_n(per_person, n, [F.col("total_revenue").desc_nulls_last(), F.col("salesperson").asc_nulls_last()])


def top_leads(opps: DataFrame, start=None, end=None, n: int = 3) -> DataFrame:
    rows = filter_date_range(opps, "date", start, end).select("lead_name", "salesperson", "forecasted_monthly_revenue")
    return top_n(
        rows,
        n,
        [
            F.col("forecasted_monthly_revenue").desc_nulls_last(),
            F.col("lead_name").asc_nulls_last(),
            F.col("salesperson").asc_nulls_last(),
        ],
    )


def above_average_months(opps: DataFrame) -> DataFrame:
    """Calendar months whose forecast revenue is at or above the mean month.

    The mean is a window over the monthly rows (a few per year), so its single
    partition holds only aggregated rows.
    """
    monthly = (
        opps.filter(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("forecasted_monthly_revenue").alias("monthly_revenue"))
    )
    return (
        monthly.withColumn("__mean", F.avg("monthly_revenue").over(Window.partitionBy()))
        .filter(F.col("monthly_revenue") >= F.col("__mean"))
        .select("year", "month", "monthly_revenue")
        .orderBy("year", "month")
    )


def clean_opportunities(opps: DataFrame) -> DataFrame:
    """The typed table's twelve snake_case columns, unchanged."""
    return opps.select(*OPPORTUNITY_COLUMNS)


# ---------------------------------------------------------------- uploaded files

#: The header of an uploaded file names the table's columns in words.
UPLOAD_HEADER = {c.replace("_", " ").title(): c for c in OPPORTUNITY_COLUMNS}


def read_uploaded_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded opportunities CSV as the landed text columns; revenues are numbers.

    Quoted texts may hold commas, doubled quotes and line breaks.  An empty field is null.  A
    wrong header, a row of another length or a revenue that is no number stops the job that reads it.
    """
    number = lambda c: isinstance(OPPORTUNITY_SCHEMA[c].dataType, DoubleType)
    schema = StructType([StructField(h, DoubleType() if number(c) else StringType()) for h, c in UPLOAD_HEADER.items()])
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    rows = reader.option("multiLine", True).option("escape", '"').csv(path)
    return rows.select(*((F.col(h) if number(c) else F.nullif(F.col(h), F.lit(""))).alias(c) for h, c in UPLOAD_HEADER.items()))


def report_upload(
    spark: SparkSession, path: str, warehouse: Warehouse, exports: str, as_of: dt.datetime | None = None, start=None, end=None
) -> DataFrame:
    """Load an uploaded CSV into the warehouse and write four reports on it as JSON records under ``exports``.

    ``start`` and ``end`` bound the reports' dates.  Returns one row per report: ``report_name``,
    ``row_count`` and total ``revenue``.  If the file can't be loaded, no report is written.
    """
    landed = saved(read_uploaded_csv(spark, path), "uploaded_opportunities")
    opps = ingest_opportunities(landed, warehouse, "uploaded_opportunities", as_of or _now()).table
    reports = {
        "revenue_by_salesperson": (revenue_by_salesperson(opps, start, end), "total_revenue"),
        "lead_count_by_region": (lead_count_by_region(opps, start, end), "total_revenue"),
        "top_leads": (top_leads(opps, start, end), "forecasted_monthly_revenue"),
        "monthly_revenue": (monthly_revenue(opps, start, end), "total_revenue"),
    }
    totals = []
    for name, (report, revenue) in reports.items():
        written = spark.read.schema(report.schema).json(write_json(report, f"{exports}/{name}"))
        totals.append(
            written.agg(F.count(F.lit(1)).alias("row_count"), F.sum(revenue).alias("revenue")).select(
                F.lit(name).alias("report_name"), "row_count", "revenue"
            )
        )
    return reduce(DataFrame.union, totals)


# ---------------------------------------------------------------- jobs over a data folder


def ingest_opportunities_job(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse.default(spark, "crm")
    return ingest_opportunities(read_table(spark, folder, "opportunities"), wh, "opportunities", as_of or _now()).table


def clean_opportunities_job(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The cleaned model, saved as a session view named ``clean_opportunities`` for later models."""
    return materialize(clean_opportunities(typed_opportunities(spark, folder, as_of)), "clean_opportunities", "view")


def weighted_revenue_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_revenue_by_region(typed_opportunities(spark, folder))


def weighted_revenue_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_revenue_by_segment(typed_opportunities(spark, folder))


def weighted_revenue_by_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_revenue_by_stage(typed_opportunities(spark, folder))


def forecast_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast per region, written to the warehouse table ``crm.forecast_by_region`` (replaced)."""
    wh = Warehouse.default(spark, "crm")
    return wh.write(forecast_by_region(typed_opportunities(spark, folder)), "forecast_by_region")


def stage_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts, written to the warehouse table ``crm.stage_distribution`` (replaced)."""
    wh = Warehouse.default(spark, "crm")
    return wh.write(stage_distribution(typed_opportunities(spark, folder)), "stage_distribution")


def revenue_by_salesperson_job(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return revenue_by_salesperson(typed_opportunities(spark, folder), start, end)


def lead_count_by_region_job(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return lead_count_by_region(typed_opportunities(spark, folder), start, end)


def monthly_revenue_job(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return monthly_revenue(typed_opportunities(spark, folder), start, end)


def top_salespeople_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return top_salespeople(typed_opportunities(spark, folder), n)


def top_leads_job(spark: SparkSession, folder: str, start=None, end=None, n: int = 3) -> DataFrame:
    return top_leads(typed_opportunities(spark, folder), start, end, n)


def above_average_months_job(
    spark: SparkSession, folder: str, export_uri: str | None = None, jdbc_url: str | None = None
) -> DataFrame:
    """Months at or above the mean, exported to an object-store folder and stored in a database table.

    Without a JDBC URL the table goes to the warehouse catalog.
    """
    months = above_average_months(typed_opportunities(spark, folder))
    uri = export_uri or work_path(spark, "exports", "above_average_months", fresh=True)
    write_snapshot(months, uri, fmt="csv")
    store = TableStore(spark, "monthly_revenue_above_average", warehouse=Warehouse.default(spark, "crm"), url=jdbc_url)
    return store.replace(months)


# ---------------------------------------------------------------- oracle SQL (DuckDB, landed table)

# The typed columns the reports read (the load-time stamp is left out: reports never use it).
TYPED_OPPORTUNITY_MEASURES_SQL = """
SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, salesperson, lead_name, segment, region,
       CAST(try_strptime(target_close, '%m/%d/%Y') AS DATE) AS target_close, forecasted_monthly_revenue,
       opportunity_stage, weighted_revenue,
       coalesce(upper(closed_opportunity) = 'TRUE', false) AS closed_opportunity,
       coalesce(upper(active_opportunity) = 'TRUE', false) AS active_opportunity
FROM opportunities
"""
_T = f"({TYPED_OPPORTUNITY_MEASURES_SQL})"

WEIGHTED_REVENUE_BY_REGION_SQL = f"""
SELECT region, SUM(weighted_revenue) AS total_revenue, AVG(weighted_revenue) AS average_revenue, COUNT(*) AS number_of_sales
FROM {_T} GROUP BY region
"""

WEIGHTED_REVENUE_BY_SEGMENT_SQL = f"""
SELECT segment, SUM(weighted_revenue) AS total_revenue, AVG(weighted_revenue) AS average_revenue, COUNT(*) AS number_of_sales
FROM {_T} GROUP BY segment
"""

WEIGHTED_REVENUE_BY_STAGE_SQL = f"""
SELECT opportunity_stage AS stage, SUM(weighted_revenue) AS total_revenue, COUNT(*) AS number_of_opportunities
FROM {_T} GROUP BY opportunity_stage
"""

FORECAST_BY_REGION_SQL = f"""
SELECT region, SUM(forecasted_monthly_revenue) AS total_forecasted_revenue FROM {_T} GROUP BY region
"""

STAGE_DISTRIBUTION_SQL = f"SELECT opportunity_stage AS stage, COUNT(*) AS count FROM {_T} GROUP BY opportunity_stage"

REVENUE_BY_SALESPERSON_SQL = f"""
SELECT salesperson AS sales_person, COUNT(lead_name) AS num_leads, SUM(forecasted_monthly_revenue) AS total_revenue
FROM {_T} GROUP BY salesperson
"""

LEAD_COUNT_BY_REGION_SQL = f"""
SELECT region, COUNT(*) AS num_leads, SUM(forecasted_monthly_revenue) AS total_revenue FROM {_T} GROUP BY region
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(forecasted_monthly_revenue) AS total_revenue,
       COUNT(*) AS num_opportunities
FROM {_T} GROUP BY 1
"""

TOP_SALESPEOPLE_SQL = f"""
SELECT salesperson, SUM(weighted_revenue) AS total_revenue FROM {_T} GROUP BY salesperson
ORDER BY total_revenue DESC NULLS LAST, salesperson NULLS LAST LIMIT 5
"""

TOP_LEADS_SQL = f"""
SELECT lead_name, salesperson, forecasted_monthly_revenue FROM {_T}
ORDER BY forecasted_monthly_revenue DESC NULLS LAST, lead_name NULLS LAST, salesperson NULLS LAST LIMIT 3
"""

ABOVE_AVERAGE_MONTHS_SQL = f"""
WITH m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                  SUM(forecasted_monthly_revenue) AS monthly_revenue
           FROM {_T} WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, monthly_revenue FROM m WHERE monthly_revenue >= (SELECT AVG(monthly_revenue) FROM m)
"""
