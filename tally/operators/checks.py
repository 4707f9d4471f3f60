"""Data checks.  A check returns its violating rows and passes when there are none."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null (an empty text is not null)."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring in more than one row, with their row counts.

    An aggregate with partial counts per task, so a value repeated in a third
    of the rows still costs one row per task in the shuffle.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_expression(df: DataFrame, expr: str | Column) -> DataFrame:
    """Rows where the boolean expression is false; rows where it is null pass."""
    cond = F.expr(expr) if isinstance(expr, str) else expr
    return df.filter(cond == F.lit(False))


@dataclass(frozen=True)
class CheckResult:
    test: str
    violations: DataFrame


def summarize_checks(results: list[CheckResult]) -> DataFrame:
    """One row per check: failures = violating rows, status pass/fail.

    The counts of all checks are computed in one job: the per-check counts are
    unioned and aggregated together.
    """
    counts = [
        r.violations.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(r.test).alias("test"), "failures")
        for r in results
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def check_summary(report: DataFrame) -> DataFrame:
    """Tests run, passed (status 'pass') and failed (status 'fail'); other statuses count in the total only."""
    return report.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "fail").alias("failed"),
    )
