"""Number expressions: casts of landed text, exact cent rounding, and amounts as display text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to numbers; text that does not parse gives null instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def format_amount(col: Column | str, decimals: int = 2, suffix: str = "") -> Column:
    """Amount as text: rounded half away from zero, comma thousands separators, then the suffix.

    Rounding happens in decimal arithmetic, so 2.675 becomes 2.68.
    """
    rounded = F.round(_c(col).cast("decimal(38,10)"), decimals)
    text = F.format_number(rounded, decimals)
    return F.concat(text, F.lit(suffix)) if suffix else text


def round_amounts(df: DataFrame, quantities: Sequence[str], prices: Sequence[Decimal], names: Sequence[str],
                  total: str = "total_amt_usd") -> DataFrame:
    """Each quantity times its decimal price, rounded to cents (halves away from zero), and the rounded sum."""
    money = "decimal(18,2)"
    amounts = [
        F.round(F.col(q).cast("decimal(18,0)") * F.lit(Decimal(str(p))).cast("decimal(10,4)"), 2).cast(money)
        for q, p in zip(quantities, prices)
    ]
    out = df.withColumns(dict(zip(names, amounts)))
    return out.withColumn(total, F.round(sum((F.col(n) for n in names[1:]), F.col(names[0])), 2).cast(money))
