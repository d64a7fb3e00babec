"""Expense and tax reports over entered expenses and marketplace expense events.

Calendar filters are written as half-open timestamp ranges on the raw column
(``>= start and < end``) so they can prune by statistics, never as
``year(col) = y``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.timecols import wall_clock
from sellerbooks.operators.expenses import type_is

D = T.DecimalType


def _in_range(col: str, start: datetime, end: datetime):
    c = F.col(col)
    return (c >= wall_clock(start)) & (c < wall_clock(end))


def _year_range(year: int):
    return datetime(year, 1, 1), datetime(year + 1, 1, 1)


def monthly_expenses(expenses: DataFrame, year: int, month: int) -> DataFrame:
    """One month's entered expenses summed by type and description."""
    start = datetime(year, month, 1)
    end = datetime(year + (month == 12), month % 12 + 1, 1)
    rows = expenses.filter(_in_range("expense_datetime", start, end))
    return (rows.groupBy("type", "description").agg(F.sum("total").cast(D(23, 2)).alias("total"))
            .select(F.lit(year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"),
                    "total", "type", "description")
            .orderBy(F.asc_nulls_first("type"), F.asc_nulls_first("description")))


def salary_ledger(expenses: DataFrame) -> DataFrame:
    """Every salary expense in time order."""
    return (expenses.filter(type_is("type", "salary"))
            .select("expense_datetime", "description", "total").orderBy("expense_datetime"))


def tax_sga(expenses: DataFrame, year: int) -> DataFrame:
    """Salary and rent totals by month and stored type for one tax year."""
    start, end = _year_range(year)
    rows = expenses.filter(_in_range("expense_datetime", start, end) & type_is("type", "salary", "rent"))
    return (rows.groupBy(F.month("expense_datetime").cast("int").alias("month"), F.col("type").alias("expense_type"))
            .agg(F.sum("total").cast(D(23, 2)).alias("amount"))
            .select("month", "amount", "expense_type").orderBy("month", "expense_type"))


def tax_expenses(expenses: DataFrame, expense_events: DataFrame, year: int) -> DataFrame:
    """All expenses of a tax year by month and type: entered expenses plus marketplace expense events.

    Each source is subtotalled by (month, type) and zero subtotals are dropped
    before the two are added, so a final total may still be 0.00.
    """
    start, end = _year_range(year)

    def subtotal(df: DataFrame, ts: str) -> DataFrame:
        return (df.filter(_in_range(ts, start, end))
                .groupBy(F.month(ts).cast("int").alias("month"), F.col("type").alias("expense_type"))
                .agg(F.sum("total").alias("amount"))
                .filter(F.col("amount") != 0)
                .select("month", F.col("amount").cast(D(33, 2)).alias("amount"), "expense_type"))

    both = subtotal(expenses, "expense_datetime").unionByName(subtotal(expense_events, "expense_dt"))
    return (both.groupBy("month", "expense_type").agg(F.sum("amount").cast(D(33, 2)).alias("amount"))
            .select("month", "amount", "expense_type").orderBy("month", "amount"))
